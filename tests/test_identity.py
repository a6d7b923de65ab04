from cartcast.sources.identity import content_fingerprint, file_fingerprint
from cartcast.sources.locations import Location
from cartcast.sources.tables import read_table
from tests.shops import write_dataset

LOG = [(1, 2, 3, "2014-12-01 09"), (1, 2, 3, "2014-12-01 09"), (5, None, 1, None)]


def make_log(spark, data_dir, rows):
    return read_table(spark, write_dataset(data_dir, behavior_log=rows), "behavior_log")


def test_content_fingerprint_detects_changed_rows_and_ignores_order(spark, tmp_path):
    versions = {
        "given": LOG,
        "reordered": LOG[::-1],
        "both_copies_corrected": [(1, 2, 4, "2014-12-01 09")] * 2 + LOG[2:],
        "null_moved": [*LOG[:2], (None, 5, 1, None)],
        "empty": [],
    }
    marker = Location(spark, str(tmp_path / "marker.json"))
    fingerprints = {
        name: content_fingerprint(make_log(spark, tmp_path / name, rows), marker)
        for name, rows in versions.items()
    }
    assert [fingerprint["n_rows"] for fingerprint in fingerprints.values()] == [
        3,
        3,
        3,
        3,
        0,
    ]
    assert fingerprints.pop("reordered") == fingerprints["given"]
    assert len(
        {tuple(fingerprint["digest"]) for fingerprint in fingerprints.values()}
    ) == len(fingerprints)


def test_content_fingerprint_is_cached_until_files_change(spark, tmp_path):
    marker_path = tmp_path / "marker.json"
    marker = Location(spark, str(marker_path))
    log_df = make_log(spark, tmp_path / "shop", LOG)
    file_fp = file_fingerprint(log_df)
    content_fp = content_fingerprint(log_df, marker)
    marker_mtime = marker_path.stat().st_mtime_ns
    assert (
        content_fingerprint(log_df, marker) == content_fp
        and marker_path.stat().st_mtime_ns == marker_mtime
    )

    copy_df = make_log(spark, tmp_path / "copy", LOG)
    assert file_fingerprint(copy_df) != file_fp
    assert (
        content_fingerprint(copy_df, marker) == content_fp
        and marker_path.stat().st_mtime_ns > marker_mtime
    )
