"""Tests for reading CSV files from disk. All contents, including malformed lines, are synthetic."""

import gzip

import pytest

from cartcast.operators.catalog import latest_line_per_item
from cartcast.operators.events import RawLog
from cartcast.plans.ingestion import ingest_behavior_csv, ingest_lines, run_ingestion
from cartcast.plans.profiles import run_score_profile
from cartcast.plans.traffic import run_hourly_traffic
from cartcast.sources.csv_files import read_csv_lines
from cartcast.sources.inputs import read_catalog, read_log, read_scores
from cartcast.sources.locations import resolve_output_dir
from cartcast.sources.tables import read_table
from tests.shops import EDGE_CASE_FILES, TINY_LOG
from tests.support import read_csv_parts, load_report, collect_sorted, session_settings

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.mark.parametrize("n_bare_headers", [0, 20], ids=["few files", "many files"])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, n_bare_headers):
    for i in range(n_bare_headers):
        (tmp_path / f"{i}.csv").write_text("user_id,item_id,behavior_type,time\n")
    (tmp_path / "a b%20[1].csv").write_text(
        "user_id,item_id,behavior_type,time\n007,1,1,2014-12-01 1\n"
    )
    (tmp_path / "b.csv").write_text(
        '"time",note,behavior_type,item_id,user_id\r\n2014-12-01 2,"x, ""y""\\",buy,2,8\r\n',
        encoding="utf-8-sig",
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b"item_id,user_id,time,behavior_type\n3,9,,4\n\n")
    )
    (tmp_path / "empty.csv").touch()
    assert collect_sorted(read_log(spark, tmp_path / "*.csv*")) == [
        ("007", "1", 1, "2014-12-01 1"),
        ("8", "2", None, "2014-12-01 2"),
        ("9", "3", 4, None),
    ]


def test_catalog_deduplication_keeps_last_line_across_splits_and_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        "item_id,item_category\n" + "".join(f"{n % 4},{n}\n" for n in range(3000))
    )
    (tmp_path / "2.csv").write_text("item_category,item_id\n5,0\n,1\n")
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert collect_sorted(latest_line_per_item(read_catalog(spark, tmp_path))) == [
            ("0", 5),
            ("1", -1),
            ("2", 2998),
            ("3", 2999),
        ]


def test_line_numbers_are_preserved_across_splits(spark, tmp_path):
    for filename, n_lines in {"long.csv": 5000, "short.csv": 3}.items():
        (tmp_path / filename).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, n_lines + 1))
        )
    with session_settings(spark, SMALL_SPLITS_CONF):
        lines_df = read_csv_lines(spark, tmp_path, "scores", resolve_output_dir(spark))
    lines = collect_sorted(lines_df, "line_no", "line_text")
    assert len(lines) == 5003 and all(str(line_no) == text for line_no, text in lines)


@pytest.mark.parametrize("kind", ["behavior", "catalog", "scores"])
def test_file_ingestion_matches_csv_lines_table_ingestion(
    spark, odd_shop, tmp_path, kind
):
    for (file_id, file_kind), lines in EDGE_CASE_FILES.items():
        if file_kind == kind:
            (tmp_path / f"{file_id}.csv").write_text(
                "".join(f"{line}\n" for line in lines), encoding="utf-8"
            )
    files_df = run_ingestion(spark, tmp_path, kind).drop("file_id")
    table_df = ingest_lines(read_table(spark, odd_shop, "csv_lines"), kind).drop(
        "file_id"
    )
    assert (
        files_df.count() == table_df.count() > 0
        and files_df.exceptAll(table_df).isEmpty()
    )


def test_main_job_and_ingestion_accept_same_lines(spark, tmp_path):
    lines = [
        *EDGE_CASE_FILES[1, "behavior"],
        "2014-12-03 12,,9,u12, 1,",
        "2014-12-03 12,,9,u13,4.0,",
    ]
    (tmp_path / "log.csv").write_text("\n".join(lines), encoding="utf-8")
    log = RawLog(read_log(spark, tmp_path))
    ingested_df = run_ingestion(spark, tmp_path, "behavior").drop("file_id")
    assert collect_sorted(log.events(), *ingested_df.columns) == collect_sorted(
        ingested_df
    )
    assert (log.extent()["n_events"], log.extent()["n_dropped"]) == (5, 11)


def test_header_detection_on_many_files_avoids_full_scan(spark, tmp_path):
    # Each gzip file is truncated, so reading one to the end would fail.
    content = gzip.compress(b"score\n" + b"".join(b"%d\n" % i for i in range(200_000)))[
        :-1000
    ]
    for i in range(20):
        (tmp_path / f"{i}.csv.gz").write_bytes(content)
    scores_df = read_scores(spark, tmp_path)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scores_df.count()


def test_ingestion_reports_rejected_files_and_quarantined_lines(
    spark, odd_shop, tmp_path
):
    events_df = ingest_behavior_csv(spark, odd_shop, tmp_path)
    assert collect_sorted(events_df, "user_id", "item_id", "behavior_type") == [
        (" u2", "8", -5),
        ('u"3', "9", 4),
        ("u1", "007", 1),
        ("u1", "007", 1),
        ("u4", "9", 2),
    ]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "refused_files"))) == [
        (2, "user_id,behavior_type")
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "quarantine")), "file_id", "line_no", "reason"
    ) == [
        (1, 7, "bad_time"),
        (1, 8, "missing_user"),
        (1, 9, "missing_item"),
        (1, 10, "bad_code"),
        (1, 11, "bad_code"),
        (1, 12, "bad_code"),
        (1, 13, "ragged_line"),
        (1, 14, "ragged_line"),
        (1, 15, "empty_line"),
        (1, 16, "repeated_header"),
        (2, 2, "refused_file"),
    ]
    assert load_report(tmp_path) == {
        "n_rows": 5,
        "n_quarantined_lines": 11,
        "n_refused_files": 1,
    }


def test_hourly_traffic_is_exported_as_single_sorted_file(spark, tmp_path):
    log_path = tmp_path / "log.csv"
    output_dir = tmp_path / "output"
    log_path.write_text(
        "note,time\nno time,\n" + "".join(f",{row[-1]}\n" for row in TINY_LOG)
    )
    run_hourly_traffic(spark, log_path, output_dir)
    counts = {0: 2, 5: 1, 8: 1, 9: 1, 10: 2, 12: 1, 20: 1, 21: 1, 22: 1, 23: 2}
    assert read_csv_parts(output_dir / "hourly_counts") == [
        [["hour", "count"], *([str(h), str(n)] for h, n in counts.items())]
    ]
    assert load_report(output_dir) == {
        "n_hours": 10,
        "n_malformed_times": 1,
        "n_missing_times": 1,
    }
    with pytest.raises(ValueError, match="malformed"):
        run_hourly_traffic(spark, log_path, output_dir, strict=True)


def test_missing_scores_are_read_as_null(spark, tmp_path):
    (tmp_path / "scores.csv").write_text("id,score\n1,0.25\n2,\n3,NaN\n4,failed\n")
    assert [score for (score,) in read_scores(spark, tmp_path).collect()] == [
        0.25,
        None,
        None,
        None,
    ]


def test_score_profile_fails_on_missing_input_or_column(spark, tiny_shop, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_score_profile(spark, tmp_path / "scores.csv")
    (tmp_path / "scores.csv").write_text("user_id,SCORE\n1,0.5\n")
    for path in (tmp_path / "scores.csv", tiny_shop / "behavior_log.parquet"):
        with pytest.raises(ValueError, match="lacks the columns: score"):
            run_score_profile(spark, path)
