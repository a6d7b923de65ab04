import pytest

from cartcast.plans.cleaning import behavior_quarantine, clean_behavior_log
from tests.shops import make_edge_case_tables
from tests.support import get_file_mtimes, load_report


def test_every_row_is_either_clean_or_quarantined(spark, odd_shop, tmp_path):
    n_clean = clean_behavior_log(spark, odd_shop, tmp_path).count()
    behavior_quarantine(spark, odd_shop, tmp_path)
    n_quarantined = spark.read.parquet(str(tmp_path / "quarantine")).count()
    n_rows = len(make_edge_case_tables()["behavior_log"])
    assert load_report(tmp_path) == {
        "n_rows": n_rows,
        "n_events": n_clean,
        "n_dropped": n_quarantined,
    }


def test_rerun_overwrites_all_date_partitions(spark, odd_shop, tiny_shop, tmp_path):
    clean_behavior_log(spark, odd_shop, tmp_path)
    assert clean_behavior_log(spark, tiny_shop, tmp_path).count() == 13
    partitions = sorted(
        path.name for path in (tmp_path / "clean_log").glob("event_date=*")
    )
    assert partitions == [
        f"event_date=2014-12-{day_num}" for day_num in (15, 16, 17, 18)
    ]


def test_strict_cleaning_fails_on_null_behavior_type_and_preserves_existing_table(
    spark, odd_shop, tiny_shop, tmp_path
):
    clean_behavior_log(spark, tiny_shop, tmp_path, strict=True)
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="behavior_type"):
        clean_behavior_log(spark, odd_shop, tmp_path, strict=True)
    assert get_file_mtimes(tmp_path) == mtimes_before
