"""Check that jobs reading the clean log match the raw-log results and scan only the date partitions they need."""

import pytest

from cartcast.jobs import JOBS
from cartcast.operators.events import RawLog
from cartcast.plans.cleaning import clean_behavior_log
from tests.shops import day, make_edge_case_tables, write_rows
from tests.support import QUICK_MAIN, assert_matches_sql, read_submitted_pairs
from tests.test_jobs_match_sql import STATEMENTS


def write_clean_log(spark, odd_shop, output_dir):
    clean_behavior_log(spark, odd_shop, output_dir)
    for table in ("item_catalog", "pair_scores"):
        write_rows(
            output_dir / f"{table}.parquet", table, make_edge_case_tables()[table]
        )
    return output_dir


@pytest.fixture(scope="module")
def damaged_history(spark, odd_shop, tmp_path_factory):
    """The cleaned edge-case dataset with the December 1-10 partitions corrupted so that reading them fails."""
    data_dir = write_clean_log(spark, odd_shop, tmp_path_factory.mktemp("clean_shop"))
    for day_of_month in range(1, 11):
        for file in (data_dir / "clean_log" / f"event_date={day(day_of_month)}").glob(
            "*.parquet"
        ):
            file.write_bytes(b"not Parquet")
    return data_dir


@pytest.mark.parametrize(
    "job", ["cart_rescue_submission", "prediction_candidates", "selection_funnel"]
)
def test_next_day_jobs_prune_older_partitions(spark, odd_shop, damaged_history, job):
    assert_matches_sql(JOBS[job](spark, damaged_history), odd_shop, STATEMENTS[job])


def test_recommend_next_day_gives_same_pairs_for_raw_and_clean_logs(
    spark, odd_shop, tmp_path
):
    for name, data_dir in {
        "raw": odd_shop,
        "clean": write_clean_log(spark, odd_shop, tmp_path / "shop"),
    }.items():
        JOBS["recommend_next_day"](
            spark, data_dir, tmp_path / name, QUICK_MAIN.with_trees(n_trees=1)
        )
    assert (
        read_submitted_pairs(tmp_path / "clean")
        == read_submitted_pairs(tmp_path / "raw")
        != []
    )


def test_single_window_features_does_not_count_full_log(spark, odd_shop, monkeypatch):
    monkeypatch.setattr(
        RawLog, "totals", property(lambda _: pytest.fail("the whole log was counted"))
    )
    assert_matches_sql(
        JOBS["single_window_features"](spark, odd_shop),
        odd_shop,
        STATEMENTS["single_window_features"],
    )
