from datetime import datetime

import pytest

from cartcast.columns import PAIR_KEY
from cartcast.operators.event_store import split_delivery_batches
from cartcast.plans import incremental
from cartcast.plans.feature_tables import training_features
from cartcast.plans.feature_tables_sql import TRAINING_FEATURES
from cartcast.plans.incremental import (
    append_feed_to_log,
    daily_recommendation_refresh,
    recover_quarantined_events,
    upsert_features_from_feed,
)
from cartcast.plans.incremental_sql import (
    FEATURE_CHANGES,
    RECOVERED_EVENTS,
    STORED_LOG_BY_DAY,
)
from cartcast.plans.recommendation import recommend_next_day
from cartcast.sources.partitioned import AppendOnlyTable, UpdatableTable
from cartcast.sources.tables import read_table
from tests.shops import INVALID_EVENTS, day, make_edge_case_tables, write_dataset
from tests.support import (
    QUICK_MAIN,
    Stopped,
    assert_matches_sql,
    get_file_mtimes,
    load_report,
    collect_sorted,
    stopped_at,
    read_submitted_pairs,
)

TWO_TREES = QUICK_MAIN.with_trees(n_trees=2)


@pytest.fixture(scope="module")
def log_only_shop(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("log_only"),
        **make_edge_case_tables() | {"behavior_feed": []},
    )


@pytest.fixture(scope="module")
def merged_shop(tmp_path_factory):
    """The edge-case dataset with its deduplicated feed merged into the behavior log."""
    tables = make_edge_case_tables()
    log = tables["behavior_log"] + [
        record[2:] for record in set(tables["behavior_feed"])
    ]
    return write_dataset(
        tmp_path_factory.mktemp("merged"),
        behavior_log=log,
        item_catalog=tables["item_catalog"],
    )


@pytest.mark.parametrize("n_batches", [1, 7])
def test_batches_contain_each_delivery_exactly_once(spark, odd_shop, n_batches):
    feed_df = read_table(spark, odd_shop, "behavior_feed")
    batches = [
        collect_sorted(batch_df, "record_id")
        for batch_df in split_delivery_batches(feed_df, n_batches)
    ]
    assert len(batches) == n_batches and all(batches)
    assert sorted(row for batch in batches for row in batch) == collect_sorted(
        feed_df, "record_id"
    )


def test_append_is_idempotent_after_partial_write(
    spark, odd_shop, log_only_shop, tmp_path
):
    append_feed_to_log(spark, log_only_shop, tmp_path)
    unaffected_partition = tmp_path / "events" / "event_date=2014-03-10"
    mtimes_before = get_file_mtimes(unaffected_partition)
    original_put = AppendOnlyTable.put

    def put_partial_then_crash(table, df, load_id):
        original_put(table, df.filter("record_id % 2 = 0"), load_id)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(AppendOnlyTable, "put", put_partial_then_crash)
        append_feed_to_log(spark, odd_shop, tmp_path)
    for n_batches in (3, 1):
        assert_matches_sql(
            append_feed_to_log(spark, odd_shop, tmp_path, n_batches),
            odd_shop,
            STORED_LOG_BY_DAY,
        )
    assert mtimes_before and get_file_mtimes(unaffected_partition) == mtimes_before
    quarantined = collect_sorted(
        spark.read.parquet(str(tmp_path / "quarantine")), "record_id"
    )
    assert len(quarantined) == len(set(quarantined)) == len(INVALID_EVENTS)


def test_upsert_matches_full_rebuild(
    spark, odd_shop, log_only_shop, merged_shop, tmp_path
):
    assert upsert_features_from_feed(spark, log_only_shop, tmp_path).isEmpty()
    table_dir = tmp_path / "features"
    mtimes_before = {
        partition.name: get_file_mtimes(partition)
        for partition in table_dir.glob("label_day=*")
    }
    with stopped_at(UpdatableTable, "replace_partitions"):
        upsert_features_from_feed(spark, odd_shop, tmp_path)
    n_changes = upsert_features_from_feed(spark, odd_shop, tmp_path).count()

    stored_df = spark.read.parquet(str(table_dir))
    assert collect_sorted(stored_df) == collect_sorted(
        training_features(spark, merged_shop), *stored_df.columns
    )
    report = load_report(tmp_path)
    assert report["n_inserted"] + report["n_updated"] == n_changes > 0
    unchanged = set(mtimes_before) - {
        f"label_day={changed_day}" for changed_day in report["changed_days"]
    }
    assert unchanged and all(
        get_file_mtimes(table_dir / name) == mtimes_before[name] for name in unchanged
    )

    mtimes_after = get_file_mtimes(table_dir)
    assert upsert_features_from_feed(spark, odd_shop, tmp_path).count() == n_changes
    assert get_file_mtimes(table_dir) == mtimes_after


@pytest.mark.parametrize(
    ("stop", "has_moved_on"),
    [
        ((UpdatableTable, "replace_partitions"), True),
        ((incremental, "report"), True),
        ((incremental, "report"), False),
    ],
    ids=[
        "before the swap, next feed",
        "after the swap, next feed",
        "after the swap, same feed",
    ],
)
def test_upsert_recovers_all_rows_and_changes_after_crash(
    spark, odd_shop, merged_shop, tmp_path, stop, has_moved_on
):
    feed = make_edge_case_tables()["behavior_feed"]
    latest = [record for record in feed if (record[-1] or "").startswith(str(day(13)))]
    feeds = (
        ([record for record in feed if record not in latest], latest)
        if has_moved_on
        else (feed, feed)
    )
    first_dir, second_dir = (
        write_dataset(
            tmp_path / str(index),
            **make_edge_case_tables() | {"behavior_feed": records},
        )
        for index, records in enumerate(feeds)
    )
    with stopped_at(*stop):
        upsert_features_from_feed(spark, first_dir, tmp_path)
    assert_matches_sql(
        upsert_features_from_feed(spark, second_dir, tmp_path),
        odd_shop,
        FEATURE_CHANGES,
    )
    stored_df = spark.read.parquet(str(tmp_path / "features"))
    assert_matches_sql(
        stored_df,
        merged_shop,
        f"SELECT {', '.join(stored_df.columns)} FROM ({TRAINING_FEATURES})",
    )


def test_ingests_extended_log_and_rejects_truncated_log(spark, odd_shop, tmp_path):
    tables = make_edge_case_tables()
    truncated_dir = write_dataset(
        tmp_path / "shorter", **tables | {"behavior_log": tables["behavior_log"][:500]}
    )
    for job, statement in (
        (upsert_features_from_feed, FEATURE_CHANGES),
        (append_feed_to_log, STORED_LOG_BY_DAY),
    ):
        job(spark, truncated_dir, tmp_path / job.__name__)
        assert_matches_sql(
            job(spark, odd_shop, tmp_path / job.__name__), odd_shop, statement
        )
    with pytest.raises(ValueError, match="fewer rows"):
        append_feed_to_log(spark, truncated_dir, tmp_path / "append_feed_to_log")


@pytest.fixture(scope="module")
def miscoded_shop(tmp_path_factory):
    """The edge-case dataset before a log correction: same row count, but every cart event is logged as a view."""
    log = [
        (user, item, 1 if code == 3 else code, time)
        for user, item, code, time in make_edge_case_tables()["behavior_log"]
    ]
    return write_dataset(
        tmp_path_factory.mktemp("miscoded"),
        **make_edge_case_tables() | {"behavior_log": log},
    )


def test_corrected_log_with_same_row_count_refreshes_training_table(
    spark, odd_shop, miscoded_shop, tmp_path
):
    upsert_features_from_feed(spark, miscoded_shop, tmp_path)
    assert_matches_sql(
        upsert_features_from_feed(spark, odd_shop, tmp_path), odd_shop, FEATURE_CHANGES
    )


def test_corrected_log_with_same_row_count_invalidates_daily_run(
    spark, odd_shop, miscoded_shop, merged_shop, tmp_path
):
    stale = collect_sorted(
        daily_recommendation_refresh(spark, miscoded_shop, tmp_path, TWO_TREES)
    )
    refreshed = collect_sorted(
        daily_recommendation_refresh(spark, odd_shop, tmp_path, TWO_TREES)
    )
    assert (
        refreshed
        == collect_sorted(recommend_next_day(spark, merged_shop, settings=TWO_TREES))
        != stale
    )


def test_quarantine_recovery_is_idempotent_after_crash(
    spark, odd_shop, log_only_shop, tmp_path
):
    append_feed_to_log(spark, odd_shop, tmp_path, n_batches=1)
    mtimes_before = {
        entry
        for entry in get_file_mtimes(tmp_path / "events").items()
        if entry[0].suffix == ".parquet"
    }
    n_clean = spark.read.parquet(str(tmp_path / "events")).count()
    with stopped_at(AppendOnlyTable, "replace_all"):
        recover_quarantined_events(spark, log_only_shop, tmp_path)
    for data_dir in (log_only_shop, odd_shop):
        assert_matches_sql(
            recover_quarantined_events(spark, data_dir, tmp_path),
            odd_shop,
            RECOVERED_EVENTS,
        )
        assert load_report(tmp_path) == {
            "n_clean": n_clean,
            "n_recovered": 4,
            "n_quarantined": 2 * len(INVALID_EVENTS) - 4,
        }
    assert spark.read.parquet(str(tmp_path / "events")).count() == n_clean + 4
    assert mtimes_before <= get_file_mtimes(tmp_path / "events").items()


def test_daily_refresh_is_resumable_idempotent_and_incremental(
    spark, odd_shop, merged_shop, tmp_path
):
    output_dir = tmp_path / "output"
    day_dir = output_dir / "days" / str(day(14))
    with stopped_at(incremental, "publish"):
        daily_recommendation_refresh(spark, odd_shop, output_dir, TWO_TREES)
    model_mtimes = get_file_mtimes(day_dir / "model")

    decisions_df = daily_recommendation_refresh(spark, odd_shop, output_dir, TWO_TREES)
    assert model_mtimes and get_file_mtimes(day_dir / "model") == model_mtimes
    expected = collect_sorted(
        recommend_next_day(spark, merged_shop, settings=TWO_TREES)
    )
    assert collect_sorted(decisions_df) == expected != []
    assert read_submitted_pairs(day_dir) == collect_sorted(
        decisions_df.filter("recommended"), *PAIR_KEY
    )

    day_mtimes = get_file_mtimes(day_dir)
    event_files = sorted((output_dir / "events").rglob("*.parquet"))
    assert (
        collect_sorted(
            daily_recommendation_refresh(spark, odd_shop, output_dir, TWO_TREES)
        )
        == expected
    )
    assert (
        get_file_mtimes(day_dir) == day_mtimes
        and sorted((output_dir / "events").rglob("*.parquet")) == event_files
    )

    even_items = [
        row
        for row in make_edge_case_tables()["item_catalog"]
        if row[1] is not None and row[1] % 2 == 0
    ]
    delisted_dir = write_dataset(
        tmp_path / "delisted", **make_edge_case_tables() | {"item_catalog": even_items}
    )
    still_listed = [row for row in expected if row[2] % 2 == 0]
    assert (
        collect_sorted(
            daily_recommendation_refresh(spark, delisted_dir, output_dir, TWO_TREES)
        )
        == still_listed
        != expected
    )
    assert get_file_mtimes(day_dir / "model") == model_mtimes
    day_mtimes = get_file_mtimes(day_dir)

    next_feed = [(10**6, datetime(2014, 12, 14, 9), 5, 12, 3, f"{day(14)} 09")]
    next_data_dir = write_dataset(
        tmp_path / "next", **make_edge_case_tables() | {"behavior_feed": next_feed}
    )
    daily_recommendation_refresh(spark, next_data_dir, output_dir, TWO_TREES)
    assert (5, 12) in read_submitted_pairs(
        output_dir / "days" / str(day(15))
    ) and get_file_mtimes(day_dir) == day_mtimes


def test_daily_refresh_scores_carted_pairs_higher_on_real_traffic(spark, month_shop):
    decisions_df = daily_recommendation_refresh(spark, month_shop, settings=TWO_TREES)
    mean_scores = dict(decisions_df.groupBy("carted").avg("score").collect())
    assert mean_scores[True] > mean_scores[False]
