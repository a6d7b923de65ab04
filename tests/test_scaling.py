"""Check that physical plans scale to large inputs and that the large-input code paths return the same results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from cartcast import MAIN
from cartcast.jobs import JOBS
from cartcast.operators import lookup
from cartcast.operators.catalog import Catalog
from cartcast.operators.events import ParsedLog
from cartcast.operators.features import candidate_pairs, labelled_pairs
from cartcast.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    TASK_ROWS_SETTING,
    repartition_by_key,
    fits_broadcast,
    lookup_join,
    prefilter,
)
from cartcast.operators.windows import prediction_days
from cartcast.plans import feature_tables
from cartcast.plans.common import open_log
from tests.support import assert_matches_sql, collect_sorted, session_settings
from tests.test_jobs_match_sql import STATEMENTS

LARGE_SCALE_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "clean_behavior_log",
        "training_features",
        "recommend_from_scores",
        "fusion_backtest",
        "top_items_per_user",
        "user_item_context",
        "csv_file_audit",
        "ingest_catalog_csv",
        "stream_clean_feed",
        "stream_recommendation_hits",
    ],
)
def test_results_match_sql_with_broadcast_disabled(spark, odd_shop, job):
    with session_settings(spark, LARGE_SCALE_CONF):
        assert_matches_sql(JOBS[job](spark, odd_shop), odd_shop, STATEMENTS[job])


def test_shuffle_lookup_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(90_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS item_id"
    )
    lookup_df = spark.range(4000).selectExpr("id AS item_id", "id + 1 AS category")
    with session_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = lookup_join(skewed_df, lookup_df, ["item_id"], "left")
        partition_sizes = collect_sorted(
            joined_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count(),
            "count",
        )
        assert max(partition_sizes)[0] < 9_000
        expected_df = skewed_df.join(lookup_df, "item_id", "left")
        assert (
            joined_df.count() == 90_000 and joined_df.exceptAll(expected_df).isEmpty()
        )


def test_catalog_join_salts_item_skewed_only_on_last_day(spark):
    month_df = spark.range(3_000_000).selectExpr(
        "id", "if(id < 9000 AND id % 3 = 0, 0, id) AS item_id"
    )
    catalog_df = spark.range(100).selectExpr(
        "id AS line_no", "id AS item_id", "id AS item_category"
    )
    with session_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = Catalog(catalog_df, month_df).flag(month_df.where("id < 9000"))
        partition_sizes = collect_sorted(
            joined_df.groupBy(spark_partition_id()).agg(
                count("*"), F.max("in_catalog")
            ),
            "count(1)",
        )
    assert max(partition_sizes)[0] < 900


def test_fits_broadcast_accounts_for_variable_length_columns(spark):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert fits_broadcast(
            spark.range(10).selectExpr("'short' AS name", "array('a') AS names")
        )
        assert not fits_broadcast(
            spark.range(10).selectExpr("repeat('x', 1000) AS name")
        )
        assert not fits_broadcast(
            spark.range(10).selectExpr("array_repeat('', 1000) AS names")
        )
        assert not fits_broadcast(spark.range(1000))


def test_all_windows_share_one_scan_and_one_shuffle(spark, month_shop, plan_of):
    plan = plan_of(labelled_pairs(open_log(spark, month_shop), MAIN))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert (
        "ReadSchema: struct<user_id:bigint,item_id:bigint,behavior_type:int,time_text:string>"
        in plan
    )


def test_large_catalog_is_joined_before_feature_aggregation(
    spark, odd_shop, plan_of, monkeypatch
):
    monkeypatch.setattr(feature_tables, "write_partitioned", lambda df, *_: df)
    with session_settings(spark, LARGE_SCALE_CONF | {TASK_ROWS_SETTING: "20"}):
        features_df = JOBS["training_features"](spark, odd_shop)
        plan = plan_of(features_df)
        assert plan.index("partial_count") < plan.index("SortMergeJoin")
        assert_matches_sql(features_df, odd_shop, STATEMENTS["training_features"])


@pytest.mark.parametrize(
    "job",
    [
        "training_features",
        "single_window_features",
        "prediction_candidates",
        "user_item_context",
        "category_conversion",
    ],
)
def test_hot_key_detection_does_not_recompute_pairs(
    spark, odd_shop, plan_of, monkeypatch, job
):
    plans, original_join = [], lookup.salted_join

    def salted_join_spy(df, lookup_df, join_key, how, traffic_df):
        plans.append(plan_of(traffic_df))
        return original_join(df, lookup_df, join_key, how, traffic_df)

    monkeypatch.setattr(lookup, "salted_join", salted_join_spy)
    with session_settings(spark, LARGE_SCALE_CONF):
        assert_matches_sql(JOBS[job](spark, odd_shop), odd_shop, STATEMENTS[job])
    assert "Exchange hashpartitioning" not in plans[0]


@pytest.mark.parametrize(
    "key, n_shuffles", [("id % 50000", 1), ("if(id % 3 = 0, 0, id)", 2)]
)
def test_repartition_by_key_balances_partitions_even_with_skew(
    spark, plan_of, key, n_shuffles
):
    df = spark.range(100_000, numPartitions=32).selectExpr(f"{key} AS key")
    with session_settings(spark, {TASK_ROWS_SETTING: "5000"}):
        repartitioned_df = repartition_by_key(df, ["key"])
    assert (
        max(
            collect_sorted(
                repartitioned_df.groupBy(spark_partition_id()).count(), "count"
            )
        )[0]
        < 10_000
    )
    assert (
        plan_of(repartitioned_df.groupBy("key").count()).count("Exchange") == n_shuffles
    )
    assert collect_sorted(repartitioned_df.groupBy("key").count()) == collect_sorted(
        df.groupBy("key").count()
    )


def test_prediction_window_filter_is_pushed_down(spark, month_shop, plan_of):
    (filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]",
        plan_of(candidate_pairs(open_log(spark, month_shop), MAIN)),
    )
    assert re.findall(r"StringStartsWith\(time_text,(\S+) \)", filters) == [
        "2014-12-17",
        "2014-12-18",
    ]


def test_prefilter_applies_semi_join_before_feature_aggregation(
    spark, odd_shop, plan_of
):
    log = open_log(spark, odd_shop)
    keys_df = spark.range(2, 3).selectExpr("id AS user_id", "id + 9 AS item_id")

    def build_candidates():
        return candidate_pairs(
            ParsedLog(prefilter(log.events(), keys_df)), MAIN, prediction_days(log)
        )

    plan = plan_of(build_candidates())
    unfiltered_df = candidate_pairs(log, MAIN)
    assert plan.index("partial_count") < plan.index("LeftSemi")
    expected = collect_sorted(unfiltered_df.where("user_id = 2 AND item_id = 11"))
    assert collect_sorted(build_candidates()) == expected != []
    with session_settings(spark, LARGE_SCALE_CONF):
        assert collect_sorted(build_candidates()) == expected


def test_top_items_apply_window_group_limit_before_shuffle(spark, month_shop, plan_of):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(JOBS["top_items_per_user"](spark, month_shop)),
    )


def test_top_items_match_sql_without_window_group_limit(spark, odd_shop):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "1"}
    ):
        assert_matches_sql(
            JOBS["top_items_per_user"](spark, odd_shop),
            odd_shop,
            STATEMENTS["top_items_per_user"],
        )


@pytest.mark.parametrize(
    "job",
    [
        "f1_curve",
        "walk_forward_thresholds",
        "fusion_backtest",
        "selection_funnel",
        "log_summary",
        "traffic_by_day_and_hour",
        "window_length_comparison",
        "csv_file_audit",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, odd_shop, plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow",
        plan_of(JOBS[job](spark, odd_shop)),
    )
