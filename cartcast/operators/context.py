"""Context features for user-item pairs: user, item and category activity within each window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cartcast.columns import PAIR_WINDOW_KEY
from cartcast.operators.lookup import lookup_join, salted_join
from cartcast.sources.sinks import checkpoint_df

_COUNT_COLUMNS = ["user_items", "item_users", "category_users", "user_category_items"]
_BUY_COLUMNS = ["user_buys", "item_buys", "category_buys", "user_category_buys"]


def with_context_features(pairs: DataFrame) -> DataFrame:
    """Compute user, item and category context features for materialized ``pairs``.

    Expects one row per pair and label day, with ``item_category`` and ``buy_cnt``. Each level is rolled up from
    the finer grain below it, so distinct counts reduce to row counts. User and category aggregates are combined
    at the user-category grain, so the pairs need only two joins, both salted.
    """
    item_key = ["label_day", "item_id"]
    category_key = ["label_day", "item_category"]
    user_category_key = [*category_key, "user_id"]
    item_stats = pairs.groupBy(*item_key).agg(
        expr("count(*) AS item_users"), expr("sum(buy_cnt) AS item_buys")
    )
    # Window partitions stay small: one row per category for each user, even for a crawler that visits many items.
    user_window = Window.partitionBy("label_day", "user_id")
    user_stats = checkpoint_df(
        pairs.groupBy(*user_category_key)
        .agg(
            expr("count(*) AS user_category_items"),
            expr("sum(buy_cnt) AS user_category_buys"),
        )
        .withColumn("user_items", F.sum("user_category_items").over(user_window))
        .withColumn("user_buys", F.sum("user_category_buys").over(user_window))
    )
    category_stats = user_stats.groupBy(*category_key).agg(
        expr("count(*) AS category_users"),
        expr("sum(user_category_buys) AS category_buys"),
    )
    user_stats = lookup_join(
        user_stats, checkpoint_df(category_stats), category_key, "inner"
    )
    joined_df = salted_join(
        salted_join(pairs, item_stats, item_key, "inner"),
        user_stats,
        user_category_key,
        "inner",
        traffic=pairs,
    )
    return joined_df.select(
        *PAIR_WINDOW_KEY, "item_category", *_COUNT_COLUMNS, *_BUY_COLUMNS
    )
