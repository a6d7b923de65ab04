"""Select recommendations from scored candidates using the score rule, the cart rule and the catalogue filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number

from cartcast.columns import PAIR_KEY, PAIR_WINDOW_KEY
from cartcast.functions.behavior import BUY, CART, has_code
from cartcast.functions.metrics import ratio_or_zero
from cartcast.operators.catalog import Catalog
from cartcast.runtime import shuffle_partitions


def select_cart_recommendations(events: DataFrame) -> DataFrame:
    """Apply the cart rule: return one row per cart event, predicting that the pair is bought the next day."""
    return events.filter(has_code(CART)).selectExpr(
        "date_add(event_date, 1) AS label_day", *PAIR_KEY
    )


def select_purchases(events: DataFrame) -> DataFrame:
    """Return the ground truth: one row per buy event, with its label day, pair key and ``event_time``."""
    return events.filter(has_code(BUY)).selectExpr(
        "event_date AS label_day", *PAIR_KEY, "event_time"
    )


def mark_recommended(
    candidates: DataFrame, threshold: float, catalog: Catalog
) -> DataFrame:
    """Flag candidates as ``recommended`` if they reach the threshold or were carted on the last day.

    A carted pair qualifies even if it was already bought or has no score. Only pairs that are also
    ``in_catalog`` may be published.
    """
    decisions = candidates.selectExpr(
        *PAIR_WINDOW_KEY,
        "last_day_cart_cnt > 0 AS carted",
        "score",
        f"{threshold}D AS threshold",
    ).withColumn("recommended", expr("coalesce(score >= threshold, false) OR carted"))
    return catalog.flag(decisions)


def select_final_pairs(decisions: DataFrame) -> DataFrame:
    return decisions.filter("recommended AND in_catalog")


def compute_selection_funnel(decisions: DataFrame) -> DataFrame:
    """Count the candidates passing each rule, in a single row. Only ``n_final`` applies the catalogue filter."""
    return decisions.selectExpr(
        "count(*) AS n_candidates",
        "count_if(score IS NULL) AS n_unscored",
        "count_if(score >= threshold) AS n_model",
        "count_if(carted) AS n_rescue",
        "count_if(recommended) AS n_union",
        "count_if(recommended AND in_catalog) AS n_final",
    )


def as_signals(
    df: DataFrame,
    by_score: str = "false",
    by_cart: str = "false",
    bought: str = "false",
) -> DataFrame:
    """Select the label day and pair key, with recommendation and purchase flags from the given SQL conditions."""
    return df.selectExpr(
        *PAIR_WINDOW_KEY,
        f"{by_score} AS by_score",
        f"{by_cart} AS by_cart",
        f"{bought} AS bought",
    )


def compare_strategies(
    days: DataFrame, signals: DataFrame, catalog: Catalog
) -> DataFrame:
    """Evaluate the score rule, the cart rule and their union against purchases for each ``label_day`` in ``days``.

    A pair may have any number of rows in ``signals``. Only catalogue items count, and recall is measured against
    all their purchases, including those of previously unseen pairs.
    """
    flags = [
        expr(f"bool_or({flag}) AS {flag}") for flag in ("by_score", "by_cart", "bought")
    ]
    pairs = signals.groupBy(*PAIR_WINDOW_KEY).agg(*flags)
    strategies = {
        "score": "by_score",
        "cart": "by_cart",
        "union": "(by_score OR by_cart)",
    }
    counts = (
        catalog.restrict(pairs)
        .groupBy("label_day")
        .agg(
            expr("count_if(bought) AS n_bought"),
            *(
                expr(f"count_if({condition}) AS {name}_picked")
                for name, condition in strategies.items()
            ),
            *(
                expr(f"count_if({condition} AND bought) AS {name}_hit")
                for name, condition in strategies.items()
            ),
        )
    )
    stack_args = ", ".join(
        f"'{name}', {name}_picked, {name}_hit" for name in strategies
    )
    return (
        days.join(counts, "label_day", "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"stack({len(strategies)}, {stack_args}) AS (strategy, n_picked, n_hit)",
        )
        .select(
            "label_day",
            "strategy",
            "n_picked",
            "n_bought",
            "n_hit",
            ratio_or_zero("n_hit", "n_picked").alias("hit_rate"),
            ratio_or_zero("n_hit", "n_bought").alias("recall"),
            ratio_or_zero("2 * n_hit", "n_picked + n_bought").alias("f1"),
        )
    )


def top_k_per_user(scored: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` pairs by score with their ``item_rank``, breaking ties by lowest item id.

    Up to the window group limit threshold, Spark prunes each user's rows per task before the shuffle, which avoids
    skew from users such as crawlers. For a larger ``k``, rows are first pruned within salted groups.
    """

    def keep_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc("score"), "item_id")
        )
        return df.withColumn("item_rank", rank).filter(col("item_rank") <= k)

    spark = scored.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        scored = keep_top_k(
            scored, "user_id", pmod(F.hash("item_id"), lit(shuffle_partitions(spark)))
        )
    return keep_top_k(scored, "user_id")
