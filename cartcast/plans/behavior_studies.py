"""Analyses supporting the method's manually chosen weights, cart rule and window length."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead

from cartcast.columns import COUNT_COLUMNS, PAIR_KEY
from cartcast.functions.behavior import (
    BUY,
    CART,
    BEHAVIOR_CODES,
    behavior_counts,
    cart_ratio,
    event_weight,
)
from cartcast.functions.metrics import sum_columns
from cartcast.functions.times import hours_until
from cartcast.operators.features import labelled_pairs
from cartcast.plans.common import open_catalog, open_log
from cartcast.settings import MAIN, Settings
from cartcast.sources.locations import PathName
from cartcast.sources.sinks import checkpoint_df


def behavior_weight_estimates(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Estimate each behaviour type's weight as purchases per event, alongside its fixed weight."""
    stack_args = ", ".join(
        f"{code}, {name}_cnt" for name, code in BEHAVIOR_CODES.items()
    )
    return (
        open_log(spark, data_dir)
        .events()
        .agg(*behavior_counts())
        .selectExpr(
            f"stack({len(BEHAVIOR_CODES)}, {stack_args}) AS (behavior_type, n_events)",
            "buy_cnt",
        )
        .selectExpr(
            "behavior_type",
            "n_events",
            "try_divide(buy_cnt, n_events) AS estimated_weight",
        )
        .withColumn("fixed_weight", event_weight(settings.weights))
    )


def category_conversion(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Compute view-to-cart and user-to-buyer conversion rates per catalogue category."""
    log = open_log(spark, data_dir)
    pairs = log.events().groupBy(*PAIR_KEY).agg(*behavior_counts())
    return (
        open_catalog(spark, data_dir, log.rows)
        .categorise(pairs, log.rows)
        .groupBy("item_category")
        .agg(
            *sum_columns(*COUNT_COLUMNS),
            expr("count(DISTINCT item_id) AS n_items"),
            expr("count(DISTINCT user_id) AS n_users"),
            expr("count(DISTINCT user_id) FILTER (WHERE buy_cnt > 0) AS n_buyers"),
        )
        .withColumns(
            {"cart_ratio": cart_ratio(), "buyer_rate": expr("n_buyers / n_users")}
        )
    )


def cart_to_buy_lag(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Count purchases by days since the pair's latest cart event, using -1 for those with no prior cart event."""
    # Aggregate to one row per pair and hour, so the log's time span bounds the as-of lookup's per-pair sort.
    events = open_log(spark, data_dir).only(CART, BUY).events()
    hourly_counts = events.groupBy(*PAIR_KEY, "event_time").agg(*behavior_counts())
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("event_time")
    lag_hours = hours_until("event_time", "cart_time")
    lags = checkpoint_df(
        hourly_counts.withColumn(
            "cart_time",
            expr("max(if(cart_cnt > 0, event_time, NULL))").over(pair_window),
        )
        .filter("buy_cnt > 0")
        .groupBy(
            expr(
                "coalesce(datediff(date(event_time), date(cart_time)), -1) AS lag_days"
            )
        )
        .agg(
            F.sum("buy_cnt").alias("n_buys"),
            F.sum(lag_hours * col("buy_cnt")).alias("hours"),
        )
    )
    total_buys = lags.agg(F.sum("n_buys")).scalar()
    return lags.select(
        "lag_days",
        "n_buys",
        (col("n_buys") / total_buys).alias("share"),
        expr("hours / n_buys AS mean_hours"),
    )


def window_length_comparison(
    spark: SparkSession, data_dir: PathName, lengths: Sequence[int] = (1, 2, 3, 7)
) -> DataFrame:
    """Compute the candidate pair count and purchase coverage for each look-back length.

    All lengths are evaluated on the label days valid for the longest. Windows are not materialised: each active day
    of a pair accounts for the label days whose window includes it, up to the pair's next active day.
    """
    log = open_log(spark, data_dir)
    first_label_day = f"date_add(DATE '{log.first_day or date.min}', {max(lengths)})"
    last_label_day = f"DATE '{log.last_day or date.min}'"
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("event_date")
    active_days = (
        log.events(log.days)
        .groupBy(*PAIR_KEY, "event_date")
        .agg(
            expr(
                f"bool_or(behavior_type = {BUY}) AND event_date >= {first_label_day} AS bought"
            )
        )
        .withColumn("previous_day", lag("event_date").over(pair_window))
        .withColumn("next_day", lead("event_date").over(pair_window))
    )

    def build_metrics_expr(length: int) -> str:
        range_start = f"greatest(date_add(event_date, 1), {first_label_day})"
        range_end = f"least(date_add(event_date, {length}), next_day, {last_label_day})"
        return f"""struct(
            {length} AS window_days,
            coalesce(sum(greatest(datediff({range_end}, {range_start}) + 1, 0)), 0) AS n_pairs,
            count_if(bought) AS n_bought,
            count_if(bought AND datediff(event_date, previous_day) <= {length}) AS pos_n)"""

    return (
        active_days.selectExpr(
            f"array({', '.join(map(build_metrics_expr, lengths))}) AS by_length"
        )
        .selectExpr("inline(by_length)")
        .selectExpr(
            "*",
            "try_divide(pos_n, n_pairs) AS positive_rate",
            "try_divide(pos_n, n_bought) AS coverage",
        )
    )


def purchase_rate_by_recency(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Compute the next-day purchase rate by hours since a pair's last event and by its last-day cart state."""
    cart_state = "CASE WHEN last_day_cart_cnt = 0 THEN 'none' WHEN last_day_buy_cnt > 0 THEN 'bought' ELSE 'open' END"
    return (
        labelled_pairs(open_log(spark, data_dir), settings)
        .selectExpr(
            "int(hours_to_pred) AS hours_to_pred",
            f"{cart_state} AS cart_state",
            "label",
        )
        .groupBy("hours_to_pred", "cart_state")
        .agg(expr("count(*) AS n_pairs"), expr("sum(label) AS pos_n"))
        .withColumn("buy_rate", expr("pos_n / n_pairs"))
    )
