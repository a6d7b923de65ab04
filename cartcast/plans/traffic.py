"""Traffic analysis: event volume over time, window cardinality and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from cartcast.columns import COUNT_COLUMNS
from cartcast.functions.behavior import behavior_counts, has_known_code
from cartcast.functions.metrics import sum_columns
from cartcast.functions.times import is_missing_time, is_on_days
from cartcast.operators.events import count_by_time
from cartcast.operators.features import explode_to_windows
from cartcast.operators.windows import build_calendar, training_days
from cartcast.plans.common import open_log
from cartcast.runtime import limit_sketch_partitions, create_local_df
from cartcast.settings import MAIN, Settings
from cartcast.sources.inputs import read_log_times
from cartcast.sources.locations import PathName, resolve_output_dir, write_report
from cartcast.sources.sinks import write_csv
from cartcast.sources.tables import table_path

# 2 ** 14 registers per HyperLogLog sketch give a standard error of about 0.8%.
_SKETCH_BITS = 14


def run_hourly_traffic(
    spark: SparkSession,
    log_path: PathName,
    output_dir: PathName | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count the rows of a CSV or Parquet log per hour of day and write the counts to ``<output>/hourly_counts``.

    Only the timestamp is used. Missing and malformed timestamps are reported; ``strict`` raises on malformed ones.
    """
    time_counts = count_by_time(read_log_times(spark, log_path), expr("count(*) AS n"))
    hourly_rows = (
        time_counts.groupBy(
            F.hour("event_time").alias("hour"),
            is_missing_time("time_text").alias("missing"),
        )
        .agg(*sum_columns("n"))
        .collect()
    )
    counts = {row.hour: row.n for row in hourly_rows if not row.missing}
    n_malformed = counts.pop(None, 0)
    if strict and n_malformed:
        raise ValueError(f"{n_malformed} rows of {log_path} have a malformed time")
    histogram = create_local_df(
        spark,
        "hour int, count bigint",
        ({"hour": hour, "count": counts[hour]} for hour in sorted(counts)),
    )
    output = resolve_output_dir(spark, output_dir)
    # There are at most 24 rows, so write a single sorted file.
    write_csv(
        histogram.coalesce(1).sortWithinPartitions("hour"), output / "hourly_counts"
    )
    n_missing = sum(row.n for row in hourly_rows if row.missing)
    write_report(
        output,
        n_hours=len(counts),
        n_malformed_times=n_malformed,
        n_missing_times=n_missing,
    )
    return histogram


def hourly_traffic_report(
    spark: SparkSession, data_dir: PathName, output_dir: PathName | None = None
) -> DataFrame:
    """Export a histogram of log rows by hour of day."""
    return run_hourly_traffic(spark, table_path(data_dir, "behavior_log"), output_dir)


def traffic_by_day_and_hour(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Count events by behaviour and distinct users for every hour of the log, to detect sale days and logging gaps."""
    log = open_log(spark, data_dir)
    hourly_counts = (
        log.events(log.days)
        .groupBy("event_time", "user_id")
        .agg(*behavior_counts(), count_if(~has_known_code()).alias("other_cnt"))
        .groupBy(
            expr("date(event_time) AS event_date"), expr("hour(event_time) AS hour")
        )
        .agg(*sum_columns(*COUNT_COLUMNS, "other_cnt"), expr("count(*) AS n_users"))
    )
    hour_spine = build_calendar(spark, log, "event_date").selectExpr(
        "*", "explode(sequence(0, 23)) AS hour"
    )
    return hour_spine.join(hourly_counts, ["event_date", "hour"], "left").fillna(0)


def approx_window_sizes(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Estimate each window's distinct users, items and pairs, to size a run before building features.

    HyperLogLog sketches are built once per day and merged per window, which avoids shuffling events.
    """
    log = open_log(spark, data_dir)
    sketch_keys = {
        "users": "user_id",
        "items": "item_id",
        "pairs": "xxhash64(user_id, item_id)",
    }
    daily_sketches = (
        limit_sketch_partitions(log.events(log.days))
        .groupBy("event_date")
        .agg(
            expr("count(*) AS n_events"),
            *(
                expr(f"hll_sketch_agg({key}, {_SKETCH_BITS}) AS {name}")
                for name, key in sketch_keys.items()
            ),
        )
    )
    return (
        explode_to_windows(daily_sketches, settings.window_days)
        .filter(is_on_days("label_day", training_days(log, settings)))
        .groupBy("label_day")
        .agg(
            *sum_columns("n_events"),
            *(
                expr(f"hll_sketch_estimate(hll_union_agg({name})) AS n_{name}")
                for name in sketch_keys
            ),
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: PathName, min_share: float = 0.002
) -> DataFrame:
    """Find users and items, such as crawlers and promotions, that account for at least ``min_share`` of events.

    A fixed-size frequent-items sketch finds candidate keys with no false negatives; only those are counted exactly.
    """
    events = open_log(spark, data_dir).events()
    ((users, items),) = (
        limit_sketch_partitions(events)
        .freqItems(["user_id", "item_id"], min_share * 0.9)
        .collect()
    )
    keys = events.selectExpr(
        f"stack(2, 'user', {_null_unless_in('user_id', users)}, 'item', {_null_unless_in('item_id', items)})"
        " AS (key_kind, key_id)"
    )
    # Non-candidate keys are grouped under null so they still count towards each key_kind's total.
    return (
        keys.groupBy("key_kind", "key_id")
        .agg(expr("count(*) AS n_events"))
        .withColumn("n_total", expr("sum(n_events) OVER (PARTITION BY key_kind)"))
        .filter(f"key_id IS NOT NULL AND n_events / n_total >= {min_share}D")
    )


def _null_unless_in(column: str, ids: list[int]) -> str:
    id_literals = ", ".join(f"{value}L" for value in ids) or "NULL"
    return f"if({column} IN ({id_literals}), {column}, NULL)"
