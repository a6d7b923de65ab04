"""Exact order statistics (percentiles, AUC, distribution distance) that never sort a group in one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    percentile_approx,
    stddev_samp,
    when,
)

from cartcast.functions.metrics import sum_columns
from cartcast.runtime import limit_sketch_partitions
from cartcast.sources.sinks import checkpoint_df

# Fraction of values kept on each side of an approximate percentile: ten times the sketch's maximum error.
_PERCENTILE_BAND_MARGIN = 0.001
_SKETCH_ACCURACY = 10_000


def running_totals(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    weights: Sequence[str],
) -> DataFrame:
    """Compute cumulative weights per group and distinct value. Group columns must be non-null and low-cardinality.

    Each weight column ``w`` is summed for the value itself, as ``w_below`` over the group's lower values and as
    ``w_total`` over the whole group. Ties are aggregated before the shuffle. The distinct values are then
    range-partitioned and summed in parallel, and only the partition totals are accumulated sequentially.
    """
    value_totals = df.groupBy(*group_columns, value_column).agg(*sum_columns(*weights))
    # Range boundaries are sampled, so checkpoint to ensure both consumers see the same partitioning.
    partitioned_df = checkpoint_df(
        value_totals.repartitionByRange(*group_columns, value_column).selectExpr(
            "*", "spark_partition_id() AS range_no", "true AS everything"
        )
    )
    group_key = list(group_columns) or ["everything"]
    group_window = Window.partitionBy(*group_key)
    preceding_ranges = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy(*group_key, "range_no")
        .agg(*sum_columns(*weights))
        .select(
            *group_key,
            "range_no",
            *(
                F.sum(weight).over(preceding_ranges).alias(f"{weight}_offset")
                for weight in weights
            ),
            *(
                F.sum(weight).over(group_window).alias(f"{weight}_total")
                for weight in weights
            ),
        )
    )
    preceding_values = (
        Window.partitionBy(*group_key, "range_no")
        .orderBy(value_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Safe to broadcast: the offsets have at most as many rows as groups plus shuffle partitions.
    return (
        partitioned_df.join(broadcast(offsets), [*group_key, "range_no"])
        .withColumns(
            {
                f"{weight}_inside": F.sum(weight).over(preceding_values)
                for weight in weights
            }
        )
        .selectExpr(
            *group_columns,
            value_column,
            *weights,
            *(
                f"nvl({weight}_offset, 0) + nvl({weight}_inside, 0) AS {weight}_below"
                for weight in weights
            ),
            *(f"{weight}_total" for weight in weights),
        )
    )


def describe_by_group(
    df: DataFrame, group_columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated percentiles of ``value`` with frequency ``n``."""
    weighted_df = df.withColumn("mass", expr("n * value"))
    return (
        running_totals(weighted_df, group_columns, "value", ["n", "mass"])
        .groupBy(*group_columns)
        .agg(
            expr("coalesce(sum(n), 0) AS count"),
            expr("max(mass_total / n_total) AS mean"),
            expr(
                "sqrt(try_divide(sum(n * pow(value - mass_total / n_total, 2)), sum(n) - 1)) AS std"
            ),
            expr("min(value) AS min"),
            *(
                expr(f"{_percentile_sql(percentile)} AS p{percentile}")
                for percentile in percentiles
            ),
            expr("max(value) AS max"),
        )
    )


def describe_column(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute ``describe_by_group`` statistics for one high-cardinality column, shuffling few of its values.

    A first pass computes the summary statistics and a band around each approximate percentile. Values outside
    the bands are clamped to just beyond a band edge and aggregated, which preserves ranks within the bands.
    Exact counts verify that each band contains the two values its percentile interpolates between. If not,
    all values are ranked as a fallback.
    """
    edge_quantiles = [
        min(max(percentile / 100 + sign * _PERCENTILE_BAND_MARGIN, 0.0), 1.0)
        for percentile in sorted(percentiles)
        for sign in (-1, 1)
    ]
    agg_funcs = {"mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}
    (summary,) = (
        limit_sketch_partitions(df)
        .agg(
            count("*").alias("n"),
            percentile_approx("value", edge_quantiles, _SKETCH_ACCURACY).alias("edges"),
            *(agg_func("value").alias(name) for name, agg_func in agg_funcs.items()),
        )
        .collect()
    )
    value_counts = df.selectExpr("value", "1L AS n")
    # On small inputs, a band would rarely contain both values needed to interpolate its percentile.
    if summary.n * _PERCENTILE_BAND_MARGIN >= 10:
        bands = dict(
            zip(sorted(percentiles), zip(summary.edges[::2], summary.edges[1::2]))
        )
        clamped_value = lit(math.nextafter(summary.edges[-1], math.inf))
        for low, high in reversed(bands.values()):
            just_below = lit(math.nextafter(low, -math.inf))
            clamped_value = when(
                col("value") <= high, greatest("value", just_below)
            ).otherwise(clamped_value)
        clamped_counts = checkpoint_df(
            value_counts.groupBy(clamped_value.alias("value")).agg(*sum_columns("n"))
        )
        if _bands_cover_percentiles(clamped_counts, bands, summary.n):
            value_counts = clamped_counts
    stats_df = describe_by_group(value_counts, [], percentiles)
    return stats_df.withColumns(
        {name: lit(summary[name]).cast("double") for name in agg_funcs}
    )


def compute_ranking_metrics(
    outcomes: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute class counts, AUC (ties count half) and average precision from ``score``, ``pos_n`` and ``neg_n``."""
    true_positives = "(pos_n_total - pos_n_below)"
    false_positives = "(neg_n_total - neg_n_below)"
    return (
        running_totals(outcomes, group_columns, "score", ["pos_n", "neg_n"])
        .groupBy(*group_columns)
        .agg(
            *sum_columns("pos_n", "neg_n"),
            expr(
                "try_divide(sum(pos_n * (neg_n_below + neg_n / 2)), double(sum(pos_n)) * sum(neg_n)) AS auc"
            ),
            expr(
                f"try_divide(sum(pos_n * ({true_positives} / ({true_positives} + {false_positives}))), sum(pos_n))"
                " AS average_precision"
            ),
        )
    )


def compare_distributions(
    df: DataFrame, group_columns: Sequence[str], left_weight: str, right_weight: str
) -> DataFrame:
    """Compute the means of two weighted distributions of ``value`` and their Kolmogorov-Smirnov ``distance``."""

    def cdf_sql(weight: str) -> str:
        return f"try_divide({weight}_below + {weight}, {weight}_total)"

    return (
        running_totals(df, group_columns, "value", [left_weight, right_weight])
        .groupBy(*group_columns)
        .agg(
            *(
                expr(
                    f"try_divide(sum({weight} * value), sum({weight})) AS {weight}_mean"
                )
                for weight in (left_weight, right_weight)
            ),
            expr(
                f"max(abs({cdf_sql(left_weight)} - {cdf_sql(right_weight)})) AS distance"
            ),
        )
    )


def _bands_cover_percentiles(
    value_counts: DataFrame, bands: Mapping[int, tuple[float, float]], n_values: int
) -> bool:
    """Return whether each band contains the values ranked on both sides of its percentile's position."""

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    value, checks = col("value"), []
    for percentile, (low, high) in bands.items():
        position = percentile * (n_values - 1)
        checks.append(
            (100 * count_where(value < low) <= position)
            & (100 * count_where(value <= high) > position + 99)
        )
    return all(value_counts.agg(*checks).first())


def _percentile_sql(percentile: int) -> str:
    """Build SQL to interpolate at position ``percentile / 100 * (count - 1)``, scaled by 100 for integer math."""
    position = f"{percentile} * (n_total - 1)"
    lower = f"max(if(100 * n_below <= {position}, value, NULL))"
    upper = f"max(if(100 * n_below <= {position} + 99, value, NULL))"
    return f"{lower} + ({upper} - {lower}) * (max({position} % 100) / 100)"
