"""Class balancing: each window keeps all its positives and an exact quota of random negatives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    row_number,
    struct,
)

from cartcast.columns import PAIR_KEY
from cartcast.settings import Settings


def class_counts() -> list[Column]:
    """Return the aggregates ``pos_n`` and ``neg_n``, which count positive and negative rows."""
    return [expr("count_if(label = 1) AS pos_n"), expr("count_if(label = 0) AS neg_n")]


def negative_quota(settings: Settings) -> Column:
    """Return how many of a window's ``neg_n`` negatives to sample given ``pos_n``; all of them if ``pos_n`` is 0."""
    ratio = f"{settings.negative_ratios[-1]}D"
    for limit, tier_ratio in reversed(
        list(zip(settings.ratio_limits, settings.negative_ratios))
    ):
        ratio = f"if(pos_n < {limit}, {tier_ratio}D, {ratio})"
    return expr(f"if(pos_n = 0, neg_n, least(neg_n, floor(pos_n * {ratio})))")


def class_weight(class_n: str, other_n: str) -> Column:
    """Return the row weight that gives a class half of the total weight, or null unless both classes are present."""
    return expr(
        f"CASE WHEN {class_n} > 0 AND {other_n} > 0 THEN ({class_n} + {other_n}) / (2 * {class_n}) END"
    )


def with_draw(pairs: DataFrame, settings: Settings) -> DataFrame:
    """Add ``draw``, a seeded hash of each pair's key, unless the column already exists."""
    return (
        pairs
        if "draw" in pairs.columns
        else pairs.withColumn("draw", _seeded_hash(settings.seed, "sample"))
    )


def compute_bucket_bits(neg_n: int) -> int:
    """Choose ``bits`` so that the ``2 ** bits`` bucket count and the sorted bucket's size are about ``sqrt(neg_n)``."""
    return max(1, (neg_n.bit_length() + 1) // 2)


def mark_sample(
    pairs: DataFrame, settings: Settings, max_neg_n: int | None = None
) -> DataFrame:
    """Add ``in_sample`` to labelled pairs. The input is read three times, so it is best cached after ``with_draw``.

    The negatives with the lowest ``draw`` fill the quota, so the sample is deterministic across partitionings and
    retries. ``max_neg_n``, the most negatives in a window, only sizes the histogram and defaults to the row count.
    """
    hashed = with_draw(pairs, settings)
    cutoffs = _find_negative_cutoffs(
        hashed,
        settings,
        compute_bucket_bits(pairs.count() if max_neg_n is None else max_neg_n),
    )
    within_cutoff = coalesce(struct("draw", *PAIR_KEY) <= col("last_kept"), lit(False))
    # Safe to broadcast: with one row per window, the size is bounded by the number of days.
    return hashed.join(broadcast(cutoffs), "label_day", "left").select(
        *pairs.drop("draw").columns,
        (expr("label = 1") | within_cutoff).alias("in_sample"),
    )


def balanced_sample(
    pairs: DataFrame, settings: Settings, max_neg_n: int | None = None
) -> DataFrame:
    """Return the sampled pairs, with a ``shuffle_key`` that gives a random order independent of the label."""
    sample = (
        mark_sample(pairs, settings, max_neg_n).filter("in_sample").drop("in_sample")
    )
    return sample.withColumn("shuffle_key", _seeded_hash(settings.seed, "shuffle"))


def _seeded_hash(seed: int, purpose: str) -> Column:
    """Hash the label day and pair key. Ids are cast to strings so that CSV and Parquet logs hash identically."""
    return expr(
        f"xxhash64({seed}L, '{purpose}', label_day, string(user_id), string(item_id))"
    )


def _find_negative_cutoffs(
    hashed: DataFrame, settings: Settings, bits: int
) -> DataFrame:
    """Find each window's last negative within the quota: locate its bucket by histogram, then sort that bucket."""
    bucketed = hashed.selectExpr(
        "label_day",
        *PAIR_KEY,
        "label",
        "draw",
        f"shiftright(draw, {64 - bits}) AS bucket",
    )
    window = Window.partitionBy("label_day")
    cutoff_buckets = (
        bucketed.groupBy("label_day", "bucket")
        .agg(*class_counts())
        .select(
            "label_day",
            "bucket",
            col("neg_n").alias("inside"),
            (F.sum("neg_n").over(window.orderBy("bucket")) - col("neg_n")).alias(
                "below"
            ),
            F.sum("pos_n").over(window).alias("pos_n"),
            F.sum("neg_n").over(window).alias("neg_n"),
        )
        .withColumn("wanted", negative_quota(settings) - col("below"))
        .filter("wanted BETWEEN 1 AND inside")
        .select("label_day", "bucket", "wanted")
    )
    return (
        bucketed.filter("label = 0")
        .join(broadcast(cutoff_buckets), ["label_day", "bucket"])
        .withColumn("place", row_number().over(window.orderBy("draw", *PAIR_KEY)))
        .filter("place = wanted")
        .select("label_day", struct("draw", *PAIR_KEY).alias("last_kept"))
    )
