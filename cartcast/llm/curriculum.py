"""Mix sources into a single training order whose composition follows a schedule.

*Progress* runs from 0 at the start of training to 1 at its end. A source's *schedule* lists its weights at evenly
spaced progress points, with linear interpolation in between. A single weight defines a constant schedule.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    col,
    concat,
    count,
    element_at,
    explode,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    raise_error,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cartcast.llm.corpus import WORD_PATTERN, text_or_empty
from cartcast.llm.execution import stored
from cartcast.operators.lookup import lookup_join
from cartcast.runtime import shuffle_partitions

_BUCKETS_PER_TASK = 4


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN))


def reading_order(seed: int = 42) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")


class Curriculum:
    """Plans a source mixture for a corpus. ``size`` defaults to ``word_count`` and ``order`` to ``reading_order``.

    Each source is read by ascending ``order``, a 64-bit hash, for as many epochs as its target requires. Documents
    are bucketed by hash range, so cumulative sums never shuffle an entire source into one task.

    A null source is treated as a regular source. Documents with null text, or a null or negative size, have size zero
    and are never sampled. Duplicate rows are separate documents. Ids only seed the order, so they may be null.
    All columns pass through unchanged, regardless of their names. Empty input produces no rows.
    """

    def __init__(
        self,
        documents: DataFrame,
        size: Column | None = None,
        order: Column | None = None,
    ) -> None:
        n_buckets = _BUCKETS_PER_TASK * shuffle_partitions(documents.sparkSession)
        self._rows = documents.select(
            _source_key(),
            greatest(
                (word_count() if size is None else size).cast("long"), lit(0)
            ).alias("size"),
            (reading_order() if order is None else order).alias("draw"),
            struct("*").alias("document"),
        ).withColumn("bucket", shiftright("draw", 64 - n_buckets.bit_length()))
        self._buckets = stored(
            self._rows.groupBy("key", "bucket").agg(F.sum("size").alias("bucket_size"))
        )

    def sources(self) -> DataFrame:
        """Return each ``source`` with its total ``source_size``."""
        return self._buckets.groupBy("key.source").agg(
            F.sum("bucket_size").alias("source_size")
        )

    def plan(
        self, schedules: DataFrame, budget: float = 1.0, max_epochs: int = 3
    ) -> DataFrame:
        """Compute each document's training positions. Each ``schedules`` row has a ``source`` and a ``weights`` array.

        A total of ``budget`` times the corpus size is allocated to sources in proportion to their schedule integrals.
        Each source is capped at ``max_epochs`` times its own size, and the excess is redistributed. Sources without a
        schedule are excluded. A whole document is sampled in each epoch where its midpoint falls within the source's
        target, so a source deviates from its target by at most half a document. The document's position is the
        progress at which the source's cumulative demand reaches that midpoint.

        Returns one row per input row with ``document`` (the original columns), ``size``, ``source_size``, ``target``,
        ``taken`` (size times the number of copies) and ``positions`` (the progress of each copy).
        """
        sources = _with_schedule_weights(self.sources(), schedules)
        water_level = _solve_water_level(sources, budget, max_epochs)
        target = least(
            col("weight") * water_level, col("source_size") * float(max_epochs)
        )
        source_window = Window.partitionBy("key").orderBy("bucket")
        buckets = self._buckets.withColumn(
            "before", F.sum("bucket_size").over(source_window) - col("bucket_size")
        )
        buckets = buckets.join(sources.withColumn("target", target), "key")

        bucket_window = (
            Window.partitionBy("key", "bucket")
            .orderBy("draw", "size")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        midpoint = col("before") + F.sum("size").over(bucket_window) - col("size") / 2
        df = self._rows.join(buckets, ["key", "bucket"]).withColumn("middle", midpoint)
        epochs = sequence(lit(0), lit(max_epochs - 1))
        midpoints = transform(
            epochs, lambda epoch: col("middle") + epoch * col("source_size")
        )
        sampled_midpoints = F.filter(
            midpoints, lambda mid: (col("size") > 0) & (mid < col("target"))
        )
        df = df.withColumn(
            "positions",
            transform(
                sampled_midpoints, lambda mid: _progress_at_share(mid / col("target"))
            ),
        )
        sampled_size = col("size") * F.size("positions")
        return df.select(
            "document",
            "size",
            "source_size",
            "target",
            sampled_size.alias("taken"),
            "positions",
        )


def training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row of ``position`` and ``document`` per copy, range-sorted into training order."""
    return plan.select(explode("positions").alias("position"), "document").orderBy(
        "position", "document.source"
    )


def with_sequence_numbers(df: DataFrame) -> DataFrame:
    """Add ``sequence_no``, the zero-based row index of a sorted table read directly from Parquet.

    Spark reads files by size rather than by name, so downstream steps need this index to preserve training order.
    Only per-file row counts are moved to a single partition. Input without file metadata is numbered in its current
    order. All rows and columns are preserved, including nulls and duplicates, but an existing ``sequence_no`` is
    replaced. Empty input produces no rows.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return with_sequence_numbers(stored(df))
    rows = df.drop("sequence_no").select(
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row_no"),
        struct("*").alias("row"),
    )
    file_counts = rows.groupBy("file").agg((F.max("row_no") + 1).alias("n_rows"))
    # Part numbers can exceed five digits, so sort by path length first.
    file_offset = F.sum("n_rows").over(Window.orderBy(length("file"), "file")) - col(
        "n_rows"
    )
    rows = lookup_join(
        rows,
        stored(file_counts.select("file", file_offset.alias("start"))),
        ["file"],
        "inner",
    )
    return rows.select("row.*", (col("start") + col("row_no")).alias("sequence_no"))


def assign_schedules_round_robin(
    sources: DataFrame, schedules: list[list[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    by_name = asc_nulls_last("source")
    ranges = stored(
        sources.select("source")
        .repartitionByRange(by_name)
        .withColumn("range_no", spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("range_no")) - col("count")
    partition_offsets = (
        ranges.groupBy("range_no").count().select("range_no", offset.alias("start"))
    )
    rank = (
        col("start")
        + row_number().over(Window.partitionBy("range_no").orderBy(by_name))
        - 1
    )
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    weights = get(schedule_array, (rank % len(schedules)).cast("int"))
    return ranges.join(partition_offsets, "range_no").select(
        "source", weights.alias("weights")
    )


def _source_key() -> Column:
    """Build a null-safe join key by wrapping ``source`` in a struct."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _with_schedule_weights(sources: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add each source's validated ``weights``, their cumulative ``integrals`` and the total integral as ``weight``."""
    weights_col = col("weights").cast("array<double>")
    schedules = schedules.groupBy(_source_key()).agg(
        count("*").alias("n_rows"), F.max(weights_col).alias("weights")
    )
    is_valid = (
        (col("n_rows") == 1)
        & (F.size(weights_col) > 0)
        & forall(weights_col, lambda w: w.between(0, 1e100))
    )
    weights = (
        when(col("n_rows").isNull(), lit([0.0, 0.0]))
        .when(
            is_valid,
            when(F.size(weights_col) == 1, concat(weights_col, weights_col)).otherwise(
                weights_col
            ),
        )
        .otherwise(
            raise_error(
                "each source takes one schedule of finite weights that are not negative"
            )
        )
    )
    df = (
        sources.select(_source_key(), "source_size")
        .join(schedules, "key", "left")
        .withColumn("weights", weights)
    )
    n_segments = F.size("weights") - 1
    integrals = aggregate(
        sequence(lit(1), n_segments),
        lit([0.0]),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (weights_col[i - 1] + weights_col[i]) / 2 / n_segments
        ),
    )
    df = df.select("key", "source_size", "weights", integrals.alias("integrals"))
    return stored(df.withColumn("weight", element_at("integrals", -1)))


def _solve_water_level(sources: DataFrame, budget: float, max_epochs: int) -> float:
    """Use water-filling to find the size per unit of weight that fills the budget, subject to per-source caps."""
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    cap = col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        remaining = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        ((next_level,),) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).collect()
        if next_level is None or next_level <= level * (1 + 1e-12):
            return level
        level = next_level


def _progress_at_share(share: Column) -> Column:
    """Invert the schedule integral to find the progress at which a row's source reaches ``share`` of its target."""
    weights = col("weights")
    integrals = col("integrals")
    area = share * col("weight")
    n_segments = F.size(weights) - 1
    segment = F.size(F.filter(integrals, lambda integral: integral < area)) - 1
    residual = (area - integrals[segment]) * n_segments
    w0 = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve w0 * x + slope * x^2 / 2 = residual, using the form of the quadratic formula that allows a zero slope.
    return (
        segment
        + 2 * residual / (w0 + sqrt(greatest(w0 * w0 + 2 * slope * residual, lit(0.0))))
    ) / n_segments
