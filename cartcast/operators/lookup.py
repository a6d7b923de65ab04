"""Skew-resistant many-to-one joins and repartitioning for data with hot keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from cartcast.runtime import cached, shuffle_partitions, create_local_df

BROADCAST_LIMIT_SETTING = "spark.cartcast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

TASK_ROWS_SETTING = "spark.cartcast.rowsPerTask"
DEFAULT_TASK_ROWS = 1_000_000

# A key is salted once its row count exceeds this fraction of an average task's rows.
_KEY_FRACTION_OF_TASK = 0.25
_SAMPLED_ROWS_PER_TASK = 400

_ROW_OVERHEAD_BYTES = 32

# Maps each value of a column, as a string, to its row count or a bound on that count.
Sizes = Mapping[str | None, int]


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` to estimate its size and return whether it is within the broadcast limit."""
    limit_bytes = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    row_size_sql = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES}L", *map(_field_size_sql, rows.schema)]
    )
    ((size_bytes,),) = rows.selectExpr(f"coalesce(sum({row_size_sql}), 0)").collect()
    return size_bytes <= limit_bytes


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is within the broadcast limit; otherwise leave it to a shuffle join."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter to rows whose key is in ``keys_df``, using a left semi join."""
    return rows.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` that is unique on ``key``, salting hot keys to avoid skew.

    Each hot key gets a number of salts that scales with its row count, and its table row is replicated per salt.
    Hot keys are detected by sampling ``rows``. If that is expensive to compute, pass ``traffic`` to sample
    instead: any DataFrame that is cheap to scan and has a similar key distribution.
    """
    traffic = rows if traffic is None else traffic
    hot_keys = _hot_keys(
        traffic, key, traffic.count(), shuffle_partitions(rows.sparkSession)
    )
    n_salts = _salt_count(key, hot_keys)
    salted_df = rows.withColumn("salt", _salt(rows, n_salts))
    replicated_df = table.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*key, "salt"], how).drop("salt")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str,
    use_broadcast: bool | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` that is unique on ``key``, using a broadcast join or a salted join.

    If ``use_broadcast`` is None, the table's size is estimated to choose the strategy. Without ``traffic``
    (see ``salted_join``), a salted join computes the join keys of ``rows`` one extra time.
    """
    if fits_broadcast(table) if use_broadcast is None else use_broadcast:
        return rows.join(broadcast(table), list(key), how)
    if traffic is not None:
        return salted_join(rows, table, key, how, traffic)
    with cached(rows.select(*key)) as keys_df:
        return salted_join(rows, table, key, how, traffic=keys_df)


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], traffic: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` to a target partition size, so per-task aggregation memory is constant at any scale.

    A grouping that includes ``key`` needs no further shuffle unless there are hot keys, which are salted as in
    ``salted_join``. If ``rows`` is expensive to compute, pass a proxy with similar per-key counts as ``traffic``.
    """
    spark = rows.sparkSession
    traffic = rows if traffic is None else traffic
    n_rows = traffic.count()
    target_rows = rows_per_task(spark)
    if n_rows <= target_rows:
        return rows
    n_partitions = max(
        math.ceil(n_rows / target_rows), spark.sparkContext.defaultParallelism
    )
    if hot_keys := _hot_keys(traffic, key, n_rows, n_partitions):
        salted_df = rows.withColumn("salt", _salt(rows, _salt_count(key, hot_keys)))
        return salted_df.repartition(n_partitions, *key, "salt").drop("salt")
    return rows.repartition(n_partitions, *key)


def pack_partitions_by(rows: DataFrame, column: str, row_counts: Sizes) -> DataFrame:
    """Pack rows into partitions of a target size, each containing few distinct values of ``column``.

    Each value gets a contiguous range of offsets as long as its row count. Rows are hashed to an offset within
    their value's range, and the offsets are split evenly across partitions.
    """
    spark = rows.sparkSession
    n_rows = sum(row_counts.values())
    n_partitions = max(
        math.ceil(n_rows / rows_per_task(spark)), spark.sparkContext.defaultParallelism
    )
    offset_ranges = create_local_df(
        spark,
        "packed_value string, first_place bigint, n_places bigint",
        (
            {"packed_value": value, "first_place": start_offset, "n_places": count}
            for (value, count), start_offset in zip(
                row_counts.items(), accumulate(row_counts.values(), initial=0)
            )
        ),
    )
    join_condition = col(column).eqNullSafe(
        col("packed_value").cast(rows.schema[column].dataType)
    )
    offset = col("first_place") + _salt(rows, col("n_places"))
    return (
        rows.join(broadcast(offset_ranges), join_condition, "left")
        .withColumn("task", (offset * n_partitions / n_rows).cast("int"))
        .repartitionById(n_partitions, "task")
        .select(*rows.columns)
    )


def _hot_keys(
    rows: DataFrame, key: Sequence[str], n_rows: int, n_partitions: int
) -> dict[int, list[int]]:
    """Return sampled hot key hashes grouped by salt count. Sampling error affects balance, not correctness."""
    n_sampled = min(n_rows, _SAMPLED_ROWS_PER_TASK * n_partitions)
    # At most n_partitions / _KEY_FRACTION_OF_TASK keys can exceed this, which bounds what the driver collects.
    rows_per_salt = max(1.0, _KEY_FRACTION_OF_TASK * n_sampled / n_partitions)
    key_counts = (
        rows.selectExpr(f"{_key_hash_sql(key)} AS key")
        .sample(n_sampled / max(n_rows, 1), 0)
        .groupBy("key")
        .count()
    )
    keys_by_salt_count = defaultdict(list)
    for key_hash, count in key_counts.filter(col("count") > rows_per_salt).collect():
        keys_by_salt_count[2 ** math.ceil(math.log2(count / rows_per_salt))].append(
            key_hash
        )
    return keys_by_salt_count


def _salt_count(key: Sequence[str], hot_keys: dict[int, list[int]]) -> Column:
    """Return an expression for the number of salts assigned to a row's key."""
    in_lists = {
        n_salts: ", ".join(f"{key_hash}L" for key_hash in hashes)
        for n_salts, hashes in hot_keys.items()
    }
    cases = [
        f"WHEN {_key_hash_sql(key)} IN ({hashes}) THEN {n_salts}"
        for n_salts, hashes in in_lists.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else lit(1)


def _salt(rows: DataFrame, n_salts: Column) -> Column:
    # The input partition ID spreads duplicate rows and, unlike a random number, is stable across task retries.
    return pmod(F.hash(spark_partition_id(), *rows.columns), n_salts)


def _key_hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"16 + coalesce(octet_length({field.name}), 0)"
    if isinstance(field.dataType, ArrayType):
        return f"16 + coalesce(16L * array_size({field.name}) + octet_length(string({field.name})), 0)"
    return "8"
