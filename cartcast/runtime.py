"""Spark runtime helpers for caching, sketch aggregation, concurrent jobs and small local DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 16

_MAX_SKETCHES = 10_000

_CACHED_PLAN_AQE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so blocks are recomputed after executor loss."""
    # Let AQE coalesce the cached plan; otherwise it retains every shuffle partition, however small.
    conf = rows.sparkSession.conf
    is_default = conf.get(_CACHED_PLAN_AQE_SETTING, None) is None
    if is_default:
        conf.set(_CACHED_PLAN_AQE_SETTING, "true")
    try:
        rows.persist()
    finally:
        if is_default:
            conf.unset(_CACHED_PLAN_AQE_SETTING)
    try:
        yield rows
    finally:
        rows.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_sketch_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count of ``rows``: each partition produces a sketch, and one task must merge them all."""
    return rows.coalesce(_MAX_SKETCHES)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items as concurrent Spark jobs and return the results in input order.

    Boosting runs many short jobs in sequence, so a single fit leaves most of the cluster idle.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)


def create_local_df(
    spark: SparkSession,
    schema: str | StructType,
    rows: Iterable[Mapping[str, Any]] = (),
) -> DataFrame:
    """Create a small or empty DataFrame from driver-side rows, using Arrow to avoid launching tasks."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
