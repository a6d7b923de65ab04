"""Running corpus work on a cluster: intermediate tables, and Python code over small Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import cartcast
from cartcast.sources.locations import escape_glob, resolve_output_dir

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Splitting and hashing take up to fifty times the memory of the text, so Spark's 64 MB is too much.
_BATCH_BYTES = "1m"


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new table in the cluster's shared folder and read them from there.

    Later steps then neither compute the rows again nor depend on the executors that made them.
    """
    path = resolve_output_dir(rows.sparkSession).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """For a chain of ``stored`` steps: Spark frees each one's shuffle at its end, not at some later collection."""
    is_default = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if is_default:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_default:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def batch_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A column function that calls ``compute`` with one Arrow array per argument."""
    prepare_workers(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return compute(*columns)

    apply.__name__ = compute.__name__
    return arrow_udf(apply, result_type)


def map_batches(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Replace each batch of ``rows`` by the rows that ``compute`` makes of it."""
    prepare_workers(rows.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(compute, batches)

    apply.__name__ = compute.__name__
    return rows.mapInArrow(apply, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Give Python workers this package, and make their batches small unless the session has chosen a size."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_package(spark)


@lru_cache(maxsize=1)
def _ship_package(spark: SparkSession) -> None:
    package = Path(cartcast.__file__).parent
    # A package that is not a folder came as an archive through --py-files, which executors receive too.
    if package.is_dir():
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        folder = resolve_output_dir(spark)
        shipped = folder / f"{Path(folder.path).name}.zip"
        shipped.write_bytes(content.getvalue())
        spark.sparkContext.addPyFile(shipped.uri())
