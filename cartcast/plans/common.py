"""Readers for the input tables shared by most jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartcast.columns import PAIR_KEY
from cartcast.functions.times import TimeFormats
from cartcast.operators.catalog import Catalog
from cartcast.operators.events import ParsedLog, RawLog
from cartcast.sources.inputs import read_log
from cartcast.sources.locations import Location, PathName, resolve_input_path
from cartcast.sources.partitioned import partition_values
from cartcast.sources.tables import read_table, table_path

# Output directory of the cleaning job. A data directory may contain it instead of ``behavior_log``.
CLEAN_LOG = "clean_log"


def open_raw_log(
    spark: SparkSession, data_dir: PathName, time_formats: TimeFormats = ()
) -> RawLog:
    return RawLog(read_table(spark, data_dir, "behavior_log"), time_formats)


def open_log(
    spark: SparkSession, data_dir: PathName, time_formats: TimeFormats = ()
) -> RawLog | ParsedLog:
    """Open the raw log in ``data_dir``, falling back to the clean log, which supports partition pruning by date."""
    if Location(spark, table_path(data_dir, "behavior_log")).matches_anything():
        return open_raw_log(spark, data_dir, time_formats)
    log = _open_stored_log(Location(spark, str(data_dir)) / CLEAN_LOG)
    if log is None:
        raise FileNotFoundError(
            f"input not found: {data_dir} has neither behavior_log.parquet nor {CLEAN_LOG}"
        )
    # Cast the join keys to match the numeric IDs in the directory's other tables.
    return ParsedLog(
        log.rows.withColumns({name: col(name).cast("bigint") for name in PAIR_KEY}),
        log.days,
    )


def open_log_at(
    path: PathName, output: Location, time_formats: TimeFormats = ()
) -> RawLog | ParsedLog:
    """Open the clean log or the raw CSV or Parquet log at ``path``, using ``output`` for any staging files."""
    clean_log = _open_stored_log(resolve_input_path(output.spark, path))
    return clean_log or RawLog(
        read_log(output.spark, path, output / "staged_log"), time_formats
    )


def log_path_in(spark: SparkSession, data_dir: PathName) -> str:
    """Return the path of the log in ``data_dir``, for use with ``open_log_at``."""
    raw = Location(spark, table_path(data_dir, "behavior_log"))
    clean = Location(spark, str(data_dir)) / CLEAN_LOG
    return (clean if clean.exists() and not raw.exists() else raw).path


def open_catalog(
    spark: SparkSession, data_dir: PathName, reference_df: DataFrame
) -> Catalog:
    """Open the catalog as a lookup table for the items in ``reference_df``."""
    return Catalog(read_table(spark, data_dir, "item_catalog"), reference_df)


def _open_stored_log(log_dir: Location) -> ParsedLog | None:
    """Read the parsed, date-partitioned events in ``log_dir``, or return None if there is no such table."""
    partition_dates = [
        date.fromisoformat(day) for day in partition_values(log_dir, "event_date")
    ]
    if not partition_dates:
        return None
    df = log_dir.spark.read.parquet(log_dir.path)
    return ParsedLog(df, partition_dates) if "event_time" in df.columns else None
