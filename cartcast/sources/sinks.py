"""Writers that fully overwrite their target, so a rerun never mixes old and new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartcast.columns import PAIR_KEY
from cartcast.sources.locations import Location, resolve_checkpoint_dir


def write_table(df: DataFrame, target: Location) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so downstream steps do not recompute it."""
    df.write.parquet(target.path, mode="overwrite")
    return target.spark.read.schema(df.schema).parquet(target.path)


def write_csv(df: DataFrame, target: Location) -> None:
    """Write a directory of CSV part files, each with a header. Empty input produces one header-only file."""
    df.write.csv(
        target.path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_submission(pairs_df: DataFrame, target: Location) -> None:
    """Export recommended pairs as CSV with the header ``user_id,item_id``. Small outputs produce one part file."""
    write_csv(pairs_df.select(*PAIR_KEY).hint("rebalance", *PAIR_KEY), target)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint directory, so it survives executor loss."""
    resolve_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
