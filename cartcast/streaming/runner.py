"""Helpers for starting a streaming query and awaiting its termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartcast.sources.locations import Location


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a file-based stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        poll_seconds: Processing-time trigger interval. If unset, the query stops after processing the available files.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    df: DataFrame,
    output: Location,
    process_batch: Callable[[DataFrame, int], object],
    trigger: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch of ``df``, resuming from the checkpoint under ``output``.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", (output / "checkpoint").path
    )
    if trigger.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
