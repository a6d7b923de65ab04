"""Date helpers for sliding windows. A window is identified by its label day and covers the days just before it."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators.events import EventLog
from cartcast.settings import Settings

Found = TypeVar("Found")


def shift_days(days: Iterable[date], offsets: range) -> list[date]:
    """Shift each of ``days`` by each of ``offsets`` and return the distinct dates, sorted."""
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]


def training_days(log: EventLog, settings: Settings) -> list[date]:
    """Return the label days in the log's date range whose window has events and lies entirely within that range."""
    first_day, last_day = log.first_day, log.last_day
    return [
        day
        for day in shift_days(log.days, range(1, settings.window_days + 1))
        if (day - first_day).days >= settings.window_days
        and settings.first_label_day <= day <= last_day
    ]


def prediction_days(log: EventLog) -> list[date]:
    """Return a list containing the day after the last event, or an empty list if there are no events."""
    return shift_days(log.days[-1:], range(1, 2))


def filter_days_by_min_buys(
    days: Iterable[date], log: EventLog, settings: Settings
) -> list[date]:
    """Keep the ``days`` with enough purchases to possibly be eligible, based only on the log's daily totals."""
    return [
        day
        for day in days
        if day in log.totals and log.totals[day].n_buys >= settings.min_positives
    ]


def search_backwards(
    days: list[date], limit: int, process_batch: Callable[[list[date]], list[Found]]
) -> list[Found]:
    """Return the last ``limit`` results of ``process_batch`` on ``days`` in date order, which it must preserve too.

    Days are processed from the end in batches that double in size, so older history is usually not read.
    """
    results, batch_size = [], limit
    while days and len(results) < limit:
        results = (process_batch(days[-batch_size:]) + results)[-limit:]
        days = days[:-batch_size]
        batch_size = 2 * batch_size
    return results


def build_calendar(
    spark: SparkSession, log: EventLog, column: str, skip: int = 0
) -> DataFrame:
    """Build a date spine from ``skip`` days after the log's first day to its last, including days without events."""
    n_days = (log.last_day - log.first_day).days + 1 if log.totals else 0
    offsets = spark.range(skip, max(skip, n_days), numPartitions=1)
    return offsets.selectExpr(
        f"date_add(DATE '{log.first_day or date.min}', int(id)) AS {column}"
    )
