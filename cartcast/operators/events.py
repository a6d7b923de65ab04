"""Parsing of raw collector rows into events: rows with user and item IDs, a behavior code and a valid timestamp."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from datetime import date
from functools import cached_property
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnull, lit, when

from cartcast.columns import EVENT_COLUMNS, PAIR_KEY
from cartcast.functions.behavior import BUY, has_code
from cartcast.functions.metrics import sum_columns
from cartcast.functions.times import (
    MAX_TIME_BYTES,
    TimeFormats,
    cast_time,
    hour_stamps,
    is_missing_time,
    is_valid_time,
    is_on_days,
    parse_time,
    day_pushdown_filter,
)
from cartcast.operators.lookup import repartition_by_key
from cartcast.runtime import create_local_df

_HAS_IDS_AND_CODE = (
    "user_id IS NOT NULL AND item_id IS NOT NULL AND behavior_type IS NOT NULL"
)

# Each day has 34 valid timestamp strings, so a lookup table for this many days takes a few megabytes.
_MAX_LOOKUP_DAYS = 2000


def parse_events(
    raw_df: DataFrame, *passthrough_columns: str, time_formats: TimeFormats = ()
) -> DataFrame:
    """Parse valid rows into events, with ``passthrough_columns`` first. Duplicates and unknown codes are kept."""
    event_time = cast_time("time_text", time_formats)
    return raw_df.filter(
        expr(_HAS_IDS_AND_CODE) & is_valid_time("time_text", time_formats)
    ).select(
        *passthrough_columns,
        *PAIR_KEY,
        "behavior_type",
        event_time.alias("event_time"),
        event_time.cast("date").alias("event_date"),
    )


def rejected_rows(raw_df: DataFrame, time_formats: TimeFormats = ()) -> DataFrame:
    """Return the raw rows that fail validation, each with the first matching rejection ``reason``."""
    reason = (
        when(is_missing_time("time_text"), "missing_time")
        .when(~is_valid_time("time_text", time_formats), "bad_time")
        .when(isnull("behavior_type"), "missing_code")
        .when(isnull("user_id"), "missing_user")
        .when(isnull("item_id"), "missing_item")
    )
    return raw_df.withColumn("reason", reason).filter("reason IS NOT NULL")


def recoverable_rows(raw_df: DataFrame, time_formats: TimeFormats) -> DataFrame:
    """Return the raw rows that are valid only under the additional ``time_formats``."""
    needs_format = ~is_valid_time("time_text") & is_valid_time(
        "time_text", time_formats
    )
    return raw_df.filter(
        expr(_HAS_IDS_AND_CODE) & needs_format if time_formats else lit(False)
    )


def require_codes(raw_df: DataFrame, time_formats: TimeFormats = ()) -> None:
    """Raise if a row with a valid timestamp has no behavior code, which indicates a broken collector."""
    invalid_row = raw_df.filter(
        isnull("behavior_type") & is_valid_time("time_text", time_formats)
    ).first()
    if invalid_row is not None:
        raise ValueError(f"a row with a valid time has no behavior_type: {invalid_row}")


def count_by_time(raw_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate raw rows by ``time_text`` and add the parsed ``event_time``, which is null if invalid.

    Aggregating first parses each distinct timestamp once instead of once per row. Overlong strings share one group.
    """
    time_text = expr(
        f"if(octet_length(time_text) > {MAX_TIME_BYTES}, 'overlong', time_text) AS time_text"
    )
    return (
        raw_df.groupBy(time_text)
        .agg(*aggregates)
        .withColumn("event_time", parse_time("time_text"))
    )


class DayTotals(NamedTuple):
    n_events: int = 0
    n_buys: int = 0


class EventLog(ABC):
    """Event source with date filtering, so jobs on a few windows do not process the full history."""

    @abstractmethod
    def events(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the events, optionally filtered to ``days``."""

    @property
    @abstractmethod
    def totals(self) -> dict[date, DayTotals]:
        """Event and buy counts, computed once. The size is bounded at one entry per day with events."""

    @property
    def days(self) -> list[date]:
        """The days with events, in ascending order."""
        return sorted(self.totals)

    @property
    def first_day(self) -> date | None:
        return min(self.days, default=None)

    @property
    def last_day(self) -> date | None:
        return max(self.days, default=None)

    @property
    def n_events(self) -> int:
        return sum(day_totals.n_events for day_totals in self.totals.values())

    def reaches(self, day: date) -> bool:
        """Return whether there is an event on or after ``day``."""
        return bool(self.days) and self.last_day >= day

    def extent(self) -> dict[str, object]:
        """Return the date range and event count for job reports."""
        return {
            "first_day": self.first_day,
            "last_day": self.last_day,
            "n_events": self.n_events,
        }


class RawLog(EventLog):
    """Rows as the collector wrote them: (user_id, item_id, behavior_type, time_text)."""

    def __init__(self, rows: DataFrame, time_formats: TimeFormats = ()) -> None:
        self.rows = rows
        self.time_formats = time_formats

    def events(self, days: Collection[date] | None = None) -> DataFrame:
        if days is None:
            return parse_events(self.rows, time_formats=self.time_formats)
        if self.time_formats or len(days) > _MAX_LOOKUP_DAYS:
            return self.events().filter(is_on_days("event_date", days))
        # Joining to the days' valid timestamps filters, validates and parses far more cheaply than per-row parsing.
        timestamp_lookup = create_local_df(
            self.rows.sparkSession,
            "time_text string, event_time timestamp_ntz, event_date date",
            (
                {"time_text": time_text, "event_time": event_time, "event_date": day}
                for day in sorted(set(days))
                for time_text, event_time in hour_stamps(day).items()
            ),
        )
        prefiltered_df = self.rows.filter(
            day_pushdown_filter("time_text", days) & expr(_HAS_IDS_AND_CODE)
        )
        return prefiltered_df.join(broadcast(timestamp_lookup), "time_text").selectExpr(
            *EVENT_COLUMNS
        )

    def only(self, *codes: int) -> RawLog:
        """Filter the log to the given behavior codes before any timestamps are parsed."""
        return RawLog(self.rows.filter(has_code(*codes)), self.time_formats)

    def reaches(self, day: date) -> bool:
        # Hourly timestamp strings sort by date, so predicate pushdown skips older Parquet row groups.
        recent_log = (
            self
            if self.time_formats
            else RawLog(self.rows.filter(col("time_text") >= str(day)))
        )
        return not recent_log.events().filter(f"event_date >= DATE '{day}'").isEmpty()

    def extent(self) -> dict[str, object]:
        """Add raw and dropped row counts to the report, to surface upstream format changes."""
        n_rows = self.rows.count()
        return super().extent() | {
            "n_rows": n_rows,
            "n_dropped": n_rows - self.n_events,
        }

    @cached_property
    def totals(self) -> dict[date, DayTotals]:
        if self.time_formats:
            return ParsedLog(self.events()).totals
        hourly_counts = count_by_time(
            self.rows.filter(_HAS_IDS_AND_CODE), *_event_counts()
        )
        return _collect_totals(
            hourly_counts.groupBy(expr("date(event_time)")).agg(
                *sum_columns(*DayTotals._fields)
            )
        )


class ParsedLog(EventLog):
    """Log of parsed events. For a table partitioned by ``event_date``, pass the partition values as ``days``."""

    def __init__(self, rows: DataFrame, days: Collection[date] | None = None) -> None:
        self.rows = rows.select(*EVENT_COLUMNS)
        self._days = days

    def events(self, days: Collection[date] | None = None) -> DataFrame:
        return (
            self.rows
            if days is None
            else self.rows.filter(is_on_days("event_date", days))
        )

    def only(self, *codes: int) -> ParsedLog:
        """Filter the log to the given behavior codes."""
        return ParsedLog(self.rows.filter(has_code(*codes)))

    @property
    def days(self) -> list[date]:
        return super().days if self._days is None else sorted(self._days)

    @cached_property
    def totals(self) -> dict[date, DayTotals]:
        return _collect_totals(self.rows.groupBy("event_date").agg(*_event_counts()))


class CountedLog(ParsedLog):
    """Log of parsed events with precomputed daily ``totals``."""

    def __init__(self, rows: DataFrame, totals: dict[date, DayTotals]) -> None:
        super().__init__(rows)
        self.totals = totals


class RepartitionedLog(CountedLog):
    """Stored events repartitioned by user-item pair to a target size, ready to aggregate without another shuffle.

    A scan assigns whole files to a task, so aggregating directly would hold a day or more of pairs in memory.
    """

    def events(self, days: Collection[date] | None = None) -> DataFrame:
        return repartition_by_key(super().events(days), PAIR_KEY)


class CombinedLog(EventLog):
    """Union of historical and newly arrived events that reuses each log's cached totals."""

    def __init__(self, history: EventLog, arrivals: EventLog) -> None:
        self.history = history
        self.arrivals = arrivals

    def events(self, days: Collection[date] | None = None) -> DataFrame:
        return self.history.events(days).unionByName(self.arrivals.events(days))

    @cached_property
    def totals(self) -> dict[date, DayTotals]:
        return merge_day_totals([self.history.totals, self.arrivals.totals])


def merge_day_totals(
    partial_totals: Iterable[dict[date, DayTotals]],
) -> dict[date, DayTotals]:
    totals = {}
    for day, increment in chain.from_iterable(part.items() for part in partial_totals):
        current = totals.get(day, DayTotals())
        totals[day] = DayTotals(
            current.n_events + increment.n_events, current.n_buys + increment.n_buys
        )
    return totals


def _event_counts() -> list[Column]:
    return [
        expr("count(*) AS n_events"),
        expr(f"count_if(behavior_type = {BUY}) AS n_buys"),
    ]


def _collect_totals(daily_counts: DataFrame) -> dict[date, DayTotals]:
    return {
        day: DayTotals(*counts)
        for day, *counts in daily_counts.collect()
        if day is not None
    }
