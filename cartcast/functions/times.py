"""Timestamp parsing and date arithmetic for the behaviour log, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit, substring, when

# Matches hour stamps such as "2014-12-03 09" and "2014-12-03 9". A cast alone would also accept "2014" or padding.
HOUR_STAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}\z"
MAX_TIME_BYTES = len("yyyy-MM-dd HH")

_MAX_PREFIXES = 12

# Formats accepted in addition to hour stamps, such as "yyyy-MM-dd HH:mm:ss" or "dd/MM/yyyy HH".
TimeFormats = tuple[str, ...]

# Maps each supported format field to the separator that precedes it in an ISO timestamp.
_FIELD_SEPARATORS = {
    "yyyy": "",
    "MM": "-",
    "dd": "-",
    "HH": " ",
    "mm": ":",
    "ss": ":",
    "SSS": ".",
}


def cast_time(column: str, formats: TimeFormats = ()) -> Column:
    """Convert an already validated string column to a timestamp."""
    return (
        parse_time(column, formats)
        if formats
        else expr(f"try_cast({column} AS timestamp_ntz)")
    )


def is_valid_time(column: str, formats: TimeFormats = ()) -> Column:
    """Check whether the value is a valid hour stamp or a timestamp in one of ``formats``. Null input yields null."""
    is_valid = col(column).rlike(HOUR_STAMP_PATTERN) & cast_time(column).isNotNull()
    for time_format in formats:
        is_valid |= _parse_format(column, time_format).isNotNull()
    return is_valid


def is_missing_time(column: str) -> Column:
    return expr(f"{column} IS NULL OR {column} = ''")


def parse_time(column: str, formats: TimeFormats = ()) -> Column:
    """Parse a string column as a timestamp, returning null for invalid values."""
    hour_timestamp = when(col(column).rlike(HOUR_STAMP_PATTERN), cast_time(column))
    return coalesce(
        hour_timestamp, *(_parse_format(column, time_format) for time_format in formats)
    )


def hours_until(end: str, start: str) -> Column:
    """Return the fractional hours from ``start`` to ``end``. If ``end`` is a date, use the start of that day."""
    return expr(f"bigint(cast({end} AS timestamp_ntz) - {start}) / 3600")


def is_on_days(column: str, days: Collection[date]) -> Column:
    """Check whether the value of a date column is in ``days``."""
    if not days:
        return lit(False)
    if (max(days) - min(days)).days < len(set(days)):
        return expr(
            f"{column} >= DATE '{min(days)}' AND {column} <= DATE '{max(days)}'"
        )
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"{column} IN ({date_literals})")


def day_pushdown_filter(column: str, days: Collection[date]) -> Column:
    """Build a cheap pushdown predicate that keeps all valid timestamps on ``days`` and lets Parquet skip row groups.

    Prefixes are checked against a row group's dictionary, so they work even if malformed values widen its min/max
    statistics.
    """
    if len(days) <= _MAX_PREFIXES:
        return expr(
            " OR ".join(f"startswith({column}, '{day} ')" for day in sorted(days))
            or "false"
        )
    return expr(f"{column} >= '{min(days)}' AND {column} <= '{max(days)} 99'")


def hour_stamps(day: date) -> dict[str, datetime]:
    """Map every valid hour stamp string for ``day`` to its datetime."""
    return {
        stamp: datetime(day.year, day.month, day.day, hour)
        for hour in range(24)
        for stamp in (f"{day} {hour}", f"{day} {hour:02}")
    }


def _parse_format(column: str, time_format: str) -> Column:
    """Parse a timestamp that fully matches ``time_format``, with one ASCII digit per pattern letter, or return null."""
    pattern = re.sub(
        "|".join(_FIELD_SEPARATORS),
        lambda match: "[0-9]" * len(match[0]),
        re.escape(time_format),
    )
    fields = re.findall("|".join(_FIELD_SEPARATORS), time_format)
    if len(fields) < 4 or set(fields) != set(list(_FIELD_SEPARATORS)[: len(fields)]):
        raise ValueError(
            f"the time format {time_format!r} needs yyyy, MM, dd and HH, and may add mm, ss and SSS"
        )
    iso = concat(
        *(
            concat(
                lit(separator),
                substring(column, time_format.index(field) + 1, len(field)),
            )
            for field, separator in _FIELD_SEPARATORS.items()
            if field in fields
        )
    )
    return when(
        col(column).rlike(rf"\A{pattern}\z") & ~iso.startswith("0000"),
        iso.try_cast("timestamp_ntz"),
    )
