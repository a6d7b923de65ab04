"""Column expressions for splitting CSV lines and validating numeric fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from cartcast.functions.metrics import is_finite

# Matches a comma and the next field. Possessive quantifiers prevent a regex stack overflow on very long fields.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'

_BYTE_ORDER_MARK = r"\A\x{FEFF}"

_DECIMAL = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. An empty line yields an empty array.

    ``from_csv`` pads or truncates lines to a fixed schema, which would hide lines with the wrong field count.
    """
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD))
    return (
        when(line == "", array())
        .when(line.contains('"'), transform(raw_fields, _unquote))
        .otherwise(split(line, ","))
    )


def header_fields(line: Column) -> Column:
    """Return the header's column names, stripping any byte order mark. A missing header yields an empty array."""
    return split_fields(regexp_replace(coalesce(line, lit("")), _BYTE_ORDER_MARK, ""))


def is_valid_code(field: str) -> Column:
    return _is_integer(field, max_digits=9)


def is_valid_category(field: str) -> Column:
    return (col(field) == "") | _is_integer(field, max_digits=18)


def is_valid_score(field: str) -> Column:
    """Check whether the field is a finite number or a missing-value marker (empty or NaN)."""
    is_number = col(field).rlike(_DECIMAL) & is_finite(f"try_cast({field} AS double)")
    return lower(field).isin("", "nan") | is_number


def _is_integer(field: str, max_digits: int) -> Column:
    return col(field).rlike(rf"\A-?[0-9]{{1,{max_digits}}}\z")


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
