"""Helpers for operators implemented entirely with native column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    from_json,
    lit,
    split,
    transform,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]


def constant(value: Any, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern`` in ``text`` with the elements of ``replacements``, in order."""
    segments = zip_with(
        split(text, pattern),
        replacements,
        lambda segment, repl: concat_ws("", segment, repl),
    )
    return array_join(segments, "")
