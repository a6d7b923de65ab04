import csv
import io
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from cartcast.functions.csv_fields import header_fields, split_fields
from cartcast.functions.metrics import grid_floor, is_finite
from cartcast.functions.times import (
    hour_stamps,
    hours_until,
    is_on_days,
    parse_time,
    day_pushdown_filter,
)
from cartcast.runtime import create_local_df
from tests.shops import INVALID_TIMESTAMPS, day


def evaluate(spark, column_type, values, expression):
    df = create_local_df(spark, f"x {column_type}", ({"x": value} for value in values))
    return [value for (value,) in df.select(expression).collect()]


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    assert set(
        evaluate(spark, "string", [None, *INVALID_TIMESTAMPS], parse_time("x"))
    ) == {None}


@pytest.mark.parametrize(
    "special",
    [date(2014, 3, 9), date(2014, 11, 2), date(2016, 2, 29), date.min, date.max],
)
def test_hour_stamps_lookup_matches_parse_time(spark, special):
    inputs = sorted(
        {f"{special} {hour:0{width}}" for hour in range(120) for width in (1, 2, 3)}
    )
    parsed = dict(
        zip(inputs, evaluate(spark, "string", inputs, parse_time("x").cast("string")))
    )
    lookup = {text: str(timestamp) for text, timestamp in hour_stamps(special).items()}
    assert {
        text: timestamp for text, timestamp in parsed.items() if timestamp
    } == lookup


def test_hours_until_ignores_dst_transitions(spark):
    timestamps = [
        datetime(2014, 3, 8, 0),
        datetime(2014, 3, 9, 2),
        datetime(2014, 3, 9, 23),
    ]
    assert evaluate(
        spark, "timestamp_ntz", timestamps, hours_until("DATE '2014-03-10'", "x")
    ) == [48, 22, 1]


@pytest.mark.parametrize(
    "numbers", [[], [4], [3, 4, 5], [3, 5], [3, 3, 5], range(2, 20), range(1, 29, 2)]
)
def test_day_filters_keep_selected_days(spark, numbers):
    month_days = [day(day_num) for day_num in range(31)]
    selected_days = [day(day_num) for day_num in numbers]
    assert evaluate(spark, "date", month_days, is_on_days("x", selected_days)) == [
        d in selected_days for d in month_days
    ]
    timestamps = [text for d in selected_days for text in hour_stamps(d)]
    assert all(
        evaluate(spark, "string", timestamps, day_pushdown_filter("x", selected_days))
    )


@pytest.mark.parametrize("steps", [10, 100])
def test_grid_floor_bins_boundary_scores(spark, steps):
    grid = [k / steps for k in range(steps + 1)]
    scores = [
        *grid,
        *(math.nextafter(point, direction) for point in grid for direction in (-9, 9)),
        -1e300,
        1e300,
        -0.0,
    ]
    expected = [
        max((k for k in range(steps) if score >= k / steps), default=0)
        for score in scores
    ]
    assert evaluate(spark, "double", scores, grid_floor("x", steps)) == expected


def test_nan_and_infinities_are_not_finite(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, "double", values, is_finite("x")) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trip(spark, quoting):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('ab ,"\\é测', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(1000)
    ]
    records.append(['",' * 100_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        evaluate(
            spark, "string", buffer.getvalue().splitlines(), split_fields(col("x"))
        )
        == records
    )


def test_header_fields_strips_byte_order_mark(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    lines = [f'{bom}"a",b', bom, "", None]
    assert evaluate(spark, "string", lines, header_fields(col("x"))) == [
        ["a", "b"],
        [],
        [],
        [],
    ]
