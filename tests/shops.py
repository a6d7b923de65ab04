"""Small e-commerce test datasets. All rows, including the malformed timestamps and CSV lines, are synthetic."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_EVENT_FIELDS = {
    "user_id": pa.int64(),
    "item_id": pa.int64(),
    "behavior_type": pa.int32(),
    "time_text": pa.string(),
}
TABLE_SCHEMAS = {
    "behavior_log": _EVENT_FIELDS,
    "item_catalog": {
        "line_no": pa.int64(),
        "item_id": pa.int64(),
        "item_category": pa.int64(),
    },
    "pair_scores": {
        "user_id": pa.int64(),
        "item_id": pa.int64(),
        "label_day": pa.date32(),
        "score": pa.float64(),
    },
    "behavior_feed": {
        "record_id": pa.int64(),
        "sent_at": pa.timestamp("us"),
        **_EVENT_FIELDS,
    },
    "csv_lines": {
        "file_id": pa.int64(),
        "kind": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
}

TINY_LOG = [
    (1, 10, 1, "2014-12-15 09"),
    (1, 10, 1, "2014-12-16 10"),
    (1, 10, 1, "2014-12-16 10"),
    (1, 10, 3, "2014-12-16 23"),
    (1, 10, 4, "2014-12-17 00"),
    (1, 10, 4, "2014-12-17 08"),
    (2, 10, 2, "2014-12-15 00"),
    (2, 20, 4, "2014-12-17 12"),
    (3, 30, 3, "2014-12-18 20"),
    (4, 20, 3, "2014-12-18 21"),
    (4, 20, 4, "2014-12-18 22"),
    (5, 10, 9, "2014-12-18 05"),
    (6, 10, 3, "2014-12-17 23"),
    (7, 10, 1, "bad"),
]
TINY_CATALOG = [(1, 10, 100), (2, 20, 200), (3, 20, 201), (4, 40, 400)]

INVALID_TIMESTAMPS = [
    "",
    "2014",
    "2014-12-03",
    "2014-12-03 ",
    "2014-12-03 24",
    "2014-12-03 009",
    "2014-12-03 9:00",
    "2014-12-03 09:30",
    "2014-12-04 23:59:59",
    "2014-12-03 09:60",
    "2014-12-03 24:00:00",
    "2014-12-03T09",
    "2014-12-03  9",
    " 2014-12-03 9",
    "2014-12-03 9 ",
    "2014-12-03 09\n",
    "2014-12-3 09",
    "2014-11-31 09",
    "2014-02-29 09",
    "2014-13-01 09",
    "0000-12-03 09",
    "２０１４-１２-０３ ０９",
    "03/12/2014 09",
    "2014-12-03 09;" * 400,
]

INVALID_EVENTS = [
    *((1, 10, 4, text) for text in (None, *INVALID_TIMESTAMPS)),
    (None, 10, 4, "2015-01-01 01"),
    (1, None, 3, "2013-01-01 01"),
    (1, 10, None, "2015-01-02 01"),
    (None, None, None, None),
    (None, None, None, None),
]

EDGE_CASE_FILES = {
    (1, "behavior"): [
        "\N{ZERO WIDTH NO-BREAK SPACE}time,note,item_id,user_id,behavior_type,user_id",
        "2014-12-03 9,plain,007,u1,1,ignored",
        "2014-12-03 9,plain,007,u1,1,ignored",
        '2014-12-03 10,"a, ""b""",8," u2",-5,',
        '"2014-12-03 11",back\\,"9","u""3","4",""',
        '2014-12-03 12,"' + 'long, ""field"" ' * 2000 + '",9,u4,2,',
        "2014-12-03 24,,9,u5,1,",
        "2014-12-03 12,,9,,1,",
        "2014-12-03 12,,,u6,1,",
        "2014-12-03 12,,9,u7,1234567890,",
        "2014-12-03 12,,9,u8,+1,",
        "2014-12-03 12,,9,u9,１,",
        "2014-12-03 12,,9,u10,1",
        "2014-12-03 12,,9,u11,1,,",
        "",
        '"time",note,item_id,user_id,behavior_type,user_id',
    ],
    (2, "behavior"): ["USER_ID,item_id,time", "1,2,2014-12-03 09"],
    (3, "behavior"): ["user_id,item_id,behavior_type,time"],
    (4, "catalog"): [
        "item_id,item_category",
        "a,1",
        "b,2",
        "b,",
        "c,3",
        "c,misc",
        ",4",
        "d,1234567890123456789",
    ],
    (5, "catalog"): ["item_category,item_id", "-7,a", "5,测试", "5,测试"],
    (5, "scores"): [
        "score",
        "0.5",
        "",
        '""',
        "NaN",
        "nAn",
        "inf",
        "1e999",
        "+.5E-3",
        "7.",
        ".",
        " 1",
        "1d",
        "0x1",
    ],
    (6, "scores"): ["item_id,score,user_id", "1,-0.25,", ',"0,75",2', ",,"],
    (7, "scores"): ["", "score", "1"],
    (8, "notes"): ["a,b", "1", "a,b"],
}


def day(day_number):
    """Return the given day of December 2014; values below 1 roll back into November."""
    return date(2014, 12, 1) + timedelta(days=day_number - 1)


def write_rows(path, table, rows):
    columns = TABLE_SCHEMAS[table]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )


def write_dataset(output_dir, **tables):
    """Write all five tables as Parquet; omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return output_dir


def make_edge_case_tables():
    """Build tables with date gaps, an outlier date, a day without purchases, a hot key, ties, duplicates and nulls."""
    rng = random.Random(7)
    users = [-3, 0, 2**62, *range(1, 9)]
    items = [-1, 2**40, *range(10, 18)]

    def make_events(
        day_numbers, events_per_day, codes=(1, 1, 1, 2, 3, 3, 4, 4, 4, 0, 9)
    ):
        return [
            (
                rng.choice(users),
                rng.choice(items),
                rng.choice(codes),
                f"{day(day_number)} {rng.randrange(24):{hour_format}}",
            )
            for day_number in day_numbers
            for hour_format in rng.choices(["d", "02d"], k=events_per_day)
        ]

    log = (
        make_events([-2, -1, 0, 1, 2, 3, 7, 8, 10, 11], 80)
        + make_events([9], 60, codes=(1, 2, 3))
        + make_events([12], 12)
    )
    # 2014-03-09 02:00 does not exist in the session time zone (DST gap).
    log += [
        (1, 10, 3, "2014-03-09 02"),
        (1, 10, 4, "2014-03-10 01"),
        (99, 10, 9, "2014-12-12 05"),
    ]
    log += [(2, 11, 3, "2014-12-12 7")] * 450 + INVALID_EVENTS
    rng.shuffle(log)

    catalog = [
        (90, 10, None),
        (5, 10, 1),
        (7, 11, 2),
        (3, 11, 3),
        (8, None, 4),
        (-4, -1, -1),
        (9, 2**40, 2**50),
    ]
    catalog += [(10, 77, 5), (11, 13, 2)] + [(100 + i, 12, i // 20) for i in range(50)]

    score_values = [
        0.1,
        0.29,
        0.3,
        0.5,
        0.57,
        0.58,
        0.7,
        0.94,
        0.95,
        1.0,
        0.0,
        -1.0,
        3.5,
    ]
    special_values = [None, float("nan"), float("inf"), float("-inf")]
    scores = [
        (
            rng.choice(users),
            rng.choice(items),
            day(day_number),
            rng.choice([rng.random(), rng.choice(score_values + special_values)]),
        )
        for day_number in (0, 1, 2, 3, 5, 8, 9, 10, 11, 12, 13)
        for _ in range(90)
    ]
    scores += [
        (None, 10, day(20), 0.9),
        (1, None, day(20), 0.9),
        (1, 10, None, 0.9),
        (1, 10, day(21), float("nan")),
    ]
    scores += [(2, 11, day(13), 0.5)] * 400 + [
        (user, item, day(7), 0.05) for user in users for item in items
    ]

    feed_events = (
        make_events([13], 70)
        + make_events([9, 12], 15)
        + [(3, 12, 1, "2014-03-08 23")]
        + [(2, 11, 4, "2014-12-13 3")] * 2
    )
    feed = [
        (
            record_id,
            datetime(2014, 12, 12, 20) + timedelta(minutes=rng.randrange(2000)),
            *event,
        )
        for record_id, event in enumerate(feed_events + log[:5] + INVALID_EVENTS)
    ]
    feed += rng.sample(feed, 30) + feed[:1] * 70
    rng.shuffle(feed)

    lines = [
        (*file_key, line_no, text)
        for file_key, texts in EDGE_CASE_FILES.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    lines += [(9, "catalog", 2, "item_id,item_category"), (9, "catalog", 3, "z,1")]
    rng.shuffle(lines)
    return {
        "behavior_log": log,
        "item_catalog": catalog,
        "pair_scores": scores,
        "behavior_feed": feed,
        "csv_lines": lines,
    }


def make_predictable_tables(n_pairs=400, n_days=6):
    """Build tables where a user buys an item if and only if they added it to their cart the previous day.

    The feed contains one additional day of events.
    """
    rng = random.Random(11)
    daily_events, carted = [], set()
    for day_number in range(1, n_days + 2):
        purchased = carted
        carted = {pair for pair in range(n_pairs) if rng.random() < 0.15}
        pairs_by_code = {1: range(n_pairs), 3: sorted(carted), 4: sorted(purchased)}
        daily_events.append(
            [
                (*divmod(pair, 20), code, f"{day(day_number)} {rng.randrange(24):02}")
                for code, pairs in pairs_by_code.items()
                for pair in pairs
            ]
        )
    unknown_code_events = [
        (99, 1, 9, f"{day(day_number)} 3") for day_number in range(1, n_days + 1)
    ] * 2
    sent_at = datetime(2014, 12, n_days + 2)
    return {
        "behavior_log": [event for events in daily_events[:-1] for event in events]
        + INVALID_EVENTS
        + unknown_code_events,
        "behavior_feed": [
            (record_id, sent_at, *event)
            for record_id, event in enumerate(daily_events[-1])
        ],
        "item_catalog": [(item, item, 100 + item) for item in range(10)],
    }
