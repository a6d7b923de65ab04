"""Tests for custom time formats in the cleaning, ingestion, incremental and streaming jobs."""

import re
from datetime import datetime

import pytest

from cartcast.cli import main
from cartcast.functions.times import parse_time
from cartcast.jobs import JOBS
from cartcast.runtime import map_concurrently, create_local_df
from tests.shops import make_edge_case_tables, write_dataset
from tests.support import assert_matches_sql, load_report
from tests.test_jobs_match_sql import STATEMENTS

DOTTED_TIME_FORMATS = ("dd.MM.yyyy HH",)


def to_dotted_format(text):
    return text and re.sub(
        r'(?:\A|(?<="))(2014)-(12)-(\d\d) (1\d)(?=\Z|[",])', r"\3.\2.\1 \4", text
    )


@pytest.fixture(scope="module")
def mixed_shop(tmp_path_factory):
    """Write the edge-case dataset with many of its timestamps converted to the dotted format."""
    tables = make_edge_case_tables()
    for table in ("behavior_log", "behavior_feed", "csv_lines"):
        tables[table] = [
            (*row[:-1], to_dotted_format(row[-1])) for row in tables[table]
        ]
    return write_dataset(tmp_path_factory.mktemp("mixed_shop"), **tables)


def test_parse_time_requires_full_match(spark):
    expected = {
        "2014-12-03 9": datetime(2014, 12, 3, 9),
        "2014-03-09T02:05:59.250": datetime(2014, 3, 9, 2, 5, 59, 250_000),
        "03.12.2014 09": datetime(2014, 12, 3, 9),
    }
    invalid = [
        "03.12.2014 9",
        "03x12x2014 09",
        "31.11.2014 09",
        "03.12.0000 09",
        "03.12.2014 24",
        "03.12.2014 09\n",
        None,
    ]
    df = create_local_df(
        spark, "text string", [{"text": text} for text in [*expected, *invalid]]
    )
    parsed_df = df.select(
        "text", parse_time("text", (*DOTTED_TIME_FORMATS, "yyyy-MM-ddTHH:mm:ss.SSS"))
    )
    assert dict(parsed_df.collect()) == expected | dict.fromkeys(invalid)
    with pytest.raises(ValueError, match="needs yyyy"):
        parse_time("text", ("yyyy-MM-dd mm",))


def test_jobs_give_same_results_for_custom_and_default_formats(
    spark, odd_shop, mixed_shop
):
    jobs = [
        "clean_behavior_log",
        "log_summary",
        "ingest_behavior_csv",
        "behavior_quarantine",
    ]
    jobs += ["append_feed_to_log", "upsert_features_from_feed"]
    jobs += [
        job
        for job in STATEMENTS
        if job.startswith("stream_") and job != "stream_catalog_upsert"
    ]

    def check_job(job):
        assert_matches_sql(
            JOBS[job](spark, mixed_shop, time_formats=DOTTED_TIME_FORMATS),
            odd_shop,
            STATEMENTS[job],
        )

    map_concurrently(spark, check_job, jobs)


def test_cli_accepts_time_format_option(spark, mixed_shop, tmp_path):
    n_events = []
    for options in ([], ["--time-format", *DOTTED_TIME_FORMATS]):
        assert (
            main(
                [
                    "run",
                    "clean_behavior_log",
                    "--data",
                    str(mixed_shop),
                    "--output",
                    str(tmp_path),
                    *options,
                ]
            )
            == 0
        )
        n_events.append(load_report(tmp_path)["n_events"])
    assert n_events[0] < n_events[1]
