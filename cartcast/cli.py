"""Command-line interface. Run ``python -m cartcast COMMAND``, or pass the same arguments to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs import JOBS
from cartcast.operators.csv_ingest import file_kinds
from cartcast.plans.ingestion import run_ingestion
from cartcast.plans.profiles import run_score_profile
from cartcast.plans.recommendation import run_recommendation
from cartcast.plans.traffic import run_hourly_traffic
from cartcast.plans.training import run_backtest, run_training
from cartcast.settings import MAIN, PRESETS, Settings
from cartcast.sources.locations import resolve_output_dir, read_report
from cartcast.sources.sinks import write_table
from cartcast.streaming.runner import TriggerConfig

_PREVIEW_ROWS = 30

# Maps job parameters to the CLI flags that configure them.
_FLAGS = {
    "settings": [
        "preset",
        "trees",
        "min_leaf_rows",
        "window_days",
        "first_window_start",
        "seed",
    ],
    "pace": ["files_per_batch", "poll_seconds"],
    "time_formats": ["time_format"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and preview its result. Return exit code 1 if the input is missing or invalid."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartcast").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"cartcast {args.command}").getOrCreate()
    try:
        args.action(spark, args).show(_PREVIEW_ROWS)
    except (FileNotFoundError, ValueError) as error:
        print(f"cartcast: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartcast", description="Next-day purchase prediction on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    log_args = argparse.ArgumentParser(add_help=False)
    log_args.add_argument(
        "--log",
        required=True,
        help="behaviour log: a CSV or Parquet file, or a folder of them",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        required=True,
        help="folder for the results; it is created if need be",
    )
    model_args = argparse.ArgumentParser(add_help=False)
    model_args.add_argument("--preset", choices=PRESETS, help="settings to start from")
    model_args.add_argument("--trees", type=int, help="number of boosted trees")
    model_args.add_argument(
        "--min-leaf-rows", type=int, help="fewest training pairs in a leaf"
    )
    model_args.add_argument(
        "--window-days", type=int, help="days of events that make a window"
    )
    model_args.add_argument(
        "--first-window-start",
        type=date.fromisoformat,
        help="skip windows that start earlier",
    )
    model_args.add_argument(
        "--seed", type=int, help="seed of the sample and of the trees"
    )
    time_args = argparse.ArgumentParser(add_help=False)
    time_args.add_argument(
        "--time-format",
        action="append",
        help="a format to accept beside hour stamps, such as 'yyyy-MM-dd HH:mm:ss'",
    )
    training_args = argparse.ArgumentParser(
        add_help=False, parents=[log_args, output_args, model_args, time_args]
    )

    recommend = subparsers.add_parser(
        "recommend", parents=[training_args], help="export tomorrow's pairs"
    )
    recommend.add_argument(
        "--catalog", required=True, help="target items, as CSV or Parquet"
    )
    recommend.set_defaults(action=_run_recommend)

    backtest = subparsers.add_parser(
        "backtest", parents=[training_args], help="fit and tune every window"
    )
    backtest.set_defaults(
        action=lambda spark, given: run_backtest(spark, **_training_options(given))
    )

    train = subparsers.add_parser(
        "train", parents=[training_args], help="save the model and its scores"
    )
    train.set_defaults(
        action=lambda spark, given: run_training(spark, **_training_options(given))
    )

    traffic = subparsers.add_parser(
        "hourly-traffic",
        parents=[log_args, output_args],
        help="count log rows per hour of day",
    )
    traffic.add_argument(
        "--strict", action="store_true", help="fail on a malformed time"
    )
    traffic.set_defaults(
        action=lambda spark, given: run_hourly_traffic(
            spark, given.log, given.output, given.strict
        )
    )

    profile = subparsers.add_parser("score-profile", help="summarise a score column")
    profile.add_argument(
        "--scores", required=True, help="CSV or Parquet with a score column"
    )
    profile.set_defaults(
        action=lambda spark, given: run_score_profile(spark, given.scores)
    )

    ingest = subparsers.add_parser(
        "ingest",
        parents=[output_args, time_args],
        help="load CSV files and quarantine bad lines",
    )
    ingest.add_argument("--kind", choices=file_kinds(), required=True)
    ingest.add_argument("--files", required=True, help="a CSV file or a folder of them")
    ingest.set_defaults(action=_run_ingest)

    subparsers.add_parser("list", help="name the jobs that 'run' accepts")
    run = subparsers.add_parser(
        "run",
        parents=[model_args, time_args],
        help="run any job on a folder of the shop's tables",
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder that holds <table>.parquet")
    run.add_argument(
        "--output",
        help="folder for the job's tables and, if it keeps none, for its result",
    )
    run.add_argument(
        "--files-per-batch", type=int, help="streams: the most files in one batch"
    )
    run.add_argument(
        "--poll-seconds",
        type=int,
        help="streams: keep running and look for files this often",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's own parameter, such as strict=true",
    )
    run.set_defaults(action=_run_job)
    return parser


def _build_settings(given: argparse.Namespace, default: Settings = MAIN) -> Settings:
    def drop_none(**values: object) -> dict[str, object]:
        return {name: value for name, value in values.items() if value is not None}

    settings = replace(
        PRESETS[given.preset] if given.preset else default,
        **drop_none(
            window_days=given.window_days,
            first_window_start=given.first_window_start,
            seed=given.seed,
        ),
    )
    return settings.with_trees(
        **drop_none(n_trees=given.trees, min_leaf_rows=given.min_leaf_rows)
    )


def _training_options(given: argparse.Namespace) -> dict[str, object]:
    return {
        "log_path": given.log,
        "output_dir": given.output,
        "settings": _build_settings(given),
        "time_formats": tuple(given.time_format or ()),
    }


def _run_recommend(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    decisions_df = run_recommendation(
        spark, catalog_path=given.catalog, **_training_options(given)
    )
    if not read_report(resolve_output_dir(spark, given.output))["published"]:
        raise ValueError(
            "no window has enough bought pairs to train on, so no submission was written"
        )
    return decisions_df.filter("recommended")


def _run_ingest(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return run_ingestion(
        spark, given.files, given.kind, given.output, tuple(given.time_format or ())
    )


def _run_job(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    job = JOBS[given.job]
    parameters = inspect.signature(job).parameters
    for parameter, flags in _FLAGS.items():
        for flag in flags:
            if getattr(given, flag) is not None and parameter not in parameters:
                raise ValueError(
                    f"{given.job} does not take --{flag.replace('_', '-')}"
                )
    options = dict(
        _parse_job_option(assignment, parameters) for assignment in given.set
    )
    if "settings" in parameters:
        options["settings"] = _build_settings(given, parameters["settings"].default)
    if "pace" in parameters:
        options["pace"] = TriggerConfig(given.files_per_batch, given.poll_seconds)
    if given.time_format:
        options["time_formats"] = tuple(given.time_format)
    if "output_dir" in parameters:
        return job(spark, given.data, output_dir=given.output, **options)
    result_df = job(spark, given.data, **options)
    return (
        write_table(result_df, resolve_output_dir(spark, given.output) / given.job)
        if given.output
        else result_df
    )


def _parse_job_option(
    assignment: str, parameters: Mapping[str, inspect.Parameter]
) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, using the type of the parameter's default to decide how to read the value."""
    name, _, raw_value = assignment.partition("=")
    allowed_names = [
        param
        for param in parameters
        if param not in ("spark", "data_dir", "output_dir", *_FLAGS)
    ]
    if name not in allowed_names:
        raise ValueError(
            f"the job has no parameter {name!r}; it has: {', '.join(allowed_names) or 'none'}"
        )
    default = parameters[name].default
    try:
        if isinstance(default, date):
            return name, date.fromisoformat(raw_value)
        if isinstance(default, tuple):
            return name, tuple(json.loads(f"[{raw_value}]"))
        return name, raw_value if default is None else json.loads(raw_value)
    except ValueError:
        raise ValueError(f"{raw_value!r} is no value for {name}") from None
