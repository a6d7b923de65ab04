import json

import pytest

from cartcast.cli import main
from cartcast.jobs import JOBS
from tests.support import load_report, read_submitted_pairs

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def test_list_prints_every_job_with_description(capsys):
    assert run("list") == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


def test_recommend_accepts_paths_and_settings(predictable_shop, tmp_path):
    log_path = predictable_shop / "behavior_log.parquet"
    catalog_path = predictable_shop / "item_catalog.parquet"
    input_args = ["--log", log_path, "--catalog", catalog_path]
    assert (
        run(
            "recommend",
            *input_args,
            "--output",
            tmp_path,
            "--preset",
            "variant",
            "--trees",
            2
        )
        == 0
    )
    assert len(read_submitted_pairs(tmp_path)) == load_report(tmp_path)["n_final"] > 0


def test_settings_are_saved_in_model_manifest(predictable_shop, tmp_path):
    options = ["--trees", 1, "--window-days", 3, "--seed", 0]
    assert (
        run(
            "run",
            "train_latest_model",
            "--data",
            predictable_shop,
            "--output",
            tmp_path,
            *options
        )
        == 0
    )
    settings = json.loads((tmp_path / "model" / "manifest.json").read_text())[
        "settings"
    ]
    assert (
        settings["trees"]["n_trees"],
        settings["window_days"],
        settings["seed"],
    ) == (1, 3, 0)
    assert settings["trees"]["min_leaf_rows"] == 50


def test_report_is_written_when_output_is_given(spark, tiny_shop, tmp_path):
    assert run("run", "log_summary", "--data", tiny_shop, "--output", tmp_path) == 0
    assert spark.read.parquet(str(tmp_path / "log_summary")).first().n_events == 13


def test_missing_input_returns_exit_code_one(tmp_path, capsys):
    assert (
        run("hourly-traffic", "--log", tmp_path / "log.csv", "--output", tmp_path) == 1
    )
    assert "input not found" in capsys.readouterr().err


def test_no_submission_returns_exit_code_one(tiny_shop, tmp_path, capsys):
    input_args = [
        "--log",
        tiny_shop / "behavior_log.parquet",
        "--catalog",
        tiny_shop / "item_catalog.parquet",
    ]
    assert run("recommend", *input_args, "--output", tmp_path) == 1
    assert "no submission" in capsys.readouterr().err


def test_set_option_passes_job_parameters(spark, tiny_shop, tmp_path):
    options = ["--set", "start=2014-12-15", "--set", "length=3"]
    assert (
        run(
            "run",
            "single_window_features",
            "--data",
            tiny_shop,
            "--output",
            tmp_path,
            *options
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "single_window_features"))
        .filter("label_day = '2014-12-18'")
        .count()
        == 4
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--trees", 5], "--trees"),
        (["--set", "depth=2"], "it has: k"),
        (["--set", "k=many"], "no value for k"),
    ],
)
def test_invalid_job_options_are_rejected(tiny_shop, capsys, options, complaint):
    assert run("run", "top_items_per_user", "--data", tiny_shop, *options) == 1
    assert complaint in capsys.readouterr().err
