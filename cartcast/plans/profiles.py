"""Distribution profiles for scores and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, percentile_approx

from cartcast.columns import FEATURE_COLUMNS
from cartcast.functions.metrics import is_finite, sum_columns
from cartcast.operators.features import labelled_pairs
from cartcast.operators.ranking import (
    compare_distributions,
    describe_by_group,
    describe_column,
)
from cartcast.operators.training_set import eligible_windows
from cartcast.operators.windows import prediction_days
from cartcast.plans.common import open_log
from cartcast.plans.training import train_latest_model
from cartcast.runtime import limit_sketch_partitions
from cartcast.settings import MAIN, Settings
from cartcast.sources.inputs import read_scores
from cartcast.sources.locations import PathName
from cartcast.sources.tables import read_table, table_path

SCORE_PERCENTILES = (50, 70, 80, 90, 95, 99)


def profile_scores(scores: DataFrame) -> DataFrame:
    """Return one row of summary statistics and exact upper percentiles for the finite values of ``score``."""
    return describe_column(
        scores.filter(is_finite("score")).selectExpr("score AS value"),
        SCORE_PERCENTILES,
    )


def run_score_profile(spark: SparkSession, scores_path: PathName) -> DataFrame:
    """Profile the ``score`` column of a CSV or Parquet file or directory."""
    return profile_scores(read_scores(spark, scores_path))


def score_profile(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Profile the external scores to help choose a threshold."""
    return run_score_profile(spark, table_path(data_dir, "pair_scores"))


def model_score_profile(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
) -> DataFrame:
    """Train the production model and profile its next-day scores to show how many pairs would meet a threshold."""
    return profile_scores(train_latest_model(spark, data_dir, output_dir, settings))


def approx_score_percentiles(
    spark: SparkSession, data_dir: PathName, accuracy: int = 10_000
) -> DataFrame:
    """Estimate daily upper score percentiles in one pass, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = [percentile / 100 for percentile in SCORE_PERCENTILES]
    return (
        limit_sketch_partitions(read_table(spark, data_dir, "pair_scores"))
        .filter(isnotnull("label_day") & is_finite("score"))
        .groupBy("label_day")
        .agg(
            count("*").alias("count"),
            percentile_approx("score", quantiles, accuracy).alias("percentiles"),
        )
        .selectExpr(
            "label_day",
            "count",
            *(
                f"percentiles[{index}] AS p{percentile}"
                for index, percentile in enumerate(SCORE_PERCENTILES)
            ),
        )
    )


def feature_profile(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Compute summary statistics for each feature across all windows, grouped by purchase label."""
    pattern_counts = (
        labelled_pairs(open_log(spark, data_dir), settings)
        .groupBy(*FEATURE_COLUMNS, "label")
        .count()
    )
    values = pattern_counts.withColumnRenamed("count", "n").unpivot(
        ["label", "n"], FEATURE_COLUMNS, "feature", "value"
    )
    return describe_by_group(values, ["feature", "label"], (50, 99))


def feature_drift(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Measure per-feature drift between the model's training window and the next-day pairs."""
    log = open_log(spark, data_dir)
    with eligible_windows(log, settings, latest=1) as (windows, training_pairs):
        prediction_pairs = labelled_pairs(
            log, settings, prediction_days(log) if windows else []
        )
        values = (
            training_pairs.selectExpr(*FEATURE_COLUMNS, "1L AS train", "0L AS predict")
            .union(prediction_pairs.selectExpr(*FEATURE_COLUMNS, "0L", "1L"))
            .groupBy(*FEATURE_COLUMNS)
            .agg(*sum_columns("train", "predict"))
            .unpivot(["train", "predict"], FEATURE_COLUMNS, "feature", "value")
        )
        return compare_distributions(values, ["feature"], "train", "predict")
