"""Jobs that check training window eligibility and build class-balanced training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from cartcast.columns import PAIR_WINDOW_KEY
from cartcast.functions.times import is_on_days
from cartcast.operators.boosting import feature_array
from cartcast.operators.features import labelled_pairs
from cartcast.operators.sampling import (
    balanced_sample,
    class_counts,
    class_weight,
    negative_quota,
)
from cartcast.operators.training_set import eligible_windows, max_negative_count
from cartcast.operators.windows import build_calendar
from cartcast.plans.common import open_log
from cartcast.settings import MAIN, PRESETS, Settings
from cartcast.sources.locations import PathName, resolve_output_dir
from cartcast.sources.sinks import checkpoint_df, write_table


def window_eligibility(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Return each window's class counts, eligibility, and whether it is used for model fitting or threshold tuning."""
    log = open_log(spark, data_dir)
    counts = checkpoint_df(
        labelled_pairs(log, settings).groupBy("label_day").agg(*class_counts())
    )
    is_eligible = col("pos_n") >= settings.min_positives
    latest_windows = (
        counts.filter(is_eligible)
        .orderBy(desc("label_day"))
        .take(settings.threshold_windows)
    )
    latest_days = [window.label_day for window in latest_windows]
    return (
        build_calendar(spark, log, "label_day", skip=settings.window_days)
        .join(counts, "label_day", "left")
        .fillna(0)
        .select(
            "*",
            is_eligible.alias("eligible"),
            is_on_days("label_day", latest_days[:1]).alias("gives_model"),
            is_on_days("label_day", latest_days).alias("sets_threshold"),
        )
    )


def balance_plan(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Compute the negative sample size and the resulting class weights for each window and preset."""
    quotas = [
        struct(lit(name).alias("preset"), negative_quota(settings).alias("neg_kept"))
        for name, settings in PRESETS.items()
    ]
    return (
        labelled_pairs(open_log(spark, data_dir), MAIN)
        .groupBy("label_day")
        .agg(*class_counts())
        .select("*", inline(array(*quotas)))
        .select(
            "label_day",
            "preset",
            "pos_n",
            "neg_n",
            "neg_kept",
            class_weight("pos_n", "neg_kept").alias("pos_weight"),
            class_weight("neg_kept", "pos_n").alias("neg_weight"),
        )
    )


def balanced_training_sample(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
) -> DataFrame:
    """Write each eligible window's positives and downsampled negatives; sort by ``shuffle_key`` for a random order."""
    with eligible_windows(open_log(spark, data_dir), settings, with_features=False) as (
        windows,
        pairs,
    ):
        sample = balanced_sample(pairs, settings, max_negative_count(windows))
        return write_table(
            sample, resolve_output_dir(spark, output_dir) / "balanced_sample"
        )


def design_matrix(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
) -> DataFrame:
    """Write the latest eligible window as unscaled feature arrays with labels, for use with any estimator."""
    with eligible_windows(open_log(spark, data_dir), settings, latest=1) as (_, pairs):
        matrix = pairs.select(
            *PAIR_WINDOW_KEY, feature_array().alias("features"), "label"
        )
        return write_table(
            matrix, resolve_output_dir(spark, output_dir) / "design_matrix"
        )
