"""Jobs that recommend the catalogue items each user is likely to buy the next day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from cartcast.columns import PAIR_KEY, PAIR_WINDOW_KEY
from cartcast.functions.behavior import BUY, CART, BEHAVIOR_CODES, has_code
from cartcast.functions.times import TimeFormats, is_on_days
from cartcast.operators.catalog import Catalog
from cartcast.operators.events import EventLog, RawLog
from cartcast.operators.features import candidate_pairs, labelled_pairs
from cartcast.operators.related import LIGHT_USER_MAX_ITEMS, related_items
from cartcast.operators.scores import (
    score_by_interest,
    score_outcomes,
    deduplicate_scores,
    filter_valid_scores,
)
from cartcast.operators.selection import (
    as_signals,
    select_cart_recommendations,
    compare_strategies,
    mark_recommended,
    select_final_pairs,
    compute_selection_funnel,
    select_purchases,
    top_k_per_user,
)
from cartcast.operators.thresholds import as_outcomes, tune_threshold
from cartcast.operators.tuning import fit_production_model
from cartcast.operators.windows import (
    prediction_days,
    shift_days,
    training_days,
    filter_days_by_min_buys,
)
from cartcast.plans.common import log_path_in, open_catalog, open_log, open_log_at
from cartcast.runtime import run_concurrently, create_local_df
from cartcast.settings import MAIN, VARIANT, Settings
from cartcast.sources.inputs import read_catalog
from cartcast.sources.locations import (
    Location,
    PathName,
    resolve_output_dir,
    read_report,
    write_report,
    invalidate_report,
)
from cartcast.sources.sinks import checkpoint_df, write_submission, write_table
from cartcast.sources.tables import read_table, table_path

DECISIONS_SCHEMA = (
    "label_day date, user_id bigint, item_id bigint, carted boolean, score double, threshold double, "
    "recommended boolean, in_catalog boolean"
)


def publish(
    log: EventLog,
    candidates: DataFrame,
    threshold: float,
    catalog: Catalog,
    output: Location,
    **figures: object,
) -> DataFrame:
    """Flag recommended candidates, export the final pairs and report per-rule counts along with ``figures``.

    The decisions for all candidates are written to ``<output>/decisions`` and returned.
    """
    invalidate_report(output)
    decisions = write_table(
        mark_recommended(candidates, threshold, catalog), output / "decisions"
    )
    (counts,), _ = run_concurrently(
        output.spark,
        compute_selection_funnel(decisions).collect,
        lambda: write_submission(select_final_pairs(decisions), output / "submission"),
    )
    status = {
        "published": True,
        "submission_day": max(prediction_days(log), default=None),
        "threshold": threshold,
    }
    write_report(output, **log.extent(), **status, **counts.asDict(), **figures)
    return decisions


def report_no_eligible_windows(log: EventLog, output: Location) -> DataFrame:
    """Report that no window had enough positives for tuning, recording the date of any existing submission."""
    write_report(
        output,
        **log.extent(),
        published=False,
        submission_day=(read_report(output) or {}).get("submission_day"),
    )
    return create_local_df(output.spark, DECISIONS_SCHEMA)


def run_recommendation(
    spark: SparkSession,
    log_path: PathName,
    catalog_path: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Read a raw log and a catalogue, each CSV or Parquet, and write next-day pairs to ``<output>/submission``.

    Training and tuning use all items; the catalogue only filters what is published. Returns every candidate
    with a catalogue item, its score, and whether it is recommended.
    """
    output = resolve_output_dir(spark, output_dir)
    catalog_df = read_catalog(spark, catalog_path)
    log = open_log_at(log_path, output, time_formats)
    catalog = Catalog(catalog_df, log.rows)
    fitted = fit_production_model(log, settings, output)
    if fitted is None:
        decisions = report_no_eligible_windows(log, output)
    else:
        candidates = fitted.model.score_pairs(candidate_pairs(log, settings))
        decisions = publish(
            log, candidates, fitted.threshold, catalog, output, windows=fitted.windows
        )
    return decisions.filter("in_catalog").drop("in_catalog")


def recommend_next_day(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
) -> DataFrame:
    """Train, tune a threshold and export the pairs likely to be bought on the day after the log ends."""
    log_path = log_path_in(spark, data_dir)
    catalog_path = table_path(data_dir, "item_catalog")
    return run_recommendation(spark, log_path, catalog_path, output_dir, settings)


def recommend_next_day_variant(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = VARIANT,
) -> DataFrame:
    """Run the recommendation job with the variant preset: later start, more negatives and coarser thresholds."""
    return recommend_next_day(spark, data_dir, output_dir, settings)


def recommendation_scorecard(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
) -> DataFrame:
    """Generate recommendations from the log only, then evaluate them against that day's purchases in the feed."""
    decisions = recommend_next_day(spark, data_dir, output_dir, settings)
    feed = RawLog(read_table(spark, data_dir, "behavior_feed"))
    predictions = as_signals(decisions, by_score="score >= threshold", by_cart="carted")
    days = decisions.select("label_day").distinct()
    purchases = as_signals(
        select_purchases(feed.only(BUY).events([day for (day,) in days.collect()])),
        bought="true",
    )
    catalog = open_catalog(spark, data_dir, feed.rows)
    return compare_strategies(days, predictions.union(purchases), catalog)


def recommend_from_scores(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
) -> DataFrame:
    """Recommend from external scores: tune a threshold on past days, include last-day cart additions and export."""
    log = open_log(spark, data_dir)
    scores = read_table(spark, data_dir, "pair_scores")
    catalog = open_catalog(spark, data_dir, log.rows)
    threshold = tune_threshold(
        filter_days_by_min_buys(
            (day for day in log.days if day >= settings.first_label_day), log, settings
        ),
        lambda days: score_outcomes(scores, log, days),
        settings,
    )
    candidates = _candidates_with_scores(log, scores, settings)
    return _publish_recommendations(
        log, candidates, threshold, catalog, resolve_output_dir(spark, output_dir)
    )


def recommend_by_weighted_score(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
) -> DataFrame:
    """Recommend using only the manually weighted interest score, as a baseline for trained models."""
    log = open_log(spark, data_dir)
    catalog = open_catalog(spark, data_dir, log.rows)
    threshold = tune_threshold(
        filter_days_by_min_buys(training_days(log, settings), log, settings),
        lambda days: as_outcomes(
            score_by_interest(labelled_pairs(log, settings, days))
        ),
        settings,
    )
    candidates = score_by_interest(candidate_pairs(log, settings))
    return _publish_recommendations(
        log, candidates, threshold, catalog, resolve_output_dir(spark, output_dir)
    )


def cart_rescue_submission(
    spark: SparkSession, data_dir: PathName, output_dir: PathName | None = None
) -> DataFrame:
    """Export every catalogue item that a user added to the cart on the last day, without using a model."""
    log = open_log(spark, data_dir)
    carted = (
        select_cart_recommendations(log.events(log.days[-1:]))
        .groupBy(*PAIR_WINDOW_KEY)
        .agg(expr("count(*) AS last_day_cart_cnt"))
    )
    output = resolve_output_dir(spark, output_dir)
    saved_pairs = write_table(
        open_catalog(spark, data_dir, log.rows).restrict(carted),
        output / "carted_pairs",
    )
    write_submission(saved_pairs, output / "submission")
    return saved_pairs


def selection_funnel(
    spark: SparkSession,
    data_dir: PathName,
    threshold: float = 0.5,
    settings: Settings = MAIN,
) -> DataFrame:
    """Count next-day candidates passing the external score threshold, cart rule, either, and catalogue filter."""
    log = open_log(spark, data_dir)
    candidates = _candidates_with_scores(
        log, read_table(spark, data_dir, "pair_scores"), settings
    )
    return compute_selection_funnel(
        mark_recommended(candidates, threshold, open_catalog(spark, data_dir, log.rows))
    )


def top_items_per_user(
    spark: SparkSession, data_dir: PathName, k: int = 3
) -> DataFrame:
    """Return each user's top ``k`` catalogue items by external score on the latest scored day."""
    scores = filter_valid_scores(read_table(spark, data_dir, "pair_scores"))
    ((latest_day,),) = scores.agg(F.max("label_day")).collect()
    latest_scores = scores.filter(
        is_on_days("label_day", [latest_day] if latest_day else [])
    )
    catalog_scores = open_catalog(spark, data_dir, latest_scores).restrict(
        deduplicate_scores(latest_scores)
    )
    return top_k_per_user(catalog_scores, k).select(
        *PAIR_WINDOW_KEY, "item_rank", "score"
    )


def recommend_related_items(
    spark: SparkSession,
    data_dir: PathName,
    k: int = 3,
    settings: Settings = MAIN,
    light_user_items: int = LIGHT_USER_MAX_ITEMS,
) -> DataFrame:
    """Return each user's top ``k`` unseen catalogue items by similarity to one of their seed items.

    Seed items are those the user favourited, carted or bought in the window. Similarity is the Jaccard index of
    the users who took any of those actions on each item. ``light_user_items`` affects only performance.
    """
    log = open_log(spark, data_dir)
    target_days = prediction_days(log)
    has_intent = has_code(BEHAVIOR_CODES["fav"], CART, BUY)
    in_window = is_on_days(
        "event_date", shift_days(target_days, range(-settings.window_days, 0))
    )
    flags = {
        "is_wanted": has_intent,
        "is_seen": in_window,
        "is_seed": has_intent & in_window,
    }
    pairs = log.events().filter(has_intent | in_window).groupBy(*PAIR_KEY)
    pairs = pairs.agg(*(bool_or(flag).alias(name) for name, flag in flags.items()))
    pairs = checkpoint_df(open_catalog(spark, data_dir, log.rows).flag(pairs))
    seen_pairs = pairs.filter("is_seen AND in_catalog").select(*PAIR_KEY)
    return related_items(
        pairs.filter("is_wanted"), seen_pairs, k, light_user_items
    ).select(
        lit(max(target_days, default=None)).cast("date").alias("label_day"),
        *PAIR_KEY,
        "item_rank",
        "seed_item_id",
        col("score").alias("similarity"),
    )


def _candidates_with_scores(
    log: EventLog, scores: DataFrame, settings: Settings
) -> DataFrame:
    """Left join next-day candidates to their deduplicated scores.

    Both sides are aggregated by the join key, so the join reuses their shuffles.
    """
    next_day_scores = deduplicate_scores(
        scores.filter(is_on_days("label_day", prediction_days(log)))
    )
    return candidate_pairs(log, settings).join(next_day_scores, PAIR_WINDOW_KEY, "left")


def _publish_recommendations(
    log: EventLog,
    candidates: DataFrame,
    threshold: float | None,
    catalog: Catalog,
    output: Location,
) -> DataFrame:
    if threshold is None:
        decisions = report_no_eligible_windows(log, output)
    else:
        decisions = publish(log, candidates, threshold, catalog, output)
    return select_final_pairs(decisions).select(
        *PAIR_KEY, "score", "threshold", "carted"
    )
