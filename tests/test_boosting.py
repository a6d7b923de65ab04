import json
import math
from statistics import fmean

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from cartcast.columns import FEATURE_COLUMNS, PAIR_KEY
from cartcast.operators import boosting
from cartcast.operators.boosting import PurchaseModel, feature_array, to_weighted_rows
from cartcast.operators.features import labelled_pairs
from cartcast.operators.sampling import balanced_sample
from cartcast.operators.training_set import TrainingSet
from cartcast.operators.tuning import fit_window
from cartcast.plans.common import open_log
from cartcast.runtime import create_local_df
from cartcast.settings import MAIN
from cartcast.sources.locations import Location
from tests.support import assert_rows, reference_best_threshold, collect_sorted

SETTINGS = MAIN.with_trees(n_trees=3, min_leaf_rows=10)


@pytest.fixture(scope="module")
def training(spark, month_shop):
    return TrainingSet.from_log(open_log(spark, month_shop), SETTINGS, latest=1)


@pytest.fixture(scope="module")
def pairs(spark, month_shop, training):
    return labelled_pairs(open_log(spark, month_shop), SETTINGS, training.days)


@pytest.fixture(scope="module")
def tuned(training):
    return fit_window(training, training.days[0], SETTINGS)


def make_patterns(spark, *counts):
    """Patterns given as (view_cnt, pos_n, neg_n); the other features are 0."""
    rows = (
        {"view_cnt": view_cnt, "pos_n": pos_n, "neg_n": neg_n}
        for view_cnt, pos_n, neg_n in counts
    )
    df = create_local_df(spark, "view_cnt bigint, pos_n bigint, neg_n bigint", rows)
    return df.withColumns({feature: lit(0) for feature in FEATURE_COLUMNS[1:]})


def test_class_weights_are_balanced(spark):
    weighted_df = to_weighted_rows(
        make_patterns(spark, (1, 2, 900), (2, 98, 0)), max_copies=5
    )
    assert_rows(
        collect_sorted(weighted_df.groupBy("label").agg(F.sum("weight"), count("*"))),
        [(0, 500, 5), (1, 500, 7)],
    )


def test_fit_on_patterns_matches_fit_on_pairs(training, pairs):
    settings = MAIN.with_trees(
        n_trees=3, min_leaf_rows=3, max_leaves=4, feature_fraction=1.0
    )
    (window,) = training.windows
    class_size = expr(f"if(label = 1, {window.pos_n}, {window.train_n - window.pos_n})")
    per_pair_df = balanced_sample(pairs, settings).select(
        array_to_vector(feature_array()).alias("features"),
        "label",
        (window.train_n / (2 * class_size)).alias("weight"),
    )
    estimator = GBTClassifier(
        weightCol="weight",
        maxIter=3,
        stepSize=0.05,
        maxDepth=2,
        minInstancesPerNode=3,
        maxBins=255,
    )
    pair_model = PurchaseModel(estimator.fit(per_pair_df), settings)
    pattern_model = PurchaseModel.fit(training.sample(window.label_day), settings)
    assert_rows(
        collect_sorted(pattern_model.score(pairs), *PAIR_KEY, "score"),
        collect_sorted(pair_model.score(pairs), *PAIR_KEY, "score"),
    )


@pytest.mark.parametrize(("buyers", "splits"), [(49, False), (50, True)])
def test_min_leaf_size_counts_pairs_not_patterns(spark, buyers, splits):
    patterns_df = make_patterns(spark, (1, 0, 500), (2, buyers, 0))
    model = PurchaseModel.fit(
        patterns_df, MAIN.with_trees(n_trees=1, feature_fraction=1.0)
    )
    assert model.importances() == dict.fromkeys(FEATURE_COLUMNS, 0.0) | {
        "view_cnt": float(splits)
    }


@pytest.mark.parametrize(
    "counts", [[(1, 5, 0)], [(1, 5, 15)]], ids=["one class", "one pattern"]
)
def test_degenerate_training_window_still_produces_scores(spark, counts):
    patterns_df = make_patterns(spark, *counts)
    model = PurchaseModel.fit(patterns_df, MAIN.with_trees(n_trees=2, min_leaf_rows=1))
    ((score,),) = collect_sorted(model.score(patterns_df), "score")
    assert 0.5 <= score + 1e-9 < 1


def test_multi_partition_fit_preserves_loss(training, tuned, monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 100)
    sample_df = training.sample(*training.days)
    assert (
        to_weighted_rows(sample_df, 10).select(spark_partition_id()).distinct().count()
        == 4
    )
    distributed_model = PurchaseModel.fit(sample_df, SETTINGS)
    assert distributed_model.loss_by_tree_count(sample_df) == pytest.approx(
        tuned.model.loss_by_tree_count(sample_df)
    )


def test_threshold_tuning_on_patterns_matches_brute_force_on_pairs(tuned, pairs):
    scored = collect_sorted(tuned.model.score(pairs), "score", "label")
    assert (tuned.hundredths, tuned.f1) == pytest.approx(
        reference_best_threshold(scored, MAIN.threshold_grid)
    )


def test_loss_is_class_averaged_natural_log_loss(training, tuned, pairs):
    scored = collect_sorted(tuned.model.score(pairs), "score", "label")
    positive_loss = fmean(-math.log(score) for score, label in scored if label)
    negative_loss = fmean(-math.log(1 - score) for score, label in scored if not label)
    losses = tuned.model.loss_by_tree_count(training.whole(*training.days))
    assert len(losses) == 3 and losses[-1] == pytest.approx(
        (positive_loss + negative_loss) / 2
    )


def test_load_restores_saved_model_and_rejects_incompatible_or_missing_model(
    spark, tuned, pairs, tmp_path
):
    model_dir = Location(spark, str(tmp_path))
    tuned.model.save(model_dir)
    loaded = PurchaseModel.load(model_dir)
    assert (loaded.settings, loaded.n_trees) == (SETTINGS, 3)
    assert collect_sorted(loaded.score(pairs)) == collect_sorted(
        tuned.model.score(pairs)
    )

    manifest = json.loads((tmp_path / "manifest.json").read_text())
    (model_dir / "manifest.json").write_json(
        manifest | {"features": FEATURE_COLUMNS[::-1]}
    )
    with pytest.raises(ValueError, match="other features"):
        PurchaseModel.load(model_dir)
    with pytest.raises(FileNotFoundError):
        PurchaseModel.load(model_dir / "elsewhere")
