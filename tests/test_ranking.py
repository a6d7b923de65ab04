import random

import numpy as np
import pytest

from cartcast.operators.ranking import (
    compare_distributions,
    describe_by_group,
    describe_column,
    compute_ranking_metrics,
)
from cartcast.plans.profiles import profile_scores
from cartcast.runtime import create_local_df
from tests.support import assert_rows, auc, collect_sorted, session_settings


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Keep small inputs spread over many partitions to simulate large inputs."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
    }
    with session_settings(spark, conf):
        yield


@pytest.fixture(scope="module")
def groups():
    """Three groups of (score, label) rows, with about a third of the scores fixed at 0.5 to force ties."""
    rng = random.Random(5)

    def make_row(label):
        return rng.choice([0.5, rng.gauss(label, 1), rng.randrange(4) / 4]), label

    return {
        size: [
            make_row(1),
            make_row(0),
            *(make_row(int(rng.random() < 0.2)) for _ in range(size - 2)),
        ]
        for size in (2, 101, 1500)
    }


def make_ranking_df(spark, groups):
    rows = (
        {
            "part": group_id,
            "score": score,
            "value": score,
            "n": 1,
            "pos_n": label,
            "neg_n": 1 - label,
        }
        for group_id, scored in groups.items()
        for score, label in scored
    )
    return create_local_df(
        spark,
        "part int, score double, value double, n bigint, pos_n bigint, neg_n bigint",
        rows,
    )


def test_describe_by_group_matches_numpy(spark, groups):
    percentiles = [0, 1, 50, 70, 99, 100]
    expected = []
    for group_id, scored in groups.items():
        values = np.array([score for score, _ in scored])
        stats = [
            values.mean(),
            values.std(ddof=1),
            values.min(),
            *np.percentile(values, percentiles),
            values.max(),
        ]
        expected.append((group_id, len(values), *stats))
    assert_rows(
        collect_sorted(
            describe_by_group(make_ranking_df(spark, groups), ["part"], percentiles)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("size", "value"),
    [
        (9_999, "randn(1)"),
        (10_000, "randn(2)"),
        (300_001, "-id * id"),
        (
            300_000,
            "CASE WHEN id % 3 = 0 THEN 0.5 WHEN id % 5 = 0 THEN int(randn(3)) ELSE exp(9 * randn(4)) END",
        ),
        (200_000, "int(id >= 100000)"),
    ],
    ids=[
        "too short for bands",
        "shortest with bands",
        "sorted",
        "ties and outliers",
        "median in a gap",
    ],
)
def test_describe_column_is_exact_when_ranking_only_percentile_bands(
    spark, size, value
):
    percentiles = [0, 50, 51, 99, 100]
    df = spark.range(size, numPartitions=37).selectExpr(f"double({value}) AS value")
    values = df.toArrow()["value"].to_numpy()
    expected = (
        size,
        values.mean(),
        values.std(ddof=1),
        values.min(),
        *np.percentile(values, percentiles),
        values.max(),
    )
    assert_rows(collect_sorted(describe_column(df, percentiles)), [expected])


def test_percentiles_are_exact_with_low_sketch_accuracy(spark, monkeypatch):
    monkeypatch.setattr("cartcast.operators.ranking._SKETCH_ACCURACY", 5)
    df = spark.range(20_001).selectExpr("double(id) AS value")
    assert collect_sorted(describe_column(df, [33, 77]), "p33", "p77") == [
        (6600, 15_400)
    ]


def test_auc_and_average_precision_match_reference(spark, groups):
    expected = []
    for group_id, scored in groups.items():
        precisions = [
            np.mean([label for score, label in scored if score >= cutoff])
            for cutoff, is_positive in scored
            if is_positive
        ]
        expected.append(
            (
                group_id,
                len(precisions),
                len(scored) - len(precisions),
                auc(scored),
                np.mean(precisions),
            )
        )
    assert_rows(
        collect_sorted(
            compute_ranking_metrics(make_ranking_df(spark, groups), ["part"])
        ),
        expected,
    )


def test_ks_statistic_matches_reference(spark, groups):
    expected = []
    for group_id, scored in groups.items():
        positives, negatives = (
            np.array([score for score, label in scored if label == target])
            for target in (1, 0)
        )
        ks_statistic = max(
            abs((positives <= score).mean() - (negatives <= score).mean())
            for score, _ in scored
        )
        expected.append((group_id, positives.mean(), negatives.mean(), ks_statistic))
    assert_rows(
        collect_sorted(
            compare_distributions(
                make_ranking_df(spark, groups), ["part"], "pos_n", "neg_n"
            )
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        (
            [0.1, 0.2, 0.4, 0.8, None],
            (4, 0.375, 0.30957, 0.1, 0.3, 0.44, 0.56, 0.68, 0.74, 0.788, 0.8),
        ),
        ([0.3, float("nan"), float("inf")], (1, 0.3, None, *[0.3] * 8)),
    ],
)
def test_score_profile_matches_hand_computed_values(spark, scores, expected):
    profile_df = profile_scores(
        create_local_df(spark, "score double", ({"score": score} for score in scores))
    )
    assert_rows(collect_sorted(profile_df), [expected], tolerance=1e-5)
