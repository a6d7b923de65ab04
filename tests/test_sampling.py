import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from cartcast import MAIN, VARIANT, Settings
from cartcast.operators.sampling import balanced_sample, compute_bucket_bits
from cartcast.plans.common_sql import PAIRS
from cartcast.plans.training_sets import balanced_training_sample
from cartcast.plans.training_sets_sql import BALANCE_PLAN
from cartcast.runtime import create_local_df
from tests.shops import day
from tests.support import connect_database, collect_sorted

# Counts per window: (positives, negatives, negatives sampled by MAIN, negatives sampled by VARIANT).
QUOTAS = [
    (0, 50, 50, 50),
    (7, 0, 0, 0),
    (10, 20, 20, 20),
    (99, 5000, 297, 495),
    (100, 5000, 200, 300),
    (499, 5000, 998, 1497),
    (500, 5000, 750, 1000),
    (501, 60000, 751, 1002),
]


@pytest.fixture(scope="module")
def pairs(spark):
    windows_df = create_local_df(
        spark,
        "label_day date, pos_n int, neg_n int",
        (
            {"label_day": day(index), "pos_n": quota[0], "neg_n": quota[1]}
            for index, quota in enumerate(QUOTAS)
        ),
    )
    users_df = windows_df.selectExpr(
        "*", "explode(sequence(1, pos_n + neg_n)) AS user_id"
    )
    return users_df.selectExpr(
        "label_day", "user_id", "7 AS item_id", "int(user_id <= pos_n) AS label"
    )


@pytest.mark.parametrize(("settings", "column"), [(MAIN, 2), (VARIANT, 3)])
def test_sample_counts_match_quota_per_window(pairs, settings, column):
    counts_df = (
        balanced_sample(pairs, settings)
        .groupBy("label_day")
        .agg(F.sum("label"), expr("sum(1 - label)"))
    )
    assert [row[1:] for row in collect_sorted(counts_df)] == [
        (quota[0], quota[column]) for quota in QUOTAS
    ]


@pytest.mark.parametrize("neg_n", [100, 10**6, 10**12])
def test_bucket_count_scales_with_sqrt_of_negative_count(neg_n):
    assert math.sqrt(neg_n) <= 2 ** compute_bucket_bits(neg_n) <= 2 * math.sqrt(neg_n)


def test_sample_depends_on_seed_but_not_partitioning(pairs):
    sample = collect_sorted(balanced_sample(pairs, MAIN))
    assert (
        collect_sorted(
            balanced_sample(
                pairs.repartition(5).sortWithinPartitions(desc("user_id")), MAIN
            )
        )
        == sample
    )
    reseeded = collect_sorted(balanced_sample(pairs, Settings(seed=43)))
    assert len(reseeded) == len(sample) and [row[:3] for row in reseeded] != [
        row[:3] for row in sample
    ]


@pytest.mark.parametrize("shop_name", ["month_shop", "odd_shop"])
def test_training_sample_is_complete_and_unbiased(spark, request, shop_name):
    data_dir = request.getfixturevalue(shop_name)
    connection = connect_database(data_dir)
    connection.register("kept", balanced_training_sample(spark, data_dir).toArrow())
    class_counts = connection.sql(
        "SELECT label_day, sum(label), sum(1 - label) FROM kept GROUP BY 1 ORDER BY 1"
    )
    balance_plan = connection.sql(BALANCE_PLAN).filter("preset = 'main' AND pos_n >= 5")
    assert (
        class_counts.fetchall()
        == balance_plan.select("label_day, pos_n, neg_kept")
        .order("label_day")
        .fetchall()
    )

    unmatched_sql = "SELECT * EXCLUDE (shuffle_key) FROM kept EXCEPT ALL SELECT label_day, user_id, item_id, label"
    assert (
        connection.sql(f"WITH {PAIRS} {unmatched_sql} FROM training").fetchall() == []
    )

    is_recent_sql = "(hours_to_pred <= 24)::INT"
    recent_rates = connection.sql(f"""WITH {PAIRS}
        SELECT avg({is_recent_sql}), avg({is_recent_sql}) FILTER (shuffle_key IS NOT NULL), count(shuffle_key) AS n
        FROM training LEFT JOIN kept USING (label_day, user_id, item_id, label)
        WHERE label = 0 GROUP BY label_day HAVING n > 0""")
    for population_rate, sample_rate, n in recent_rates.fetchall():
        assert abs(sample_rate - population_rate) <= 4 * math.sqrt(
            population_rate * (1 - population_rate) / n
        )

    ((correlation, n),) = connection.sql(
        "SELECT corr(shuffle_key, label), count(*) FROM kept"
    ).fetchall()
    assert abs(correlation) <= 4 / math.sqrt(n)
