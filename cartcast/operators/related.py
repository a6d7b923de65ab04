"""Find items related to a user's recent interests, by the Jaccard similarity of the items' user sets.

The self-join on user is quadratic in a user's item count, so only *light* users go through it. *Heavy* users, such
as crawlers, are collected into a list per item. For any seed, items with the same list differ only in popularity and
light users, so only the least popular few items of each list are needed as candidates. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, row_number

from cartcast.columns import PAIR_KEY
from cartcast.operators.lookup import lookup_join, salted_join
from cartcast.operators.selection import top_k_per_user
from cartcast.runtime import shuffle_partitions
from cartcast.sources.sinks import checkpoint_df

LIGHT_USER_MAX_ITEMS = 200


def related_items(
    interests: DataFrame,
    seen: DataFrame,
    k: int,
    max_light_items: int = LIGHT_USER_MAX_ITEMS,
) -> DataFrame:
    """Return each user's ``k`` catalogue items most similar to one of their seeds, with ``score`` and ``seed_item_id``.

    ``interests`` is materialised, with one row per pair of interest and the flags ``is_seed`` and ``in_catalog``.
    ``seen`` holds the pairs with catalogue items that must not be recommended, including the seeds.
    """
    seeds = interests.filter("is_seed").selectExpr("user_id", "item_id AS seed_item_id")
    # Fetch one extra neighbour per seen item, so that k remain after the seen items are excluded.
    seeds = salted_join(seeds, seen.groupBy("user_id").count(), ["user_id"], "left")
    seeds = checkpoint_df(
        seeds.selectExpr(
            "user_id", "seed_item_id", f"{k} + coalesce(count, 0) AS depth"
        )
    )
    depths = seeds.groupBy("seed_item_id").agg(F.max("depth").alias("depth"))
    neighbours = _salted_top_n(
        _compute_item_similarities(interests, depths, max_light_items),
        "seed_item_id",
        "-score",
    )
    candidates = (
        seeds.selectExpr(
            "user_id", "seed_item_id", "explode(sequence(1, int(depth))) AS place"
        )
        .transform(
            lambda df: salted_join(
                df, neighbours.drop("depth"), ["seed_item_id", "place"], "inner"
            )
        )
        .groupBy(*PAIR_KEY)
        .agg(
            expr("max(score) AS score"),
            expr("min(struct(-score, seed_item_id)).seed_item_id AS seed_item_id"),
        )
    )
    return top_k_per_user(candidates.join(seen, PAIR_KEY, "left_anti"), k)


def _compute_item_similarities(
    interests: DataFrame, depths: DataFrame, max_light_items: int
) -> DataFrame:
    """Compute the Jaccard ``score`` between each seed item and at least its ``depth`` most similar catalogue items."""
    user_flags = interests.groupBy("user_id").agg(
        expr(f"count(*) > {max_light_items} AS is_heavy")
    )
    interests = salted_join(interests, user_flags, ["user_id"], "inner")
    interests = checkpoint_df(
        lookup_join(
            interests,
            depths.withColumnRenamed("seed_item_id", "item_id"),
            ["item_id"],
            "left",
        )
    )
    items = checkpoint_df(
        interests.groupBy("item_id", "in_catalog", "depth").agg(
            expr("count(*) AS n_users"),
            expr("sort_array(collect_list(if(is_heavy, user_id, NULL))) AS heavy"),
        )
    )
    seed_items = items.filter("depth IS NOT NULL").selectExpr(
        "item_id AS seed_item_id",
        "depth",
        "n_users AS seed_n_users",
        "heavy AS seed_heavy",
    )
    catalog_items = items.filter("in_catalog").select("item_id", "n_users", "heavy")

    light_interests = interests.filter("NOT is_heavy")
    cooccurrences = (
        light_interests.filter("depth IS NOT NULL")
        .selectExpr("user_id", "item_id AS seed_item_id")
        .join(light_interests.filter("in_catalog"), "user_id")
        .selectExpr("seed_item_id", "item_id", "1 AS n_light")
    )
    pairs = cooccurrences.unionByName(
        _get_heavy_user_candidates(seed_items, catalog_items).withColumn(
            "n_light", lit(0)
        )
    )
    pairs = checkpoint_df(
        pairs.groupBy("seed_item_id", "item_id").agg(F.sum("n_light").alias("n_light"))
    )
    df = lookup_join(
        lookup_join(pairs, catalog_items, ["item_id"], "inner"),
        seed_items,
        ["seed_item_id"],
        "inner",
    )
    overlap = "(n_light + size(array_intersect(heavy, seed_heavy)))"
    return df.selectExpr(
        "seed_item_id",
        "item_id",
        "depth",
        f"{overlap} / (n_users + seed_n_users - {overlap}) AS score",
    )


def _get_heavy_user_candidates(
    seed_items: DataFrame, catalog_items: DataFrame
) -> DataFrame:
    """Pair each seed item with the ``depth`` least popular items of every heavy-user list that overlaps its own."""
    catalog_items = catalog_items.filter("size(heavy) > 0")
    groups = (
        catalog_items.groupBy("heavy").count().withColumn("user_id", explode("heavy"))
    )
    overlaps = seed_items.selectExpr(
        "seed_item_id", "depth", "explode(seed_heavy) AS user_id"
    ).join(groups, "user_id")
    overlaps = overlaps.selectExpr(
        "seed_item_id", "heavy", "int(least(depth, count)) AS depth"
    )
    overlaps = checkpoint_df(overlaps.distinct())
    candidates = salted_join(
        catalog_items,
        overlaps.groupBy("heavy").agg(F.max("depth").alias("depth")),
        ["heavy"],
        "inner",
    )
    ranks = overlaps.selectExpr(
        "seed_item_id", "heavy", "explode(sequence(1, depth)) AS place"
    )
    least_popular = _salted_top_n(candidates, "heavy", "n_users").select(
        "heavy", "place", "item_id"
    )
    return salted_join(ranks, least_popular, ["heavy", "place"], "inner").select(
        "seed_item_id", "item_id"
    )


def _salted_top_n(df: DataFrame, group_col: str, order_expr: str) -> DataFrame:
    """Return each group's top ``depth`` rows, with their rank as ``place``, pre-filtering by salt to limit skew."""
    for salt in (
        pmod(F.hash("item_id"), lit(shuffle_partitions(df.sparkSession))),
        lit(0),
    ):
        rank = row_number().over(
            Window.partitionBy(group_col, salt).orderBy(expr(order_expr), "item_id")
        )
        df = df.withColumn("place", rank).filter("place <= depth")
    return df
