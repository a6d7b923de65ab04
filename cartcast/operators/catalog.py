"""Item catalog: the items eligible for recommendation and their categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from cartcast.operators.lookup import fits_broadcast, lookup_join

UNKNOWN_CATEGORY = -1


def latest_line_per_item(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate by item, taking the category from the highest ``line_no`` even if it is unknown."""
    category = expr(
        f"coalesce(max_by(item_category, line_no), {UNKNOWN_CATEGORY}L) AS item_category"
    )
    return (
        lines.filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(category, *aggregates)
    )


class Catalog:
    """Item lookup over deduplicated catalog ``lines``, so joins never fan out.

    ``item_id`` is cast to its type in ``reference_df``, the table whose items will be looked up.
    """

    def __init__(self, lines: DataFrame, reference_df: DataFrame) -> None:
        lines = lines.withColumn(
            "item_id", col("item_id").try_cast(reference_df.schema["item_id"].dataType)
        )
        self._items = latest_line_per_item(lines, lit(True).alias("in_catalog"))
        # The raw lines are an upper bound on the deduplicated items and can be sized without a shuffle.
        self._small = fits_broadcast(lines.select("item_id", "item_category"))

    def fingerprint(self) -> int:
        """Return a hash of the item IDs that changes when an item is added or removed."""
        return self._items.agg(expr("coalesce(bit_xor(xxhash64(item_id)), 0)")).first()[
            0
        ]

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose item is in the catalog."""
        return self._join(df, "left_semi").select(*df.columns)

    def flag(self, df: DataFrame) -> DataFrame:
        """Add a boolean ``in_catalog`` column."""
        return self._join(df, "left").selectExpr(
            *df.columns, "in_catalog IS NOT NULL AS in_catalog"
        )

    def categorise(self, df: DataFrame, traffic: DataFrame | None = None) -> DataFrame:
        """Add or replace ``item_category``, using -1 for items not in the catalog.

        If ``df`` is expensive to compute, pass its source log rows as ``traffic`` to detect hot keys from them.
        """
        df = df.drop("item_category")
        category_sql = f"coalesce(item_category, {UNKNOWN_CATEGORY}) AS item_category"
        return self._join(df, "left", traffic).selectExpr(*df.columns, category_sql)

    def _join(
        self, df: DataFrame, how: str, traffic: DataFrame | None = None
    ) -> DataFrame:
        return lookup_join(df, self._items, ["item_id"], how, self._small, traffic)
