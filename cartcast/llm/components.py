"""Build similarity graphs within groups of rows and compute their connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from cartcast.llm.execution import map_batches, stored
from cartcast.operators.lookup import salted_join

EDGE_SCHEMA = "node long, root long"

Comparison = Callable[[pa.Table, pa.Table | None], tuple[np.ndarray, np.ndarray]]


def star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a star forest, with one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def find_edges_within_groups(
    df: DataFrame, group_cols: list[str], block_size: int, compare: Comparison
) -> DataFrame:
    """Return the edges that ``compare`` finds between the rows of each group.

    Groups with more than ``block_size`` rows are split into blocks, and each pair of blocks is compared independently.
    ``compare`` takes two blocks, or one block and None, and returns star edges, so edges never outnumber its rows.
    """
    sizes_df = df.groupBy(*group_cols).count().filter("count > 1")
    n_blocks = ceil(col("count") / block_size)
    blocks_df = salted_join(df, sizes_df, group_cols, "inner").withColumn(
        "part", pmod(xxhash64(*df.columns), n_blocks)
    )
    block_pairs_df = blocks_df.withColumn(
        "other", explode(sequence(lit(0), n_blocks - 1))
    ).select(
        *df.columns,
        least("part", "other").alias("low"),
        greatest("part", "other").alias("high"),
        (col("part") > col("other")).alias("is_high"),
    )

    def compare_blocks(table: pa.Table) -> pa.Table:
        high_block = (
            None
            if table["low"][0] == table["high"][0]
            else table.filter(table["is_high"])
        )
        return pa.table(
            list(compare(table.filter(pc.invert(table["is_high"])), high_block)),
            ["node", "root"],
        )

    return block_pairs_df.groupBy(*group_cols, "low", "high").applyInArrow(
        compare_blocks, EDGE_SCHEMA
    )


def component_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component. Roots themselves get no row.

    ``links`` holds undirected edges in the columns ``node`` and ``root``. Alternating large-star and small-star
    steps (Kiveris et al., 2014) turn each component into a star. Each step uses a pre-aggregated minimum and a salted
    join, so components can be of any size. Contracting each batch locally between steps avoids most iterations.
    """
    links = _contract_edges(links)
    while not _is_star_forest(links):
        links = _contract_edges(_small_star(_contract_edges(_large_star(links))))
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbors_df = links.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    joined_df = salted_join(
        links.withColumnRenamed("root", "via"), min_neighbors_df, ["via"], "left"
    )
    return joined_df.select("node", coalesce("lowest", "via").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = salted_join(
        links,
        links.groupBy("node").agg(F.min("root").alias("lowest")),
        ["node"],
        "inner",
    )
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined_df.select(source_node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has no other edges."""
    endpoints_df = links.select(
        posexplode(array("root", "node")).alias("as_leaf", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.sum("as_leaf").alias("as_leaf"), count("*").alias("n_links")
    )
    return degrees_df.filter("as_leaf > 0 AND n_links > 1").count() == 0


def _contract_edges(links: DataFrame) -> DataFrame:
    return stored(map_batches(links.distinct(), _contract_batch, EDGE_SCHEMA))


def _contract_batch(links: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        list(star_edges(links["node"].to_numpy(), links["root"].to_numpy())),
        ["node", "root"],
    )
