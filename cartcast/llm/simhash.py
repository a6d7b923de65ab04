"""Near-duplicate detection using 64-bit SimHash fingerprints and exact, tiled Hamming distance comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, struct
from xxhash import xxh64_intdigest

from cartcast.llm.components import (
    component_roots,
    find_edges_within_groups,
    star_edges,
)
from cartcast.llm.corpus import (
    ROW_KEY,
    filter_kept_rows,
    select_keyed_texts,
    utf8_texts,
)
from cartcast.llm.execution import batch_udf, stored
from cartcast.operators.lookup import salted_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_ROWS = 4096

_SHINGLE_SEED = 42
_BITS = 64
_TILE_ROWS = 512


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``fingerprint`` (the 64-bit SimHash as a long) for each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles, after ASCII lowercasing.
    A text shorter than ``shingle_words`` is a single shingle, and a null or blank text has fingerprint zero.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in utf8_texts(texts)],
            pa.int64(),
        )

    simhash_udf = batch_udf(documents.sparkSession, simhash, "long")
    return select_keyed_texts(documents).select(
        *ROW_KEY, simhash_udf("text").alias("fingerprint")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns the columns of ``fingerprints`` for each row, plus ``component_id`` (the group's smallest id) and
    ``is_first`` (whether the row is the group's representative). Null and blank texts are linked like any others.
    Rows that share an id are each grouped by their own text; duplicate rows produce duplicate results. Null ids sort
    last. Other columns are ignored, and empty input returns no rows.
    """
    hashed = stored(fingerprints(documents, shingle_words))
    roots = component_roots(
        near_duplicate_edges(
            stored(hashed.select("fingerprint").distinct()), max_distance, shard_rows
        )
    )
    members = salted_join(
        hashed, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"], "left"
    )
    members = stored(members.withColumn("root", coalesce("root", "fingerprint")))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *ROW_KEY)
    representatives = members.groupBy("root").agg(F.min(sort_key).alias("first"))
    return salted_join(members, representatives, ["root"], "inner").select(
        *ROW_KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group in ``near_duplicate_groups``: the one with the smallest id."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    return filter_kept_rows(documents, groups.withColumnRenamed("is_first", "kept"))


def near_duplicate_edges(
    hashes: DataFrame, max_distance: int = MAX_DISTANCE, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges that connect all distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Fingerprints are tiled by popcount, and tiles are compared exhaustively unless their popcounts alone rule out a
    match. To keep the cost proportional to the corpus size, tiles are built within shards of about ``shard_rows``
    fingerprints, chosen so that every near-duplicate pair shares a shard.
    """
    masks = shard_masks(hashes.count() // shard_rows, max_distance)
    shard_keys = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    sharded = hashes.select(
        "fingerprint", posexplode(shard_keys).alias("mask_no", "key")
    )

    def compare_tiles(
        left: pa.Table, right: pa.Table | None
    ) -> tuple[np.ndarray, np.ndarray]:
        right_hashes = None if right is None else right["fingerprint"].to_numpy()
        return tile_edges(left["fingerprint"].to_numpy(), right_hashes, max_distance)

    return find_edges_within_groups(
        sharded, ["mask_no", "key"], 2 * shard_rows, compare_tiles
    )


def shard_masks(n_shards: int, max_distance: int) -> list[int]:
    """Return bit masks with more than ``n_shards`` values each, such that near duplicates match under at least one.

    Bits are assigned to blocks round-robin. Near duplicates differ in at most ``max_distance`` blocks, so there is a
    mask for each combination of remaining blocks. Uses the fewest blocks that still leave enough bits.
    """
    if not 0 <= max_distance < _BITS // 4:
        raise ValueError(f"max_distance must be between 0 and {_BITS // 4 - 1}")
    n_bits = n_shards.bit_length()
    n_blocks = next(
        n
        for n in range(max_distance + 1, _BITS + 1)
        if _BITS // n * (n - max_distance) >= n_bits
    )
    masks = {
        sum(
            1 << bit
            for bit in [bit for bit in range(_BITS) if bit % n_blocks in blocks][
                :n_bits
            ]
        )
        for blocks in combinations(range(n_blocks), n_blocks - max_distance)
    }
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def tile_edges(
    left: np.ndarray, right: np.ndarray | None, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return star edges for near duplicates across two fingerprint arrays, or within ``left`` if ``right`` is None."""
    nodes = roots = np.empty(0, np.int64)
    left_tiles = list(_iter_tiles(left))
    right_tiles = left_tiles if right is None else list(_iter_tiles(right))
    for tile_idx, (left_popcount, left_tile) in enumerate(left_tiles):
        for right_popcount, right_tile in right_tiles[
            tile_idx if right is None else 0 :
        ]:
            if abs(left_popcount - right_popcount) > max_distance:
                continue
            is_match = (
                np.bitwise_count((left_tile[:, None] ^ right_tile).view(np.uint64))
                <= max_distance
            )
            if left_tile is right_tile:
                np.fill_diagonal(is_match, False)
            if is_match.any():
                left_idx, right_idx = np.nonzero(is_match)
                nodes, roots = star_edges(
                    np.append(nodes, left_tile[left_idx]),
                    np.append(roots, right_tile[right_idx]),
                )
    return nodes, roots


def _iter_tiles(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    popcounts = np.bitwise_count(hashes.view(np.uint64))
    for popcount in np.unique(popcounts).tolist():
        bucket = hashes[popcounts == popcount]
        yield from (
            (popcount, bucket[start : start + _TILE_ROWS])
            for start in range(0, len(bucket), _TILE_ROWS)
        )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )
