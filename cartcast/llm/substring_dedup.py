"""Substring deduplication: remove passages found in an earlier document, using seed-and-extend on winnowed anchors.

Each window of ``min_words`` words selects its word n-gram with the lowest hash as its *anchor*
(winnowing: Schleimer et al., 2003). Identical windows select identical anchors, so every duplicate passage contains
one. A *site* is one occurrence of an anchor, and its *context* is the span of all windows that selected it. A *seed*
pairs a site with a site in an earlier document and is extended in both directions by comparing the actual words. A
64-bit hash collision can therefore cause a missed duplicate, but never an incorrect removal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from cartcast.llm.arrays import SpanHashes, expand_ranges, offsets, find_true_runs
from cartcast.llm.corpus import ROW_KEY, row_key, text_or_empty, utf8_texts
from cartcast.llm.execution import map_batches, stored
from cartcast.operators.lookup import salted_join
from cartcast.runtime import shuffle_partitions

_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_POSITIONS_TYPE = pa.list_(pa.int32())

# ``at`` is the anchor's start, and ``start`` and ``end`` delimit the context; all are zero-based word positions. A context
# that occurs several times in a document is one row, with each occurrence's offset from the first in ``repeats``.
_SITE_SCHEMA = pa.schema(
    {
        "key": _KEY_TYPE,
        "anchor": pa.int64(),
        "context": pa.int64(),
        "at": pa.int32(),
        **_SPAN_FIELDS,
        "repeats": _POSITIONS_TYPE,
    }
)
# An excerpt from an earlier document, aligned with document ``key`` at word position ``start``.
_EXCERPT_SCHEMA = pa.schema(
    {
        "key": _KEY_TYPE,
        "start": pa.int32(),
        "seeds": _POSITIONS_TYPE,
        "words": pa.binary(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct(_SPAN_FIELDS)),
    }
)


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    anchor_words: int = 20,
    max_partners: int = 8,
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also appears in a document with a smaller id.

    Each site needs only a few seeds, however frequent its passage is. If an earlier document has the same context, one
    seed covers all its windows. Otherwise the site is paired with the anchor's other contexts, if there are at most
    ``max_partners``. Above that limit, full windows are used as anchors, which again need one seed each.
    ``anchor_words`` and ``max_partners`` therefore affect only performance, not the result.

    Returns ``doc_id``, ``text`` (the remaining words joined by single spaces), ``n_words``, ``n_removed`` and
    ``removed_spans`` (zero-based word positions, end exclusive) for each row. Duplicates within a single document are
    kept. Null text is treated as empty. Rows that share an id are not deduplicated against each other, and rows with a
    null id are excluded from matching. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    matcher = _Matcher(min_words, anchor_words)
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    sites = stored(
        map_batches(
            texts.where("key.doc_id IS NOT NULL"),
            matcher.winnow,
            from_arrow_schema(_SITE_SCHEMA),
        )
    )
    anchor_flags = sites.groupBy("anchor").agg(
        (F.min("key.doc_id") < F.max("key.doc_id")).alias("is_shared")
    )
    shared_sites = salted_join(
        sites, anchor_flags.where("is_shared"), ["anchor"], "left_semi"
    )
    shared_sites = stored(_with_predecessor(shared_sites))

    first_sites = shared_sites.where(col("partner").isNull()).drop("partner")
    partner_counts = (
        first_sites.groupBy("anchor")
        .agg((count("*") - 1).alias("n_partners"))
        .where("n_partners > 0")
    )
    candidates = stored(salted_join(first_sites, partner_counts, ["anchor"], "inner"))
    earlier_sites = collect_list(_site_struct()).over(
        _earlier_documents_window("anchor")
    )
    low_fanout = candidates.where(col("n_partners") <= max_partners).withColumn(
        "partner", earlier_sites
    )
    low_fanout = low_fanout.withColumn("partner", explode("partner"))

    # The three joins below reuse a single shuffle of the texts.
    def join_texts(
        df: DataFrame, output_col: str, item: Column, how: str = "inner"
    ) -> DataFrame:
        return texts.join(
            df.groupBy("key").agg(collect_set(item).alias(output_col)).hint("merge"),
            "key",
            how,
        )

    high_fanout = _explode_occurrences(
        candidates.where(col("n_partners") > max_partners)
    )
    high_fanout = join_texts(high_fanout, "contexts", struct("start", "end"))
    window_sites = _with_predecessor(
        map_batches(high_fanout, matcher.hash_windows, from_arrow_schema(_SITE_SCHEMA))
    )

    seeds = (
        _build_seeds(shared_sites)
        .unionByName(_build_seeds(low_fanout))
        .unionByName(_build_seeds(window_sites))
    )
    seeds = seeds.where(col("seed.end") - col("seed.start") >= min_words)
    excerpts = map_batches(
        join_texts(seeds, "seeds", col("seed")),
        _cut_excerpts,
        from_arrow_schema(_EXCERPT_SCHEMA),
    )
    texts_with_excerpts = join_texts(
        excerpts, "excerpts", struct("start", "seeds", "words"), "left"
    )
    result = map_batches(
        texts_with_excerpts,
        matcher.extend_and_remove,
        from_arrow_schema(_RESULT_SCHEMA),
    )
    return result.withColumn("text", col("text").cast("string"))


def _site_struct() -> Column:
    return struct("key", "at", "start", "end")


def _explode_occurrences(sites: DataFrame) -> DataFrame:
    exploded = sites.withColumn("repeats", explode(coalesce("repeats", lit([0]))))
    return exploded.withColumns(
        {name: col(name) + col("repeats") for name in ("at", "start", "end")}
    )


def _earlier_documents_window(*partition_cols: Column | str) -> WindowSpec:
    # Cast to decimal so that subtracting 1 from the smallest id does not overflow.
    window = Window.partitionBy(*partition_cols).orderBy(
        col("key.doc_id").cast("decimal(20)")
    )
    return window.rangeBetween(Window.unboundedPreceding, -1)


def _with_predecessor(sites: DataFrame) -> DataFrame:
    """Add ``partner``: a site with the same context in an earlier document, or null if there is none.

    Uses a nearby predecessor rather than the first occurrence, to avoid the skew of pairing all copies with one document.
    Predecessors are looked up within salted groups, then among the first sites of those groups.
    """
    salt = pmod(F.hash("key.doc_id"), lit(shuffle_partitions(sites.sparkSession)))
    salted = sites.withColumn(
        "partner",
        F.last(_site_struct()).over(_earlier_documents_window("context", salt)),
    )
    salt_if_matched = when(col("partner").isNotNull(), salt)
    fallback_partner = F.last(_site_struct()).over(
        _earlier_documents_window("context", salt_if_matched)
    )
    return salted.withColumn("partner", coalesce("partner", fallback_partner))


def _build_seeds(sites: DataFrame) -> DataFrame:
    """Build seeds with the earlier document's key and word positions; ``shift`` is the offset to the later one's positions."""
    shift = col("at") - col("partner.at")
    seed = struct(
        "key.doc_id",
        "key.text_hash",
        shift.alias("shift"),
        greatest("partner.start", col("start") - shift).alias("start"),
        least("partner.end", col("end") - shift).alias("end"),
        "partner.at",
    )
    return _explode_occurrences(sites.where(col("partner").isNotNull())).select(
        "partner.key", seed.alias("seed")
    )


def _cut_excerpts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Extract the words around each earlier document's seeds for comparison with later documents."""
    seeds = list(
        zip(
            *(field.to_numpy().tolist() for field in batch["seeds"].flatten().flatten())
        )
    )
    seed_offsets = offsets(batch["seeds"].value_lengths().to_numpy())
    excerpts = []
    for text, seeds_start, seeds_end in zip(
        utf8_texts(batch["text"]), seed_offsets, seed_offsets[1:]
    ):
        words = text.split()
        excerpts += [
            (
                tuple(key),
                start + shift,
                [anchor_pos - start for anchor_pos in anchors],
                b" ".join(words[start:end]),
            )
            for (*key, shift), start, end, anchors in _chain_seeds(
                seeds[seeds_start:seeds_end]
            )
        ]
    return pa.record_batch(list(zip(*excerpts)), schema=_EXCERPT_SCHEMA)


def _chain_seeds(seeds: list[tuple]) -> Iterator[tuple[list[int], int, int, list[int]]]:
    """Merge overlapping seeds that have the same document pair and alignment."""
    (*alignment, start, end, anchor_pos), *remaining = sorted(seeds)
    anchors = [anchor_pos]
    for *next_alignment, next_start, next_end, anchor_pos in remaining:
        if next_alignment != alignment or next_start > end:
            yield alignment, start, end, anchors
            alignment = next_alignment
            start = next_start
            end = next_end
            anchors = []
        end = max(end, next_end)
        anchors.append(anchor_pos)
    yield alignment, start, end, anchors


@dataclass(frozen=True)
class _Matcher:
    """Word-level matching steps that run on Arrow batches of documents."""

    min_words: int
    anchor_words: int

    def winnow(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, doc_offsets = _hash_words(batch["text"])
        window_starts, rows = expand_ranges(
            doc_offsets[:-1], np.maximum(np.diff(doc_offsets) - self.min_words + 1, 0)
        )
        positions = np.arange(doc_offsets[-1] - self.anchor_words + 1)
        ngram_hashes = hashes.of(positions, positions + self.anchor_words)
        selected = _sliding_argmin(
            ngram_hashes, self.min_words - self.anchor_words + 1
        )[window_starts]
        first = np.flatnonzero(np.diff(selected, prepend=-1))
        last = np.flatnonzero(np.diff(selected, append=-1))
        anchor_pos = selected[first]
        start = window_starts[first]
        end = window_starts[last] + self.min_words
        row = rows[first]
        relative_positions = (
            pos - doc_offsets[row] for pos in (anchor_pos, start, end)
        )
        return _build_site_batch(
            batch["key"],
            row,
            ngram_hashes[anchor_pos],
            hashes.of(start, end),
            *relative_positions,
        )

    def hash_windows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return a site for each window in the given contexts, using the full window as both anchor and context."""
        hashes, doc_offsets = _hash_words(batch["text"])
        context_start, context_end = (
            field.to_numpy() for field in batch["contexts"].flatten().flatten()
        )
        starts, context_idx = expand_ranges(
            context_start, context_end - context_start - self.min_words + 1
        )
        row = batch["contexts"].value_parent_indices().to_numpy()[context_idx]
        positions = doc_offsets[row] + starts
        window_hashes = hashes.of(positions, positions + self.min_words)
        return _build_site_batch(
            batch["key"],
            row,
            window_hashes,
            window_hashes,
            starts,
            starts,
            starts + self.min_words,
        )

    def extend_and_remove(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        results = []
        for text, excerpts in zip(
            utf8_texts(batch["text"]), batch["excerpts"].to_pylist()
        ):
            kept_words = words = text.split()
            spans = []
            if excerpts:
                is_duplicate = np.zeros(len(words), bool)
                for start, end in chain.from_iterable(
                    self._repeats(words, excerpt) for excerpt in excerpts
                ):
                    is_duplicate[start:end] = True
                kept_words = list(compress(words, (~is_duplicate).tolist()))
                spans = list(zip(*find_true_runs(is_duplicate)))
            results.append(
                (b" ".join(kept_words), len(words), len(words) - len(kept_words), spans)
            )
        return pa.record_batch(
            [batch["key"].field(ROW_KEY[0]), *zip(*results)], schema=_RESULT_SCHEMA
        )

    def _repeats(self, words: list[bytes], excerpt: dict) -> Iterator[tuple[int, int]]:
        """Extend each seed in both directions to the first mismatch and yield matches of at least ``min_words`` words."""
        excerpt_words = excerpt["words"].split()
        offset = excerpt["start"]
        doc_words = words[offset : offset + len(excerpt_words)]
        boundaries = [
            -1,
            *compress(range(len(doc_words)), map(ne, doc_words, excerpt_words)),
            len(doc_words),
        ]
        for right in set(np.searchsorted(boundaries[:-1], excerpt["seeds"]).tolist()):
            start = boundaries[right - 1] + 1
            end = boundaries[right]
            if end - start >= self.min_words:
                yield offset + start, offset + end


def _build_site_batch(
    keys: pa.Array,
    row: np.ndarray,
    anchor: np.ndarray,
    context: np.ndarray,
    *positions: np.ndarray,
) -> pa.RecordBatch:
    """Group occurrences into one row per document and context. ``positions`` holds ``at``, ``start`` and ``end``."""
    order = np.lexsort([context, row])
    group_starts = np.flatnonzero(
        np.diff(row[order], prepend=-1)
        | np.diff(context[order].view(np.int64), prepend=0)
    )
    bounds = np.append(group_starts, len(order))
    first_idx = order[group_starts]
    repeat_offsets = positions[0][order] - np.repeat(
        positions[0][first_idx], np.diff(bounds)
    )
    repeats = pa.ListArray.from_arrays(
        bounds, repeat_offsets.astype(np.int32), mask=pa.array(np.diff(bounds) == 1)
    )
    columns = [
        column[first_idx]
        for column in (anchor.view(np.int64), context.view(np.int64), *positions)
    ]
    return pa.record_batch(
        [keys.take(row[first_idx]), *columns, repeats], schema=_SITE_SCHEMA
    )


def _hash_words(texts: pa.Array) -> tuple[SpanHashes, np.ndarray]:
    """Return word span hashes for the concatenated texts and the starting word offset of each text."""
    hashes_per_text = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
        for text in utf8_texts(texts)
    ]
    return SpanHashes(np.concatenate(hashes_per_text)), offsets(
        [len(hashes) for hashes in hashes_per_text]
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes by their upper 32 bits, taking the leftmost on ties."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & 0xFFFFFFFF).view(np.int64)
