"""Fingerprints that stay alike under character edits, from a randomised embedding into Hamming space.

A walk reads a text and writes the current character at every step. A random bit, which depends only on the step and
that character, says whether it moves on. Two walks that an insertion has put out of step drift until they meet
again and then stay together, so few edits change few steps (Chakraborty, Goldenberg and Koucký, 2016).

A fingerprint samples four bits at each of some steps of several walks. Eight such digits form a *band*. Texts with
an equal band are candidates, and their real edit distance alone says whether they are near copies.

Edits all through a text keep its walks out of step nearly everywhere, however small a share of it they change. So the
search for candidates also uses *passage bands*: MinHashes of short passages, which do not depend on their places.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    map_from_entries,
    min_by,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartcast.llm.arrays import code_points, mix64, offsets, window_hashes
from cartcast.llm.components import EDGE_SCHEMA, component_roots
from cartcast.llm.corpus import text_or_empty, utf8_texts
from cartcast.llm.edit_distance import (
    edit_distance,
    is_within_distance,
    lower_bound_exceeds_limit,
)
from cartcast.llm.execution import (
    batch_udf,
    prepare_workers,
    short_lived_shuffles,
    stored,
)
from cartcast.operators.lookup import prefilter, salted_join

_DIGIT_BITS = 4
_BAND_DIGITS = 8
_DIGIT_LOW_BIT_MASK = 0x11111111
_DIGIT_COLLISION_PROBABILITY = 2.0**-_DIGIT_BITS

# The random bits repeat after this many steps and are shared by code points that are equal modulo this number.
_TABLE_SIDE = 256

# Texts are walked side by side, in pieces of this length, as long as there are enough of them to repay it.
_CHUNK_CHARS = 256
_MIN_VECTORIZED_WIDTH = 4

_SHINGLE_CHARS = 12
_SHINGLES_PER_BAND = 4
_NO_SHINGLE = np.uint64(2**64 - 1)

# A band's texts of similar length form small blocks. Past this number of blocks they grow instead, up to a limit.
_BLOCKS_PER_KIND = 8
_SMALL_BLOCK_CHARS = 2**16
_LARGE_BLOCK_CHARS = 2**22
_ROW_OVERHEAD_CHARS = 256
_SIMILAR_LENGTH_RATIO = 1.5

# A task lists the pairs of this many texts from either block at a time.
_PART_ROWS = 128


@dataclass(frozen=True)
class EditEmbedding:
    """The walks, which all fingerprints that are compared must share, and when two texts count as near copies."""

    n_walks: int = 3
    bands_per_walk: int = 8
    seed: int = 42
    max_edit_share: float = 0.1
    n_passage_bands: int = 32

    def edit_limit(
        self, n_chars: int | np.ndarray | Column
    ) -> float | np.ndarray | Column:
        """The most edits between near copies of which the longer has ``n_chars`` characters."""
        return n_chars * self.max_edit_share

    def fingerprints(self, *columns: pa.Array) -> pa.Array:
        """For each row the fingerprint of each column. A text that occurs several times in the batch is walked once."""
        numbers: dict[bytes, int] = {}
        which = [
            numbers.setdefault(text, len(numbers))
            for row in zip(*map(utf8_texts, columns))
            for text in row
        ]
        texts = [text.decode(errors="replace") for text in numbers]
        characters = code_points("".join(texts))
        bounds = offsets([len(text) for text in texts])
        walks = _build_walks(self)
        taken = zip(walks, _compute_walk_steps(walks, characters, bounds))
        digits = np.hstack(
            [
                walk.sampled_digits(characters, bounds, left_at)
                for walk, left_at in taken
            ]
        )
        shifts = np.arange(_BAND_DIGITS, dtype=np.uint32) * _DIGIT_BITS
        bands = np.bitwise_or.reduce(
            digits.reshape(len(texts), -1, _BAND_DIGITS) << shifts, axis=2
        )[which]
        return _to_list_array(
            _to_list_array(pa.array(bands.view(np.int32).ravel()), bands.shape[1]),
            len(columns),
        )

    def bands(self, texts: pa.Array, fingerprints: pa.Array | None = None) -> pa.Array:
        """For each text the bands of its fingerprint, which is made unless given, followed by its passage bands."""
        if fingerprints is None:
            fingerprints = self.fingerprints(texts).flatten()
        walked = fingerprints.flatten().to_numpy().reshape(len(texts), -1)
        bands = np.hstack(
            [
                walked,
                self._passage_bands(
                    [text.decode(errors="replace") for text in utf8_texts(texts)]
                ),
            ]
        )
        return _to_list_array(pa.array(bands.ravel()), bands.shape[1])

    def edit_distances(
        self, texts: pa.Array, others: pa.Array, expect_few: pa.Array | None = None
    ) -> pa.Array:
        """For each row the exact edit distance; null if it exceeds the ``edit_limit`` or a text is null."""
        pairs = zip(texts.to_pylist(), others.to_pylist())
        hints = [True] * len(texts) if expect_few is None else expect_few.to_pylist()
        distances = [
            (
                None
                if None in pair
                else edit_distance(
                    *pair, int(self.edit_limit(max(map(len, pair)))), hint
                )
            )
            for pair, hint in zip(pairs, hints)
        ]
        return pa.array(distances, pa.int32())

    def are_near_copies(self, texts: pa.Array, others: pa.Array) -> pa.Array:
        """For each row whether the edit distance is within the ``edit_limit``, which costs less than to find it."""
        pairs = zip(texts.to_pylist(), others.to_pylist())
        return pa.array(
            [
                is_within_distance(*pair, int(self.edit_limit(max(map(len, pair)))))
                for pair in pairs
            ],
            pa.bool_(),
        )

    def _passage_bands(self, texts: list[str]) -> np.ndarray:
        """Deals each text's passages into bins by their hashes; the lowest hashes of a few bins form a band."""
        n_bins = self.n_passage_bands * _SHINGLES_PER_BAND
        lowest = np.full((len(texts), n_bins), _NO_SHINGLE)
        for text, bins in zip(texts, lowest):
            characters = code_points(text.ljust(_SHINGLE_CHARS, "\0"))
            hashes = window_hashes(characters + np.uint64(self.seed), _SHINGLE_CHARS)
            np.minimum.at(bins, hashes.astype(np.uint32) % n_bins, hashes)
            # An empty bin draws from the filled ones, or all short texts would agree in it.
            if (is_empty := bins == _NO_SHINGLE).any():
                salts = np.flatnonzero(is_empty).astype(np.uint64)
                bins[is_empty] = mix64(salts[:, None] + bins[~is_empty]).min(
                    axis=1, initial=_NO_SHINGLE
                )
        return (
            mix64(lowest)
            .reshape(len(texts), -1, _SHINGLES_PER_BAND)
            .sum(axis=2)
            .astype(np.int32)
        )


def with_fingerprints(
    rows: DataFrame,
    names: dict[str, str] | None = None,
    embedding: EditEmbedding = EditEmbedding(),
) -> DataFrame:
    """Add the fingerprints of whole texts as arrays of bands; ``names`` maps text columns to new columns.

    By default ``text`` gives ``fingerprint``. Equal texts have equal fingerprints, and a null text is empty. Every row
    is kept with its columns; earlier columns of the new names are replaced.
    """
    names = names or {"text": "fingerprint"}
    compute = batch_udf(rows.sparkSession, embedding.fingerprints, "array<array<int>>")
    first_name = next(iter(names.values()))
    rows = rows.withColumn(first_name, compute(*map(text_or_empty, names)))
    return rows.withColumns(
        {name: col(first_name)[number] for number, name in enumerate(names.values())}
    )


def as_hex(fingerprint: Column | str) -> Column:
    digits = transform(
        fingerprint,
        lambda band: lpad(F.hex(band.bitwiseAND(0xFFFFFFFF)), _BAND_DIGITS, "0"),
    )
    return lower(array_join(digits, ""))


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """From 0 to 1, an estimate of the share of the longer text's steps at which both walks write the same."""

    def differing_digits(band: Column, other_band: Column) -> Column:
        bits = band.bitwiseXOR(other_band)
        for shift in (1, 2):
            bits = bits.bitwiseOR(shiftright(bits, shift))
        return bit_count(bits.bitwiseAND(_DIGIT_LOW_BIT_MASK))

    distance = aggregate(
        zip_with(fingerprint, other, differing_digits),
        lit(0),
        lambda total, n: total + n,
    )
    return greatest(
        1
        - distance
        / (F.size(fingerprint) * _BAND_DIGITS * (1 - _DIGIT_COLLISION_PROBABILITY)),
        lit(0.0),
    )


def verified_edit_distance(
    spark: SparkSession,
    texts: tuple[str, str],
    fingerprints: tuple[str, str],
    embedding: EditEmbedding = EditEmbedding(),
) -> Column:
    """The edit distance of two text columns if it is within the embedding's ``edit_limit``; else null.

    The texts of every row are compared. An equal band in their fingerprints only chooses the method tried first.
    """
    shares_band = array_contains(
        zip_with(*fingerprints, lambda band, other: band == other), True
    )
    return batch_udf(spark, embedding.edit_distances, "int")(
        *map(text_or_empty, texts), shares_band
    )


def search_entry(
    spark: SparkSession,
    fingerprint: str | None = None,
    embedding: EditEmbedding = EditEmbedding(),
) -> Column:
    """What the search for near copies needs of a document. A ``fingerprint`` column saves walking its text again."""
    text = text_or_empty()
    known = [fingerprint] if fingerprint else []
    bands = batch_udf(spark, embedding.bands, "array<int>")(text, *known)
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(
        doc_id,
        text_key().alias("node"),
        F.length(text).alias("n_chars"),
        bands.alias("bands"),
    )


def edit_duplicate_groups(
    documents: DataFrame, embedding: EditEmbedding = EditEmbedding()
) -> DataFrame:
    """Group the documents that are connected by texts with an equal band and an edit distance within the limit.

    Returns for each row ``doc_id``, ``group_id`` (the group's smallest id) and ``edits``: the exact edit distance to
    that document, or null if it exceeds the embedding's ``edit_limit``, so that only other copies connect the two.
    Equal texts are compared once. A null text is empty, and a null id ranks after all others. Repeated rows get
    repeated results, other columns are ignored, and an empty table gives no rows.
    """
    texts = _texts_as_nodes(documents)
    groups = text_groups(documents, embedding).toDF("node", "group_id", "root")
    differs = col("node") != col("root")
    both = _with_texts(groups.filter(differs).select("node", "root"), texts)
    edits = batch_udf(documents.sparkSession, embedding.edit_distances, "int")(
        "text", "other"
    )
    groups = groups.join(
        stored(both.select("node", edits.alias("edits"))).hint("merge"), "node", "left"
    )
    return salted_join(stored(texts.drop("text")), groups, ["node"], "inner").select(
        "doc_id", "group_id", when(differs, col("edits")).otherwise(0).alias("edits")
    )


def text_groups(
    documents: DataFrame,
    embedding: EditEmbedding = EditEmbedding(),
    entries: DataFrame | None = None,
) -> DataFrame:
    """The groups of ``near_copy_groups`` without the cost of their ``edits``.

    Returns for each distinct text its ``text_key``, its ``group_id`` and that document's key as ``leader_key``.
    A caller that has stored every document's ``search_entry`` can give its fields as ``entries``.
    """
    texts = _texts_as_nodes(documents)
    if entries is None:
        entry = search_entry(documents.sparkSession, embedding=embedding)
        entries = stored(documents.select(entry.alias("entry"))).select("entry.*")
    with short_lived_shuffles(documents.sparkSession):
        roots = _verified_components(
            _shared_bands(entries.drop("doc_id")), texts, embedding
        )
    members = (
        entries.groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(roots.hint("merge"), "node", "left")
    )
    members = stored(members.withColumn("root", coalesce("root", "node")))
    rank = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "node")
    members = salted_join(
        members,
        members.groupBy("root").agg(F.min(rank).alias("leader")),
        ["root"],
        "inner",
    )
    return stored(
        members.select("node", "leader.doc_id", "leader.node").toDF(
            "text_key", "group_id", "leader_key"
        )
    )


def text_key() -> Column:
    """Names a text by a hash, so that rows find their groups even if their ids are null or repeated."""
    return xxhash64(text_or_empty())


def _texts_as_nodes(documents: DataFrame) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long"),
        text_key().alias("node"),
        text_or_empty().alias("text"),
    )


def _shared_bands(prints: DataFrame) -> DataFrame:
    """A row for each distinct text and each ``band`` that another text has too."""

    def banded(rows: DataFrame) -> DataFrame:
        rows = rows.select(
            "node", "n_chars", posexplode("bands").alias("band_no", "band")
        )
        band = shiftleft(col("band_no").cast("long"), 32) + col("band").bitwiseAND(
            0xFFFFFFFF
        )
        return rows.select(band.alias("band"), "node", "n_chars")

    shared = (
        banded(prints.distinct())
        .groupBy("band")
        .count()
        .filter("count > 1")
        .select("band")
    )
    return stored(
        banded(prints.distinct()).join(
            stored(shared).hint("merge"), "band", "left_semi"
        )
    )


def _verified_components(
    banded: DataFrame, texts: DataFrame, embedding: EditEmbedding
) -> DataFrame:
    """The components that verifying every pair of texts with an equal band would give.

    Each text is first compared with one text of each of its bands, which connects most copies. Of the other pairs,
    only those that are still unconnected can change the result, so a large group of copies is not compared pairwise.
    """
    firsts = banded.groupBy("band").agg(
        F.min("node").alias("root"), min_by("n_chars", "node").alias("root_chars")
    )
    others = salted_join(banded, stored(firsts), ["band"], "inner").filter(
        "node != root"
    )
    fits = _lengths_compatible(col("n_chars"), col("root_chars"), embedding)
    tried = stored(others.filter(fits).select("node", "root").distinct())
    roots = component_roots(_verify_pairs(tried, texts, embedding))

    others = others.select(*banded.columns).join(roots.hint("merge"), "node", "left")
    links = _edges_between_roots(
        stored(others.withColumn("root", coalesce("root", "node"))), texts, embedding
    )
    return roots if links.isEmpty() else component_roots(roots.unionByName(links))


def _lengths_compatible(
    n_chars: Column, other_chars: Column, embedding: EditEmbedding
) -> Column:
    return F.abs(n_chars - other_chars) <= embedding.edit_limit(
        greatest(n_chars, other_chars)
    )


def _edges_between_roots(
    banded: DataFrame, texts: DataFrame, embedding: EditEmbedding
) -> DataFrame:
    """Links that connect the roots of all near copies with an equal band.

    A common passage gives many unrelated texts an equal band, so their pairs never become rows. Each text lies in one
    block and is sent once for each block that may hold partners. Two texts thus meet once, whatever bands they share.
    """
    nodes = stored(_assign_blocks(banded))
    if nodes.isEmpty():
        return nodes.select("node", "root")
    visitors = stored(_with_candidate_blocks(nodes, embedding))
    visits = visitors.join(
        _lookup_texts(visitors.select("node"), texts).hint("merge"), "node"
    )
    visits = visits.select(
        "root", "bands", "text", "block", explode("hosts").alias("host")
    )
    meetings = visits.withColumns(
        {"low": least("block", "host"), "high": greatest("block", "host")}
    )

    def compare_blocks(rows: pa.Table) -> pa.Table:
        links = np.array(list(_find_block_edges(rows, embedding)), np.int64).reshape(
            -1, 2
        )
        return pa.table(list(links.T), ["node", "root"])

    prepare_workers(texts.sparkSession)
    return stored(
        meetings.groupBy("low", "high").applyInArrow(compare_blocks, EDGE_SCHEMA)
    )


def _assign_blocks(banded: DataFrame) -> DataFrame:
    """A row for each text that has ``bands`` with several roots, and its ``block`` within the fullest of them.

    A full band is cut by length. Linked texts are a kind apart, so a few strangers among many copies share a block.
    """
    is_linked = (col("node") != col("root")).cast("int")
    banded = banded.withColumn(
        "kind", 2 * floor(log(_SIMILAR_LENGTH_RATIO, col("n_chars") + 1)) + is_linked
    )
    size = F.sum(col("n_chars") + _ROW_OVERHEAD_CHARS).alias("size")
    kinds = banded.groupBy("band", "kind").agg(
        size, F.min("root").alias("lowest"), F.max("root").alias("highest")
    )
    bands = kinds.groupBy("band").agg(
        F.sum("size").alias("band_size"),
        map_from_entries(collect_list(struct("kind", "size"))).alias("sizes"),
        (F.min("lowest") != F.max("highest")).alias("is_unsettled"),
    )
    unsettled = salted_join(banded, bands.filter("is_unsettled"), ["band"], "inner")
    home = struct("band_size", "band", col("sizes")[col("kind")].alias("size"))
    nodes = unsettled.groupBy("node", "root", "n_chars", "kind").agg(
        array_sort(collect_list("band")).alias("bands"), F.max(home).alias("home")
    )
    n_small, n_large = (
        ceil(col("home.size") / size)
        for size in (_SMALL_BLOCK_CHARS, _LARGE_BLOCK_CHARS)
    )
    number = pmod(
        xxhash64("node"), greatest(least(n_small, lit(_BLOCKS_PER_KIND)), n_large)
    )
    cut = when(col("home.band_size") > _SMALL_BLOCK_CHARS, struct("kind", number))
    return nodes.select(
        "node", "root", "n_chars", "bands", xxhash64("home.band", cut).alias("block")
    )


def _with_candidate_blocks(nodes: DataFrame, embedding: EditEmbedding) -> DataFrame:
    """The texts that have ``hosts``: blocks with another root and a fitting length in one of the text's bands."""
    own = ["node", "root", "block"]
    banded = nodes.select(*own, "n_chars", explode("bands").alias("band"))
    ranges = [
        end(name).alias(f"{end.__name__}_{name}")
        for name in ("root", "n_chars")
        for end in (F.min, F.max)
    ]
    blocks = banded.groupBy("band", "block").agg(*ranges)
    blocks = blocks.groupBy("band").agg(
        collect_list(struct(*blocks.drop("band").columns)).alias("blocks")
    )

    def may_hold_partner(block: Column) -> Column:
        nearest = greatest(block["min_n_chars"], least(block["max_n_chars"], "n_chars"))
        has_other_root = (block["min_root"] != col("root")) | (
            block["max_root"] != col("root")
        )
        return has_other_root & _lengths_compatible(col("n_chars"), nearest, embedding)

    hosts = F.filter("blocks", may_hold_partner)["block"].alias("hosts")
    found = salted_join(banded, blocks, ["band"], "inner").select(*own, "band", hosts)
    visitors = found.groupBy(*own).agg(
        collect_list("band").alias("bands"),
        array_distinct(flatten(collect_list("hosts"))).alias("hosts"),
    )
    return visitors.filter(F.size("hosts") > 0)


def _find_block_edges(
    rows: pa.Table, embedding: EditEmbedding
) -> Iterator[tuple[int, int]]:
    """Links for the near copies within one block or across two. Texts that are connected by now are not compared."""
    texts = rows["text"].to_pylist()
    bands = [set(own) for own in rows["bands"].to_pylist()]
    roots = rows["root"].to_numpy().copy()
    lengths = np.array([len(text) for text in texts])
    is_high = rows["block"].to_numpy() > rows["host"].to_numpy()
    low, high = (
        [
            places[start : start + _PART_ROWS]
            for start in range(0, len(places), _PART_ROWS)
        ]
        for places in map(np.flatnonzero, (~is_high, is_high))
    )
    is_one_block = rows["low"][0] == rows["high"][0]
    for part, other in (
        combinations_with_replacement(low, 2) if is_one_block else product(low, high)
    ):
        limits = embedding.edit_limit(
            np.maximum(lengths[part, None], lengths[other])
        ).astype(np.int64)
        is_open = (roots[part, None] != roots[other]) & (
            np.abs(lengths[part, None] - lengths[other]) <= limits
        )
        here, there = np.nonzero(np.triu(is_open) if part is other else is_open)
        shares = [
            not bands[one].isdisjoint(bands[two])
            for one, two in zip(part[here].tolist(), other[there].tolist())
        ]
        if not any(shares):
            continue
        here, there = here[shares], there[shares]
        both = [texts[at] for at in (*part, *other)]
        limits = limits[here, there]
        is_left = ~lower_bound_exceeds_limit(both, here, len(part) + there, limits)
        for one, two, limit in zip(
            part[here[is_left]], other[there[is_left]], limits[is_left].tolist()
        ):
            if roots[one] != roots[two] and is_within_distance(
                texts[one], texts[two], limit
            ):
                yield roots[one], roots[two]
                roots[roots == roots[one]] = roots[two]


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, embedding: EditEmbedding
) -> DataFrame:
    """The pairs of ``node`` and ``root`` that are near copies."""
    if pairs.isEmpty():
        return pairs
    is_near = batch_udf(pairs.sparkSession, embedding.are_near_copies, "boolean")(
        "text", "other"
    )
    verdicts = stored(
        _with_texts(pairs, texts).select("node", "root", is_near.alias("is_near"))
    )
    return verdicts.filter("is_near").drop("is_near")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``text`` of ``node`` and the ``other`` of ``root``. Only these texts move, never through the driver."""
    texts = _lookup_texts(
        pairs.select(explode(array("node", "root")).alias("node")).distinct(), texts
    )
    both = pairs.join(texts.hint("merge"), "node")
    return salted_join(
        both, texts.toDF("root", "other"), ["root"], "inner", traffic=pairs
    )


def _lookup_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    return prefilter(texts.select("node", "text"), nodes).dropDuplicates(["node"])


class Walk:
    """One table of random bits by character and step, and the steps at which its output is sampled."""

    def __init__(self, seed: int, number: int, n_samples: int) -> None:
        random = np.random.RandomState([seed, number])
        steps = np.arange(_TABLE_SIDE)
        self.moves_on = random.randint(2, size=(_TABLE_SIDE, _TABLE_SIDE))
        # For each character and the step that reaches it, the step that reaches the next character.
        self._next_step = []
        for exits in map(np.flatnonzero, self.moves_on):
            self._next_step.append(
                (
                    (exits[np.searchsorted(exits, steps) % len(exits)] + 1)
                    % _TABLE_SIDE
                ).tolist()
            )
        self.step_table = np.array(self._next_step, np.uint8)
        # Where a one-element reservoir changes its pick. The last of these within a walk is uniform over its steps,
        # and walks of similar length mostly get the same one, so the whole text is covered at any length.
        picks = [np.zeros(n_samples)]
        while picks[-1].min() < 2**40:
            picks.append(
                np.minimum(
                    np.floor((picks[-1] + 1) / (1 - random.random_sample(n_samples))),
                    2**40,
                )
            )
        self.picks = np.array(picks, np.int64).T
        self.salts = random.randint(2**63, size=n_samples, dtype=np.uint64)

    def sampled_digits(
        self,
        characters: np.ndarray,
        bounds: np.ndarray,
        left_at: np.ndarray | None = None,
    ) -> np.ndarray:
        """A row of digits for each of the texts that lie end to end; all zero for an empty one.

        ``left_at`` is this walk's row of ``_steps_taken``, if it was taken together with others.
        """
        if left_at is None:
            (left_at,) = _compute_walk_steps([self], characters, bounds)
        has_text = np.diff(bounds) > 0
        starts = bounds[:-1][has_text]
        ends = bounds[1:][has_text]
        reached_at = np.roll(left_at, 1)
        reached_at[starts] = 0
        clock = np.zeros(
            len(left_at) + 1, np.min_scalar_type(_TABLE_SIDE * len(left_at))
        )
        clock[1:] = left_at - reached_at
        np.add.accumulate(clock, dtype=clock.dtype, out=clock)
        n_steps = clock[ends] - clock[starts]
        steps = np.stack(
            [picks[np.searchsorted(picks, n_steps) - 1] for picks in self.picks], axis=1
        )
        times = clock[starts, None] + steps.astype(clock.dtype)
        written = characters[np.searchsorted(clock, times, side="right") - 1]
        digits = np.zeros((len(has_text), len(self.salts)), np.uint32)
        digits[has_text] = mix64(
            mix64(steps.astype(np.uint64) + self.salts) + written
        ) >> (64 - _DIGIT_BITS)
        return digits

    def steps_from(self, step: int, symbols: bytes) -> np.ndarray:
        next_step = self._next_step
        return np.frombuffer(
            bytes([step := next_step[symbol][step] for symbol in symbols]), np.uint8
        )


def _compute_walk_steps(
    walks: Sequence[Walk], characters: np.ndarray, bounds: np.ndarray
) -> list[np.ndarray]:
    """For each walk and each character of the texts that lie end to end, the step that reaches the next character."""
    lengths = np.diff(bounds)
    n_pieces = -(-lengths // _CHUNK_CHARS)
    firsts = offsets(n_pieces)
    padded = np.column_stack([lengths, n_pieces * _CHUNK_CHARS - lengths])
    is_text = np.repeat(np.tile([True, False], len(lengths)), padded.ravel())
    pieces = np.zeros((firsts[-1], _CHUNK_CHARS), np.uint8)
    pieces.ravel()[is_text] = characters.astype(np.uint8)

    tables = np.stack([walk.step_table for walk in walks]).ravel()
    table_starts = np.arange(len(walks))[:, None] * _TABLE_SIDE**2
    taken = np.empty((len(walks), *pieces.shape), np.uint8)
    reached = np.zeros((len(walks), len(lengths)), np.uint8)
    room = np.empty((_CHUNK_CHARS + 1) * len(walks) * len(lengths), "<i8")
    n_done = 0
    while len(going := np.flatnonzero(n_pieces > n_done)) >= _MIN_VECTORIZED_WIDTH:
        # A cell is a place in ``tables`` whose lowest byte is the step, so each lookup completes the next row of cells.
        cells = room[: (_CHUNK_CHARS + 1) * len(walks) * len(going)].reshape(
            -1, len(walks), len(going)
        )
        symbols = pieces[firsts[going] + n_done].T.astype(np.uint16, order="C")
        np.add(symbols[:, None] * _TABLE_SIDE, table_starts, out=cells[:-1])
        cells = cells.reshape(len(cells), -1)
        steps = cells.view(np.uint8)[:, :: cells.itemsize]
        steps[0] = reached[:, going].ravel()
        for at, row in enumerate(cells[:-1], 1):
            steps[at] = tables[row]
        found = steps[1:].reshape(_CHUNK_CHARS, len(walks), -1)
        taken[:, firsts[going] + n_done], reached[:, going] = (
            found.transpose(1, 2, 0),
            found[-1],
        )
        n_done += 1
    for text in going:
        rest = slice(firsts[text] + n_done, firsts[text + 1])
        for walk, own, step in zip(walks, taken, reached[:, text].tolist()):
            own[rest] = walk.steps_from(step, pieces[rest].tobytes()).reshape(
                -1, _CHUNK_CHARS
            )
    return [own.ravel()[is_text] for own in taken]


@cache
def _build_walks(embedding: EditEmbedding) -> list[Walk]:
    n_samples = embedding.bands_per_walk * _BAND_DIGITS
    return [
        Walk(embedding.seed, number, n_samples) for number in range(embedding.n_walks)
    ]


def _to_list_array(values: pa.Array, length: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, length, dtype=np.int32), values
    )
