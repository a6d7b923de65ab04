import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from cartcast.llm import edit_fingerprints
from cartcast.llm.arrays import SpanHashes, code_points, mix64, offsets, window_hashes
from cartcast.llm.edit_distance import (
    edit_distance,
    is_within_distance,
    lower_bound_exceeds_limit,
)
from cartcast.llm.edit_fingerprints import (
    Walk,
    as_hex,
    fingerprint_similarity,
    edit_duplicate_groups,
    verified_edit_distance,
    with_fingerprints,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    row_counts,
    collect_by_doc_id,
    reference_components,
    make_documents,
    make_documents_from_texts,
    random_text,
)


def compare_text_pairs(spark, pairs):
    """Return the fingerprint similarity and verified edit distance for each pair of texts."""
    df = make_documents(spark, [(i, *pair) for i, pair in enumerate(pairs)])
    df = with_fingerprints(df, {"text": "ours", "source": "theirs"}).orderBy("doc_id")
    distance = verified_edit_distance(spark, ("text", "source"), ("ours", "theirs"))
    return df.select(fingerprint_similarity("ours", "theirs"), distance).collect()


def with_word_edits(text, n_edits, seed):
    """Return a synthetic near-duplicate with random word insertions, deletions and substitutions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_deleted] = random_text(n_inserted, rng.random()).split()
    return " ".join(words)


def reference_edit_distance(text, other):
    row = positions = np.arange(len(other) + 1)
    other_chars = code_points(other)
    for char in code_points(text):
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (other_chars != char))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row[-1])


@given(st.text("ab東", max_size=14), st.text("ab東", max_size=14), st.integers(0, 14))
@settings(max_examples=500, deadline=None)
def test_edit_distance_matches_full_dp_table(text, other, limit):
    row = list(range(len(other) + 1))
    for char in text:
        prev_row, row = row, [row[0] + 1]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char != other_char)
                )
            )
    assert edit_distance(text, other, limit) == (row[-1] if row[-1] <= limit else None)


@pytest.mark.parametrize("expect_few", [True, False])
@pytest.mark.parametrize(
    "n_words, n_edits", [(20, 8), (200, 40), (1500, 1), (1500, 100)]
)
def test_edit_distance_of_long_texts_is_exact_up_to_limit(n_words, n_edits, expect_few):
    text = random_text(n_words, seed=1)
    edited = with_word_edits(text, n_edits, seed=2)
    distance = reference_edit_distance(text, edited)
    actual = [
        edit_distance(text, edited, limit, expect_few)
        for limit in (distance - 1, distance, 9 * distance)
    ]
    assert actual == [None, distance, distance]


def test_sampled_digits_match_sequential_walk():
    walk = Walk(seed=1, number=0, n_samples=16)
    texts = ["a", "", random_text(300, seed=1), "東京 😀 é" * 40, ""]
    digits = walk.sampled_digits(
        code_points("".join(texts)), offsets([len(text) for text in texts])
    )
    for text, actual in zip(texts, digits):
        emitted, pos = [], 0
        while pos < len(text):
            emitted.append(ord(text[pos]))
            pos += walk.moves_on[emitted[-1] % 256, (len(emitted) - 1) % 256]
        if not text:
            assert not actual.any()
            continue
        steps = np.array(
            [candidates[candidates < len(emitted)].max() for candidates in walk.picks],
            np.uint64,
        )
        assert list(actual) == list(
            mix64(mix64(steps + walk.salts) + np.array(emitted, np.uint64)[steps]) >> 60
        )


def test_batched_sampled_digits_match_unbatched():
    walk = Walk(seed=1, number=0, n_samples=16)
    texts = [
        random_text(3000, seed=n_chars)[:n_chars]
        for n_chars in (700, 0, 1, 255, 256, 257, 9000, 512, 2000, 1024)
    ]
    batched = walk.sampled_digits(
        code_points("".join(texts)), offsets([len(text) for text in texts])
    )
    unbatched = [
        walk.sampled_digits(code_points(text), offsets([len(text)])) for text in texts
    ]
    assert batched.tolist() == np.vstack(unbatched).tolist()


@pytest.mark.parametrize("n_words, n_edits", [(5, 1), (20, 8), (200, 3), (200, 40)])
def test_is_within_distance_matches_reference(n_words, n_edits):
    for seed in range(10):
        text = random_text(n_words, seed) if seed else "ab " * n_words
        edited = with_word_edits(text, n_edits, seed)
        distance = reference_edit_distance(text, edited)
        for limit in (0, distance // 2, max(distance - 1, 0), distance, 2 * distance):
            assert (
                is_within_distance(text, edited, limit)
                == is_within_distance(edited, text, limit)
                == (distance <= limit)
            )


@given(
    st.lists(st.text("abš東", max_size=200), min_size=1, max_size=4),
    st.randoms(use_true_random=True),
)
@settings(max_examples=40, deadline=None)
def test_lower_bound_never_prunes_pairs_within_limit(originals, rng):
    texts = []
    for text in rng.choices([*originals, random_text(60, seed=1)], k=8):
        start, end = sorted(rng.choices(range(len(text) + 1), k=2))
        n_inserted, n_deleted = rng.choices(range(9), k=2)
        texts.append(
            text[:start] + "東" * n_inserted + text[start:end] + text[end + n_deleted :]
        )
    left_ids, right_ids = np.array(list(combinations(range(len(texts)), 2))).T
    distances = np.array(
        [
            reference_edit_distance(texts[i], texts[j])
            for i, j in zip(left_ids, right_ids)
        ]
    )
    assert not lower_bound_exceeds_limit(texts, left_ids, right_ids, distances).any()


def test_lower_bound_prunes_pairs_sharing_only_a_header():
    texts = [
        f"{random_text(60, seed=0)} {random_text(90, seed)}"[:700]
        for seed in range(1, 21)
    ]
    left_ids, right_ids = np.array(list(combinations(range(len(texts)), 2))).T
    assert (
        lower_bound_exceeds_limit(
            texts, left_ids, right_ids, np.full(len(left_ids), 70)
        ).mean()
        > 0.9
    )


@pytest.mark.parametrize("width", [1, 2, 7, 12, 40])
def test_window_hashes_match_span_hashes(width):
    values = code_points(random_text(40, seed=1)[:40]).astype(np.uint64)
    starts = np.arange(len(values) - width + 1)
    assert (
        window_hashes(values, width).tolist()
        == SpanHashes(values).of(starts, starts + width).tolist()
    )


def test_fingerprints_stay_aligned_with_rows_across_batches(spark):
    texts = [random_text(2000, seed) for seed in range(7)]
    df = spark.range(700, numPartitions=1).select(
        lit(texts)[col("id") % len(texts)].alias("text")
    )
    expected = row_counts(
        with_fingerprints(make_documents_from_texts(spark, texts)),
        xxhash64("text"),
        as_hex("fingerprint"),
    )
    assert row_counts(
        with_fingerprints(df), xxhash64("text"), as_hex("fingerprint")
    ) == dict.fromkeys(expected, 100)


def test_grouping_does_not_broadcast_texts_or_bands(spark, monkeypatch):
    broadcast_columns = set()
    original_broadcast = broadcast

    def spy_broadcast(df):
        broadcast_columns.update(df.columns)
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    texts = [
        random_text(300, seed=1),
        with_word_edits(random_text(300, seed=1), 2, seed=1),
        random_text(300, seed=2),
    ]
    assert collect_by_doc_id(
        edit_duplicate_groups(make_documents_from_texts(spark, texts)), "group_id"
    ) == {0: 0, 1: 0, 2: 2}
    assert broadcast_columns == {"node"}


def test_walks_resynchronise_after_insertion(spark):
    texts = [random_text(800, seed) for seed in range(40)]
    rows = compare_text_pairs(
        spark, [(text, text[:20] + "#" + text[20:]) for text in texts]
    )
    assert np.mean([similarity for similarity, _ in rows]) > 0.9
    assert sum(distance == 1 for _, distance in rows) >= 34 and {
        distance for _, distance in rows
    } <= {1, None}


@pytest.mark.parametrize("n_words", [100, 30_000])
def test_similarity_approximates_unchanged_fraction_of_text(spark, n_words):
    text = random_text(n_words, seed=1)
    other = random_text(2 * n_words, seed=2)
    fractions = [0, 1 / 3, 2 / 3, 1]
    prefix_lengths = [round(fraction * len(text)) for fraction in fractions]
    rows = compare_text_pairs(
        spark,
        [
            (text, text[:length] + other[: len(text) - length])
            for length in prefix_lengths
        ],
    )
    assert [similarity for similarity, _ in rows] == pytest.approx(fractions, abs=0.15)
    assert [distance for _, distance in rows] == [None, None, None, 0]


def test_fingerprinting_handles_edge_case_rows(odd_documents):
    result = with_fingerprints(odd_documents)
    assert_preserves_columns(result, replaced=["fingerprint"])
    fingerprints = row_counts(result, coalesce("text", lit("")), as_hex("fingerprint"))
    assert fingerprints.total() == len(EDGE_CASE_ROWS) and {
        len(value) for _, value in fingerprints
    } == {192}
    assert len(fingerprints) == len({text for text, _ in fingerprints})
    # The two long texts differ by one word, which the sampled walk positions may miss.
    unrelated = [value for text, value in fingerprints if text != LONG_TEXT]
    assert len(unrelated) == len(set(unrelated))


def test_grouping_handles_edge_case_rows(odd_documents):
    singletons = [
        (3, 3, 0),
        (4, 4, 0),
        (4, 4, 0),
        (5, 5, 0),
        (6, 6, 0),
        (None, None, 0),
        (-(2**63), -(2**63), 0),
    ]
    grouped = [
        (1, 1, 0),
        (2, 1, 0),
        (None, 1, 0),
        (6, 6, 0),
        (None, 6, 0),
        (7, 7, 0),
        (2**63 - 1, 7, 4),
    ]
    actual = row_counts(edit_duplicate_groups(odd_documents))
    assert sorted(actual.elements(), key=str) == sorted(singletons + grouped, key=str)


def test_groups_near_duplicates_with_exact_distance(spark):
    rng = random.Random(0)
    originals = [random_text(1500, seed) for seed in range(30)]
    delete_positions = [rng.randrange(len(text)) for text in originals]
    near_duplicates = [
        text[:pos] + text[pos + 1 :] + "!"
        for text, pos in zip(originals, delete_positions)
    ]
    actual = set(
        row_counts(
            edit_duplicate_groups(
                make_documents_from_texts(spark, originals + near_duplicates)
            )
        )
    )
    expected_matches = {(30 + doc_id, doc_id, 2) for doc_id in range(30)}
    assert len(actual) == 60 and len(actual & expected_matches) >= 27
    assert actual - expected_matches <= {(doc_id, doc_id, 0) for doc_id in range(60)}


def test_detects_near_duplicates_across_text_lengths(spark):
    cases = [(25, 1), (100, 3), (300, 6), (1000, 8)]
    pairs_per_case = 20
    texts = [
        (random_text(n_words, n_words + seed), n_edits)
        for n_words, n_edits in cases
        for seed in range(pairs_per_case)
    ]
    pairs = [
        (text, with_word_edits(text, n_edits, seed))
        for seed, (text, n_edits) in enumerate(texts)
    ]
    assert [distance for _, distance in compare_text_pairs(spark, pairs)] == [
        reference_edit_distance(*pair) for pair in pairs
    ]
    groups = collect_by_doc_id(
        edit_duplicate_groups(
            make_documents_from_texts(spark, [text for pair in pairs for text in pair])
        ),
        "group_id",
    )
    assert all(group_id // 2 == doc_id // 2 for doc_id, group_id in groups.items())
    is_detected = [groups[2 * i + 1] == 2 * i for i in range(len(pairs))]
    assert np.reshape(is_detected, (-1, pairs_per_case)).mean(axis=1).min() >= 0.9


def test_grouping_with_long_shared_header_matches_brute_force(spark):
    texts = [
        f"{random_text(75, seed=0)} {random_text(25, seed)}" for seed in range(1, 16)
    ]
    texts += [with_word_edits(text, 2, seed) for seed, text in enumerate(texts)]
    doc_ids = range(len(texts))
    # Near-duplicates are at most 16 edits apart; all other pairs are more than 80 apart.
    edges = [
        (i, j)
        for i, j in combinations(doc_ids, 2)
        if edit_distance(texts[i], texts[j], 80)
    ]
    expected = {
        doc_id: min(group)
        for doc_id, group in reference_components(doc_ids, edges).items()
    }
    assert (
        collect_by_doc_id(
            edit_duplicate_groups(make_documents_from_texts(spark, texts)), "group_id"
        )
        == expected
    )


def test_skewed_band_keeps_all_matches_without_materialising_pairs(spark, monkeypatch):
    stored_row_counts = []
    original_stored = edit_fingerprints.stored

    def spy_stored(df):
        df = original_stored(df)
        stored_row_counts.append(df.count())
        return df

    # Synthetic near-duplicates: every ninth character after the header is corrupted, so they share only skewed bands.
    header, bodies = random_text(200, seed=0)[:450], [
        random_text(90, seed)[: 200 + seed % 40] for seed in range(1, 401)
    ]
    bodies += [
        "".join(char if pos % 9 else "#" for pos, char in enumerate(body[12:]))
        for body in bodies[:100]
    ]
    texts = [header + body for body in bodies]
    bands = np.array(
        edit_fingerprints.EditEmbedding().bands(pa.array(texts)).to_pylist()
    )
    expected_matches = {
        400 + doc_id: doc_id
        for doc_id in range(100)
        if (bands[doc_id] == bands[400 + doc_id]).any()
    }
    assert len(expected_matches) >= 90

    monkeypatch.setattr(edit_fingerprints, "stored", spy_stored)
    groups = collect_by_doc_id(
        edit_duplicate_groups(make_documents_from_texts(spark, texts)), "group_id"
    )
    assert groups == {
        doc_id: expected_matches.get(doc_id, doc_id) for doc_id in range(len(texts))
    }
    assert max(stored_row_counts) <= bands.size


def test_edit_limit_is_one_tenth_of_longer_text(spark):
    texts = [random_text(n_words, seed=n_words) for n_words in range(1600, 1620)]
    pairs = [(text, with_word_edits(text, 60, seed)) for seed, text in enumerate(texts)]
    expected = [reference_edit_distance(*pair) for pair in pairs]
    for n_chars, n_deleted, distance in [
        (100, 10, 10),
        (100, 11, None),
        (9000, 900, 900),
        (9000, 901, None),
    ]:
        text = random_text(n_chars, seed=n_deleted)[:n_chars]
        pairs.append((text[:-n_deleted], text))
        expected.append(distance)
    assert [distance for _, distance in compare_text_pairs(spark, pairs)] == expected
    rows = sorted(
        row_counts(
            edit_duplicate_groups(
                make_documents_from_texts(
                    spark, [text for pair in pairs for text in pair]
                )
            )
        )
    )
    assert rows[1::2] == [
        (2 * i + 1, 2 * i + (distance is None), distance or 0)
        for i, distance in enumerate(expected)
    ]


def test_handles_empty_input(no_documents):
    assert edit_duplicate_groups(no_documents).collect() == []
