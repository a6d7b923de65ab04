import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from cartcast.llm import queries
from cartcast.llm.simhash import (
    near_duplicate_edges,
    near_duplicate_groups,
    shard_masks,
)
from cartcast.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_counts,
    reference_components,
    null_last,
)


def simhash(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_groups(fingerprints):
    return reference_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (pair[0] ^ pair[1]).bit_count() <= 4
        ),
    )


def reference_simhash_dedup(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in rows]
    groups = close_groups({value for _, value in fingerprints})
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in fingerprints
                    if other_value in groups[value]
                ),
                key=null_last,
            ),
        )
        for doc_id, value in fingerprints
    ]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def test_handles_edge_case_rows(odd_documents):
    expected = Counter(
        (doc_id, to_signed_int64(value), component_id)
        for doc_id, value, component_id in reference_simhash_dedup(EDGE_CASE_ROWS)
    )
    assert (
        row_counts(
            near_duplicate_groups(odd_documents),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_handles_empty_input(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []


def test_report_matches_brute_force(spark, small_corpus):
    table = pq.read_table(small_corpus / "documents.parquet").to_pydict()
    rows = zip(table["doc_id"], table["text"])
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_simhash_dedup(rows)
    ]
    assert row_counts(queries.near_duplicate_report(spark, small_corpus)) == Counter(
        expected
    )


def test_sharding_and_splitting_oversized_shards_preserve_components(spark):
    rng = random.Random(1)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [rng.getrandbits(64) for _ in range(200)]
    values += [flip_bits(value, 4 + i % 2) for i, value in enumerate(values)]
    values = {*values, *(flip_bits(values[0], rng.randint(3, 7)) for _ in range(200))}
    fingerprints_df = create_local_df(
        spark,
        "fingerprint long",
        [{"fingerprint": to_signed_int64(value)} for value in values],
    )
    edges = [
        (node % 2**64, root % 2**64)
        for node, root in near_duplicate_edges(fingerprints_df, shard_rows=24).collect()
    ]
    assert reference_components(values, edges) == close_groups(values)


@pytest.mark.parametrize("n_shards", [1, 100, 10**5, 10**7])
def test_near_duplicate_fingerprints_match_under_at_least_one_mask(n_shards):
    masks = [mask % 2**64 for mask in shard_masks(n_shards, 4)]
    assert all(2 ** mask.bit_count() > n_shards for mask in masks)
    rng = random.Random(n_shards)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)
