import hashlib
import json
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from cartcast.llm import queries
from cartcast.llm.bpe import TOKEN_ID, decode_tokens, encode_texts
from cartcast.llm.prefix_encoder import PrefixEncoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    row_counts,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aaabeinrstAZ019 .,!-'\t\n\x00\x1c\x85\xa0 ​́éßİΣǅﬁ東한😀½",
    *[
        "  ",
        "'s",
        "'LL",
        "the",
        "ing",
        "....",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ],
]


def pack_token_ids(ids):
    return np.array(ids, TOKEN_ID).tobytes()


def reference_bpe_encode(text, merges):
    tokens = list(text)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        i = min(candidates)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_reference_bpe(seed):
    rng = random.Random(seed)
    tokens, merges = ["a", "b"], []
    for _ in range(25):
        pair = rng.choice(tokens[:8]), rng.choice(tokens)
        pair = pair[:: rng.choice([1, -1])]
        if "".join(pair) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    encoder = PrefixEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    for _ in range(100):
        text = "".join(rng.choices(tokens, k=rng.randint(1, 6)))
        assert [
            tokens[token_id] for token_id in encoder.encode(text)
        ] == reference_bpe_encode(text, merges)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_cases_and_unicode_match_tokenizers_library(spark, tokenizer_dir, name):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(500)] + [
        "a" * 20_000,
        "=-" * 5_000,
    ]
    path = tokenizer_dir / name
    result_df = decode_tokens(
        encode_texts(
            with_conflicting_columns(spark, [*EDGE_CASE_ROWS, *enumerate(texts)]), path
        ),
        path,
    )
    assert_preserves_columns(result_df, replaced=["token_ids", "n_tokens", "decoded"])
    tokenizer = Tokenizer.from_file(str(path))
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + len(texts)
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens) == (
            pack_token_ids(ids),
            len(ids),
        ), row.text
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_empty_input_returns_no_rows(no_documents, tokenizer_dir):
    path = tokenizer_dir / queries.TOKENIZER_FILE
    assert decode_tokens(encode_texts(no_documents, path), path).collect() == []


def test_decode_skips_unknown_ids_and_treats_null_as_empty(spark, tokenizer_dir):
    df = spark.range(2).withColumn(
        "token_ids", when(col("id") == 0, lit(pack_token_ids([0, 2**32 - 1, 256])))
    )
    decoded_df = decode_tokens(df, tokenizer_dir / queries.TOKENIZER_FILE)
    assert sorted(row_counts(decoded_df, "id", "decoded")) == [(0, "! !</w>"), (1, "")]


def test_rejects_tokenizer_with_dropout(no_documents, tokenizer_dir, tmp_path):
    spec = json.loads(
        (tokenizer_dir / queries.TOKENIZER_FILE).read_text(encoding="utf-8")
    )
    spec["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level"):
        encode_texts(no_documents, tmp_path / "tokenizer.json")


def test_token_report_matches_tokenizers_library(spark, medium_corpus, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    expected = set()
    for row in pq.read_table(medium_corpus / "documents.parquet").to_pylist():
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            pack_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.add(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert set(row_counts(queries.token_report(spark, medium_corpus))) == expected
