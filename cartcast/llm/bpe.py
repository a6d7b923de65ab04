"""Byte-pair encoding and decoding of a corpus with the vocabulary of a ``tokenizer.json`` file."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from cartcast.llm.arrays import offsets
from cartcast.llm.corpus import text_or_empty, utf8_texts
from cartcast.llm.execution import batch_udf
from cartcast.llm.prefix_encoder import PrefixEncoder
from cartcast.sources.locations import PathName

# Storage dtype of the ids in ``token_ids``. Read them with ``numpy.frombuffer(value, TOKEN_ID)``.
TOKEN_ID = np.dtype("<u4")

_MAX_CACHED_WORDS = 340_000

# A whitespace-preserving tokenizer starts a new pre-token at any space after a visible ASCII character.
_WORD_END = re.compile(rb"(?<=[!-~])(?= )")

# Fast path for the most common kind of word: its letters are normalised independently and form a single pre-token.
_LATIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def encode_texts(documents_df: DataFrame, tokenizer_path: PathName) -> DataFrame:
    """Tokenise each text, adding ``token_ids`` (packed little-endian 32-bit integers) and ``n_tokens``.

    The ids match those of the ``tokenizers`` library without added special tokens, truncation or padding. A special
    token that appears in the text is encoded as that token. Null text is treated as empty. All rows and columns are
    preserved, except that existing ``token_ids`` and ``n_tokens`` columns are overwritten.
    """
    spec = _broadcast_tokenizer_spec(documents_df.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> pa.Array:
        return _get_codec(spec.value).encode(texts)

    token_ids = batch_udf(documents_df.sparkSession, encode, "binary")(text_or_empty())
    n_tokens = (octet_length("token_ids") / TOKEN_ID.itemsize).cast("long")
    return documents_df.withColumn("token_ids", token_ids).withColumn(
        "n_tokens", n_tokens
    )


def decode_tokens(df: DataFrame, tokenizer_path: PathName) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` text column.

    If the tokenizer has no decoder, the token strings are joined with spaces. Unknown ids are skipped, and null
    decodes to an empty string. All rows and columns are preserved, except that an existing ``decoded`` is overwritten.
    """
    spec = _broadcast_tokenizer_spec(df.sparkSession, tokenizer_path)

    def decode(token_ids: pa.Array) -> pa.Array:
        return _get_codec(spec.value).decode(token_ids)

    return df.withColumn(
        "decoded", batch_udf(df.sparkSession, decode, "string")("token_ids")
    )


def _broadcast_tokenizer_spec(spark: SparkSession, path: PathName) -> Broadcast[str]:
    """Validate that the tokenizer file uses only supported options, then broadcast its content."""
    content = Path(path).read_text(encoding="utf-8")
    spec = json.loads(content)
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(content)


class _WordCache(dict):
    """A cache of encoded words that is cleared when it reaches its size limit."""

    def __init__(self, encode: Callable[[bytes], bytes]) -> None:
        self._encode = encode

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        ids = self[word] = self._encode(word)
        return ids


class _Codec:
    """A per-worker tokenizer that caches the encoding of each distinct word.

    The ``tokenizers`` library loads the spec without its vocabulary. It handles normalisation, pre-tokenisation and
    the byte-level character mapping, so its Unicode tables apply. ``PrefixEncoder`` produces the BPE token ids.
    """

    def __init__(self, content: str) -> None:
        self._content = content
        spec = json.loads(content)
        model = spec["model"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        spec_without_vocab = spec | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec_without_vocab))
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._decoder = tokenizer.decoder
        self._split_words = _WORD_END.split if self._pieces(" ") else bytes.split
        self._special_ids = {
            token.encode(): token_id for token, token_id in special_ids.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special_tokens = re.compile(
            b"(%s)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | special_ids).items()
        }
        self._names = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 2)], pa.large_string()
        )
        self._latin_spelling = [
            "".join(self._pieces(chr(code_point))) for code_point in range(256)
        ]
        self._word_ids = _WordCache(self._encode_word)
        self._latest = pa.nulls(0), pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        # Cache the last batch: Spark evaluates it twice when the ids are both returned and decoded.
        if not texts.equals(self._latest[0]):
            get_word_ids = self._word_ids.__getitem__
            rows = [
                b"".join(map(get_word_ids, self._words(text)))
                for text in utf8_texts(texts)
            ]
            self._latest = texts, pa.array(rows, pa.binary())
        return self._latest[1]

    def decode(self, token_ids: pa.Array) -> pa.Array:
        rows = utf8_texts(token_ids)
        tokens = self._names.take(
            np.minimum(np.frombuffer(b"".join(rows), TOKEN_ID), len(self._names) - 1)
        )
        row_offsets = offsets([len(row) // TOKEN_ID.itemsize for row in rows])
        if tokens.null_count:
            tokens, row_offsets = (
                tokens.drop_null(),
                offsets(np.asarray(tokens.is_valid()))[row_offsets],
            )
        token_lists = pa.LargeListArray.from_arrays(row_offsets, tokens)
        if self._decoder is None:
            return pc.binary_join(token_lists, pa.scalar(" ", pa.large_string())).cast(
                pa.string()
            )
        return pa.array(
            [self._decoder.decode(row) for row in token_lists.to_pylist()], pa.string()
        )

    def _words(self, text: bytes) -> list[bytes]:
        """Split a text into special tokens and segments that can be encoded independently."""
        words = []
        for part in self._special_tokens.split(text):
            words += [part] if part in self._special_ids else self._split_words(part)
        return words

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if word in self._special_ids:
            return _pack_token_ids([self._special_ids[word]])
        if not (latin_match := _LATIN_WORD.fullmatch(text)):
            return _pack_token_ids(
                [
                    token
                    for piece in self._pieces(text)
                    for token in self._encoder.encode(piece)
                ]
            )
        if n_punctuation := len(latin_match[2]):
            return (
                self._word_ids[word[:-n_punctuation]]
                + self._word_ids[word[-n_punctuation:]]
            )
        return _pack_token_ids(
            self._encoder.encode(text.translate(self._latin_spelling))
        )

    def _pieces(self, word: str) -> list[str]:
        return [piece for piece, _ in self._pre_tokenize(self._normalize(word))]

    @cached_property
    def _encoder(self) -> PrefixEncoder:
        model = json.loads(self._content)["model"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return PrefixEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )


@lru_cache(maxsize=1)
def _get_codec(content: str) -> _Codec:
    return _Codec(content)


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
