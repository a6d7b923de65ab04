"""Per-document reports, each applying one corpus operator to the ``documents`` table of a data directory."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, get, sha2, size

from cartcast.llm import (
    bpe,
    curriculum,
    exact_dedup,
    licences,
    pseudonyms,
    simhash,
    substring_dedup,
    toxicity,
)
from cartcast.llm.corpus import read_corpus_table
from cartcast.llm.execution import stored
from cartcast.sources.locations import PathName

logger = logging.getLogger(__name__)

SECRET_SETTING = "spark.cartcast.pseudonymSecret"
TOKENIZER_FILE = "word_bpe_49k.json"

# Assigned to sources round-robin. The mean weights are 5, 2 and 1: high-weight sources decay and low-weight ones ramp up late.
DEFAULT_SCHEDULES = [[7, 5, 3], [2], [0.5, 0.5, 2.5]]


def licence_report(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Return each document's declared licence and the paragraphs flagged by the classifier."""
    documents = _read_texts(spark, data_dir)
    model = licences.train_licence_model(licences.licence_examples(spark), documents)
    return licences.scan_licences(documents, model).select(
        "doc_id", "licence", "findings"
    )


def near_duplicate_report(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def repeated_passage_report(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Return the number of words that substring deduplication removes per document and a hash of the remaining text."""
    deduplicated = substring_dedup.remove_repeated_passages(
        _read_texts(spark, data_dir)
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def mixture_report(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first use."""
    sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        curriculum.word_count().alias("size"),
        curriculum.reading_order().alias("order"),
    )
    plan = standard_plan(
        curriculum.Curriculum(stored(sizes), col("size"), col("order"))
    )
    report = plan.select(
        "document.doc_id", "size", "source_size", "target", "taken", "positions"
    )
    return report.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def toxicity_report(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Score every document for toxicity. The third of the corpus marked ``held_out`` is excluded from training."""
    documents = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = toxicity.train_from_labels(
        documents.filter(~held_out), labels.filter(~held_out)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_report(
    spark: SparkSession, data_dir: PathName, tokenizer_path: PathName | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    path = tokenizer_path or default_tokenizer_path()
    decoded = bpe.decode_tokens(
        bpe.encode_texts(_read_texts(spark, data_dir), path), path
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def exact_duplicate_report(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Return the retained id and size of each document's exact-duplicate group."""
    return exact_dedup.duplicate_groups(_read_texts(spark, data_dir)).drop("text_hash")


def pseudonymised_documents(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Pseudonymise the PII in each text using the secret in ``spark.cartcast.pseudonymSecret``."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        logger.warning(
            "%s is not set: anyone can undo these pseudonyms", SECRET_SETTING
        )
    pseudonymised = pseudonyms.pseudonymise(
        _read_texts(spark, data_dir), secret or "public trial secret"
    )
    return pseudonymised.select(
        "doc_id", "text", size("pseudonyms").alias("n_replaced"), "pseudonyms"
    )


def standard_plan(corpus: curriculum.Curriculum) -> DataFrame:
    """Build a plan with ``DEFAULT_SCHEDULES``, a word budget equal to the corpus size and at most three epochs per document."""
    return corpus.plan(
        curriculum.assign_schedules_round_robin(corpus.sources(), DEFAULT_SCHEDULES),
        budget=1.0,
        max_epochs=3,
    )


def default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _read_texts(spark: SparkSession, data_dir: PathName) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
