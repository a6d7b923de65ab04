"""Licence detection using a paragraph classifier whose predictions are confirmed by template matching."""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    exists,
    exp,
    explode,
    floor,
    get,
    inline,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartcast.llm.corpus import bounded_sample, text_or_empty
from cartcast.llm.execution import stored
from cartcast.llm.expressions import constant, let
from cartcast.llm.licence_texts import HARD_NEGATIVES, NAMES, NOTICES, PHRASES, UNKNOWN

LINE_BREAK = "\n"
BLANK_LINE = r"\n\s*\n"

_N_VARIANTS = 8
_WORD_DROPOUT_RATE = 0.08
_HOLDOUT_FRACTION = 0.25
_N_CONTEXT_SAMPLES = 256

# Calibration grid: scales (inverse temperatures) for all logits, and shifts for the unknown class's logit.
_SCALES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_SHIFTS = (-3.0, -2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0)


@dataclass(frozen=True)
class LicenceModel:
    """Multinomial logistic regression on binary unigram and bigram features, with templates to confirm predictions.

    Attributes:
        families: Class labels; the first is ``UNKNOWN``.
        weights: Per-family weights for each entry in ``ngrams``, or None if it is only used for template matching.
        templates: Templates for each family, each stored as a list of n-gram ids.
    """

    families: list[str]
    ngrams: list[str]
    weights: list[list[float] | None]
    intercepts: list[float]
    templates: list[list[list[int]]]
    scale: float = 1.0

    def features(self, words: Column) -> Column:
        """Return the ids of known n-grams in ``words``. Out-of-vocabulary words are nulled before building bigrams."""
        # Spark map lookups are linear scans, so hash the n-grams into many small buckets.
        buckets: list[dict[str, int]] = [{} for _ in range(len(self.ngrams) + 1)]
        for ngram_id, ngram in enumerate(self.ngrams):
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = ngram_id
        lookup = constant(buckets, "array<map<string, int>>")
        known_words = sorted({word for ngram in self.ngrams for word in ngram.split()})
        ngrams = array_distinct(
            _ngrams(transform(words, lambda word: when(word.isin(known_words), word)))
        )
        ngram_ids = transform(
            ngrams,
            lambda ngram: lookup[(crc32(ngram) % len(buckets)).cast("int")][ngram],
        )
        return array_compact(ngram_ids)

    def logits(self, features: Column) -> Column:
        weight_matrix = constant(self.weights, "array<array<double>>")
        return aggregate(
            array_compact(
                transform(features, lambda ngram_id: weight_matrix[ngram_id])
            ),
            constant(self.intercepts, "array<double>"),
            lambda acc, weights: zip_with(
                acc, weights, lambda total, weight: total + weight
            ),
        )

    def template_share(self, features: Column, family_idx: Column) -> Column:
        """Return the fraction of n-grams in the family's best-matching template that appear in ``features``."""
        templates = constant(self.templates, "array<array<array<int>>>")[family_idx]
        overlaps = transform(
            templates,
            lambda ngrams: size(array_intersect(ngrams, features)) / size(ngrams),
        )
        return coalesce(array_max(overlaps), lit(0.0))


def scan_licences(
    documents: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_template_share: float = 0.8,
    paragraph_break: str = LINE_BREAK,
) -> DataFrame:
    """Classify each paragraph of ``text`` in one pass without a shuffle. Use ``BLANK_LINE`` for hard-wrapped text.

    Adds ``findings``, with one entry per paragraph predicted to be a licence family: ``paragraph`` (zero-based
    index), ``family``, ``probability``, ``template_share``, and ``confirmed`` (both scores meet their thresholds).
    Also adds ``licence``, the family of the most probable confirmed finding, or ``unknown``. Null or empty text has
    no findings. All rows and other columns are preserved; existing columns with these two names are overwritten.
    """

    def classify_paragraph(features: Column, paragraph_idx: Column) -> Column:
        def build_finding(logits: Column, family_idx: Column) -> Column:
            probability = _softmax_probability(logits, family_idx, lit(model.scale))
            fields = {
                "paragraph": paragraph_idx,
                "family": lit(model.families)[family_idx],
                "probability": probability,
                "template_share": model.template_share(features, family_idx),
            }
            return when(
                family_idx > 0,
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        def predict(logits: Column) -> Column:
            predicted_idx = array_position(logits, array_max(logits)).cast("int") - 1
            return let(
                predicted_idx, lambda family_idx: build_finding(logits, family_idx)
            )

        return let(model.logits(features), predict)

    def add_confirmed_flag(finding: Column) -> Column:
        meets_thresholds = (finding.probability >= min_probability) & (
            finding.template_share >= min_template_share
        )
        return finding.withField("confirmed", meets_thresholds)

    paragraphs = transform(split(text_or_empty(), paragraph_break), _words)
    features = transform(paragraphs, model.features)
    findings = transform(
        array_compact(transform(features, classify_paragraph)), add_confirmed_flag
    )
    confirmed = F.filter("findings", lambda x: x.confirmed)
    best = array_max(
        transform(confirmed, lambda x: struct(x.probability, x.family.alias("family")))
    )
    return documents.withColumn("findings", findings).withColumn(
        "licence", coalesce(best.family, lit(UNKNOWN))
    )


def licence_examples(spark: SparkSession) -> DataFrame:
    """Return the built-in labelled paragraphs, with columns ``family``, ``text`` and ``is_template``."""
    rows = [(UNKNOWN, text, False) for text in HARD_NEGATIVES]
    rows += [
        (family, text, True) for family, texts in NOTICES.items() for text in texts
    ]
    for family, names in NAMES.items():
        rows += [
            (family, phrase.format(name), phrase == "{}")
            for name, phrase in product(names, PHRASES)
        ]
    records = [dict(zip(("family", "text", "is_template"), row)) for row in rows]
    records_literal = constant(
        records, "array<struct<family string, text string, is_template boolean>>"
    )
    return spark.range(1, numPartitions=1).select(inline(records_literal))


def train_licence_model(
    examples: DataFrame,
    corpus: DataFrame,
    max_examples: int = 5_000,
    max_background: int = 1_000,
    max_ngrams: int = 20_000,
    reg_param: float = 2e-4,
) -> LicenceModel:
    """Train on labelled paragraphs (see ``licence_examples``), using ``corpus`` paragraphs as the unknown class.

    Samples at most ``max_examples`` and ``max_background`` rows respectively, and uses the ``max_ngrams`` most
    frequent n-grams in the examples as features. Examples are augmented with word dropout and background context.
    An L1 penalty keeps the model sparse. 25% of rows are held out to calibrate probabilities and the unknown class.
    """
    examples = examples.select(
        "family", _words(text_or_empty()).alias("words"), "is_template"
    )
    examples = stored(
        bounded_sample(
            examples.filter("family IS NOT NULL AND size(words) > 0"), max_examples
        )
    )
    model = _init_model(examples, max_ngrams)
    background_df = _sample_background(corpus, model, max_background)
    df = _augment_examples(examples, background_df).unionByName(
        background_df.withColumn("variant", lit(-1))
    )
    label = (array_position(lit(model.families), col("family")) - 1).cast("int")
    is_holdout = (col("variant") != 0) & (
        _hash_uniform("words", "variant") < _HOLDOUT_FRACTION
    )
    df = stored(df.select(label.alias("label"), "words", is_holdout.alias("held_out")))
    return _calibrate_model(
        _fit_model(model, df.filter("NOT held_out"), reg_param), df.filter("held_out")
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(
        F.replace(lower(text), lit("licence"), lit("license")), lit(r"\p{L}+|\d+"), 0
    )


def _ngrams(words: Column) -> Column:
    """Return unigrams and bigrams. An n-gram is null if it contains a null word or runs past the last word."""

    def append_bigrams(words: Column) -> Column:
        def build_bigram(word: Column, i: Column) -> Column:
            return when(word.isNotNull(), concat(word, lit(" "), get(words, i + 1)))

        return concat(words, transform(words, build_bigram))

    return let(words, append_bigrams)


def _softmax_probability(logits: Column, family_idx: Column, scale: Column) -> Column:
    return 1 / aggregate(
        logits,
        lit(0.0),
        lambda acc, logit: acc + exp((logit - logits[family_idx]) * scale),
    )


def _hash_uniform(*columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), lit(2**20)) / 2**20


def _init_model(examples: DataFrame, max_ngrams: int) -> LicenceModel:
    """Build an untrained model with the families, n-gram vocabulary and templates from the examples."""
    counts_df = (
        examples.select(explode(_ngrams(col("words"))).alias("ngram"))
        .dropna()
        .groupBy("ngram")
        .count()
    )
    ngrams = [
        ngram
        for ngram, _ in counts_df.orderBy(desc("count"), "ngram")
        .limit(max_ngrams)
        .collect()
    ]
    model = LicenceModel([], ngrams, [], [], [])
    examples = examples.withColumn(
        "template", when(col("is_template"), model.features(col("words")))
    )
    templates = dict(examples.groupBy("family").agg(collect_list("template")).collect())
    families = [UNKNOWN, *sorted(set(templates) - {UNKNOWN})]
    if len(families) == 1:
        raise ValueError("the examples name no licence family")
    return replace(
        model,
        families=families,
        templates=[sorted(filter(None, templates.get(f, []))) for f in families],
    )


def _sample_background(
    corpus: DataFrame, model: LicenceModel, max_rows: int
) -> DataFrame:
    """Tokenise one pseudo-random line per sampled document, excluding lines that fully match a template."""
    lines = split("text", LINE_BREAK)
    sample_df = bounded_sample(corpus.select(text_or_empty().alias("text")), max_rows)
    sample_df = sample_df.select(
        _words(lines[pmod(F.hash("text"), size(lines))]).alias("words")
    )

    def matches_template(features: Column) -> Column:
        return exists(
            lit(list(range(len(model.families)))),
            lambda i: model.template_share(features, i) == 1,
        )

    sample_df = sample_df.filter(~let(model.features(col("words")), matches_template))
    return stored(sample_df.select(lit(UNKNOWN).alias("family"), "words"))


def _augment_examples(examples: DataFrame, background_df: DataFrame) -> DataFrame:
    """Augment each example: variant 0 is unchanged, odd variants prepend background text, and 2+ use word dropout."""
    variant = col("variant")
    df = examples.withColumn("variant", explode(lit(list(range(_N_VARIANTS)))))
    df = df.withColumn(
        "slot",
        when(
            variant % 2 == 1,
            floor(_hash_uniform("words", variant) * _N_CONTEXT_SAMPLES),
        ),
    )
    context_buckets = background_df.groupBy(
        floor(_hash_uniform("words") * _N_CONTEXT_SAMPLES).alias("slot")
    )
    df = df.join(
        broadcast(context_buckets.agg(F.max("words").alias("around"))), "slot", "left"
    )
    retained_words = F.filter(
        "words",
        lambda _, i: (variant < 2)
        | (_hash_uniform("words", variant, i) >= _WORD_DROPOUT_RATE),
    )
    return df.select(
        "family",
        "variant",
        concat(coalesce("around", array()), retained_words).alias("words"),
    )


def _fit_model(
    model: LicenceModel, train_df: DataFrame, reg_param: float
) -> LicenceModel:
    # Sort the bounded sample in a single partition so that training is reproducible on any cluster.
    train_df = stored(train_df.repartition(1).sortWithinPartitions("label", "words"))
    train_df = train_df.coalesce(1).withColumn(
        "ngrams", array_compact(_ngrams(col("words")))
    )
    features_df = CountVectorizerModel.from_vocabulary(
        model.ngrams, "ngrams", "features", binary=True
    ).transform(train_df)
    estimator = LogisticRegression(
        family="multinomial",
        regParam=reg_param,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=60,
    )
    lr_model = estimator.fit(features_df)
    weights = [
        row if any(row) else None
        for row in lr_model.coefficientMatrix.toArray().T.round(4).tolist()
    ]
    return replace(
        model,
        weights=weights,
        intercepts=lr_model.interceptVector.toArray().round(4).tolist(),
    )


def _calibrate_model(model: LicenceModel, holdout_df: DataFrame) -> LicenceModel:
    """Return the model with the logit scale and unknown-class shift that minimise log loss on the holdout set."""
    grid = [
        {"scale": scale, "shift": shift}
        for scale, shift in product(_SCALES, _UNKNOWN_SHIFTS)
    ]
    df = holdout_df.select(
        "label", model.logits(model.features(col("words"))).alias("logits")
    )
    df = df.select(
        "*", inline(constant(grid, "array<struct<scale double, shift double>>"))
    )
    shifted = transform(
        "logits", lambda logit, i: when(i == 0, logit + col("shift")).otherwise(logit)
    )
    loss = -log(
        let(
            shifted,
            lambda logits: _softmax_probability(logits, col("label"), col("scale")),
        )
        + 1e-12
    )
    best = (
        df.groupBy("scale", "shift")
        .agg(avg(loss).alias("loss"))
        .orderBy("loss", "scale", "shift")
        .first()
    )
    if best is None:
        return model
    return replace(
        model,
        scale=best["scale"],
        intercepts=[model.intercepts[0] + best["shift"], *model.intercepts[1:]],
    )
