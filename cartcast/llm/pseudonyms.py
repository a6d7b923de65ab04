"""Keyed, format-preserving pseudonymisation of PII in text."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from cartcast.llm.expressions import let, replace_matches
from cartcast.llm.feistel import permute
from cartcast.llm.personal_formats import FORMATS, Format


def pseudonymise(
    documents: DataFrame, secret: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Replace each valid PII value in ``text`` with another valid value of the same kind and layout.

    The mapping is a permutation determined only by ``secret``, so a value gets the same pseudonym across documents
    and runs regardless of punctuation, and distinct values never collide. Matches that fail validation, such as a
    wrong check digit or an invalid date, are left unchanged. No lookup table or shuffle is needed. The derived key
    appears in the query plan, so plans and event logs must be protected like the secret itself.

    Adds ``pseudonyms``: the ``kind`` and new ``value`` of each replacement, in order. Null text stays null and has
    no replacements. All rows and other columns are preserved; an existing ``pseudonyms`` column is overwritten.
    """
    result_df = documents.withColumn(
        "pseudonyms", _rewrite_text(col("text").cast("string"), secret, formats, False)
    )
    return result_df.withColumns(
        {"text": col("pseudonyms.text"), "pseudonyms": col("pseudonyms.replaced")}
    )


def restore(
    documents: DataFrame, secret: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Restore the original values in ``text``, given the same secret and formats used by ``pseudonymise``.

    If a date's pseudonym matches two layouts (e.g. ``May`` or ``12/25``), the date is restored in the first layout.
    """
    return documents.withColumn(
        "text", _rewrite_text(col("text").cast("string"), secret, formats, True)["text"]
    )


def _rewrite_text(
    text: Column, secret: str, formats: Sequence[Format], inverse: bool
) -> Column:
    if not secret:
        raise ValueError("the secret must not be empty")
    key = hashlib.sha256(secret.encode()).hexdigest()
    pii_pattern = (
        "(?<![A-Za-z0-9])(?:"
        + "|".join(f"{f.before}(?:{f.pattern}){f.after}" for f in formats)
        + ")"
    )

    def build_result(matches: Column) -> Column:
        replacements = F.filter(matches, lambda match: match.kind.isNotNull())
        new_text = when(size(matches) == 0, text).otherwise(
            replace_matches(text, pii_pattern, matches["value"])
        )
        return struct(new_text.alias("text"), replacements.alias("replaced"))

    values = regexp_extract_all(coalesce(text, lit("")), lit(pii_pattern), 0)
    return let(
        transform(values, lambda value: _replacement(value, key, formats, inverse)),
        build_result,
    )


def _replacement(
    value: Column, key: str, formats: Sequence[Format], inverse: bool
) -> Column:
    """Return the ``kind`` and new ``value`` for a match, or a null kind and the original value if it is invalid."""

    def replace_value(format_idx: Column) -> Column:
        def dispatch_by_format(build_expr: Callable[[Format], Column]) -> Column:
            return coalesce(
                *(when(format_idx == i, build_expr(f)) for i, f in enumerate(formats))
            )

        kind = dispatch_by_format(lambda f: lit(f.kind))

        def permute_and_format(parsed: Column) -> Column:
            digits = permute(
                parsed.digits, parsed.radices, concat(lit(key), kind), inverse
            )
            new_value = let(
                digits,
                lambda digits: dispatch_by_format(lambda f: f.write(value, digits)),
            )
            unchanged = struct(lit(None).alias("kind"), value.alias("value"))
            return when(parsed.isNull(), unchanged).otherwise(
                struct(kind.alias("kind"), new_value.alias("value"))
            )

        return let(dispatch_by_format(lambda f: f.read(value)), permute_and_format)

    return let(
        coalesce(
            *(when(value.rlike(f"^(?:{f.pattern})$"), i) for i, f in enumerate(formats))
        ),
        replace_value,
    )
