import ipaddress
import re
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from cartcast.llm import queries
from cartcast.llm.corpus import read_corpus_table
from cartcast.llm.feistel import permute
from cartcast.llm.pseudonyms import pseudonymise, restore
from cartcast.runtime import create_local_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    row_counts,
    collect_by_doc_id,
    make_documents_from_texts,
    get_physical_plan,
)
from tests.support import session_settings

# The secret and all PII and credentials below are synthetic test data.
SECRET = "test secret"

PII_VALUES = [
    ("card", "4111111111111111"),
    ("card", "4111-1111-1111-1111"),
    ("card", "3782 822463 10005"),
    ("iban", "DE89370400440532013000"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("ssn", "078-05-1120"),
    ("phone", "+1 (212) 555-0142"),
    ("phone", "212.555.0142"),
    ("phone", "+44 20 7946 0958"),
    ("ip", "192.0.2.55"),
    ("date", "1984-02-29"),
    ("date", "02/29/1984"),
    ("date", "29.02.1984"),
    ("email", "Jo.Doe78@mail.example.com"),
    ("access_key", "AKIA" + "MADEUP0FORTESTS0"),
    ("token", "0123456789abcdef" * 2),
]

NON_PII_VALUES = [
    "4111111111111112",
    "DE00370400440532013000",
    "666-05-1120 078-00-1120",
    "192.0.2.256 192.0.02.1 1.2.3.4.5",
    "1983-02-29 13/01/2001 1850-01-01",
    "February 29, 1983, 31 Apr 2001, 2/30/2001, May 2001, Mayor 3, 2001",
    "version 3.10.2, pi 3.141592653589793, order A4111111111111111, commit "
    + "0123456789abcdef" * 2,
]


def pseudonymise_texts(spark, texts, secret=SECRET):
    return (
        pseudonymise(make_documents_from_texts(spark, texts), secret)
        .orderBy("doc_id")
        .collect()
    )


def format_mask(value):
    return re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def passes_luhn(value):
    weighted_digits = (
        int(digit) * (1 + pos % 2)
        for pos, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(sum(divmod(term, 10)) for term in weighted_digits) % 10 == 0


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = pseudonymise_texts(spark, [f'é key: "{value}".' for _, value in PII_VALUES])
    assert [[pseudonym.kind for pseudonym in row.pseudonyms] for row in rows] == [
        [kind] for kind, _ in PII_VALUES
    ]
    assert all(row.text == f'é key: "{row.pseudonyms[0].value}".' for row in rows)
    return {value: row.pseudonyms[0].value for (_, value), row in zip(PII_VALUES, rows)}


def test_feistel_network_is_invertible_permutation_of_domain(spark):
    domain = [list(digits) for digits in product(range(3), range(10), range(7))]
    radices, key = lit([3, 10, 7]), lit("key")
    rows = create_local_df(
        spark, "digits array<int>", [{"digits": digits} for digits in domain]
    )
    rows = rows.withColumn("image", permute(col("digits"), radices, key))
    rows = rows.withColumn(
        "back", permute(col("image"), radices, key, inverse=True)
    ).collect()
    assert sorted(row.image for row in rows) == domain and all(
        row.back == row.digits for row in rows
    )
    assert sum(row.image == row.digits for row in rows) < 6


def test_changes_values_and_preserves_format(pseudonyms):
    assert all(
        pseudonym != original and format_mask(pseudonym) == format_mask(original)
        for original, pseudonym in pseudonyms.items()
    )
    assert pseudonyms["Jo.Doe78@mail.example.com"].endswith("@mail.example.com")
    assert pseudonyms["+44 20 7946 0958"].startswith("+44 ")


def test_pseudonyms_are_valid(pseudonyms):
    for kind, value in PII_VALUES:
        pseudonym = pseudonyms[value]
        if kind == "card":
            assert passes_luhn(pseudonym)
        if kind == "iban":
            assert (
                int(
                    "".join(
                        str(int(char, 36))
                        for char in (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )
    ipaddress.ip_address(pseudonyms["192.0.2.55"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111-1111-1111-1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0142"]) == "1" + extract_digits(
        pseudonyms["212.555.0142"]
    )
    day = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["02/29/1984"], pseudonyms["29.02.1984"]) == (
        f"{day:%m/%d/%Y}",
        f"{day:%d.%m.%Y}",
    )


def test_month_name_and_unpadded_dates_are_mapped_consistently_and_restored(spark):
    formats = [
        "{0}",
        "{0:%m/%d/%Y}",
        "{0:%d.%m.%Y}",
        "{0.month}/{0.day}/{0.year}",
        "{0.day}.{0.month}.{0.year}",
    ]
    formats += [
        "{0:%B} {0.day}, {0.year}",
        "{0:%b} {0.day}, {0.year}",
        "{0.day} {0:%B %Y}",
        "{0.day} {0:%b %Y}",
    ]

    def format_like(values, source_day, target_day):
        """For each value, render `target_day` in the first format that renders `source_day` as that value."""
        return [
            next(
                fmt.format(target_day)
                for fmt in formats
                if fmt.format(source_day) == value
            )
            for value in values
        ]

    days = [date(1984, 2, 9) + timedelta(29 * i) for i in range(40)]
    formatted_dates = {day: [fmt.format(day) for fmt in formats] for day in days}
    pseudonymised_df = pseudonymise(
        make_documents_from_texts(spark, map("; ".join, formatted_dates.values())),
        SECRET,
    )
    for day, row in zip(
        days, restore(pseudonymised_df, SECRET).orderBy("doc_id").collect(), strict=True
    ):
        new_values = [pseudonym.value for pseudonym in row.pseudonyms]
        new_day = date.fromisoformat(new_values[0])
        assert new_day != day and new_values == format_like(
            formatted_dates[day], day, new_day
        )
        assert row.text.split("; ") == format_like(new_values, new_day, day)


def test_different_secret_produces_different_pseudonyms(spark, pseudonyms):
    (row,) = pseudonymise_texts(spark, ["4111111111111111"], "another secret")
    assert row.text not in ("4111111111111111", pseudonyms["4111111111111111"])


def test_date_mapping_is_bijective(spark):
    days = [str(date(1900, 1, 1) + timedelta(offset)) for offset in range(73_049)]
    rows = pseudonymise_texts(spark, [" ".join(days[start::8]) for start in range(8)])
    assert sorted(day for row in rows for day in row.text.split()) == days


def test_values_failing_validation_are_unchanged(spark):
    rows = pseudonymise_texts(spark, NON_PII_VALUES)
    assert [(row.text, row.pseudonyms) for row in rows] == [
        (text, []) for text in NON_PII_VALUES
    ]


def test_restore_recovers_original_text(spark):
    texts = [
        LONG_TEXT
        + "".join(
            f"\ntoken={value}, {non_pii}"
            for (_, value), non_pii in zip(PII_VALUES, NON_PII_VALUES * 3)
        )
    ]
    pseudonymised_df = pseudonymise(make_documents_from_texts(spark, texts), SECRET)
    (row,) = restore(pseudonymised_df, SECRET).collect()
    assert row.text == texts[0] and len(row.pseudonyms) == len(PII_VALUES)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    result = pseudonymise(odd_documents, SECRET)
    assert_preserves_columns(result, replaced=["pseudonyms"])
    assert sorted(
        row_counts(result, "doc_id", "text", "source").elements(), key=str
    ) == sorted(EDGE_CASE_ROWS, key=str)
    assert pseudonymise(no_documents, SECRET).collect() == []


def test_report_replaces_known_pii_without_shuffle_or_python_udfs(spark, medium_corpus):
    with session_settings(spark, {queries.SECRET_SETTING: SECRET}):
        report = queries.pseudonymised_documents(spark, medium_corpus)
    pii_pattern = r"\S+@\S+\.com|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|AKIA\w{16}|\b[0-9a-f]{40}\b"
    before = collect_by_doc_id(
        read_corpus_table(spark, medium_corpus, "documents"), "text"
    )
    after = collect_by_doc_id(report, "text")
    for doc_id, text in before.items():
        matches = re.findall(pii_pattern, text, re.IGNORECASE)
        values = [
            value for value in matches if not value.isdigit() or passes_luhn(value)
        ]
        assert not any(value in after[doc_id] for value in values) and (
            after[doc_id] != text
        ) == bool(values)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(report))
