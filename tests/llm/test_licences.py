import re

import pytest

from cartcast.llm.corpus import read_corpus_table
from cartcast.llm.licences import (
    BLANK_LINE,
    licence_examples,
    scan_licences,
    train_licence_model,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    row_counts,
    collect_by_doc_id,
    make_documents_from_texts,
    get_physical_plan,
    random_text,
)

# Phrasings that do not appear in the training examples.
HELD_OUT = {
    "The code in this repository is made available under an MIT licence.": "mit",
    "# SPDX-License-Identifier: Apache-2.0": "apache",
    "You can use this font according to the GNU General Public License (version 3 or later).": "gpl",
    "The bindings fall under the GNU Lesser General Public License.": "lgpl",
    "Server components: GNU Affero General Public License v3.0": "agpl",
    "This package ships under a 3-clause BSD license.": "bsd",
    "Covered by the Mozilla Public License 2.0": "mpl",
    "Photo by a visitor, CC BY 4.0": "cc-by",
    "Text may be shared as CC BY-SA 3.0.": "cc-by-sa",
    "Course notes (CC BY-NC 4.0)": "cc-by-nc",
    "Poster: Creative Commons Attribution-NoDerivatives 4.0 International": "cc-by-nd",
    "The data set is published as CC0 1.0 Universal.": "public-domain",
    "© 2021 Example Press. ALL RIGHTS RESERVED": "proprietary",
    "He lost his fishing license and all of his rights.": "unknown",
    "MIT released a study on the general public.": "unknown",
    "Our Apache server was upgraded to version 2.4.": "unknown",
}

LICENCE_STATEMENTS = {
    "MIT License": "mit",
    "Apache License": "apache",
    "GNU General": "gpl",
    "CC BY-NC": "cc-by-nc",
    "All rights": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark, small_corpus):
    return train_licence_model(
        licence_examples(spark), read_corpus_table(spark, small_corpus, "documents")
    )


def test_classifies_held_out_examples(spark, model):
    predictions = collect_by_doc_id(
        scan_licences(make_documents_from_texts(spark, HELD_OUT), model), "licence"
    )
    assert {
        text: predictions[doc_id] for doc_id, text in enumerate(HELD_OUT)
    } == HELD_OUT


def test_model_is_sparse(model):
    nonzero_weights = [
        weight for row in model.weights if row for weight in row if weight
    ]
    assert len(nonzero_weights) < 0.3 * len(model.ngrams) * len(model.families)


def test_classifies_every_paragraph_of_long_text(spark, model):
    mit_paragraph = f"{random_text(40, seed=1)} Released under the MIT License. {random_text(40, seed=2)}"
    text = f"All rights reserved.\n\n{LONG_TEXT}\n{mit_paragraph}"
    (findings,) = collect_by_doc_id(
        scan_licences(make_documents_from_texts(spark, [text]), model), "findings"
    ).values()
    assert {
        finding.paragraph: finding.family for finding in findings if finding.confirmed
    } == {0: "proprietary", 3: "mit"}


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    (row,) = scan_licences(
        make_documents_from_texts(
            spark, ["Licensed under the GNU Affero General terms."]
        ),
        model,
    ).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("agpl", False)
    ] and row.licence == "unknown"


def test_handles_line_wrapped_paragraphs(spark, model):
    text = "Title\n\nPermission is hereby\ngranted, free of charge, to any\nperson obtaining a copy\nof this software"
    assert collect_by_doc_id(
        scan_licences(
            make_documents_from_texts(spark, [text]), model, paragraph_break=BLANK_LINE
        ),
        "licence",
    ) == {0: "mit"}


def test_handles_edge_case_rows_and_empty_input(spark, odd_documents, no_documents):
    examples = licence_examples(spark).filter("family IN ('mit', 'unknown')")
    for corpus in (odd_documents, no_documents):
        model = train_licence_model(examples, corpus)
    result = scan_licences(odd_documents, model)
    assert_preserves_columns(result, replaced=["findings", "licence"])
    assert row_counts(result, "licence") == {("unknown",): len(EDGE_CASE_ROWS)}
    assert scan_licences(no_documents, model).collect() == []


def test_scans_corpus_correctly_without_shuffle_or_python_udfs(
    spark, model, medium_corpus
):
    result = scan_licences(read_corpus_table(spark, medium_corpus, "documents"), model)
    for row in result.collect():
        expected = {
            family
            for phrase, family in LICENCE_STATEMENTS.items()
            if phrase in row.text
        }
        assert {
            finding.family for finding in row.findings if finding.confirmed
        } == expected
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result))
