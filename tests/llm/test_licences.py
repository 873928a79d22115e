"""Test that licences are detected at any position and that size-based pruning drops no matches."""

import random

import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.licence_templates import DEFAULT_TEMPLATES, MIT
from tallyhouse.llm.licences import LicenceIndex, scan_licences
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    wrap_words,
    random_words,
    read_sample_column,
)
from tests.support import assert_same_rows, collect_sorted_rows

INDEX = LicenceIndex(DEFAULT_TEMPLATES, 0.8)


def licences_in(*texts):
    return [
        [match.licence for match in matches] for matches in INDEX.scan(pa.array(texts))
    ]


def test_detects_embedded_templates_regardless_of_line_wrapping():
    texts = [
        wrap_words(
            random_words(1, 50) + text.upper().split() + random_words(2, 50), per_line=4
        )
        for _, text in DEFAULT_TEMPLATES
    ]
    assert licences_in(*texts) == [[licence] for licence, _ in DEFAULT_TEMPLATES]


def test_detects_edited_and_adjacent_licences_but_ignores_mentions():
    edited = MIT.replace(
        "AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE WORKSHOP AND ITS STAFF"
    )
    assert licences_in(
        f"Copyright 2020 Someone\n\n{edited}",
        "All rights reserved. Released under the MIT licence.\nLicensed under CC BY-NC 4.0.",
        "We talked about the MIT License and all the rights that it gives to the user of it.",
    ) == [["MIT"], ["LicenseRef-All-Rights-Reserved", "MIT", "CC-BY-NC-4.0"], []]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruned_scan_matches_brute_force(threshold):
    rng = random.Random(3)
    templates = {
        f"T{size}": random_words(size, size) for size in (2, 3, 5, 6, 11, 21, 60)
    }
    index = LicenceIndex(
        ((name, " ".join(t)) for name, t in templates.items()), threshold
    )
    for _ in range(200):
        words = rng.choice(list(templates.values()))
        words = words[rng.randrange(len(words) // 2 + 1) :] * rng.choice([1, 1, 3])
        doc_bigrams = set(zip(words, words[1:]))
        template_bigrams = {name: set(zip(t, t[1:])) for name, t in templates.items()}
        dice_scores = {
            name: 2 * len(doc_bigrams & t) / (len(doc_bigrams) + len(t))
            for name, t in template_bigrams.items()
        }
        (matches,) = index.scan(pa.array([" ".join(words)]))
        assert [m[:2] for m in matches] == [
            entry for entry in dice_scores.items() if entry[1] >= threshold
        ]
    assert len(index.candidates(20)) < len(templates) / 2


def test_edge_case_documents_have_no_licence(spark, no_docs):
    trailing_notice_row = (
        13,
        wrap_words(random_words(1, 40_000)) + "\nAll rights reserved",
    )
    result = (
        scan_licences(make_documents_df(spark, [*EDGE_CASE_ROWS, trailing_notice_row]))
        .drop("matches")
        .collect()
    )
    expected = [(doc_id, None, None) for doc_id, _ in EDGE_CASE_ROWS]
    assert_same_rows(result, [*expected, (13, "LicenseRef-All-Rights-Reserved", 1.0)])
    assert scan_licences(no_docs).isEmpty()


def test_detects_all_notices_in_sample_corpus(spark, sample_dir):
    keywords = {
        "GPL-3.0": "GNU",
        "MIT": "MIT L",
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "CC BY-NC",
    }
    keywords["LicenseRef-All-Rights-Reserved"] = "rights reserved"
    texts = read_sample_column(sample_dir, "documents", "text")
    expected = [
        (i, name)
        for i, text in texts.items()
        for name in keywords
        if keywords[name] in text
    ]
    result = jobs.document_licences(spark, sample_dir).dropna()
    assert collect_sorted_rows(result, "doc_id", "licence") == expected != []
