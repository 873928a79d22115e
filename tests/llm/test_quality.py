"""Tests for quality metrics and likelihood-ratio filtering of low-quality documents."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from tallyhouse.llm import jobs
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.quality import score_quality, sample_trusted_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    read_sample_column,
    tokenize_on_whitespace,
)
from tests.support import assert_same_rows, assert_scalable_plan, collect_sorted_rows


def reference_quality_metrics(doc_id, text):
    words = tokenize_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, failed


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark, no_docs):
    rng = random.Random(1)
    parts = ["a ", "a ", "b ", "#<\n", "\n", " \n", "a\r\n"]
    rows = [(n, "".join(rng.choices(parts[: n % 7 + 1], k=n))) for n in range(20, 200)]
    # Repetition threshold boundary: 30 repeated words out of 100 passes, but 30 out of 99 fails.
    rows += [
        (
            n,
            " ".join(
                random_words(1, 15) + random_words(2, 70 - n) + random_words(1, 15)
            ),
        )
        for n in (0, 1)
    ]
    result_df = score_quality(make_documents_df(spark, rows + EDGE_CASE_ROWS), no_docs)
    expected = [reference_quality_metrics(*row) for row in rows + EDGE_CASE_ROWS]
    assert_same_rows(
        result_df.collect(), [(*row, not row[-1], 0.0) for row in expected]
    )
    assert [reference_quality_metrics(*row)[-1] for row in rows[-2:]] == [False, True]
    assert_scalable_plan(result_df)
    assert score_quality(no_docs, no_docs).isEmpty()


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    texts = ["a b a b c " * 4000, "a b d " * 2000, "d e " * 9000]
    ngram_counts = [
        Counter([*words, *zip(words, words[1:])]) for words in map(str.split, texts)
    ]
    raw_counts = sum(ngram_counts, Counter())
    trusted_counts = ngram_counts[0]

    def log_ratio(ngram):
        background_count = (
            raw_counts[ngram] * trusted_counts.total() / raw_counts.total()
        )
        return math.log(
            ((trusted_counts[ngram] + 50 * background_count) / 51 + 10)
            / (background_count + 10)
        )

    docs = make_documents_df(spark, enumerate(texts))
    scores = collect_sorted_rows(
        score_quality(docs, docs.filter("doc_id = 0")), "doc_id", "score"
    )
    expected = [
        sum(n * log_ratio(ngram) for ngram, n in counts.items()) / counts.total()
        for counts in ngram_counts
    ]
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-4)


XFAIL_TOO_FEW_TRUSTED = pytest.mark.xfail(
    reason="170 trusted documents are too few to keep 99% of the good and drop 90% of the junk"
)


@pytest.mark.parametrize(
    "size, folds",
    [
        ("sf0.1", 2),
        ("sf0.01", 4),
        pytest.param("sf0.01", 2, marks=XFAIL_TOO_FEW_TRUSTED),
    ],
)
def test_separates_high_and_low_quality_held_out_documents(
    spark, data_dir, size, folds
):
    docs, labels = (
        read_table(spark, data_dir / size, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % folds == 1
    scored_df = score_quality(
        docs, sample_trusted_documents(docs, labels.filter(~is_held_out))
    )
    eval_df = scored_df.filter(is_held_out & ~col("base_failed")).join(labels, "doc_id")
    retention_rates = dict(
        eval_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.1


def test_sample_corpus_metrics_match_reference(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "text")
    result_df = jobs.quality_verdicts(spark, sample_dir).drop("kept", "score")
    assert collect_sorted_rows(result_df) == [
        reference_quality_metrics(*row) for row in texts.items()
    ]
