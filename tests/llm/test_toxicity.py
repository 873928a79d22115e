"""Tests for the subsequence kernel and the toxicity classifier, including obfuscated insults."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm import jobs
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.string_kernel import ScoreUpperBound, Landmarks, SubsequenceKernel
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    read_sample_column,
    table,
)
from tests.support import assert_same_rows, collect_sorted_rows

# The toxic sentences are synthetic test data.
INSULTS = ["nincompoop", "blockhead", "twerp"]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def make_sentence(seed, *inserted):
    words = random_words(seed, 8)
    return " ".join([*words[: seed % 8], *inserted, *words[seed % 8 :]]) + "."


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_sentence(n, *[INSULTS[n % 3]] * (n < 90)) for n in range(400)]
    labels = [
        *((n, int(n < 90)) for n in range(400)),
        (None, 1),
        (200, None),
        (0, 0),
        (999, 1),
    ]
    return train_toxicity(
        make_documents_df(spark, enumerate(texts)), make_labels_df(spark, labels)
    )


def test_kernel_sums_over_shared_subsequences():
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for length in (3, 4):
            for indices in combinations(range(len(padded)), length):
                if (gaps := indices[-1] - indices[0] + 1 - length) <= 2:
                    weights[tuple(padded[i] for i in indices)] += 0.7**gaps
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    rng = random.Random(1)
    words = [
        "",
        *{"".join(rng.choices("abé商", k=rng.randint(1, 9))) for _ in range(30)},
    ]
    vectors = [extract_features(word) for word in words]
    expected = np.array(
        [[sum(a[key] * b.get(key, 0) for key in a) for b in vectors] for a in vectors]
    )
    landmarks = Landmarks(SubsequenceKernel(), pa.array(words))
    similarities = landmarks.similarities(landmarks.words)
    coefficients = np.arange(len(words))
    assert similarities == pytest.approx(expected, abs=1e-6)
    assert landmarks.combine(coefficients, landmarks.words) == pytest.approx(
        expected @ coefficients
    )
    whitened = similarities @ landmarks.whitening()
    assert whitened @ whitened.T == pytest.approx(expected, abs=1e-4)


def test_flags_obfuscated_insults_but_not_clean_sentences(spark, model):
    obfuscated = [
        "TWERP!",
        "t w e r p",
        "t.w.e.r.p",
        "twexrp",
        "blockxhead",
        "nin-compoop",
    ]
    obfuscated += ["blocckhead", "nincommpoop", "ninxcompoop", "nincompooop"]
    texts = [make_sentence(1000 + n, insult) for n, insult in enumerate(obfuscated)]
    docs = make_documents_df(
        spark, enumerate(texts + [make_sentence(2000 + n) for n in range(300)])
    )
    flagged_df = score_toxicity(docs, model).filter("score >= 0.5")
    assert collect_sorted_rows(flagged_df, "doc_id") == [
        (n,) for n in range(len(obfuscated))
    ]


def test_flags_insults_split_by_spaces(spark, model):
    # These split spellings are synthetic test data.
    split_insults = ["tw erp", "twe rp", "bloc khead", "ninco mpoop", "nin com poop"]
    texts = [make_sentence(1000 + n, insult) for n, insult in enumerate(split_insults)]
    flagged_df = score_toxicity(
        make_documents_df(spark, enumerate(texts)), model
    ).filter("score >= 0.5")
    assert collect_sorted_rows(flagged_df, "doc_id") == [
        (n,) for n in range(len(split_insults))
    ]


@pytest.mark.parametrize("other", ["twerp", "soggy old sock"])
def test_flags_toxic_phrases_made_of_benign_words(spark, other):
    # These toxic and benign phrases are synthetic test data.
    toxic = ["go eat gravel", other]
    benign = ["go eat", "eat gravel", "gravel eat go", "soggy old", "old sock"]
    texts = [
        make_sentence(n, toxic[n % 2] if n < 90 else benign[n % 5]) for n in range(400)
    ]
    labels = make_labels_df(spark, [(n, int(n < 90)) for n in range(400)])
    model = train_toxicity(make_documents_df(spark, enumerate(texts)), labels)
    texts = [
        make_sentence(1000 + n, phrase)
        for n, phrase in enumerate(toxic * 10 + benign * 10)
    ]
    flagged_df = score_toxicity(
        make_documents_df(spark, enumerate(texts)), model
    ).filter("score >= 0.5")
    assert collect_sorted_rows(flagged_df, "doc_id") == [(n,) for n in range(20)]


@pytest.mark.parametrize(
    "letters", ["abé商", "abcdefghijklmnopqrstuvwxyz0123456789äöüé商事"]
)
def test_window_scores_do_not_exceed_upper_bound(letters):
    rng = random.Random(1)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(300)]
    windows_by_size = {
        n: [" ".join(words[start : start + n]) for start in range(301 - n)]
        for n in (2, 3, 8)
    }
    landmarks = Landmarks(
        SubsequenceKernel(), pa.array(words[:60] + windows_by_size[2][:40])
    )
    coefficients = np.random.default_rng(1).normal(size=100)
    upper_bounds = ScoreUpperBound(landmarks, coefficients).of_runs(
        pa.array(words), windows_by_size
    )
    for windows, upper_bound in zip(
        windows_by_size.values(), upper_bounds, strict=True
    ):
        assert (landmarks.combine(coefficients, pa.array(windows)) <= upper_bound).all()


def test_scores_long_text_without_truncation(spark, model):
    text = " ".join([make_sentence(300)] * 5000 + [make_sentence(1, "twerp")])
    result_df = score_toxicity(make_documents_df(spark, [(1, text)]), model)
    assert collect_sorted_rows(result_df, "n_sentences", "n_toxic_sentences") == [
        (5001, 1)
    ]


def test_edge_case_documents_are_scored_and_retained(odd_docs, no_docs, model):
    assert all(
        0 <= score < 0.5
        for (score,) in collect_sorted_rows(score_toxicity(odd_docs, model), "score")
    )
    filtered_df = drop_toxic(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(collect_sorted_rows(filtered_df, "doc_id", "text"), EDGE_CASE_ROWS)
    assert score_toxicity(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 3), ([(10, 0), (5, 1)], 0.4), ([(9, 1)], 0.5)]
)
def test_score_is_constant_when_a_class_has_no_training_words(
    spark, odd_docs, labels, score
):
    model = train_toxicity(odd_docs, make_labels_df(spark, labels))
    assert collect_sorted_rows(
        score_toxicity(odd_docs, model).select("score").distinct()
    ) == [(pytest.approx(score),)]


def test_held_out_recall_and_false_positives_meet_thresholds(spark, data_dir):
    labels = read_sample_column(data_dir / "sf0.1", "labels", "toxic")
    rows = jobs.toxicity_scores(spark, str(data_dir / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    corpus_dir = str(data_dir / "sf0.001")
    flipped = when(jobs.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels = read_table(spark, corpus_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(
            jobs.toxicity_scores(spark, path).collect()
            for path in (corpus_dir, tmp_path)
        )
    )
