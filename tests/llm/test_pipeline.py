"""Tests that each pipeline stage removes exactly the documents it targets."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tallyhouse.llm.corpus import read_table
from tallyhouse.operators.frames import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    wrap_words,
    random_words,
    table,
)
from tests.support import assert_same_rows, collect_sorted_rows

TOXIC, COPY, NEAR_COPY, LEAK = range(1000, 1004)


def write_corpus(spark, corpus_dir, docs=(), labels=(), benchmark_items=()):
    tables = {
        "documents": make_documents_df(spark, docs),
        "labels": table(spark, labels, doc_id=pa.int64(), toxic=pa.int32()),
        "benchmark": table(
            spark, benchmark_items, item_id=pa.int64(), text=pa.string()
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    # The toxic texts are synthetic test data.
    toxic = {
        n: " ".join([*random_words(n, 20), "nincompoop"])
        for n in [*range(100, 120), TOXIC]
    }
    clean = {n: " ".join(random_words(n, 60)) for n in range(120, 200)} | {
        200: wrap_words(random_words(200, 90))
    }
    benchmark_text = " ".join(random_words(300, 20))
    injected = {
        COPY: clean[200],
        NEAR_COPY: f"{clean[199]} more",
        LEAK: f"{clean[198]} {benchmark_text}",
    }
    labels = [(n, int(n < 120)) for n in range(100, 190)]
    rows = [*(toxic | clean | injected).items(), *EDGE_CASE_ROWS]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    docs, removed_ids = read_table(spark, corpus_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes
        removed_ids.append(
            {
                i
                for (i,) in set(collect_sorted_rows(docs, "doc_id"))
                - set(collect_sorted_rows(filtered_df, "doc_id"))
            }
        )
        docs = filtered_df
    assert removed_ids == [set(toxic), {COPY, 11}, {NEAR_COPY}, {LEAK}]
    expected = [row for row in rows if row[0] not in set().union(*removed_ids)]
    assert_same_rows(collect_sorted_rows(docs, "doc_id", "text"), expected)
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert_same_rows(
        collect_sorted_rows(encoded_df, "doc_id", "round_trips"),
        [(i, True) for i, _ in expected],
    )


@pytest.mark.parametrize(
    "docs, expected", [([], []), ([(1, "a b"), (2, "A B")], [(1, 2)])]
)
def test_runs_with_empty_labels_and_benchmark(spark, tmp_path, docs, expected):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, docs))
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == expected
