"""Tests that chunk boundaries are content-defined and only byte-identical chunks are removed."""

import random
from itertools import combinations

from pyspark.sql.functions import col, lit, xxhash64

from tallyhouse.llm import line_chunks
from tallyhouse.llm.line_chunks import (
    extract_chunks,
    deduplicate_lines,
    remove_repeated_chunks,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    wrap_words,
    random_words,
)
from tests.support import assert_same_rows, assert_scalable_plan, collect_sorted_rows

PASSAGE = wrap_words(random_words(1, 9 * 60))


def chunk_texts(spark, texts):
    chunks_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", extract_chunks(col("text"))
    )
    return [chunks for _, chunks in collect_sorted_rows(chunks_df)]


def brute_force_deduplicate(texts):
    """Return the expected rows by comparing every span of lines with every earlier span."""
    first_ends, expected = {}, []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        for start, stop in combinations(range(len(lines) + 1), 2):
            span = "\n".join(lines[start:stop]).encode()
            is_duplicate = first_ends.setdefault(span, (doc_id, stop)) <= (
                doc_id,
                start,
            )
            if is_duplicate and stop - start >= 2 and len(span) >= 20:
                removed.update(range(start, stop))
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        expected.append(
            (
                doc_id,
                deduped_text,
                sum(i - 1 not in removed for i in removed),
                len(removed),
            )
        )
    return expected


def test_chunk_boundaries_are_independent_of_offset(spark):
    texts = [
        f"{wrap_words(random_words(shift + 2, 9 * shift + 1))}\n{PASSAGE}"
        for shift in range(5)
    ]
    baseline, *shifted = chunk_texts(spark, [PASSAGE, *texts])
    assert len(baseline) > 12
    for text, chunks in zip(texts, shifted):
        lines = {
            pair
            for row in chunks
            for pair in enumerate(row.chunk.split("\n"), row.place)
        }
        assert "\n".join(line for _, line in sorted(lines)) == text
        assert all("\n" in row.chunk for row in chunks)
        assert [row.chunk for row in chunks[-len(baseline) :]] == [
            row.chunk for row in baseline
        ]


def test_removes_short_duplicate_passages_in_any_context(spark):
    texts, expected = [PASSAGE], [(0, PASSAGE, 0, 0)]
    for doc_id, size in enumerate([2, 3, 4, 5, 6] * 10, 1):
        before, after = (
            wrap_words(random_words(seed + doc_id, 27)) for seed in (100, 200)
        )
        texts.append(
            "\n".join([before, *PASSAGE.split("\n")[doc_id : doc_id + size], after])
        )
        expected.append((doc_id, f"{before}\n{after}", 1, size))
    result_df = remove_repeated_chunks(make_documents_df(spark, enumerate(texts)))
    assert (
        collect_sorted_rows(result_df, "document.doc_id", *result_df.columns[1:])
        == expected
    )


def test_short_lines_and_overlapping_spans_match_brute_force(spark):
    rng = random.Random(1)
    lines = ["", "", "}", "end", "商事", "nine more", "a longer line" * 2]
    texts = [
        "\n".join([letter * 10] * count) for count, letter in enumerate("abcde", 1)
    ]
    texts += ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(200)]
    texts += ["\n" * 30, "\n" * 19, "\n" * 20]
    result_df = remove_repeated_chunks(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(
        result_df, "document.doc_id", *result_df.columns[1:]
    ) == brute_force_deduplicate(texts)


def test_deduplication_matches_brute_force_with_hash_collisions(
    either_spark, monkeypatch
):
    monkeypatch.setattr(line_chunks, "chunk_hash", lambda chunk: xxhash64(chunk) % 3)
    rng = random.Random(1)
    lines = [*PASSAGE.split("\n"), "", "", "}", "}", "}", "\r"]
    spans = [sorted(rng.sample(range(len(lines) + 1), 2)) for _ in range(40)]
    texts = ["\n".join(lines[start:stop] * rng.choice([1, 2])) for start, stop in spans]
    texts += [PASSAGE] * 20 + [PASSAGE.upper()]
    expected = brute_force_deduplicate(texts)
    result_df = remove_repeated_chunks(
        make_documents_df(either_spark, enumerate(texts))
    )
    assert (
        collect_sorted_rows(result_df, "document.doc_id", *result_df.columns[1:])
        == expected
    )
    assert expected[-1][1] == PASSAGE.upper() and expected[-2][1] == ""
    assert_scalable_plan(result_df)


def test_edge_case_documents_are_unchanged_except_for_duplicate(odd_docs, no_docs):
    deduped_df = deduplicate_lines(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        collect_sorted_rows(deduped_df, "doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row[0] != 11],
    )
    assert deduplicate_lines(no_docs).isEmpty()


def test_recomputes_n_chars_for_shortened_text(spark):
    docs = make_documents_df(
        spark, enumerate([PASSAGE, f"{wrap_words(random_words(7, 30))}\n{PASSAGE}"])
    )
    deduped_df = deduplicate_lines(docs.withColumn("n_chars", lit(-1)))
    first, (_, text, length) = collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_chars"
    )
    assert first == (0, PASSAGE, -1)
    assert length == len(text) < len(PASSAGE) / 4
