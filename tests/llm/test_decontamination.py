"""Test that spaced-seed matching finds every overlap found by brute-force alignment."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import (
    SpacedSeeds,
    decontaminate,
    find_overlaps,
    flag_contamination,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    wrap_words,
    random_words,
    read_sample_column,
    table,
)
from tests.support import assert_same_rows, collect_sorted_rows


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def overlaps(document, item):
    return any(
        sum(a != b for a, b in zip(document[i : i + 13], item[j : j + 13])) <= 2
        for i in range(len(document) - 12)
        for j in range(len(item) - 12)
    )


def test_tolerates_any_two_substitutions_but_not_three(spark):
    item = random_words(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    edited = [
        ["other" if i in positions else word for i, word in enumerate(item)]
        for positions in substitutions
    ]
    texts = [
        wrap_words(random_words(2, 4) + words + random_words(3, 4)).title()
        for words in edited
    ]
    docs = make_documents_df(spark, enumerate(texts))
    items = make_benchmark_df(spark, [(7, " , ".join(item))])
    result = flag_contamination(docs, items).filter("contaminated")
    assert collect_sorted_rows(result) == [
        (doc_id, True, 1, 11, 7) for doc_id in range(78)
    ]


def test_small_vocabulary_overlaps_match_brute_force(either_spark):
    rng = random.Random(1)
    texts = [rng.choices("abc", k=rng.randint(1, 40)) for _ in range(120)] + [
        ["a"] * 300
    ]
    items = [rng.choices("abc", k=rng.randint(13, 25)) for _ in range(8)] + [["a"] * 20]
    result = find_overlaps(
        make_documents_df(either_spark, enumerate(map(" ".join, texts))),
        make_benchmark_df(either_spark, enumerate(map(" ".join, items))),
    )
    expected = [
        (d, i)
        for d, a in enumerate(texts)
        for i, b in enumerate(items)
        if overlaps(a, b)
    ]
    assert collect_sorted_rows(result, "key.doc_id", "item_id") == expected != []


def test_short_items_require_full_exact_match(either_spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(60)]
    items = [" ".join(rng.choices("ab", k=size)) for size in [*range(1, 13)] * 2]
    texts += items
    result = find_overlaps(
        make_documents_df(either_spark, enumerate(texts)),
        make_benchmark_df(
            either_spark, enumerate(f"{item.upper()}?" for item in items)
        ),
    )
    assert collect_sorted_rows(result, "key.doc_id", "item_id", "matched_words") == [
        (doc_id, item_id, len(item.split()))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if f" {item} " in f" {text} "
    ]


def test_items_in_unsegmented_scripts_match_as_substrings(spark):
    # These questions are synthetic test data.
    chinese = "红色的盒子里有几个苹果？"
    thai = "กล่องสีแดงมีส้มกี่ลูก"
    texts = [
        f"a - b 请问{chinese}3个",
        f"ถามว่า{thai}ครับ",
        chinese.replace("果", "菓"),
        thai[:-1],
    ]
    items = make_benchmark_df(spark, enumerate([chinese, thai]))
    result = find_overlaps(make_documents_df(spark, enumerate(texts)), items)
    assert collect_sorted_rows(result, "key.doc_id", *result.columns[1:]) == [
        (0, 0, 1, 2, 2),
        (1, 1, 1, 0, 0),
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        SpacedSeeds(masks=("1111111",))


def test_handles_edge_case_documents_and_items(spark, odd_docs, no_docs):
    suffix_item = " ".join(random_words(1, 40_000)[-20:])
    short_item = " ".join(random_words(3, 10))
    rows = [
        (1, suffix_item),
        (1, suffix_item),
        (None, short_item),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    items = make_benchmark_df(spark, rows)
    result = find_overlaps(odd_docs, items)
    assert collect_sorted_rows(result, "key.doc_id", *result.columns[1:]) == [
        (-(2**63), 4, 1, 0, 0),
        (8, 1, 20, 39_980, 39_999),
        (8, 4, 1, 35_735, 35_735),
        (12, None, 10, 0, 9),
    ]
    decontaminated = decontaminate(odd_docs, items)
    contaminated_texts = ("one", wrap_words(random_words(3, 30)))
    expected = [
        row
        for row in EDGE_CASE_ROWS
        if row[0] != 8 and row[1] not in contaminated_texts
    ]
    assert decontaminated.columns == odd_docs.columns
    assert_same_rows(collect_sorted_rows(decontaminated, "doc_id", "text"), expected)
    assert decontaminate(odd_docs, make_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert flag_contamination(no_docs, items).isEmpty()


def test_detects_contamination_in_sample_corpus(spark, sample_dir):
    items = [
        text.split()
        for text in read_sample_column(sample_dir, "benchmark", "text").values()
    ]
    ngrams = {
        tuple(words[start : start + 13])
        for words in items
        for start in range(len(words) - 12)
    }
    texts = {
        i: text.split()
        for i, text in read_sample_column(sample_dir, "documents", "text").items()
    }
    expected = [
        (
            doc_id,
            any(
                tuple(words[start : start + 13]) in ngrams
                for start in range(len(words))
            ),
        )
        for doc_id, words in texts.items()
    ]
    result = jobs.benchmark_contamination(spark, sample_dir)
    assert collect_sorted_rows(result, "doc_id", "contaminated") == expected
