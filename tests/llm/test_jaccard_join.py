"""Test that the metric-space join returns the same pairs as a brute-force comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import components, jobs
from tallyhouse.llm.definitions import NEAR_DUPLICATE_COMPONENTS_SQL
from tallyhouse.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_components,
)
from tallyhouse.llm.voronoi import JaccardSpace
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    tokenize_on_whitespace,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows


def find_similar_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def brute_force(texts):
    tokenized = [
        tokenize_on_whitespace(text.encode().lower().decode()) for text in texts
    ]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} - {()}
        for w in tokenized
    ]
    roots, link_counts = list(range(len(texts))), [0] * len(texts)
    for left, right in find_similar_pairs(shingle_sets, Fraction(4, 5)):
        low, high = sorted([roots[left], roots[right]])
        roots = [low if root == high else root for root in roots]
        link_counts[left] += 1
        link_counts[right] += 1
    return list(zip(range(len(texts)), map(len, shingle_sets), roots, link_counts))


def make_edge_case_texts():
    """Generate a long chain, a dense cluster, shared passages, exact ties and very short texts."""
    rng = random.Random(1)
    chain = random_words(1, 900)
    base = random_words(2, 120)
    texts = [
        chain[start : start + 94] for start in range(0, 800, 5) if start % 200 > 15
    ]
    for n in range(90):
        edits = rng.sample(range(120), rng.choice([0, 1, 1, 2, 3, 5]))
        texts.append(
            [f"edit{n}" if i in edits else word for i, word in enumerate(base)]
        )
    texts += [random_words(3, 100) + random_words(100 + n, n) for n in range(8, 30)]
    texts += [random_words(4, size) for size in (104, 84, 67)]
    texts = [" ".join(words) for words in texts] + [
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        "",
        "",
        " ",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
@pytest.mark.parametrize("seed", range(4))
def test_recursive_join_returns_each_similar_pair_exactly_once(seed, threshold):
    rng = random.Random(seed)
    starts = [rng.randrange(20 + 60 * seed) for _ in range(150)]
    sets = [set(range(start, start + rng.randint(8, 25))) for start in starts]
    arrays = [np.array(sorted(values), np.uint64) for values in sets]
    result = JaccardSpace(threshold, leaf_size=4).join(
        arrays, np.zeros(len(sets), np.int64)
    )
    assert sorted(zip(*result)) == find_similar_pairs(sets, threshold)


def test_only_sets_near_a_boundary_are_replicated():
    sets = [np.arange(start, start + 100) for start in (0, 20, 30, 45, 50, 500)]
    regions = JaccardSpace(Fraction(4, 5)).regions(sets, [sets[0], sets[4]])
    result = [
        (region.members.tolist(), region.members[region.guests].tolist())
        for region in regions
    ]
    assert result == [([0, 1, 2], [2]), ([2, 3, 4], []), ([5], [])]


def test_single_task_regions_match_brute_force(spark):
    texts = make_edge_case_texts()
    assert collect_sorted_rows(
        jaccard_components(make_documents_df(spark, enumerate(texts)))
    ) == brute_force(texts)


def test_split_and_tiled_regions_match_brute_force(shuffling_spark):
    texts = make_edge_case_texts()
    docs = make_documents_df(shuffling_spark, enumerate(texts))
    result = jaccard_components(docs, JoinSettings(task_documents=16, leaf_size=3))
    assert collect_sorted_rows(result) == brute_force(texts)


def test_components_without_link_counts(spark):
    texts = make_edge_case_texts()
    docs = make_documents_df(spark, enumerate(texts))
    result = jaccard_components(
        docs, JoinSettings(task_documents=24), count_links=False
    )
    assert collect_sorted_rows(result) == [row[:3] for row in brute_force(texts)]


def test_connects_chain_and_star_graphs_across_partitions(shuffling_spark):
    nodes = random.Random(1).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[100:]),
    ]
    edges_df = shuffling_spark.createDataFrame(edges, "node bigint, parent bigint")
    expected = [
        (n, min(component))
        for component in (nodes[:100], nodes[100:])
        for n in sorted(component)[1:]
    ]
    for edges_per_task in (10, 1_000):
        assert collect_sorted_rows(
            components.connected_components(edges_df, edges_per_task)
        ) == sorted(expected)


def test_handles_edge_case_documents(odd_docs, no_docs):
    shingle_counts = {
        -(2**63): 1,
        5: 0,
        6: 0,
        7: 0,
        8: 39_996,
        9: 1,
        12: 52,
        2**63 - 1: 4,
    }
    expected = [(doc_id, count, doc_id, 0) for doc_id, count in shingle_counts.items()]
    expected += [
        (10, 41, 10, 1),
        (11, 41, 10, 1),
        (None, 26, None, 0),
        (None, 0, None, 0),
    ]
    assert_same_rows(jaccard_components(odd_docs).collect(), expected)
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated, "doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row[0] != 11],
    )
    assert jaccard_components(no_docs).isEmpty()


def test_sample_corpus_components_match_reference_sql(spark, sample_dir):
    result = jobs.near_duplicate_components(spark, sample_dir)
    assert_matches_sql(result, sample_dir, NEAR_DUPLICATE_COMPONENTS_SQL)
