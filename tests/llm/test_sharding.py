"""Tests that shards fill by weight and rebalancing only moves rows to or from changed subtrees."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import jobs
from tallyhouse.llm.sharding import Shard, place, build_uniform_tree, shard_documents
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import assert_same_rows, assert_scalable_plan

NUM_KEYS = 60_000
TREE = [replace(leaf, weight=1 + leaf.shard % 3) for leaf in build_uniform_tree(12)]


def count_shard_moves(spark, old_tree, new_tree):
    """Return the number of keys for each (old shard, new shard) pair."""
    assignments_df = spark.range(NUM_KEYS).select(
        place(col("id"), old_tree), place(col("id"), new_tree)
    )
    return {
        (a, b): n
        for a, b, n in assignments_df.toDF("a", "b").groupBy("a", "b").count().collect()
    }


def assert_gapless(rows):
    sizes = Counter(row.shard for row in rows)
    slots = sorted((row.shard, row.slot) for row in rows)
    assert slots == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_assignment_is_proportional_to_weight_and_order_independent(spark):
    total_weight = sum(leaf.weight for leaf in TREE)
    expected = {
        (leaf.shard, leaf.shard): NUM_KEYS * leaf.weight / total_weight for leaf in TREE
    }
    assert count_shard_moves(spark, TREE, TREE[::-1]) == pytest.approx(
        expected, rel=0.08
    )


@pytest.mark.parametrize("weight", [0, 5])
def test_reweighting_moves_rows_only_to_or_from_changed_subtree(spark, weight):
    changed = TREE[4]
    counts = count_shard_moves(
        spark, TREE, [*TREE[:4], replace(changed, weight=weight), *TREE[5:]]
    )
    moves = [(TREE[a], TREE[b]) for a, b in counts if a != b]
    assert moves and (weight or all(b != changed.shard for _, b in counts))
    for source, target in moves:
        level = next(
            n for n in ("region", "rack", "shard") if vars(source)[n] != vars(target)[n]
        )
        assert getattr(target if weight else source, level) == getattr(changed, level)


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "a", "b", 0)], [Shard(0, "a", "b", -1)], TREE * 2]
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        place(col("id"), tree)


def test_assigns_slot_to_every_edge_case_document(odd_docs, no_docs):
    sharded_df = shard_documents(
        odd_docs.withColumn("shard", lit("old")), build_uniform_tree(2)
    )
    assert sharded_df.columns == [*odd_docs.columns, "shard", "slot"]
    rows = sharded_df.collect()
    assert_gapless(rows)
    assert_same_rows([row[:2] for row in rows], EDGE_CASE_ROWS)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(dict(EDGE_CASE_ROWS))
    assert shard_documents(no_docs, TREE).isEmpty()


def test_adding_shard_moves_rows_only_to_new_shard(spark, shuffling_spark, sample_dir):
    assignments_df = jobs.shard_assignments(spark, sample_dir)
    rows = assignments_df.collect()
    assert_gapless(rows)
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
    assert_same_rows(
        jobs.shard_assignments(shuffling_spark, sample_dir).collect(), rows
    )
    assert_scalable_plan(assignments_df)
