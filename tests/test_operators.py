"""Test operators against brute-force results, using settings that trigger skew handling."""

import random
import statistics
from collections import Counter
from datetime import datetime
from itertools import groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.operators.hierarchy import find_roots, aggregate_subtrees
from tallyhouse.operators.joins import SALT_COLUMN, lookup_join
from tallyhouse.operators.sequences import (
    SLICE_COLUMN,
    exact_median,
    assign_slices,
    with_preceding_max,
    with_next,
    with_previous,
)
from tallyhouse.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys
from tallyhouse.operators.versions import select_newer_changes, merge_change_feed
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed():
    """Return (key, place, value) rows where one key has half the rows and null is also a hot key."""
    rng = random.Random(3)
    keys = ["hot"] * 150 + [None] * 50 + [f"k{rng.randrange(40)}" for _ in range(100)]
    rng.shuffle(keys)
    return [
        (key, position, rng.choice([None, *range(30)]))
        for position, key in enumerate(keys)
    ]


def group_rows_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def to_dataframe(session, rows):
    return session.createDataFrame(
        rows, "key string, place int, value int"
    ).repartition(8, "place")


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained_spark, skewed, how, match_nulls):
    df = to_dataframe(strained_spark, skewed)
    labels = [("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("absent", 5)]
    lookup_df = strained_spark.createDataFrame(labels, "key string, label int")
    salted_df = lookup_join(df, lookup_df, ["key"], how, match_nulls)
    condition = (
        df.key.eqNullSafe(lookup_df.key) if match_nulls else df.key == lookup_df.key
    )
    assert SALT_COLUMN in get_executed_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, condition, how).drop(lookup_df.key)
    )


def test_join_distributes_hot_key_across_partitions(strained_spark, skewed):
    lookup_df = strained_spark.createDataFrame([("hot",)], "key string")
    joined_df = lookup_join(to_dataframe(strained_spark, skewed), lookup_df, ["key"])
    rows_per_partition = Counter(
        collect_sorted_rows(joined_df.select(spark_partition_id()))
    )
    assert max(rows_per_partition.values()) <= 75


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_small_sample_detects_only_hot_key(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "10000")
    ids_df = session.range(300_000)
    df = ids_df.select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("key")
    )
    hot_keys = find_hot_keys(df, ["key"])
    assert collect_sorted_rows(df.filter(hot_keys.condition).distinct()) == [(-1,)]
    assert 9 <= hot_keys.pieces <= 12
    assert find_hot_keys(ids_df, ["id"]) is None


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_window_operators_cross_slice_boundaries(request, session, skewed):
    window_args = ["key"], ["place"]
    df = assign_slices(
        to_dataframe(request.getfixturevalue(session), skewed), *window_args
    )
    assert (SLICE_COLUMN in df.columns) == (session == "strained_spark")
    df = with_next(with_previous(df, *window_args, ["value"]), *window_args, ["place"])
    df = with_preceding_max(df, *window_args, "value")
    expected = [
        (
            position,
            group[i - 1][2] if i else None,
            group[i + 1][1] if i + 1 < len(group) else None,
            max((row[2] for row in group[:i] if row[2] is not None), default=None),
        )
        for group in group_rows_by_key(skewed)
        for i, (_, position, _) in enumerate(group)
    ]
    actual = collect_sorted_rows(
        df, "place", "previous.value", "following.place", "earlier_maximum"
    )
    assert_same_rows(actual, expected)


def test_slices_are_balanced_and_lag_skips_empty_slices(strained_spark, skewed):
    sliced_df = assign_slices(to_dataframe(strained_spark, skewed), [], ["place"])
    assert (
        max(Counter(collect_sorted_rows(sliced_df, SLICE_COLUMN)).values())
        < len(skewed) / 4
    )
    endpoints_df = with_previous(
        sliced_df.filter("place in (0, 299)"), [], ["place"], ["place"]
    )
    assert collect_sorted_rows(endpoints_df, "place", "previous.place") == [
        (0, None),
        (299, 0),
    ]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_exact_median(request, session, skewed):
    values_by_key = {
        g[0][0]: [row[2] for row in g if row[2] is not None]
        for g in group_rows_by_key(skewed)
    }
    expected = [
        (key, statistics.median(values))
        for key, values in values_by_key.items()
        if values
    ]
    df = to_dataframe(request.getfixturevalue(session), skewed)
    assert_same_rows(collect_sorted_rows(exact_median(df, ["key"], "value")), expected)


def test_median_with_middle_values_in_different_slices(strained_spark):
    df = to_dataframe(strained_spark, [("hot", n, 10 * (n % 2)) for n in range(40)])
    assert collect_sorted_rows(exact_median(df, ["key"], "value")) == [("hot", 5.0)]


@pytest.fixture(scope="module")
def parents():
    """Return a node-to-parent mapping that covers several graph shapes.

    Includes a long chain, a star, cycles of various lengths with attached trees, and a random graph.
    """
    rng = random.Random(5)
    edges = {n: n - 1 for n in range(1, 140)} | {0: None}
    edges |= {n: 200 for n in range(201, 400)} | {200: 9999}
    for start, length in [(400, 1), (500, 2), (600, 3), (700, 16), (800, 37)]:
        edges |= {start + n: start + (n + 1) % length for n in range(length)}
        edges |= {
            start + n: start + rng.randrange(n) for n in range(length, length + 30)
        }
    edges |= {n: rng.randrange(1000, 1200) for n in range(1000, 1200)} | {1300: 1300}
    new_ids = dict(zip(edges, rng.sample(range(-5000, 5000), len(edges))))
    return {
        new_ids[node]: new_ids.get(parent, parent) for node, parent in edges.items()
    }


def get_ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_finds_roots_at_any_depth(spark, parents):
    expected = []
    for node in parents:
        *descendants, root = get_ancestor_path(parents, node)
        expected.append(
            (node, None, None)
            if parents[root] in parents
            else (node, root, len(descendants))
        )
    nodes_df = spark.createDataFrame(parents.items(), "id bigint, parent bigint")
    assert_same_rows(collect_sorted_rows(find_roots(nodes_df)), expected)


def test_subtree_totals_count_each_descendant_once(spark, parents):
    totals, heights = Counter(), Counter()
    for node in parents:
        for distance, ancestor in enumerate(get_ancestor_path(parents, node)):
            totals[ancestor] += node
            heights[ancestor] = max(heights[ancestor], distance)
    expected = [
        (node, totals[node], heights[node])
        for node in parents.keys() & parents.values()
    ]
    nodes_df = spark.createDataFrame(parents.items(), "id bigint, parent bigint")
    actual_df = aggregate_subtrees(nodes_df.withColumn("weight", col("id")), ["weight"])
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_merge_keeps_latest_version_and_prefers_incoming_row_on_ties(spark):
    older, current, newer = (datetime(2024, 1, day) for day in (1, 2, 3))
    schema = "id int, value string, _synced timestamp_ntz, _seq bigint"
    stored_df = spark.createDataFrame(
        [(n, "stored", current, None) for n in (1, 2, 3, 4)], schema
    )
    change_rows = [
        (1, "replay", older, 9),
        (2, "tie", current, -5),
        (3, "sent first", newer, 1),
        (3, None, newer, 2),
        (3, None, newer, 2),
        (3, "sent last but older", current, 3),
        (5, "new", older, 4),
    ]
    changes_df = spark.createDataFrame(change_rows, schema)
    expected_changes = [(2, "tie"), (3, None), (5, "new")]
    assert (
        collect_sorted_rows(
            select_newer_changes(stored_df, changes_df, ["id"]), "id", "value"
        )
        == expected_changes
    )
    merged_df = merge_change_feed(stored_df.drop("_seq"), changes_df, ["id"])
    assert collect_sorted_rows(merged_df, "id", "value") == sorted(
        [*expected_changes, (1, "stored"), (4, "stored")]
    )
    assert select_newer_changes(merged_df, changes_df, ["id"]).isEmpty()
