"""Operators for parent-child hierarchies of any depth, including those with cycles.

Both operators take nodes with a unique `id` and a `parent`, and use pointer doubling: each
iteration replaces a node's known ancestor with that ancestor's own. A chain of a million nodes
takes about 20 iterations, each over at most one row per node, and the transitive closure is never
built. Every iteration is materialized, so the plan stays short and losing an executor costs at
most one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.operators.frames import materialize, materialize_with_counts, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sequences import assign_slices, with_preceding_max


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's `root` and `depth`; both are null if its parent chain leads to a cycle.

    A node whose parent is null or missing from `nodes` is its own root, at depth 0.
    """
    parents = nodes.select(col("id").alias("parent"), col("id").alias("found"))
    paths = lookup_join(nodes, parents, ["parent"], "left").select(
        "id",
        coalesce("found", "id").alias("ancestor"),
        col("found").isNotNull().cast("bigint").alias("depth"),
        col("found").isNull().alias("at_root"),
    )
    at_root, resolved_dfs = col("at_root"), []
    while True:
        paths, counts = materialize_with_counts(
            paths, arrived=at_root, climbing=~at_root
        )
        resolved_dfs.append(paths.filter(at_root))
        unresolved = paths.filter(~at_root)
        # Depths are contiguous, so if an iteration resolves no nodes, the rest lead to cycles.
        if not counts["arrived"] or not counts["climbing"]:
            break
        ancestor_lookup = union_all([*resolved_dfs[:-1], paths]).select(
            col("id").alias("ancestor"),
            struct("ancestor", "depth", "at_root").alias("onward"),
        )
        paths = lookup_join(unresolved, ancestor_lookup, ["ancestor"]).select(
            "id",
            "onward.ancestor",
            (col("depth") + col("onward.depth")).alias("depth"),
            "onward.at_root",
        )
    all_paths = union_all([*resolved_dfs, unresolved.select("id")])
    return all_paths.select("id", col("ancestor").alias("root"), "depth")


def aggregate_subtrees(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the integer `measures` over the subtree of each non-leaf node.

    The node and each descendant are counted once, and `height` is the maximum distance from a
    descendant to the node. Nodes in a cycle are descendants of each other.
    """
    nodes = materialize(_roll_up_leaves(nodes, measures))
    totals, has_cycles = _propagate_totals(nodes, measures)
    if has_cycles:
        totals = materialize(totals)
        acyclic_totals = totals.filter(col("loop").isNull())
        totals = union_all([acyclic_totals, _aggregate_cycles(nodes, totals, measures)])
    return totals.select("id", *measures, "height")


def _roll_up_leaves(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate leaves into their parents and return only the parents. Most nodes are leaves."""
    is_parent = col("is_parent").isNotNull()
    parents = nodes.select(
        col("parent").alias("id"), lit(True).alias("is_parent")
    ).distinct()
    return (
        nodes.join(parents, "id", "left")
        .filter(is_parent | col("parent").isNotNull())
        .select(
            when(is_parent, col("id")).otherwise(col("parent")).alias("id"),
            when(is_parent, col("parent")).alias("parent"),
            (~is_parent).cast("bigint").alias("height"),
            "is_parent",
            # Totals in a cycle keep doubling until it is detected, so widen them to avoid overflow.
            *(col(name).cast("decimal(38,0)").alias(name) for name in measures),
        )
        .groupBy("id")
        .agg(*_merge_aggregates(measures, "parent", "is_parent"))
        .filter("is_parent")
        .drop("is_parent")
    )


def _propagate_totals(
    nodes: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return subtree totals, valid only outside cycles, and whether any cycles exist.

    Before the iteration with stride s, a node holds the totals of its descendants fewer than s
    steps away and points to its `ancestor` s steps up. Adding its totals to that ancestor doubles
    the distance covered. Each node also tracks the `lowest` id on its ancestor path. For a cycle
    member, that id identifies the cycle (`loop`), and the distance to it is the `position`.
    """
    state = nodes.withColumns(
        {
            "exists": lit(True),
            "ancestor": col("parent"),
            "stride": lit(1).cast("bigint"),
            "lowest": col("id"),
            "position": lit(0).cast("bigint"),
        }
    )
    has_ancestor = col("ancestor").isNotNull()
    received = col("received")
    finished_dfs, prev_received_count = [], None
    while True:
        finished_dfs.append(state.filter(~has_ancestor))
        state, counts = materialize_with_counts(
            _run_pointer_jump(state.filter(has_ancestor), measures),
            sending=has_ancestor,
            received=received,
            unsettled=received & col("unsettled"),
        )
        # Outside cycles, fewer nodes receive totals in each iteration. If the count is unchanged,
        # all remaining receivers are cycle members.
        only_cycles_left = (
            counts["received"] == prev_received_count and not counts["unsettled"]
        )
        if only_cycles_left or not counts["sending"]:
            break
        prev_received_count = counts["received"]

    final_state = state.withColumn("loop", when(received & has_ancestor, col("lowest")))
    totals = (
        union_all([*(df.drop("position") for df in finished_dfs), final_state])
        .groupBy("id")
        .agg(*_merge_aggregates(measures, "parent", "exists", "loop", "position"))
    )
    return totals.filter("exists"), counts["sending"] > 0


def _run_pointer_jump(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each node's totals to its `ancestor`, then advance the pointer to that ancestor's own."""
    contributions = state.select(
        col("ancestor").alias("id"),
        *measures,
        (col("height") + col("stride")).alias("height"),
        lit(True).alias("received"),
    )
    ancestor_lookup = state.select(
        col("id").alias("ancestor"),
        struct("ancestor", "lowest", "position").alias("onward"),
    )
    min_id = col("lowest")
    ancestor_min_id = col("onward.lowest")
    next_position = col("stride") + col("onward.position")
    advanced = lookup_join(
        state.drop("received"), ancestor_lookup, ["ancestor"], "left"
    ).withColumns(
        {
            "ancestor": col("onward.ancestor"),
            "stride": col("stride") * 2,
            "lowest": least(min_id, ancestor_min_id),
            "position": coalesce(
                when(ancestor_min_id < min_id, next_position), "position"
            ),
            "unsettled": ancestor_min_id != min_id,
        }
    )
    combined = union_all([advanced.drop("onward"), contributions])
    passthrough_cols = [
        name for name in combined.columns if name not in ("id", "height", *measures)
    ]
    return combined.groupBy("id").agg(*_merge_aggregates(measures, *passthrough_cols))


def _aggregate_cycles(
    nodes: DataFrame, totals: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute totals and heights for nodes in cycles.

    Each member gets the totals of its entire cycle and all attached subtrees. The distance from a
    member at a higher position is the difference in positions; from a lower position, the path
    wraps around the cycle.
    """
    members = totals.filter(col("loop").isNotNull()).select("id", "loop", "position")
    subtrees = totals.filter(col("loop").isNull()).select(
        col("parent").alias("id"), *measures, (col("height") + 1).alias("height")
    )
    member_totals = (
        lookup_join(subtrees.unionByName(nodes.drop("parent")), members, ["id"])
        .groupBy("id", "loop", "position")
        .agg(*_merge_aggregates(measures))
        .withColumn("reach", col("height") + col("position"))
    )
    member_totals = materialize(member_totals)
    sliced_df = assign_slices(member_totals.drop(*measures), ["loop"], ["position"])
    cycle_totals = member_totals.groupBy("loop").agg(
        *(F.sum(name).alias(name) for name in measures),
        count("*").alias("length"),
        F.max("reach").alias("longest_reach"),
    )
    preceding_max_df = with_preceding_max(sliced_df, ["loop"], ["position"], "reach")
    wraparound_reach = col("earlier_maximum") + col("length")
    height = greatest("longest_reach", wraparound_reach) - col("position")
    return lookup_join(preceding_max_df, cycle_totals, ["loop"]).select(
        "id", *measures, height.alias("height")
    )


def _merge_aggregates(measures: Sequence[str], *passthrough_cols: str) -> list[Column]:
    """Return the aggregate expressions that merge a node's rows.

    Each of `passthrough_cols` is expected to be non-null in only one of those rows.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    return sums + [F.max(name).alias(name) for name in ("height", *passthrough_cols)]
