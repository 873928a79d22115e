"""Assign documents to shards by weighted rendezvous hashing over regions, racks and shards.

At each level of the tree, every child draws an exponential variate from a hash of the key and its
own name, at a rate equal to its weight, and the smallest draw is selected (as in CRUSH; Weil et
al., 2006). A child is selected in proportion to its weight, and no child's draw depends on its
siblings. When weights change, rows therefore move only into or out of the affected subtrees.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    from_json,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import bind_once

LEVELS = ("region", "rack", "shard")
# Rows are numbered in about this many slices, which bounds the size of the broadcast offset table.
NUM_SLICES = 1 << 15


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree. A shard with zero weight receives no rows."""

    shard: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build `num_shards` equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    also moves some rows to that region's other shards, but moves none within any other region.
    """
    racks = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(shard_id, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for shard_id, rack in enumerate(racks)
    ]


def place(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for `key`. Null is treated like any other key."""
    if len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("shard numbers must be distinct")
    if not all(0 <= leaf.weight < math.inf for leaf in tree) or not any(
        s.weight for s in tree
    ):
        raise ValueError("weights must be finite, none negative and some positive")
    node_type = "struct<name: string, weight: double>"
    for _ in LEVELS[1:]:
        node_type = (
            f"struct<name: string, weight: double, children: array<{node_type}>>"
        )
    nodes = _build_tree_nodes([leaf for leaf in tree if leaf.weight], LEVELS)

    def select_shard(children: Column, depth: int, path_hash: Column) -> Column:
        def draw_exponential(child: Column, index: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(path_hash, child["name"]), 12) + 0.5
            ) / 2.0**52
            return struct(
                (-log(uniform) / child["weight"]).alias("time"), index.alias("index")
            )

        def visit_node(node: Column) -> Column:
            if depth == len(LEVELS) - 1:
                return node["name"].cast("int")
            return select_shard(
                node["children"], depth + 1, xxhash64(path_hash, node["name"])
            )

        selected_index = array_min(transform(children, draw_exponential))["index"]
        return bind_once(children[selected_index], visit_node)

    root = from_json(lit(json.dumps(nodes)), f"array<{node_type}>")
    return select_shard(root, 0, xxhash64(lit(seed), key))


def shard_documents(docs: DataFrame, tree: Sequence[Shard], seed: int = 0) -> DataFrame:
    """Add a `shard` derived from `doc_id`, and a contiguous zero-based `slot` within the shard.

    Slots are ordered by a hash of the id, so each shard has a deterministic pseudorandom order.
    Rows with equal ids, null included, share a shard and get distinct slots ordered by a hash of
    their content. Existing `shard` and `slot` columns are replaced.
    """
    doc_id = col("doc_id").cast("bigint")
    sharded_docs = docs.drop("shard", "slot").select(
        struct("*").alias("document"),
        place(doc_id, tree, seed).alias("shard"),
        xxhash64(doc_id, lit(seed)).alias("order"),
    )
    content_hash = xxhash64(col("document").cast("string"))
    # Spread null ids by content hash to avoid skew; otherwise one task would number them all.
    slice_key = when(col("document.doc_id").isNull(), content_hash).otherwise(
        col("order")
    )
    sliced_docs = sharded_docs.withColumn(
        "slice", pmod(slice_key, lit(max(NUM_SLICES // len(tree), 1)))
    )
    slice_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - col("count")
    offsets = (
        sliced_docs.groupBy("shard", "slice")
        .count()
        .withColumn("before", slice_offset)
        .drop("count")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("order", content_hash)
    )
    return sliced_docs.join(broadcast(offsets), ["shard", "slice"]).select(
        "document.*", "shard", (col("before") + row_number - 1).alias("slot")
    )


def _build_tree_nodes(leaves: list[Shard], levels: Sequence[str]) -> list[dict]:
    get_name = attrgetter(levels[0])
    groups = [
        (name, list(group))
        for name, group in groupby(sorted(leaves, key=get_name), get_name)
    ]
    return [
        {"name": str(name), "weight": math.fsum(leaf.weight for leaf in subtree_leaves)}
        | (
            {"children": _build_tree_nodes(subtree_leaves, levels[1:])}
            if levels[1:]
            else {}
        )
        for name, subtree_leaves in groups
    ]
