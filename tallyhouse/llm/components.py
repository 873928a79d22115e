"""Compute the connected components of a graph of any size, represented as a star forest."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tallyhouse.llm.batches import Columns, map_partitions
from tallyhouse.llm.corpus import compact_partitions
from tallyhouse.operators.frames import (
    materialize,
    materialize_with_counts,
    materialize_with_metrics,
)
from tallyhouse.operators.joins import lookup_join

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Given (`node`, `parent`) edges, map each node to the smallest node in its component.

    That root node has no row of its own. In each iteration, tasks contract their local edges, every
    node selects its smallest neighbour, and edges are redirected to the selected nodes. This halves
    long paths without collecting all of a node's edges in one task. Each iteration is materialized
    to avoid recomputation. Below `max_edges_per_task` edges, one task does the final contraction.
    """
    while True:
        distinct_edges = (
            edges.select("node", "parent").filter("node != parent").distinct()
        )
        edges, metrics = materialize_with_metrics(
            compact_partitions(distinct_edges), edges=count("*")
        )
        if metrics["edges"] < max_edges_per_task:
            return materialize(_contract_edges(edges.coalesce(1), max_edges_per_task))
        edges = materialize(_contract_edges(edges, max_edges_per_task))
        min_parents, counts = materialize_with_counts(
            edges.groupBy("node").agg(
                F.min("parent").alias("adopted"), count("*").alias("n")
            ),
            undecided=col("n") > 1,
        )
        grandparents = min_parents.select(
            col("node").alias("parent"), col("adopted").alias("above")
        )
        if (
            not counts["undecided"]
            and lookup_join(edges, grandparents, ["parent"]).isEmpty()
        ):
            return edges
        edges = lookup_join(
            lookup_join(edges, min_parents, ["node"]),
            grandparents,
            ["parent"],
            "left",
            skewed_like=edges,
        ).select(
            when(col("parent") == col("adopted"), col("node"))
            .otherwise(col("adopted"))
            .alias("node"),
            coalesce("above", "parent").alias("parent"),
        )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map nodes 0 to `num_nodes - 1` to the smallest node in their component, in memory."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_edges(edges: DataFrame, max_edges_per_task: int) -> DataFrame:
    def build_star_forest(batches: list[pa.RecordBatch]) -> Columns:
        endpoints = np.concatenate(
            [batch[name] for name in ("node", "parent") for batch in batches]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        parents = nodes[
            local_connected_components(len(nodes), *np.split(node_indices, 2))
        ]
        return {"node": nodes[parents != nodes], "parent": parents[parents != nodes]}

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges_per_task:
                yield build_star_forest(buffer)
                buffer = []
        if buffer:
            yield build_star_forest(buffer)

    return map_partitions(edges, contract_partition, "node bigint, parent bigint")
