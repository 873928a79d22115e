"""An exact self-join of documents by the Jaccard similarity of their word shingles.

The join works in the metric space of shingle sets. Pivots partition a region into Voronoi regions,
documents near a boundary are replicated across it, and the subregions are joined recursively: by
Spark while a region is too large for a task, and inside the task after that (see `voronoi`).

Pivots can't separate unrelated documents, which are all at distance 1 from each other. The
recursion therefore starts from groups connected by rare shingles, which act as blocking keys (see
`shingles`). Identical sets are deduplicated before the join. Tasks emit only counts and a spanning
forest, never the matching pairs.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import Columns, map_cogroups, map_groups
from tallyhouse.llm.components import connected_components, local_connected_components
from tallyhouse.llm.corpus import (
    compact_partitions,
    join_with_auto_broadcast,
    materialize_and_join,
    materialize_and_clean_shuffle,
)
from tallyhouse.llm.shingles import build_sets_with_blocking_keys
from tallyhouse.llm.voronoi import (
    MAX_CHILD_SIZE_RATIO,
    PIVOT_CANDIDATES,
    FLOAT_TOLERANCE,
    JaccardSpace,
)
from tallyhouse.operators.frames import materialize, materialize_with_metrics, union_all

MEMBER_COLUMNS = ["region", "doc_id", "copies", "shingles", "marks"]
# Bit flags for a tile's two sides and for core members. Each level's replicas use the next bit.
LEFT, RIGHT, CORE, FIRST_GUEST_BIT = 1, 2, 4, 3
MAX_LEVELS = 24


@dataclass(frozen=True)
class JoinSettings:
    """Match criteria (`width`, `threshold`), plus task sizing options that never affect results."""

    width: int = 5
    threshold: float = 0.8
    task_documents: int = 1_024
    task_shingles: int = 1 << 21
    leaf_size: int = 16

    @property
    def space(self) -> JaccardSpace:
        """The metric space, with the threshold as an exact fraction."""
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        return JaccardSpace(
            Fraction(self.threshold).limit_denominator(10_000), self.leaf_size
        )

    def load(self) -> Column:
        """Return the fraction of a task's capacity that a member row uses."""
        size_fraction = octet_length("shingles") / (8 * self.task_shingles)
        return least(greatest(size_fraction, lit(1 / self.task_documents)), lit(0.5))


def jaccard_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = True
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, `component_id` and, optionally, `n_links`.

    Documents are linked when their similarity is at least the threshold. `component_id` is the
    smallest id in the connected component, and `n_links` counts directly linked documents,
    including exact duplicates. `count_links=False` skips comparisons between documents that are
    already connected through a pivot.

    A null or blank text has no shingles and no links. Rows that share an id are treated as one
    document with the union of their shingles. A row with a null id has no links and a null
    component.
    """
    shingle_sets = materialize_and_clean_shuffle(
        build_sets_with_blocking_keys(docs, settings.width, settings.space.threshold)
    )
    candidates = shingle_sets.filter(
        col("digest").isNotNull() & col("doc_id").isNotNull()
    )
    digest_groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    digest_groups, metrics = materialize_with_metrics(
        compact_partitions(digest_groups), classes=count("*")
    )

    def join_group_lookup(
        df: DataFrame, lookup: DataFrame, on: str, how: str
    ) -> DataFrame:
        return join_with_auto_broadcast(df, lookup, metrics["classes"], on, how)

    representatives = digest_groups.select(col("first").alias("doc_id"), "copies")
    distinct_sets = join_group_lookup(candidates, representatives, "doc_id", "inner")
    members = join_group_lookup(
        distinct_sets, _assign_initial_regions(distinct_sets), "doc_id", "inner"
    )
    members = members.withColumn("marks", lit(0).cast("bigint")).select(*MEMBER_COLUMNS)
    edges = materialize(
        compact_partitions(_join_regions(members, settings, count_links))
    )

    roots = connected_components(edges).toDF("first", "root")
    link_counts = edges.groupBy(col("node").alias("first")).agg(
        F.sum("links").alias("links")
    )
    group_results = digest_groups.join(roots, "first", "left").join(
        link_counts, "first", "left"
    )
    digest = when(col("doc_id").isNotNull(), col("digest"))
    # Give each document without a digest its own non-matching join key to avoid skew.
    digest = coalesce(digest, xxhash64("doc_id").cast("string").cast("binary")).alias(
        "digest"
    )
    result = join_group_lookup(
        shingle_sets.select("doc_id", "n_shingles", digest),
        group_results,
        "digest",
        "left",
    )
    n_links = coalesce(coalesce("links", lit(0)) + col("copies") - 1, lit(0))
    return result.select(
        "doc_id",
        "n_shingles",
        coalesce("root", "first", "doc_id").alias("component_id"),
        *([n_links.alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id are always kept.
    """
    components = jaccard_components(docs, settings, count_links=False)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"), struct("*").alias("document")
    )
    return materialize_and_join(
        keyed_docs, duplicate_ids, "doc_id", "left_anti"
    ).select("document.*")


def _assign_initial_regions(shingle_sets: DataFrame) -> DataFrame:
    """Assign a `region` to each `doc_id` that shares a blocking key with another document."""
    blocking_keys = shingle_sets.select(
        col("doc_id").alias("node"), explode("contacts").alias("contact")
    )
    key_stats = blocking_keys.groupBy("contact").agg(
        F.min("node").alias("parent"), count("*").alias("holders")
    )
    shared_keys = key_stats.filter(col("holders") > 1).drop("holders")
    components = connected_components(
        materialize_and_join(blocking_keys, shared_keys, "contact")
    )
    roots = components.select(col("parent").alias("node"), "parent").distinct()
    return components.unionByName(roots).toDF("doc_id", "region")


def _join_regions(
    members: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return spanning edges (`node`, `parent`), each with a partial `links` count for its node."""
    members = members.withColumn("parent_load", lit(float("inf")))
    tile_dfs, core_edge_dfs = [], []
    for level in range(MAX_LEVELS + 1):
        load = F.sum(settings.load())
        in_core = col("marks").bitwiseAND(CORE) > 0
        has_shrunk = load < MAX_CHILD_SIZE_RATIO * F.max("parent_load")
        regions = members.groupBy("region").agg(
            load.alias("load"),
            ((load > 1) & has_shrunk & lit(level < MAX_LEVELS)).alias("divide"),
            F.sum(when(in_core, settings.load()).otherwise(0)).alias("core_load"),
            F.min(when(in_core, col("doc_id"))).alias("core_first"),
            F.sum(when(in_core, col("copies"))).alias("core_copies"),
        )
        regions, metrics = materialize_with_metrics(
            compact_partitions(regions),
            regions=count("*"),
            to_divide=count_if("divide"),
        )
        members = join_with_auto_broadcast(
            members, regions, metrics["regions"], "region", "inner"
        )
        leaf_members = members.filter(~col("divide"))
        tile_dfs.append(_assign_tiles(leaf_members))
        core_edge_dfs.append(
            leaf_members.filter(in_core).select(
                col("doc_id").alias("node"),
                col("core_first").alias("parent"),
                (col("core_copies") - col("copies")).alias("links"),
            )
        )
        if not metrics["to_divide"]:
            break
        members = materialize(
            _partition_by_pivots(members.filter("divide"), settings, level, count_links)
        )
    return union_all([_join_tiles(union_all(tile_dfs), settings.space), *core_edge_dfs])


def _partition_by_pivots(
    members: DataFrame, settings: JoinSettings, level: int, count_links: bool
) -> DataFrame:
    """Partition large regions into Voronoi regions around pivots sampled from their members.

    Members close enough to a pivot form its core and need no pairwise comparison: within half the
    radius they are all directly linked, and within the radius of a pivot document they are
    transitively connected.
    """
    space = settings.space
    core_radius = (space.radius / 2 if count_links else space.radius) - FLOAT_TOLERANCE
    sample_hash = xxhash64("doc_id", lit(level))
    n_slices = ceil(col("load") * 2)
    candidates = (
        members.groupBy(
            "region", "load", pmod(sample_hash, lit(PIVOT_CANDIDATES)).alias("lot")
        )
        .agg(min_by("shingles", struct(sample_hash, "doc_id")).alias("candidate"))
        .select(
            "region",
            explode(sequence(lit(0), n_slices - 1)).alias("slice"),
            "lot",
            "candidate",
        )
    )

    def assign_cells(batch: pa.Table, pivot_candidates: pa.Table) -> Columns:
        assignments = [np.zeros((3, 0), np.int64)]
        if len(batch):
            pivots = space.pivots(
                _unpack_shingle_sets(pivot_candidates.sort_by("lot")["candidate"]),
                central=count_links,
            )
            inherited_flags = np.asarray(batch["marks"]) & ~CORE
            for cell_id, region in enumerate(
                space.regions(_unpack_shingle_sets(batch["shingles"]), pivots)
            ):
                replica_flags = region.guests.astype(np.int64) << (
                    FIRST_GUEST_BIT + level
                )
                flags = inherited_flags[region.members] | replica_flags
                flags[(flags == 0) & (region.distances <= core_radius)] = CORE
                assignments.append(
                    [region.members, np.full(len(flags), cell_id), flags]
                )
        rows, cells, flags = np.concatenate(assignments, axis=1)
        columns = {
            name: batch[name].take(rows)
            for name in ("region", "doc_id", "copies", "shingles")
        }
        return columns | {
            "marks": flags,
            "cell": cells,
            "parent_load": batch["load"].take(rows),
        }

    assigned = map_cogroups(
        members.select(
            *MEMBER_COLUMNS,
            "load",
            pmod(xxhash64(sample_hash), n_slices).alias("slice"),
        ),
        candidates,
        ["region", "slice"],
        assign_cells,
        "region bigint, doc_id bigint, copies bigint, shingles binary, marks bigint, cell bigint,"
        " parent_load double",
    )
    return assigned.withColumn("region", xxhash64("region", "cell")).drop("cell")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles. A region that fits in one task is a single `tile`.

    A larger region, too dense to partition by pivots, is split into blocks, and each pair of blocks
    is a tile. Core blocks are numbered last and are never paired with each other.
    """
    fits_task = col("load") <= 1
    in_core = col("marks").bitwiseAND(CORE) > 0
    n_outer_blocks = ceil(2 * (col("load") - col("core_load")))
    n_core_blocks = ceil(2 * col("core_load"))
    id_hash = xxhash64("doc_id")
    block = (
        when(fits_task, 0)
        .when(in_core, n_outer_blocks + pmod(id_hash, n_core_blocks))
        .otherwise(pmod(id_hash, n_outer_blocks))
    )
    n_tiles = (
        when(fits_task, 1)
        .when(in_core, n_outer_blocks)
        .otherwise(n_outer_blocks + n_core_blocks)
    )
    block_offset = col("other") - col("block")
    side = when(block_offset > 0, LEFT).when(block_offset < 0, RIGHT)
    return (
        members.filter(n_tiles > 0)
        .select(
            *MEMBER_COLUMNS,
            block.alias("block"),
            explode(sequence(lit(0), n_tiles - 1)).alias("other"),
        )
        .select(
            *MEMBER_COLUMNS[:-1],
            col("marks").bitwiseOR(side.otherwise(0)).alias("marks"),
            (least("block", "other") * 2**31 + greatest("block", "other")).alias(
                "tile"
            ),
        )
    )


def _join_tiles(tiles: DataFrame, space: JaccardSpace) -> DataFrame:
    def join_tile(tile: pa.Table) -> Columns:
        tile = tile.sort_by("doc_id")
        ids = np.asarray(tile["doc_id"])
        copy_counts = np.asarray(tile["copies"])
        left, right = space.join(
            _unpack_shingle_sets(tile["shingles"]), np.asarray(tile["marks"])
        )
        link_counts = np.zeros(len(ids), np.int64)
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        parents = ids[local_connected_components(len(ids), left, right)]
        has_links = link_counts > 0
        return {
            "node": ids[has_links],
            "parent": parents[has_links],
            "links": link_counts[has_links],
        }

    return map_groups(
        tiles, ["region", "tile"], join_tile, "node bigint, parent bigint, links bigint"
    )


def _unpack_shingle_sets(shingles: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in shingles.to_pylist()]
