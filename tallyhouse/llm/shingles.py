"""Build word shingle sets and select their rarest shingles as blocking keys (prefix filtering)."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from tallyhouse.llm.batches import (
    Columns,
    to_list_array,
    map_cogroups,
    map_groups,
    sizes_to_offsets,
)
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.words import Words, window_hashes

BLOCK_BYTES = 4 << 20
BYTES_PER_ROW = 100
# Counts are only used to order the shingles, so it is safe to cap them.
MAX_SHINGLE_COUNT = np.iinfo(np.uint16).max
SETS_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, shingles binary, contacts array<bigint>"


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit hashes of `width`-word shingles.

    Only A-Z is lower-cased. A text with fewer than `width` words has a single shingle of all its
    words, and a text without words has none.
    """
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.hashes()
    windows = window_hashes(hashes, range(width))
    sets = []
    for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if stop - start >= width:
            sets.append(_deduplicate_sorted(np.sort(windows[start : stop - width + 1])))
        else:
            sets.append(window_hashes(hashes[start:stop], range(stop - start))[:1])
    return sets


def build_sets_with_blocking_keys(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each document's `n_shingles` and, if it could match another, its shingle set.

    With shingles ordered from rare to common, two sets whose similarity reaches `threshold` share
    one among their first `n - ceil(threshold * n) + 1`. The shingles in this prefix that also occur
    in another document are the set's blocking keys, stored in `contacts`. If there are none,
    `shingles` and `digest` are null.

    Counts are pre-aggregated per block of documents, summed by hash range (`span`), and joined
    back to the blocks. A shingle that occurs in every document thus costs one entry per block.
    """
    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(octet_length("text") + BYTES_PER_ROW)).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(math.ceil(total_bytes / BLOCK_BYTES), shuffle_partitions)
    partition_hash = xxhash64(coalesce("doc_id", xxhash64("text")))
    blocks = texts.withColumn("block", pmod(partition_hash, lit(num_blocks)))

    def count_block_shingles(block: pa.Table) -> Columns:
        hashes, counts = np.unique(
            np.concatenate(_shingle_documents(block, width)[1]), return_counts=True
        )
        spans, starts = np.unique((hashes >> 32) * num_blocks >> 32, return_index=True)
        return {
            "span": spans.astype(np.int64),
            "block": pa.repeat(block["block"][0], len(spans)),
            # 32-bit hashes rarely collide within a span, and a collision only inflates a count.
            "hashes": _pack_binary(hashes.astype(np.uint32), starts),
            "counts": _pack_binary(
                np.minimum(counts, MAX_SHINGLE_COUNT).astype(np.uint16), starts
            ),
        }

    def sum_span_counts(span: pa.Table) -> Columns:
        hashes = pa.array(_unpack_binary(span["hashes"], np.uint32))
        hash_indices = np.asarray(hashes.dictionary_encode().indices)
        totals = np.minimum(
            np.bincount(hash_indices, _unpack_binary(span["counts"], np.uint16)),
            MAX_SHINGLE_COUNT,
        )
        starts = sizes_to_offsets(np.asarray(pc.binary_length(span["hashes"])) // 4)[
            :-1
        ]
        packed_totals = _pack_binary(totals.astype(np.uint16)[hash_indices], starts)
        return {"block": span["block"], "span": span["span"], "totals": packed_totals}

    def build_block_sets(block: pa.Table, span_totals: pa.Table) -> Columns:
        ids, sets = _shingle_documents(block, width)
        sizes = np.array([len(shingles) for shingles in sets])
        _, inverse_indices = np.unique(np.concatenate(sets), return_inverse=True)
        totals = _unpack_binary(span_totals.sort_by("span")["totals"], np.uint16)[
            inverse_indices
        ]
        blocking_keys = [
            _select_blocking_keys(shingles, counts, threshold)
            for shingles, counts in zip(sets, np.split(totals, np.cumsum(sizes)))
        ]
        packed_sets = [
            shingles.tobytes() if len(keys) else None
            for shingles, keys in zip(sets, blocking_keys)
        ]
        return {
            "doc_id": ids,
            "n_shingles": sizes,
            "digest": [
                packed and xxhash.xxh3_128_digest(packed) for packed in packed_sets
            ],
            "shingles": packed_sets,
            "contacts": to_list_array(
                sizes_to_offsets([len(keys) for keys in blocking_keys]),
                np.concatenate(blocking_keys).view("i8"),
            ),
        }

    counts = map_groups(
        blocks,
        ["block"],
        count_block_shingles,
        "span bigint, block bigint, hashes binary, counts binary",
    )
    totals = map_groups(
        counts, ["span"], sum_span_counts, "block bigint, span bigint, totals binary"
    )
    return map_cogroups(blocks, totals, ["block"], build_block_sets, SETS_SCHEMA)


def _shingle_documents(
    block: pa.Table, width: int
) -> tuple[list[int | None], list[np.ndarray]]:
    """Return ids and shingle sets. Rows sharing an id are merged; null-id rows stay separate."""
    sets_by_id, null_id_sets = {}, []
    for doc_id, shingles in zip(
        block["doc_id"].to_pylist(), compute_shingle_sets(block["text"], width)
    ):
        if doc_id is None:
            null_id_sets.append(shingles)
        else:
            sets_by_id[doc_id] = (
                np.union1d(sets_by_id[doc_id], shingles)
                if doc_id in sets_by_id
                else shingles
            )
    return [*sets_by_id, *[None] * len(null_id_sets)], [
        *sets_by_id.values(),
        *null_id_sets,
    ]


def _select_blocking_keys(
    shingles: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> np.ndarray:
    min_overlap = -(-len(shingles) * threshold.numerator // threshold.denominator)
    num_singletons = np.count_nonzero(counts == 1)
    prefix_length = len(shingles) - min_overlap + 1
    if num_singletons >= prefix_length:
        return shingles[:0]
    return shingles[np.argsort(counts, kind="stable")[num_singletons:prefix_length]]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
