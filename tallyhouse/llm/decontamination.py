"""Find benchmark passages in training documents, even with some words substituted.

A spaced seed is a mask that hashes some positions of a window and ignores the others (Ma et al.,
2002). Document and benchmark seeds are joined on their hash. Each hit gives a candidate alignment
of an item in a document, which is then verified word by word. Case and punctuation are ignored.

An item with fewer words than the window must match in full. These items are handled in a separate
pass, which also finds them inside text in scripts that are written without spaces.

Before the join, a Bloom filter of the benchmark seeds discards most corpus seeds. Its size is
capped, so an oversized benchmark only increases the false positive rate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    lit,
    octet_length,
    shiftrightunsigned,
    size,
    struct,
    when,
)

from tallyhouse.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tallyhouse.llm.corpus import (
    document_key,
    materialize_and_join,
    sanitized_text,
    exclude_documents,
)
from tallyhouse.llm.words import Words, window_hashes
from tallyhouse.operators.frames import materialize, materialize_with_metrics

# The Bloom filter has 2**index_bits blocks of 64 bits, which caps its size at 32 MB.
LEAST_FILTER_BITS, MOST_FILTER_BITS = 16, 22
BLOOM_BIT_SHIFTS = (12, 18, 24, 30)
SEEDS_SCHEMA = "words binary, seeds array<struct<hash: bigint, position: int>>"
# Matches scripts written without spaces between words, and their punctuation.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tibetan}\p{Javanese}\p{Balinese}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}"
    r"\x{3000}-\x{30FF}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF1F}\x{FF5F}-\x{FF9F}]"
)


def _get_mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Approximate matcher for `window` aligned words with at most `substitutions` mismatches.

    The `masks` must be lossless: for any placement of the substitutions, some mask avoids them all.
    """

    masks: tuple[str, ...] = ("110101111", "1110110011", "11100110101")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {start + position for position in _get_mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatches) for seed in placements):
                raise ValueError(
                    f"no mask finds an overlap with substitutions at {mismatches}"
                )

    def of_texts(
        self, texts: pa.Array, bloom_filter: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Return `row`, hashed `words` and `seeds` for each text with a seed passing the filter."""
        words = Words.split(texts).folded()
        return _extract_seeds(
            words.offsets, words.hashes()[:, None], self.masks, bloom_filter
        )

    def of_items(self, texts: pa.Array) -> pa.RecordBatch:
        """Like `of_texts`, but a benchmark item shorter than the window gets a single seed.

        That seed hashes its first `span` units (see `WholeItemSeeds`). Other items have span 0.
        """
        is_short = np.diff(Words.split(texts).folded().offsets) < self.window
        seed_batch = self.of_texts(pc.if_else(is_short, "", texts))
        batches = [seed_batch.append_column("span", pa.repeat(0, len(seed_batch)))]
        offsets, units = _split_into_units(pc.if_else(is_short, texts, ""))
        spans = np.minimum(np.diff(offsets), self.window)
        for span in np.unique(spans[spans > 0]).tolist():
            rows = np.flatnonzero(spans == span)
            seeds = _hash_masked_windows(units[:, 0], "1" * span)[offsets[rows]].view(
                np.int64
            )
            seed_batch = _pack_seeds(
                offsets, units, np.array([rows, seeds, np.zeros_like(rows)])
            )
            batches.append(seed_batch.append_column("span", pa.repeat(span, len(rows))))
        return pa.concat_batches(batches)

    def overlap(
        self, document: np.ndarray, item: np.ndarray, shift: int
    ) -> tuple[int, int, int]:
        """Align the item at `shift` and return the match count and first and last matching indices.

        Only words inside a window that is within the substitution limit are counted.
        """
        start = max(shift, 0)
        stop = min(shift + len(item), len(document))
        if stop - start < self.window:
            return 0, 0, 0
        is_match = document[start:stop] == item[start - shift : stop - shift]
        min_matches = self.window - self.substitutions
        kernel = np.ones(self.window, int)
        is_covered = (
            np.convolve(np.convolve(is_match, kernel, "valid") >= min_matches, kernel)
            > 0
        )
        matches = np.flatnonzero(is_match & is_covered) + start
        return (len(matches), matches[0], matches[-1]) if len(matches) else (0, 0, 0)


@dataclass(frozen=True)
class WholeItemSeeds:
    """Exact matcher for all of an item's units: words, or characters in scripts without spaces.

    `spans` lists the lengths of the items' seeds. Documents are hashed as n-grams of those lengths.
    """

    spans: tuple[int, ...]

    def of_texts(
        self, texts: pa.Array, bloom_filter: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Like `SpacedSeeds.of_texts`, but `words` holds each unit's hash and word index."""
        return _extract_seeds(
            *_split_into_units(texts), ["1" * span for span in self.spans], bloom_filter
        )

    def overlap(
        self, document: np.ndarray, item: np.ndarray, shift: int
    ) -> tuple[int, int, int]:
        """Match the item at unit `shift`; return the word count and first and last word indices."""
        item_hashes = item[::2]
        doc_hashes, word_indices = document.reshape(-1, 2)[
            shift : shift + len(item_hashes)
        ].T
        if not np.array_equal(doc_hashes, item_hashes):
            return 0, 0, 0
        first = int(word_indices[0])
        last = int(word_indices[-1])
        return last - first + 1, first, last


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, matcher: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the best alignment for each overlapping pair of document `key` and `item_id`.

    `matched_words` counts the matches from document position `first_word` to `last_word`. Null
    texts and texts without a letter or digit never match. Ids may be null or duplicated on either
    side; rows with the same id and text are deduplicated.
    """
    texts = benchmark.select(col("item_id").alias("doc_id"), "text")
    is_short = col("span") > 0
    items, metrics = materialize_with_metrics(
        _compute_document_seeds(
            texts, matcher.of_items, f"{SEEDS_SCHEMA}, span bigint"
        ),
        spaced=F.sum(when(~is_short, size("seeds"))),
        whole=count_if(is_short),
        spans=collect_set(when(is_short, col("span"))),
    )
    overlaps = _align_with_items(
        docs, items.filter(~is_short), metrics["spaced"] or 0, matcher
    )
    if metrics["whole"]:
        exact_matcher = WholeItemSeeds(tuple(metrics["spans"]))
        overlaps = overlaps.union(
            _align_with_items(
                docs, items.filter(is_short), metrics["whole"], exact_matcher
            )
        )
    return overlaps.distinct()


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, matcher: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and its best-matching benchmark item."""
    best_matches = (
        find_overlaps(docs, benchmark, matcher)
        .groupBy("key")
        .agg(
            count("*").alias("n_items"),
            F.max(struct("matched_words", "item_id")).alias("best"),
        )
    )
    return materialize_and_join(
        docs.select(document_key().alias("key")), best_matches, "key", "left"
    ).select(
        "key.doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("best.matched_words", lit(0)).alias("matched_words"),
        "best.item_id",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matcher: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Remove documents that overlap any benchmark item, preserving all columns."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, matcher))


def _align_with_items(
    docs: DataFrame,
    items: DataFrame,
    seed_count: int,
    matcher: SpacedSeeds | WholeItemSeeds,
) -> DataFrame:
    """Like `find_overlaps`, for items with precomputed seeds (`seed_count` in total)."""
    items = items.withColumnsRenamed({"key": "item", "words": "item_words"})
    item_seeds = items.select("item", inline("seeds")).withColumnRenamed(
        "position", "offset"
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, seed_count)
    )
    candidates = materialize(
        _compute_document_seeds(
            docs,
            lambda texts: matcher.of_texts(texts, broadcast_filter.value),
            SEEDS_SCHEMA,
        )
    )
    alignments = (
        materialize_and_join(
            candidates.select("key", inline("seeds")), item_seeds, "hash"
        )
        .groupBy("key", "item")
        .agg(collect_set(col("position") - col("offset")).alias("shifts"))
    )
    candidate_pairs = materialize_and_join(
        alignments.join(candidates.select("key", "words"), "key"),
        items.select("item", "item_words"),
        "item",
        entries=octet_length("item_words") / 32 + 1,
    )

    def verify_alignments(batch: pa.RecordBatch) -> Columns:
        best_overlaps = []
        for row in batch.select(["words", "item_words", "shifts"]).to_pylist():
            sequences = [
                np.frombuffer(row[name], np.uint64) for name in ("words", "item_words")
            ]
            best_overlaps.append(
                max(matcher.overlap(*sequences, shift) for shift in row["shifts"])
            )
        match_stats = zip(
            ("matched_words", "first_word", "last_word"),
            np.array(best_overlaps).T.copy(),
        )
        return {
            "key": batch["key"],
            "item_id": batch["item"].field("doc_id"),
            **dict(match_stats),
        }

    verified_pairs = map_batches(
        candidate_pairs,
        verify_alignments,
        f"key {dict(candidates.dtypes)['key']}, item_id bigint, matched_words bigint,"
        " first_word bigint, last_word bigint",
    )
    return verified_pairs.filter(col("matched_words") > 0)


def _compute_document_seeds(
    docs: DataFrame, seed_fn: Callable[[pa.Array], pa.RecordBatch], schema: str
) -> DataFrame:
    texts = docs.select(document_key().alias("key"), sanitized_text().alias("text"))

    def hash_seeds(batch: pa.RecordBatch) -> Columns:
        seed_batch = seed_fn(batch["text"])
        keys = batch["key"].take(seed_batch["row"])
        return {
            "key": keys,
            **{name: seed_batch[name] for name in seed_batch.schema.names[1:]},
        }

    return map_batches(texts, hash_seeds, f"key {dict(texts.dtypes)['key']}, {schema}")


def _split_into_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit offsets of each text, and the hash and word index of each unit."""
    words = Words.split(texts)
    vocab_units = Words.split(
        pc.replace_substring_regex(words.vocabulary, UNSPACED_SCRIPT_PATTERN, r" \0 ")
    ).folded()
    sizes = np.diff(vocab_units.offsets)[words.codes]
    hashes = vocab_units.hashes()[
        concat_ranges(vocab_units.offsets[words.codes], sizes)
    ]
    word_offsets = sizes_to_offsets(sizes > 0)
    word_indices = (
        word_offsets[:-1]
        - word_offsets[words.offsets][offsets_to_parent_indices(words.offsets)]
    ).astype(np.uint64)
    return sizes_to_offsets(sizes)[words.offsets], np.column_stack(
        [hashes, np.repeat(word_indices, sizes)]
    )


def _hash_masked_windows(hashes: np.ndarray, mask: str) -> np.ndarray:
    return window_hashes(hashes, _get_mask_positions(mask)) ^ np.uint64(
        int(mask, 2) % (1 << 64)
    )


def _extract_seeds(
    offsets: np.ndarray,
    words: np.ndarray,
    masks: Sequence[str],
    bloom_filter: np.ndarray | None,
) -> pa.RecordBatch:
    """Return the seeds that pass the Bloom filter. The first column of `words` must hold hashes."""
    hashes = np.ascontiguousarray(words[:, 0])
    seed_arrays = []
    for mask in masks:
        seeds = _hash_masked_windows(hashes, mask)
        starts = (
            np.arange(len(seeds))
            if bloom_filter is None
            else _probe_bloom_filter(seeds, bloom_filter)
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + len(mask) <= offsets[rows + 1]
        columns = [rows, seeds[starts].view(np.int64), starts - offsets[rows]]
        seed_arrays.append(np.array(columns)[:, in_bounds])
    return _pack_seeds(offsets, words, np.concatenate(seed_arrays, axis=1))


def _pack_seeds(
    offsets: np.ndarray, words: np.ndarray, seed_array: np.ndarray
) -> pa.RecordBatch:
    """Group (row, hash, position) seeds into one record per text, omitting texts without seeds."""
    rows, seeds, positions = seed_array[:, np.argsort(seed_array[0], kind="stable")]
    rows, sizes = np.unique(rows, return_counts=True)
    seed_structs = pa.StructArray.from_arrays(
        [seeds, positions.astype("i4")], ["hash", "position"]
    )
    packed_words = [words[offsets[row] : offsets[row + 1]].tobytes() for row in rows]
    return pa.record_batch(
        [
            rows,
            pa.array(packed_words, pa.binary()),
            to_list_array(sizes_to_offsets(sizes), seed_structs),
        ],
        ["row", "words", "seeds"],
    )


def _build_bloom_filter(seeds: DataFrame, seed_count: int) -> np.ndarray:
    """Build a blocked Bloom filter. Each hash sets four bits in the block its top bits select."""
    index_bits = min(
        max((4 * seed_count).bit_length(), LEAST_FILTER_BITS), MOST_FILTER_BITS
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int((hash >> {shift}) & 63))" for shift in BLOOM_BIT_SHIFTS
    )
    nonzero_blocks = (
        seeds.groupBy(shiftrightunsigned("hash", 64 - index_bits).alias("cell"))
        .agg(bit_or(expr(bitmask_sql)).alias("pattern"))
        .toArrow()
    )
    blocks = np.zeros(1 << index_bits, np.int64)
    blocks[np.asarray(nonzero_blocks["cell"])] = nonzero_blocks["pattern"]
    return blocks.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    blocks = bloom_filter.take(
        (seeds >> (65 - len(bloom_filter).bit_length())).view(np.int64)
    )
    hits = np.flatnonzero(blocks)
    for shift in BLOOM_BIT_SHIFTS:
        hits = hits[(blocks[hits] >> ((seeds[hits] >> shift) & 63)) & 1 == 1]
    return hits
