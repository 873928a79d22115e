"""Deduplicate runs of lines across the corpus using content-defined chunking.

A two-line window slides over the text, so chunks overlap and one is anchored at every line
boundary. If the two lines are below the minimum byte length, the window expands until it reaches
it, once forwards and once backwards. A chunk thus depends only on its own content, and every
passage of two or more lines that meets the minimum is covered by chunks inside it, regardless of
context. Hashes only identify candidates; a chunk is removed when its bytes equal an earlier one's.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.corpus import document_key, materialize_and_join, sanitized_text
from tallyhouse.llm.expressions import bind_once, indices
from tallyhouse.operators.frames import materialize

# Shorter chunks, such as closing braces or blank lines, repeat by chance.
DEFAULT_MIN_BYTES = 20


def explode_line_chunks(
    docs: DataFrame, min_bytes: int = DEFAULT_MIN_BYTES
) -> DataFrame:
    """Return one row per chunk (see `extract_chunks`), with its document `key` and its `hash`."""
    texts = docs.select(document_key().alias("key"), sanitized_text().alias("whole"))
    chunks = texts.select("key", inline(extract_chunks(col("whole"), min_bytes)))
    return chunks.withColumn("hash", chunk_hash(col("chunk")))


def remove_repeated_chunks(
    docs: DataFrame, min_bytes: int = DEFAULT_MIN_BYTES
) -> DataFrame:
    """Return each row as a `document` struct, with its deduplicated `text` and removal counts.

    A line is removed if it is in a run of at least two lines and `min_bytes` that occurred earlier,
    ordered by `doc_id` and then position, including within the same text. `n_lines_removed` counts
    those lines, and `n_chunks_removed` the contiguous ranges they form. Null, empty and single-line
    texts are unchanged, and a text becomes empty if all its lines are removed. Rows with the same
    id and text are treated as one document and get the same result. Null ids sort first.
    """
    chunks = explode_line_chunks(docs, min_bytes)
    duplicate_hashes = (
        chunks.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = materialize(materialize_and_join(chunks, duplicate_hashes, "hash"))
    occurrence_cols = ["key", "origin", "size"]
    first_occurrences = candidates.groupBy("hash", "chunk").agg(
        F.min(struct(*occurrence_cols)).alias("first")
    )
    line_numbers = sequence("place", col("place") + col("size") - 1)
    removals = (
        candidates.join(
            first_occurrences.select("first.*"), occurrence_cols, "left_anti"
        )
        .select("key", explode(line_numbers).alias("line"))
        .groupBy("key")
        .agg(_to_contiguous_ranges(collect_set("line")).alias("removed"))
    )
    keyed_docs = docs.select(
        document_key().alias("key"),
        struct("*").alias("document"),
        sanitized_text().alias("whole"),
    )
    docs_with_removals = materialize_and_join(
        keyed_docs, removals, "key", "left", entries=F.size("removed")
    )
    unchanged = struct(
        col("document.text").cast("string").alias("text"),
        lit(0).cast("bigint").alias("n_chunks_removed"),
        lit(0).cast("bigint").alias("n_lines_removed"),
    )
    result = when(col("removed").isNull(), unchanged).otherwise(
        bind_once(
            split("whole", "\n"),
            lambda lines: _remove_line_ranges(lines, col("removed")),
        )
    )
    return docs_with_removals.select("document", inline(array(result)))


def deduplicate_lines(docs: DataFrame, min_bytes: int = DEFAULT_MIN_BYTES) -> DataFrame:
    """Remove duplicate chunks from `docs` and drop the documents that become empty as a result.

    All columns are preserved. If there is an `n_chars` column, it is updated for changed texts.
    """
    is_changed = col("n_chunks_removed") > 0
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", when(is_changed, length).otherwise(col("document.n_chars"))
        )
    return (
        remove_repeated_chunks(docs, min_bytes)
        .filter(~is_changed | (col("text") != ""))
        .select(document.alias("document"))
        .select("document.*")
    )


def extract_chunks(text: Column, min_bytes: int = DEFAULT_MIN_BYTES) -> Column:
    """Return a text's chunks, each with start line `place`, line count `size` and text `chunk`.

    `origin` is the start line of the earliest identical chunk that overlaps it, which may be the
    chunk itself.
    """

    def chunk_lines(lines: Column) -> Column:
        def slice_lines(start: Column, size: Column) -> Column:
            return F.slice(lines, start + 1, size)

        def has_min_bytes(start: Column, size: Column) -> Column:
            n_bytes = aggregate(
                slice_lines(start, size),
                size - 1,
                lambda acc, line: acc + octet_length(line),
            )
            return n_bytes >= min_bytes

        def build_chunk(start: Column, size: Column) -> Column:
            overlapping_starts = sequence(greatest(start - size + 1, lit(0)), start)
            matching_starts = F.filter(
                overlapping_starts,
                lambda other: slice_lines(other, size) == slice_lines(start, size),
            )
            return struct(
                start.alias("place"),
                size.alias("size"),
                matching_starts[0].alias("origin"),
                concat_ws("\n", slice_lines(start, size)).alias("chunk"),
            )

        def expand_window(
            get_start: Callable[[Column], Column], max_size: Column
        ) -> Column:
            # A window of `min_bytes + 1` lines reaches the minimum on its newlines alone.
            sizes = indices(least(max_size, lit(min_bytes + 1)) + 1, first=3)
            min_size = get(
                F.filter(sizes, lambda size: has_min_bytes(get_start(size), size)), 0
            )
            return bind_once(
                min_size,
                lambda size: when(size.isNotNull(), build_chunk(get_start(size), size)),
            )

        def build_chunks_at(anchor: Column) -> Column:
            forward_chunk = expand_window(lambda _: anchor, F.size(lines) - anchor)
            backward_chunk = expand_window(lambda size: anchor + 2 - size, anchor + 2)
            return when(
                has_min_bytes(anchor, lit(2)), array(build_chunk(anchor, lit(2)))
            ).otherwise(
                F.filter(
                    array(forward_chunk, backward_chunk),
                    lambda chunk: chunk.isNotNull(),
                )
            )

        return flatten(transform(indices(F.size(lines) - 1), build_chunks_at))

    return bind_once(split(text, "\n"), chunk_lines)


def chunk_hash(chunk: Column) -> Column:
    """Hash a chunk so that duplicate candidates can be found without shuffling any text."""
    return xxhash64(chunk)


def _to_contiguous_ranges(line_numbers: Column) -> Column:
    """Collapse distinct line numbers into sorted, contiguous `[start, stop)` ranges."""
    next_line_numbers = transform(line_numbers, lambda line: line + 1)
    return zip_with(
        sort_array(array_except(line_numbers, next_line_numbers)),
        sort_array(array_except(next_line_numbers, line_numbers)),
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )


def _remove_line_ranges(lines: Column, ranges: Column) -> Column:
    retained_slices = zip_with(
        concat(array(lit(0)), ranges["stop"]),
        concat(ranges["start"], array(F.size(lines))),
        lambda start, stop: F.slice(lines, start + 1, stop - start),
    )
    n_lines_removed = aggregate(
        ranges,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return struct(
        concat_ws("\n", flatten(retained_slices)).alias("text"),
        F.size(ranges).cast("bigint").alias("n_chunks_removed"),
        n_lines_removed.alias("n_lines_removed"),
    )
