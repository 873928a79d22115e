"""Read corpus tables, and join or filter documents while avoiding a shuffle of their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tallyhouse.operators.frames import materialize, materialize_with_metrics
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import estimate_input_bytes

BROADCAST_ENTRIES_SETTING = "spark.tallyhouse.broadcastEntries"
# Each entry holds only a few numbers, so this limit keeps the hash table under 100 MB.
DEFAULT_BROADCAST_ENTRIES = 1_000_000
INPUT_BYTES_PER_FILE = 64 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `benchmark` Parquet table from `corpus_dir`."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and the full sanitized `text`."""
    return docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))


def document_key() -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(sanitized_text()).alias("text_hash"),
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add `key` and nest the original columns in a `document` struct to avoid name collisions."""
    return docs.select(document_key().alias("key"), struct("*").alias("document"))


def compact_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a narrow result before writing, to avoid one small file per shuffle partition."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_files = min(
        max(estimate_input_bytes(df) // INPUT_BYTES_PER_FILE, parallelism), 1 << 30
    )
    return df.hint("rebalance").coalesce(num_files)


def materialize_and_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "inner",
    entries: Column | None = None,
) -> DataFrame:
    """Materialize and count a narrow `lookup_df`, then join a wide or skewed `df` to it.

    Lookups with up to `spark.tallyhouse.broadcastEntries` entries are broadcast to avoid shuffling
    `df`. Larger ones use a shuffle join with salted hot keys. For rows that hold lists, `entries`
    gives the number of entries per row.
    """
    size_expr = count("*") if entries is None else F.sum(entries)
    materialized_df, metrics = materialize_with_metrics(
        compact_partitions(lookup_df), size=size_expr
    )
    return join_with_auto_broadcast(df, materialized_df, metrics["size"] or 0, on, how)


def join_with_auto_broadcast(
    df: DataFrame, lookup_df: DataFrame, entries: int, on: str, how: str
) -> DataFrame:
    """Like `materialize_and_join`, for a `lookup_df` that is already materialized and counted."""
    threshold = df.sparkSession.conf.get(
        BROADCAST_ENTRIES_SETTING, str(DEFAULT_BROADCAST_ENTRIES)
    )
    if entries <= int(threshold):
        return df.join(broadcast(lookup_df), on, how)
    return lookup_join(df, lookup_df, [on], how)


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `docs` to the `key` column of `keys` on `document_key`, preserving all columns."""
    return materialize_and_join(
        with_document_key(docs), keys.select("key"), "key", "left_anti"
    ).select("document.*")


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` and have Spark delete its shuffle files immediately afterwards."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
