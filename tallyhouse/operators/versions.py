"""Tombstone handling and version resolution for synced rows.

The latest version of a record replaces the entire row, ordered by `_synced` and then `_seq`.
Raw table rows have no `_seq`, so change feed records take precedence on a tie.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

VERSION_COLUMNS = ("_synced", "_seq")


def is_set(flag: str) -> Column:
    """Check that a nullable flag is true. Unlike `coalesce`, this is pushed down to Parquet."""
    return col(flag).eqNullSafe(True)


def is_live() -> Column:
    """Check that a row is not a tombstone."""
    return ~is_set("_deleted")


def is_live_account() -> Column:
    """Check that an account is neither a tombstone nor deleted in the CRM itself."""
    return is_live() & ~is_set("is_deleted")


def as_initial_versions(raw_df: DataFrame) -> DataFrame:
    """Add a null `_seq` so that raw table rows can be compared with change feed records."""
    return raw_df.withColumn("_seq", lit(None).cast("bigint"))


def get_latest_records(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = VERSION_COLUMNS,
    tallies: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest row per key by `order`, plus any `tallies` aggregated over all its rows.

    This uses an aggregation instead of a window, so each task shuffles only one row per key,
    regardless of how many versions or duplicates it holds.
    """
    payload_cols = [name for name in df.columns if name not in key]
    latest_record = max_by(struct(*payload_cols), struct(*order)).alias("_newest")
    grouped_df = df.groupBy(*key).agg(latest_record, *tallies)
    columns = [name if name in key else f"_newest.{name}" for name in df.columns]
    return grouped_df.select(*columns, *grouped_df.columns[len(key) + 1 :])


def select_newer_changes(
    stored_df: DataFrame,
    changes_df: DataFrame,
    key: Sequence[str],
    preimage_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest change for each key, if it is newer than the stored version.

    The struct `replaced` holds the version and `preimage_cols` of the superseded row, and is null
    for a new key. Changes that are already stored are filtered out, so reapplying them is
    idempotent.
    """
    key = list(key)
    replaced = struct(*dict.fromkeys([*VERSION_COLUMNS, *preimage_cols])).alias(
        "replaced"
    )
    is_newer = struct(*VERSION_COLUMNS) > struct(
        *(f"replaced.{name}" for name in VERSION_COLUMNS)
    )
    joined_df = get_latest_records(changes_df, key).join(
        stored_df.select(*key, replaced), key, "left"
    )
    return joined_df.filter(col("replaced").isNull() | is_newer)


def merge_change_feed(
    raw_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert a change feed into a raw table, retaining tombstones.

    Columns that exist only in the feed, such as `_seq`, are null where the existing row is kept.
    """
    payload_cols = [name for name in changes_df.columns if name not in key]
    latest_df = get_latest_records(changes_df, key).select(
        *key, struct(*payload_cols).alias("_change")
    )
    keep_existing = col("_change").isNull() | (col("_synced") > col("_change._synced"))

    def merge_column(name: str) -> Column:
        existing = col(name) if name in raw_df.columns else None
        return when(keep_existing, existing).otherwise(
            col("_change")[name] if name in payload_cols else None
        )

    columns = dict.fromkeys([*raw_df.columns, *payload_cols])
    return raw_df.join(latest_df, list(key), "full").select(
        *(name if name in key else merge_column(name).alias(name) for name in columns)
    )
