"""State update helpers shared by incremental and streaming jobs."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from tallyhouse.operators.frames import materialize, materialize_with_metrics
from tallyhouse.operators.skew import will_be_broadcast
from tallyhouse.operators.versions import (
    is_live,
    get_latest_records,
    select_newer_changes,
)
from tallyhouse.sources.warehouse import Transaction


def take_in(
    tx: Transaction,
    table: str,
    changes: DataFrame,
    key: Sequence[str],
    remember: Sequence[str] = (),
) -> DataFrame:
    """Upsert the changes that are newer than the stored versions, and return them materialized.

    The table retains tombstones and `_seq`, so stale or duplicate deliveries are ignored. If
    `remember` is given, the returned `replaced` struct holds the previous values of those columns
    and of `_deleted`.
    """
    remember = [*remember, "_deleted"] if remember else []
    existing = _read_for_batch_keys(tx, table, changes, key)
    return tx.upsert(table, select_newer_changes(existing, changes, key, remember), key)


def merge_version_history(tx: Transaction, table: str, changes: DataFrame) -> DataFrame:
    """Merge changes, deduplicating on `id` and `_synced`; return all versions of the changed ids."""
    ids = materialize(changes.select("id").distinct())
    versions = tx.read(table, matching=ids).unionByName(changes.drop("_landed"))
    history = materialize(get_latest_records(versions, ["id", "_synced"], ["_seq"]))
    tx.replace_keys(table, ids, history)
    return history


def to_signed_deltas(upserted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert `take_in` output to deltas of live versions: `sign` 1 if new, -1 if replaced."""
    replaced = upserted.filter(col("replaced").isNotNull()).select("replaced.*")
    return select_live_with_sign(upserted, columns).union(
        select_live_with_sign(replaced, columns, sign=-1)
    )


def select_live_with_sign(
    versions: DataFrame, columns: Sequence[str], sign: int = 1
) -> DataFrame:
    """Select `columns` from the non-deleted versions and add a constant `sign` column."""
    return versions.filter(is_live()).select(*columns, lit(sign).alias("sign"))


def insert_if_absent(
    tx: Transaction, table: str, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Append the distinct rows whose key is not in the table, and return them materialized.

    Keys must not be null, and rows with the same key must be exact duplicates.
    """
    new_rows = df.distinct().join(
        _read_for_batch_keys(tx, table, df, key), list(key), "left_anti"
    )
    if set(df.columns) == set(tx.table(table).fields.names):
        return tx.append(table, new_rows)
    new_rows = materialize(new_rows)
    tx.append(table, new_rows)
    return new_rows


def sum_counts_by_key(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum all other columns by `key`, treating null as 0, and drop rows whose sums are all 0."""
    measures = [name for name in counts.columns if name not in key]
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in measures]
    return (
        counts.groupBy(*key)
        .agg(*sums)
        .filter(reduce(or_, (col(m) != 0 for m in measures)))
    )


def upsert_counts(
    tx: Transaction,
    table: str,
    keys: DataFrame,
    increments: DataFrame,
    group_columns: Sequence[str],
) -> DataFrame:
    """Add `increments` to the counts per key and `group_columns`; return all rows for `keys`.

    `keys` must be distinct and cover every increment. Rows whose counts all reach 0 are deleted.
    """
    existing = tx.read(table, matching=keys)
    totals = materialize(
        sum_counts_by_key(
            existing.unionByName(increments), [*keys.columns, *group_columns]
        )
    )
    tx.replace_keys(table, keys, totals)
    return totals


def compute_updated_totals(
    tx: Transaction,
    table: str,
    increments: DataFrame,
    key: Sequence[str],
    max_columns: Sequence[str] = (),
) -> DataFrame:
    """Return new totals for the keys in `increments`: max of `max_columns`, sum of the rest."""
    existing = tx.read(table, matching=increments.select(*key)).select(
        increments.columns
    )
    measures = [name for name in increments.columns if name not in key]
    agg_exprs = [
        (F.max if name in max_columns else F.sum)(name).alias(name) for name in measures
    ]
    return increments.union(existing).groupBy(*key).agg(*agg_exprs)


def _read_for_batch_keys(
    tx: Transaction, table: str, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Read the rows matching a batch's keys, or the full table if it is small enough to broadcast.

    The keys are materialized first, so that Spark knows their actual size and can broadcast them.
    Most keys increase over time, so a range filter also lets the scan skip most files.
    """
    if will_be_broadcast(full_table := tx.read(table)):
        return full_table
    # Cast to string so that timestamps round-trip through the driver without time zone conversion.
    bound_exprs = {
        name: array(F.min(name), F.max(name)).cast("array<string>") for name in key
    }
    keys, key_ranges = materialize_with_metrics(
        batch.select(*key).distinct(), **bound_exprs
    )
    existing = tx.read(table, matching=keys)
    for name, bounds in key_ranges.items():
        low, high = (
            lit(bound).cast(existing.schema[name].dataType) for bound in bounds
        )
        existing = existing.filter(col(name).between(low, high))
    return existing
