"""Skew-aware equi-joins that keep partitions balanced by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from tallyhouse.operators.skew import find_hot_keys, will_be_broadcast

SALT_COLUMN = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df` on `join_keys`.

    Rows with a hot key are salted across several tasks, and the matching lookup rows are
    replicated for each salt value. Other keys join as usual, and the result always matches an
    unsalted join. Spark decides whether to broadcast `lookup_df` based on its size. If `df` is
    expensive to compute, pass a cheaper DataFrame as `skewed_like` to use for hot key detection.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    join_keys = list(join_keys)
    if not will_be_broadcast(lookup_df) and (
        hot_keys := find_hot_keys(skewed_like or df, join_keys)
    ):
        # Align the key types: hot keys are identified by their hash, which depends on the type.
        lookup_df = lookup_df.withColumns(
            {c: col(c).cast(df.schema[c].dataType) for c in join_keys}
        )
        salt_buckets = when(hot_keys.condition, hot_keys.pieces).otherwise(1)
        # Unlike a random salt, the partition id is stable across task retries.
        df = df.withColumn(SALT_COLUMN, spark_partition_id() % salt_buckets)
        lookup_df = lookup_df.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), salt_buckets - 1))
        )
        join_keys.append(SALT_COLUMN)
    if not match_nulls:
        return df.join(lookup_df, join_keys, how).drop(SALT_COLUMN)
    aliases = {name: f"_lookup_{name}" for name in join_keys}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        SALT_COLUMN, *aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` to the distinct keys in `keys_df` using a null-safe semi join."""
    return lookup_join(df, keys_df, keys_df.columns, "left_semi", match_nulls=True)
