"""Compare two versions of a table column by column, before a release or after a migration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct


def compare_tables(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-key column with the number of matched rows in which it changed.

    `key_columns` must uniquely identify rows. `filled` and `emptied` count changes from and to
    null. Every row also includes the table-level counts of matched, added and removed keys.
    """
    value_columns = [name for name in before.columns if name not in key_columns]
    old, new = col("old"), col("new")
    is_matched = old.isNotNull() & new.isNotNull()

    def to_structs(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            struct(*key_columns).alias("key"), struct(*value_columns).alias(name)
        )

    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count_if(is_matched & ~old[name].eqNullSafe(new[name])).alias("changed"),
            count_if(is_matched & old[name].isNull() & new[name].isNotNull()).alias(
                "filled"
            ),
            count_if(is_matched & old[name].isNotNull() & new[name].isNull()).alias(
                "emptied"
            ),
        )
        for name in value_columns
    ]
    return (
        to_structs(before, "old")
        .join(to_structs(after, "new"), "key", "full")
        .agg(
            array(*column_stats).alias("columns"),
            count_if(is_matched).alias("shared_rows"),
            count_if(old.isNull()).alias("added_rows"),
            count_if(new.isNull()).alias("removed_rows"),
        )
        .select(inline("columns"), "shared_rows", "added_rows", "removed_rows")
    )
