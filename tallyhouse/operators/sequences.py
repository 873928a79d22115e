"""Order-dependent measures over groups that may be too large for one task.

A regular window sorts each group in a single task. Here `assign_slices` first range-partitions the
rows into slices of roughly equal size, so a large group can span several. Windows then run within
each slice, and one summary row per group and slice carries state into the next slice. If no group
is that large, slicing is skipped and a regular window is used.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    desc,
    desc_nulls_last,
    lag,
    lit,
    max_by,
    median,
    min_by,
    spark_partition_id,
    struct,
)

from tallyhouse.operators.frames import materialize_with_metrics
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import find_hot_keys

SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"


def assign_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a `SLICE_COLUMN` that is non-decreasing along `order_cols`, if any group is a hot key.

    With no `group_cols`, all rows form one sequence, which is always sliced. Sliced rows are
    materialized because Spark samples the range boundaries, so recomputing could change them.
    """
    if group_cols and not find_hot_keys(df, group_cols):
        return df
    return _slice_by_range(df, [*group_cols, *order_cols])


def with_previous(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add the struct `previous` with the `columns` of the preceding row in the group, if any."""
    return _scan(
        sliced_df.withColumn("previous", struct(*columns)),
        "previous",
        group_cols,
        order_cols,
        summary=max_by("previous", struct(*order_cols)),
        look_back=lag("previous").over,
    )


def with_next(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add the struct `following` with the `columns` of the next row in the group, if any."""
    return _scan(
        sliced_df.withColumn("following", struct(*columns)),
        "following",
        group_cols,
        order_cols,
        summary=min_by("following", struct(*order_cols)),
        look_back=lag("following").over,
        direction=desc,
    )


def with_preceding_max(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    column: str,
) -> DataFrame:
    """Add `earlier_maximum`, the maximum of `column` over the group's preceding rows."""
    max_expr = F.max("earlier_maximum")
    return _scan(
        sliced_df.withColumn("earlier_maximum", col(column)),
        "earlier_maximum",
        group_cols,
        order_cols,
        summary=max_expr,
        look_back=lambda window: max_expr.over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )


def with_running_totals(
    sliced_df: DataFrame, date_col: str, **totals: str
) -> DataFrame:
    """Add cumulative sums over all rows up to and including each row's date.

    `totals` maps output names to the columns to sum. `sliced_df` must be a single sequence ordered
    by `date_col`. Null dates sort last.
    """
    date_order = asc_nulls_last(date_col)
    if _count_slices(sliced_df) < 2:
        running_window = Window.partitionBy(SLICE_COLUMN).orderBy(date_order)
        return sliced_df.withColumns(
            {name: F.sum(c).over(running_window) for name, c in totals.items()}
        )
    # The unpartitioned window sees one row per date, so its size is bounded by the date range.
    totals_df = sliced_df.groupBy(date_col).agg(
        *(F.sum(c).alias(name) for name, c in totals.items())
    )
    totals_df = totals_df.select(
        date_col,
        *(F.sum(name).over(Window.orderBy(date_order)).alias(name) for name in totals)
    )
    return lookup_join(sliced_df, totals_df, [date_col], match_nulls=True)


def exact_median(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Return each group's `median` of non-null values, averaging the middle two for even counts.

    Spark's built-in `median` holds all of a group's distinct values in one task's memory. That
    works for low-cardinality values such as day counts, but not for ratios in a very large group.
    If there is such a group, per-slice counts identify the slices containing the median, and only
    those are ranked.
    """
    df = df.filter(col(column).isNotNull())
    if not find_hot_keys(df, group_cols):
        return df.groupBy(*group_cols).agg(median(column).alias("median"))
    # Wrap the group columns in a struct so that null groups still match in the join.
    counts = df.groupBy(struct(*group_cols).alias("group"), column).count()
    sliced_df = _slice_by_range(counts, ["group", column])

    def contains_median(last_rank_col: str, size_col: str) -> Column:
        first_rank = col(last_rank_col) - col(size_col) + 1
        return (col(last_rank_col) * 2 >= col("total")) & (
            first_rank * 2 <= col("total") + 2
        )

    group_window = Window.partitionBy("group")
    median_slices = (
        sliced_df.groupBy("group", SLICE_COLUMN)
        .agg(F.sum("count").alias("slice_size"))
        .withColumn("total", F.sum("slice_size").over(group_window))
        .withColumn(
            "slice_end", F.sum("slice_size").over(group_window.orderBy(SLICE_COLUMN))
        )
        .filter(contains_median("slice_end", "slice_size"))
    )
    rank_in_slice = F.sum("count").over(
        Window.partitionBy("group", SLICE_COLUMN).orderBy(column)
    )
    return (
        sliced_df.join(median_slices, ["group", SLICE_COLUMN])
        .withColumn("last_rank", col("slice_end") - col("slice_size") + rank_in_slice)
        .filter(contains_median("last_rank", "count"))
        .groupBy("group")
        .agg(avg(column).alias("median"))
        .select("group.*", "median")
    )


def _slice_by_range(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    partitioned_df = df.repartitionByRange(*order_cols).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    materialized_df, metrics = materialize_with_metrics(
        partitioned_df, last=F.max(SLICE_COLUMN)
    )
    return materialized_df.withMetadata(
        SLICE_COLUMN, {"slices": (metrics["last"] or 0) + 1}
    )


def _count_slices(df: DataFrame) -> int:
    return (
        df.schema[SLICE_COLUMN].metadata["slices"] if SLICE_COLUMN in df.columns else 1
    )


def _scan(
    sliced_df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    summary: Column,
    look_back: Callable[[WindowSpec], Column],
    direction: Callable[[str], Column] = asc,
) -> DataFrame:
    """Replace `column` with the result of `look_back` over the group's preceding rows.

    `summary` aggregates a group's rows in one slice to a single value. Applying `look_back` to
    these summaries yields a carry row that is prepended to each slice and represents all
    preceding slices.
    """
    num_slices = _count_slices(sliced_df)
    if num_slices < 2:
        group_window = Window.partitionBy(*group_cols or [SLICE_COLUMN]).orderBy(
            *map(direction, order_cols)
        )
        return sliced_df.withColumn(column, look_back(group_window))
    cross_slice_window = Window.partitionBy(*group_cols).orderBy(
        direction(SLICE_COLUMN)
    )
    carry_df = (
        sliced_df.groupBy(*group_cols, SLICE_COLUMN)
        .agg(summary.alias(column))
        .withColumns({column: look_back(cross_slice_window), _CARRY_COLUMN: lit(True)})
        .filter(col(column).isNotNull())
    )
    slice_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(
        desc_nulls_last(_CARRY_COLUMN), *map(direction, order_cols)
    )
    return (
        sliced_df.unionByName(carry_df, allowMissingColumns=True)
        # One task per slice. Hash partitioning would give some tasks several and others none.
        .repartitionById(num_slices, SLICE_COLUMN)
        .withColumn(column, look_back(slice_window))
        .filter(col(_CARRY_COLUMN).isNull())
        .drop(_CARRY_COLUMN)
    )
