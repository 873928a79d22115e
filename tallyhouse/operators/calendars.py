"""Fill gaps in daily time series without joining to a calendar table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_days(
    df: DataFrame,
    group_columns: Sequence[str],
    date_column: str,
    end_date: date,
    count_columns: Sequence[str],
) -> DataFrame:
    """Return one row per group and day, from the group's first date to `end_date` (exclusive).

    `df` must have at most one row per group and day. In added rows, `count_columns` are 0 and the
    other columns are forward-filled.
    """
    next_date = coalesce(
        lead(date_column).over(Window.partitionBy(*group_columns).orderBy(date_column)),
        lit(end_date),
    )
    zero_filled = {
        name: when(col("_days_on") == 0, col(name)).otherwise(0)
        for name in count_columns
    }
    return (
        df.filter(col(date_column) < lit(end_date))
        .withColumn("_gap", datediff(next_date, date_column) - 1)
        .withColumn("_days_on", explode(sequence(lit(0), "_gap")))
        .withColumns({date_column: date_add(date_column, "_days_on"), **zero_filled})
        .select(df.columns)
    )
