"""Uniqueness and not-null checks for any DataFrame. Each check returns its violations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tallyhouse.operators.frames import with_literal_columns, union_all
from tallyhouse.operators.joins import filter_by_keys


def repeated_values(table: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null `value` in `column` with its row count, `n_records`."""
    return (
        table.filter(col(column).isNotNull())
        .groupBy(col(column).alias("value"))
        .agg(count("*").alias("n_records"))
        .filter(col("n_records") > 1)
    )


def null_rows(table: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return table.filter(col(column).isNull())


VIOLATION_FINDERS = {"unique": repeated_values, "not_null": null_rows}


@dataclass(frozen=True)
class Check:
    """A data quality check on a column of a named table. `kind` is a key of `VIOLATION_FINDERS`."""

    table: str
    column: str
    kind: str


def run_checks(
    read_table: Callable[[str], DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its violation count. `read_table` loads a table by name."""
    tables = {name: read_table(name) for name in {check.table for check in checks}}

    def run_check(check: Check) -> DataFrame:
        violations = VIOLATION_FINDERS[check.kind](tables[check.table], check.column)
        failure_count = violations.agg(count("*").alias("failures"))
        return with_literal_columns(
            failure_count,
            table_name=check.table,
            column_name=check.column,
            check_name=check.kind,
        )

    return union_all(map(run_check, checks)).withColumn("passed", col("failures") == 0)


def profile_key(table: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row of null and duplicate counts for a candidate primary key."""
    key_counts = table.groupBy(*key_columns).agg(count("*").alias("_rows"))
    has_null_key = reduce(or_, [col(name).isNull() for name in key_columns])

    def sum_or_zero(row_count: Column) -> Column:
        return coalesce(F.sum(row_count), lit(0))

    profile = key_counts.agg(
        sum_or_zero(col("_rows")).alias("total_rows"),
        sum_or_zero(when(has_null_key, col("_rows"))).alias("null_rows"),
        count_if(~has_null_key & (col("_rows") > 1)).alias("repeated_values"),
        sum_or_zero(when(~has_null_key, col("_rows") - 1)).alias("surplus_rows"),
    )
    return profile.withColumn("passed", col("null_rows") + col("repeated_values") == 0)


def find_key_violations(table: DataFrame, column: str) -> DataFrame:
    """Return the full rows whose key is null or duplicated."""
    key_counts = table.groupBy(column).agg(count("*").alias("_rows"))
    invalid_keys = key_counts.filter(col(column).isNull() | (col("_rows") > 1))
    return filter_by_keys(table, invalid_keys.select(column))
