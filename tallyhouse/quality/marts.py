"""Uniqueness and not-null checks for the marts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import RUN_DATE
from tallyhouse.operators.checks import Check, null_rows, repeated_values, run_checks
from tallyhouse.plans.build import build_missing
from tallyhouse.plans.catalog import TableSelection, compute_table

MART_CHECKS = (
    Check("product_feedback", "product_id", "unique"),
    Check("product_feedback", "product_id", "not_null"),
    Check("engineering_health", "open_issues", "unique"),
    Check("engineering_health", "open_issues", "not_null"),
    Check("engineering_health", "assignee", "unique"),
    Check("engineering_health", "assignee", "not_null"),
)


def mart_checks(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    *,
    checks: Sequence[Check] = MART_CHECKS,
) -> DataFrame:
    """Run `checks` on the persisted marts, first building any that are missing from `target`."""
    required_tables = TableSelection(
        [check.table for check in checks], with_inputs=True
    )
    snapshot = build_missing(
        spark, source_dir, target, run_date, required_tables
    ).snapshot()
    return run_checks(snapshot.read, checks)


def check_unique(
    spark: SparkSession,
    source_dir: str,
    table: str = "engineering_health",
    column: str = "open_issues",
) -> DataFrame:
    """Return the duplicate values in `column`. An empty result means the check passes."""
    return repeated_values(compute_table(spark, source_dir, table), column)


def check_not_null(
    spark: SparkSession,
    source_dir: str,
    table: str = "product_feedback",
    column: str = "product_id",
) -> DataFrame:
    """Return the rows where `column` is null. An empty result means the check passes."""
    return null_rows(compute_table(spark, source_dir, table), column)
