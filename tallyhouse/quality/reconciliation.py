"""Reconcile raw finance amounts with the monthly report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import sum_money
from tallyhouse.functions.rules import first_match
from tallyhouse.operators.versions import is_live
from tallyhouse.sources.reader import read_source
from tallyhouse.sources.schemas import FINANCIAL_LINES


def reconcile_lines(lines: DataFrame) -> DataFrame:
    """Aggregate raw lines by file and outcome: the first exclusion rule matched, or `reported`."""
    exclusion_rules = {
        "deleted": ~is_live(),
        "no_revenue": col("revenue").isNull(),
        "undated": parse_date("report_date").isNull(),
    }
    outcome = first_match(exclusion_rules, "reported")
    return lines.groupBy(
        col("_file").alias("source_file"), outcome.alias("outcome")
    ).agg(
        count("*").alias("line_count"),
        sum_money("revenue").alias("total_revenue"),
        sum_money("expenses").alias("total_expenses"),
    )


def finance_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show, per file, which raw amounts the monthly report includes and why it excludes others."""
    return reconcile_lines(read_source(spark, source_dir, FINANCIAL_LINES))
