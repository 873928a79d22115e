"""One job per table, which builds it and its upstream tables and returns the persisted rows.

Without a `target`, tables are written to a temporary directory kept until the application exits.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from tallyhouse.defaults import RUN_DATE
from tallyhouse.plans.build import build
from tallyhouse.plans.catalog import TableSelection


def build_table(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build a table and its upstream dependencies, and return its persisted rows."""
    selection = TableSelection([table_name], with_inputs=True)
    return build(spark, source_dir, target, run_date, selection).read(table_name)


def clean_accounts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Stage live CRM accounts, renaming columns and adding account age."""
    return build_table(spark, source_dir, "clean_accounts", target, run_date)


def clean_feedback(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Stage live product feedback, adding sentiment and cleaning comments."""
    return build_table(spark, source_dir, "clean_feedback", target)


def clean_sessions(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Stage live login sessions with their tokens redacted."""
    return build_table(spark, source_dir, "clean_sessions", target)


def clean_issues(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Stage live issues, adding a priority label, days to resolve and hours."""
    return build_table(spark, source_dir, "clean_issues", target, run_date)


def clean_financials(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Stage live finance lines with non-null revenue, adding parsed dates, profit and margin."""
    return build_table(spark, source_dir, "clean_financials", target)


def customer_360(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build each account's profile, feedback sentiment, active sessions, health score and tier."""
    return build_table(spark, source_dir, "customer_360", target, run_date)


def product_feedback(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build per-product rating distribution, sentiment shares, comment rate and overall label."""
    return build_table(spark, source_dir, "product_feedback", target)


def financial_overview(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build totals, period-over-period changes and running totals per report date and file."""
    overview = build_table(spark, source_dir, "financial_overview", target)
    return overview.orderBy(asc_nulls_last("report_date"), "source_file")


def revenue_vs_sentiment(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build a monthly comparison of financials and customer sentiment, with a combined signal."""
    return build_table(spark, source_dir, "revenue_vs_sentiment", target).orderBy(
        "fiscal_month"
    )


def engineering_health(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build each assignee's workload, priority mix, speed versus the team and performance tier."""
    health = build_table(spark, source_dir, "engineering_health", target)
    return health.orderBy(desc("resolution_rate_pct"), "assignee")
