"""Common build jobs, each returning a report computed from the persisted tables.

Without a `target`, tables are written to a temporary directory that lasts until the application
exits. Partial builds first build any upstream tables that are missing from the target.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.defaults import REFRESH_DATE, RUN_DATE
from tallyhouse.functions.numbers import sum_money
from tallyhouse.operators.frames import with_literal_columns, union_all
from tallyhouse.operators.versions import is_live, is_set
from tallyhouse.plans.build import SUCCESS, BuildRecord, build, build_missing
from tallyhouse.plans.catalog import STAGING, TABLES, TableSelection, read_raw_inputs
from tallyhouse.quality.sources import measure_freshness
from tallyhouse.sources.feeds import read_with_changes
from tallyhouse.sources.schemas import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    FEEDBACK,
    FEEDBACK_CHANGES,
    FINANCIAL_LINES,
)
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.warehouse import Snapshot, Warehouse

# The column summed for each mart's control total, a quick check that two builds agree.
CONTROL_COLUMNS = {
    "customer_360": "customer_health_score",
    "product_feedback": "avg_rating",
    "financial_overview": "total_profit",
    "revenue_vs_sentiment": "monthly_revenue",
    "engineering_health": "resolution_rate_pct",
}


def control_total(table_name: str) -> Column:
    """Return the aggregate expression for a mart's `control_total`, or null for other tables."""
    total = (
        sum_money(CONTROL_COLUMNS[table_name])
        if table_name in CONTROL_COLUMNS
        else lit(None)
    )
    return total.cast("double").alias("control_total")


def full_build(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build all staging tables and marts, and report their row counts and control totals."""
    snapshot = build(spark, source_dir, target, run_date).snapshot()
    return union_all(
        _count_rows(snapshot, table.name, control_total(table.name), layer=table.layer)
        for table in TABLES
    )


def mapped_source_build(
    spark: SparkSession,
    source_dir: str | Settings,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build all tables from the configured sources, and report totals and source freshness."""
    raw_dfs = read_raw_inputs(spark, source_dir, TABLES)
    snapshot = build(spark, source_dir, target, run_date, sources=raw_dfs).snapshot()
    staging_inputs = {
        t.name: raw_dfs[t.inputs[0]] for t in TABLES if t.layer == STAGING
    }
    totals = union_all(
        _count_rows(snapshot, t.name, control_total(t.name)) for t in TABLES
    )
    freshness = measure_freshness(staging_inputs, run_date).withColumnRenamed(
        "source", "table_name"
    )
    return totals.join(freshness, "table_name", "left")


def staging_build(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build only the staging layer, and reconcile raw rows as tombstoned, filtered or stored."""
    selection = TableSelection(tags=[STAGING])
    tables = selection.resolve()
    raw_dfs = read_raw_inputs(spark, source_dir, tables)
    snapshot = build(spark, source_dir, target, run_date, selection, raw_dfs).snapshot()
    exclusions = {
        ACCOUNTS.name: is_set("is_deleted"),
        FINANCIAL_LINES.name: col("revenue").isNull(),
    }

    def reconcile_row_counts(name: str, source: str) -> DataFrame:
        counts = raw_dfs[source].agg(
            count("*").alias("source_rows"),
            count_if(~is_live()).alias("tombstoned_rows"),
            count_if(is_live() & exclusions.get(source, lit(False))).alias(
                "filtered_rows"
            ),
        )
        counts = counts.withColumn(
            "stored_rows", snapshot.read(name).agg(count("*")).scalar()
        )
        return with_literal_columns(counts, table_name=name, source=source)

    return union_all(
        reconcile_row_counts(table.name, *table.inputs) for table in tables
    )


def single_mart_build(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Rebuild only the customer mart from persisted staging tables; summarise it by health tier."""
    selection = TableSelection(["customer_360"])
    (mart,) = selection.resolve()
    warehouse = build_missing(
        spark, source_dir, target, run_date, TableSelection(mart.inputs)
    )
    customers = build(spark, source_dir, warehouse, run_date, selection).read(mart.name)
    return customers.groupBy("health_tier").agg(
        count("*").alias("accounts"),
        F.sum("total_feedback_count").alias("feedback_count"),
        F.sum("active_session_count").alias("session_count"),
        F.min("customer_health_score").alias("min_score"),
        F.max("customer_health_score").alias("max_score"),
    )


def tagged_build(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    tags: Sequence[str] = ("feedback", "finance"),
) -> DataFrame:
    """Apply the feedback change feed, rebuild only the tagged tables, and report on all tables."""
    warehouse = build_missing(spark, source_dir, target, run_date, TableSelection())
    feedback = read_with_changes(spark, source_dir, FEEDBACK, FEEDBACK_CHANGES)
    selection = TableSelection(tags=tags)
    build(spark, source_dir, warehouse, run_date, selection, {FEEDBACK.name: feedback})
    snapshot = warehouse.snapshot()
    rebuilt = BuildRecord.of(warehouse).outcomes
    return union_all(
        _count_rows(snapshot, t.name, rebuilt=t.name in rebuilt) for t in TABLES
    )


def downstream_rebuild(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_date: date = REFRESH_DATE,
    first_run_date: date = RUN_DATE,
) -> DataFrame:
    """Apply the account change feed, then rebuild `clean_accounts` and its downstream tables."""
    required_tables = TableSelection(["customer_360"], with_inputs=True)
    warehouse = build_missing(
        spark, source_dir, target, first_run_date, required_tables
    )
    accounts = read_with_changes(spark, source_dir, ACCOUNTS, ACCOUNT_CHANGES)
    selection = TableSelection(["clean_accounts"], with_dependants=True)
    build(spark, source_dir, warehouse, run_date, selection, {ACCOUNTS.name: accounts})
    return warehouse.read("customer_360").select(
        "account_id",
        "account_type",
        "industry",
        "account_age_days",
        "total_feedback_count",
        "active_session_count",
        "customer_health_score",
        "health_tier",
    )


def report_attempts(warehouse: Warehouse) -> DataFrame:
    """Report the first status and the successful attempt for each table the latest build wrote."""
    snapshot = warehouse.snapshot()
    return union_all(
        _count_rows(
            snapshot,
            name,
            first_status=outcomes[0].status,
            built_in_attempt=outcome.attempt,
        )
        for name, outcomes in BuildRecord.of(warehouse).outcomes.items()
        for outcome in outcomes
        if outcome.status == SUCCESS
    )


def _count_rows(
    snapshot: Snapshot, name: str, *extra_aggs: Column, **labels: object
) -> DataFrame:
    counts = snapshot.read(name).agg(count("*").alias("row_count"), *extra_aggs)
    return with_literal_columns(counts, table_name=name, **labels)
