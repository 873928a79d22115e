"""Reports for customer success, built on the customer mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    grouping_id,
    lit,
    row_number,
    trunc,
    when,
)

from tallyhouse.defaults import REFRESH_DATE, RUN_DATE
from tallyhouse.functions.dates import format_year_month
from tallyhouse.functions.numbers import mean_of_rounded
from tallyhouse.functions.rules import AT_RISK, CRITICAL, HEALTHY, first_match
from tallyhouse.operators.differences import compare_tables
from tallyhouse.operators.hierarchy import find_roots
from tallyhouse.operators.ratings import (
    RATING_COUNTERS,
    aggregate_ratings,
    with_rating_measures,
)
from tallyhouse.operators.versions import merge_change_feed
from tallyhouse.plans.catalog import compute_table, compute_tables
from tallyhouse.sources.reader import read_sources
from tallyhouse.sources.schemas import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    FEEDBACK,
    FEEDBACK_CHANGES,
    SESSION_CHANGES,
    SESSIONS,
    Source,
)

WORKLIST_LENGTH = 10

# Aggregation levels of the industry and country cube, indexed by Spark's grouping id.
SEGMENT_LEVELS = ["industry_country", "industry", "country", "all"]


def summarise_segments(customers: DataFrame) -> DataFrame:
    """Aggregate health by industry and country. `level` distinguishes subtotals from null keys."""
    tier = col("health_tier")
    summary = customers.cube("industry", "billing_country").agg(
        lit(SEGMENT_LEVELS)[grouping_id()].alias("level"),
        count("*").alias("accounts"),
        count_if(tier == HEALTHY).alias("healthy_accounts"),
        count_if(tier == AT_RISK).alias("at_risk_accounts"),
        count_if(tier == CRITICAL).alias("critical_accounts"),
        count_if(col("total_feedback_count") == 0).alias("accounts_without_feedback"),
        mean_of_rounded("customer_health_score").alias("avg_health_score"),
    )
    return summary.select("level", *summary.drop("level").columns)


def list_at_risk_accounts(
    customers: DataFrame, accounts: DataFrame, length: int
) -> DataFrame:
    """Return each owner's top unhealthy accounts by revenue, breaking ties by lowest health score.

    Spark also applies the limit before the shuffle, so each task sends at most `length` rows per
    owner, even with skewed data.
    """
    owner_window = Window.partitionBy("owner_id").orderBy(
        desc_nulls_last("annual_revenue"), "customer_health_score", "account_id"
    )
    return (
        customers.filter(col("health_tier") != HEALTHY)
        .join(accounts.select("account_id", "owner_id"), "account_id")
        .select(
            "owner_id",
            row_number().over(owner_window).alias("list_position"),
            "account_id",
            "account_name",
            "annual_revenue",
            "customer_health_score",
            "health_tier",
        )
        .filter(col("list_position") <= length)
    )


def compare_tiers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the accounts whose health tier differs between two snapshots of the customer mart."""
    health_cols = ["account_id", "health_tier", "customer_health_score"]
    before = before.select(health_cols).toDF(
        "account_id", "tier_before", "score_before"
    )
    after = after.select(health_cols).toDF("account_id", "tier_after", "score_after")
    transition_rules = {
        "new": col("tier_before").isNull(),
        "gone": col("tier_after").isNull(),
        "up": col("score_after") > col("score_before"),
    }
    return (
        before.join(after, "account_id", "full")
        .filter(~col("tier_before").eqNullSafe(col("tier_after")))
        .select(
            "account_id", "tier_before", "tier_after", "score_before", "score_after"
        )
        .withColumn("move", first_match(transition_rules, "down"))
    )


def backfill_sentiment(feedback: DataFrame) -> DataFrame:
    """Compute each customer's cumulative rating metrics at the end of each month with feedback."""
    month = trunc("feedback_date", "month").alias("month")
    valid_feedback = feedback.dropna(subset=["customer_id", "feedback_date"])
    cumulative_window = Window.partitionBy("customer_id").orderBy("month")
    running_totals = aggregate_ratings(valid_feedback, ["customer_id", month]).select(
        "customer_id",
        format_year_month("month").alias("fiscal_month"),
        col("reviews").alias("month_feedback_count"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in RATING_COUNTERS),
    )
    return with_rating_measures(running_totals).select(
        "customer_id",
        "fiscal_month",
        "month_feedback_count",
        col("reviews").alias("total_feedback_count"),
        "avg_rating",
        "nps_proxy",
    )


def resolve_ultimate_parents(accounts: DataFrame) -> DataFrame:
    """Resolve each staged account's ultimate parent and depth, or flag a cycle in its ancestry."""
    nodes = accounts.select("account_id", "parent_account_id").toDF("id", "parent")
    return find_roots(nodes).select(
        col("id").alias("account_id"),
        col("root").alias("root_account_id"),
        col("depth").cast("int").alias("depth"),
        col("root").isNull().alias("in_loop"),
    )


def summarise_by_ultimate_parent(
    customers: DataFrame, account_roots: DataFrame
) -> DataFrame:
    """Roll up the customer mart to ultimate parents, excluding accounts in or below a cycle."""
    resolved_customers = customers.join(
        account_roots.filter(~col("in_loop")), "account_id"
    )
    return resolved_customers.groupBy("root_account_id").agg(
        F.max(when(col("depth") == 0, col("account_name"))).alias("root_account_name"),
        count("*").alias("accounts"),
        count_if(col("health_tier") == CRITICAL).alias("critical_accounts"),
        F.sum("total_feedback_count").alias("total_feedback_count"),
        F.sum("active_session_count").alias("active_session_count"),
        F.min("customer_health_score").alias("min_health_score"),
        mean_of_rounded("customer_health_score").alias("avg_health_score"),
        F.max("depth").alias("max_depth"),
    )


def health_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report customer health by industry and country, with subtotals, for executive dashboards."""
    return summarise_segments(compute_table(spark, source_dir, "customer_360"))


def owner_risk_worklist(
    spark: SparkSession, source_dir: str, length: int = WORKLIST_LENGTH
) -> DataFrame:
    """List each owner's top `length` unhealthy accounts by annual revenue."""
    return list_at_risk_accounts(
        *compute_tables(spark, source_dir, "customer_360", "clean_accounts"), length
    )


def health_tier_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the accounts that the change feeds add, remove or move to another health tier."""
    # Prune to the columns that affect health before deduplicating to the latest versions.
    feeds = [
        ACCOUNT_CHANGES.only("is_deleted"),
        FEEDBACK_CHANGES.only("customer_id", "rating"),
        SESSION_CHANGES,
    ]
    return compare_tiers(
        *_build_marts_before_and_after(spark, source_dir, feeds, RUN_DATE)
    )


def customer_360_changes(
    spark: SparkSession, source_dir: str, run_date: date = REFRESH_DATE
) -> DataFrame:
    """Count the accounts that the change feeds would modify, per column of the customer mart."""
    feeds = [ACCOUNT_CHANGES, FEEDBACK_CHANGES, SESSION_CHANGES]
    before, after = _build_marts_before_and_after(spark, source_dir, feeds, run_date)
    return compare_tables(before, after, ["account_id"])


def customer_sentiment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each customer's average rating and NPS proxy as of each month end."""
    return backfill_sentiment(compute_table(spark, source_dir, "clean_feedback"))


def account_family_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each live account's ultimate parent company, at any hierarchy depth."""
    return resolve_ultimate_parents(compute_table(spark, source_dir, "clean_accounts"))


def account_family_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up customer health from subsidiaries to their ultimate parent company."""
    customers, accounts = compute_tables(
        spark, source_dir, "customer_360", "clean_accounts"
    )
    return summarise_by_ultimate_parent(customers, resolve_ultimate_parents(accounts))


def _build_marts_before_and_after(
    spark: SparkSession, source_dir: str, feeds: list[Source], run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Compute the customer mart before and after merging account, feedback and session changes."""
    tables = [ACCOUNTS, FEEDBACK, SESSIONS]
    dfs = read_sources(spark, source_dir, *tables, *feeds)
    base_sources = {table.name: df for table, df in zip(tables, dfs)}
    merged_sources = {
        table.name: merge_change_feed(base_sources[table.name], changes, table.key)
        for table, changes in zip(tables, dfs[len(tables) :])
    }
    return (
        compute_table(spark, source_dir, "customer_360", run_date, base_sources),
        compute_table(spark, source_dir, "customer_360", run_date, merged_sources),
    )
