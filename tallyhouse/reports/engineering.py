"""Reports for engineering managers, built on issue tickets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    stack,
    trunc,
    when,
)

from tallyhouse.defaults import RUN_DATE
from tallyhouse.functions.numbers import SECONDS_PER_HOUR, as_decimal, ratio
from tallyhouse.functions.rules import URGENT_PRIORITIES
from tallyhouse.marts.engineering import median_days, rank_against_peers
from tallyhouse.operators.calendars import fill_missing_days
from tallyhouse.operators.hierarchy import aggregate_subtrees
from tallyhouse.operators.sequences import exact_median
from tallyhouse.operators.versions import is_live
from tallyhouse.plans.catalog import compute_table
from tallyhouse.sources.reader import read_source
from tallyhouse.sources.schemas import ISSUES


def rank_assignees_by_project(issues: DataFrame) -> DataFrame:
    """Rank assignees against their peers within each project."""
    return rank_against_peers(issues, within=["project_id"]).select(
        "project_id",
        "assignee",
        "total_issues",
        "resolution_rate_pct",
        "avg_days_to_resolve",
        "team_avg_days_to_resolve",
        "days_vs_team_avg",
        "speed_vs_team",
        "performance_tier",
    )


def reconstruct_backlog(issues: DataFrame, run_date: date) -> DataFrame:
    """Count opened, closed and open issues per project for every day before `run_date`.

    Issues are modelled as open and close events to avoid a row per issue per day. Days without
    events are filled in last from the running count. An issue resolved before it was created is
    treated as closed on its creation date.
    """
    opened_date = col("created_at").cast("date")
    closed_date = when(
        col("is_resolved"), greatest(col("resolved_at").cast("date"), opened_date)
    )
    events = stack(lit(2), opened_date, lit(True), closed_date, lit(False))
    running_window = Window.partitionBy("project_id").orderBy("backlog_date")
    net_opened = col("opened_issues") - col("closed_issues")
    daily_counts = (
        issues.filter(col("created_at").isNotNull())
        .select("project_id", events.alias("backlog_date", "opens"))
        .filter(col("backlog_date").isNotNull())
        .groupBy("project_id", "backlog_date")
        .agg(
            count_if("opens").alias("opened_issues"),
            count_if(~col("opens")).alias("closed_issues"),
        )
        .withColumn("open_issues", F.sum(net_opened).over(running_window))
    )
    count_columns = ["opened_issues", "closed_issues"]
    return fill_missing_days(
        daily_counts, ["project_id"], "backlog_date", run_date, count_columns
    )


def count_weekly_throughput(issues: DataFrame) -> DataFrame:
    """Count resolved issues per assignee and week (starting Monday), with week-over-week change."""
    assignee_window = Window.partitionBy("assignee").orderBy("week_start")
    is_consecutive = (
        datediff("week_start", lag("week_start").over(assignee_window)) == 7
    )
    prev_week_resolved = when(
        is_consecutive, lag("resolved_issues").over(assignee_window)
    ).otherwise(0)
    return (
        issues.filter(col("assignee").isNotNull() & col("is_resolved"))
        .groupBy(
            "assignee",
            trunc(col("resolved_at").cast("date"), "week").alias("week_start"),
        )
        .agg(
            count("*").alias("resolved_issues"),
            count_if(col("priority_id").isin(*URGENT_PRIORITIES)).alias(
                "high_priority_issues"
            ),
            median_days(col("days_to_resolve")).alias("median_days_to_resolve"),
        )
        .withColumn("prev_week_resolved", prev_week_resolved)
        .withColumn(
            "resolved_delta", col("resolved_issues") - col("prev_week_resolved")
        )
    )


def age_open_issues(issues: DataFrame, run_date: date) -> DataFrame:
    """Summarise open issues by project and priority. `issues` must be staged for `run_date`."""
    age_days = col("days_to_resolve")
    return (
        issues.filter(~col("is_resolved"))
        .groupBy("project_id", "priority_label")
        .agg(
            count("*").alias("open_issues"),
            count_if(col("assignee").isNull()).alias("unassigned_issues"),
            count_if(col("due_date") < lit(run_date)).alias("overdue_issues"),
            median_days(age_days).alias("median_age_days"),
            F.max(age_days).alias("max_age_days"),
            F.sum(as_decimal("remaining_estimate_hours"))
            .cast("double")
            .alias("remaining_hours"),
        )
    )


def compare_estimates(raw_issues: DataFrame) -> DataFrame:
    """Compare logged and estimated time per assignee for resolved issues that have both.

    Takes raw issues because staging rounds durations and replaces nulls with 0.
    """
    spent = col("time_spent")
    estimate = col("original_estimate")
    eligible_issues = raw_issues.filter(
        is_live() & col("resolved").isNotNull() & (estimate > 0) & (spent > 0)
    )
    totals = eligible_issues.groupBy("assignee").agg(
        count("*").alias("estimated_issues"),
        count_if(spent > estimate).alias("overrun_issues"),
        *(
            ratio(F.sum(seconds.cast("decimal(19,0)")), lit(SECONDS_PER_HOUR)).alias(
                name
            )
            for name, seconds in {
                "estimated_hours": estimate,
                "spent_hours": spent,
            }.items()
        ),
    )
    ratios = eligible_issues.select(
        col("assignee").alias("of"), ratio(spent, estimate).alias("ratio")
    )
    medians = exact_median(ratios, ["of"], "ratio")
    return totals.join(medians, col("assignee").eqNullSafe(col("of"))).select(
        *totals.columns,
        ratio("spent_hours", "estimated_hours").alias("overall_ratio"),
        col("median").alias("median_ratio"),
    )


def roll_up_issues(raw_issues: DataFrame) -> DataFrame:
    """Return total and open descendant counts and subtree time totals per live parent issue."""
    is_open = col("resolved").isNull().cast("int")
    nodes = raw_issues.filter(is_live()).select(
        "id",
        col("parent_id").alias("parent"),
        lit(1).alias("issues"),
        is_open.alias("open"),
        coalesce("time_spent", lit(0)).alias("spent"),
        coalesce("remaining_estimate", lit(0)).alias("remaining"),
    )
    totals = aggregate_subtrees(nodes, ["issues", "open", "spent", "remaining"])
    return (
        totals.filter(col("issues") > 1)
        .join(nodes.select("id", col("open").alias("itself_open")), "id")
        .select(
            col("id").alias("issue_id"),
            (col("issues") - 1).cast("bigint").alias("descendants"),
            (col("open") - col("itself_open")).cast("bigint").alias("open_descendants"),
            col("height").cast("int").alias("max_depth"),
            col("spent").cast("decimal(38,0)").alias("time_spent_seconds"),
            col("remaining").cast("decimal(38,0)").alias("remaining_seconds"),
        )
    )


def project_engineering_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark each assignee against peers in the same project rather than company-wide."""
    return rank_assignees_by_project(compute_table(spark, source_dir, "clean_issues"))


def daily_issue_backlog(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report each project's open backlog on every calendar day, for capacity planning."""
    return reconstruct_backlog(
        compute_table(spark, source_dir, "clean_issues", run_date), run_date
    )


def weekly_assignee_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report weekly throughput, its change and resolution time per assignee, for retrospectives."""
    return count_weekly_throughput(compute_table(spark, source_dir, "clean_issues"))


def open_issue_aging(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report open issue age, with overdue and unassigned counts, by project and priority."""
    return age_open_issues(
        compute_table(spark, source_dir, "clean_issues", run_date), run_date
    )


def estimate_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each assignee's logged work with the original estimates."""
    return compare_estimates(read_source(spark, source_dir, ISSUES))


def issue_tree_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up progress and logged work from sub-tasks to every parent issue, at any depth."""
    return roll_up_issues(read_source(spark, source_dir, ISSUES))
