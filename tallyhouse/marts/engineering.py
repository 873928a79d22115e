"""The engineering mart: each assignee's workload and resolution speed compared with their peers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    median,
    percentile_approx,
    struct,
    when,
)

from tallyhouse.defaults import RUN_DATE
from tallyhouse.functions.numbers import (
    as_decimal,
    exact_mean,
    mean_of_rounded,
    percent,
    ratio,
)
from tallyhouse.functions.rules import performance_tier, speed_vs_team
from tallyhouse.operators.frames import materialize
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.reader import read_source
from tallyhouse.sources.schemas import ISSUES
from tallyhouse.staging.issues import stage_issues

# Maps each count column to the priority IDs it includes.
PRIORITY_COUNTS = {
    "highest_priority_count": [1],
    "high_priority_count": [2],
    "medium_priority_count": [3],
    "low_priority_count": [4, 5],
}

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1_000


def resolution_days() -> Column:
    """Return a staged issue's resolution time in days, or null if it is still open."""
    return when(col("is_resolved"), col("days_to_resolve"))


def median_days(days: Column, approximate: bool = False) -> Column:
    """Return an aggregate expression for the median of integer `days`.

    The approximate median is always one of the input values. The exact median keeps one count per
    distinct value, so its memory use is bounded by the date range.
    """
    if approximate:
        return percentile_approx(days, 0.5, MEDIAN_ACCURACY).cast("double")
    return median(days)


def summarise_assignees(
    issues: DataFrame, within: Sequence[str] = (), approximate: bool = False
) -> DataFrame:
    """Aggregate staged issues by the `within` columns and assignee, including null assignees."""
    days = resolution_days()
    total_count = count("*")
    resolved_count = count_if("is_resolved")
    spent_hours = F.sum(as_decimal("time_spent_hours"))
    estimated_hours = F.sum(as_decimal("original_estimate_hours"))
    return issues.groupBy(*within, "assignee").agg(
        total_count.alias("total_issues"),
        resolved_count.alias("resolved_issues"),
        (total_count - resolved_count).alias("open_issues"),
        *(
            count_if(col("priority_id").isin(priority_ids)).alias(name)
            for name, priority_ids in PRIORITY_COUNTS.items()
        ),
        exact_mean(F.sum(days), count(days), 1).alias("avg_days_to_resolve"),
        median_days(days, approximate).alias("median_days_to_resolve"),
        F.max(days).alias("max_days_to_resolve"),
        F.round(spent_hours, 1).cast("double").alias("total_time_spent_hours"),
        exact_mean(estimated_hours, total_count, 1).alias(
            "avg_original_estimate_hours"
        ),
        F.min("created_at").alias("first_issue_created_at"),
        F.max("created_at").alias("last_issue_created_at"),
        percent(resolved_count, total_count).alias("resolution_rate_pct"),
    )


def rank_against_peers(
    issues: DataFrame, within: Sequence[str] = (), approximate: bool = False
) -> DataFrame:
    """Compare each assignee's summary with the average of the peer group defined by `within`.

    Assignees are weighted equally in the average, and unassigned issues are excluded.
    """
    assignees = materialize(
        summarise_assignees(_filter_assigned(issues), within, approximate)
    )
    avg_days = as_decimal("avg_days_to_resolve")
    peer_totals = struct(
        F.sum(avg_days).alias("days"), count(avg_days).alias("size")
    ).alias("peers")
    if within:
        peer_groups = assignees.groupBy(*within).agg(peer_totals)
        assignees = lookup_join(assignees, peer_groups, within, match_nulls=True)
    else:
        assignees = assignees.withColumn("peers", assignees.agg(peer_totals).scalar())
    # Deviation from the mean, scaled by the peer count. Avoiding division keeps ties exact.
    scaled_deviation = avg_days * col("peers.size") - col("peers.days")
    return assignees.withColumns(
        {
            "team_avg_days_to_resolve": ratio("peers.days", "peers.size"),
            "days_vs_team_avg": exact_mean(scaled_deviation, "peers.size", 1),
            "speed_vs_team": speed_vs_team(scaled_deviation),
            "performance_tier": performance_tier(
                "resolution_rate_pct", scaled_deviation
            ),
        }
    ).drop("peers")


def assess_engineering(issues: DataFrame, approximate: bool = False) -> DataFrame:
    """Build the mart from staged issues: one row per assignee, compared with the whole team."""
    urgent_count = col("highest_priority_count") + col("high_priority_count")
    return rank_against_peers(issues, approximate=approximate).select(
        "assignee",
        "total_issues",
        "open_issues",
        "resolved_issues",
        "resolution_rate_pct",
        *PRIORITY_COUNTS,
        percent(urgent_count, "total_issues").alias("high_priority_pct"),
        "avg_days_to_resolve",
        "median_days_to_resolve",
        "max_days_to_resolve",
        "team_avg_days_to_resolve",
        "days_vs_team_avg",
        "speed_vs_team",
        "total_time_spent_hours",
        "avg_original_estimate_hours",
        "first_issue_created_at",
        "last_issue_created_at",
        "performance_tier",
    )


def benchmark_team(issues: DataFrame) -> DataFrame:
    """Return one row of unweighted averages across the assignees of staged issues."""
    return summarise_assignees(_filter_assigned(issues)).agg(
        count("*").alias("assignees"),
        mean_of_rounded("avg_days_to_resolve").alias("team_avg_days_to_resolve"),
        mean_of_rounded("resolution_rate_pct").alias("team_avg_resolution_rate"),
        avg("total_issues").alias("team_avg_total_issues"),
    )


def estimate_median_days(issues: DataFrame) -> DataFrame:
    """Return each assignee's approximate median days to resolve and its sample size."""
    return issues.groupBy("assignee").agg(
        count(resolution_days()).alias("measured_issues"),
        median_days(resolution_days(), approximate=True).alias(
            "median_days_to_resolve"
        ),
    )


def assignee_issue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each assignee's workload, priority breakdown, resolution speed and logged hours."""
    return summarise_assignees(_read_staged_issues(spark, source_dir))


def team_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the team baselines: average resolution time, resolution rate and workload."""
    return benchmark_team(_read_staged_issues(spark, source_dir))


def approx_assignee_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each assignee's median resolution time with a fixed-accuracy quantile sketch."""
    return estimate_median_days(_read_staged_issues(spark, source_dir))


def _filter_assigned(issues: DataFrame) -> DataFrame:
    return issues.filter(col("assignee").isNotNull())


def _read_staged_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    # The run date only affects the age of open issues, which these summaries don't use.
    return stage_issues(read_source(spark, source_dir, ISSUES), RUN_DATE)
