"""Issue streaming jobs: workload per assignee and transition counts per issue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyhouse.functions.numbers import percent
from tallyhouse.functions.rules import URGENT_PRIORITIES
from tallyhouse.incremental.state import (
    compute_updated_totals,
    merge_version_history,
    to_signed_deltas,
    take_in,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.sequences import assign_slices, with_previous
from tallyhouse.operators.versions import as_initial_versions, is_live
from tallyhouse.sources.schemas import ISSUE_CHANGES, ISSUES
from tallyhouse.sources.warehouse import Transaction
from tallyhouse.streaming.runner import DEFAULT_MICRO_BATCHES, StreamJob, run_stream

WORKLOAD = "assignee_workload"
WORKLOAD_ISSUES = "assignee_workload_issues"
WORKLOAD_COLUMNS = ("assignee", "priority", "resolved", "_deleted")

TRANSITIONS_TABLE = "issue_transitions"
TRANSITIONS_SCHEMA = """
    issue_id bigint, versions bigint, resolutions bigint, reopenings bigint, reassignments bigint
"""
# A late-arriving version can fall between any two others, so keep one per issue and timestamp.
ISSUE_VERSIONS_TABLE = "issue_transitions_versions"


def aggregate_workload(issues: DataFrame) -> DataFrame:
    """Count non-deleted issues per assignee, weighting each row by its `sign` (1 or -1)."""

    def signed_count_if(condition: Column) -> Column:
        return F.sum(when(condition, col("sign")).otherwise(0))

    is_open = col("resolved").isNull()
    return (
        issues.filter(is_live())
        .groupBy("assignee")
        .agg(
            F.sum("sign").alias("total_issues"),
            signed_count_if(~is_open).alias("resolved_issues"),
            signed_count_if(is_open).alias("open_issues"),
            signed_count_if(is_open & col("priority").isin(*URGENT_PRIORITIES)).alias(
                "open_high_priority"
            ),
        )
    )


def start_workload(tx: Transaction, issues: DataFrame) -> None:
    """Initialize the assignee workload table and its issue state table."""
    versions = tx.replace(WORKLOAD_ISSUES, as_initial_versions(issues))
    tx.replace(
        WORKLOAD,
        _with_resolution_rate(aggregate_workload(versions.withColumn("sign", lit(1)))),
    )


def update_workload(tx: Transaction, changes: DataFrame) -> None:
    """Update assignee counts by retracting superseded issue versions and adding the new ones."""
    applied_changes = take_in(
        tx, WORKLOAD_ISSUES, changes, ISSUES.key, WORKLOAD_COLUMNS
    )
    increments = aggregate_workload(to_signed_deltas(applied_changes, WORKLOAD_COLUMNS))
    totals = compute_updated_totals(tx, WORKLOAD, increments, ["assignee"]).filter(
        col("total_issues") > 0
    )
    tx.replace_keys(
        WORKLOAD, increments.select("assignee"), _with_resolution_rate(totals)
    )


def count_transitions(versions: DataFrame, issue_ids: DataFrame) -> DataFrame:
    """Count transitions between consecutive non-deleted versions of each issue.

    `versions` must contain the full history of the issues in `issue_ids`.
    """
    live_versions = versions.filter(is_live()).select(
        "id", "_synced", "assignee", col("resolved").isNotNull().alias("is_resolved")
    )
    partition_by, order_by = ["id"], ["_synced"]
    sliced = assign_slices(live_versions, partition_by, order_by)
    transitions = with_previous(
        sliced, partition_by, order_by, ["assignee", "is_resolved"]
    )
    is_resolved = col("is_resolved")
    was_resolved = col("previous.is_resolved")
    assignee_changed = ~col("assignee").eqNullSafe(col("previous.assignee"))
    # Union in the ids so that issues with only deleted versions still get a row of zero counts.
    return (
        union_all([transitions, issue_ids])
        .groupBy(col("id").alias("issue_id"))
        .agg(
            count("_synced").alias("versions"),
            count_if(is_resolved & ~was_resolved).alias("resolutions"),
            count_if(was_resolved & ~is_resolved).alias("reopenings"),
            count_if(col("previous").isNotNull() & assignee_changed).alias(
                "reassignments"
            ),
        )
    )


def start_transitions(tx: Transaction, issues: DataFrame) -> None:
    """Seed the version history from the issue snapshot and create the transitions table."""
    tx.replace(ISSUE_VERSIONS_TABLE, as_initial_versions(issues))
    tx.create(TRANSITIONS_TABLE, TRANSITIONS_SCHEMA)


def update_transitions(tx: Transaction, changes: DataFrame) -> None:
    """Merge a batch into the version history and recompute counts for the affected issues."""
    versions = merge_version_history(tx, ISSUE_VERSIONS_TABLE, changes)
    issue_ids = versions.select("id").distinct()
    tx.replace_keys(
        TRANSITIONS_TABLE,
        issue_ids.toDF("issue_id"),
        count_transitions(versions, issue_ids),
    )


WORKLOAD_STREAM = StreamJob(
    "stream_assignee_workload",
    raw_tables=[ISSUES.only(*WORKLOAD_COLUMNS)],
    feeds=[ISSUE_CHANGES.only(*WORKLOAD_COLUMNS)],
    start=start_workload,
    apply=update_workload,
)
TRANSITION_STREAM = StreamJob(
    "stream_issue_transitions",
    raw_tables=[ISSUES.only("assignee", "resolved")],
    feeds=[ISSUE_CHANGES.only("assignee", "resolved")],
    start=start_transitions,
    apply=update_transitions,
)


def stream_assignee_workload(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Maintain workloads as issues are created, reassigned, resolved, reopened and deleted."""
    return run_stream(spark, source_dir, target, WORKLOAD_STREAM, batches).read(
        WORKLOAD
    )


def stream_issue_transitions(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Maintain resolution, reopening and reassignment counts for each changed issue."""
    return run_stream(spark, source_dir, target, TRANSITION_STREAM, batches).read(
        TRANSITIONS_TABLE
    )


def _with_resolution_rate(workload: DataFrame) -> DataFrame:
    return workload.withColumn(
        "resolution_rate_pct", percent("resolved_issues", "total_issues")
    )
