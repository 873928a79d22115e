"""Merge change feeds into stored tables by record key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from tallyhouse.functions.rules import first_match
from tallyhouse.incremental.batches import DEFAULT_BATCHES, FeedJob, run_in_batches
from tallyhouse.incremental.state import take_in
from tallyhouse.operators.versions import as_initial_versions, is_live
from tallyhouse.sources.reader import read_sources
from tallyhouse.sources.schemas import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    FEEDBACK,
    FEEDBACK_CHANGES,
    ISSUE_CHANGES,
    ISSUES,
    Source,
)
from tallyhouse.sources.warehouse import Transaction
from tallyhouse.staging.feedback import stage_feedback

CLEAN_FEEDBACK_TABLE = "clean_feedback"
# The staged table has no tombstones, so every row's version is tracked in a separate table.
FEEDBACK_VERSIONS_TABLE = "clean_feedback_versions"


def create_raw_merge_job(table: Source, feed: Source) -> FeedJob:
    """Create a job that stores the latest version of each raw record, including tombstones."""

    def initialize_table(tx: Transaction, df: DataFrame) -> None:
        feed_only_columns = [
            name for name in feed.columns if name not in (*table.columns, "_landed")
        ]
        null_columns = {
            name: lit(None).cast(feed.columns[name]) for name in feed_only_columns
        }
        tx.replace(table.name, df.withColumns(null_columns))

    def apply_changes(tx: Transaction, changes: DataFrame) -> None:
        take_in(tx, table.name, changes, table.key)

    return FeedJob(
        f"merge_{feed.name}", [table], [feed], initialize_table, apply_changes
    )


def start_clean_feedback(tx: Transaction, feedback: DataFrame) -> None:
    """Initialize the staged feedback table and its version table."""
    versions = as_initial_versions(feedback.select("_row", "_synced"))
    tx.replace_all(
        {
            CLEAN_FEEDBACK_TABLE: stage_feedback(feedback),
            FEEDBACK_VERSIONS_TABLE: versions,
        }
    )


def update_clean_feedback(tx: Transaction, changes: DataFrame) -> None:
    """Apply a batch of inserts, updates and deletes to the staged feedback."""
    upserted = take_in(tx, FEEDBACK_VERSIONS_TABLE, changes, FEEDBACK.key)
    row_ids = upserted.select(col("_row").alias("feedback_row_id"))
    tx.replace_keys(CLEAN_FEEDBACK_TABLE, row_ids, stage_feedback(upserted))


ACCOUNT_MERGE = create_raw_merge_job(ACCOUNTS, ACCOUNT_CHANGES)
ISSUE_MERGE = create_raw_merge_job(ISSUES, ISSUE_CHANGES)
FEEDBACK_MERGE = FeedJob(
    "merge_feedback_changes",
    raw_tables=[FEEDBACK],
    feeds=[FEEDBACK_CHANGES],
    start=start_clean_feedback,
    apply=update_clean_feedback,
)


def report_issue_merge(
    before: DataFrame, after: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the merge action and current state of each issue in the change feed."""
    delivery_counts = changes.groupBy("id").agg(
        count_distinct("_seq").alias("deliveries")
    )
    existing_ids = before.select("id", lit(True).alias("known"))
    action_conditions = {
        "ignored": col("_seq").isNull(),
        "deleted": ~is_live(),
        "inserted": col("known").isNull(),
    }
    return (
        delivery_counts.join(after, "id")
        .join(existing_ids, "id", "left")
        .select(
            col("id").alias("issue_id"),
            first_match(action_conditions, "updated").alias("action"),
            "deliveries",
            "assignee",
            col("priority").alias("priority_id"),
            col("resolved").alias("resolved_at"),
            col("_synced").alias("synced_at"),
        )
    )


def merge_account_changes(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge account changes and return the latest versions, including feed-only columns."""
    merged = run_in_batches(spark, source_dir, target, ACCOUNT_MERGE, batches).read(
        ACCOUNTS.name
    )
    return merged.select(
        [c for c in ACCOUNT_CHANGES.columns if c not in ("_seq", "_landed")]
    )


def merge_feedback_changes(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge inserts, updates and deletes from the change feed into the staged feedback."""
    return run_in_batches(spark, source_dir, target, FEEDBACK_MERGE, batches).read(
        CLEAN_FEEDBACK_TABLE
    )


def merge_issue_changes(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge issue changes and report the merge action for each issue in the feed."""
    merged = run_in_batches(spark, source_dir, target, ISSUE_MERGE, batches).read(
        ISSUES.name
    )
    issues, changes = read_sources(spark, source_dir, ISSUES, ISSUE_CHANGES)
    return report_issue_merge(issues, merged, changes)
