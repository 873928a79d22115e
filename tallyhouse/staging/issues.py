"""Stage issue tickets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tallyhouse.functions.dates import days_between, utc_timestamp_literal
from tallyhouse.functions.numbers import seconds_to_hours
from tallyhouse.functions.rules import priority_label
from tallyhouse.operators.versions import is_live

CODE_COLUMNS = ("project", "issue_type", "status", "status_category", "priority")


def stage_issues(issues: DataFrame, run_date: date) -> DataFrame:
    """Stage non-deleted issues with a priority label, days to resolve and logged time in hours.

    An issue is resolved if it has a resolution timestamp, regardless of status. For open issues,
    `days_to_resolve` is the age as of `run_date`.
    """
    resolved_or_run_date = coalesce("resolved", utc_timestamp_literal(run_date))
    return issues.filter(is_live()).select(
        col("id").alias("issue_id"),
        col("key").alias("issue_key"),
        col("parent_id").alias("parent_issue_id"),
        *(col(name).alias(f"{name}_id") for name in CODE_COLUMNS),
        priority_label("priority").alias("priority_label"),
        "assignee",
        "reporter",
        "creator",
        "summary",
        "description",
        "environment",
        *(
            col(event).alias(f"{event}_at")
            for event in ("created", "updated", "resolved")
        ),
        "due_date",
        col("status_category_changed").alias("status_category_changed_at"),
        col("resolved").isNotNull().alias("is_resolved"),
        days_between("created", resolved_or_run_date).alias("days_to_resolve"),
        seconds_to_hours("time_spent").alias("time_spent_hours"),
        seconds_to_hours("original_estimate").alias("original_estimate_hours"),
        seconds_to_hours("remaining_estimate").alias("remaining_estimate_hours"),
        col("_synced").alias("synced_at"),
    )
