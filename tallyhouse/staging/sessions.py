"""Stage login sessions. This module never reads the session token."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.defaults import RUN_DATE
from tallyhouse.functions.dates import (
    EPOCH,
    from_epoch_seconds,
    utc_timestamp_literal,
    seconds_between,
)
from tallyhouse.functions.text import has_sign_in_time, extract_sign_in_seconds
from tallyhouse.operators.versions import is_live
from tallyhouse.sources.reader import read_source
from tallyhouse.sources.schemas import SESSIONS

# Placeholder that replaces the session token in the output.
REDACTED = "[REDACTED]"


def stage_sessions(sessions: DataFrame) -> DataFrame:
    """Stage active sessions with their tokens redacted."""
    return sessions.filter(is_live()).select(
        col("_id").alias("session_id"),
        "user_id",
        lit(REDACTED).alias("jwt_masked"),
        lit(True).alias("is_active"),
        col("_synced").alias("synced_at"),
    )


def extract_sign_ins(sessions: DataFrame) -> DataFrame:
    """Return the raw sessions, active or ended, whose ID encodes a sign-in time.

    Adds that time as a timestamp in `signed_in_at` and as epoch seconds in `sign_in_second`.
    """
    return (
        sessions.filter(has_sign_in_time("_id"))
        .withColumn("sign_in_second", extract_sign_in_seconds("_id"))
        .withColumn("signed_in_at", from_epoch_seconds("sign_in_second"))
    )


def compute_session_ages(staged_df: DataFrame, run_date: date | datetime) -> DataFrame:
    """Compute each session's start time and age. Both are null if its ID encodes no timestamp."""
    sign_in_seconds = when(
        has_sign_in_time("session_id"), extract_sign_in_seconds("session_id")
    )
    return staged_df.withColumn("second", sign_in_seconds).select(
        "session_id",
        "user_id",
        from_epoch_seconds("second").alias("session_created_at"),
        (
            seconds_between(
                utc_timestamp_literal(EPOCH), utc_timestamp_literal(run_date)
            )
            - col("second")
        ).alias("age_seconds"),
    )


def session_start_times(
    spark: SparkSession, source_dir: str, run_date: date | datetime = RUN_DATE
) -> DataFrame:
    """Return each active session's sign-in time, decoded from its ID, and its age in seconds."""
    return compute_session_ages(
        stage_sessions(read_source(spark, source_dir, SESSIONS)), run_date
    )
