"""Session streaming jobs: active sessions per user and sign-ins per hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallyhouse.functions.dates import hour_start
from tallyhouse.incremental.state import (
    upsert_counts,
    compute_updated_totals,
    insert_if_absent,
    select_live_with_sign,
    to_signed_deltas,
    sum_counts_by_key,
    take_in,
)
from tallyhouse.operators.frames import materialize
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import as_initial_versions, is_live
from tallyhouse.sources.schemas import SESSION_CHANGES, SESSIONS
from tallyhouse.sources.warehouse import Transaction
from tallyhouse.staging.sessions import extract_sign_ins
from tallyhouse.streaming.runner import DEFAULT_MICRO_BATCHES, StreamJob, run_stream

ACTIVE_SESSIONS = "active_sessions"
SESSION_VERSIONS = "active_sessions_versions"
# Active sessions are counted per user and sync time, then rolled up per user and hour. When a
# user's first or last session ends, the new min/max needs only one hour's counts and the rollups.
SESSION_MOMENTS = "active_sessions_moments"
SESSION_HOURS = "active_sessions_hours"
SESSION = ("user_id", "_synced")
USER_HOUR = ("user_id", "hour")

HOURLY_SIGN_INS_TABLE = "hourly_sign_ins"
# Deduplication state: the session and user ids already counted for each hour.
HOURLY_COUNTED_TABLE = "hourly_sign_ins_counted"


def start_active_sessions(tx: Transaction, sessions: DataFrame) -> None:
    """Initialize the per-user summary and its underlying session version and count tables."""
    versions = tx.replace(SESSION_VERSIONS, as_initial_versions(sessions))
    sync_time_counts = tx.replace(
        SESSION_MOMENTS,
        _aggregate_by_sync_time(select_live_with_sign(versions, SESSION)),
    )
    tx.replace(
        ACTIVE_SESSIONS,
        _aggregate_by_user(
            tx.replace(SESSION_HOURS, _aggregate_by_hour(sync_time_counts))
        ),
    )


def update_active_sessions(tx: Transaction, changes: DataFrame) -> None:
    """Apply a batch of session changes to the counts and recompute the affected users' summaries.

    A sign-out may have no user id, so the id is also read from the version it supersedes.
    """
    applied_changes = take_in(tx, SESSION_VERSIONS, changes, SESSIONS.key, SESSION)
    increments = _aggregate_by_sync_time(to_signed_deltas(applied_changes, SESSION))
    affected_hours = materialize(increments.select(*USER_HOUR).distinct())
    sync_time_counts = upsert_counts(
        tx, SESSION_MOMENTS, affected_hours, increments, ["_synced"]
    )
    affected_users = affected_hours.select("user_id").distinct()
    unchanged_hours = lookup_join(
        tx.read(SESSION_HOURS, matching=affected_users),
        affected_hours,
        USER_HOUR,
        "left_anti",
        match_nulls=True,
    )
    hourly_rollups = materialize(
        unchanged_hours.union(_aggregate_by_hour(sync_time_counts))
    )
    tx.replace_keys(SESSION_HOURS, affected_users, hourly_rollups)
    tx.replace_keys(ACTIVE_SESSIONS, affected_users, _aggregate_by_user(hourly_rollups))


def start_hourly_sign_ins(tx: Transaction) -> None:
    """Create the empty hourly sign-in and deduplication tables."""
    tx.create(
        HOURLY_SIGN_INS_TABLE, "hour_start timestamp_ntz, sign_ins bigint, users bigint"
    )
    tx.create(HOURLY_COUNTED_TABLE, "hour_start timestamp_ntz, kind string, id string")


def ids_by_hour(changes: DataFrame) -> DataFrame:
    """Unpivot each sign-in's non-null session and user ids into rows keyed by sign-in hour."""
    sign_ins = extract_sign_ins(changes.filter(is_live())).withColumn(
        "hour_start", hour_start("signed_in_at")
    )
    return sign_ins.unpivot("hour_start", ["_id", "user_id"], "kind", "id").dropna(
        subset="id"
    )


def count_sign_ins(tx: Transaction, ids: DataFrame) -> None:
    """Increment each hour's counts for ids not yet seen in it, keeping distinct counts exact."""
    new_ids = insert_if_absent(tx, HOURLY_COUNTED_TABLE, ids, ids.columns)
    increments = new_ids.groupBy("hour_start").agg(
        count_if(col("kind") == "_id").alias("sign_ins"),
        count_if(col("kind") == "user_id").alias("users"),
    )
    key = ["hour_start"]
    tx.upsert(
        HOURLY_SIGN_INS_TABLE,
        compute_updated_totals(tx, HOURLY_SIGN_INS_TABLE, increments, key),
        key,
    )


ACTIVE_SESSIONS_STREAM = StreamJob(
    "stream_active_sessions",
    raw_tables=[SESSIONS],
    feeds=[SESSION_CHANGES],
    start=start_active_sessions,
    apply=update_active_sessions,
)
SIGN_IN_STREAM = StreamJob(
    "stream_hourly_sign_ins",
    raw_tables=[],
    feeds=[SESSION_CHANGES],
    start=start_hourly_sign_ins,
    prepare=ids_by_hour,
    apply=count_sign_ins,
)


def stream_active_sessions(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Maintain active sessions per user, handling out-of-order sign-ins and sign-outs."""
    warehouse = run_stream(spark, source_dir, target, ACTIVE_SESSIONS_STREAM, batches)
    return warehouse.read(ACTIVE_SESSIONS)


def stream_hourly_sign_ins(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Maintain exact counts of sign-ins and distinct users per sign-in hour."""
    return run_stream(spark, source_dir, target, SIGN_IN_STREAM, batches).read(
        HOURLY_SIGN_INS_TABLE
    )


def _aggregate_by_sync_time(signed_sessions: DataFrame) -> DataFrame:
    counts = signed_sessions.withColumnRenamed("sign", "sessions")
    return sum_counts_by_key(
        counts.withColumn("hour", hour_start("_synced")), [*USER_HOUR, "_synced"]
    )


def _aggregate_by_hour(sync_time_counts: DataFrame) -> DataFrame:
    return sync_time_counts.groupBy(*USER_HOUR).agg(
        F.sum("sessions").alias("sessions"),
        F.min("_synced").alias("first"),
        F.max("_synced").alias("last"),
    )


def _aggregate_by_user(hourly_rollups: DataFrame) -> DataFrame:
    return hourly_rollups.groupBy("user_id").agg(
        F.sum("sessions").alias("active_session_count"),
        (F.sum("sessions") > 1).alias("has_multiple_sessions"),
        F.min("first").alias("first_seen_at"),
        F.max("last").alias("last_seen_at"),
    )
