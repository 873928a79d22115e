"""Compute customer health from the append-only feedback and session streams.

Each run first scores all non-deleted accounts on their stored activity, so the table is complete
after every batch. Each batch increments the counters for its ids and rescores matching accounts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.incremental.state import compute_updated_totals
from tallyhouse.marts.customers import score_activity_counts
from tallyhouse.operators.frames import materialize, union_all
from tallyhouse.operators.ratings import RATING_COUNTERS, aggregate_ratings
from tallyhouse.operators.versions import is_live, is_live_account
from tallyhouse.sources.schemas import ACCOUNTS, FEEDBACK, SESSIONS
from tallyhouse.sources.warehouse import Transaction
from tallyhouse.streaming.runner import DEFAULT_MICRO_BATCHES, StreamJob, run_stream

HEALTH = "customer_health"
ACTIVITY = "customer_health_activity"
ACTIVITY_SCHEMA = ", ".join(
    ["account_id string", *(f"{n} bigint" for n in (*RATING_COUNTERS, "sessions"))]
)


def all_activity(feedback: DataFrame, sessions: DataFrame) -> DataFrame:
    """Union non-deleted ratings and sessions into one stream keyed by account id."""
    ratings = feedback.filter(is_live()).select(
        col("customer_id").alias("account_id"), "_row", "rating"
    )
    active_sessions = sessions.filter(is_live()).select(
        col("user_id").alias("account_id"), "_id"
    )
    return union_all([ratings, active_sessions]).filter(col("account_id").isNotNull())


def score_all_accounts(tx: Transaction, accounts: DataFrame) -> None:
    """Score every non-deleted account, including those with no activity."""
    account_ids = accounts.filter(is_live_account()).select(
        col("id").alias("account_id")
    )
    tx.replace(
        HEALTH,
        score_activity_counts(
            account_ids.join(tx.read(ACTIVITY), "account_id", "left")
        ),
    )


def update_health(tx: Transaction, activity: DataFrame) -> None:
    """Add a batch to the activity totals and rescore its accounts with the customer mart rules."""
    key = ["account_id"]
    increments = aggregate_ratings(
        activity, key, count("_id").alias("sessions"), review="_row"
    )
    totals = tx.upsert(
        ACTIVITY,
        compute_updated_totals(tx, ACTIVITY, materialize(increments), key),
        key,
    )
    accounts = tx.read(HEALTH, matching=totals.select(key)).select(key)
    tx.replace_keys(
        HEALTH, totals.select(key), score_activity_counts(totals.join(accounts, key))
    )


HEALTH_STREAM = StreamJob(
    "stream_customer_health",
    raw_tables=[],
    feeds=[FEEDBACK.only("customer_id", "rating"), SESSIONS],
    fixed_tables=[ACCOUNTS.only("is_deleted")],
    start=lambda tx: tx.create(ACTIVITY, ACTIVITY_SCHEMA),
    begin_run=score_all_accounts,
    prepare=all_activity,
    apply=update_health,
)


def stream_customer_health(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Maintain each non-deleted account's health score and tier as feedback and sessions arrive."""
    return run_stream(spark, source_dir, target, HEALTH_STREAM, batches).read(HEALTH)
