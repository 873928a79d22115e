"""Feedback streaming jobs: cleaned change log, monthly sentiment and negative rating alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.rules import NEGATIVE, sentiment_conditions
from tallyhouse.incremental.state import insert_if_absent
from tallyhouse.marts.finance import summarise_monthly_sentiment
from tallyhouse.operators.frames import materialize
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import is_live, is_live_account
from tallyhouse.sources.schemas import ACCOUNTS, FEEDBACK, FEEDBACK_CHANGES
from tallyhouse.sources.warehouse import Transaction
from tallyhouse.staging.feedback import normalize_feedback
from tallyhouse.streaming.runner import DEFAULT_MICRO_BATCHES, StreamJob, run_stream

CHANGE_LOG_TABLE = "feedback_change_log"
CHANGE_LOG_SCHEMA = """
    change_seq bigint, feedback_row_id bigint, customer_id string, product_id string, rating int,
    rating_category string, comment string, has_comment boolean, feedback_date date,
    is_tombstone boolean, synced_at timestamp_ntz
"""

MONTHLY_SENTIMENT_TABLE = "monthly_sentiment"
MONTHLY_SENTIMENT_SCHEMA = """
    fiscal_month string, monthly_feedback_count bigint, monthly_avg_rating double,
    monthly_positive_count bigint, monthly_negative_count bigint, monthly_positive_pct double
"""

ALERTS = "negative_feedback_alerts"
ALERT_OWNERS = "negative_feedback_alerts_owners"
ALERTS_SCHEMA = """
    feedback_row_id bigint, account_id string, account_name string, owner_id string,
    product_id string, rating int, feedback_date date
"""


def clean_changes(changes: DataFrame) -> DataFrame:
    """Apply the staging normalization to feedback change events, including tombstones."""
    cdc_columns = col("_seq").alias("change_seq"), (~is_live()).alias("is_tombstone")
    return normalize_feedback(changes, *cdc_columns).drop("feedback_id")


def log_changes(tx: Transaction, cleaned: DataFrame) -> None:
    """Append change events that are not already in the log.

    Duplicates can arrive arbitrarily late, so deduplicate against the log itself. Otherwise the
    stream would have to keep every sequence number in its state store indefinitely.
    """
    insert_if_absent(tx, CHANGE_LOG_TABLE, cleaned, ["change_seq"])


def negative_ratings(feedback: DataFrame) -> DataFrame:
    """Return non-deleted feedback with a negative rating."""
    return feedback.filter(is_live() & sentiment_conditions()[NEGATIVE]).select(
        col("_row").alias("feedback_row_id"),
        col("customer_id").alias("account_id"),
        "product_id",
        "rating",
        "feedback_date",
    )


def store_owners(tx: Transaction, accounts: DataFrame) -> None:
    """Snapshot the owners of non-deleted accounts once per run for per-batch key lookups."""
    owners = accounts.filter(is_live_account()).select(
        col("id").alias("account_id"), col("name").alias("account_name"), "owner_id"
    )
    tx.replace(ALERT_OWNERS, owners)
    tx.partition(ALERT_OWNERS, ["account_id"])


def raise_alerts(tx: Transaction, ratings: DataFrame) -> None:
    """Append an alert for the account owner for each rating from a non-deleted account."""
    ratings = materialize(ratings)
    owners = tx.read(ALERT_OWNERS, matching=ratings.select("account_id").distinct())
    tx.append(ALERTS, lookup_join(ratings, owners, ["account_id"]))


CHANGE_LOG_STREAM = StreamJob(
    "stream_clean_feedback",
    raw_tables=[],
    feeds=[FEEDBACK_CHANGES],
    start=lambda tx: tx.create(CHANGE_LOG_TABLE, CHANGE_LOG_SCHEMA),
    prepare=clean_changes,
    apply=log_changes,
)
SENTIMENT_STREAM = StreamJob(
    "stream_monthly_sentiment",
    raw_tables=[],
    feeds=[FEEDBACK.only("rating", "feedback_date")],
    start=lambda tx: tx.create(MONTHLY_SENTIMENT_TABLE, MONTHLY_SENTIMENT_SCHEMA),
    prepare=lambda feedback: summarise_monthly_sentiment(feedback.filter(is_live())),
    apply=lambda tx, sentiment: tx.upsert(
        MONTHLY_SENTIMENT_TABLE, sentiment, ["fiscal_month"]
    ),
)
ALERT_STREAM = StreamJob(
    "stream_negative_feedback_alerts",
    raw_tables=[],
    feeds=[FEEDBACK.only("customer_id", "product_id", "rating", "feedback_date")],
    fixed_tables=[ACCOUNTS],
    start=lambda tx: tx.create(ALERTS, ALERTS_SCHEMA),
    begin_run=store_owners,
    prepare=negative_ratings,
    apply=raise_alerts,
)


def stream_clean_feedback(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Stream cleaned feedback changes into a deduplicated, append-only log."""
    return run_stream(spark, source_dir, target, CHANGE_LOG_STREAM, batches).read(
        CHANGE_LOG_TABLE
    )


def stream_monthly_sentiment(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Maintain monthly feedback volume and sentiment, including late data for closed months."""
    return run_stream(spark, source_dir, target, SENTIMENT_STREAM, batches).read(
        MONTHLY_SENTIMENT_TABLE
    )


def stream_negative_feedback_alerts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Alert an account's owner once for every negative rating that the account submits."""
    return run_stream(spark, source_dir, target, ALERT_STREAM, batches).read(ALERTS)
