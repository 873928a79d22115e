"""Incrementally refresh the product and customer marts, recomputing only the affected rows.

Each job stores the required columns of every record's latest version, so that it can retract the
values a change replaces, along with aggregates that it updates with signed deltas (see `tallies`).
Mart rows are built from those aggregates by the same function that a full build uses.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.defaults import REFRESH_DATE
from tallyhouse.functions.dates import days_between, utc_timestamp_literal
from tallyhouse.functions.text import blank_to_null
from tallyhouse.incremental.batches import DEFAULT_BATCHES, FeedJob, run_in_batches
from tallyhouse.incremental.state import (
    select_live_with_sign,
    to_signed_deltas,
    take_in,
)
from tallyhouse.incremental.tallies import RatingAggregates
from tallyhouse.marts.customers import build_customer_mart, build_feedback_summary
from tallyhouse.marts.products import build_product_mart, review_counts
from tallyhouse.operators.frames import materialize
from tallyhouse.operators.versions import as_initial_versions
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    FEEDBACK,
    FEEDBACK_CHANGES,
    SESSION_CHANGES,
    SESSIONS,
)
from tallyhouse.sources.warehouse import Transaction
from tallyhouse.staging.accounts import stage_accounts

PRODUCTS = "product_feedback"
PRODUCT_REVIEWS = "product_feedback_reviews"
CUSTOMERS_TABLE = "customer_360"
CUSTOMER_ACCOUNTS_TABLE = "customer_360_accounts"
CUSTOMER_REVIEWS_TABLE = "customer_360_reviews"
CUSTOMER_SESSIONS_TABLE = "customer_360_sessions"
AS_OF_DATE_KEY = "customer_360/aged_to"

REVIEW_COLUMNS = ("customer_id", "product_id", "rating", "has_comment", "feedback_date")
PRODUCT_AGGREGATES = RatingAggregates(
    PRODUCTS, "product_id", "customer_id", review_counts
)
CUSTOMER_AGGREGATES = RatingAggregates(
    CUSTOMERS_TABLE, "customer_id", "product_id", review_counts
)


def start_products(tx: Transaction, feedback: DataFrame) -> None:
    """Initialize the product mart and its review and aggregate state tables."""
    reviews = tx.replace(
        PRODUCT_REVIEWS, as_initial_versions(_strip_comment_text(feedback))
    )
    aggregates = PRODUCT_AGGREGATES.start(
        tx, select_live_with_sign(reviews, REVIEW_COLUMNS)
    )
    tx.replace(PRODUCTS, build_product_mart(PRODUCT_AGGREGATES.totals(aggregates)))


def refresh_products(tx: Transaction, changes: DataFrame) -> None:
    """Recompute the mart rows of products whose reviews changed in this batch."""
    upserted = take_in(
        tx, PRODUCT_REVIEWS, _strip_comment_text(changes), FEEDBACK.key, REVIEW_COLUMNS
    )
    review_deltas = to_signed_deltas(upserted, REVIEW_COLUMNS)
    affected_ids = review_deltas.select("product_id").distinct()
    aggregates = PRODUCT_AGGREGATES.update(tx, affected_ids, review_deltas)
    tx.replace_keys(
        PRODUCTS,
        affected_ids,
        build_product_mart(PRODUCT_AGGREGATES.totals(aggregates)),
    )


def start_customers(
    run_date: date,
    tx: Transaction,
    accounts: DataFrame,
    feedback: DataFrame,
    sessions: DataFrame,
) -> None:
    """Initialize the customer mart and its account, review, session and aggregate state tables."""
    accounts, reviews, sessions = tx.replace_all(
        {
            CUSTOMER_ACCOUNTS_TABLE: as_initial_versions(accounts),
            CUSTOMER_REVIEWS_TABLE: as_initial_versions(_strip_comment_text(feedback)),
            CUSTOMER_SESSIONS_TABLE: as_initial_versions(sessions),
        }
    )
    session_deltas = select_live_with_sign(sessions, ["user_id"]).toDF(
        "customer_id", "sessions"
    )
    aggregates = CUSTOMER_AGGREGATES.start(
        tx, select_live_with_sign(reviews, REVIEW_COLUMNS), session_deltas
    )
    tx.replace(CUSTOMERS_TABLE, _build_customer_rows(run_date, accounts, aggregates))
    tx.notes[AS_OF_DATE_KEY] = run_date.isoformat()


def age_customers(run_date: date, tx: Transaction) -> None:
    """Recompute account ages when the run date changes, so all rows share the same as-of date."""
    if tx.notes[AS_OF_DATE_KEY] != run_date.isoformat():
        age_days = days_between("account_created_at", utc_timestamp_literal(run_date))
        tx.replace(
            CUSTOMERS_TABLE,
            tx.read(CUSTOMERS_TABLE).withColumn("account_age_days", age_days),
        )
        tx.notes[AS_OF_DATE_KEY] = run_date.isoformat()


def refresh_customers(
    run_date: date,
    tx: Transaction,
    accounts: DataFrame,
    feedback: DataFrame,
    sessions: DataFrame,
) -> None:
    """Recompute the mart rows affected by this batch's account, feedback and session changes."""
    upserted_accounts, upserted_reviews, upserted_sessions = run_concurrently(
        tx.spark,
        partial(take_in, tx, CUSTOMER_ACCOUNTS_TABLE, accounts, ACCOUNTS.key),
        partial(
            take_in,
            tx,
            CUSTOMER_REVIEWS_TABLE,
            _strip_comment_text(feedback),
            FEEDBACK.key,
            REVIEW_COLUMNS,
        ),
        partial(
            take_in, tx, CUSTOMER_SESSIONS_TABLE, sessions, SESSIONS.key, ["user_id"]
        ),
    )
    review_deltas = to_signed_deltas(upserted_reviews, REVIEW_COLUMNS)
    session_deltas = to_signed_deltas(upserted_sessions, ["user_id"]).toDF(
        "customer_id", "sessions"
    )
    affected_ids = materialize(
        review_deltas.select("customer_id")
        .union(session_deltas.select("customer_id"))
        .union(upserted_accounts.select("id"))
        .distinct()
    )
    aggregates = CUSTOMER_AGGREGATES.update(
        tx, affected_ids, review_deltas, session_deltas
    )
    accounts = tx.read(CUSTOMER_ACCOUNTS_TABLE, matching=affected_ids.toDF("id"))
    mart_rows = _build_customer_rows(run_date, accounts, aggregates)
    tx.replace_keys(CUSTOMERS_TABLE, affected_ids.toDF("account_id"), mart_rows)


PRODUCT_REFRESH = FeedJob(
    "incremental_product_feedback",
    raw_tables=[FEEDBACK],
    feeds=[FEEDBACK_CHANGES],
    start=start_products,
    apply=refresh_products,
)


def create_customer_refresh_job(run_date: date) -> FeedJob:
    """Create the incremental refresh job for the customer mart."""
    return FeedJob(
        "incremental_customer_360",
        raw_tables=[ACCOUNTS, FEEDBACK, SESSIONS],
        feeds=[ACCOUNT_CHANGES, FEEDBACK_CHANGES, SESSION_CHANGES],
        start=partial(start_customers, run_date),
        apply=partial(refresh_customers, run_date),
        begin_run=partial(age_customers, run_date),
    )


def incremental_product_feedback(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Refresh the product mart from the feedback change feed."""
    return run_in_batches(spark, source_dir, target, PRODUCT_REFRESH, batches).read(
        PRODUCTS
    )


def incremental_customer_360(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_date: date = REFRESH_DATE,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Refresh the customer mart from the account, feedback and session change feeds."""
    warehouse = run_in_batches(
        spark, source_dir, target, create_customer_refresh_job(run_date), batches
    )
    return warehouse.read(CUSTOMERS_TABLE)


def _strip_comment_text(feedback: DataFrame) -> DataFrame:
    """Replace the comment text with a `has_comment` flag, since the marts only need the flag."""
    has_comment = blank_to_null("comment").isNotNull()
    return feedback.withColumn("has_comment", has_comment).drop(
        "comment", "feedback_id"
    )


def _build_customer_rows(
    run_date: date, accounts: DataFrame, aggregates: DataFrame
) -> DataFrame:
    totals = CUSTOMER_AGGREGATES.totals(aggregates)
    session_summary = totals.select(
        col("customer_id").alias("user_id"),
        col("sessions").alias("active_session_count"),
        (col("sessions") > 1).alias("has_multiple_sessions"),
    )
    return build_customer_mart(
        stage_accounts(accounts, run_date),
        build_feedback_summary(totals),
        session_summary,
    )
