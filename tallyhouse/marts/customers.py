"""The customer mart: each account's profile, sentiment, sessions and health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tallyhouse.functions.rules import health_score, health_tier
from tallyhouse.operators.ratings import (
    RATING_COUNTERS,
    build_rating_profile,
    non_additive_aggregates,
    with_rating_measures,
)
from tallyhouse.sources.reader import read_source
from tallyhouse.sources.schemas import FEEDBACK, SESSIONS
from tallyhouse.staging.feedback import stage_feedback
from tallyhouse.staging.sessions import stage_sessions

# Defaults for accounts without feedback or sessions. Averages and dates stay null.
NO_ACTIVITY_DEFAULTS = {
    "total_feedback_count": 0,
    "positive_feedback_count": 0,
    "negative_feedback_count": 0,
    "positive_feedback_pct": 0.0,
    "distinct_products_rated": 0,
    "active_session_count": 0,
    "has_multiple_sessions": False,
}


def summarise_customer_feedback(feedback: DataFrame) -> DataFrame:
    """Aggregate staged feedback by `customer_id`, including null and unknown IDs."""
    commented_count = count_if("has_comment").alias("commented_count")
    return build_feedback_summary(
        build_rating_profile(
            feedback,
            ["customer_id"],
            commented_count,
            *non_additive_aggregates("product_id"),
        )
    )


def build_feedback_summary(rating_profile: DataFrame) -> DataFrame:
    """Select the summary columns from per-customer rating, comment and date range aggregates."""
    return rating_profile.select(
        "customer_id",
        col("reviews").alias("total_feedback_count"),
        "avg_rating",
        col("positive").alias("positive_feedback_count"),
        col("neutral").alias("neutral_feedback_count"),
        col("negative").alias("negative_feedback_count"),
        col("positive_pct").alias("positive_feedback_pct"),
        col("commented_count").alias("commented_feedback_count"),
        col("first_date").alias("first_feedback_date"),
        col("last_date").alias("last_feedback_date"),
        col("distinct_values").alias("distinct_products_rated"),
        "nps_proxy",
    )


def summarise_user_sessions(sessions: DataFrame) -> DataFrame:
    """Aggregate staged sessions by `user_id`. First and last seen are sync times, not sign-ins."""
    return sessions.groupBy("user_id").agg(
        count("*").alias("active_session_count"),
        (count("*") > 1).alias("has_multiple_sessions"),
        F.min("synced_at").alias("first_seen_at"),
        F.max("synced_at").alias("last_seen_at"),
    )


def with_health_score(accounts: DataFrame) -> DataFrame:
    """Add the health score and tier, computed from each account's feedback and session measures."""
    score = health_score("avg_rating", "positive_feedback_pct", "active_session_count")
    return accounts.withColumn("customer_health_score", score).withColumn(
        "health_tier", health_tier("customer_health_score")
    )


def score_activity_counts(activity_counts: DataFrame) -> DataFrame:
    """Replace the rating counters and `sessions` (null if no activity) with health measures."""
    passthrough_columns = activity_counts.drop(*RATING_COUNTERS, "sessions").columns
    measures = with_rating_measures(activity_counts).select(
        *passthrough_columns,
        coalesce("reviews", lit(0)).alias("total_feedback_count"),
        "avg_rating",
        coalesce("positive_pct", lit(0.0)).alias("positive_feedback_pct"),
        coalesce("sessions", lit(0)).alias("active_session_count"),
    )
    return with_health_score(measures)


def profile_customers(
    accounts: DataFrame, feedback: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return one denormalized row per staged account.

    Feedback and sessions are pre-aggregated to one row per account, so high-volume customers
    don't skew the joins.
    """
    return build_customer_mart(
        accounts,
        summarise_customer_feedback(feedback),
        summarise_user_sessions(sessions),
    )


def build_customer_mart(
    accounts: DataFrame, feedback_summary: DataFrame, session_summary: DataFrame
) -> DataFrame:
    """Join staged accounts to their feedback and session summaries, and add health scores."""
    sentiment = feedback_summary.select(
        col("customer_id").alias("account_id"),
        "total_feedback_count",
        "avg_rating",
        "positive_feedback_count",
        "negative_feedback_count",
        "positive_feedback_pct",
        "nps_proxy",
        "distinct_products_rated",
        "first_feedback_date",
        "last_feedback_date",
    )
    engagement = session_summary.select(
        col("user_id").alias("account_id"),
        "active_session_count",
        "has_multiple_sessions",
    )
    profiles = accounts.select(
        "account_id",
        "account_name",
        "account_type",
        "industry",
        "billing_country",
        "billing_city",
        "billing_state",
        "annual_revenue",
        "number_of_employees",
        "customer_priority",
        "sla_tier",
        col("rating").alias("crm_rating"),
        "account_source",
        "is_active",
        "account_age_days",
        col("created_at").alias("account_created_at"),
        "last_activity_date",
    )
    return with_health_score(
        profiles.join(sentiment, "account_id", "left")
        .join(engagement, "account_id", "left")
        .fillna(NO_ACTIVITY_DEFAULTS)
    )


def customer_feedback_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's average rating, sentiment breakdown, products rated and NPS proxy."""
    return summarise_customer_feedback(
        stage_feedback(read_source(spark, source_dir, FEEDBACK))
    )


def user_session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's active session count and first and last sync times."""
    return summarise_user_sessions(
        stage_sessions(read_source(spark, source_dir, SESSIONS))
    )
