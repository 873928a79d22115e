"""Stage product feedback."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.functions.rules import rating_category
from tallyhouse.functions.text import blank_to_null
from tallyhouse.operators.versions import is_live, get_latest_records
from tallyhouse.sources.reader import read_source
from tallyhouse.sources.schemas import FEEDBACK


def normalize_feedback(feedback: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the staging columns and then `extra_columns` for all rows, including tombstones."""
    comment = blank_to_null("comment")
    return feedback.select(
        col("_row").alias("feedback_row_id"),
        "feedback_id",
        "customer_id",
        "product_id",
        "rating",
        rating_category().alias("rating_category"),
        comment.alias("comment"),
        comment.isNotNull().alias("has_comment"),
        "feedback_date",
        col("_synced").alias("synced_at"),
        *extra_columns,
    )


def stage_feedback(feedback: DataFrame) -> DataFrame:
    """Stage non-deleted feedback with a rating category and a normalized comment."""
    return normalize_feedback(feedback.filter(is_live()))


def deduplicate_submissions(staged_df: DataFrame) -> DataFrame:
    """Keep the latest synced row per `feedback_id`, with a row count and a rating conflict flag.

    Each row with a null `feedback_id` is treated as a separate submission.
    """
    fallback_key = when(col("feedback_id").isNull(), col("feedback_row_id"))
    return get_latest_records(
        staged_df.drop("rating_category", "comment", "has_comment").withColumn(
            "alone", fallback_key
        ),
        key=["feedback_id", "alone"],
        order=["synced_at", "feedback_row_id"],
        tallies=[
            count("*").alias("copies"),
            (~F.min("rating").eqNullSafe(F.max("rating"))).alias("ratings_differ"),
        ],
    ).drop("synced_at", "alone")


def latest_feedback_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per submission so that duplicates don't inflate ratings."""
    return deduplicate_submissions(
        stage_feedback(read_source(spark, source_dir, FEEDBACK))
    )
