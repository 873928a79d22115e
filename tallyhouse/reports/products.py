"""Reports for product teams, built on staged feedback."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, lag, lit, trunc

from tallyhouse.functions.dates import format_year_month, month_number
from tallyhouse.functions.numbers import as_decimal, exact_mean, percent
from tallyhouse.functions.rules import product_sentiment
from tallyhouse.functions.sketches import (
    estimate_distinct_count,
    build_distinct_sketch,
    merge_sketches,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ratings import (
    RATING_COUNTERS,
    build_rating_profile,
    aggregate_ratings,
    with_rating_measures,
)
from tallyhouse.plans.catalog import compute_table, compute_tables

TRAILING_MONTHS = 3

# The levels of a cube over product and month, in the order of Spark's grouping ids.
REACH_LEVELS = ["product_month", "product", "month", "all"]


def compute_sentiment_trend(feedback: DataFrame) -> DataFrame:
    """Compute monthly product ratings, trailing averages and change from the prior review month."""
    product_window = Window.partitionBy("product_id").orderBy("month_number")
    trailing_window = product_window.rangeBetween(1 - TRAILING_MONTHS, 0)
    trailing_mean = exact_mean(
        F.sum("rating_total").over(trailing_window),
        F.sum("rated").over(trailing_window),
        2,
    )
    rating_delta = as_decimal("avg_rating") - as_decimal(
        lag("avg_rating").over(product_window)
    )
    return (
        build_rating_profile(_with_feedback_month(feedback), ["product_id", "month"])
        .withColumns(
            {
                "fiscal_month": format_year_month("month"),
                "month_number": month_number("month"),
            }
        )
        .select(
            "product_id",
            "fiscal_month",
            col("reviews").alias("total_reviews"),
            "avg_rating",
            trailing_mean.alias("trailing_avg_rating"),
            product_sentiment("avg_rating").alias("product_sentiment"),
            lag("fiscal_month").over(product_window).alias("prev_month"),
            rating_delta.cast("double").alias("rating_delta"),
        )
    )


def summarise_by_industry(feedback: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarise each product's reviews by the industry of the reviewer's staged account.

    Reviews are pre-aggregated to one row per product and customer. This shrinks the join and
    replaces a distinct count of accounts with a row count.
    """
    industries = accounts.select(col("account_id").alias("customer_id"), "industry")
    customer_ratings = aggregate_ratings(feedback, ["product_id", "customer_id"])
    industry_totals = (
        lookup_join(customer_ratings, industries, ["customer_id"], skewed_like=feedback)
        .groupBy("product_id", "industry")
        .agg(
            count("*").alias("unique_reviewers"),
            *(F.sum(name).alias(name) for name in RATING_COUNTERS)
        )
    )
    product_reviews = F.sum("reviews").over(Window.partitionBy("product_id"))
    return with_rating_measures(industry_totals).select(
        "product_id",
        "industry",
        col("reviews").alias("total_reviews"),
        "unique_reviewers",
        "avg_rating",
        percent("reviews", product_reviews).alias("review_share_pct"),
        product_sentiment("avg_rating").alias("product_sentiment"),
    )


def estimate_reach(feedback: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct customers by product and month, with subtotals.

    Sketches are built once at the finest grain and merged for the subtotals.
    """
    return (
        _with_feedback_month(feedback)
        .groupBy("product_id", "month")
        .agg(
            count("*").alias("reviews"),
            build_distinct_sketch("customer_id").alias("customers"),
        )
        .withColumn("fiscal_month", format_year_month("month"))
        .cube("product_id", "fiscal_month")
        .agg(
            lit(REACH_LEVELS)[grouping_id()].alias("level"),
            F.sum("reviews").alias("total_reviews"),
            estimate_distinct_count(merge_sketches("customers")).alias(
                "unique_reviewers"
            ),
        )
        .select(
            "level", "product_id", "fiscal_month", "total_reviews", "unique_reviewers"
        )
    )


def product_sentiment_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each product's rating and sentiment label by month."""
    return compute_sentiment_trend(compute_table(spark, source_dir, "clean_feedback"))


def product_feedback_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each product's ratings and sentiment by customer industry."""
    return summarise_by_industry(
        *compute_tables(spark, source_dir, "clean_feedback", "clean_accounts")
    )


def approx_unique_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct reviewers by product, by month and overall."""
    return estimate_reach(compute_table(spark, source_dir, "clean_feedback"))


def _with_feedback_month(feedback: DataFrame) -> DataFrame:
    valid_feedback = feedback.filter(
        col("product_id").isNotNull() & col("feedback_date").isNotNull()
    )
    return valid_feedback.withColumn("month", trunc("feedback_date", "month"))
