"""The product mart: rating metrics for each product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from tallyhouse.functions.numbers import percent
from tallyhouse.functions.rules import product_sentiment
from tallyhouse.operators.ratings import build_rating_profile, non_additive_aggregates

STAR_COLUMNS = {
    "five_star_count": 5,
    "four_star_count": 4,
    "three_star_count": 3,
    "two_star_count": 2,
    "one_star_count": 1,
}


def review_counts() -> list[Column]:
    """Return aggregate expressions that count reviews per star rating and reviews with comments."""
    star_counts = [
        count_if(col("rating") == n).alias(name) for name, n in STAR_COLUMNS.items()
    ]
    return [*star_counts, count_if("has_comment").alias("commented_count")]


def summarise_products(feedback: DataFrame) -> DataFrame:
    """Aggregate staged feedback by `product_id`, including null IDs."""
    return build_product_mart(
        build_rating_profile(
            feedback,
            ["product_id"],
            *review_counts(),
            *non_additive_aggregates("customer_id"),
        )
    )


def build_product_mart(rating_profile: DataFrame) -> DataFrame:
    """Select the mart columns from per-product rating, review count and date range aggregates."""
    return rating_profile.select(
        "product_id",
        col("reviews").alias("total_reviews"),
        col("distinct_values").alias("unique_reviewers"),
        "avg_rating",
        *STAR_COLUMNS,
        col("positive").alias("positive_count"),
        col("neutral").alias("neutral_count"),
        col("negative").alias("negative_count"),
        "positive_pct",
        "negative_pct",
        "commented_count",
        percent("commented_count", "reviews").alias("comment_rate_pct"),
        col("first_date").alias("first_review_date"),
        col("last_date").alias("last_review_date"),
        product_sentiment("avg_rating").alias("product_sentiment"),
    )
