"""Shared rating aggregations for any grain: customer, product, month or a combination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.numbers import exact_mean, percent
from tallyhouse.functions.rules import NEGATIVE, NEUTRAL, POSITIVE, sentiment_conditions

# These counters are additive, so they can be rolled up to a coarser grain.
RATING_COUNTERS = (
    "reviews",
    "rated",
    "rating_total",
    "positive",
    "neutral",
    "negative",
)


def aggregate_ratings(
    feedback: DataFrame,
    group_cols: Sequence[ColumnOrName],
    *extra_aggs: Column,
    review: str = "*"
) -> DataFrame:
    """Compute each group's `RATING_COUNTERS` from `rating`, plus `extra_aggs`, in one pass.

    If the input also contains non-feedback rows, set `review` to a column that is non-null only
    for feedback rows.
    """
    sentiment = sentiment_conditions()
    return feedback.groupBy(*group_cols).agg(
        count(review).alias("reviews"),
        count("rating").alias("rated"),
        F.sum("rating").alias("rating_total"),
        count_if(sentiment[POSITIVE]).alias("positive"),
        count_if(sentiment[NEUTRAL]).alias("neutral"),
        count_if(sentiment[NEGATIVE]).alias("negative"),
        *extra_aggs,
    )


def non_additive_aggregates(distinct_col: str) -> list[Column]:
    """Return the non-additive aggregates `distinct_values`, `first_date` and `last_date`."""
    return [
        count_distinct(distinct_col).alias("distinct_values"),
        F.min("feedback_date").alias("first_date"),
        F.max("feedback_date").alias("last_date"),
    ]


def with_rating_measures(counters_df: DataFrame) -> DataFrame:
    """Add the mean rating, and sentiment percentages over all reviews, including unrated ones."""
    return counters_df.withColumns(
        {
            "avg_rating": exact_mean("rating_total", "rated", 2),
            "positive_pct": percent("positive", "reviews"),
            "negative_pct": percent("negative", "reviews"),
            "nps_proxy": percent(col("positive") - col("negative"), "reviews"),
        }
    )


def build_rating_profile(
    feedback: DataFrame, group_cols: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Return rating counters and measures per group. Spark prunes any that are not selected."""
    return with_rating_measures(aggregate_ratings(feedback, group_cols, *extra_aggs))
