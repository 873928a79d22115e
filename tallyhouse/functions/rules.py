"""Business rules: the thresholds, weights and labels shared across reports."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, when

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.numbers import as_decimal

# Sentiment labels for a single rating. Dashboard filters depend on the exact spelling of UNRATED.
POSITIVE = "Positive"
NEUTRAL = "Neutral"
NEGATIVE = "Negative"
UNRATED = "Unknown0"
NEUTRAL_RATING = 3
LOWEST_RATING, HIGHEST_RATING = 1, 5

# The issue tracker's priority codes.
PRIORITY_LABELS = {1: "Highest", 2: "High", 3: "Medium", 4: "Low", 5: "Lowest"}
UNKNOWN_PRIORITY = "Unknown"
URGENT_PRIORITIES = (1, 2)

# Health score components, as (points per unit, maximum points).
RATING_POINTS = (10, 50)
POSITIVE_PCT_POINTS = (Decimal("0.3"), 30)
SESSION_POINTS = (2, 20)

# Labels ordered from best to worst, each with its inclusive lower bound.
HEALTHY = "Healthy"
AT_RISK = "At Risk"
CRITICAL = "Critical"
HEALTH_TIERS = {HEALTHY: 75, AT_RISK: 50}
LOVED_RATING, MIXED_RATING = 4, 3
PRODUCT_SENTIMENTS = {"Loved": LOVED_RATING, "Mixed": MIXED_RATING}
HIGH_PERFORMER_RATE, ON_TRACK_RATE = 80, 60


def first_match(cases: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the first label whose condition is true, else `default`. Null counts as false."""
    expr = None
    for label, condition in cases.items():
        expr = when(condition, label) if expr is None else expr.when(condition, label)
    return expr.otherwise(default)


def label_by_threshold(
    value: ColumnOrName, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the first label whose threshold is met, or `default` for null or unmatched values."""
    value = as_column(value)
    return first_match(
        {label: value >= minimum for label, minimum in thresholds.items()}, default
    )


def sentiment_conditions(rating: ColumnOrName = "rating") -> dict[str, Column]:
    """Map each sentiment to its condition. There is no range check: 0 is negative, 6 positive."""
    rating = as_column(rating)
    return {
        POSITIVE: rating > NEUTRAL_RATING,
        NEUTRAL: rating == NEUTRAL_RATING,
        NEGATIVE: rating < NEUTRAL_RATING,
    }


def rating_category(rating: ColumnOrName = "rating") -> Column:
    """Return the sentiment label for a single rating."""
    return first_match(sentiment_conditions(rating), UNRATED)


def is_valid_rating(rating: ColumnOrName = "rating") -> Column:
    """Return whether a rating is non-null and within range. The result is never null."""
    rating = as_column(rating)
    return rating.isNotNull() & rating.between(LOWEST_RATING, HIGHEST_RATING)


def priority_label(priority: ColumnOrName) -> Column:
    """Return the label for a priority code."""
    priority = as_column(priority)
    cases = {label: priority == code for code, label in PRIORITY_LABELS.items()}
    return first_match(cases, UNKNOWN_PRIORITY)


def health_score(
    avg_rating: ColumnOrName, positive_pct: ColumnOrName, sessions: ColumnOrName
) -> Column:
    """Compute an account's health score out of 100, to one decimal. Null metrics contribute 0."""
    components = [
        (avg_rating, RATING_POINTS),
        (positive_pct, POSITIVE_PCT_POINTS),
        (sessions, SESSION_POINTS),
    ]
    points = [
        least(coalesce(as_decimal(metric), lit(0)) * lit(weight), lit(max_points))
        for metric, (weight, max_points) in components
    ]
    return F.round(sum(points[1:], points[0]), 1).cast("double")


def health_tier(score: ColumnOrName) -> Column:
    """Return the tier for a rounded health score."""
    return label_by_threshold(score, HEALTH_TIERS, CRITICAL)


def product_sentiment(avg_rating: ColumnOrName) -> Column:
    """Return the product sentiment label for a rounded average rating."""
    return label_by_threshold(avg_rating, PRODUCT_SENTIMENTS, "Struggling")


def classify_month(profit: ColumnOrName, avg_rating: ColumnOrName) -> Column:
    """Classify a month by profitability and average customer rating."""
    is_profitable = as_column(profit) > 0
    is_loved = as_column(avg_rating) >= LOVED_RATING
    is_struggling = as_column(avg_rating) < MIXED_RATING
    cases = {
        "Growing & Loved": is_profitable & is_loved,
        "Growing but Struggling": is_profitable & is_struggling,
        "Loved but Unprofitable": ~is_profitable & is_loved,
    }
    return first_match(cases, "Needs Focus")


def speed_vs_team(days_vs_avg: Column) -> Column:
    """Classify resolution time against the peer average: negative is faster, positive slower."""
    cases = {
        "Faster than average": days_vs_avg < 0,
        "Slower than average": days_vs_avg > 0,
    }
    return first_match(cases, "On par")


def performance_tier(resolution_rate: ColumnOrName, days_vs_avg: Column) -> Column:
    """Return an assignee's tier. The top tier also requires at least peer-average speed."""
    rate = as_column(resolution_rate)
    cases = {
        "High Performer": (rate >= HIGH_PERFORMER_RATE) & (days_vs_avg <= 0),
        "On Track": rate >= ON_TRACK_RATE,
    }
    return first_match(cases, "Needs Attention")
