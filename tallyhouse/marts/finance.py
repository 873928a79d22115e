"""The finance marts: results per period, and monthly results joined with customer sentiment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, trunc, try_divide

from tallyhouse.functions.dates import format_year_month
from tallyhouse.functions.numbers import sum_money, percent
from tallyhouse.functions.rules import classify_month
from tallyhouse.operators.ratings import build_rating_profile
from tallyhouse.operators.sequences import (
    assign_slices,
    with_previous,
    with_running_totals,
)

# Financial overview columns that depend only on the period's own line items.
PERIOD_COLUMNS = (
    "report_date",
    "fiscal_month",
    "source_file",
    "total_revenue",
    "total_expenses",
    "total_profit",
    "profit_margin_pct",
    "line_count",
    "any_profitable_lines",
)
PERIOD_ORDER = ("undated", "report_date", "source_file")


def aggregate_periods(lines: DataFrame) -> DataFrame:
    """Aggregate staged line items by period, defined as a report date and source file."""
    totals = lines.groupBy("report_date", "source_file").agg(
        sum_money("revenue").alias("total_revenue"),
        sum_money("expenses").alias("total_expenses"),
        count("*").alias("line_count"),
        bool_or("is_profitable").alias("any_profitable_lines"),
    )
    return (
        totals.withColumn("fiscal_month", format_year_month("report_date"))
        .withColumn("total_profit", col("total_revenue") - col("total_expenses"))
        .withColumn("profit_margin_pct", percent("total_profit", "total_revenue", 2))
        .select(*PERIOD_COLUMNS)
    )


def compare_periods(periods: DataFrame) -> DataFrame:
    """Add period-over-period changes and running totals through each report date.

    Periods are ordered by date (nulls last), then by file. This ordering is global and the table
    grows with the number of files, so it is processed in slices rather than a single partition.
    """
    periods = periods.withColumn("undated", col("report_date").isNull())
    sliced = assign_slices(periods, [], PERIOD_ORDER)
    cumulative = with_running_totals(
        sliced,
        "report_date",
        cumulative_revenue="total_revenue",
        cumulative_profit="total_profit",
    )
    revenue_delta = col("total_revenue") - col("previous.total_revenue")
    return with_previous(
        cumulative, [], PERIOD_ORDER, ["total_revenue", "total_profit"]
    ).select(
        *PERIOD_COLUMNS,
        col("previous.total_revenue").alias("prev_period_revenue"),
        col("previous.total_profit").alias("prev_period_profit"),
        revenue_delta.alias("revenue_delta"),
        percent(revenue_delta, "previous.total_revenue", 2).alias("revenue_growth_pct"),
        (col("total_profit") - col("previous.total_profit")).alias("profit_delta"),
        "cumulative_revenue",
        "cumulative_profit",
    )


def summarise_finances(lines: DataFrame) -> DataFrame:
    """Build the financial overview from staged line items: one row per report date and file."""
    return compare_periods(aggregate_periods(lines))


def summarise_monthly_finances(periods: DataFrame) -> DataFrame:
    """Roll up dated periods by month. Periods are weighted equally in the average margin."""
    margin = col("profit_margin_pct")
    avg_margin = try_divide(
        F.sum(margin.cast("decimal(28,2)")).cast("double"), count(margin)
    )
    return (
        periods.filter(col("fiscal_month").isNotNull())
        .groupBy("fiscal_month")
        .agg(
            F.sum("total_revenue").alias("monthly_revenue"),
            F.sum("total_expenses").alias("monthly_expenses"),
            F.sum("total_profit").alias("monthly_profit"),
            avg_margin.alias("avg_profit_margin_pct"),
        )
    )


def summarise_monthly_sentiment(feedback: DataFrame) -> DataFrame:
    """Aggregate the volume and sentiment of dated feedback by month. Supports streaming input."""
    dated_feedback = feedback.filter(col("feedback_date").isNotNull())
    return build_rating_profile(
        dated_feedback, [trunc("feedback_date", "month").alias("month")]
    ).select(
        format_year_month("month").alias("fiscal_month"),
        col("reviews").alias("monthly_feedback_count"),
        col("avg_rating").alias("monthly_avg_rating"),
        col("positive").alias("monthly_positive_count"),
        col("negative").alias("monthly_negative_count"),
        col("positive_pct").alias("monthly_positive_pct"),
    )


def compare_revenue_with_sentiment(
    periods: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Full outer join monthly finances and sentiment. Columns from a missing side are null."""
    return (
        summarise_monthly_finances(periods)
        .join(summarise_monthly_sentiment(feedback), "fiscal_month", "full")
        .withColumn(
            "month_signal", classify_month("monthly_profit", "monthly_avg_rating")
        )
    )
