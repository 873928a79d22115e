"""Forecast each business unit's monthly revenue from its history and from customer sentiment.

A unit's log revenue is modelled as a company-wide common factor (the `climate` column) plus a
unit-specific level. A month's common factor is the median deviation of the units from their own
median log revenue. It is forecast from trend, seasonality and recent mean ratings, with one ridge
regression per horizon step. A unit's level is the exponentially weighted mean of its log revenue
minus the common factor.

All line-level and unit-level processing runs in Spark. Only the company-wide series, one value per
month, is fitted on the driver. Months are indexed by `month_number`. A forecast's origin is its
last observed month, and it uses all history up to and including that month.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    max_by,
    median,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tallyhouse.defaults import RUN_DATE
from tallyhouse.functions.dates import format_year_month, month_number, month_start
from tallyhouse.functions.numbers import percent
from tallyhouse.functions.rules import is_valid_rating
from tallyhouse.operators.frames import materialize
from tallyhouse.operators.versions import is_live
from tallyhouse.reports.finance import aggregate_unit_months
from tallyhouse.session import run_concurrently
from tallyhouse.sources.reader import read_sources
from tallyhouse.sources.schemas import FEEDBACK, FINANCIAL_LINES

HORIZON_MONTHS = 3
BACKTEST_ORIGINS = 12
SENTIMENT_MONTHS = 3
LEVEL_HALF_LIFE_MONTHS = 12
# The trend saturates over about this span, limiting the leverage of a line misdated by decades.
TREND_YEARS = 10

# A month is not closed if its count of reporting units is below this share of the running maximum.
# This only excludes it as a forecast origin.
MIN_COVERAGE = 0.25
# Clip monthly levels to within a factor of e of the unit's median, in case of mistyped amounts.
MAX_LOG_DEVIATION = 1.0
RIDGE_PENALTY = 0.5
# Prior standard deviation, weighted as one month, so short histories don't get too narrow intervals.
PRIOR_LOG_DEVIATION = 0.3
# Z-score for a two-sided 80% prediction interval.
INTERVAL_Z_SCORE = 1.2816


def build_revenue_history(raw_lines: DataFrame) -> DataFrame:
    """Return revenue per unit and month, excluding re-uploads. Undated lines have a null month."""
    unit_months = aggregate_unit_months(raw_lines)
    return materialize(
        unit_months.select("business_unit", "month", col("revenue").cast("double"))
    )


def collect_monthly_ratings(raw_feedback: DataFrame) -> dict[int, float]:
    """Collect the mean valid rating for each month."""
    month = month_number("feedback_date")
    valid_feedback = raw_feedback.filter(
        is_live() & is_valid_rating() & month.isNotNull()
    )
    return dict(valid_feedback.groupBy(month).avg("rating").collect())


def get_closed_months(history: DataFrame, run_date: date) -> list[int]:
    """Return the sorted months before the month of `run_date` that are valid forecast origins.

    Later months don't affect whether a month is closed, and a few misdated lines can't close one.
    """
    past = history.filter(col("month") < month_number(lit(run_date)))
    unit_counts = sorted(past.groupBy("month").count().collect())
    running_max = accumulate((count for _, count in unit_counts), max)
    return [
        month
        for (month, n), max_count in zip(unit_counts, running_max)
        if n >= MIN_COVERAGE * max_count
    ]


def forecast_common_factor(
    factor_history: Mapping[int, tuple],
    ratings: Mapping[int, float],
    origin: int,
    months_ahead: int,
) -> tuple[float, float]:
    """Return the common factor forecast for `origin + months_ahead` and its error variance.

    `factor_history` maps each past month to its factor value and unit count. The values are
    regressed on the features available `months_ahead` months earlier, weighted by unit count.
    """
    past_ratings = {
        month: rating for month, rating in sorted(ratings.items()) if month <= origin
    }
    mean_rating = np.mean(list(past_ratings.values())) if past_ratings else 0.0

    def build_features(month: int) -> list[float]:
        angle = 2 * np.pi * (month % 12) / 12
        lagged_ratings = [
            past_ratings.get(month - months_ahead - lag, mean_rating)
            for lag in range(SENTIMENT_MONTHS)
        ]
        trend = TREND_YEARS * np.tanh((month - origin) / 12 / TREND_YEARS)
        return [trend, np.sin(angle), np.cos(angle), *lagged_ratings]

    x = np.array([build_features(month) for month in sorted(factor_history)])
    y, unit_counts = np.array(
        [factor_history[month] for month in sorted(factor_history)]
    ).T
    weights = unit_counts / unit_counts.max()
    x_mean = np.average(x, axis=0, weights=unit_counts)
    x_centred = x - x_mean
    y_mean = np.average(y, weights=unit_counts)
    penalty = RIDGE_PENALTY * np.eye(x.shape[1])
    coefs = np.linalg.solve(
        x_centred.T * weights @ x_centred + penalty, x_centred.T * weights @ y
    )
    prediction = y_mean + (build_features(origin + months_ahead) - x_mean) @ coefs
    variance = np.average((y - y_mean - x_centred @ coefs) ** 2, weights=unit_counts)
    return float(prediction), float(variance)


def forecast_units(
    history: DataFrame,
    ratings: Mapping[int, float],
    origins: Sequence[int],
    horizon: int,
) -> DataFrame:
    """Forecast each unit's median revenue and 80% prediction interval from each origin.

    No data after the origin is used. Months without positive revenue are skipped, and a unit with
    no positive months gets a forecast of zero.
    """
    training_data = (
        history.withColumn("origin", explode(lit(list(origins)).cast("array<bigint>")))
        .filter(col("month") <= col("origin"))
        .withColumn("log_revenue", log("revenue"))
    )
    # Round to bound the number of distinct values that the median across units holds in memory.
    deviation = F.round(col("log_revenue") - _unit_median("log_revenue"), 3)
    common_factor = materialize(
        training_data.withColumn("distance", deviation)
        .groupBy("origin", "month")
        .agg(
            coalesce(median("distance"), lit(0.0)).alias("climate"),
            F.count("*").alias("n"),
        )
    )
    factor_forecasts = _build_factor_forecasts(common_factor, ratings, horizon)
    log_mean = col("level") + col("expected")
    margin = INTERVAL_Z_SCORE * sqrt(col("own_variance") + col("variance"))
    units = _estimate_unit_levels(
        training_data.join(common_factor, ["origin", "month"])
    ).join(factor_forecasts, "origin")
    log_amounts = {
        "forecast": log_mean,
        "low": log_mean - margin,
        "high": log_mean + margin,
    }
    amounts = {
        f"{name}_revenue": F.round(exp(value), 2) for name, value in log_amounts.items()
    }
    month = col("origin") + col("months_ahead")
    return units.withColumns({"month": month, **amounts}).fillna(0.0, list(amounts))


def score_forecasts(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute weighted absolute percentage error (WAPE) and interval coverage per horizon step.

    The naive baseline repeats each unit's last observed monthly revenue.
    """

    def wape(forecast_column: str) -> Column:
        return percent(
            F.sum(F.abs(col(forecast_column) - col("revenue"))), F.sum(F.abs("revenue"))
        )

    in_interval = col("revenue").between(col("low_revenue"), col("high_revenue"))
    return (
        forecasts.join(history, ["business_unit", "month"])
        .groupBy("months_ahead")
        .agg(
            F.count("*").alias("forecasts"),
            wape("forecast_revenue").alias("forecast_error_pct"),
            wape("last_revenue").alias("naive_error_pct"),
            percent(count_if(in_interval), F.count("*")).alias("interval_coverage_pct"),
        )
    )


def revenue_forecast(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forecast each business unit's revenue for the months after the last closed month.

    Units with no dated lines up to that month are included with null amounts.
    """
    history, ratings = _read_history(spark, source_dir)
    origins = get_closed_months(history, run_date)[-1:]
    months = [origin + step for origin in origins for step in range(1, horizon + 1)]
    unit_month_grid = (
        history.select("business_unit")
        .distinct()
        .select(
            "*", posexplode(lit(months).cast("array<bigint>")).alias("place", "month")
        )
    )
    forecasts = forecast_units(history, ratings, origins, horizon)
    return unit_month_grid.join(forecasts, ["business_unit", "month"], "left").select(
        "business_unit",
        format_year_month(month_start("month")).alias("fiscal_month"),
        (col("place") + 1).alias("months_ahead"),
        "forecast_revenue",
        "low_revenue",
        "high_revenue",
        coalesce("history_months", lit(0)).alias("history_months"),
        format_year_month(month_start("last_month")).alias("last_reported_month"),
    )


def revenue_forecast_backtest(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    horizon: int = HORIZON_MONTHS,
    origins: int = BACKTEST_ORIGINS,
) -> DataFrame:
    """Evaluate the revenue forecast with a rolling-origin backtest."""
    history, ratings = _read_history(spark, source_dir)
    origin_months = get_closed_months(history, run_date)[:-horizon][-origins:]
    return score_forecasts(
        forecast_units(history, ratings, origin_months, horizon), history
    )


def _read_history(spark: SparkSession, source_dir: str) -> list:
    lines, feedback = read_sources(spark, source_dir, FINANCIAL_LINES, FEEDBACK)
    return run_concurrently(
        spark,
        lambda: build_revenue_history(lines),
        lambda: collect_monthly_ratings(feedback),
    )


def _build_factor_forecasts(
    common_factor: DataFrame, ratings: Mapping[int, float], horizon: int
) -> DataFrame:
    series_by_origin: dict[int, dict[int, tuple]] = {}
    for origin, month, value, unit_count in common_factor.collect():
        series_by_origin.setdefault(origin, {})[month] = value, unit_count
    rows = [
        (
            origin,
            step,
            *forecast_common_factor(series_by_origin[origin], ratings, origin, step),
        )
        for origin in series_by_origin
        for step in range(1, horizon + 1)
    ]
    schema = "array<struct<origin bigint, months_ahead int, expected double, variance double>>"
    literals = array(*(struct(*map(lit, row)) for row in rows)).cast(schema)
    return common_factor.sparkSession.tvf.inline(literals)


def _estimate_unit_levels(training_data: DataFrame) -> DataFrame:
    median_level = _unit_median("level")
    clipped_level = least(
        greatest("level", median_level - MAX_LOG_DEVIATION),
        median_level + MAX_LOG_DEVIATION,
    )
    has_revenue = col("log_revenue").isNotNull()
    weight = when(
        has_revenue, F.pow(0.5, (col("origin") - col("month")) / LEVEL_HALF_LIFE_MONTHS)
    )
    prior_variance = try_divide(lit(PRIOR_LOG_DEVIATION**2), F.count("level"))
    return (
        training_data.withColumn("level", col("log_revenue") - col("climate"))
        .withColumn("level", when(has_revenue, clipped_level))
        .groupBy("business_unit", "origin")
        .agg(
            (F.sum(weight * col("level")) / F.sum(weight)).alias("level"),
            (var_pop("level") + prior_variance).alias("own_variance"),
            F.count("level").alias("history_months"),
            F.max("month").alias("last_month"),
            max_by("revenue", "month").alias("last_revenue"),
        )
    )


def _unit_median(column: str) -> Column:
    return median(column).over(Window.partitionBy("business_unit", "origin"))
