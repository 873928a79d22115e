"""Finance reports: year-to-date totals, deduplicated totals and revenue-rating correlation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    lit,
    regexp_extract,
    row_number,
    sequence,
    stddev_pop,
    struct,
    substring_index,
    to_date,
    trunc,
    try_divide,
    when,
    year,
)

from tallyhouse.functions import prevent_filter_pushdown
from tallyhouse.functions.dates import format_year_month, month_number, month_start
from tallyhouse.functions.numbers import sum_money, percent
from tallyhouse.marts.finance import summarise_monthly_sentiment
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.versions import get_latest_records
from tallyhouse.plans.catalog import compute_table, compute_tables
from tallyhouse.sources.reader import read_source
from tallyhouse.sources.schemas import FINANCIAL_LINES
from tallyhouse.staging.financials import prepare_revenue_lines

MAX_LAG_MONTHS = 3

# The deduplication key, and the ordering columns that decide which duplicate is kept.
IDENTITY = ("id", "place")
PRECEDENCE = ("_synced", "_file", "_line")

# The business unit is the name of the file's parent folder.
UNIT_FOLDER_PATTERN = r"([^/]*)/[^/]*\z"


def compute_year_to_date_totals(lines: DataFrame) -> DataFrame:
    """Aggregate staged lines by day, with running totals that reset each January."""
    ytd_window = Window.partitionBy("fiscal_year").orderBy("report_date")
    return (
        lines.withColumn("report_date", prevent_filter_pushdown(col("report_date")))
        .filter(col("report_date").isNotNull())
        .groupBy("report_date")
        .agg(
            year("report_date").alias("fiscal_year"),
            sum_money("revenue").alias("total_revenue"),
            sum_money("profit").alias("total_profit"),
        )
        .withColumn("ytd_revenue", F.sum("total_revenue").over(ytd_window))
        .withColumn("ytd_profit", F.sum("total_profit").over(ytd_window))
        .withColumn("ytd_margin_pct", percent("ytd_profit", "ytd_revenue", 2))
    )


def deduplicate_lines(raw_lines: DataFrame) -> DataFrame:
    """Deduplicate valid revenue lines by `id`, keeping the most recently synced."""
    return get_latest_records(_with_line_identity(raw_lines), IDENTITY, PRECEDENCE)


def aggregate_without_reuploads(raw_lines: DataFrame) -> DataFrame:
    """Compute monthly totals from each line's latest version, alongside superseded totals.

    Lines are first reduced to one row per key and month, which keeps the ranking window small
    regardless of how often a line was uploaded.
    """
    lines = _with_line_identity(raw_lines).withColumn(
        "month", trunc("report_date", "month")
    )
    aggregates = [count("*").alias("copies"), sum_money("revenue").alias("all_revenue")]
    dedup_window = Window.partitionBy(*IDENTITY).orderBy(*map(desc, PRECEDENCE))
    ranked = get_latest_records(
        lines, [*IDENTITY, "month"], PRECEDENCE, aggregates
    ).withColumn("kept", row_number().over(dedup_window) == 1)

    def sum_latest(column: str) -> Column:
        return sum_money(when(col("kept"), col(column)))

    monthly_totals = ranked.groupBy(col("month").alias("fiscal_month")).agg(
        count_if("kept").alias("kept_lines"),
        (F.sum("copies") - count_if("kept")).alias("superseded_lines"),
        sum_latest("revenue").alias("monthly_revenue"),
        sum_latest("expenses").alias("monthly_expenses"),
        (sum_latest("revenue") - sum_latest("expenses")).alias("monthly_profit"),
        (F.sum("all_revenue") - sum_latest("revenue")).alias("superseded_revenue"),
    )
    return monthly_totals.withColumn("fiscal_month", format_year_month("fiscal_month"))


def aggregate_unit_months(raw_lines: DataFrame) -> DataFrame:
    """Sum deduplicated revenue and expenses by business unit and `month_number`."""
    business_unit = regexp_extract(
        substring_index("_file", "/", -2), UNIT_FOLDER_PATTERN, 1
    )
    return (
        deduplicate_lines(raw_lines)
        .groupBy(
            business_unit.alias("business_unit"),
            month_number("report_date").alias("month"),
        )
        .agg(
            sum_money("revenue").alias("revenue"),
            sum_money("expenses").alias("expenses"),
        )
    )


def compare_unit_months(monthly_totals: DataFrame) -> DataFrame:
    """Compare each unit's month with its previous reported month and count the months skipped.

    A unit's undated amounts appear in a null-month row that is excluded from comparisons.
    """
    unit_window = Window.partitionBy("business_unit", col("month").isNull()).orderBy(
        "month"
    )
    profit = col("revenue") - col("expenses")
    prev_revenue = F.lag("revenue").over(unit_window)
    return monthly_totals.select(
        "business_unit",
        format_year_month(month_start("month")).alias("fiscal_month"),
        "revenue",
        "expenses",
        profit.alias("profit"),
        percent(profit, "revenue", 2).alias("profit_margin_pct"),
        (col("month") - F.lag("month").over(unit_window) - 1).alias("months_skipped"),
        percent(col("revenue") - prev_revenue, prev_revenue, 2).alias(
            "revenue_growth_pct"
        ),
    )


def correlate_with_lags(
    lines: DataFrame, feedback: DataFrame, longest_lag: int
) -> DataFrame:
    """Compute the correlation and regression slope of monthly revenue on rating at each lag."""
    lags = sequence(lit(0), lit(longest_lag))
    lag = explode(lags).alias("lag_months")
    revenues = (
        lines.groupBy(month_number("report_date").alias("month"))
        .agg(sum_money("revenue").alias("revenue"))
        .select("*", lag)
    )
    ratings = (
        summarise_monthly_sentiment(feedback)
        .select("fiscal_month", col("monthly_avg_rating").alias("rating"), lag)
        .withColumn("month", month_number(to_date("fiscal_month")) + col("lag_months"))
    )
    # Subtracting the minimum changes neither statistic and limits precision loss on large totals.
    shifted_revenue = col("revenue") - F.min("revenue").over(
        Window.partitionBy("lag_months")
    )
    pairs = (
        union_all([revenues, ratings])
        .groupBy("lag_months", "month")
        .agg(F.max("rating").alias("rating"), F.max("revenue").alias("revenue"))
        .dropna()
        .withColumn("revenue", shifted_revenue)
    )

    def stddev_or_null(column: str) -> Column:
        # Floating-point variance can be nonzero for a constant column; min vs. max is exact.
        return when(F.min(column) < F.max(column), stddev_pop(column))

    covariance = covar_pop("rating", "revenue")
    all_lags = lines.sparkSession.tvf.explode(lags).toDF("lag_months")
    return (
        union_all([pairs, all_lags])
        .groupBy("lag_months")
        .agg(
            count("month").alias("month_pairs"),
            try_divide(
                covariance, stddev_or_null("rating") * stddev_or_null("revenue")
            ).alias("correlation"),
            try_divide(covariance, stddev_or_null("rating") ** 2).alias(
                "revenue_per_star"
            ),
        )
    )


def financial_year_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily revenue and profit, with year-to-date totals and margin."""
    return compute_year_to_date_totals(
        compute_table(spark, source_dir, "clean_financials")
    )


def finance_without_reuploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report deduplicated monthly totals and the revenue overstated by re-uploads."""
    return aggregate_without_reuploads(read_source(spark, source_dir, FINANCIAL_LINES))


def unit_monthly_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly revenue, profit and growth per business unit from deduplicated lines."""
    return compare_unit_months(
        aggregate_unit_months(read_source(spark, source_dir, FINANCIAL_LINES))
    )


def revenue_sentiment_correlation(
    spark: SparkSession, source_dir: str, longest_lag: int = MAX_LAG_MONTHS
) -> DataFrame:
    """Correlate monthly revenue with customer ratings from the same and earlier months."""
    lines, feedback = compute_tables(
        spark, source_dir, "clean_financials", "clean_feedback"
    )
    return correlate_with_lags(lines, feedback, longest_lag)


def _with_line_identity(raw_lines: DataFrame) -> DataFrame:
    """Return valid revenue lines with their `IDENTITY` key. Lines with a null id are unique."""
    fallback_key = when(col("id").isNull(), struct("_file", "_line")).alias("place")
    value_columns = "report_date", "revenue", "expenses"
    return prepare_revenue_lines(raw_lines).select(
        "id", fallback_key, *PRECEDENCE, *value_columns
    )
