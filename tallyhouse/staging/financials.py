"""Stage finance spreadsheet lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from tallyhouse.functions.dates import format_year_month, parse_date
from tallyhouse.functions.numbers import percent
from tallyhouse.operators.versions import is_live
from tallyhouse.sources.schemas import MONEY


def prepare_revenue_lines(lines: DataFrame) -> DataFrame:
    """Keep non-deleted raw lines with non-null revenue, parse `report_date` and add `profit`.

    Lines with an unparseable date are kept with a null date. Missing expenses default to 0.
    """
    return (
        lines.filter(is_live() & col("revenue").isNotNull())
        .withColumn("report_date", parse_date("report_date"))
        .withColumn("expenses", coalesce("expenses", lit(0).cast(MONEY)))
        .withColumn("profit", col("revenue") - col("expenses"))
    )


def stage_financials(lines: DataFrame) -> DataFrame:
    """Stage revenue lines with fiscal month, profit and margin. Re-uploads are not deduplicated."""
    return prepare_revenue_lines(lines).select(
        concat("_file", lit("::"), col("_line").cast("string")).alias("report_line_id"),
        col("_file").alias("source_file"),
        "report_date",
        format_year_month("report_date").alias("fiscal_month"),
        "revenue",
        "expenses",
        "profit",
        percent("profit", "revenue", 2).alias("profit_margin_pct"),
        (col("profit") > 0).alias("is_profitable"),
        col("_synced").alias("synced_at"),
    )
