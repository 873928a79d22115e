"""Parse the text of uploaded finance spreadsheets into typed rows.

The format is comma-separated without quoting. Spark's CSV reader is unsuitable: it provides no line
numbers, and it rounds or accepts amounts such as `1.005` and `1e3` that must be rejected.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    when,
)

from tallyhouse.functions import prevent_filter_pushdown
from tallyhouse.functions.rules import first_match
from tallyhouse.functions.text import blank_to_null
from tallyhouse.sources.schemas import FINANCIAL_LINES, MONEY

UPLOAD_COLUMNS = {
    "id": "string",
    "report_date": "string",
    "revenue": MONEY,
    "expenses": MONEY,
}

# An optional minus, up to 16 digits and up to two decimals: exactly what the money type holds.
AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"

OK = "ok"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_AMOUNT = "bad_amount"


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into a raw finance row with `status` and `text`.

    `_line` is 1-based and counts the header. The four fields are null unless the status is `OK`.
    """
    exploded_lines = posexplode(split("content", "\n")).alias("at", "raw")
    lines = (
        uploads.select("_file", "_modified", "_synced", exploded_lines)
        .filter((col("at") > 0) & ~col("raw").isin("", "\r"))
        .withColumn("text", regexp_replace("raw", r"\r\z", ""))
        .withColumn("fields", split("text", ","))
    )
    fields = {
        name: blank_to_null(get("fields", i)) for i, name in enumerate(UPLOAD_COLUMNS)
    }
    error_conditions = {
        WRONG_FIELD_COUNT: size("fields") != len(UPLOAD_COLUMNS),
        BAD_AMOUNT: ~col("revenue").rlike(AMOUNT_PATTERN)
        | ~col("expenses").rlike(AMOUNT_PATTERN),
    }
    typed_columns = {
        name: when(col("status") == OK, col(name).try_cast(dtype))
        for name, dtype in UPLOAD_COLUMNS.items()
    }
    return (
        lines.withColumns(fields)
        .withColumn(
            "status", prevent_filter_pushdown(first_match(error_conditions, OK))
        )
        .withColumns(
            {
                **typed_columns,
                "_line": col("at").cast("bigint") + 1,
                "_deleted": lit(False),
            }
        )
        .select(*FINANCIAL_LINES.columns, "status", "text")
    )


def parse_valid_lines(uploads: DataFrame) -> DataFrame:
    """Parse uploads and return only the valid lines, in the schema of the raw finance table."""
    return (
        parse_uploads(uploads)
        .filter(col("status") == OK)
        .select(*FINANCIAL_LINES.columns)
    )
