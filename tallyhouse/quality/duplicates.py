"""Detect companies and people that appear in the sources under multiple ids or names.

The marts match ids and names exactly, so each variant gets its own row with only part of the
activity. Duplicates are matched on a normalized key, never by pairwise comparison.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, min_by, regexp_replace, struct

from tallyhouse.functions import prevent_filter_pushdown
from tallyhouse.functions.text import blank_to_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import is_live, is_live_account
from tallyhouse.plans.catalog import compute_table
from tallyhouse.sources.reader import read_sources
from tallyhouse.sources.schemas import ACCOUNTS, FEEDBACK

# Stripped from company names so that matching ignores whitespace and punctuation.
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]+"
# Matches a URL's scheme, "www." prefix and path, which are stripped to get the host name.
URL_NON_HOST_PATTERN = r"\A(https?://)?(www\.)?|/.*"


def match_duplicates_to_originals(
    df: DataFrame, match_key: Column, sort_key: Column
) -> DataFrame:
    """Return rows that share a non-null `match_key` with a row that has a lower `sort_key`.

    `sort_key` must be unique. The `original` struct holds the first row for each match key.
    """
    row_struct = struct(*df.columns)
    keyed = df.withColumn("form", prevent_filter_pushdown(match_key)).filter(
        col("form").isNotNull()
    )
    originals = (
        keyed.groupBy("form")
        .agg(min_by(row_struct, sort_key).alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    matched = lookup_join(keyed, originals, ["form"])
    return matched.filter(row_struct != col("original")).drop("form", "copies")


def find_duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Find staged accounts duplicating an earlier name, and compare website and city if known."""
    normalized = accounts.select(
        "account_id",
        "account_name",
        "created_at",
        blank_to_null(
            regexp_replace(_normalize_text("website"), URL_NON_HOST_PATTERN, "")
        ).alias("host"),
        _normalize_text("billing_city").alias("city"),
    )
    name_key = blank_to_null(
        regexp_replace(lower("account_name"), NON_ALPHANUMERIC_PATTERN, "")
    )
    earliest_first = struct(col("created_at").isNull(), "created_at", "account_id")
    return match_duplicates_to_originals(normalized, name_key, earliest_first).select(
        "account_id",
        "account_name",
        col("original.account_id").alias("original_account_id"),
        (col("host") == col("original.host")).alias("same_website"),
        (col("city") == col("original.city")).alias("same_city"),
    )


def find_assignee_variants(issues: DataFrame) -> DataFrame:
    """Find assignee names that differ from a more frequent one only in case or space padding."""
    spelling_counts = issues.groupBy("assignee").agg(count("*").alias("issues"))
    most_frequent_first = struct(-col("issues"), "assignee")
    return match_duplicates_to_originals(
        spelling_counts, _normalize_text("assignee"), most_frequent_first
    ).select(
        "assignee",
        "issues",
        col("original.assignee").alias("usual_spelling"),
        col("original.issues").alias("usual_spelling_issues"),
    )


def find_mistyped_customers(feedback: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Find customer ids that match exactly one live account after trimming and lowercasing.

    An id that exactly matches any account, even a deleted one, is not considered mistyped.
    """
    unmatched_ids = (
        feedback.groupBy("customer_id")
        .agg(count("*").alias("feedback_rows"))
        .join(
            raw_accounts.select(col("id").alias("customer_id")),
            "customer_id",
            "left_anti",
        )
    )
    unambiguous_accounts = (
        raw_accounts.filter(is_live_account())
        .groupBy(_normalize_text("id").alias("form"))
        .agg(F.min("id").alias("account_id"), count("*").alias("accounts"))
        .filter(col("accounts") == 1)
    )
    return unmatched_ids.join(
        unambiguous_accounts, _normalize_text("customer_id") == col("form")
    ).select("customer_id", "account_id", "feedback_rows")


def duplicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report likely duplicate accounts, each with the earlier account to merge it into."""
    return find_duplicate_accounts(compute_table(spark, source_dir, "clean_accounts"))


def assignee_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report name variants that count as extra assignees in the engineering mart and its mean."""
    return find_assignee_variants(compute_table(spark, source_dir, "clean_issues"))


def mistyped_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report mistyped ids whose feedback the customer mart drops, with the intended account."""
    feedback, accounts = read_sources(spark, source_dir, FEEDBACK, ACCOUNTS)
    return find_mistyped_customers(feedback.filter(is_live()), accounts)


def _normalize_text(column: str) -> Column:
    return lower(blank_to_null(column))
