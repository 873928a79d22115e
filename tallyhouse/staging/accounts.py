"""Stage CRM accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, trim

from tallyhouse.functions.dates import days_between, utc_timestamp_literal
from tallyhouse.operators.versions import is_live_account, merge_change_feed
from tallyhouse.sources.reader import read_sources
from tallyhouse.sources.schemas import ACCOUNT_CHANGES, ACCOUNTS

# Values of the CRM's free-text "active" field that are treated as true.
ACTIVE_FLAG_VALUES = ("yes", "true")


def stage_accounts(accounts: DataFrame, run_date: date) -> DataFrame:
    """Stage non-deleted accounts with their age as of `run_date`.

    Columns missing from the raw table are filled with typed nulls to keep the output schema stable.
    """
    return accounts.filter(is_live_account()).select(
        col("id").alias("account_id"),
        col("name").alias("account_name"),
        col("type").alias("account_type"),
        "owner_id",
        col("parent_id").alias("parent_account_id"),
        "industry",
        "annual_revenue",
        "number_of_employees",
        _null_column("year_started", "int"),
        "billing_city",
        "billing_state",
        "billing_country",
        "billing_postal_code",
        "phone",
        "website",
        "account_source",
        _null_column("rating"),
        _null_column("currency_iso_code"),
        _null_column("customer_priority"),
        _null_column("sla_tier"),
        _null_column("sla_serial_number"),
        _null_column("sla_expiration_date", "date"),
        _null_column("upsell_opportunity", "boolean"),
        _null_column("number_of_locations", "int"),
        lit(False).alias("is_active"),
        days_between("created_date", utc_timestamp_literal(run_date)).alias(
            "account_age_days"
        ),
        col("created_date").alias("created_at"),
        col("last_modified_date").alias("last_modified_at"),
        col("last_activity_date").cast("timestamp_ntz").alias("last_activity_date"),
        "last_viewed_date",
        col("_synced").alias("synced_at"),
    )


def fill_custom_fields(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each non-deleted account's latest custom fields, which only the change feed has."""
    custom_fields = ["rating", "sla_c", "customer_priority_c", "active_c"]
    changes = changes.select(
        "id", *custom_fields, "is_deleted", "_deleted", "_synced", "_seq"
    )
    is_active = lower(trim("active_c")).isin(*ACTIVE_FLAG_VALUES)
    current_df = merge_change_feed(accounts, changes, ACCOUNTS.key).filter(
        is_live_account()
    )
    return current_df.select(
        col("id").alias("account_id"),
        "rating",
        col("sla_c").alias("sla_tier"),
        col("customer_priority_c").alias("customer_priority"),
        is_active.eqNullSafe(True).alias("is_active"),
        col("_seq").isNotNull().alias("fields_synced"),
    )


def account_custom_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's rating, SLA tier, priority and active flag, where synced."""
    return fill_custom_fields(
        *read_sources(spark, source_dir, ACCOUNTS, ACCOUNT_CHANGES)
    )


def _null_column(name: str, dtype: str = "string") -> Column:
    return lit(None).cast(dtype).alias(name)
