"""Validate the hand-maintained feedback sheet and quarantine invalid rows with failure reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from tallyhouse.files import scratch_scope
from tallyhouse.functions.rules import is_valid_rating
from tallyhouse.functions.text import blank_to_null
from tallyhouse.operators.frames import materialize
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import is_live, is_live_account
from tallyhouse.sources.reader import read_sources
from tallyhouse.sources.schemas import ACCOUNTS, FEEDBACK
from tallyhouse.sources.warehouse import Warehouse

ACCEPTED = "accepted_feedback"
QUARANTINE = "feedback_quarantine"
RULES = ("bad_customer", "bad_product", "bad_rating", "bad_date")


def flag_feedback(feedback: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return live raw feedback with a non-null violation flag for each rule in `RULES`."""
    customers = accounts.filter(is_live_account()).select(
        col("id").alias("customer_id"), lit(True).alias("known")
    )
    is_valid_date = col("feedback_date") <= col("_synced").cast("date")
    return lookup_join(
        feedback.filter(is_live()), customers, ["customer_id"], "left"
    ).select(
        *feedback.columns,
        col("known").isNull().alias("bad_customer"),
        blank_to_null("product_id").isNull().alias("bad_product"),
        (~is_valid_rating()).alias("bad_rating"),
        (~is_valid_date.eqNullSafe(True)).alias("bad_date"),
    )


def feedback_quarantine(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write accepted and quarantined feedback, and return each invalid row's violation flags."""
    feedback, accounts = read_sources(spark, source_dir, FEEDBACK, ACCOUNTS)
    warehouse = Warehouse(spark, target)
    is_invalid = greatest(*RULES)
    with scratch_scope(), warehouse.transaction() as tx:
        flagged = materialize(flag_feedback(feedback, accounts))
        accepted = flagged.filter(~is_invalid).drop(*RULES)
        tx.replace_all({ACCEPTED: accepted, QUARANTINE: flagged.filter(is_invalid)})
    return warehouse.read(QUARANTINE).select(
        col("_row").alias("feedback_row_id"), *RULES
    )
