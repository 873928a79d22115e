"""Predict an issue's resolution time in days from its type, priority, size, project and assignee.

Durations are skewed and the effects are multiplicative, so the model is additive in log space. It
therefore predicts a typical duration rather than a mean inflated by a few long-running outliers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1, floor, greatest, lit, log1p, log2, when

from tallyhouse.defaults import TRAINING_CUTOFF
from tallyhouse.functions.dates import utc_timestamp_literal
from tallyhouse.learning.effects import EffectsModel
from tallyhouse.plans.catalog import compute_table
from tallyhouse.sources.warehouse import Warehouse

RESOLUTION_MODEL = EffectsModel(
    "resolution_time_model",
    [["issue_type_id", "priority_id"], ["size_class"], ["project_id"], ["assignee"]],
    fallback=0.0,
)


def with_actual_days(issues: DataFrame) -> DataFrame:
    """Add `actual_days` to staged issues; null if open, or if resolved before being created."""
    has_valid_dates = col("resolved_at") >= col("created_at")
    return issues.withColumn(
        "actual_days", when(has_valid_dates, col("days_to_resolve"))
    )


def train_resolution_model(warehouse: Warehouse, issues: DataFrame) -> None:
    """Train the model on resolved staged issues and save it to the warehouse."""
    train_df = with_actual_days(_with_size_class(issues)).filter(
        col("actual_days").isNotNull()
    )
    RESOLUTION_MODEL.train(
        warehouse, train_df.withColumn("label", log1p("actual_days")), "label"
    )


def predict_resolution_time(warehouse: Warehouse, issues: DataFrame) -> DataFrame:
    """Add a non-null, non-negative `predicted_days` column to staged issues."""
    predictions = RESOLUTION_MODEL.predict(warehouse, _with_size_class(issues))
    days = greatest(expm1("prediction"), lit(0.0))
    return predictions.select(*issues.columns, days.alias("predicted_days"))


def resolution_time_model(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on issues resolved before `cutoff` and score those created on or after it."""
    issues = compute_table(spark, source_dir, "clean_issues")
    warehouse = Warehouse(spark, target)
    train_resolution_model(
        warehouse, issues.filter(col("resolved_at") < utc_timestamp_literal(cutoff))
    )
    holdout_df = with_actual_days(
        issues.filter(col("created_at") >= utc_timestamp_literal(cutoff))
    )
    predictions = predict_resolution_time(warehouse, holdout_df)
    return predictions.select("issue_id", "actual_days", "predicted_days")


def _with_size_class(issues: DataFrame) -> DataFrame:
    """Add `size_class`, the log2 bucket of the original estimate; null if there is no estimate."""
    return issues.withColumn("size_class", floor(log2("original_estimate_hours")))
