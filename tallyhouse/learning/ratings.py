"""Predict a customer's rating of a product from additive product and customer effects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from tallyhouse.defaults import TRAINING_CUTOFF
from tallyhouse.functions.rules import (
    HIGHEST_RATING,
    LOWEST_RATING,
    NEUTRAL_RATING,
    is_valid_rating,
)
from tallyhouse.learning.effects import EffectsModel
from tallyhouse.plans.catalog import compute_table
from tallyhouse.sources.warehouse import Warehouse

RATING_MODEL = EffectsModel(
    "product_rating_model",
    [["product_id"], ["customer_id"]],
    fallback=float(NEUTRAL_RATING),
)


def train_rating_model(warehouse: Warehouse, feedback: DataFrame) -> None:
    """Train on the valid ratings in `feedback`, and save the model."""
    RATING_MODEL.train(warehouse, feedback.filter(is_valid_rating()), "rating")


def predict_ratings(warehouse: Warehouse, pairs: DataFrame) -> DataFrame:
    """Add `predicted_rating`, clipped to the rating scale, to customer-product pairs."""
    clipped_rating = least(
        greatest("prediction", lit(LOWEST_RATING)), lit(HIGHEST_RATING)
    )
    predictions = RATING_MODEL.predict(warehouse, pairs)
    return predictions.withColumn("predicted_rating", clipped_rating).drop("prediction")


def product_rating_model(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on ratings before `cutoff`, and return actual and predicted ratings from then on."""
    feedback = compute_table(spark, source_dir, "clean_feedback").filter(
        is_valid_rating()
        & col("customer_id").isNotNull()
        & col("product_id").isNotNull()
    )
    is_before_cutoff = col("feedback_date") < lit(cutoff)
    warehouse = Warehouse(spark, target)
    train_rating_model(warehouse, feedback.filter(is_before_cutoff))
    return predict_ratings(warehouse, feedback.filter(~is_before_cutoff)).select(
        "feedback_row_id", "customer_id", "product_id", "rating", "predicted_rating"
    )
