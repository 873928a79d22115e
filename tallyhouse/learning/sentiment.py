"""Classify a comment's sentiment from its text, for feedback that has no valid rating.

Naive Bayes on hashed unigrams and bigrams trains in one pass, has a fixed model size, and scores
without a shuffle. Bigrams let it distinguish "not good" from "good".
"""

from datetime import date

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    sort_array,
    when,
)

from tallyhouse.defaults import TRAINING_CUTOFF
from tallyhouse.functions.rules import NEUTRAL, is_valid_rating
from tallyhouse.functions.text import words
from tallyhouse.learning.storage import load_model, save_model
from tallyhouse.plans.catalog import compute_table
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "comment_sentiment_model"
NUM_HASH_FEATURES = 2**17
# Smoothing also applies to unused hash buckets, so the default of 1 would dominate small datasets.
SMOOTHING = 0.02


def train_sentiment_model(warehouse: Warehouse, feedback: DataFrame) -> None:
    """Train on the staged rows that have a comment and a valid rating, and save the model."""
    train_df = feedback.filter(col("has_comment") & is_valid_rating())
    (categories,) = train_df.agg(sort_array(collect_set("rating_category"))).first()
    model = None
    if len(categories) > 1:
        label = array_position(lit(categories), col("rating_category")) - 1
        labelled_df = _with_features(train_df).withColumn("label", label)
        model = NaiveBayes(smoothing=SMOOTHING).fit(labelled_df)
    save_model(warehouse, MODEL_NAME, model, categories=categories or [NEUTRAL])


def predict_sentiment(warehouse: Warehouse, comments: DataFrame) -> DataFrame:
    """Add `predicted_category` based on the `comment` column. Supports any writing system."""
    model, metadata = load_model(warehouse, MODEL_NAME, NaiveBayesModel)
    if model is None:
        return comments.withColumn("predicted_category", lit(metadata["categories"][0]))
    category = lit(metadata["categories"])[col("prediction").cast("int")]
    predictions = model.transform(_with_features(comments))
    return predictions.select(*comments.columns, category.alias("predicted_category"))


def comment_sentiment_model(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on rated comments before `cutoff` and classify the rest, even if undated or unrated."""
    comments = compute_table(spark, source_dir, "clean_feedback").filter("has_comment")
    is_training_row = is_valid_rating() & (
        col("feedback_date") < lit(cutoff)
    ).eqNullSafe(True)
    warehouse = Warehouse(spark, target)
    train_sentiment_model(warehouse, comments.filter(is_training_row))
    return predict_sentiment(warehouse, comments.filter(~is_training_row)).select(
        "feedback_row_id",
        when(is_valid_rating(), col("rating_category")).alias("actual_category"),
        "predicted_category",
    )


def _with_features(comments: DataFrame) -> DataFrame:
    tokenized_df = comments.withColumn("words", words(coalesce("comment", lit(""))))
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized_df)
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    )
    return hashing_tf.transform(
        bigrams_df.withColumn("terms", concat("words", "pairs"))
    )
