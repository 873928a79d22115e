"""Predict which active accounts will stop signing in."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, log1p, when

from tallyhouse.defaults import LAPSE_SCORING_DATE, LAPSE_TRAINING_DATE
from tallyhouse.functions.dates import days_between, utc_timestamp_literal
from tallyhouse.functions.rules import NEUTRAL_RATING, is_valid_rating
from tallyhouse.learning.storage import load_model, save_model
from tallyhouse.operators.frames import materialize_with_counts
from tallyhouse.operators.versions import is_live, is_live_account
from tallyhouse.sources.reader import read_sources
from tallyhouse.sources.schemas import ACCOUNTS, FEEDBACK, SESSIONS
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.sessions import extract_sign_ins

MODEL_NAME = "account_lapse_model"

# An account is active if it signed in within this many days before the as-of date. It lapses if it
# has no sign-in in the following window of the same length.
ACTIVE_DAYS = 90
LOOK_BACK_DAYS = (30, 90, 180)
# Smooth each account's sentiment with this many neutral ratings, so one rating has little weight.
NEUTRAL_PRIOR_RATINGS = 2
REGULARISATION = 0.02


def build_active_account_features(
    accounts: DataFrame, feedback: DataFrame, sessions: DataFrame, as_of_date: date
) -> DataFrame:
    """Build features and labels from the raw tables for live accounts active on `as_of_date`.

    The `signals` features use only activity before that date; `lapsed` is the subsequent outcome.
    """
    days_ago = col("days_ago")
    activity = (
        extract_sign_ins(sessions)
        .withColumn(
            "days_ago", days_between("signed_in_at", utc_timestamp_literal(as_of_date))
        )
        .groupBy(col("user_id").alias("account_id"))
        .agg(
            (count_if(days_ago.between(1 - ACTIVE_DAYS, 0)) == 0).alias("lapsed"),
            F.min(when(days_ago > 0, days_ago)).alias("idle_days"),
            *(
                count_if(days_ago.between(1, n)).alias(f"sign_ins_{n}d")
                for n in LOOK_BACK_DAYS
            ),
        )
        .filter(col("idle_days") <= ACTIVE_DAYS)
    )
    sentiment = F.sum(col("rating") - NEUTRAL_RATING) / (
        count("*") + NEUTRAL_PRIOR_RATINGS
    )
    rating_stats = (
        feedback.filter(
            is_live() & is_valid_rating() & (col("feedback_date") < lit(as_of_date))
        )
        .groupBy(col("customer_id").alias("account_id"))
        .agg(count("*").alias("ratings"), sentiment.alias("mood"))
    )
    count_columns = ["ratings", *(f"sign_ins_{n}d" for n in LOOK_BACK_DAYS)]
    features = array(
        col("idle_days") / ACTIVE_DAYS, col("mood"), *map(log1p, count_columns)
    )
    live_ids = accounts.filter(is_live_account()).select(col("id").alias("account_id"))
    return (
        activity.join(live_ids, "account_id", "left_semi")
        .join(rating_stats, "account_id", "left")
        .fillna({"ratings": 0, "mood": 0.0})
        .select("account_id", "lapsed", features.alias("signals"))
    )


def train_lapse_model(warehouse: Warehouse, account_features: DataFrame) -> None:
    """Fit a logistic regression on labelled account features, and save the model."""
    lapsed = col("lapsed")
    examples, class_counts = materialize_with_counts(
        account_features, lapsed=lapsed, stayed=~lapsed
    )
    model = None
    if all(class_counts.values()):
        labelled = _with_features(examples).withColumn("label", lapsed.cast("double"))
        model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(labelled)
    base_rate = (class_counts["lapsed"] + 1) / (sum(class_counts.values()) + 2)
    save_model(warehouse, MODEL_NAME, model, base_rate=base_rate)


def predict_lapses(warehouse: Warehouse, account_features: DataFrame) -> DataFrame:
    """Add `lapse_probability` to the account features using the saved model."""
    model, metadata = load_model(warehouse, MODEL_NAME, LogisticRegressionModel)
    if model is None:
        return account_features.withColumn(
            "lapse_probability", lit(metadata["base_rate"])
        )
    probability = vector_to_array(col("probability"))[1].alias("lapse_probability")
    return model.transform(_with_features(account_features)).select(
        *account_features.columns, probability
    )


def account_lapse_model(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    train_on: date = LAPSE_TRAINING_DATE,
    score_on: date = LAPSE_SCORING_DATE,
) -> DataFrame:
    """Train on the accounts active on `train_on`, and score those active on `score_on`."""
    if (score_on - train_on).days < ACTIVE_DAYS:
        raise ValueError(
            f"outcomes are only known {ACTIVE_DAYS} days after the training date"
        )
    sources = read_sources(spark, source_dir, ACCOUNTS, FEEDBACK, SESSIONS)
    warehouse = Warehouse(spark, target)
    train_lapse_model(warehouse, build_active_account_features(*sources, train_on))
    return predict_lapses(
        warehouse, build_active_account_features(*sources, score_on)
    ).drop("signals")


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("signals")))
