"""Cluster accounts by satisfaction and engagement, as a data-driven alternative to fixed tiers."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyhouse.operators.frames import materialize, materialize_with_counts
from tallyhouse.plans.catalog import compute_table
from tallyhouse.session import run_concurrently

DEFAULT_NUM_SEGMENTS = 5
NUM_RANDOM_STARTS = 3
FEATURE_COLUMNS = ("avg_rating", "total_feedback_count", "active_session_count")


def segment_customers(
    customers: DataFrame, segments: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Assign each rated account in the customer mart a k-means `segment`; 0 is the least satisfied.

    The features are the mean rating and the two log-transformed counts, all standardised. Many
    accounts have identical features, so the model is fit on distinct points weighted by count.
    """
    rated_df = materialize(
        customers.dropna(subset="avg_rating").select("account_id", *FEATURE_COLUMNS)
    )
    points, counts = materialize_with_counts(
        rated_df.groupBy(*FEATURE_COLUMNS).count(), points=lit(True)
    )
    if counts["points"] < 2:
        return rated_df.withColumn("segment", lit(0))
    feature_cols = [col(FEATURE_COLUMNS[0]), *map(log1p, FEATURE_COLUMNS[1:])]
    features = array_to_vector(array(*_standardise_features(rated_df, feature_cols)))
    model = _fit_best_kmeans(points.withColumn("features", features), segments)
    centroid_ratings = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_rating = sorted(
        range(len(centroid_ratings)), key=centroid_ratings.__getitem__
    )
    segment = (array_position(lit(clusters_by_rating), col("prediction")) - 1).cast(
        "int"
    )
    predictions = model.transform(rated_df.withColumn("features", features))
    return predictions.select(*rated_df.columns, segment.alias("segment"))


def customer_segments(
    spark: SparkSession, source_dir: str, segments: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Return each account that has given a rating, with its segment."""
    return segment_customers(compute_table(spark, source_dir, "customer_360"), segments)


def _fit_best_kmeans(points: DataFrame, segments: int) -> KMeansModel:
    """Fit k-means from several random initialisations and return the lowest-cost model.

    The default initialisation favours distant points and can waste a cluster on a single outlier.
    """
    estimators = [
        KMeans(
            k=segments,
            weightCol="count",
            initMode="random",
            maxIter=100,
            tol=0.01,
            seed=seed,
        )
        for seed in range(NUM_RANDOM_STARTS)
    ]
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _standardise_features(df: DataFrame, feature_cols: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over `df`. Constant features become 0."""
    stats = [struct(avg(c), stddev_pop(c), F.min(c) < F.max(c)) for c in feature_cols]
    return [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(
            feature_cols, df.agg(*stats).first()
        )
    ]
