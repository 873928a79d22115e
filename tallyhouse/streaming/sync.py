"""Monitor the change feeds: hourly event volume, deletions and sync lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from tallyhouse.functions.dates import hour_start, seconds_between
from tallyhouse.functions.numbers import ratio
from tallyhouse.incremental.state import compute_updated_totals, insert_if_absent
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.versions import is_live
from tallyhouse.sources.schemas import CHANGE_FEEDS
from tallyhouse.sources.warehouse import Transaction
from tallyhouse.streaming.runner import DEFAULT_MICRO_BATCHES, StreamJob, run_stream

SYNC_LAG = "sync_lag"
COUNTED_DELIVERIES = "sync_lag_deliveries"
SYNC_LAG_SCHEMA = """
    feed string, hour_start timestamp_ntz, deliveries bigint, tombstones bigint,
    max_loaded_at timestamp_ntz, max_lag_seconds bigint, avg_lag_seconds double,
    total_lag_seconds decimal(38,0)
"""


def start_sync_lag(tx: Transaction) -> None:
    """Create the empty sync lag and deduplication tables."""
    tx.create(SYNC_LAG, SYNC_LAG_SCHEMA)
    tx.create(COUNTED_DELIVERIES, "feed string, _seq bigint")


def all_deliveries(*feeds: DataFrame) -> DataFrame:
    """Union the sync metadata columns of the four change feeds into one stream."""
    return union_all(
        df.select(
            lit(feed.name).alias("feed"), "_seq", "_synced", "_deleted", "_landed"
        )
        for feed, df in zip(CHANGE_FEEDS, feeds, strict=True)
    )


def update_sync_lag(tx: Transaction, deliveries: DataFrame) -> None:
    """Add previously unseen change events to the metrics for their feed and arrival hour."""
    new_events = insert_if_absent(tx, COUNTED_DELIVERIES, deliveries, ["feed", "_seq"])
    lag = seconds_between("_synced", "_landed")
    increments = new_events.groupBy(
        "feed", hour_start("_landed").alias("hour_start")
    ).agg(
        count("*").alias("deliveries"),
        count_if(~is_live()).alias("tombstones"),
        F.max("_synced").alias("max_loaded_at"),
        F.max(lag).alias("max_lag_seconds"),
        F.sum(lag.cast("decimal(38,0)")).alias("total_lag_seconds"),
    )
    key = ["feed", "hour_start"]
    totals = compute_updated_totals(
        tx, SYNC_LAG, increments, key, ["max_loaded_at", "max_lag_seconds"]
    )
    mean_lag = ratio("total_lag_seconds", "deliveries")
    tx.upsert(SYNC_LAG, totals.withColumn("avg_lag_seconds", mean_lag), key)


SYNC_LAG_STREAM = StreamJob(
    "stream_sync_lag",
    raw_tables=[],
    feeds=[feed.only() for feed in CHANGE_FEEDS],
    start=start_sync_lag,
    prepare=all_deliveries,
    apply=update_sync_lag,
)


def stream_sync_lag(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Maintain event counts, deletion counts and sync lag per feed and arrival hour."""
    warehouse = run_stream(spark, source_dir, target, SYNC_LAG_STREAM, batches)
    return warehouse.read(SYNC_LAG).drop("total_lag_seconds")
