"""Apply change feeds to a warehouse in batches, ordered by arrival time."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_millis

from tallyhouse.files import scratch_scope
from tallyhouse.functions.dates import utc_timestamp_literal
from tallyhouse.operators.frames import with_literal_columns, union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.reader import read_source, read_sources
from tallyhouse.sources.schemas import Source
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.warehouse import Snapshot, Warehouse

DEFAULT_BATCHES = 2
FILES_SCHEMA = "feed string, path string, bytes bigint, modified_millis bigint"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedJob:
    """A job that incrementally updates warehouse tables from change feeds.

    `start(transaction, *raw_tables)` performs the one-time initial load, and every run begins with
    `begin_run(transaction, *fixed_tables)`. `apply(transaction, *rows)` then receives one batch per
    feed. It must be idempotent, ignoring record versions it has already processed.
    """

    name: str
    raw_tables: Sequence[Source]
    feeds: Sequence[Source]
    start: Callable[..., object]
    apply: Callable[..., object]
    fixed_tables: Sequence[Source] = ()
    begin_run: Callable[..., object] = lambda tx: None

    @property
    def files_table(self) -> str:
        """Name of the table that tracks fully processed feed files."""
        return f"{self.name}_files"

    def has_started(self, snapshot: Snapshot) -> bool:
        """Return whether the job's tables exist and no other writer (e.g. a build) replaced any."""
        expected_versions = snapshot.notes.get(f"{self.name}/started")
        versions = {name: table.version for name, table in snapshot.tables.items()}
        return (
            expected_versions is not None
            and expected_versions.items() <= versions.items()
        )


def open_run(warehouse: Warehouse, source_dir: str, job: FeedJob) -> None:
    """Run the job's initial load if needed, then its `begin_run` hook, in a single commit."""
    spark = warehouse.spark
    note_key = f"{job.name}/started"
    with scratch_scope(), warehouse.transaction() as tx:
        prior_tables = dict(tx.tables)
        if not job.has_started(tx):
            tx.drop(job.files_table)
            job.start(tx, *read_sources(spark, source_dir, *job.raw_tables))
        job.begin_run(tx, *read_sources(spark, source_dir, *job.fixed_tables))
        tx.notes[note_key] = tx.notes.get(note_key, {}) | {
            name: table.version
            for name, table in tx.tables.items()
            if table != prior_tables.get(name)
        }


def run_in_batches(
    spark: SparkSession, source_dir: str, target: str | None, job: FeedJob, batches: int
) -> Warehouse:
    """Apply unprocessed feed files in batches that span equal intervals of `_landed` time.

    Each batch is one commit, and the last also marks the files as processed. Late-arriving files
    are picked up regardless of their `_landed` values, and modified files are reprocessed. Feeds
    backed by catalog tables have no files to track, so they are read in full on every run.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    warehouse = Warehouse(spark, target)
    new_files, feeds = _read_new_files(
        warehouse.snapshot(), Settings.of(spark, source_dir), job
    )
    _, boundaries = run_concurrently(
        spark,
        partial(open_run, warehouse, source_dir, job),
        partial(_compute_batch_boundaries, feeds, batches),
    )

    is_pending = lit(True)
    for batch_end in boundaries:
        in_batch = is_pending & (col("_landed") <= utc_timestamp_literal(batch_end))
        with scratch_scope(), warehouse.transaction() as tx:
            tasks = [
                partial(
                    job.apply,
                    tx,
                    *(df.filter(in_batch).drop("_landed") for df in feeds),
                )
            ]
            if batch_end == boundaries[-1]:
                write_fn = tx.append if job.files_table in tx.tables else tx.replace
                tasks.append(partial(write_fn, job.files_table, new_files))
            run_concurrently(spark, *tasks)
        log.info("%s has applied what landed up to %s", job.name, batch_end)
        is_pending = col("_landed") > utc_timestamp_literal(batch_end)
    return warehouse


def _read_new_files(
    snapshot: Snapshot, settings: Settings, job: FeedJob
) -> tuple[DataFrame, list]:
    """Return the metadata of all unprocessed files, and one DataFrame of their rows per feed."""
    spark = snapshot.spark
    locations = {feed.name: settings.locate(feed) for feed in job.feeds}
    listings = [spark.read.schema(FILES_SCHEMA).parquet()]
    for name, feed_location in locations.items():
        if not feed_location.table:
            listing = spark.read.format("binaryFile").load(feed_location.location)
            metadata = listing.select("path", "length", unix_millis("modificationTime"))
            listings.append(
                with_literal_columns(metadata, feed=name).toDF(*listings[0].columns)
            )
    feed_files = union_all(listings)
    if job.has_started(snapshot) and job.files_table in snapshot.tables:
        feed_files = feed_files.join(
            snapshot.read(job.files_table), feed_files.columns, "left_anti"
        )
    # Safe to collect: one small row per new file, which the driver needs anyway to plan the scan.
    new_files = feed_files.toArrow()

    def read_feed(feed: Source) -> DataFrame:
        paths = [
            file["path"] for file in new_files.to_pylist() if file["feed"] == feed.name
        ]
        return read_source(spark, settings, feed, files=paths)

    feed_dfs = run_concurrently(
        spark, *(partial(read_feed, feed) for feed in job.feeds)
    )
    return spark.createDataFrame(new_files, FILES_SCHEMA).coalesce(1), feed_dfs


def _compute_batch_boundaries(
    feeds: Sequence[DataFrame], batches: int
) -> list[datetime]:
    """Split the feeds' `_landed` range into equal intervals and return their upper bounds."""
    landed_times = union_all(df.select("_landed") for df in feeds)
    start, end = landed_times.agg(F.min("_landed"), F.max("_landed")).first()
    if start is None:
        return []
    return sorted({start + (end - start) * n // batches for n in range(1, batches + 1)})
