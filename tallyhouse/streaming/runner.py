"""Run Structured Streaming jobs that load incoming Parquet files into a warehouse."""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.files import Folder, scratch_scope
from tallyhouse.incremental.batches import FeedJob, open_run
from tallyhouse.session import run_concurrently
from tallyhouse.sources.reader import (
    validate_file_schemas,
    conform_to_schema,
    is_plain_parquet,
    read_source,
    stored_ddl,
)
from tallyhouse.sources.schemas import Source
from tallyhouse.sources.settings import Settings, SourceSettings
from tallyhouse.sources.warehouse import Warehouse

DEFAULT_MICRO_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob(FeedJob):
    """A job whose feeds are read as streams.

    `prepare(*streams)` combines them into one stream and may apply a stateful aggregation.
    `apply(transaction, batch)` processes each resulting micro-batch exactly once.
    """

    prepare: Callable[..., DataFrame] = lambda stream: stream


def start_stream(
    warehouse: Warehouse,
    source_dir: str,
    job: StreamJob,
    batches: int = DEFAULT_MICRO_BATCHES,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that processes available files in about `batches` micro-batches, then stops.

    If `every` is set to a trigger interval such as "1 minute", the query keeps running instead
    and processes new files on each trigger.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    checkpoint = f"streams/{job.name}/checkpoint"
    last_batch_key = f"{job.name}/batch"
    snapshot = warehouse.snapshot()
    can_resume = snapshot.folder.exists(checkpoint) and job.has_started(snapshot)
    if last_batch_key in snapshot.notes and not can_resume:
        raise FileNotFoundError(
            f"{job.name} has lost its checkpoint or a table; use a new target"
        )
    spark = warehouse.spark
    settings = Settings.of(warehouse.spark, source_dir)
    _, *opened_feeds = run_concurrently(
        spark,
        partial(open_run, warehouse, settings, job),
        *(
            partial(_open_feed_stream, warehouse, job, settings, feed, batches, every)
            for feed in job.feeds
        ),
    )
    streams, validators = zip(*opened_feeds)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        for validate_new_files in validators:
            validate_new_files()
        # Spark replays the last batch on restart. Commit its id with its rows to stay idempotent.
        with scratch_scope(), warehouse.transaction() as tx:
            if batch_id > tx.notes.get(last_batch_key, -1):
                job.apply(tx, batch)
                tx.notes[last_batch_key] = batch_id
            else:
                # Already committed, but the state store only advances if the batch is evaluated.
                batch.write.format("noop").mode("append").save()
        log.info("%s has stored batch %d", job.name, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        job.prepare(*streams)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.folder / checkpoint)
        .trigger(**trigger)
        .start()
    )


def run_stream(
    spark: SparkSession,
    source_dir: str,
    target: str | None,
    job: StreamJob,
    batches: int,
) -> Warehouse:
    """Run a job until it has caught up with its feeds."""
    warehouse = Warehouse(spark, target)
    query = start_stream(warehouse, source_dir, job, batches)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return warehouse


def _open_feed_stream(
    warehouse: Warehouse,
    job: StreamJob,
    settings: Settings,
    feed: Source,
    batches: int,
    every: str | None,
) -> tuple[DataFrame, Callable[[], None]]:
    """Return a feed's streaming DataFrame and a callback that validates new files' schemas.

    Directories and tables are read in place, so files that arrive later are picked up.
    """
    spark, source_settings = warehouse.spark, settings.locate(feed)
    source_df = read_source(spark, settings, feed)
    validated_files = set(source_df.inputFiles())

    def list_input_files() -> set[str]:
        if not source_settings.table:
            return set(
                spark.read.schema(source_df.schema)
                .parquet(source_settings.location)
                .inputFiles()
            )
        spark.catalog.refreshTable(source_settings.table)
        return set(spark.table(source_settings.table).inputFiles())

    def validate_new_files() -> None:
        if is_plain_parquet(spark, source_settings):
            new_files = list_input_files() - validated_files
            validate_file_schemas(spark, new_files, feed, source_settings)
            validated_files.update(new_files)

    if not source_settings.table and (
        export := Folder(spark, source_settings.location)
    ).is_file(""):
        size_bytes = sum(export.files("").values())
        split_dir = _split_export(
            warehouse, f"streams/{job.name}/{feed.name}", source_df, size_bytes, batches
        )
        source_settings = SourceSettings(warehouse.folder / split_dir)
        validated_files = list_input_files()
    files_per_batch = math.inf if every else max(len(validated_files) // batches, 1)
    reader = spark.readStream.options(
        maxFilesPerTrigger=min(files_per_batch, MAX_FILES_PER_BATCH),
        # By default Spark ignores files last modified over a week before the newest one.
        maxFileAge="36500d",
    )
    if source_settings.table:
        stream = reader.table(source_settings.table)
    else:
        stream = reader.schema(stored_ddl(feed, source_settings)).parquet(
            source_settings.location
        )
    return conform_to_schema(stream, feed, source_settings), validate_new_files


def _split_export(
    warehouse: Warehouse, name: str, df: DataFrame, size_bytes: int, num_files: int
) -> str:
    """Split a single-file export into multiple files on first use and return their directory.

    The file source tracks progress per file, so an unsplit export would be read in one batch.
    """
    with warehouse.transaction() as tx:
        if name not in tx.notes:
            folder = f"{name}/{uuid4().hex}"
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_files)
            )
            writer.parquet(warehouse.folder / folder)
            tx.notes[name] = {"folder": folder, "bytes": size_bytes}
        elif tx.notes[name]["bytes"] != size_bytes:
            raise ValueError(
                f"the file behind {name} has changed; land new rows as new files"
            )
    return tx.notes[name]["folder"]
