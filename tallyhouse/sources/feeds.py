"""Read raw tables with their change feeds applied."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.versions import merge_change_feed
from tallyhouse.sources.reader import read_sources
from tallyhouse.sources.schemas import Source


def read_with_changes(
    spark: SparkSession, source_dir: str, table: Source, feed: Source
) -> DataFrame:
    """Return the latest version of each record in `table` or `feed`, with `table`'s columns."""
    stored, changes = read_sources(spark, source_dir, table, feed)
    return merge_change_feed(
        stored, changes.select(*stored.columns, "_seq"), table.key
    ).drop("_seq")
