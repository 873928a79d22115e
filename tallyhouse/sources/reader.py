"""Read raw sources from their configured locations using their declared schemas."""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.files import Folder, path_of
from tallyhouse.functions.dates import to_utc_ntz
from tallyhouse.session import run_concurrently
from tallyhouse.sources.names import describe_table
from tallyhouse.sources.schemas import Source
from tallyhouse.sources.settings import Settings, SourceSettings

FOOTERS_PER_TASK = 500
# Partition columns are encoded in directory names rather than stored in the files.
PARTITION_COLUMN_PATTERN = re.compile(r"/([^/=]+)=[^/]*(?=/)")


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns from its declared schema."""


def read_source(
    spark: SparkSession,
    source_dir: str | Settings,
    source: Source,
    with_secrets: bool = False,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read the declared columns of a source, optionally from specific `files` only.

    Undeclared columns are ignored. Raises `MissingColumnsError` if any file lacks a declared one.
    """
    settings = Settings.of(spark, source_dir).locate(source)
    if settings.table:
        df = spark.table(settings.table)
        _require_columns(df.columns, source, settings, settings.table)
    else:
        reader = spark.read.schema(stored_ddl(source, settings, with_secrets))
        if files and not Folder(spark, settings.location).is_file(""):
            reader = reader.option("basePath", settings.location)
        df = reader.parquet(*([settings.location] if files is None else files))
    if is_plain_parquet(spark, settings):
        validate_file_schemas(spark, df.inputFiles(), source, settings)
    return conform_to_schema(df, source, settings, with_secrets)


def read_sources(
    spark: SparkSession, source_dir: str | Settings, *sources: Source
) -> list[DataFrame]:
    """Read several sources concurrently so their file listings and schema checks overlap."""
    return run_concurrently(
        spark, *(partial(read_source, spark, source_dir, source) for source in sources)
    )


def stored_ddl(
    source: Source, settings: SourceSettings, with_secrets: bool = False
) -> str:
    """Return the read schema as a DDL string, using the source's physical column names."""
    columns = source.readable_columns(with_secrets)
    return ", ".join(
        f"`{settings.own_name(name)}` {dtype}" for name, dtype in columns.items()
    )


def conform_to_schema(
    df: DataFrame, source: Source, settings: SourceSettings, with_secrets: bool = False
) -> DataFrame:
    """Rename and cast a table or stream to the declared schema. Zoned timestamps become UTC."""
    columns = source.readable_columns(with_secrets)
    if df.dtypes == list(columns.items()):
        return df
    tz_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {name: to_utc_ntz(f"`{name}`") for name in tz_columns}
    ).select(
        *(
            col(f"`{settings.own_name(name)}`").cast(dtype).alias(name)
            for name, dtype in columns.items()
        )
    )


def is_plain_parquet(spark: SparkSession, settings: SourceSettings) -> bool:
    """Return whether a source maps directly to Parquet files, unlike a view or another format."""
    return (
        not settings.table
        or describe_table(spark, settings.table).get("Provider", "").lower()
        == "parquet"
    )


def validate_file_schemas(
    spark: SparkSession, uris: Collection[str], source: Source, settings: SourceSettings
) -> None:
    """Raise if any file is missing a declared column, which Spark would silently read as null.

    Executors check the Parquet footers with PyArrow. Spark then rechecks the files that did not
    pass, including those on file systems that only Spark can access.
    """
    required_columns = {settings.own_name(name).lower() for name in source.columns}

    def has_required_columns(uri: str) -> bool:
        try:
            fs, path = FileSystem.from_uri(uri)
            names = pq.read_schema(
                path, filesystem=fs
            ).names + PARTITION_COLUMN_PATTERN.findall(path)
            return required_columns <= {name.lower() for name in names}
        except (OSError, pa.ArrowException):
            return False

    def find_unverified_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                [not has_required_columns(uri) for uri in batch["uri"].to_pylist()]
            )

    if len(uris) > 1:
        uris_df = spark.createDataFrame(pa.table({"uri": list(uris)}))
        coalesced_df = uris_df.coalesce(len(uris) // FOOTERS_PER_TASK + 1)
        uris = [
            uri
            for (uri,) in coalesced_df.mapInArrow(
                find_unverified_files, uris_df.schema
            ).collect()
        ]
    for path in map(path_of, uris):
        columns = spark.read.parquet(path).columns + PARTITION_COLUMN_PATTERN.findall(
            path
        )
        _require_columns(columns, source, settings, path)


def _require_columns(
    columns: Iterable[str], source: Source, settings: SourceSettings, location: str
) -> None:
    present = {name.lower() for name in columns}
    missing = [
        name
        for name in map(settings.own_name, source.columns)
        if name.lower() not in present
    ]
    if missing:
        raise MissingColumnsError(
            f"{source.name} lacks {', '.join(missing)} in {location}"
        )
