"""A directory of plain Parquet tables that any tool can read, plus job metadata.

    <target>/tables/<table>/*.parquet
    <target>/notes/    metadata: schemas, each job's last batch, and the last build's outcome
    <target>/work/     in-progress writes, and replaced files from earlier runs

A transaction commits its tables and metadata together (see `swap`). A table updated by key is
hash-partitioned on that key, and an update rewrites only the affected partitions. The partition ID
is encoded in the file name, so readers see no partition column.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.files import Folder, create_scratch_dir
from tallyhouse.operators.frames import materialize
from tallyhouse.operators.joins import lookup_join, filter_by_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources.names import register_external_table
from tallyhouse.sources.swap import Swap, settled

TABLES, NOTES, WORK = "tables", "notes", "work"
DATABASE_METADATA_KEY = "database"

PARTITION_BYTES_SETTING = "spark.tallyhouse.partitionBytes"
DEFAULT_PARTITION_BYTES = 32 << 20
# Repartition a table once its average partition exceeds the target size by this factor.
MAX_GROWTH_FACTOR = 4
PARTITION_COLUMN = "key_partition"
# Updating an unpartitioned table also compacts it if it has more than this many files.
MAX_SMALL_FILES = 8


class NotStoredError(LookupError):
    """Raised when a required table, model or build record has not been stored."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the schema, the ID of the last full write, and the partitioning."""

    schema: dict
    version: str
    key: list[str] = field(default_factory=list)
    partitions: int = 1

    @property
    def fields(self) -> StructType:
        """The schema as a `StructType`."""
        return StructType.fromJson(self.schema)

    def partition(self) -> Column:
        """Return an expression that hashes the key columns to a partition ID."""
        key_columns = [col(name).cast(self.fields[name].dataType) for name in self.key]
        return pmod(xxhash64(*key_columns), lit(self.partitions))


class Snapshot:
    """A point-in-time view of a warehouse's tables and metadata."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark, self.folder = spark, folder
        with settled(folder, WORK):
            files = folder.files(NOTES)
            metadata = (
                json.loads(folder.read_text(*files))
                if files
                else {TABLES: {}, NOTES: {}}
            )
        self.tables = {
            name: StoredTable(**table) for name, table in metadata[TABLES].items()
        }
        self.notes = metadata[NOTES]

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally keeping only rows that match the distinct rows of `matching`.

        Partitions are pruned if `matching` includes the table's key columns. As with any Parquet
        scan, the result is valid only until the table next changes.
        """
        table = self.table(name)
        if matching is None:
            return self._scan(table, self._whole(name))
        files = self._files_holding(name, matching)
        return filter_by_keys(
            self._scan(table, self._whole(name) if files is None else files), matching
        )

    def table(self, name: str) -> StoredTable:
        """Return a table's metadata, or raise `NotStoredError` if it does not exist."""
        if name not in self.tables:
            raise NotStoredError(f"{name} is not stored in {self.folder.path}")
        return self.tables[name]

    def _whole(self, name: str) -> list[str]:
        return [f"{TABLES}/{name}"]

    def _files(self, name: str) -> dict[str, int]:
        return self._data_files(f"{TABLES}/{name}")

    def _data_files(self, folder: str) -> dict[str, int]:
        file_sizes = self.folder.files(folder)
        return {
            file: size for file, size in file_sizes.items() if file.endswith(".parquet")
        }

    def _files_holding(self, name: str, keys: DataFrame) -> list[str] | None:
        """Return the partition files for `keys`, or None if the table isn't partitioned by them."""
        table = self.table(name)
        if table.partitions == 1 or not set(table.key) <= set(keys.columns):
            return None
        partition_ids = {
            str(partition_id)
            for (partition_id,) in keys.select(table.partition()).distinct().collect()
        }
        return [
            file
            for file in self._files(name)
            if _basename(file).partition("-")[0] in partition_ids
        ]

    def _scan(self, table: StoredTable, paths: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(table.fields).parquet(
            *(self.folder / path for path in paths)
        )
        return df if df.columns == table.fields.names else df.select(table.fields.names)


class Transaction(Snapshot):
    """A set of writes committed together. DataFrames it reads are valid only until it ends."""

    def __init__(self, spark: SparkSession, folder: Folder, swap: Swap):
        super().__init__(spark, folder)
        self._swap, self._notes_before = swap, dict(self.notes)
        # Staging directories of replaced tables (None if dropped), and files of updated tables.
        self._replaced: dict[str, str | None] = {}
        self._updated: dict[str, dict[str, int]] = {}
        self._postponed: dict[str, tuple[DataFrame, DataFrame]] = {}

    def table(self, name: str) -> StoredTable:
        """Flush any deferred update to a table, then return its metadata."""
        if name in self._postponed:
            self._write_update(name, *self._postponed.pop(name))
        return super().table(name)

    def create(self, name: str, ddl: str) -> None:
        """Create an empty table."""
        self.replace(name, self.spark.read.schema(ddl).parquet())

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored rows."""
        self._start_over(name, self._swap.write(df))
        self.tables[name] = StoredTable(df.schema.toNullable().jsonValue(), uuid4().hex)
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Run `replace` on several tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.replace, *item) for item in tables.items())
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows without rewriting existing files, and return the new rows as stored."""
        table = self.tables[name] = replace(self.table(name), key=[], partitions=1)
        staging_dir = self._swap.write(df.to(table.fields))
        self._updated[name] = self._files(name) | self._data_files(staging_dir)
        return self._scan(table, [staging_dir])

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Update or insert rows by `key`, which must be unique in `df`.

        Returns the materialized input, including any columns that are not in the table.
        """
        df = materialize(df)
        self.replace_keys(name, df.select(*key), df)
        return df

    def replace_keys(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        """Delete all rows matching the distinct `keys` (null-safe) and insert `df` in their place.

        Only the affected partitions are rewritten, unless this is the first update by this key or
        the table needs repartitioning. The write is deferred until the table is next accessed or
        committed, so that all tables in a batch are written concurrently.
        """
        self._postponed[name] = keys, df.to(self.table(name).fields)

    def partition(self, name: str, key: Sequence[str]) -> None:
        """Hash-partition a large table by `key` so that key lookups can prune partitions."""
        table = self._sized(name, key)
        if table != self.tables[name] and table.partitions > 1:
            self._rewrite(name, table, list(self._files(name)), self.read(name))

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        if self.tables.pop(name, None):
            self._start_over(name, None)

    def commit(self) -> None:
        """Commit changed tables and metadata, preserving changes from concurrent transactions."""
        run_concurrently(
            self.spark, *(partial(self.table, name) for name in self._postponed)
        )
        changed = self._replaced.keys() | self._updated.keys()
        if not changed and self.notes == self._notes_before:
            return
        steps = [step for name in changed for step in self._steps(name)]
        with settled(self.folder, WORK):
            latest = Snapshot(self.spark, self.folder)
            original_notes = self._notes_before.items()
            tables = {
                name: table
                for name, table in latest.tables.items()
                if name not in changed
            }
            tables |= {name: self.tables[name] for name in changed & self.tables.keys()}
            notes = latest.notes | dict(
                item for item in self.notes.items() if item not in original_notes
            )
            metadata = {
                TABLES: {name: asdict(table) for name, table in tables.items()},
                NOTES: notes,
            }
            self._swap.commit([*steps, (self._swap.write_json(metadata), NOTES)])
        if database := notes.get(DATABASE_METADATA_KEY):
            for name in tables.keys() & changed:
                path = self.folder / f"{TABLES}/{name}"
                register_external_table(
                    self.spark, f"{database}.{name}", path, tables[name].fields
                )

    def _steps(self, name: str) -> list[tuple[str | None, str]]:
        table_dir = f"{TABLES}/{name}"
        if name not in self._updated:
            return [(self._replaced[name], table_dir)]
        old_files = self._data_files(table_dir)
        new_files = self._updated[name]
        removals = [(None, file) for file in old_files if file not in new_files]
        return removals + [
            (file, f"{table_dir}/{_basename(file)}")
            for file in new_files
            if file not in old_files
        ]

    def _whole(self, name: str) -> list[str]:
        if name in self._updated:
            return list(self._updated[name])
        return [self._replaced.get(name) or f"{TABLES}/{name}"]

    def _files(self, name: str) -> dict[str, int]:
        return self._updated.get(name) or self._data_files(*self._whole(name))

    def _write_update(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        table = self._sized(name, keys.columns)
        affected_files = (
            self._files_holding(name, keys) if table == self.tables[name] else None
        )
        affected_files = (
            list(self._files(name)) if affected_files is None else affected_files
        )
        existing_df = self._scan(table, affected_files)
        unchanged_df = lookup_join(
            existing_df, keys, table.key, "left_anti", match_nulls=True
        )
        self._rewrite(name, table, affected_files, unchanged_df.union(df))

    def _start_over(self, name: str, staging_dir: str | None) -> None:
        self._replaced[name] = staging_dir
        self._updated.pop(name, None)
        self._postponed.pop(name, None)

    def _sized(self, name: str, key: Sequence[str]) -> StoredTable:
        """Return table metadata keyed by `key`, with a partition count suited to the table size."""
        table = self.table(name)
        target_bytes = int(
            self.spark.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES))
        )
        num_partitions = max(
            math.ceil(sum(self._files(name).values()) / target_bytes), 1
        )
        if (
            table.key == list(key)
            and num_partitions <= MAX_GROWTH_FACTOR * table.partitions
        ):
            return table
        return replace(table, key=list(key), partitions=num_partitions)

    def _rewrite(
        self, name: str, table: StoredTable, replaced_files: list[str], df: DataFrame
    ) -> None:
        files = dict(self._files(name))
        for file in replaced_files:
            del files[file]
        if table.partitions > 1:
            partitioned_df = df.withColumn(PARTITION_COLUMN, table.partition()).hint(
                "rebalance", PARTITION_COLUMN
            )
            staging_dir = self._swap.write(partitioned_df, [PARTITION_COLUMN])
            for file, size in self._data_files(staging_dir).items():
                flattened_path = (
                    f"{staging_dir}/{file.rpartition('=')[2].replace('/', '-')}"
                )
                self.folder.move(file, flattened_path)
                files[flattened_path] = size
        if table.partitions == 1 or not files:
            # This writes a file even when there are no rows, so other tools can infer the schema.
            table = replace(table, partitions=1)
            output_df = (
                df.hint("rebalance") if len(replaced_files) > MAX_SMALL_FILES else df
            )
            files |= self._data_files(self._swap.write(output_df))
        self.tables[name], self._updated[name] = table, files


class Warehouse:
    """A directory of stored tables. Uses a new scratch directory if `target` is omitted.

    Only one application may write at a time, with at most one transaction writing to each table.
    """

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, target or create_scratch_dir(spark, "warehouse"))
        self.path = self.folder.path

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current warehouse state."""
        return Snapshot(self.spark, self.folder)

    def has(self, name: str) -> bool:
        """Return whether a table exists."""
        return name in self.snapshot().tables

    def read(self, name: str) -> DataFrame:
        """Read a table from the current snapshot."""
        return self.snapshot().read(name)

    def location(self, name: str) -> str:
        """Return a table's directory path, which is stable across writes."""
        return self.folder / f"{TABLES}/{name}"

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes and metadata together, or discard them if it raises."""
        with Swap(self.folder, WORK) as swap:
            transaction = Transaction(self.spark, self.folder, swap)
            yield transaction
            transaction.commit()

    def expose(self, database: str) -> None:
        """Register all current and future tables in the catalog as `<database>.<table>`."""
        with self.transaction() as tx:
            tx.notes[DATABASE_METADATA_KEY] = database
        for name, table in tx.tables.items():
            register_external_table(
                self.spark, f"{database}.{name}", self.location(name), table.fields
            )

    def stale_folders(self) -> list[str]:
        """List directories of replaced files and aborted writes, deletable once no job is running."""
        with settled(self.folder, WORK):
            return [
                self.folder / f"{WORK}/{name}" for name in self.folder.children(WORK)
            ]


def _basename(file: str) -> str:
    return file.rpartition("/")[2]
