"""Run vectorised code in Spark tasks, on Arrow batches of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use roughly 30x the memory of the input text.
MAX_BATCH_BYTES = 3 << 20

Columns = Mapping[str, Iterable]


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each partition, passed as an iterator of small, non-empty batches."""
    arrow_schema = _prepare_workers_and_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(
            chunk for batch in batches for chunk in _split_oversized_batch(batch)
        ):
            yield from pa.table(columns, arrow_schema).to_batches()
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(run, schema)


def map_batches(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like `map_partitions`, but apply `transform` to each batch independently."""
    return map_partitions(df, lambda batches: map(transform, batches), schema)


def map_groups(
    df: DataFrame,
    group_cols: list[str],
    transform: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each group as one table. The caller must ensure groups are small."""
    arrow_schema = _prepare_workers_and_schema(df.sparkSession, schema)
    return df.groupBy(*group_cols).applyInArrow(
        lambda group: pa.table(transform(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    group_cols: list[str],
    transform: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames and transform each pair of groups."""
    arrow_schema = _prepare_workers_and_schema(left.sparkSession, schema)
    # Re-alias the columns to avoid ambiguous key references when both DataFrames share lineage.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(*group_cols) for df in (left, right)
    )
    cogrouped = left_grouped.cogroup(right_grouped)
    return cogrouped.applyInArrow(
        lambda a, b: pa.table(transform(a, b), arrow_schema), schema
    )


def map_column(
    spark: SparkSession,
    column: Column,
    transform: Callable[[pa.Array], Columns],
    schema: str,
) -> Column:
    """Apply `transform` to small batches of `column` and return the result as a struct column."""
    arrow_schema = _prepare_workers_and_schema(spark, schema)

    def run(values: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(transform(chunk), arrow_schema)
            for chunk in _split_oversized_batch(values)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return arrow_udf(run, StructType.fromDDL(schema))(column)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from `offsets` and flat `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of a list array. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0)
    return sizes_to_offsets(np.asarray(sizes)), np.asarray(pc.list_flatten(lists))


def get_string_buffer(strings: pa.Array) -> pa.Buffer:
    """Return the concatenated UTF-8 bytes of all strings."""
    return pc.binary_join(to_list_array([0, len(strings)], strings), "")[0].as_buffer()


def to_string_array(offsets: np.ndarray, data_buffer: pa.Buffer) -> pa.Array:
    """Build an Arrow string array from `offsets` into a UTF-8 buffer."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(len(offsets) - 1, offsets_buffer, data_buffer)


def _split_oversized_batch(batch: pa.RecordBatch | pa.Array) -> Iterator:
    if len(batch) > 1 and batch.nbytes > MAX_BATCH_BYTES:
        yield from _split_oversized_batch(batch.slice(0, len(batch) // 2))
        yield from _split_oversized_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


def _prepare_workers_and_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """Make a source checkout importable on Python workers, and convert `schema` to Arrow."""
    worker_env = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, root])
    return to_arrow_schema(StructType.fromDDL(schema))
