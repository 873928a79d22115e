"""Helpers for building small test sources and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat, lit, raise_error

from tallyhouse.sources.schemas import MONEY, SOURCES, TIME, Source
from tallyhouse.sources.settings import source_name
from tallyhouse.sql_definitions import definitions, standalone_sql

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    TIME: pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
}
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": TIME}
DEFAULT_SYNC_TIMES = {"_synced": datetime(2024, 2, 1), "_landed": datetime(2024, 3, 15)}
MAX_CONCURRENT_CHECKS = 8


def make_arrow_table(source: Source, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table for a source. Omitted columns are null, except for sync timestamps."""
    rows = list(rows)
    assert all(row.keys() <= source.columns.keys() for row in rows), "undeclared column"
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in source.columns.items()]
    )
    return pa.Table.from_pylist(
        [DEFAULT_SYNC_TIMES | dict(row) for row in rows], schema
    )


def make_source_df(spark: SparkSession, source: Source, *rows: Mapping) -> DataFrame:
    """Build a DataFrame from `rows` with the source's schema."""
    return spark.createDataFrame(
        make_arrow_table(source, rows), source.ddl(with_secrets=True)
    )


def write_sources(folder: Path, **source_rows: Iterable[Mapping]) -> str:
    """Write one Parquet file per source. Sources not in `source_rows` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, source in SOURCES.items():
        pq.write_table(
            make_arrow_table(source, source_rows.get(name, [])),
            folder / source_name(source),
        )
    return str(folder)


def append_source_files(folder: Path, **source_rows: Iterable[Mapping]) -> str:
    """Add a Parquet file to the landing directory of each given source."""
    for name in source_rows:
        landing_dir = folder / source_name(SOURCES[name])
        landing_dir.mkdir(parents=True, exist_ok=True)
        temp_file = landing_dir / ".draft"
        pq.write_table(make_arrow_table(SOURCES[name], source_rows[name]), temp_file)
        temp_file.rename(
            landing_dir / f"{len(list(landing_dir.iterdir())):03d}.parquet"
        )
    return str(folder)


def with_failing_task(df: DataFrame) -> DataFrame:
    """Add a partition to `df` whose task fails while the other partitions are being written."""
    error = raise_error(concat(lit("made-up fault "), "id")).cast(df.schema[0].dataType)
    failing_df = df.sparkSession.range(0, 1, 1, 1).select(error.alias(df.columns[0]))
    return df.unionByName(failing_df, allowMissingColumns=True)


def get_reference_sql(job: str) -> str | None:
    """Return a job's reference SQL, if any. Streaming jobs use the SQL of their output table."""
    name = (
        "feedback_change_log"
        if job == "stream_clean_feedback"
        else job.removeprefix("stream_")
    )
    return standalone_sql(name) if name in definitions() else None


def run_sql(
    source_dir: str | Path, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the sources with DuckDB and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        return (
            list(zip(result.columns, (SPARK_TYPES.get(t, t) for t in dtypes))),
            result.fetchall(),
        )


def assert_matches_sql(actual_df: DataFrame, source_dir: str | Path, sql: str) -> None:
    """Assert that column names, order and types match the query, as do the rows in any order."""
    expected_dtypes, expected_rows = run_sql(source_dir, sql)
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert equal rows in any order. Doubles use a tolerance, since summation order varies."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian products, nested loop joins or Python UDFs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


@contextmanager
def only_scalable_writes() -> Iterator[None]:
    """Require a scalable plan for every Parquet write in the block, including intermediate ones."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


def read_stored_text(folder: str | Path) -> str:
    """Return all Parquet values and raw file contents under `folder` as one string."""
    files = [path for path in Path(folder).rglob("*") if path.is_file()]
    return " ".join(
        str(
            pq.ParquetFile(path).read().to_pydict() if path.suffix == ".parquet" else ""
        )
        + path.read_bytes().decode("latin-1")
        for path in files
    )


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[Callable[..., None]]:
    """Submit `check(**params)` for every selected test that uses the calling fixture.

    A small Spark job leaves most cores idle, so this runs several at a time. Each test then waits
    for its own result by calling the fixture's value with its parameters.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [item.callspec.params for item in tests]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CHECKS)
    futures = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)


def _sort_key(row: tuple) -> list:
    rounded = [
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    ]
    return [(value is None, value) for value in rounded]


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-10, abs_tol=1e-10)
    return ours == theirs
