"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# The operators' internal column names, added to test inputs to catch name collisions.
CLASHING_COLUMNS = """
    block chunk count digest document found hash key order payload place region removed score slice
    start token_ids toxic whole words
""".split()


def random_words(seed: int, count: int) -> list[str]:
    """Generate random lowercase words with few duplicates."""
    rng = random.Random(seed)
    letters = "aeioubdgklmnrst"
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def wrap_words(words: list[str], per_line: int = 9) -> str:
    """Join words into text with `per_line` words per line."""
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, len(words), per_line)
    )


def tokenize_on_whitespace(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (5, None),
    (6, ""),
    (7, " \t\r\n\x0b\x0c \n"),
    (-(2**63), "one"),
    (2**63 - 1, "Ünï 商事 \U0001f600 é \x00\x1c\x85  İ <|endoftext|> It's 42!!"),
    (8, wrap_words(random_words(1, 40_000))),
    (9, "x" * 20_000),
    *[(10, wrap_words(random_words(2, 45)))] * 2,
    (11, wrap_words(random_words(2, 45))),
    (12, wrap_words(random_words(3, 30))),
    (12, wrap_words(random_words(4, 30))),
    (None, wrap_words(random_words(5, 30))),
    (None, None),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a three-partition DataFrame with the given columns plus `CLASHING_COLUMNS`."""
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], data_type)
        for i, (name, data_type) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.nulls(len(rows), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(
        pa.table(columns | extra_columns | columns)
    ).repartition(3)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def read_sample_column(folder: str, table_name: str, column: str) -> dict:
    """Read a sample table column into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))
