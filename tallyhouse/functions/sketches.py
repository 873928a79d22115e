"""Mergeable HyperLogLog sketches for approximate distinct counts across multiple rollups."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from tallyhouse.functions import ColumnOrName, as_column

# 2^14 registers: standard error under 1%, at most 16 KB, and nearly exact at low cardinality.
SKETCH_BITS = 14


def build_distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate function: build an HLL sketch of the distinct non-null values of any type."""
    # Hash the values first because `hll_sketch_agg` supports few types and skips empty strings.
    value = as_column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)


def merge_sketches(sketch: ColumnOrName) -> Column:
    """Aggregate function: return the union of HLL sketches."""
    return hll_union_agg(sketch)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct values in an HLL sketch."""
    return hll_sketch_estimate(sketch)
