"""Detect hot keys, which have too many rows for one task.

Adaptive query execution splits skewed partitions for a plain join, but not for a window or a join
adjacent to an aggregation. Operators that must handle skew use this module to detect hot keys and
split them explicitly.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, xxhash64

HOT_KEY_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 500_000

# Expected number of sampled rows for a key exactly at the threshold.
SAMPLED_ROWS_PER_HOT_KEY = 200
# Only the most frequent keys are collected. Any other key has under 1/2,000 of the rows.
MAX_HOT_KEYS = 2_000
# A few salt buckets per shuffle partition even out the hash distribution; more would not help.
SALT_BUCKETS_PER_PARTITION = 4
MIN_BYTES_PER_ROW = 4

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HotKeys:
    """A predicate matching rows with a hot key, and the salt bucket count the largest key needs."""

    condition: Column
    pieces: int


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> HotKeys | None:
    """Return the hot keys in `df`, including null keys, or None if there are none.

    Key frequencies are estimated from a small sample, which is skipped if `df` is too small to
    contain a hot key. The estimate only affects how work is partitioned, never query results.
    """
    conf = df.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    if _estimated_bytes(df) < threshold * MIN_BYTES_PER_ROW:
        return None
    key_hash = xxhash64(*key_cols)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    top_keys = (
        df.sample(fraction, seed=0)
        .groupBy(key_hash.alias("fingerprint"))
        .agg((count("*") / (fraction * threshold)).alias("tasks"))
        .filter(col("tasks") > 1)
        .orderBy(desc("tasks"))
        .take(MAX_HOT_KEYS)
    )
    if not top_keys:
        return None
    log.info("splitting %d hot values of %s", len(top_keys), ", ".join(key_cols))
    is_hot = key_hash.isin([row.fingerprint for row in top_keys])
    max_salt_buckets = SALT_BUCKETS_PER_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    return HotKeys(is_hot, min(math.ceil(top_keys[0].tasks), max_salt_buckets))


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether `df` fits Spark's broadcast threshold, in which case skew is not a concern."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the inputs to `df` from Spark's plan statistics."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. PySpark has no public accessor for it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
