"""Checks on the raw tables: freshness, volume, keys, referential integrity and column profiles."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    least,
    lit,
    percentile,
    row_number,
    sqrt,
    struct,
    when,
)

from tallyhouse.defaults import REFRESH_DATE, RUN_DATE
from tallyhouse.functions.dates import utc_timestamp_literal, seconds_between
from tallyhouse.functions.rules import first_match
from tallyhouse.functions.sketches import estimate_distinct_count, build_distinct_sketch
from tallyhouse.operators.calendars import fill_missing_days
from tallyhouse.operators.checks import profile_key
from tallyhouse.operators.frames import with_literal_columns, union_all
from tallyhouse.operators.versions import is_live, is_live_account
from tallyhouse.sources.reader import read_sources
from tallyhouse.sources.schemas import (
    ACCOUNTS,
    CHANGE_FEEDS,
    FEEDBACK,
    FINANCE_UPLOADS,
    FINANCIAL_LINES,
    ISSUES,
    RAW_TABLES,
    SESSIONS,
)

# Columns that the source systems use as identifiers, in addition to each table's primary key.
BUSINESS_KEYS = {
    FEEDBACK.name: "feedback_id",
    ISSUES.name: "key",
    FINANCIAL_LINES.name: "id",
}

# Daily volume is anomalous if it differs from the baseline by more than this factor and, to rule
# out random noise, by at least this many Poisson standard deviations.
VOLUME_FACTOR, VOLUME_DEVIATIONS = 3, 3
# The level is a rolling median over up to four weeks. It counts as sustained after a week of data.
LEVEL_DAYS, SUSTAINED_DAYS = 28, 7


def measure_freshness(
    sources: Mapping[str, DataFrame],
    checked_at: date | datetime,
    loaded_at_col: str = "_synced",
) -> DataFrame:
    """Return each source's latest load time, including tombstones, and its age in whole seconds."""
    latest_loads = union_all(
        with_literal_columns(
            df.agg(F.max(loaded_at_col).alias("max_loaded_at")), source=name
        )
        for name, df in sources.items()
    )
    return latest_loads.withColumn(
        "age_seconds",
        seconds_between("max_loaded_at", utc_timestamp_literal(checked_at)),
    )


def measure_volume(sources: Mapping[str, DataFrame], run_date: date) -> DataFrame:
    """Count row versions synced per source and day through `run_date`, and flag anomalies.

    A day is `high` relative to the peak sustained rolling median so far, and `low` relative to
    `usual_rows`, the peak since the source last recovered from a low-volume period. Low days can't
    reduce that baseline, so an outage stays flagged for its whole duration, while a source that
    syncs in monthly bursts causes no false alerts. A source with no rows gets one `empty` day.
    """
    sync_events = union_all(
        df.select(
            lit(name).alias("source"), col("_synced").cast("date").alias("sync_date")
        )
        for name, df in sources.items()
    ).withColumn("synced_rows", lit(1))
    run_date_rows = sync_events.sparkSession.tvf.explode(lit(list(sources))).select(
        "*", lit(run_date)
    )
    daily_counts = (
        sync_events.union(run_date_rows.select("*", lit(0)))
        .groupBy("source", "sync_date")
        .agg(F.sum("synced_rows").alias("synced_rows"))
    )
    source_window = Window.partitionBy("source").orderBy("sync_date")
    rolling_median = percentile("synced_rows", 0.5).over(
        source_window.rowsBetween(-LEVEL_DAYS, -1)
    )
    sustained_median = when(
        row_number().over(source_window) > SUSTAINED_DAYS, rolling_median
    )
    row_count = col("synced_rows")
    peak = col("best")
    baseline = col("usual_rows")
    is_low_volume = row_count * VOLUME_FACTOR < peak
    recovery_count = count_if(col("was_in_lull") & ~is_low_volume).over(source_window)
    recovery_window = Window.partitionBy("source", "comebacks").orderBy("sync_date")

    def significantly_exceeds(high: Column, low: Column) -> Column:
        # The Anscombe transform gives Poisson counts a standard deviation of about one.
        z_score = 2 * (sqrt(high + 3 / 8) - sqrt(low + 3 / 8))
        return (high > low * VOLUME_FACTOR) & (z_score >= VOLUME_DEVIATIONS)

    status_rules = {
        "empty": baseline.isNull() & (row_count == 0),
        "first": baseline.isNull(),
        "low": significantly_exceeds(baseline, row_count),
        "high": significantly_exceeds(row_count, peak),
    }
    return (
        fill_missing_days(
            daily_counts,
            ["source"],
            "sync_date",
            run_date + timedelta(1),
            ["synced_rows"],
        )
        .withColumns({"level": rolling_median, "sustained": sustained_median})
        .withColumn("best", coalesce(F.max("sustained").over(source_window), "level"))
        .withColumn("was_in_lull", lag(is_low_volume).over(source_window))
        .withColumn("comebacks", recovery_count)
        .withColumn(
            "usual_rows", coalesce(F.max("sustained").over(recovery_window), "level")
        )
        .select(
            *daily_counts.columns,
            "usual_rows",
            first_match(status_rules, "usual").alias("volume"),
        )
    )


def find_orphans(
    foreign_keys: Mapping[str, DataFrame], parents: DataFrame, is_parent_live: Column
) -> DataFrame:
    """Find foreign key values that don't match the `id` of any live row in `parents`.

    `foreign_keys` maps each relation name to a single-column DataFrame. Values are counted before
    the join, so a hot key contributes only one row per relation.
    """
    key_counts = (
        union_all(
            with_literal_columns(ids.toDF("id"), relation=name)
            for name, ids in foreign_keys.items()
        )
        .filter(col("id").isNotNull())
        .groupBy("relation", "id")
        .agg(count("*").alias("child_rows"))
    )
    return (
        key_counts.join(
            parents.select("id", is_parent_live.alias("live")), "id", "left"
        )
        .filter(~col("live").eqNullSafe(True))
        .select(
            "relation",
            col("id").cast("string").alias("orphan_id"),
            "child_rows",
            when(col("live").isNull(), "missing").otherwise("deleted").alias("reason"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact null count and approximate distinct count in a single scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("filled_rows"),
            estimate_distinct_count(build_distinct_sketch(name)).alias("estimate"),
        )
        for name in df.columns
    ]
    return (
        df.agg(count("*").alias("total_rows"), array(*column_stats).alias("columns"))
        .select("total_rows", inline("columns"))
        .select(
            "column_name",
            "total_rows",
            (col("total_rows") - col("filled_rows")).alias("null_rows"),
            least("estimate", "filled_rows").alias("distinct_values"),
        )
    )


def source_freshness(
    spark: SparkSession, source_dir: str, checked_at: date | datetime = RUN_DATE
) -> DataFrame:
    """Report the time since each raw table last received data."""
    return measure_freshness(_read_raw_tables(spark, source_dir), checked_at)


def daily_sync_volume(
    spark: SparkSession, source_dir: str, run_date: date = REFRESH_DATE
) -> DataFrame:
    """Report daily volume per source, including change feeds, to detect fresh but partial syncs."""
    *feeds, uploads = read_sources(spark, source_dir, *CHANGE_FEEDS, FINANCE_UPLOADS)
    sync_times = {
        name: df.select("_synced")
        for name, df in _read_raw_tables(spark, source_dir).items()
    }
    for table, feed in zip((ACCOUNTS, FEEDBACK, SESSIONS, ISSUES), feeds, strict=True):
        distinct_changes = feed.select("_seq", "_synced").distinct()
        sync_times[table.name] = sync_times[table.name].union(
            distinct_changes.select("_synced")
        )
    # An upload is a whole file, so uploads can't be added to the count of finance lines.
    sync_times[FINANCE_UPLOADS.name] = uploads.select("_seq", "_synced").distinct()
    return measure_volume(sync_times, run_date)


def source_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each raw table's primary and business keys uniquely identify its live rows."""
    live_dfs = {
        name: df.filter(is_live())
        for name, df in _read_raw_tables(spark, source_dir).items()
    }
    keys = [(source.name, source.key) for source in RAW_TABLES]
    keys += [(name, (column,)) for name, column in BUSINESS_KEYS.items()]
    return union_all(
        with_literal_columns(
            profile_key(live_dfs[name], key), source=name, key_name=",".join(key)
        )
        for name, key in keys
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find references to missing or deleted accounts and issues, which the marts silently drop."""
    accounts, feedback, sessions, issues = read_sources(
        spark, source_dir, ACCOUNTS, FEEDBACK, SESSIONS, ISSUES
    )
    account_refs = {
        f"{FEEDBACK.name}.customer_id": feedback.filter(is_live()).select(
            "customer_id"
        ),
        f"{SESSIONS.name}.user_id": sessions.filter(is_live()).select("user_id"),
        f"{ACCOUNTS.name}.parent_id": accounts.filter(is_live_account()).select(
            "parent_id"
        ),
    }
    issue_refs = {
        f"{ISSUES.name}.parent_id": issues.filter(is_live()).select("parent_id")
    }
    return find_orphans(account_refs, accounts, is_live_account()).unionByName(
        find_orphans(issue_refs, issues, is_live())
    )


def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile null and distinct counts of all raw columns but the token, to detect stale fields."""
    raw_dfs = _read_raw_tables(spark, source_dir)
    return union_all(
        with_literal_columns(profile_columns(df), source=name)
        for name, df in raw_dfs.items()
    )


def _read_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    dfs = read_sources(spark, source_dir, *RAW_TABLES)
    return {source.name: df for source, df in zip(RAW_TABLES, dfs)}
