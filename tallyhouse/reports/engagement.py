"""Sign-in reports. These read raw sessions because ended sessions still count as sign-ins."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    lit,
    max_by,
    sequence,
    stack,
    unix_date,
    when,
)

from tallyhouse.functions.dates import (
    EPOCH,
    from_epoch_seconds,
    utc_timestamp_literal,
    format_year_month,
    month_number,
    month_start,
    seconds_between,
)
from tallyhouse.functions.numbers import percent
from tallyhouse.functions.sketches import (
    estimate_distinct_count,
    build_distinct_sketch,
    merge_sketches,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import is_live
from tallyhouse.sources.reader import read_source, read_sources
from tallyhouse.sources.schemas import FEEDBACK, SESSIONS
from tallyhouse.staging.feedback import stage_feedback
from tallyhouse.staging.sessions import extract_sign_ins

LOOKBACK_DAYS = 7
ACTIVITY_WINDOW_DAYS = (1, 7, 30)

# The sweep line splits a user's timeline into ~12-day blocks, with at most one row per second.
SWEEP_BLOCK_SECONDS = 2**20


def link_sign_ins(feedback: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the customer's trailing 7-day sign-in count and last sign-in per staged feedback row.

    A direct join on customer would be many-to-many and explode for high-volume customers. Instead,
    both inputs are unioned into a daily timeline per customer, and the metrics are computed once
    per day and joined back to the feedback.
    """
    feedback = feedback.filter(
        col("customer_id").isNotNull() & col("feedback_date").isNotNull()
    )
    join_keys = ["customer_id", "feedback_date"]
    sign_ins = _get_user_sign_ins(sessions).select(
        col("user_id").alias("customer_id"),
        col("signed_in_at").cast("date").alias("feedback_date"),
        "signed_in_at",
    )
    daily_activity = (
        union_all([sign_ins, feedback.select(join_keys)])
        .groupBy(join_keys)
        .agg(
            count("signed_in_at").alias("sign_ins"),
            F.max("signed_in_at").alias("latest"),
            bool_or(col("signed_in_at").isNull()).alias("has_feedback"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day_number")
    lookback_window = customer_window.rangeBetween(1 - LOOKBACK_DAYS, 0)
    running_window = customer_window.rowsBetween(Window.unboundedPreceding, 0)
    daily_metrics = (
        daily_activity.withColumn(
            "day_number", unix_date("feedback_date").cast("bigint")
        )
        .withColumns(
            {
                "sign_ins_7d": F.sum("sign_ins").over(lookback_window),
                "last_sign_in_at": F.max("latest").over(running_window),
            }
        )
        .filter("has_feedback")
    )
    return lookup_join(feedback, daily_metrics, join_keys).select(
        "feedback_row_id", *join_keys, "rating", "sign_ins_7d", "last_sign_in_at"
    )


def compute_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by month of first sign-in."""
    user_months = _get_user_sign_ins(sessions).select(
        "user_id", month_number("signed_in_at").alias("month")
    )
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    months_since = (col("month") - col("cohort")).cast("int").alias("months_since")
    # Every user is active in their first month, so the maximum equals the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        user_months.distinct()
        .withColumn("cohort", cohort)
        .groupBy("cohort", months_since)
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_month", format_year_month(month_start("cohort")))
        .select(
            "cohort_month",
            "months_since",
            "active_users",
            cohort_users.alias("cohort_users"),
        )
        .withColumn("retention_pct", percent("active_users", "cohort_users"))
    )


def find_session_peaks(sessions: DataFrame) -> DataFrame:
    """Return each user's peak concurrent session count and when it was first reached.

    A session is open from sign-in (inclusive) to its tombstone's sync time (exclusive). A sweep
    line counts open sessions within time blocks, which are then merged. This mitigates skew by
    spreading a high-volume user across many tasks.
    """
    # Counts only increase on whole seconds, so rounding end times up does not affect the peak.
    end_second = when(
        ~is_live(), -seconds_between("_synced", utc_timestamp_literal(EPOCH))
    )
    intervals = _get_user_sign_ins(sessions).withColumn("end_second", end_second)
    intervals = intervals.filter(
        is_live() | (col("end_second") > col("sign_in_second"))
    )
    events = stack(lit(2), "sign_in_second", lit(1), "end_second", lit(-1))
    deltas = (
        intervals.select("user_id", events.alias("second", "step"))
        .filter(col("second").isNotNull())
        .groupBy("user_id", "second")
        .agg(F.sum("step").alias("net"), count_if(col("step") > 0).alias("sessions"))
        .withColumn("block", floor(col("second") / SWEEP_BLOCK_SECONDS))
    )

    blocks = _merge_intervals(
        deltas.withColumn("peak", col("net")),
        ["user_id", "block"],
        col("second") % SWEEP_BLOCK_SECONDS,
    )
    return _merge_intervals(blocks, ["user_id"], col("block")).select(
        "user_id",
        "sessions",
        col("peak").alias("peak_sessions"),
        from_epoch_seconds("second").alias("peak_at"),
    )


def estimate_active_users(sessions: DataFrame) -> DataFrame:
    """Return the sign-in count and approximate rolling distinct users for each day with sign-ins.

    One sketch is built per day, so only sketches are exploded across the rolling windows.
    """
    daily_sketches = (
        _get_user_sign_ins(sessions)
        .groupBy(col("signed_in_at").cast("date").alias("day"))
        .agg(
            count("*").alias("sign_ins"),
            build_distinct_sketch("user_id").alias("users"),
        )
        .withColumn(
            "age", explode(sequence(lit(0), lit(max(ACTIVITY_WINDOW_DAYS) - 1)))
        )
    )
    window_sketches = {
        days: when(col("age") < days, col("users")) for days in ACTIVITY_WINDOW_DAYS
    }
    return (
        daily_sketches.groupBy(date_add("day", "age").alias("activity_date"))
        .agg(
            F.sum(when(col("age") == 0, col("sign_ins"))).alias("sign_ins"),
            *(
                estimate_distinct_count(merge_sketches(sketch)).alias(f"users_{days}d")
                for days, sketch in window_sketches.items()
            ),
        )
        .filter(col("sign_ins").isNotNull())
    )


def sessions_before_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each feedback row with the customer's preceding sign-in activity."""
    feedback, sessions = read_sources(spark, source_dir, FEEDBACK, SESSIONS)
    return link_sign_ins(stage_feedback(feedback), sessions)


def sign_in_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the share of each monthly cohort that signs in during each subsequent month."""
    return compute_cohort_retention(read_source(spark, source_dir, SESSIONS))


def peak_concurrent_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each user's peak concurrent session count and when it occurred."""
    return find_session_peaks(read_source(spark, source_dir, SESSIONS))


def approx_rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for every day with sign-ins."""
    return estimate_active_users(read_source(spark, source_dir, SESSIONS))


def _merge_intervals(
    intervals: DataFrame, group_keys: list[str], position: Column
) -> DataFrame:
    """Merge each group's consecutive time intervals into one.

    For each interval, `net` is the change in open sessions, `peak` is the maximum count relative
    to its start, and `second` is when that peak first occurs. `position` orders the intervals and
    must be less than `SWEEP_BLOCK_SECONDS`.
    """
    running_window = (
        Window.partitionBy(group_keys)
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    open_at_start = F.sum("net").over(running_window) - col("net")
    # A single numeric sort key (highest peak, then earliest time) keeps this a hash aggregate.
    peak_sort_key = col("peak") * SWEEP_BLOCK_SECONDS - position
    return (
        intervals.withColumn("peak", open_at_start + col("peak"))
        .groupBy(group_keys)
        .agg(
            F.sum("net").alias("net"),
            F.sum("sessions").alias("sessions"),
            max_by("second", peak_sort_key).alias("second"),
            F.max("peak").alias("peak"),
        )
    )


def _get_user_sign_ins(sessions: DataFrame) -> DataFrame:
    return extract_sign_ins(sessions.filter(col("user_id").isNotNull()))
