"""Point-in-time reports, built on validity periods from the account archive and change feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    last,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.files import scratch_scope
from tallyhouse.functions.dates import format_year_month, month_number, month_start
from tallyhouse.incremental.history import TRACKED_COLUMNS, build_validity_periods
from tallyhouse.marts.customers import score_activity_counts
from tallyhouse.operators.frames import with_literal_columns, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ratings import RATING_COUNTERS, aggregate_ratings
from tallyhouse.operators.versions import is_live, get_latest_records
from tallyhouse.sources.reader import read_source, read_sources
from tallyhouse.sources.schemas import (
    ACCOUNT_CHANGES,
    ACCOUNT_VERSIONS,
    ACCOUNTS,
    FEEDBACK,
    SESSIONS,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.sessions import extract_sign_ins

PERIODS = "full_account_history"
ALL_VERSIONS = "full_account_history_versions"
SNAPSHOTS_TABLE = "customer_health_snapshots"
FIRST_SNAPSHOT = "2023-03"
LAST_SNAPSHOT = "2024-02"


def store_full_history(
    spark: SparkSession, source_dir: str, target: str | None
) -> Warehouse:
    """Store every account's versions and validity periods, including archived ones.

    Ties on sync time are broken by source priority: change feed, then stored row, then archive.
    """
    sources = [
        source.only(*TRACKED_COLUMNS, "is_deleted")
        for source in (ACCOUNTS, ACCOUNT_CHANGES)
    ]
    archive, stored, changes = read_sources(
        spark, source_dir, ACCOUNT_VERSIONS, *sources
    )
    ranked_dfs = [
        archive.withColumnRenamed("version_id", "_seq"),
        stored,
        changes.drop("_landed"),
    ]
    versions = union_all(
        with_literal_columns(df, rank=rank) for rank, df in enumerate(ranked_dfs)
    )
    warehouse = Warehouse(spark, target)
    with scratch_scope(), warehouse.transaction() as tx:
        deduplicated = get_latest_records(
            versions, ["id", "_synced"], ["rank", "_seq"]
        ).drop("rank", "_seq")
        tx.replace(
            PERIODS, build_validity_periods(tx.replace(ALL_VERSIONS, deduplicated))
        )
    return warehouse


def attribute_feedback(
    feedback: DataFrame, periods: DataFrame, known_ids: DataFrame
) -> DataFrame:
    """As-of join live raw feedback to the account period valid at the end of the feedback date.

    Joining on account and then filtering by date would pair all of a high-volume customer's ratings
    with all of their periods. Instead, distinct feedback dates and periods that span midnight are
    unioned into one timeline per account, bounded in size by the number of calendar days, and the
    latest period is forward-filled.
    """
    join_keys = ["customer_id", "feedback_date"]
    feedback_date = col("feedback_date")
    ratings = feedback.filter(is_live()).select(
        col("_row").alias("feedback_row_id"), *join_keys, "rating"
    )
    start_date = col("valid_from").cast("date")
    end_date = col("valid_to").cast("date")
    effective_periods = periods.filter(
        col("is_current") | (start_date < end_date)
    ).select(
        col("account_id").alias("customer_id"),
        start_date.alias("feedback_date"),
        struct("owner_id", "valid_from", end_date.alias("ends")).alias("period"),
        when(col("is_current"), col("owner_id")).alias("current_owner_id"),
    )
    events = union_all(
        [
            effective_periods,
            with_literal_columns(known_ids.toDF("customer_id").distinct(), known=True),
            with_literal_columns(ratings.select(join_keys).distinct(), asked=True),
        ]
    )
    account_window = Window.partitionBy("customer_id")
    latest_period = last("period", ignorenulls=True).over(
        account_window.orderBy(feedback_date)
    )
    period_lookup = events.select(
        *join_keys,
        "asked",
        when(
            latest_period["ends"].isNull() | (feedback_date < latest_period["ends"]),
            latest_period,
        ).alias("period"),
        F.max("current_owner_id").over(account_window).alias("current_owner_id"),
        F.max("known").over(account_window).alias("known"),
    ).filter("asked")
    outcome = (
        when(col("known").isNull(), "unknown_account")
        .when(feedback_date.isNull(), "undated")
        .when(col("period").isNull(), "no_period")
        .when(col("period.owner_id").isNull(), "no_owner")
        .otherwise("attributed")
    )
    return lookup_join(ratings, period_lookup, join_keys, match_nulls=True).select(
        *ratings.columns,
        "period.owner_id",
        "period.valid_from",
        "current_owner_id",
        outcome.alias("outcome"),
    )


def snapshot_health(
    periods: DataFrame,
    feedback: DataFrame,
    sessions: DataFrame,
    start_month: int,
    end_month: int,
) -> DataFrame:
    """Return each account's month-end owner and health for an inclusive range of month numbers.

    Activity is aggregated once per account and month, with earlier activity assigned to
    `start_month`. Running sums then give each month's state. A session contributes +1 when it
    starts and -1 when it ends.
    """

    def get_effective_month(*time_columns: str) -> Column:
        return greatest(lit(start_month), *map(month_number, time_columns)).alias(
            "month"
        )

    dated_feedback = feedback.filter(is_live() & col("feedback_date").isNotNull())
    ratings = aggregate_ratings(
        dated_feedback,
        [col("customer_id").alias("account_id"), get_effective_month("feedback_date")],
    )
    start_event = struct(get_effective_month("signed_in_at"), lit(1).alias("step"))
    end_event = struct(
        get_effective_month("signed_in_at", "_synced"), lit(-1).alias("step")
    )
    events = when(is_live(), array(start_event)).otherwise(
        array(start_event, end_event)
    )
    session_deltas = (
        extract_sign_ins(sessions)
        .select(col("user_id").alias("account_id"), inline(events))
        .groupBy("account_id", "month")
        .agg(F.sum("step").alias("sessions"))
    )
    from_month = get_effective_month("valid_from")
    to_month = least(month_number("valid_to") - 1, lit(end_month))
    monthly_owners = periods.filter(from_month <= to_month).select(
        "account_id", "owner_id", explode(sequence(from_month, to_month)).alias("month")
    )
    running_window = Window.partitionBy("account_id").orderBy("month")
    running_totals = (
        union_all(
            [ratings, session_deltas, with_literal_columns(monthly_owners, wanted=True)]
        )
        .filter(col("month") <= end_month)
        .select(
            format_year_month(month_start("month")).alias("fiscal_month"),
            "account_id",
            "owner_id",
            "wanted",
            *(
                F.sum(name).over(running_window).alias(name)
                for name in (*RATING_COUNTERS, "sessions")
            ),
        )
    )
    return score_activity_counts(running_totals.filter("wanted").drop("wanted"))


def feedback_by_historic_owner(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report each rating with the account's owner as of the feedback date and its current owner."""
    feedback = read_source(spark, source_dir, FEEDBACK)
    snapshot = store_full_history(spark, source_dir, target).snapshot()
    known_ids = snapshot.read(ALL_VERSIONS).select("id")
    return attribute_feedback(feedback, snapshot.read(PERIODS), known_ids)


def customer_health_backfill(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    first_month: str = FIRST_SNAPSHOT,
    last_month: str = LAST_SNAPSHOT,
) -> DataFrame:
    """Backfill month-end account owner and health snapshots, leaving other months unchanged."""
    start_month, end_month = (
        _month_number(year_month) for year_month in (first_month, last_month)
    )
    if start_month > end_month:
        raise ValueError(f"{first_month} is after {last_month}")
    feedback, sessions = read_sources(spark, source_dir, FEEDBACK, SESSIONS)
    warehouse = store_full_history(spark, source_dir, target)
    with warehouse.transaction() as tx:
        snapshots = snapshot_health(
            tx.read(PERIODS), feedback, sessions, start_month, end_month
        )
        if SNAPSHOTS_TABLE in tx.tables:
            fiscal_month = format_year_month(month_start("id")).alias("fiscal_month")
            tx.replace_keys(
                SNAPSHOTS_TABLE,
                spark.range(start_month, end_month + 1).select(fiscal_month),
                snapshots,
            )
        else:
            tx.replace(SNAPSHOTS_TABLE, snapshots)
    return warehouse.read(SNAPSHOTS_TABLE)


def _month_number(year_month: str) -> int:
    start = date.fromisoformat(f"{year_month}-01")
    return start.year * 12 + start.month - 1
