"""Ingest uploaded finance files. Each upload fully replaces the previous version of its file."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, lit

from tallyhouse.files import scratch_scope
from tallyhouse.functions.numbers import sum_money
from tallyhouse.functions.rules import first_match
from tallyhouse.incremental.batches import DEFAULT_BATCHES, FeedJob, run_in_batches
from tallyhouse.incremental.state import take_in
from tallyhouse.marts.finance import (
    PERIOD_COLUMNS,
    compare_periods,
    summarise_finances,
    aggregate_periods,
)
from tallyhouse.operators.frames import materialize, union_all
from tallyhouse.operators.versions import is_live, get_latest_records
from tallyhouse.sources.reader import read_source
from tallyhouse.sources.schemas import FINANCE_UPLOADS, FINANCIAL_LINES
from tallyhouse.sources.spreadsheets import OK, parse_valid_lines, parse_uploads
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.staging.financials import stage_financials

LOADED_LINES = "uploaded_financial_lines"
QUARANTINE = "finance_quarantine"
OVERVIEW_TABLE = "financial_overview"
# The table tracks the months each file covers; the note lists all months in the overview.
OVERVIEW_MONTHS = "financial_overview_months"
MONTHS_NOTE = "financial_overview/months"

# Track the upload version applied for each file, so late-arriving older versions are ignored.
LINES_UPLOADS = "financial_lines_uploads"
OVERVIEW_UPLOADS = "financial_overview_uploads"
UPLOAD_VERSION_SCHEMA = "_file string, _synced timestamp_ntz, _seq bigint"


def start_lines(tx: Transaction, lines: DataFrame) -> None:
    """Initialize the financial lines table from the raw lines, with no uploads applied."""
    tx.replace(FINANCIAL_LINES.name, lines)
    tx.create(LINES_UPLOADS, UPLOAD_VERSION_SCHEMA)


def replace_lines(tx: Transaction, uploads: DataFrame) -> None:
    """Replace all stored lines of each newly uploaded file with the upload's valid lines."""
    new_uploads = take_in(tx, LINES_UPLOADS, uploads, FINANCE_UPLOADS.key)
    tx.replace_keys(
        FINANCIAL_LINES.name,
        new_uploads.select("_file"),
        parse_valid_lines(new_uploads),
    )


def start_overview(tx: Transaction, lines: DataFrame) -> None:
    """Initialize the financial overview from the raw lines, with no uploads applied."""
    overview = tx.replace(OVERVIEW_TABLE, summarise_finances(stage_financials(lines)))
    tx.notes[MONTHS_NOTE] = _collect_months(
        tx.replace(OVERVIEW_MONTHS, _months_by_file(overview))
    )
    tx.create(OVERVIEW_UPLOADS, UPLOAD_VERSION_SCHEMA)


def restate_overview(tx: Transaction, uploads: DataFrame) -> None:
    """Aggregate new uploads and recompute period comparisons from the earliest changed month.

    Totals for other files are reused from the mart, so their lines are never read. Earlier months
    are left unchanged, and their last row seeds the running totals.
    """
    new_uploads = take_in(tx, OVERVIEW_UPLOADS, uploads, FINANCE_UPLOADS.key)
    files = new_uploads.select(col("_file").alias("source_file"))
    new_periods = materialize(
        aggregate_periods(stage_financials(parse_valid_lines(new_uploads)))
    )
    changed_months = _collect_months(
        tx.read(OVERVIEW_MONTHS, matching=files).union(_months_by_file(new_periods))
    )
    tx.replace_keys(OVERVIEW_MONTHS, files, _months_by_file(new_periods))

    unaffected_months = [
        month
        for month in tx.notes[MONTHS_NOTE]
        if not changed_months or month < changed_months[0]
    ]
    # Periods with a null date sort last, so they are always recomputed.
    affected_months = _create_months_df(
        tx.spark,
        {*tx.notes[MONTHS_NOTE], *changed_months, None} - set(unaffected_months),
    )
    reused_periods = tx.read(OVERVIEW_TABLE, matching=affected_months).join(
        files, "source_file", "left_anti"
    )
    periods = materialize(
        reused_periods.select(*PERIOD_COLUMNS).unionByName(new_periods)
    )
    prior_periods = tx.read(
        OVERVIEW_TABLE, matching=_create_months_df(tx.spark, unaffected_months[-1:])
    )
    tx.notes[MONTHS_NOTE] = unaffected_months + _collect_months(periods)
    tx.replace_keys(
        OVERVIEW_TABLE,
        affected_months,
        _compare_periods_incrementally(prior_periods, periods),
    )


FILE_REPLACEMENT = FeedJob(
    "replace_finance_files",
    raw_tables=[FINANCIAL_LINES],
    feeds=[FINANCE_UPLOADS],
    start=start_lines,
    apply=replace_lines,
)
OVERVIEW_REFRESH = FeedJob(
    "incremental_financial_overview",
    raw_tables=[FINANCIAL_LINES],
    feeds=[FINANCE_UPLOADS],
    start=start_overview,
    apply=restate_overview,
)


def report_replacement(
    before: DataFrame, after: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Report the action taken, live line counts before and after, and new totals for each file."""
    live_after = after.filter(is_live()).select("_file", "revenue", "expenses")
    combined = union_all(
        [
            before.select("_file", is_live().alias("live_before")),
            live_after.withColumn("live_after", lit(True)),
            uploads.select("_file", lit(True).alias("uploaded")),
        ]
    )
    actions = {"kept": count("uploaded") == 0, "added": count("live_before") == 0}
    return combined.groupBy(col("_file").alias("source_file")).agg(
        first_match(actions, "replaced").alias("action"),
        count_if("live_before").alias("lines_before"),
        count("live_after").alias("lines_after"),
        sum_money("revenue").alias("total_revenue"),
        sum_money("expenses").alias("total_expenses"),
    )


def load_finance_files(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load each file's latest upload, storing valid lines and quarantining malformed ones.

    Returns every line with its status. The quarantine table also retains each line's raw text.
    """
    uploads = read_source(spark, source_dir, FINANCE_UPLOADS)
    warehouse = Warehouse(spark, target)
    is_valid = col("status") == OK
    with scratch_scope(), warehouse.transaction() as tx:
        lines = materialize(
            parse_uploads(get_latest_records(uploads, FINANCE_UPLOADS.key))
        )
        tx.replace_all(
            {
                LOADED_LINES: lines.filter(is_valid).select(*FINANCIAL_LINES.columns),
                QUARANTINE: lines.filter(~is_valid).select(
                    "_file", "_line", "text", "status"
                ),
            }
        )
    valid_lines = warehouse.read(LOADED_LINES).withColumn("status", lit(OK))
    all_lines = union_all([valid_lines, warehouse.read(QUARANTINE)])
    return all_lines.select(
        col("_file").alias("source_file"),
        col("_line").alias("line_number"),
        col("id").alias("line_id"),
        "report_date",
        "revenue",
        "expenses",
        "status",
    )


def replace_finance_files(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replace each uploaded file's lines with its latest upload and return a per-file report."""
    snapshot = run_in_batches(
        spark, source_dir, target, FILE_REPLACEMENT, batches
    ).snapshot()
    before = read_source(spark, source_dir, FINANCIAL_LINES)
    return report_replacement(
        before, snapshot.read(FINANCIAL_LINES.name), snapshot.read(LINES_UPLOADS)
    )


def incremental_financial_overview(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Restate the finance mart from new uploads, propagating corrections to later periods."""
    return run_in_batches(spark, source_dir, target, OVERVIEW_REFRESH, batches).read(
        OVERVIEW_TABLE
    )


def _months_by_file(periods: DataFrame) -> DataFrame:
    return periods.select("source_file", "fiscal_month").distinct()


def _collect_months(df: DataFrame) -> list[str]:
    """Return the sorted distinct non-null months. Low cardinality makes them safe to collect."""
    return sorted(
        month for (month,) in df.select("fiscal_month").dropna().distinct().collect()
    )


def _create_months_df(spark: SparkSession, months: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"fiscal_month": pa.array(months, pa.string())})
    )


def _compare_periods_incrementally(
    prior_periods: DataFrame, periods: DataFrame
) -> DataFrame:
    """Run `compare_periods` on `periods`, continuing from the already computed `prior_periods`."""
    last_period = materialize(
        prior_periods.orderBy(desc("report_date"), desc("source_file")).limit(1)
    )
    comparisons = compare_periods(
        last_period.select(*PERIOD_COLUMNS).unionByName(periods)
    )
    if not (row := last_period.first()):
        return comparisons
    running_totals = {
        f"cumulative_{name}": col(f"cumulative_{name}")
        + lit(row[f"cumulative_{name}"])
        - lit(row[f"total_{name}"])
        for name in ("revenue", "profit")
    }
    return comparisons.filter(
        ~col("fiscal_month").eqNullSafe(row.fiscal_month)
    ).withColumns(running_totals)
