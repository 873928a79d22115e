"""Test that incremental and streaming jobs tolerate crashes, replays and arbitrary batching."""

import os
import shutil
import threading
from collections import defaultdict
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.incremental.batches import run_in_batches
from tallyhouse.incremental.finance import (
    FILE_REPLACEMENT,
    incremental_financial_overview,
)
from tallyhouse.incremental.history import account_history
from tallyhouse.incremental.marts import (
    PRODUCT_REFRESH,
    create_customer_refresh_job,
    incremental_customer_360,
    incremental_product_feedback,
)
from tallyhouse.jobs import JOBS
from tallyhouse.plans.tables import product_feedback
from tallyhouse.sources.schemas import FEEDBACK, RAW_TABLES
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.feedback import ALERT_STREAM, ALERTS, stream_monthly_sentiment
from tallyhouse.streaming.health import HEALTH, HEALTH_STREAM, stream_customer_health
from tallyhouse.streaming.runner import run_stream, start_stream
from tallyhouse.streaming.sessions import stream_active_sessions
from tests.messy_data import generate_messy_sources
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    append_source_files,
    collect_sorted_rows,
    run_checks_concurrently,
    get_reference_sql,
    read_stored_text,
    write_sources,
)

STREAMS = [name for name in JOBS if name.startswith("stream_")]
BATCH_UPDATES = [
    name
    for name, job in JOBS.items()
    if job.__module__.startswith("tallyhouse.incremental")
    and name != "load_finance_files"
]
RAW_TABLE_STREAMS = [
    "stream_customer_health",
    "stream_monthly_sentiment",
    "stream_negative_feedback_alerts",
]


class CrashInjector:
    """Crash a job once, immediately before or after its next batch commit."""

    def __init__(self):
        self._planned = {}
        self._lock = threading.Lock()

    def plan(self, job, crash_point):
        self._planned[job] = crash_point

    def wrap(self, transaction):
        @contextmanager
        def wrapper(warehouse):
            job = warehouse.path.split("/")[-2]
            with transaction(warehouse) as tx:
                yield tx
                is_batch = bool(tx._updated or tx._postponed)
                self._stop_if_planned(job, "before", is_batch)
            self._stop_if_planned(job, "after", is_batch)

        return wrapper

    def _stop_if_planned(self, job, crash_point, is_batch):
        with self._lock:
            if is_batch and self._planned.get(job) == crash_point:
                del self._planned[job]
                raise InterruptedError("made-up stop")


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("updates")
    injector = CrashInjector()

    def check(job):
        """Deliver the feeds in two parts, earlier rows last, and crash the job once per part."""
        source_dir = root / job / "raw"
        target = root / job / "target"
        static_tables = [
            table.name
            for table in RAW_TABLES[: 1 if job in RAW_TABLE_STREAMS else None]
        ]
        first_part, second_part = {}, {}
        for name, rows in generate_messy_sources(seed=2).items():
            if job in BATCH_UPDATES and name not in static_tables:
                rows.sort(key=lambda row: row.get("_landed", 0), reverse=True)
            split_index = len(rows) if name in static_tables else len(rows) // 2
            first_part[name], second_part[name] = rows[:split_index], rows[split_index:]
        for part, crash_point in [(first_part, "after"), (second_part, "before")]:
            append_source_files(source_dir, **part)
            injector.plan(job, crash_point)
            with pytest.raises(
                (InterruptedError, StreamingQueryException), match="made-up stop"
            ):
                JOBS[job](spark, source_dir, target, batches=1)
        result_df = JOBS[job](spark, source_dir, target, batches=1)
        assert_matches_sql(result_df, source_dir, get_reference_sql(job))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "transaction", injector.wrap(Warehouse.transaction))
        yield from run_checks_concurrently(request, check)


@pytest.mark.parametrize("job", BATCH_UPDATES + STREAMS)
def test_job_recovers_from_crash_without_data_loss_or_duplicates(interrupted_runs, job):
    interrupted_runs(job=job)


@pytest.fixture(scope="module")
def repeated_runs(request, spark, messy_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("repeats")

    def check(job):
        JOBS[job](spark, messy_dir, root / job, batches=1)
        with Warehouse(spark, root / job).transaction() as tx:
            tx.drop(f"{job}_files")
        assert_matches_sql(
            JOBS[job](spark, messy_dir, root / job), messy_dir, get_reference_sql(job)
        )

    yield from run_checks_concurrently(request, check)


@pytest.mark.parametrize("job", BATCH_UPDATES)
def test_full_feed_replay_is_idempotent(repeated_runs, job):
    repeated_runs(job=job)


@pytest.fixture
def redone(monkeypatch):
    """Record the keys replaced in each table, tracking only the first key column."""
    keys_by_table = defaultdict(set)
    replace_keys = Transaction.replace_keys

    def record_replaced_keys(tx, name, keys, rows):
        keys_by_table[name].update(key[0] for key in keys.collect())
        replace_keys(tx, name, keys, rows)

    monkeypatch.setattr(Transaction, "replace_keys", record_replaced_keys)
    return keys_by_table


@pytest.fixture
def few_changes(tmp_path):
    """Write sources for five customers who each review one product.

    The change feeds reassign one review, delete another and end one session.
    """
    ids = range(1, 6)
    return write_sources(
        tmp_path / "raw",
        crm_accounts=[{"id": f"A{n}"} for n in ids],
        user_feedback=[
            {"_row": n, "customer_id": f"A{n}", "product_id": f"P{n}"} for n in ids
        ],
        # The tokens are dummy values.
        login_sessions=[{"_id": "s", "user_id": "A4", "jwt": "made-up-token"}],
        session_changes=[
            {"_seq": 1, "_id": "s", "jwt": "made-up-token", "_deleted": True}
        ],
        feedback_changes=[
            {"_seq": 1, "_row": 1, "customer_id": "A2", "product_id": "P2"},
            {"_seq": 2, "_row": 3, "_deleted": True},
            {"_seq": 3, "_row": 5, "_deleted": True, "_synced": datetime(2020, 1, 1)},
        ],
    )


def test_only_affected_products_are_rewritten(spark, few_changes, redone):
    warehouse = run_in_batches(spark, few_changes, None, PRODUCT_REFRESH, batches=1)
    assert redone["product_feedback"] == {"P1", "P2", "P3"}
    reviews = collect_sorted_rows(
        warehouse.read("product_feedback"), "product_id", "total_reviews"
    )
    assert reviews == [("P2", 2), ("P4", 1), ("P5", 1)]


def test_only_affected_accounts_are_rewritten(spark, few_changes, tmp_path, redone):
    job = create_customer_refresh_job(date(2024, 4, 1))
    warehouse = run_in_batches(spark, few_changes, tmp_path / "target", job, batches=1)
    assert redone["customer_360"] == {"A1", "A2", "A3", "A4"}
    assert "made-up-token" not in read_stored_text(tmp_path / "target")


def test_stream_does_not_persist_tokens(spark, few_changes, tmp_path):
    assert stream_active_sessions(spark, few_changes, tmp_path / "target").isEmpty()
    assert "made-up-token" not in read_stored_text(tmp_path / "target")


def test_late_arriving_stale_upload_is_ignored(spark, tmp_path, redone):
    def make_upload(seq, synced_day, revenue):
        timestamps = {
            "_synced": datetime(2024, 3, synced_day),
            "_landed": datetime(2024, 3, 9 + seq),
        }
        return {
            "_seq": seq,
            "_file": "a",
            "content": f"header\nL,,{revenue},0",
        } | timestamps

    lines = [
        {"_file": name, "_line": n, "revenue": Decimal(1)}
        for name in "ab"
        for n in (1, 2)
    ]
    uploads = [
        make_upload(1, synced_day=5, revenue=50),
        make_upload(2, synced_day=4, revenue=40),
    ]
    source_dir = write_sources(tmp_path, financial_lines=lines, finance_uploads=uploads)
    warehouse = run_in_batches(spark, source_dir, None, FILE_REPLACEMENT, batches=2)
    stored_rows = collect_sorted_rows(
        warehouse.read("financial_lines"), "_file", "revenue"
    )
    assert stored_rows == [("a", 50), ("b", 1), ("b", 1)]
    assert redone["financial_lines"] == {"a"}


def test_late_arriving_version_splits_existing_validity_period(spark, tmp_path):
    jan, feb, mar = (datetime(2024, month, 1) for month in (1, 2, 3))
    late_change = {
        "_seq": 2,
        "id": "A",
        "_synced": feb,
        "_landed": datetime(2024, 3, 30),
    }
    source_dir = write_sources(
        tmp_path,
        crm_accounts=[{"id": "A", "type": "Prospect", "_synced": jan}],
        account_changes=[
            {
                "_seq": 1,
                "id": "A",
                "type": "Prospect",
                "name": "renamed",
                "_synced": mar,
            },
            late_change | {"_deleted": True},
        ],
    )
    periods = collect_sorted_rows(
        account_history(spark, source_dir), "valid_from", "valid_to", "is_current"
    )
    assert periods == [(jan, feb, False), (mar, None, True)]


def test_single_file_streams_in_multiple_batches_and_must_be_immutable(spark, tmp_path):
    rows = [{"_row": n, "feedback_date": date(2024, 1, 1)} for n in range(9)]
    source_dir = write_sources(tmp_path / "raw", user_feedback=rows)
    target = tmp_path / "target"
    monthly_df = stream_monthly_sentiment(spark, source_dir, target, batches=3)
    assert collect_sorted_rows(monthly_df, "monthly_feedback_count") == [(9,)]
    assert (
        Warehouse(spark, target).snapshot().notes["stream_monthly_sentiment/batch"] == 2
    )
    write_sources(tmp_path / "raw", user_feedback=rows[:1])
    with pytest.raises(ValueError, match="has changed"):
        stream_monthly_sentiment(spark, source_dir, target)


def test_all_account_scores_reflect_cumulative_activity_after_each_batch(
    spark, tmp_path
):
    source_dir = append_source_files(
        tmp_path, crm_accounts=[{"id": name} for name in "ABC"]
    )
    batch_scores = []
    for index in range(3):
        review = {"_row": index, "customer_id": "C", "rating": 5}
        session = {"_id": str(index), "user_id": "B"}
        append_source_files(tmp_path, user_feedback=[review], login_sessions=[session])

    def apply_and_record_scores(tx, batch):
        HEALTH_STREAM.apply(tx, batch)
        batch_scores.append(
            collect_sorted_rows(tx.read(HEALTH), "account_id", "customer_health_score")
        )

    run_stream(
        spark,
        source_dir,
        None,
        replace(HEALTH_STREAM, apply=apply_and_record_scores),
        batches=3,
    )
    assert batch_scores == [
        [("A", 0.0), ("B", 2.0 * session_count), ("C", 80.0)]
        for session_count in (1, 2, 3)
    ]


def test_incremental_refresh_resets_after_build_overwrites_mart(
    spark, few_changes, tmp_path
):
    target = tmp_path / "target"
    refreshed_rows = collect_sorted_rows(
        incremental_product_feedback(spark, few_changes, target)
    )
    assert (
        collect_sorted_rows(product_feedback(spark, few_changes, target))
        != refreshed_rows
    )
    assert (
        collect_sorted_rows(incremental_product_feedback(spark, few_changes, target))
        == refreshed_rows
    )


def test_later_run_updates_account_ages_without_reapplying_changes(
    spark, tmp_path, redone
):
    account = {"_seq": 1, "id": "A", "created_date": datetime(2024, 1, 1)}
    source_dir = write_sources(tmp_path / "raw", account_changes=[account])
    for day, expected in [(2, {"A"}), (9, set())]:
        incremental_customer_360(
            spark, source_dir, tmp_path / "target", date(2024, 1, day)
        )
        stored_df = spark.read.parquet(f"{tmp_path}/target/tables/customer_360")
        assert collect_sorted_rows(stored_df, "account_age_days") == [(day - 1,)]
        assert redone.pop("customer_360", set()) == expected


def test_upload_does_not_restate_earlier_months(spark, tmp_path, redone):
    lines = [
        {
            "_file": f"{month}",
            "_line": 1,
            "report_date": f"2023-{month}-1",
            "revenue": Decimal(10),
        }
        for month in (1, 2, 3, 4)
    ]
    upload = {"_seq": 1, "_file": "3", "content": "header\nL,2023-05-01,5,0"}
    source_dir = write_sources(
        tmp_path, financial_lines=lines, finance_uploads=[upload]
    )
    overview_df = incremental_financial_overview(spark, source_dir)
    assert collect_sorted_rows(
        overview_df, "fiscal_month", "prev_period_revenue", "cumulative_revenue"
    ) == [
        ("2023-01", None, 10),
        ("2023-02", 10, 20),
        ("2023-04", 10, 30),
        ("2023-05", 10, 35),
    ]
    assert redone["financial_overview"] == {"2023-03", "2023-04", "2023-05", None}


def test_late_arriving_account_includes_earlier_activity(spark, tmp_path):
    source_dir = tmp_path / "raw"
    target = tmp_path / "target"
    sessions = [{"_id": "s", "user_id": "A"}]
    append_source_files(
        source_dir, crm_accounts=[], user_feedback=[], login_sessions=sessions
    )
    assert stream_customer_health(spark, source_dir, target).isEmpty()
    append_source_files(source_dir, crm_accounts=[{"id": "A"}])
    health_df = stream_customer_health(spark, source_dir, target)
    assert collect_sorted_rows(health_df, "account_id", "customer_health_score") == [
        ("A", 2.0)
    ]


def test_running_stream_ingests_new_files_and_fails_on_missing_columns(spark, tmp_path):
    source_dir = append_source_files(
        tmp_path, crm_accounts=[{"id": "A", "owner_id": "O"}], user_feedback=[]
    )
    warehouse = Warehouse(spark)
    query = start_stream(warehouse, source_dir, ALERT_STREAM, every="100 milliseconds")
    try:
        for row_id in (1, 2):
            append_source_files(
                tmp_path,
                user_feedback=[{"_row": row_id, "customer_id": "A", "rating": 1}],
            )
            query.processAllAvailable()
            assert (
                collect_sorted_rows(warehouse.read(ALERTS), "owner_id")
                == [("O",)] * row_id
            )
        feedback_table = make_arrow_table(
            FEEDBACK, [{"_row": 3, "customer_id": "A", "rating": 1}]
        )
        pq.write_table(feedback_table.drop_columns(["_deleted"]), tmp_path / "short")
        (tmp_path / "short").rename(
            tmp_path / "user_feedback.parquet" / "short.parquet"
        )
        with pytest.raises(StreamingQueryException, match="lacks _deleted"):
            query.processAllAvailable()
        assert warehouse.read(ALERTS).count() == 2
    finally:
        query.stop()


def test_stream_ingests_files_of_any_age_and_requires_checkpoint(spark, tmp_path):
    source_dir = tmp_path / "raw"
    target = tmp_path / "target"
    for row_id in (1, 2):
        append_source_files(
            source_dir,
            user_feedback=[{"_row": row_id, "feedback_date": date(2024, 1, 1)}],
        )
        if row_id == 2:
            os.utime(max(source_dir.glob("*/*.parquet")), (86400, 86400))
        monthly_df = stream_monthly_sentiment(spark, source_dir, target)
        assert collect_sorted_rows(monthly_df, "monthly_feedback_count") == [(row_id,)]
    target_copy = shutil.copytree(
        target, tmp_path / "copy", ignore=shutil.ignore_patterns("streams")
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        stream_monthly_sentiment(spark, source_dir, target_copy)
