"""Test quarantine tables and data quality audits using deliberately invalid records."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse.incremental.finance import LOADED_LINES, load_finance_files
from tallyhouse.quality.duplicates import duplicate_accounts, mistyped_customer_ids
from tallyhouse.quality.quarantine import (
    ACCEPTED,
    QUARANTINE,
    RULES,
    feedback_quarantine,
)
from tallyhouse.quality.sources import daily_sync_volume
from tallyhouse.quality.tokens import token_leak_audit
from tallyhouse.sources.schemas import FEEDBACK, FINANCIAL_LINES
from tallyhouse.sources.warehouse import Warehouse
from tests.support import get_executed_plan, collect_sorted_rows, write_sources

NEW_YEAR = datetime(2024, 1, 1)


def test_feedback_is_accepted_or_quarantined_and_rerun_overwrites_both_tables(
    spark, tmp_path
):
    valid_row = {
        "customer_id": "A",
        "product_id": "P",
        "rating": 5,
        "feedback_date": date(2024, 2, 1),
    }
    rows = [
        valid_row | {"_row": 1},
        valid_row | {"_row": 2, "customer_id": "a ", "rating": 6},
    ]
    warehouse = Warehouse(spark, tmp_path / "target")

    source_dir = write_sources(
        tmp_path / "first", crm_accounts=[{"id": "A"}], user_feedback=rows
    )
    feedback_quarantine(spark, source_dir, warehouse.path)
    assert dict(warehouse.read(ACCEPTED).dtypes) == FEEDBACK.columns
    assert collect_sorted_rows(warehouse.read(ACCEPTED), "_row") == [(1,)]
    quarantined_rows = collect_sorted_rows(
        warehouse.read(QUARANTINE), "customer_id", "rating", *RULES
    )
    assert quarantined_rows == [("a ", 6, True, False, True, False)]

    source_dir = write_sources(tmp_path / "second", user_feedback=rows[:1])
    feedback_quarantine(spark, source_dir, warehouse.path)
    assert warehouse.read(ACCEPTED).isEmpty()
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "_row") == [(1,)]


def test_malformed_finance_lines_are_quarantined_verbatim(spark, tmp_path):
    # The malformed lines are synthetic test data.
    content = (
        "id,report_date,revenue,expenses\r\nL1, x ,1.5,\r\n\r\nL2,x, #REF! ,1\r\nL3,x\n"
    )
    uploads = [{"_seq": 1, "_file": "f", "content": content}]
    warehouse = Warehouse(spark, tmp_path / "target")
    load_finance_files(
        spark, write_sources(tmp_path, finance_uploads=uploads), warehouse.path
    )
    lines_df = warehouse.read(LOADED_LINES)
    assert dict(lines_df.dtypes) == FINANCIAL_LINES.columns
    loaded_rows = collect_sorted_rows(
        lines_df, "_line", "report_date", "revenue", "expenses"
    )
    assert loaded_rows == [(2, "x", Decimal("1.5"), None)]
    assert collect_sorted_rows(warehouse.read("finance_quarantine")) == [
        ("f", 4, "L2,x, #REF! ,1", "bad_amount"),
        ("f", 5, "L3,x", "wrong_field_count"),
    ]


def test_audit_detects_token_at_end_of_long_text_without_exposing_it(
    strained_spark, tmp_path
):
    # The token is a dummy value, shared by enough sessions to make it a hot key.
    token = "made.up-token"
    sessions = [{"_id": f"s{n}", "jwt": token} for n in range(9)]
    comments = [
        "filler " * 9000 + f"...{token}.",
        f"x{token}",
        token.upper(),
        f"{token}.more",
    ]
    feedback = [{"_row": n, "comment": comment} for n, comment in enumerate(comments)]
    source_dir = write_sources(
        tmp_path, login_sessions=sessions, user_feedback=feedback
    )
    leaks_df = token_leak_audit(strained_spark, source_dir)
    assert collect_sorted_rows(leaks_df, "record_id", "session_id") == [
        (0, f"s{n}") for n in range(9)
    ]
    assert token not in get_executed_plan(leaks_df)


def test_duplicate_account_maps_to_earliest_account(spark, tmp_path):
    accounts = [
        {"id": "A", "name": " ACME inc", "website": "HTTPS://www.acme.example/about"},
        {
            "id": "B",
            "name": "Acme, Inc.",
            "website": "acme.example",
            "created_date": NEW_YEAR,
        },
        {"id": "C", "name": "Acme Inc", "is_deleted": True},
        {"id": "D", "name": "-"},
        {"id": "E", "name": "?"},
    ]
    duplicates_df = duplicate_accounts(
        spark, write_sources(tmp_path, crm_accounts=accounts)
    )
    assert collect_sorted_rows(duplicates_df) == [("A", " ACME inc", "B", True, None)]


def get_volume_check_results(spark, directory, daily_counts):
    """Return the daily feedback volume statuses for the given row counts.

    The first day's rows go in the source table and the rest in its change feed.
    """
    days = [
        NEW_YEAR + timedelta(n)
        for n, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    initial_rows = [
        {"_row": n, "_synced": day} for n, day in enumerate(days[: daily_counts[0]])
    ]
    changes = [
        {"_seq": n, "_row": 0, "_synced": day}
        for n, day in enumerate(days[daily_counts[0] :])
    ]
    source_dir = write_sources(
        directory, user_feedback=initial_rows, feedback_changes=changes * 2
    )
    volume_df = daily_sync_volume(
        spark, source_dir, NEW_YEAR.date() + timedelta(len(daily_counts) - 1)
    )
    assert (
        collect_sorted_rows(volume_df.filter("source != 'user_feedback'"), "volume")
        == [("empty",)] * 5
    )
    rows = collect_sorted_rows(
        volume_df.filter("source = 'user_feedback'"),
        "sync_date",
        "synced_rows",
        "volume",
    )
    assert [count for _, count, _ in rows] == daily_counts
    return [status for _, _, status in rows]


def test_zero_volume_days_and_spikes_are_flagged(spark, tmp_path):
    statuses = get_volume_check_results(spark, tmp_path, [12, 12, 0, 12, 37, 36, 0])
    assert statuses == ["first", "usual", "low", "usual", "high", "usual", "low"]


def test_every_day_of_long_outage_is_flagged(spark, tmp_path):
    statuses = get_volume_check_results(
        spark, tmp_path, [100] * 10 + [0] * 30 + [9] * 30 + [100]
    )
    assert statuses[9:] == ["usual", *["low"] * 60, "usual"]


def test_bursty_source_is_flagged_only_in_first_idle_period(spark, tmp_path):
    statuses = get_volume_check_results(spark, tmp_path, ([50] * 8 + [0] * 22) * 3)
    assert statuses[8:] == ["low"] * 22 + ["usual"] * 60


def test_spike_in_low_volume_source_is_flagged(spark, tmp_path):
    assert get_volume_check_results(spark, tmp_path, [1, 1, 0, 4, 20])[2:] == [
        "usual",
        "usual",
        "high",
    ]


def test_exact_match_to_deleted_account_id_is_not_flagged_as_typo(spark, tmp_path):
    accounts = [
        {"id": "abc"},
        {"id": "ABC", "_deleted": True},
        {"id": "Abc", "is_deleted": True},
    ]
    customer_ids = ["abc", "ABC", "Abc", "aBC "]
    feedback = [
        {"_row": n, "customer_id": customer_id}
        for n, customer_id in enumerate(customer_ids)
    ]
    source_dir = write_sources(tmp_path, crm_accounts=accounts, user_feedback=feedback)
    assert collect_sorted_rows(mistyped_customer_ids(spark, source_dir)) == [
        ("aBC ", "abc", 1)
    ]
