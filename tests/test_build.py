"""Tests for table selection, builds, restarts and gated publishing."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.defaults import RUN_DATE
from tallyhouse.plans import tables
from tallyhouse.plans.build import BuildError, BuildRecord, build, restart
from tallyhouse.plans.catalog import TABLES, TableSelection
from tallyhouse.plans.release import gated_publish
from tallyhouse.plans.runs import report_attempts
from tallyhouse.sources.reader import MissingColumnsError
from tallyhouse.sources.schemas import ISSUES
from tallyhouse.sources.settings import Settings, source_name
from tallyhouse.sources.warehouse import NotStoredError, Warehouse
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    with_failing_task,
    collect_sorted_rows,
    get_reference_sql,
    read_stored_text,
    write_sources,
)


@pytest.mark.parametrize(
    "selection, names",
    [
        (TableSelection(["customer_360"]), "customer_360"),
        (TableSelection(tags=["finance"]), "financial_overview revenue_vs_sentiment"),
        (TableSelection(["clean_issues"], ["feedback"]), "clean_feedback clean_issues"),
        (
            TableSelection(["clean_accounts"], with_dependants=True),
            "clean_accounts customer_360",
        ),
        (
            TableSelection(["clean_financials"], with_dependants=True),
            "clean_financials financial_overview revenue_vs_sentiment",
        ),
        (
            TableSelection(["revenue_vs_sentiment"], with_inputs=True),
            "clean_feedback clean_financials financial_overview revenue_vs_sentiment",
        ),
    ],
)
def test_selection_resolves_to_expected_tables(selection, names):
    assert [table.name for table in selection.resolve()] == names.split()


@pytest.mark.parametrize(
    "selection, error",
    [
        (TableSelection(["customers"]), ValueError),
        (TableSelection(tags=["sales"]), ValueError),
        (TableSelection(["clean_accounts", "customer_360"]), NotStoredError),
        (TableSelection(), MissingColumnsError),
    ],
)
def test_invalid_request_fails_before_writing(spark, tmp_path, selection, error):
    source_dir = write_sources(tmp_path)
    pq.write_table(
        make_arrow_table(ISSUES, []).drop_columns(["key"]),
        tmp_path / source_name(ISSUES),
    )
    with pytest.raises(error):
        build(spark, source_dir, tmp_path / "target", RUN_DATE, selection)
    assert not (tmp_path / "target").exists()


def test_rebuilds_single_mart_from_stored_tables(spark, messy_dir, tmp_path):
    selection = TableSelection(["customer_360"], with_inputs=True)
    before = build(spark, messy_dir, tmp_path, RUN_DATE, selection).snapshot()
    after = build(
        spark, "nowhere", tmp_path, RUN_DATE, TableSelection(["customer_360"])
    ).snapshot()
    rewritten = [
        name for name in after.tables if after.table(name) != before.table(name)
    ]
    assert rewritten == ["customer_360"]
    assert collect_sorted_rows(after.read("customer_360")) == collect_sorted_rows(
        before.read("customer_360")
    )


@pytest.mark.parametrize("approximate, median", [(False, 2.5), (True, 2.0)])
def test_engineering_health_respects_median_setting(
    spark, tmp_path, approximate, median
):
    issue = {"assignee": "ann", "created": datetime(2024, 1, 1)}
    issues = [
        issue | {"id": n, "resolved": datetime(2024, 1, 1 + n)} for n in (1, 2, 3, 10)
    ]
    source_dir = write_sources(tmp_path, tracker_issues=issues)
    health_df = tables.engineering_health(
        spark, Settings(source_dir, approximate_median=approximate)
    )
    assert collect_sorted_rows(health_df, "median_days_to_resolve") == [(median,)]


def test_session_tokens_are_not_persisted(spark, tmp_path):
    # This is a dummy token, not a real credential.
    session = {"_id": "some-session", "jwt": "made-up-token"}
    source_dir = write_sources(tmp_path / "raw", login_sessions=[session])
    build(spark, source_dir, tmp_path / "target", RUN_DATE)
    assert "some-session" in read_stored_text(tmp_path / "target")
    assert "made-up-token" not in read_stored_text(tmp_path / "target")


def tables_with_fault(name):
    def inject_fault(table):
        return replace(
            table, transform=lambda *inputs: with_failing_task(table.transform(*inputs))
        )

    return [inject_fault(table) if table.name == name else table for table in TABLES]


def test_restart_builds_only_unfinished_tables_with_original_run_date(
    spark, messy_dir, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    run_date = date(2025, 1, 1)
    with pytest.raises(BuildError, match="clean_accounts, customer_360"):
        build(
            spark,
            messy_dir,
            warehouse,
            run_date,
            catalog=tables_with_fault("clean_accounts"),
        )
    completed_tables = warehouse.snapshot().tables
    assert len(completed_tables) == 8
    assert BuildRecord.of(warehouse).unfinished() == ["clean_accounts", "customer_360"]

    with pytest.raises(BuildError):
        restart(spark, messy_dir, tmp_path, catalog=tables_with_fault("customer_360"))
    restart(spark, messy_dir, tmp_path)
    snapshot = warehouse.snapshot()
    assert all(
        snapshot.table(name) == table for name, table in completed_tables.items()
    )
    retried_df = (
        report_attempts(warehouse).filter("built_in_attempt > 1").drop("row_count")
    )
    assert collect_sorted_rows(retried_df) == [
        ("clean_accounts", "error", 2),
        ("customer_360", "skipped", 3),
    ]
    as_of_dates_df = snapshot.read("customer_360").selectExpr(
        "date_add(account_created_at::date, account_age_days::int)"
    )
    assert set(collect_sorted_rows(as_of_dates_df.dropna())) == {(run_date,)}
    assert restart(spark, "nowhere", tmp_path).snapshot().notes == snapshot.notes


def test_interrupted_build_can_be_restarted(spark, messy_dir, tmp_path):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    catalog = [replace(table, transform=raise_interrupt) for table in TABLES]
    selection = TableSelection(["product_feedback"], with_inputs=True)
    with pytest.raises(KeyboardInterrupt):
        build(spark, messy_dir, tmp_path, RUN_DATE, selection, catalog=catalog)
    products_df = restart(spark, messy_dir, tmp_path).read("product_feedback")
    assert_matches_sql(products_df, messy_dir, get_reference_sql("product_feedback"))


def test_mart_failing_quality_gate_keeps_previous_version(spark, tmp_path):
    review = {"_row": 1, "product_id": "P1"}
    line = {
        "_file": "a",
        "_line": 1,
        "report_date": "2024-01-31",
        "revenue": Decimal(1),
    }
    valid_dir = write_sources(
        tmp_path / "sound", user_feedback=[review], financial_lines=[line]
    )
    invalid_dir = write_sources(
        tmp_path / "flawed",
        user_feedback=[review, {"_row": 2}, {"_row": 3, "product_id": "P2"}],
        financial_lines=[line, line | {"_file": "b"}],
        tracker_issues=[{"id": 1, "assignee": "ann", "created": datetime(2024, 1, 1)}],
    )
    warehouse = Warehouse(spark, tmp_path / "target")
    assert set(
        collect_sorted_rows(
            gated_publish(spark, valid_dir, warehouse.path), "published"
        )
    ) == {(True,)}

    unpublished_df = gated_publish(spark, invalid_dir, warehouse.path).filter(
        "not published"
    )
    counts = collect_sorted_rows(
        unpublished_df, "table_name", "candidate_rows", "visible_rows"
    )
    assert counts == [("financial_overview", 2, 1), ("product_feedback", 3, 1)]
    assert collect_sorted_rows(warehouse.read("product_feedback"), "product_id") == [
        ("P1",)
    ]
    assert collect_sorted_rows(
        warehouse.read("product_feedback_rejected"), "product_id"
    ) == [(None,)]
    assert collect_sorted_rows(
        warehouse.read("financial_overview_rejected"), "source_file"
    ) == [("a",), ("b",)]
    assert collect_sorted_rows(warehouse.read("engineering_health"), "assignee") == [
        ("ann",)
    ]
    assert not warehouse.has("clean_feedback")


def test_ordered_marts_return_sorted_rows(strained_spark, messy_dir):
    periods = tables.financial_overview(strained_spark, messy_dir).collect()
    sort_keys = [(p.report_date is None, p.report_date, p.source_file) for p in periods]
    assert sort_keys == sorted(sort_keys)
    months = tables.revenue_vs_sentiment(strained_spark, messy_dir).collect()
    assert months == sorted(months, key=lambda row: row.fiscal_month)
    assignees = tables.engineering_health(strained_spark, messy_dir).collect()
    assert assignees == sorted(assignees, key=lambda row: -row.resolution_rate_pct)
