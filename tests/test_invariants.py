"""Tests for cross-table consistency and invariance to tombstones and input partitioning."""

import pytest
from pyspark.sql.functions import lit

from tallyhouse.plans.catalog import (
    MARTS,
    TABLES,
    TableSelection,
    compute_tables,
    read_raw_inputs,
)
from tallyhouse.quality.reconciliation import finance_reconciliation
from tallyhouse.reports.finance import finance_without_reuploads
from tallyhouse.session import run_concurrently
from tests.support import assert_same_rows

MART_NAMES = [table.name for table in TableSelection(tags=[MARTS]).resolve()]


def collect_marts(spark, source_dir, sources=None):
    mart_dfs = compute_tables(spark, source_dir, *MART_NAMES, sources=sources)
    return dict(
        zip(MART_NAMES, run_concurrently(spark, *(df.collect for df in mart_dfs)))
    )


@pytest.fixture(scope="module")
def marts(spark, sample_dir):
    return collect_marts(spark, sample_dir)


def test_tombstones_and_partitioning_do_not_affect_marts(spark, sample_dir, marts):
    modified_sources = {
        name: df.union(df.withColumn("_deleted", lit(True))).repartition(7)
        for name, df in read_raw_inputs(spark, sample_dir, TABLES).items()
    }
    for name, rows in collect_marts(spark, sample_dir, modified_sources).items():
        assert set(rows) == set(marts[name]), name
        assert_same_rows(rows, marts[name])


def test_revenue_reconciles_across_reports(spark, sample_dir, marts):
    outcomes_df = (
        finance_reconciliation(spark, sample_dir)
        .groupBy("outcome")
        .sum("total_revenue")
    )
    raw_totals = dict(outcomes_df.collect())
    periods = marts["financial_overview"]
    months = marts["revenue_vs_sentiment"]
    grand_total = raw_totals["reported"] + raw_totals["undated"]
    assert sum(period.total_revenue for period in periods) == grand_total
    assert {p.cumulative_revenue for p in periods if p.report_date is None} == {
        grand_total
    }
    assert sum(month.monthly_revenue or 0 for month in months) == raw_totals["reported"]
    deduplicated = finance_without_reuploads(spark, sample_dir).dropna().collect()
    assert (
        sum(m.monthly_revenue + m.superseded_revenue for m in deduplicated)
        == raw_totals["reported"]
    )
