"""Test staging tables and marts against hand-calculated results for a small dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.marts.engineering import assess_engineering, summarise_assignees
from tallyhouse.operators.checks import run_checks
from tallyhouse.plans.build import build
from tallyhouse.quality.marts import MART_CHECKS
from tallyhouse.sources.schemas import ISSUES
from tallyhouse.staging.issues import stage_issues
from tests.support import make_source_df, collect_sorted_rows, write_sources

RUN_DATE = date(2024, 3, 1)


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


ACCOUNT_ROWS = make_records(
    "id created_date is_deleted _deleted",
    ("A1", datetime(2024, 2, 29, 23, 59), False, False),
    ("A2", datetime(2024, 1, 1), None, None),
    ("A3", None, False, False),
    ("A4", datetime(2024, 3, 1), False, False),
    ("A5", datetime(2024, 1, 1), True, False),
    ("A6", datetime(2024, 1, 1), False, True),
)
FEEDBACK_ROWS = make_records(
    "_row customer_id product_id rating comment feedback_date _deleted",
    (1, "A1", "P1", 5, " great ", date(2024, 1, 5), False),
    (2, "A1", "P1", 4, "   ", date(2024, 1, 20), None),
    (3, "A2", "P2", 4, None, date(2024, 2, 1), False),
    (4, "A2", "P2", 2, "slow", date(2024, 2, 2), False),
    (5, "A3", "P3", 1, "", date(2024, 2, 3), False),
    (6, "A3", "P4", None, "n/a", None, False),
    (7, "ZZ", "P1", 5, None, date(2024, 3, 1), False),
    (8, "A1", "P1", 1, "x", date(2024, 1, 6), True),
    (9, None, "P2", 3, None, date(2023, 12, 1), False),
)
SESSION_ROWS = [
    {"_id": f"s{n}", "user_id": user, "_deleted": n == 11}
    for n, user in enumerate(["A1"] * 11 + ["A2"] * 4 + ["A3"])
]
LINE_ROWS = make_records(
    "_file _line report_date revenue expenses _deleted",
    ("a", 1, "2024-01-31", Decimal(100), Decimal(60), False),
    ("a", 2, "2024-01-31", Decimal(50), None, None),
    ("a", 3, "2024-02-29", Decimal(0), Decimal(10), False),
    ("b", 1, "2024-02-29", Decimal(200), Decimal(150), False),
    ("b", 2, "2024-03-01", Decimal(100), Decimal(100), False),
    ("b", 3, "31/01/2024", Decimal(40), Decimal(10), False),
    ("b", 4, "report_date", None, None, False),
    ("b", 5, "2024-01-31", Decimal(999), Decimal(0), True),
)
ISSUE_ROWS = make_records(
    "id assignee priority created resolved time_spent",
    (1, "e1", 1, datetime(2024, 1, 1, 23, 59), datetime(2024, 1, 2, 0, 1), 3618),
    (2, "e1", 2, datetime(2024, 1, 1), datetime(2024, 1, 3), None),
    (3, "e2", 3, datetime(2024, 1, 1), datetime(2024, 1, 5), 1800),
    (4, "e2", 4, datetime(2024, 1, 1), datetime(2024, 1, 10), 1800),
    (5, "e2", 5, datetime(2024, 2, 1), None, None),
    (6, "e3", None, datetime(2024, 2, 20), None, None),
    (7, None, 1, datetime(2024, 1, 1), datetime(2024, 2, 10), None),
)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    source_dir = write_sources(
        tmp_path_factory.mktemp("worked"),
        crm_accounts=ACCOUNT_ROWS,
        user_feedback=FEEDBACK_ROWS,
        login_sessions=SESSION_ROWS,
        financial_lines=LINE_ROWS,
        tracker_issues=ISSUE_ROWS,
    )
    return build(spark, source_dir, None, RUN_DATE).snapshot()


def read_columns(snapshot, table, columns):
    return collect_sorted_rows(snapshot.read(table), *columns.split())


def test_staged_accounts(stored):
    ages = read_columns(stored, "clean_accounts", "account_id account_age_days")
    assert ages == [("A1", 1), ("A2", 60), ("A3", None), ("A4", 0)]


def test_staged_issues(stored):
    columns = "issue_id priority_label days_to_resolve time_spent_hours"
    assert read_columns(stored, "clean_issues", columns) == [
        (1, "Highest", 1, 1.01),
        (2, "High", 2, 0.0),
        (3, "Medium", 4, 0.5),
        (4, "Low", 9, 0.5),
        (5, "Lowest", 29, 0.0),
        (6, "Unknown", 10, 0.0),
        (7, "Highest", 40, 0.0),
    ]


def test_staged_finance_lines(stored):
    columns = "report_line_id fiscal_month profit profit_margin_pct is_profitable"
    assert read_columns(stored, "clean_financials", columns) == [
        ("a::1", "2024-01", 40, 40.0, True),
        ("a::2", "2024-01", 50, 100.0, True),
        ("a::3", "2024-02", -10, None, False),
        ("b::1", "2024-02", 50, 25.0, True),
        ("b::2", "2024-03", 0, 0.0, False),
        ("b::3", None, 30, 75.0, True),
    ]


def test_customer_mart(stored):
    columns = """account_id total_feedback_count avg_rating positive_feedback_pct nps_proxy
        active_session_count customer_health_score health_tier"""
    assert read_columns(stored, "customer_360", columns) == [
        ("A1", 2, 4.5, 100.0, 100.0, 11, 95.0, "Healthy"),
        ("A2", 2, 3.0, 50.0, 0.0, 3, 51.0, "At Risk"),
        ("A3", 2, 1.0, 0.0, -50.0, 1, 12.0, "Critical"),
        ("A4", 0, None, 0.0, None, 0, 0.0, "Critical"),
    ]


def test_product_mart(stored):
    columns = """product_id total_reviews unique_reviewers avg_rating positive_pct negative_pct
        comment_rate_pct product_sentiment"""
    assert read_columns(stored, "product_feedback", columns) == [
        ("P1", 3, 2, 4.67, 100.0, 0.0, 33.3, "Loved"),
        ("P2", 3, 1, 3.0, 33.3, 33.3, 33.3, "Mixed"),
        ("P3", 1, 1, 1.0, 0.0, 100.0, 0.0, "Struggling"),
        ("P4", 1, 1, None, 0.0, 0.0, 100.0, "Struggling"),
    ]


def test_financial_overview(stored):
    columns = """report_date source_file total_revenue total_profit profit_margin_pct
        prev_period_revenue revenue_growth_pct cumulative_revenue cumulative_profit"""
    assert read_columns(stored, "financial_overview", columns) == [
        (date(2024, 1, 31), "a", 150, 90, 60.0, None, None, 150, 90),
        (date(2024, 2, 29), "a", 0, -10, None, 150, -100.0, 350, 130),
        (date(2024, 2, 29), "b", 200, 50, 25.0, 0, None, 350, 130),
        (date(2024, 3, 1), "b", 100, 0, 0.0, 200, -50.0, 450, 130),
        (None, "b", 40, 30, 75.0, 100, -60.0, 490, 160),
    ]


def test_revenue_vs_sentiment(stored):
    columns = """fiscal_month monthly_profit avg_profit_margin_pct monthly_feedback_count
        monthly_avg_rating month_signal"""
    assert read_columns(stored, "revenue_vs_sentiment", columns) == [
        ("2023-12", None, None, 1, 3.0, "Needs Focus"),
        ("2024-01", 90, 60.0, 2, 4.5, "Growing & Loved"),
        ("2024-02", 40, 25.0, 3, 2.33, "Growing but Struggling"),
        ("2024-03", 0, 0.0, 1, 5.0, "Loved but Unprofitable"),
    ]


def test_engineering_mart(stored):
    columns = """assignee resolution_rate_pct high_priority_pct median_days_to_resolve
        team_avg_days_to_resolve days_vs_team_avg speed_vs_team performance_tier"""
    assert read_columns(stored, "engineering_health", columns) == [
        ("e1", 100.0, 100.0, 1.5, 4.0, -2.5, "Faster than average", "High Performer"),
        ("e2", 66.7, 0.0, 6.5, 4.0, 2.5, "Slower than average", "On Track"),
        ("e3", 0.0, 0.0, None, 4.0, None, "On par", "Needs Attention"),
    ]


def test_only_open_issues_uniqueness_check_fails(stored):
    failed_df = run_checks(stored.read, MART_CHECKS).filter("not passed")
    assert collect_sorted_rows(failed_df) == [
        ("engineering_health", "open_issues", "unique", 1, False)
    ]


def stage_resolved_issues(spark, **days_by_assignee):
    rows = [
        {
            "assignee": name,
            "created": datetime(2024, 1, 1),
            "resolved": datetime(2024, 1, 1 + n),
        }
        for name, days in days_by_assignee.items()
        for n in days
    ]
    return stage_issues(make_source_df(spark, ISSUES, *rows), RUN_DATE)


def test_tie_with_team_mean_is_unaffected_by_floating_point_error(spark):
    # In double precision, the mean of 0.1, 0.2 and 0.3 is slightly greater than 0.2.
    issues_df = stage_resolved_issues(
        spark, a=[1] + [0] * 9, b=[2] + [0] * 9, c=[3] + [0] * 9
    )
    tied_df = assess_engineering(issues_df).filter("assignee = 'b'")
    assert collect_sorted_rows(tied_df, "speed_vs_team", "performance_tier") == [
        ("On par", "High Performer")
    ]


@pytest.mark.parametrize("approximate, median", [(False, 2.5), (True, 2.0)])
def test_median_with_even_row_count(spark, approximate, median):
    summary_df = summarise_assignees(
        stage_resolved_issues(spark, a=[1, 2, 3, 10]), approximate=approximate
    )
    assert collect_sorted_rows(summary_df, "median_days_to_resolve") == [(median,)]
