"""Test jobs on small datasets against expected results calculated by hand rather than with SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.reports.history import customer_health_backfill
from tests.messy_data import session_id
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_checks_concurrently,
    write_sources,
)


def make_timestamp(month, day=1, *time_parts):
    """Return a datetime in 2024."""
    return datetime(2024, month, day, *time_parts)


def session(user_id, started, ended=None, serial=0):
    row = {"_id": session_id(started, serial), "user_id": user_id}
    return row | ({"_deleted": True, "_synced": ended} if ended else {})


def add_row_numbers(column, *rows):
    return [{column: number} | row for number, row in enumerate(rows, start=1)]


def make_feedback_rows(*rows, **common_fields):
    """Build feedback rows from (rating, feedback date) pairs."""
    return add_row_numbers(
        "_row",
        *({"rating": r, "feedback_date": day} | common_fields for r, day in rows),
    )


def make_finance_lines(*rows):
    """Build finance lines for a single business unit from (report date, revenue) pairs."""
    base_line = {"_file": "f/north/a.csv", "expenses": Decimal(10)}
    return add_row_numbers(
        "_line",
        *(base_line | {"report_date": d, "revenue": Decimal(r)} for d, r in rows),
    )


# Health scores are 40 + 30 + 2 for account A and 0 for B. The change feeds delete B, insert C,
# and update A's feedback rating to 1.
COMPANY_TABLES = {
    "crm_accounts": [
        {"id": "A", "created_date": make_timestamp(3)},
        {"id": "B"},
        {"id": "X", "is_deleted": True},
    ],
    "user_feedback": make_feedback_rows(
        (4, date(2024, 1, 5)), customer_id="A", product_id="P"
    ),
    "login_sessions": [
        session("A", make_timestamp(1)),
        session("A", make_timestamp(2), ended=make_timestamp(2, 2)),
    ],
    "tracker_issues": add_row_numbers(
        "id", {"assignee": "ann", "resolved": make_timestamp(1)}, {"assignee": "ann"}
    ),
    "financial_lines": make_finance_lines(("2024-02-01", 100), ("never", 30)),
    "account_changes": add_row_numbers(
        "_seq",
        {"id": "B", "_deleted": True},
        {"id": "C", "rating": "Hot", "active_c": " YES "},
    ),
    "feedback_changes": add_row_numbers(
        "_seq", {"_row": 1, "customer_id": "A", "rating": 1}, {"_row": 2}
    ),
}
# Issue 1 is resolved and reassigned, and a late-arriving version reopens it.
# Issue 2 only receives a replayed record.
ISSUE_TABLES = {
    "tracker_issues": add_row_numbers("id", {"assignee": "ann"}, {}),
    "issue_changes": add_row_numbers(
        "_seq",
        {
            "id": 1,
            "assignee": "bo",
            "resolved": make_timestamp(3),
            "_synced": make_timestamp(3, 9),
        },
        {
            "id": 1,
            "assignee": "bo",
            "resolved": make_timestamp(3),
            "_synced": make_timestamp(3, 1),
        },
        {"id": 1, "assignee": "bo", "_synced": make_timestamp(3, 5)},
        {"id": 2, "_synced": make_timestamp(1)},
        {"id": 3, "_deleted": True},
        {"id": 4},
    )
    * 2,
}
# Ann owns account A until 10 January, then Bo until its deletion on 1 February.
# Cy owns it from March.
ACCOUNT_OWNER_TABLES = {
    "account_versions": add_row_numbers(
        "version_id",
        {"id": "A", "owner_id": "ann", "_synced": datetime(2023, 12, 31, 23)},
        {"id": "A", "owner_id": "overruled", "_synced": make_timestamp(1, 10)},
        {"id": "A", "owner_id": "bo", "_synced": make_timestamp(1, 10)},
        {"id": "A", "owner_id": "overruled", "_synced": make_timestamp(2)},
    ),
    "crm_accounts": [{"id": "A", "_deleted": True, "_synced": make_timestamp(2)}],
    "account_changes": [
        {"_seq": 1, "id": "A", "owner_id": "cy", "_synced": make_timestamp(3)}
    ],
    "user_feedback": make_feedback_rows(
        *((5, date(2024, *month_day)) for month_day in [(1, 9), (1, 10), (2, 1)]),
        (5, None),
        customer_id="A",
    ),
    "login_sessions": [
        session("A", make_timestamp(1), ended=make_timestamp(2)),
        session("A", make_timestamp(1, 2), ended=make_timestamp(1, 3)),
    ],
}
SESSION_TABLES = {
    "login_sessions": [
        session("A", make_timestamp(1, 1), ended=make_timestamp(1, 8)),
        session("A", make_timestamp(1, 8, 0), ended=make_timestamp(1, 9)),
        session("A", make_timestamp(1, 8, 23, 59, 59)),
        session("A", make_timestamp(3), ended=make_timestamp(3)),
        session("B", make_timestamp(1, 2)),
    ],
    "user_feedback": make_feedback_rows(
        (1, date(2024, 1, 7)), (1, date(2024, 1, 8)), customer_id="A"
    ),
}

# Maps each job name to (source tables, query over the job's result, expected rows).
EXAMPLES = {
    "full_build": (
        COMPANY_TABLES,
        "SELECT row_count, control_total FROM {result} WHERE layer = 'marts'",
        [(2, 72.0), (1, 4.0), (2, 110.0), (2, 100.0), (1, 50.0)],
    ),
    "staging_build": (
        COMPANY_TABLES,
        "SELECT * EXCEPT (table_name) FROM {result} WHERE stored_rows < source_rows",
        [("crm_accounts", 3, 0, 1, 2), ("login_sessions", 2, 1, 0, 1)],
    ),
    "tagged_build": (
        COMPANY_TABLES,
        "SELECT table_name, row_count FROM {result} WHERE rebuilt",
        [("clean_feedback", 2), ("financial_overview", 2), ("revenue_vs_sentiment", 1)],
    ),
    "downstream_rebuild": (
        COMPANY_TABLES,
        "SELECT account_id, account_age_days, customer_health_score FROM {result}",
        [("A", 31, 72.0), ("C", None, 0.0)],
    ),
    "open_mart_release": (
        COMPANY_TABLES,
        "SELECT stage, folder_control_total FROM {result} WHERE table_name RLIKE '^(cus|pro)'",
        [("built", 72.0), ("built", 4.0), ("refreshed", 72.0), ("refreshed", 1.0)]
        + [("rebuilt", 12.0), ("rebuilt", 1.0)],
    ),
    "account_custom_fields": (
        COMPANY_TABLES,
        "SELECT account_id, rating, is_active, fields_synced FROM {result}",
        [("A", None, False, False), ("C", "Hot", True, True)],
    ),
    "health_tier_moves": (
        COMPANY_TABLES,
        "SELECT account_id, score_before, score_after, move FROM {result}",
        [("A", 72.0, 12.0, "down"), ("B", 0.0, None, "gone"), ("C", None, 0.0, "new")],
    ),
    "customer_360_changes": (
        {"crm_accounts": COMPANY_TABLES["crm_accounts"]},
        "SELECT DISTINCT * EXCEPT (column_name) FROM {result}",
        [(0, 0, 0, 2, 0, 0)],
    ),
    "latest_feedback_submissions": (
        {
            "user_feedback": add_row_numbers(
                "_row",
                *make_feedback_rows((1, None), (2, None), feedback_id=""),
                {},
                {},
            )
        },
        "SELECT feedback_row_id, rating, copies, ratings_differ FROM {result}",
        [(2, 2, 2, True), (3, None, 1, False), (4, None, 1, False)],
    ),
    "source_key_checks": (
        {
            "tracker_issues": add_row_numbers(
                "id", *({"key": key} for key in [*"KKKk", "", None])
            )
        },
        "SELECT * FROM {result} WHERE NOT passed",
        [("tracker_issues", "key", 6, 1, 1, 2, False)],
    ),
    "orphan_references": (
        COMPANY_TABLES
        | {
            "user_feedback": add_row_numbers(
                "_row", *({"customer_id": c} for c in "AaXX"), {}
            )
        },
        "SELECT orphan_id, child_rows, reason FROM {result}",
        [("a", 1, "missing"), ("X", 2, "deleted")],
    ),
    "merge_issue_changes": (
        ISSUE_TABLES,
        "SELECT issue_id, action, deliveries FROM {result}",
        [(1, "updated", 3), (2, "ignored", 1), (3, "deleted", 1), (4, "inserted", 1)],
    ),
    "stream_issue_transitions": (
        ISSUE_TABLES,
        "SELECT * FROM {result}",
        [(1, 4, 2, 1, 1), (2, 2, 0, 0, 0), (3, 0, 0, 0, 0), (4, 1, 0, 0, 0)],
    ),
    "stream_sync_lag": (
        # All records arrive on 15 March, with sync lags of 6, 14, 10, 74, 43 and 43 days.
        ISSUE_TABLES,
        "SELECT * EXCEPT (feed, hour_start) FROM {result}",
        [(6, 1, make_timestamp(3, 9), 74 * 86_400, 190 * 86_400 / 6)],
    ),
    "stream_hourly_sign_ins": (
        {
            "session_changes": add_row_numbers(
                "_seq",
                *[session("A", make_timestamp(3, 1, 9, 59, 59))] * 2,
                session("A", make_timestamp(3, 1, 9)),
                session(None, make_timestamp(3, 1, 10)),
                session("B", make_timestamp(3, 1, 11), ended=make_timestamp(3, 2)),
            )
        },
        "SELECT * FROM {result}",
        [(make_timestamp(3, 1, 9), 2, 1), (make_timestamp(3, 1, 10), 1, 0)],
    ),
    "sessions_before_feedback": (
        SESSION_TABLES,
        "SELECT feedback_row_id, sign_ins_7d, last_sign_in_at FROM {result}",
        [(1, 1, make_timestamp(1)), (2, 2, make_timestamp(1, 8, 23, 59, 59))],
    ),
    "sign_in_retention": (
        SESSION_TABLES,
        "SELECT * FROM {result}",
        [("2024-01", 0, 2, 2, 100.0), ("2024-01", 2, 1, 2, 50.0)],
    ),
    "peak_concurrent_sessions": (
        SESSION_TABLES,
        "SELECT * FROM {result}",
        [
            ("A", 3, 2, make_timestamp(1, 8, 23, 59, 59)),
            ("B", 1, 1, make_timestamp(1, 2)),
        ],
    ),
    "product_sentiment_trend": (
        {
            "user_feedback": make_feedback_rows(
                *((r, date(2024, m, 1)) for r, m in [(5, 1), (4, 1), (1, 3), (3, 4)]),
                product_id="P",
            )
        },
        "SELECT avg_rating, trailing_avg_rating, prev_month, rating_delta FROM {result}",
        [
            (4.5, 4.5, None, None),
            (1.0, 3.33, "2024-01", -3.5),
            (3.0, 2.0, "2024-03", 2.0),
        ],
    ),
    "daily_issue_backlog": (
        {
            "tracker_issues": add_row_numbers(
                "id",
                {
                    "created": make_timestamp(2, 27, 23),
                    "resolved": make_timestamp(2, 29),
                },
                {"created": make_timestamp(2, 27), "resolved": make_timestamp(1)},
                {"created": make_timestamp(3)},
            )
        },
        "SELECT day(backlog_date), opened_issues, closed_issues, open_issues FROM {result}",
        [(27, 2, 1, 1), (28, 0, 0, 1), (29, 0, 1, 0)],
    ),
    "revenue_sentiment_correlation": (
        {
            "user_feedback": make_feedback_rows(
                (2, date(2024, 1, 1)), (4, date(2024, 2, 1))
            ),
            "financial_lines": make_finance_lines(
                ("2024-02-01", 100), ("2024-03-01", 160)
            ),
        },
        "SELECT * FROM {result}",
        [(0, 1, None, None), (1, 2, 1.0, 30.0), (2, 1, None, None), (3, 0, None, None)],
    ),
    "unit_monthly_results": (
        {
            "financial_lines": make_finance_lines(
                ("2023-11-30", 100), ("2024-2-1", 150), ("never", 7)
            )
        },
        "SELECT fiscal_month, profit, months_skipped, revenue_growth_pct FROM {result}",
        [
            ("2023-11", 90, None, None),
            ("2024-02", 140, 2, 50.0),
            (None, -3, None, None),
        ],
    ),
    "assignee_name_variants": (
        {
            "tracker_issues": add_row_numbers(
                "id", *({"assignee": a} for a in ["ann", "ann", " Ann", "b"])
            )
        },
        "SELECT * FROM {result}",
        [(" Ann", 1, "ann", 2)],
    ),
    "issue_tree_rollup": (
        {
            "tracker_issues": [
                {"id": n, "parent_id": 1, "time_spent": 2**63 - 1} for n in (1, 2)
            ]
        },
        "SELECT * FROM {result}",
        [(1, 1, 1, 1, 2**64 - 2, 0)],
    ),
    "feedback_by_historic_owner": (
        ACCOUNT_OWNER_TABLES,
        "SELECT feedback_row_id, owner_id, current_owner_id, outcome FROM {result}",
        [(1, "ann", "cy", "attributed"), (2, "bo", "cy", "attributed")]
        + [(3, None, "cy", "no_period"), (4, None, "cy", "undated")],
    ),
    "customer_health_backfill": (
        ACCOUNT_OWNER_TABLES,
        "SELECT fiscal_month, owner_id, total_feedback_count, customer_health_score FROM {result}",
        [("2023-12", "ann", 0, 0.0), ("2024-01", "bo", 2, 82.0)],
    ),
}


@pytest.fixture(scope="module")
def worked_example(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def check_job(job):
        sources, query, expected = EXAMPLES[job]
        result_df = JOBS[job](spark, write_sources(root / job, **sources))
        assert_same_rows(spark.sql(query, result=result_df).collect(), expected)

    yield from run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_matches_hand_calculated_result(worked_example, job):
    worked_example(job=job)


def test_backfill_overwrites_only_requested_months(spark, tmp_path):
    def run_backfill(owner, *months):
        accounts = [{"id": "A", "owner_id": owner, "_synced": datetime(2020, 1, 1)}]
        source_dir = write_sources(tmp_path / owner, crm_accounts=accounts)
        return customer_health_backfill(spark, source_dir, tmp_path / "target", *months)

    run_backfill("ann", "2023-11", "2024-01")
    owners = collect_sorted_rows(
        run_backfill("bo", "2023-12", "2023-12"), "fiscal_month", "owner_id"
    )
    assert owners == [("2023-11", "ann"), ("2023-12", "bo"), ("2024-01", "ann")]
