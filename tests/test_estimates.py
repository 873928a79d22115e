"""Tests that approximate aggregates stay within their error bounds."""

import pytest

from tallyhouse.functions.sketches import (
    estimate_distinct_count,
    build_distinct_sketch,
    merge_sketches,
)
from tallyhouse.jobs import JOBS
from tallyhouse.sources.schemas import RAW_TABLES
from tallyhouse.sql_definitions import with_definitions
from tests.support import assert_scalable_plan, run_sql, run_checks_concurrently

# Per job: the number of leading columns that must match exactly, and SQL for the exact result.
DISTINCT_COUNT_QUERIES = {
    "approx_unique_reviewers": (
        4,
        """
        SELECT ['product_month', 'product', 'month', 'all'][grouping(product_id, month) + 1],
               product_id, month, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(feedback_date, '%Y-%m') AS month FROM user_feedback)
        WHERE _deleted IS NOT TRUE AND product_id IS NOT NULL AND month IS NOT NULL
        GROUP BY CUBE (product_id, month) HAVING count(*) > 0
        """,
    ),
    "approx_rolling_active_users": (
        2,
        with_definitions("""-- uses: timed_sessions
            WITH visits AS (
                SELECT user_id, signed_in_at::DATE AS day FROM timed_sessions
                WHERE user_id IS NOT NULL
            )
            SELECT today, count(*) FILTER (day = today),
                   count(DISTINCT user_id) FILTER (day = today),
                   count(DISTINCT user_id) FILTER (today - day < 7), count(DISTINCT user_id)
            FROM (SELECT DISTINCT day AS today FROM visits)
            JOIN visits ON day BETWEEN today - 29 AND today GROUP BY today
            """),
    ),
    "approx_source_profile": (
        4,
        " UNION ALL ".join(
            f"SELECT '{table.name}', '{column}', count(*), count(*) - count({column}), "
            f"count(DISTINCT {column}) FROM {table.name}"
            for table in RAW_TABLES
            for column in table.columns
            if column != "jwt"
        ),
    ),
}

RESOLUTION_DAYS_SQL = """
    SELECT assignee, ifnull(list(days) FILTER (days IS NOT NULL), [])
    FROM (SELECT *, resolved::DATE - created::DATE AS days FROM tracker_issues)
    WHERE _deleted IS NOT TRUE GROUP BY assignee
"""


def check_distinct_counts(rows, source_dir, job):
    num_exact, sql = DISTINCT_COUNT_QUERIES[job]
    expected = {row[:num_exact]: row[num_exact:] for row in run_sql(source_dir, sql)[1]}
    assert len(rows) == len(expected)
    pairs = [
        pair
        for row in rows
        for pair in zip(row[num_exact:], expected[row[:num_exact]], strict=True)
    ]
    for estimate, exact_count in pairs:
        assert (estimate == 0) == (exact_count == 0)
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 1)


def check_medians(rows, source_dir):
    days_by_assignee = dict(run_sql(source_dir, RESOLUTION_DAYS_SQL)[1])
    assert len(rows) == len(days_by_assignee)
    for assignee, count, median in rows:
        values = days_by_assignee[assignee]
        assert count == len(values)
        assert median in (values or [None])
        assert sum(value <= median for value in values) >= 0.49 * count
        assert sum(value >= median for value in values) >= 0.49 * count


@pytest.fixture(scope="module")
def estimation(request, spark, data_dir, messy_dir, empty_dir):
    source_dirs = {
        "large": str(data_dir / "sf0.1"),
        "messy": messy_dir,
        "empty": empty_dir,
    }

    def check(data, job):
        result_df = JOBS[job](spark, source_dirs[data])
        assert_scalable_plan(result_df)
        rows = result_df.collect()
        if job in DISTINCT_COUNT_QUERIES:
            check_distinct_counts(rows, source_dirs[data], job)
        else:
            check_medians(rows, source_dirs[data])

    yield from run_checks_concurrently(request, check)


@pytest.mark.parametrize("job", [*DISTINCT_COUNT_QUERIES, "approx_assignee_median"])
@pytest.mark.parametrize("data", ["large", "messy", "empty"])
def test_estimate_is_within_error_bounds(estimation, data, job):
    estimation(data=data, job=job)


def test_merged_sketches_count_shared_values_once(spark):
    values_df = spark.range(600_000).selectExpr(
        "id % 7 AS part", "id % 200000 AS value"
    )
    sketches_df = values_df.groupBy("part").agg(
        build_distinct_sketch("value").alias("sketch")
    )
    (estimate,) = sketches_df.agg(
        estimate_distinct_count(merge_sketches("sketch"))
    ).first()
    assert estimate == pytest.approx(200_000, rel=0.03)
