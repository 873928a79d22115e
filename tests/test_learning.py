"""Tests that models beat simple baselines on holdout data and have no data leakage."""

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.defaults import RUN_DATE
from tallyhouse.jobs import JOBS
from tallyhouse.learning import (
    forecast,
    lapse,
    ratings,
    resolution,
    segments,
    sentiment,
    themes,
)
from tallyhouse.sources.schemas import (
    ACCOUNTS,
    FEEDBACK,
    FINANCIAL_LINES,
    ISSUES,
    SESSIONS,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.feedback import stage_feedback
from tallyhouse.staging.issues import stage_issues
from tests.messy_data import session_id
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    make_source_df,
    only_scalable_writes,
    collect_sorted_rows,
    run_sql,
    run_checks_concurrently,
    get_reference_sql,
    write_sources,
)

COMMENTS_SQL = """
    SELECT _row, ['Negative', 'Negative', 'Neutral', 'Positive', 'Positive'][
               CASE WHEN rating BETWEEN 1 AND 5 THEN rating END] AS category,
           (category IS NOT NULL AND feedback_date < '2023-07-01') IS TRUE AS is_training
    FROM user_feedback WHERE _deleted IS NOT TRUE AND regexp_matches(comment, '[^ ]')
"""
RATINGS_SQL = """
    SELECT _row, customer_id, product_id, rating, feedback_date < '2023-07-01' AS is_training
    FROM user_feedback
    WHERE _deleted IS NOT TRUE AND rating BETWEEN 1 AND 5
      AND customer_id IS NOT NULL AND product_id IS NOT NULL AND feedback_date IS NOT NULL
"""
DURATIONS_SQL = """
    SELECT id, CASE WHEN resolved >= created THEN resolved::DATE - created::DATE END AS days,
           created < '2023-07-01' AS is_training
    FROM tracker_issues
    WHERE _deleted IS NOT TRUE
      AND (NOT is_training OR days IS NOT NULL AND resolved < '2023-07-01')
"""
CHURN_SQL = f"""
    SELECT user_id, count(*) FILTER (day BETWEEN 0 AND 89) = 0
    FROM (SELECT *, signed_in_at::DATE - DATE '2023-12-01' AS day FROM ({get_reference_sql("timed_sessions")}))
    WHERE user_id IN (SELECT account_id FROM ({get_reference_sql("clean_accounts")}))
    GROUP BY user_id HAVING count(*) FILTER (day BETWEEN -90 AND -1) > 0
"""


def check_holdout_and_get_training_labels(rows, source_dir, sql):
    """Assert that exactly the holdout rows were scored, and return the training labels."""
    all_rows = run_sql(source_dir, sql)[1]
    assert_same_rows(
        [row[:-1] for row in rows], [row[:-1] for row in all_rows if not row[-1]]
    )
    return [row[-2] for row in all_rows if row[-1]]


def check_sentiment(rows, source_dir, realistic):
    labels = check_holdout_and_get_training_labels(rows, source_dir, COMMENTS_SQL)
    assert {row.predicted_category for row in rows} <= {
        "Positive",
        "Neutral",
        "Negative",
    }
    if realistic:
        [(majority_class, _)] = Counter(labels).most_common(1)
        actual, predicted = np.array([row[1:] for row in rows if row.actual_category]).T
        assert np.mean(actual == predicted) >= np.mean(actual == majority_class) + 0.2


def check_ratings(rows, source_dir, realistic):
    labels = check_holdout_and_get_training_labels(rows, source_dir, RATINGS_SQL)
    assert all(1 <= row.predicted_rating <= 5 for row in rows)
    assert len({(*row[1:3], row[4]) for row in rows}) == len({row[1:3] for row in rows})
    if realistic:
        actual, predicted = np.array([row[3:] for row in rows]).T
        assert np.linalg.norm(actual - predicted) <= 0.9 * np.linalg.norm(
            actual - np.mean(labels)
        )


def check_resolution(rows, source_dir, realistic):
    labels = check_holdout_and_get_training_labels(rows, source_dir, DURATIONS_SQL)
    assert all(0 <= row.predicted_days < math.inf for row in rows)
    if realistic:
        actual, predicted = np.array(
            [row[1:] for row in rows if row.actual_days is not None]
        ).T
        assert (
            abs(actual - predicted).mean()
            <= 0.8 * abs(actual - np.median(labels)).mean()
        )


def check_lapses(rows, source_dir, realistic):
    assert_same_rows([row[:2] for row in rows], run_sql(source_dir, CHURN_SQL)[1])
    assert all(0 <= row.lapse_probability <= 1 for row in rows)
    if realistic:
        churned_scores = [row.lapse_probability for row in rows if row.lapsed]
        retained_scores = [row.lapse_probability for row in rows if not row.lapsed]
        assert np.greater.outer(churned_scores, retained_scores).mean() >= 0.7


def check_segments(rows, source_dir, realistic):
    rated_accounts_sql = f"""SELECT account_id, avg_rating, total_feedback_count, active_session_count
        FROM ({get_reference_sql("customer_360")}) WHERE avg_rating IS NOT NULL"""
    assert_same_rows(
        [row[:-1] for row in rows], run_sql(source_dir, rated_accounts_sql)[1]
    )
    assert {row.segment for row in rows} <= set(range(5))
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})
    if realistic:
        features = np.array(
            [[row[1], math.log1p(row[2]), math.log1p(row[3])] for row in rows]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        labels = np.array([row.segment for row in rows])
        centroids = np.array([features[labels == n].mean(axis=0) for n in range(5)])
        nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
        assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()
        assert np.mean(nearest == labels) >= 0.97
        assert centroids[:, 0].argmin() == 0


def check_forecast(rows, source_dir, realistic):
    with_history = [row for row in rows if row.last_reported_month]
    assert all(
        0 <= r.low_revenue <= r.forecast_revenue <= r.high_revenue < math.inf
        for r in with_history
    )
    units_sql = f"SELECT DISTINCT business_unit FROM ({get_reference_sql('unit_monthly_results')})"
    assert {row[:1] for row in rows} == set(run_sql(source_dir, units_sql)[1])
    assert set(Counter(row.business_unit for row in rows).values()) <= {3}
    if realistic:
        assert {row.fiscal_month for row in rows} == {"2024-02", "2024-03", "2024-04"}


def check_backtest(rows, _, realistic):
    if realistic:
        assert sorted(row.months_ahead for row in rows) == [1, 2, 3]
        assert all(row.forecast_error_pct < row.naive_error_pct for row in rows)
        assert all(65 <= row.interval_coverage_pct <= 95 for row in rows)


def check_themes(rows, source_dir, realistic):
    complaints_sql = f"""SELECT product_id, list(lower(comment)) FROM ({get_reference_sql("clean_feedback")})
        WHERE rating < 3 AND has_comment AND product_id IS NOT NULL GROUP BY product_id"""
    comments = dict(run_sql(source_dir, complaints_sql)[1])
    assert {r.product_id: r.negative_comments for r in rows} == {
        p: len(comments[p]) for p in comments
    }
    assert len({(row.product_id, row.theme) for row in rows}) == len(rows)
    if realistic:
        # In the sample complaints, "the" precedes the feature name and never a sentiment word.
        theme_rows = [row for row in rows if row.theme]
        counts = [
            " ".join(comments[row.product_id]).count(f"the {row.theme}")
            for row in theme_rows
        ]
        is_close = [
            abs(count - row.mentions) <= 0.2 * count
            for count, row in zip(counts, theme_rows)
        ]
        assert np.mean(is_close) >= 0.95
        assert all(
            row.theme and row.symptom for row in rows if row.negative_comments >= 30
        )


MODEL_CHECKS = {
    "comment_sentiment_model": check_sentiment,
    "product_rating_model": check_ratings,
    "resolution_time_model": check_resolution,
    "account_lapse_model": check_lapses,
    "customer_segments": check_segments,
    "revenue_forecast": check_forecast,
    "revenue_forecast_backtest": check_backtest,
    "comment_themes": check_themes,
}


@pytest.fixture(scope="module")
def evaluation(request, spark, strained_spark, data_dir, messy_dir, empty_dir):
    inputs = {
        "sample": (spark, str(data_dir / "sf0.01")),
        "large": (spark, str(data_dir / "sf0.1")),
        "messy": (strained_spark, messy_dir),
        "empty": (spark, empty_dir),
    }

    def check(data, job):
        session, source_dir = inputs[data]
        result_df = JOBS[job](session, source_dir)
        MODEL_CHECKS[job](result_df.collect(), source_dir, data in ("sample", "large"))
        assert_scalable_plan(result_df)

    with only_scalable_writes():
        yield from run_checks_concurrently(request, check)


@pytest.mark.parametrize("job", MODEL_CHECKS)
@pytest.mark.parametrize("data", ["sample", "large", "messy", "empty"])
def test_model_scores_expected_rows_and_meets_thresholds(evaluation, data, job):
    evaluation(data=data, job=job)


def test_feedback_models_ignore_post_cutoff_ratings_and_can_be_reloaded(
    spark, tmp_path
):
    def make_reviews(day, rating_values):
        samples = zip(["good", "not good"], ["P1", "P2"], rating_values)
        return [
            {
                "customer_id": "A",
                "comment": c,
                "product_id": p,
                "rating": r,
                "feedback_date": day,
            }
            for c, p, r in samples
        ]

    # Rows on or after the cutoff have the opposite labels and far outnumber the training rows.
    rows = (
        make_reviews(date(2023, 6, 30), [5, 1]) * 5
        + make_reviews(date(2023, 7, 1), [1, 5]) * 50
    )
    rows = [row | {"_row": row_id} for row_id, row in enumerate(rows)]
    source_dir = write_sources(tmp_path, user_feedback=rows)
    warehouse = Warehouse(spark)
    sentiment.comment_sentiment_model(spark, source_dir, warehouse.path)
    ratings.product_rating_model(spark, source_dir, warehouse.path)

    new_reviews = [
        (1, " GOOD ", "P1"),
        (2, "Not good!", "P2"),
        (3, "使いにくい", "unseen"),
    ]
    new_reviews = spark.createDataFrame(
        new_reviews, "n int, comment string, product_id string"
    )
    categories = dict(
        collect_sorted_rows(
            sentiment.predict_sentiment(warehouse, new_reviews),
            "n",
            "predicted_category",
        )
    )
    assert (categories[1], categories[2]) == ("Positive", "Negative")
    assert categories[3] in ("Positive", "Negative")
    predictions_df = ratings.predict_ratings(
        warehouse, new_reviews.selectExpr("*", "'stranger' AS customer_id")
    )
    assert collect_sorted_rows(predictions_df, "n", "predicted_rating") == [
        (1, 4.0),
        (2, 2.0),
        (3, 3.0),
    ]


def test_predict_raises_for_untrained_model(spark):
    with pytest.raises(LookupError, match="not been trained"):
        sentiment.predict_sentiment(Warehouse(spark), make_source_df(spark, FEEDBACK))


def test_resolution_model_ignores_issues_resolved_after_cutoff(spark, tmp_path):
    issues = [
        {"id": 1, "created": datetime(2023, 6, 1), "resolved": datetime(2023, 6, 4)},
        {"id": 2, "created": datetime(2023, 1, 1), "resolved": datetime(2023, 7, 1)},
        {
            "id": 3,
            "created": datetime(2023, 6, 1, 12),
            "resolved": datetime(2023, 6, 1, 11),
        },
    ]
    source_dir = write_sources(tmp_path, tracker_issues=issues)
    warehouse = Warehouse(spark)
    resolution.resolution_time_model(spark, source_dir, warehouse.path)
    new_issues_df = stage_issues(
        make_source_df(spark, ISSUES, {"assignee": "new", "original_estimate": -9}),
        RUN_DATE,
    )
    predicted = collect_sorted_rows(
        resolution.predict_resolution_time(warehouse, new_issues_df), "predicted_days"
    )
    assert predicted == [(pytest.approx(3, abs=1e-4),)]


def test_churn_features_exclude_data_on_or_after_cutoff(spark):
    cutoff = datetime(2023, 12, 1)
    before_cutoff = datetime(2023, 11, 30, 23, 59, 59)
    sign_ins = [
        ("stays", before_cutoff),
        ("lapses", before_cutoff),
        ("stays", cutoff),
        ("idle", datetime(2023, 9, 1)),
    ]
    sessions = [
        {"_id": session_id(ts, n), "user_id": user}
        for n, (user, ts) in enumerate(sign_ins)
    ]
    features_df = lapse.build_active_account_features(
        make_source_df(
            spark, ACCOUNTS, {"id": "stays"}, {"id": "lapses"}, {"id": "idle"}
        ),
        make_source_df(
            spark,
            FEEDBACK,
            {"customer_id": "stays", "rating": 5, "feedback_date": cutoff.date()},
        ),
        make_source_df(spark, SESSIONS, *sessions),
        cutoff.date(),
    )
    churned, retained = collect_sorted_rows(features_df)
    assert (churned[:2], retained[:2]) == (("lapses", True), ("stays", False))
    assert churned[2] == retained[2]


def test_identical_accounts_form_one_segment(spark):
    rows = [(account, 3.3, 7, 0) for account in "abc"]
    accounts_df = spark.createDataFrame(rows, ["account_id", *segments.FEATURE_COLUMNS])
    assert (
        collect_sorted_rows(segments.segment_customers(accounts_df), "segment")
        == [(0,)] * 3
    )


def test_forecast_tracks_sentiment_despite_duplicates_and_outliers(spark, tmp_path):
    months = [date(2020 + n // 12, n % 12 + 1, 1) for n in range(49)]
    monthly_ratings = [*np.random.default_rng(4).integers(1, 6, 48).tolist(), 5]
    feedback = [
        {"_row": n, "rating": monthly_ratings[n], "feedback_date": months[n]}
        for n in range(49)
    ]
    # Each rating point in the previous month increases revenue by 20%.
    lines = [
        {
            "_file": f"finance/{unit}/{day}.csv",
            "_line": 1,
            "id": f"{unit}{day}",
            "report_date": str(day),
            "revenue": Decimal(round(base_revenue * 1.2**previous_rating)),
        }
        for unit, base_revenue in {"small": 1000, "middle": 5000, "large": 9000}.items()
        for day, previous_rating in zip(months[1:], monthly_ratings)
    ]
    lines += [line | {"_file": line["_file"] + " copy"} for line in lines[24:48]]
    lines[60]["revenue"] *= 1000
    lines.append(
        lines[0] | {"_file": "finance/idle/a.csv", "id": None, "revenue": Decimal(0)}
    )
    source_dir = write_sources(tmp_path, financial_lines=lines, user_feedback=feedback)
    forecast_df = forecast.revenue_forecast(spark, source_dir, horizon=1)
    assert collect_sorted_rows(forecast_df, "forecast_revenue") == [
        (pytest.approx(base_revenue * 1.2**5, rel=0.03),)
        for base_revenue in (0, 1000, 5000, 9000)
    ]


def make_monthly_finance_lines(unit, month_offsets, revenue=1000):
    """Build one financial line for `unit` per offset, counted in months before February 2024."""
    report_dates = [
        date(2024 + (1 - offset) // 12, (1 - offset) % 12 + 1, 1)
        for offset in month_offsets
    ]
    line = {"_file": f"finance/{unit}/all.csv", "revenue": Decimal(revenue)}
    return [
        line | {"_line": n, "report_date": str(day)}
        for n, day in enumerate(report_dates)
    ]


def test_forecast_keeps_full_unit_history_when_units_are_added(spark, tmp_path):
    lines = make_monthly_finance_lines(
        "old", range(1, 85)
    ) + make_monthly_finance_lines("closed", range(2, 14))
    lines += [
        line for n in range(20) for line in make_monthly_finance_lines(f"new{n}", [1])
    ]
    source_dir = write_sources(
        tmp_path, financial_lines=lines + make_monthly_finance_lines("early", [0])
    )
    forecast_df = forecast.revenue_forecast(spark, source_dir, horizon=1)
    columns = "business_unit", "history_months", "forecast_revenue"
    assert collect_sorted_rows(
        forecast_df.filter("business_unit NOT LIKE 'new%'"), *columns
    ) == [
        ("closed", 12, 1000.0),
        ("early", 0, None),
        ("old", 84, 1000.0),
    ]


def test_forecast_ignores_data_after_origin(spark):
    past_lines = make_monthly_finance_lines(
        "old", range(6, 30), 500
    ) + make_monthly_finance_lines("other", range(6, 12), 900)
    future_lines = [
        line
        for n in range(40)
        for line in make_monthly_finance_lines(f"new{n}", [1, 2], 10**6)
    ]

    def run_backtest(lines, monthly_ratings):
        history = forecast.build_revenue_history(
            make_source_df(spark, FINANCIAL_LINES, *lines)
        )
        origins = forecast.get_closed_months(history, RUN_DATE)[22:24]
        return origins, collect_sorted_rows(
            forecast.forecast_units(history, monthly_ratings, origins, horizon=2)
        )

    assert run_backtest(past_lines, {}) == run_backtest(
        past_lines + future_lines, {2024 * 12: 1.0}
    )


def test_themes_are_product_specific_and_exclude_sentiment_and_secrets(spark):
    # The comments are synthetic and the token is not a real credential.
    comments = [
        (
            "P1",
            "Hi. Well. This week the import wizard is down: made.Up3x.t0kenQz9Lm. Please fix",
        ),
        ("P2", "Hi. " + "Well. " * 5000 + "The audit log is NOT reliable. Please fix"),
        ("P3", "two-factor-authentication"),
        ("P4", "slow...crashes...unusable"),
        ("P5", "made.Up3x.t0kenQz9Lm"),
    ]
    rows = [
        {"rating": 1, "product_id": p, "comment": c}
        for p, c in comments * 3 + [("P6", "meh")]
    ]
    themes_df = themes.discover_themes(
        stage_feedback(make_source_df(spark, FEEDBACK, *rows))
    )
    assert collect_sorted_rows(
        themes_df, "product_id", "theme", "symptom", "share_pct"
    ) == [
        ("P1", "import wizard", "is down", 100.0),
        ("P2", "audit log", "is not reliable", 100.0),
        ("P3", "two-factor-authentication", None, 100.0),
        *(("P4", theme, None, 100.0) for theme in ("crashes", "slow", "unusable")),
        ("P5", None, None, None),
        ("P6", None, None, None),
    ]
