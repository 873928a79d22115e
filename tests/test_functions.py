"""Edge-case tests for rounding, dates, text and business rules."""

from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import dates, numbers, rules, text


@pytest.fixture
def check(strained_spark):
    """Assert that an expression maps inputs to expected outputs, in a time zone with DST."""

    def check_cases(expression, schema, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        outputs = (
            strained_spark.createDataFrame(inputs, schema).select(expression).collect()
        )
        assert dict(zip(cases, (output for (output,) in outputs))) == cases

    return check_cases


def test_percent_divides_before_multiplying(check):
    cases = {
        (23, 80): 28.7,
        (1, 16): 6.3,
        (-1, 16): -6.3,
        (1, 0): None,
        (None, 2): None,
    }
    check(numbers.percent("a", "b"), "a int, b int", cases)


def test_exact_mean_rounds_half_away_from_zero(check):
    pairs = [(total, count) for total in range(-60, 60) for count in (3, 8, 40, 200)]
    pairs.append((5 * 10**8 - 1, 10**11))
    cent = Decimal("0.01")
    cases = {
        (t, n): float((Decimal(t) / n).quantize(cent, ROUND_HALF_UP)) for t, n in pairs
    }
    check(
        numbers.exact_mean("a", "b", 2), "a bigint, b bigint", cases | {(None, 0): None}
    )


def test_seconds_to_hours_rounds_exactly(check):
    cases = {3618: 1.01, 3617: 1.0, -3618: -1.01, 17: 0.0, 18: 0.01, None: 0.0}
    check(
        numbers.seconds_to_hours("a"),
        "a bigint",
        cases | {-(2**63): -2562047788015215.5},
    )


def test_parse_date_accepts_only_valid_year_month_day(check):
    valid = {"2024-02-29": date(2024, 2, 29), " 2024-1-5 ": date(2024, 1, 5)}
    invalid = [
        "2023-02-29",
        "2024-01-05 10:00",
        "2024-01-05\n",
        "\t2024-01-05",
        "24-01-05",
        "2024-01",
    ]
    invalid += ["31/01/2024", "+2024-01-05", "0000-01-01", "", None]
    check(dates.parse_date("a"), "a string", valid | dict.fromkeys(invalid))


def test_days_between_counts_calendar_days(check):
    start = datetime(2024, 1, 1, 23, 59)
    end = datetime(2024, 1, 2, 0, 1)
    cases = {(start, end): 1, (end, start): -1, (None, start): None}
    check(dates.days_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", cases)


def test_timestamp_functions_ignore_session_time_zone(check):
    dst_gap = datetime(2024, 3, 10, 2, 30)
    intervals = {(dst_gap - timedelta(hours=1), dst_gap + timedelta(hours=1)): 7200}
    intervals[dst_gap, dst_gap - timedelta(microseconds=1)] = -1
    check(
        dates.seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", intervals
    )
    check(dates.hour_start("a"), "a timestamp_ntz", {dst_gap: datetime(2024, 3, 10, 2)})
    check(dates.from_epoch_seconds("a"), "a bigint", {1710037800: dst_gap})
    micros_ts = dst_gap.replace(microsecond=7)
    check(
        dates.to_utc_ntz("a"),
        "a timestamp",
        {micros_ts.replace(tzinfo=timezone.utc): micros_ts},
    )
    utc_plus_two = datetime(2024, 3, 10, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    check(dates.utc_timestamp_literal(utc_plus_two), "a int", {0: dst_gap})


def test_month_numbers_are_consecutive_across_years(check):
    next_month = dates.month_start(dates.month_number("a") + 1)
    check(next_month, "a date", {date(2023, 12, 31): date(2024, 1, 1), None: None})


def test_sign_in_time_requires_24_digit_hex_id(check):
    invalid_ids = [
        "f" * 23,
        "f" * 25,
        "g" * 24,
        " " + "f" * 23,
        "-" + "f" * 23,
        "é" * 12,
        "é" * 24,
    ]
    cases = {"0123456789abcdefABCDEF00": True} | dict.fromkeys(invalid_ids, False)
    check(text.has_sign_in_time("a"), "a string", cases)
    check(text.extract_sign_in_seconds("a"), "a string", {"f" * 24: 2**32 - 1})


def test_blank_to_null_trims_only_spaces(check):
    cases = {" a b ": "a b", "  ": None, "": None, " \t ": "\t", " ": " ", None: None}
    check(text.blank_to_null("a"), "a string", cases)


def test_words_tokenizes_unicode_text(check):
    cases = {
        "The sign-in isn't ÚTIL -- 使いにくい😞": [
            "the",
            "sign-in",
            "isn't",
            "útil",
            "使いにくい",
            "😞",
        ]
    }
    check(text.words("a"), "a string", cases)


def test_rating_categories_have_no_range_check(check):
    cases = {0: "Negative", 2: "Negative", 3: "Neutral", 4: "Positive", 6: "Positive"}
    check(rules.rating_category("a"), "a int", cases | {None: "Unknown0"})


def test_health_score_caps_components_but_has_no_lower_bound(check):
    cases = {
        (None, 0.0, 0): 0.0,
        (10.0, 100.0, 11): 100.0,
        (3.33, 0.5, 1): 35.5,
        (-1.0, 0.0, 0): -10.0,
    }
    check(rules.health_score("a", "b", "c"), "a double, b double, c bigint", cases)


def test_thresholds_are_inclusive(check):
    health_cases = {75.0: "Healthy", 74.9: "At Risk", 50.0: "At Risk", 49.9: "Critical"}
    check(rules.health_tier("a"), "a double", health_cases)
    sentiment_cases = {
        4.0: "Loved",
        3.99: "Mixed",
        3.0: "Mixed",
        2.99: "Struggling",
        None: "Struggling",
    }
    check(rules.product_sentiment("a"), "a double", sentiment_cases)
    performance_cases = {
        (80.0, 0): "High Performer",
        (80.0, 1): "On Track",
        (100.0, None): "On Track",
        (79.9, -1): "On Track",
        (60.0, 1): "On Track",
        (59.9, -1): "Needs Attention",
    }
    check(rules.performance_tier("a", col("b")), "a double, b int", performance_cases)


def test_classify_month_requires_both_profit_and_rating(check):
    cases = {
        (1, 4.0): "Growing & Loved",
        (1, 2.99): "Growing but Struggling",
        (0, 4.0): "Loved but Unprofitable",
    }
    fallback_cases = dict.fromkeys(
        [(1, 3.0), (0, 2.0), (None, 5.0), (1, None)], "Needs Focus"
    )
    check(rules.classify_month("a", "b"), "a int, b double", cases | fallback_cases)
