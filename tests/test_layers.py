"""Tests for the silver and gold layers and their data quality checks."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date

import pytest

from ratehouse.operators import checks
from ratehouse.operators.gold import gold_daily, gold_monthly
from ratehouse.operators.silver import checked_rates, parse_rate_records, silver_rates
from tests.awkward import generate_edge_case_bronze_rows
from tests.comparing import assert_same_rows
from tests.samples import (
    TODAY,
    at,
    make_bronze_df,
    copy,
    collect_sorted_rows,
    make_series_df,
)

DAY = "2026-10-01"


def test_silver_deduplicates_by_latest_load_then_max_file_name_then_max_rate(spark):
    rows = [
        copy("AAA", DAY, "9", at(1), "z"),
        copy(" aaa", "2026/10/1", "1", at(2), "a"),
        copy("BBB", DAY, "9", at(1), "a"),
        copy("BBB", DAY, "2", at(1), "b"),
        copy("CCC", DAY, "10"),
        copy("CCC", DAY, "9"),
        copy("CCC", DAY, "n/a"),
    ]
    silver_df = silver_rates(make_bronze_df(spark, rows))
    assert collect_sorted_rows(silver_df, "currency", "units_per_eur") == [
        ("AAA", 1),
        ("BBB", 2),
        ("CCC", 10),
    ]


def test_silver_drops_key_when_latest_record_is_unparseable(spark):
    rows = [copy("USD", DAY, "1.17", at(1)), copy("USD", DAY, "1,18", at(2))]
    assert silver_rates(make_bronze_df(spark, rows)).isEmpty()


def test_silver_requires_exact_eur_denominator(spark):
    rows = [
        copy("USD", DAY, "1", denominator=denominator)
        for denominator in ("eur", "EUR ", "GBP", None)
    ]
    assert silver_rates(make_bronze_df(spark, rows)).isEmpty()


def test_silver_is_invariant_to_row_order_partitioning_and_duplicates(spark):
    rows = generate_edge_case_bronze_rows(random.Random(3), 800)
    shuffled_df = make_bronze_df(
        spark, random.Random(4).sample(rows * 2, 2 * len(rows))
    ).repartition(7)
    assert_same_rows(
        silver_rates(shuffled_df), silver_rates(make_bronze_df(spark, rows))
    )


def test_invalid_rates_remain_in_silver_and_fail_quality_checks(spark):
    rows = [
        copy(f"BAD{i}", DAY, rate) for i, rate in enumerate(["0", "-1", "NaN", "inf"])
    ]
    rows += [
        copy(None, DAY, "1"),
        copy("LATE", "2026-10-10", "1"),
        copy("GOOD", str(TODAY), "1"),
    ]
    silver_df = silver_rates(make_bronze_df(spark, rows))

    failed_checks_df = checks.audit_silver(silver_df, TODAY).filter("status = 'fail'")
    assert collect_sorted_rows(failed_checks_df, "check", "n_violations") == [
        ("no_future_dates", 1),
        ("not_null", 1),
        ("positive_finite", 4),
    ]
    assert collect_sorted_rows(checked_rates(silver_df, TODAY), "currency") == [
        ("GOOD",)
    ]


def test_duplicate_keys_fail_uniqueness_check_and_report_distinct_rate_count(spark):
    rows = [copy("USD", DAY, rate) for rate in ("1.50", " 1.5", "NaN", "nan", "n/a")]
    parsed_df = parse_rate_records(
        make_bronze_df(spark, [*rows, copy("GBP", DAY, "1")])
    )

    assert collect_sorted_rows(checks.find_duplicate_keys(parsed_df)) == [
        ("USD", date(2026, 10, 1), 5, 2)
    ]
    unique_check_df = checks.audit_silver(parsed_df, TODAY).filter(
        "check = 'unique_key'"
    )
    assert collect_sorted_rows(unique_check_df, "n_rows", "n_violations", "status") == [
        (6, 1, "fail")
    ]


def test_empty_table_passes_all_checks(spark):
    audit_df = checks.audit_silver(silver_rates(make_bronze_df(spark, [])), TODAY)
    assert set(collect_sorted_rows(audit_df, "n_rows", "n_violations", "status")) == {
        (0, 0, "pass")
    }


def test_returns_use_previous_observation_across_date_gaps(spark):
    daily_df = gold_daily(make_series_df(spark, USD=[2, None, None, 3], GBP=[1]))
    assert collect_sorted_rows(
        daily_df, "currency", "prev_units_per_eur", "daily_return", "log_return"
    ) == [
        ("GBP", None, None, None),
        ("USD", None, None, None),
        ("USD", 2, 0.5, pytest.approx(math.log(1.5))),
    ]


def test_log_return_is_finite_for_extreme_valid_rates(spark):
    daily_df = gold_daily(make_series_df(spark, USD=[1e-300, 1e300, 1e-300])).dropna(
        subset="log_return"
    )
    log_ratio = 600 * math.log(10)
    assert [
        value for (value,) in collect_sorted_rows(daily_df, "log_return")
    ] == pytest.approx([-log_ratio, log_ratio])


def test_volatility_requires_full_window_and_is_zero_for_constant_rate(spark):
    rates = [1.0, 1.1, 1.05, 1.2, 1.2, 1.2, 1.2]
    daily_df = gold_daily(make_series_df(spark, USD=rates), window=3, days_per_year=100)

    volatilities = [
        value
        for _, value in collect_sorted_rows(daily_df, "rate_date", "volatility_20d")
    ]
    expected_first = (
        statistics.stdev(math.log(b / a) for a, b in zip(rates[:3], rates[1:])) * 10
    )
    assert volatilities[:4] == [None, None, None, pytest.approx(expected_first)]
    assert volatilities[-1] == 0


def test_month_end_rate_uses_last_observed_day(spark):
    monthly_df = gold_monthly(make_series_df(spark, USD=[1.0001, None, 1.0]))
    assert collect_sorted_rows(monthly_df) == [
        (date(2025, 1, 1), "USD", 2, 1.0001, 1.0, 1.0001, 1.0)
    ]
