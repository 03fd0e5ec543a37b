"""Tests for risk measures and sketch-based approximate aggregations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ratehouse.operators import risk, sketches
from ratehouse.queries import quality
from ratehouse.queries.terms import with_layer_ctes
from tests.comparing import run_duckdb_sql
from tests.samples import make_bronze_df, nth_day, collect_sorted_rows, make_series_df


def test_max_drawdown_reports_earliest_peak_trough_and_recovery_dates(spark):
    rates_df = make_series_df(
        spark, BACK=[2, 1, 1, 4, 4, 1], DOWN=[1, 2], GAINS=[3, 2, 2]
    )
    assert collect_sorted_rows(risk.max_drawdown(rates_df)) == [
        ("BACK", 0.75, nth_day(1), nth_day(3), nth_day(5)),
        ("DOWN", 0.5, nth_day(0), nth_day(1), None),
        ("GAINS", 0, None, None, None),
    ]


def test_correlation_uses_overlapping_dates_and_is_null_for_constant_returns(spark):
    returns_df = make_series_df(
        spark,
        "log_return",
        USD=[0.3, 0.2, None, 0.1, 0.1, 0.1],
        TWICE=[0.6, 0.4, 9, 0.2],
        FLAT=[0.7] * 6,
        BRIEF=[1, 2],
    )
    result = collect_sorted_rows(risk.rolling_correlation(returns_df, window=3))
    assert result == [
        ("FLAT", nth_day(3), None, 0),
        ("FLAT", nth_day(4), None, 0),
        ("FLAT", nth_day(5), None, None),
        ("TWICE", nth_day(3), pytest.approx(1), pytest.approx(2)),
    ]


def test_value_at_risk_window_excludes_current_day(spark):
    returns_df = make_series_df(
        spark, "daily_return", USD=[*range(250), 247, 248.5], SHORT=range(250)
    )
    backtest_df = risk.value_at_risk_backtest(returns_df)
    assert collect_sorted_rows(backtest_df, "daily_return", "var_99", "breach") == [
        (247, 247, False),
        (248.5, 247, True),
    ]


def test_ewma_volatility_is_zero_until_first_nonzero_return(spark):
    volatility_df = risk.ewma_volatility(
        make_series_df(spark, "log_return", USD=[0, 1, None, 0]), days_per_year=1
    )
    assert [
        value**2 for *_, value in collect_sorted_rows(volatility_df)
    ] == pytest.approx([0, 0.06, 0.06 * 0.94])


def test_clipping_iterates_until_no_outliers_remain(spark):
    returns_df = make_series_df(
        spark, "log_return", USD=[0] * 40 + [1, 100, 10_000], SHORT=[1] * 19
    )
    assert collect_sorted_rows(risk.clipped_volatility(returns_df)) == [
        ("USD", 43, 3, 3, 0)
    ]


def test_approx_quantiles_are_within_rank_error(spark, awkward_dir):
    select_clause = "SELECT date_trunc('month', rate_date)::DATE, list_sort(list(abs(daily_return)))"
    exact = run_duckdb_sql(
        with_layer_ctes(
            f"{select_clause} FROM daily WHERE daily_return IS NOT NULL GROUP BY 1"
        ),
        awkward_dir,
    )
    exact = dict(row.values() for row in exact.to_pylist())

    estimates = quality.approx_return_quantiles(spark, awkward_dir).collect()

    assert {row.month: row.n_returns for row in estimates} == {
        m: len(v) for m, v in exact.items()
    }
    for month, n, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.002) * n), 1)
            max_rank = min(math.ceil((probability + 0.002) * n) + 1, n)
            assert exact[month][min_rank - 1] <= estimate <= exact[month][max_rank - 1]


def test_approx_distinct_counts_are_within_five_percent(spark, awkward_dir):
    counts_sql = """
        SELECT loaded_at::DATE AS day, count(*), count(DISTINCT source_file), count(DISTINCT currency),
               count(DISTINCT currency || rate_date) FILTER (currency_denom = 'EUR')
        FROM typed GROUP BY ROLLUP (day) ORDER BY day NULLS FIRST"""
    exact = [
        tuple(row.values())
        for row in run_duckdb_sql(with_layer_ctes(counts_sql), awkward_dir).to_pylist()
    ]

    estimates = collect_sorted_rows(quality.approx_bronze_profile(spark, awkward_dir))

    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    np.testing.assert_allclose(
        [row[2:] for row in estimates], [row[2:] for row in exact], rtol=0.05
    )


def test_bronze_profile_returns_zero_counts_for_empty_input(spark):
    assert collect_sorted_rows(sketches.bronze_profile(make_bronze_df(spark, []))) == [
        (None, 0, 0, 0, 0)
    ]
