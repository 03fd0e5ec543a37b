"""Tests for publication gaps, constant-rate runs, forward fills, quote chains and diagnostics."""

from __future__ import annotations

from datetime import date

import pytest

from ratehouse.operators import chains, diagnosis, series
from ratehouse.operators.gold import gold_daily, gold_monthly
from ratehouse.schemas import CLOSING_DAYS
from ratehouse.sources.scratch import create_local_df
from tests.samples import (
    TODAY,
    make_bronze_df,
    copy,
    nth_day,
    collect_sorted_rows,
    make_series_df,
)


def make_quotes_df(spark, *quotes):
    rows = [
        copy(currency, "2026-10-01", rate, denominator=via)
        for currency, via, rate in quotes
    ]
    return chains.get_latest_valid_quotes(make_bronze_df(spark, rows), TODAY)


def test_publication_gaps_exclude_weekends_and_closing_days(spark):
    thursday_to_wednesday = [None] * 3 + [1] + [None] * 5 + [1]
    friday_to_tuesday = [None] * 4 + [1] + [None] * 3 + [1]
    closing_days = create_local_df(spark, [(nth_day(7), None)] * 2, CLOSING_DAYS.ddl)

    rates = make_series_df(spark, GAP=thursday_to_wednesday, FINE=friday_to_tuesday)
    gaps = series.find_publication_gaps(rates, closing_days)
    assert collect_sorted_rows(gaps) == [("GAP", nth_day(4), nth_day(8), 2)]


def test_missing_day_does_not_break_constant_rate_run(spark):
    runs = series.find_constant_rate_runs(
        make_series_df(spark, USD=[1, 1, None, 1, 2, 2, 1, 1, 1]), min_days=3
    )
    assert collect_sorted_rows(runs) == [
        ("USD", nth_day(0), nth_day(3), 3, 1, False),
        ("USD", nth_day(6), nth_day(8), 3, 1, True),
    ]


def test_forward_fill_stops_after_max_age(spark):
    filled_df = series.fill_calendar_gaps(
        make_series_df(spark, OLD=[5], NEW=[None] * 3 + [1]), max_age_days=2
    )
    actual = collect_sorted_rows(
        filled_df.filter("currency = 'OLD'"), "age_days", "units_per_eur"
    )
    assert actual == [(0, 5), (1, 5), (2, 5), (3, None)]


def test_cross_rates_require_both_rates_on_same_day(spark):
    cross_rates = series.cross_rates(
        make_series_df(spark, USD=[2, None], GBP=[0.5, 1]), ["USD", "GBP"]
    )
    assert collect_sorted_rows(cross_rates) == [
        (nth_day(0), "GBP", "USD", 0.25),
        (nth_day(0), "USD", "GBP", 4),
    ]


def test_top_movers_require_previous_calendar_month(spark):
    month_gap = [None] * 30
    rates = make_series_df(
        spark,
        UP=[1, *month_gap, 1.5],
        DOWN=[1, *month_gap, 0.5],
        AWAY=[1, *month_gap, *month_gap, 9],
    )
    february = date(2025, 2, 1)
    movers = series.top_movers(gold_monthly(rates))
    assert collect_sorted_rows(movers) == [
        (february, 1, "DOWN", -0.5),
        (february, 2, "UP", 0.5),
    ]


def test_chained_rates_use_shortest_path_and_handle_cycles(spark):
    quotes = make_quotes_df(
        spark,
        *[("A", "EUR", "2"), ("B", "EUR", "3"), ("C", "B", "10"), ("C", "A", "5")],
        *[("D", "C", "2"), ("C", "D", "7"), ("E", "D", "2"), ("EUR", "E", "9")],
        *[
            ("LOST", "LOOP", "1"),
            ("LOOP", "LOST", "1"),
            ("BAD", "A", "-1"),
            ("LOWER", "a", "1"),
        ],
    )
    actual = collect_sorted_rows(
        chains.derive_chained_rates(quotes), "currency", "hops", "via", "units_per_eur"
    )
    assert actual == [("C", 2, "A", 10), ("D", 3, "C", 20), ("E", 4, "D", 40)]


def test_triangulation_flags_quote_inconsistent_with_euro_rates(spark):
    euro_quotes = ("A", "EUR", "2"), ("B", "EUR", "8")
    quotes = make_quotes_df(
        spark, *euro_quotes, ("B", "A", "4"), ("A", "B", "0.3"), ("C", "A", "1")
    )
    assert collect_sorted_rows(diagnosis.compute_cross_rate_deviations(quotes)) == [
        ("A", "B", 1, 1, 1, pytest.approx(0.2), date(2026, 10, 1)),
        ("B", "A", 1, 1, 0, 0, None),
        ("C", "A", 1, 0, 0, None, None),
    ]


def test_move_classification_distinguishes_entry_errors_from_devaluations(spark):
    rates = make_series_df(spark, SLIP=[2, 20, 2], FLIP=[4, 0.25], FALL=[2, 3, 3.1])
    moves = diagnosis.classify_extreme_moves(gold_daily(rates))
    assert collect_sorted_rows(moves, "currency", "pattern", "likely_cause") == [
        ("FALL", "shift", None),
        ("FLIP", "unconfirmed", "inverted"),
        ("SLIP", "rebound", "decimal_point"),
        ("SLIP", "spike", "decimal_point"),
    ]


def test_quote_cycle_product_must_equal_one(spark):
    consistent_cycle = (
        ("A", "B", "2"),
        ("B", "C", "4"),
        ("C", "D", "0.5"),
        ("D", "A", "0.25"),
    )
    quotes = make_quotes_df(
        spark, *consistent_cycle, ("TAIL", "A", "3"), ("X", "Y", "2"), ("Y", "X", "1")
    )
    deviations = dict(
        collect_sorted_rows(
            diagnosis.compute_cross_rate_deviations(quotes), "currency", "largest_gap"
        )
    )
    assert deviations == {"A": 0, "B": 0, "C": 0, "D": 0, "TAIL": None, "X": 1, "Y": 1}


def test_cycle_is_detected_when_dead_end_node_sorts_first(spark):
    quotes = make_quotes_df(
        spark, ("X", "Y", "2"), ("Y", "Z", "3"), ("Z", "X", "0.25"), ("Y", "DEAD", "7")
    )
    assert collect_sorted_rows(
        diagnosis.compute_cross_rate_deviations(quotes),
        "currency",
        "via",
        "n_inconsistent",
        "largest_gap",
    ) == [
        ("X", "Y", 1, 0.5),
        ("Y", "DEAD", 0, None),
        ("Y", "Z", 1, 0.5),
        ("Z", "X", 1, 0.5),
    ]


def test_consistent_cycle_does_not_mask_inconsistent_cycle_of_same_length(spark):
    consistent_path = [("Y", "A", "2"), ("A", "X", "0.25")]
    inconsistent_path = [("Y", "B", "1"), ("B", "X", "0.25")]
    quotes = make_quotes_df(
        spark,
        ("X", "Y", "2"),
        *consistent_path,
        *inconsistent_path,
        ("SELF", "SELF", "3"),
    )
    assert collect_sorted_rows(
        chains.find_quote_cycles(quotes), "currency", "via", "product"
    ) == [
        ("A", "X", 1),
        ("B", "X", 0.5),
        ("SELF", "SELF", 3),
        ("X", "Y", 0.5),
        ("Y", "A", 1),
        ("Y", "B", 0.5),
    ]


def test_coverage_reports_partial_and_missing_days_until_currencies_are_inactive(spark):
    rates = make_series_df(spark, USD=[1, 1], **{f"C{n}": [1] for n in range(99)})
    closing_days = create_local_df(spark, [(nth_day(3), None)], CLOSING_DAYS.ddl)
    assert collect_sorted_rows(
        diagnosis.compute_daily_coverage(rates, closing_days, nth_day(8))
    ) == [
        (nth_day(0), 100, 100, 1),
        (nth_day(1), 1, 100, 0.01),
        (nth_day(2), 0, 100, 0),
        (nth_day(4), 0, 100, 0),
        (nth_day(7), 0, 1, 0),
        (nth_day(8), 0, 0, None),
    ]
