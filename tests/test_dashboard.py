"""Test dashboard period filters, rate cards, rebased indexes and pivots."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from ratehouse.operators import dashboard, reshape
from ratehouse.operators.gold import gold_daily
from ratehouse.queries import views
from ratehouse.queries.terms import with_layer_ctes
from tests.comparing import run_duckdb_sql
from tests.samples import nth_day, collect_sorted_rows, make_series_df


def test_trailing_period_ends_at_latest_date_across_currencies(spark):
    rates_df = make_series_df(spark, USD=[1] * 85, GBP=[1] * 60)
    assert nth_day(84) == date(2025, 3, 31)

    start_dates_df = (
        dashboard.filter_trailing_period(rates_df, "1 month")
        .groupBy("currency")
        .agg(F.min("rate_date"))
    )
    assert collect_sorted_rows(start_dates_df) == [
        ("GBP", date(2025, 2, 28)),
        ("USD", date(2025, 2, 28)),
    ]
    assert dashboard.filter_trailing_period(rates_df, "All").count() == 145


def test_rejects_unknown_period(spark):
    with pytest.raises(ValueError, match="2 weeks"):
        dashboard.filter_trailing_period(make_series_df(spark, USD=[1]), "2 weeks")


def test_rate_cards_preserve_nulls_and_list_recent_rates_chronologically(spark):
    cards_df = dashboard.build_rate_cards(
        gold_daily(make_series_df(spark, USD=[9, 4, 2, 1], NEW=[5])), trend_length=3
    )
    assert collect_sorted_rows(cards_df) == [
        ("NEW", nth_day(0), 5, None, None, [5]),
        ("USD", nth_day(3), 1, -0.5, None, [4, 2, 1]),
    ]


def test_index_rebases_to_first_date_per_currency_without_filling_gaps(spark):
    grid_df = dashboard.rebased_grid(
        make_series_df(spark, USD=[2, None, 3], LATE=[None, 170, 85])
    )
    values = [
        value
        for *_, value in collect_sorted_rows(
            grid_df, "currency", "rate_date", "index_100"
        )
    ]
    assert values == [None, 100, 50, 100, None, 150]


def test_pivot_round_trip_preserves_nulls_and_dates_of_unselected_currencies(spark):
    wide_df = reshape.to_wide(
        make_series_df(spark, USD=[1], OTHER=[None, 2]), "units_per_eur", ["USD", "GBP"]
    )
    assert wide_df.columns == ["rate_date", "USD", "GBP"]
    assert [
        value for *_, value in collect_sorted_rows(reshape.to_long(wide_df, "rate"))
    ] == [None, 1, None, None]


def test_all_currencies_pivot_contains_every_rate_in_display_order(spark, awkward_dir):
    wide_table = views.rates_wide_all_currencies(spark, awkward_dir).toArrow()

    currency_order = (
        run_duckdb_sql(views.SERIES_ORDER_SQL, awkward_dir)
        .sort_by("position")["currency"]
        .to_pylist()
    )
    assert wide_table.column_names == ["rate_date", *currency_order]
    actual = {
        (row["rate_date"], code, row[code])
        for row in wide_table.to_pylist()
        for code in currency_order
        if row[code]
    }
    expected_rows = run_duckdb_sql(
        with_layer_ctes("FROM checked"), awkward_dir
    ).to_pylist()
    assert actual == {tuple(row.values()) for row in expected_rows}
