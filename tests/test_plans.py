"""Tests for the query plan properties that determine performance at scale."""

from __future__ import annotations

import pytest

from ratehouse.operators import series
from ratehouse.queries import ingestion, layers, risk, serving, views
from ratehouse.queries import series as series_queries
from ratehouse.queries.dataset import Dataset
from tests.samples import write_landing_file


@pytest.fixture
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


def test_deduplication_partially_aggregates_before_single_shuffle(data, plan_of):
    post_shuffle, pre_shuffle = plan_of(data.silver()).split("Exchange")
    assert "partial_max" in pre_shuffle and "Window" not in post_shuffle


def test_gold_daily_windows_share_one_additional_shuffle(data, plan_of):
    plan = plan_of(data.daily())
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange") == 2
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        views.period_filter,
        views.period_performance,
        views.volatility_view,
        views.volatility_wide,
        views.rebased_index_wide,
        series_queries.calendar_filled_rates,
    ],
)
def test_latest_date_lookup_does_not_rescan_bronze(spark, data, plan_of, query):
    assert "bronze_rates" not in plan_of(query(spark, data.folder), "formatted")


def test_ewma_volatility_uses_no_python_udfs(spark, data, plan_of):
    assert "Python" not in plan_of(risk.ewma_volatility(spark, data.folder))


@pytest.mark.parametrize(
    "query",
    [
        layers.series_sort,
        serving.gold_daily_scan,
        serving.gold_monthly_scan,
        serving.snapshot_scan,
    ],
)
def test_ordered_queries_sort_by_currency_and_date_with_nulls_last(
    spark, awkward_dir, query
):
    table = query(spark, awkward_dir).toArrow()
    date_col = "month" if "month" in table.column_names else "rate_date"
    sort_keys = [
        (code is None, code, date)
        for code, date in zip(
            table["currency"].to_pylist(), table[date_col].to_pylist()
        )
    ]
    assert sort_keys == sorted(sort_keys)


def test_series_extract_pushes_filters_down_to_source_scan(spark, data, plan_of):
    plan = plan_of(ingestion.series_extract(spark, data.folder), "formatted")
    for pushed_filter in (
        "EqualTo(freq,D)",
        "EqualTo(currency_denom,EUR)",
        "EqualTo(exr_type,SP00)",
    ):
        assert pushed_filter in plan


def test_high_water_mark_prunes_scan_to_one_column(spark, data, plan_of):
    assert "ReadSchema: struct<time_period:string>" in plan_of(
        ingestion.high_water_mark(spark, data.folder)
    )


def test_top_movers_applies_partial_window_group_limit(data, plan_of):
    assert "row_number(), 10, Partial" in plan_of(series.top_movers(data.monthly()))


def test_reader_opens_only_requested_files(landing):
    for name in ("rates_new.csv", "rates_old.csv"):
        write_landing_file(landing, name, "USD,2026-10-01,1")
    records_df = landing.reader().read(["rates_new.csv"]).records

    (landing.folder / "rates_old.csv").rename(landing.folder / "archived")
    assert records_df.count() == 1
