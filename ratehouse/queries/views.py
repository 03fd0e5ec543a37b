"""Queries for the dashboard views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators import dashboard, reshape
from ratehouse.operators.dashboard import DEFAULT_PERIOD, filter_trailing_period
from ratehouse.operators.gold import gold_daily
from ratehouse.queries.dataset import Dataset
from ratehouse.queries.terms import CURRENCY_DATE_WINDOW, PERIOD_ROWS, with_layer_ctes
from ratehouse.settings import MAJOR_CURRENCIES

_LATEST_FIRST_WINDOW = "PARTITION BY currency ORDER BY rate_date DESC"
_INDEX = f"units_per_eur / first(units_per_eur) OVER ({CURRENCY_DATE_WINDOW}) * 100 AS index_100"


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate date and currency count for the dashboard header."""
    return dashboard.summarize_dataset(Dataset(spark, data_dir).daily())


DATASET_SUMMARY_SQL = with_layer_ctes(
    "SELECT max(rate_date) AS latest_date, count(DISTINCT currency) AS n_currencies FROM daily"
)


def series_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display order: tracked currencies in list order, then the rest by code."""
    dataset = Dataset(spark, data_dir)
    return dashboard.get_display_order(dataset.daily(), dataset.tracked())


SERIES_ORDER_SQL = with_layer_ctes("""
SELECT currency, row_number() OVER (ORDER BY list_position NULLS LAST, currency) AS position,
       list_position IS NOT NULL AS tracked
FROM (SELECT DISTINCT currency FROM daily) LEFT JOIN tracked USING (currency)
""")


def latest_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest gold daily row for each currency."""
    return dashboard.get_latest_rows(Dataset(spark, data_dir).daily())


LATEST_PER_SERIES_SQL = with_layer_ctes(
    f"FROM daily QUALIFY row_number() OVER ({_LATEST_FIRST_WINDOW}) = 1"
)


def recent_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's 60 most recent rates, ranked latest first."""
    return dashboard.get_recent_rows(Dataset(spark, data_dir).rates())


RECENT_OBSERVATIONS_SQL = with_layer_ctes(f"""
SELECT *, (row_number() OVER ({_LATEST_FIRST_WINDOW}))::INT AS rows_back
FROM checked QUALIFY rows_back <= 60
""")


def dashboard_rate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each currency's rate card: its latest metrics and recent rates for a sparkline."""
    return dashboard.build_rate_cards(Dataset(spark, data_dir).daily())


DASHBOARD_RATE_CARDS_SQL = with_layer_ctes(f"""
SELECT currency, rate_date, units_per_eur, daily_return, volatility_20d, recent_rates
FROM (FROM daily QUALIFY row_number() OVER ({_LATEST_FIRST_WINDOW}) = 1)
JOIN (SELECT currency, list(units_per_eur ORDER BY rate_date)[-60:] AS recent_rates
      FROM daily GROUP BY 1) USING (currency)
""")


def period_filter(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Filter gold daily to a trailing period."""
    return filter_trailing_period(
        gold_daily(Dataset(spark, data_dir).stored_rates()), period
    )


PERIOD_FILTER_SQL = with_layer_ctes("FROM six_months")


def series_filter(
    spark: SparkSession, data_dir: str, currency: str = "USD"
) -> DataFrame:
    """Filter gold daily to one currency."""
    return dashboard.filter_by_currency(Dataset(spark, data_dir).daily(), currency)


SERIES_FILTER_SQL = with_layer_ctes("FROM daily WHERE currency = 'USD'")


def rate_chart_series(
    spark: SparkSession,
    data_dir: str,
    currency: str = "USD",
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Return the rate chart series for one currency over a trailing period."""
    period_rates_df = filter_trailing_period(Dataset(spark, data_dir).rates(), period)
    return dashboard.filter_by_currency(period_rates_df, currency)


RATE_CHART_SERIES_SQL = with_layer_ctes(
    "SELECT rate_date, currency, units_per_eur FROM six_months WHERE currency = 'USD'"
)


def period_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's rate range and relative change for every selectable period."""
    return dashboard.compute_period_performance(Dataset(spark, data_dir).stored_rates())


PERIOD_PERFORMANCE_SQL = with_layer_ctes(f"""
SELECT period, currency, count(*) AS n_days,
       min(rate_date) AS first_date, arg_min(units_per_eur, rate_date) AS first_rate,
       max(rate_date) AS last_date, arg_max(units_per_eur, rate_date) AS last_rate,
       min(units_per_eur) AS min_rate, max(units_per_eur) AS max_rate,
       last_rate / first_rate - 1 AS change
FROM {PERIOD_ROWS} GROUP BY period, currency
""")


def rebased_index(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Rebase each currency to 100 at its first rate in the period, on a dense date-by-currency grid."""
    return dashboard.rebased_grid(
        filter_trailing_period(Dataset(spark, data_dir).stored_rates(), period)
    )


def _grid_sql(relation: str) -> str:
    return with_layer_ctes(f"""
    SELECT rate_date, currency, index_100
    FROM (FROM (SELECT DISTINCT rate_date FROM {relation}), (SELECT DISTINCT currency FROM {relation}))
         LEFT JOIN (SELECT *, {_INDEX} FROM {relation}) USING (rate_date, currency)
    """)


REBASED_INDEX_SQL = _grid_sql("six_months")


def all_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each currency's full history to 100 at its first rate."""
    return rebased_index(spark, data_dir, "All")


ALL_TIME_INDEX_SQL = _grid_sql("daily")


def volatility_view(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return the volatility chart series for a trailing period, in percent."""
    return dashboard.volatility_percent(period_filter(spark, data_dir, period))


_VOLATILITY = "SELECT rate_date, currency, volatility_20d * 100 AS volatility_pct"

VOLATILITY_VIEW_SQL = with_layer_ctes(
    f"{_VOLATILITY} FROM six_months WHERE volatility_pct IS NOT NULL"
)


def volatility_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volatility in percent over the full history."""
    return dashboard.volatility_percent(Dataset(spark, data_dir).daily())


VOLATILITY_PCT_SQL = with_layer_ctes(
    f"{_VOLATILITY} FROM daily WHERE volatility_pct IS NOT NULL"
)


def rebased_index_wide(
    spark: SparkSession, data_dir: str, currencies: Sequence[str] = MAJOR_CURRENCIES
) -> DataFrame:
    """Pivot the default period's rebased index to one column per selected currency."""
    index_df = dashboard.rebase(
        filter_trailing_period(Dataset(spark, data_dir).stored_rates())
    )
    return dashboard.pivot_by_currency(index_df, "index_100", currencies)


def _pivot_sql(subquery: str, value_col: str) -> str:
    pivot_exprs = ", ".join(
        f"round_even(100 * max({value_col}) FILTER (currency = '{code}'), 0) / 100 AS {code.lower()}"
        for code in MAJOR_CURRENCIES
    )
    return with_layer_ctes(
        f"SELECT rate_date, {pivot_exprs} FROM ({subquery}) WHERE {value_col} IS NOT NULL GROUP BY 1"
    )


REBASED_INDEX_WIDE_SQL = _pivot_sql(f"SELECT *, {_INDEX} FROM six_months", "index_100")


def volatility_wide(
    spark: SparkSession, data_dir: str, currencies: Sequence[str] = MAJOR_CURRENCIES
) -> DataFrame:
    """Pivot the default period's volatility, in percent, to one column per selected currency."""
    return dashboard.pivot_by_currency(
        volatility_view(spark, data_dir), "volatility_pct", currencies
    )


VOLATILITY_WIDE_SQL = _pivot_sql(f"{_VOLATILITY} FROM six_months", "volatility_pct")


def pivot_wide(
    spark: SparkSession, data_dir: str, currencies: Sequence[str] = MAJOR_CURRENCIES
) -> DataFrame:
    """Pivot the full rate history to one column per selected currency."""
    return reshape.to_wide(
        Dataset(spark, data_dir).rates(), "units_per_eur", currencies
    )


PIVOT_WIDE_SQL = with_layer_ctes(
    f"PIVOT checked ON currency IN {MAJOR_CURRENCIES} USING max(units_per_eur) GROUP BY rate_date"
)


def rates_wide_all_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the full rate history to one column for every currency in the data, in display order."""
    dataset = Dataset(spark, data_dir)
    rates_df = dataset.stored_rates()
    display_order_df = dashboard.get_display_order(rates_df, dataset.tracked())
    return reshape.to_wide_ordered(rates_df, "units_per_eur", display_order_df)
