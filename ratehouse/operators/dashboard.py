"""Transform the gold daily table for dashboard cards, charts and tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.rates import simple_return, to_two_places
from ratehouse.operators.extract import tracked_codes
from ratehouse.operators.gold import currency_date_window
from ratehouse.operators.ordering import with_position
from ratehouse.operators.reshape import collect_series, pad_missing_dates, to_wide

# The selectable periods and their length in months.
PERIODS = {"1 month": 1, "3 months": 3, "6 months": 6, "All": None}
DEFAULT_PERIOD = "6 months"
TREND_LENGTH = 60


def latest_date(daily: DataFrame) -> Column:
    """Return the table's latest ``rate_date`` as a scalar subquery."""
    return daily.agg(F.max("rate_date")).scalar()


def in_period(period: str, end_date: Column) -> Column:
    """Return whether a row is in a trailing period that ends on the data's latest date, not today."""
    if period not in PERIODS:
        raise ValueError(
            f"unknown period {period!r}; choose one of {', '.join(PERIODS)}"
        )
    months = PERIODS[period]
    return (
        F.lit(True)
        if months is None
        else F.col("rate_date") >= F.add_months(end_date, -months)
    )


def filter_trailing_period(daily: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Filter to a trailing period. Returns and volatilities are still based on the full history."""
    return daily.filter(in_period(period, latest_date(daily)))


def filter_by_currency(daily: DataFrame, currency: str) -> DataFrame:
    return daily.filter(F.col("currency") == currency)


def summarize_dataset(daily: DataFrame) -> DataFrame:
    """Return a single row with the latest date and the number of distinct currencies."""
    return daily.agg(
        F.max("rate_date").alias("latest_date"),
        F.count_distinct("currency").alias("n_currencies"),
    )


def get_display_order(daily: DataFrame, tracked: DataFrame) -> DataFrame:
    """Assign each currency in ``daily`` a position: tracked ones in list order, then the rest by code."""
    currencies = (
        daily.select("currency")
        .distinct()
        .join(tracked_codes(tracked), "currency", "left")
    )
    ranked = with_position(
        currencies, [F.asc_nulls_last("list_position"), F.asc("currency")]
    )
    return ranked.select(
        "currency", "position", F.isnotnull("list_position").alias("tracked")
    )


def get_latest_rows(daily: DataFrame) -> DataFrame:
    """Return the latest row for each currency. Nulls are not filled from older rows."""
    return get_recent_rows(daily, 1).drop("rows_back")


def get_recent_rows(daily: DataFrame, n_rows: int = TREND_LENGTH) -> DataFrame:
    """Return the latest ``n_rows`` rows for each currency; ``rows_back`` is 1 for the most recent."""
    latest_first_window = Window.partitionBy("currency").orderBy(F.desc("rate_date"))
    ranked = daily.withColumn("rows_back", F.row_number().over(latest_first_window))
    return ranked.filter(F.col("rows_back") <= n_rows)


def build_rate_cards(daily: DataFrame, trend_length: int = TREND_LENGTH) -> DataFrame:
    """Return each currency's latest metrics, plus its recent rates (oldest first) for a trend line."""
    card_cols = ("rate_date", "units_per_eur", "daily_return", "volatility_20d")
    history = F.sort_array(F.collect_list(F.struct(*card_cols)))
    latest = F.element_at("days", -1)
    return (
        get_recent_rows(daily, trend_length)
        .groupBy("currency")
        .agg(history.alias("days"))
        .select(
            "currency",
            *[latest[name].alias(name) for name in card_cols],
            F.col("days.units_per_eur").alias("recent_rates"),
        )
    )


def compute_period_performance(daily: DataFrame) -> DataFrame:
    """Compute the first, last, min and max rate and the relative change per period and currency."""
    end_date = latest_date(daily)
    periods = F.array(
        *[F.when(in_period(period, end_date), period) for period in PERIODS]
    )
    return (
        daily.withColumn("period", F.explode(periods))
        .filter(F.col("period").isNotNull())
        .groupBy("period", "currency")
        .agg(
            F.count("*").alias("n_days"),
            F.min("rate_date").alias("first_date"),
            F.min_by("units_per_eur", "rate_date").alias("first_rate"),
            F.max("rate_date").alias("last_date"),
            F.max_by("units_per_eur", "rate_date").alias("last_rate"),
            F.min("units_per_eur").alias("min_rate"),
            F.max("units_per_eur").alias("max_rate"),
        )
        .withColumn("change", simple_return(F.col("last_rate"), F.col("first_rate")))
    )


def rebase(daily: DataFrame) -> DataFrame:
    """Rebase rates to ``index_100``, which is 100 on each currency's first date in the input."""
    index = (
        F.col("units_per_eur")
        / F.first("units_per_eur").over(currency_date_window())
        * 100
    )
    return daily.select("rate_date", "currency", index.alias("index_100"))


def rebased_grid(daily: DataFrame) -> DataFrame:
    """Return the rebased index for every currency on every input date; null where the rate is missing."""
    series = pad_missing_dates(collect_series(daily, "units_per_eur"), daily)
    cells = series.select(
        "currency", F.col("values")[0].alias("base"), F.inline("cells")
    )
    index = F.col("value") / F.col("base") * 100
    return cells.select("rate_date", "currency", index.alias("index_100"))


def volatility_percent(daily: DataFrame) -> DataFrame:
    """Return non-null volatilities as percentages in ``volatility_pct``."""
    return daily.filter(F.col("volatility_20d").isNotNull()).select(
        "rate_date", "currency", (F.col("volatility_20d") * 100).alias("volatility_pct")
    )


def pivot_by_currency(
    df: DataFrame, value_col: str, currencies: Sequence[str]
) -> DataFrame:
    """Pivot chart data to one row per date and one lower-case column per currency, rounded to two decimals."""
    wide = to_wide(
        df.withColumn(value_col, to_two_places(F.col(value_col))), value_col, currencies
    )
    return wide.toDF("rate_date", *[code.lower() for code in currencies])
