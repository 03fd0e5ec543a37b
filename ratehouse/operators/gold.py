"""Build the gold layer from one rate per currency and day: returns, volatility and monthly summaries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratehouse.functions.clock import start_of_month
from ratehouse.functions.rates import log_return, mean_to_four_places, simple_return
from ratehouse.settings import DAYS_PER_YEAR, EXTREME_MOVE, VOLATILITY_WINDOW
from ratehouse.sources.sizing import repartition_by_key, tasks_to_sort


def currency_date_window() -> WindowSpec:
    """Return a per-currency window ordered by date. All windows built on it share one shuffle and one sort."""
    return Window.partitionBy("currency").orderBy("rate_date")


def by_currency(rates: DataFrame) -> DataFrame:
    """Repartition by currency into partitions small enough to sort for ``currency_date_window``.

    Input that is already partitioned this way is not shuffled.
    """
    return repartition_by_key(rates, tasks_to_sort(rates), "currency")


def with_previous_rate(rates: DataFrame) -> DataFrame:
    """Add the currency's previous rate regardless of its age, e.g. Friday's rate for a Monday."""
    return by_currency(rates).withColumn(
        "prev_units_per_eur", F.lag("units_per_eur").over(currency_date_window())
    )


def with_returns(rates: DataFrame) -> DataFrame:
    """Add the previous rate and the simple and log returns; all are null on a currency's first row."""
    rate = F.col("units_per_eur")
    prev_rate = F.col("prev_units_per_eur")
    return with_previous_rate(rates).withColumns(
        {
            "daily_return": simple_return(rate, prev_rate),
            "log_return": log_return(rate, prev_rate),
        }
    )


def with_volatility(
    returns: DataFrame,
    window: int = VOLATILITY_WINDOW,
    days_per_year: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Add the annualised standard deviation of the last ``window`` log returns; null until the window is full.

    The window counts rows, not days. The column is named ``volatility_20d`` regardless of window size.
    """
    rolling_window = currency_date_window().rowsBetween(1 - window, Window.currentRow)
    volatility = F.stddev_samp("log_return").over(rolling_window) * math.sqrt(
        days_per_year
    )
    is_window_full = F.count("log_return").over(rolling_window) == window
    return returns.withColumn("volatility_20d", F.when(is_window_full, volatility))


def gold_daily(
    rates: DataFrame,
    window: int = VOLATILITY_WINDOW,
    days_per_year: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Add the previous rate, simple and log returns and rolling volatility to each rate."""
    return with_volatility(with_returns(rates), window, days_per_year)


def gold_monthly(rates: DataFrame) -> DataFrame:
    """Aggregate the day count and the mean, min, max and last observed rate per currency and month."""
    rate = F.col("units_per_eur")
    return rates.groupBy(
        start_of_month(F.col("rate_date")).alias("month"), "currency"
    ).agg(
        F.count("*").alias("n_days"),
        mean_to_four_places(rate).alias("avg_rate"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
        F.max_by(rate, "rate_date").alias("month_end_rate"),
    )


def is_extreme(daily_return: Column, threshold: float = EXTREME_MOVE) -> Column:
    """Return whether the absolute return exceeds ``threshold``, which suggests a data error."""
    return F.abs(daily_return) > threshold


def ordinary_returns(daily: DataFrame, threshold: float = EXTREME_MOVE) -> DataFrame:
    """Select the gold daily log returns, excluding extreme moves, for use in statistics and models."""
    filtered = daily.filter(~is_extreme(F.col("daily_return"), threshold))
    return filtered.select("currency", "rate_date", "log_return")
