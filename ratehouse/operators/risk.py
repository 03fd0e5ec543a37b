"""Per-currency risk metrics and a euro index against a basket of all currencies."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.operators.gold import currency_date_window
from ratehouse.operators.reshape import collect_series
from ratehouse.settings import DAYS_PER_YEAR

_MOMENTS = ["covariance", "variance", "anchor_variance"]


def max_drawdown(rates: DataFrame) -> DataFrame:
    """Return each currency's maximum drawdown with its peak, trough and recovery dates.

    A currency loses value when its units per euro rise, so its peak is its lowest rate.
    """
    rate = F.col("units_per_eur")
    day = F.col("rate_date")
    cumulative_window = currency_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peak = F.min(F.struct(rate.alias("rate"), day.alias("day"))).over(cumulative_window)
    # The minimum struct is the largest loss, with ties broken by the earliest date.
    drawdown = F.struct(
        (F.col("peak.rate") / rate - 1).alias("change"), day.alias("day"), "peak"
    )
    has_drawdown = F.col("worst.change") < 0
    is_recovered = (
        has_drawdown & (day > F.col("worst.day")) & (rate <= F.col("worst.peak.rate"))
    )
    return (
        rates.withColumn("peak", peak)
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("currency")))
        .groupBy("currency")
        .agg(
            F.max(F.abs("worst.change")).alias("max_drawdown"),
            F.max(F.when(has_drawdown, F.col("worst.peak.day"))).alias("peak_date"),
            F.max(F.when(has_drawdown, F.col("worst.day"))).alias("trough_date"),
            F.min(F.when(is_recovered, day)).alias("recovered_on"),
        )
    )


def rolling_correlation(
    daily: DataFrame, anchor: str = "USD", window: int = 60
) -> DataFrame:
    """Compute rolling correlation and beta of each currency's log returns against the anchor's, on shared dates.

    Spark re-aggregates a sliding window frame for every row, which at this window size takes five
    times as long as running NumPy on each currency's array.
    """

    @F.pandas_udf(
        "covariance array<double>, variance array<double>, anchor_variance array<double>"
    )
    def compute_moments(
        currency_series: pd.Series, anchor_series: pd.Series
    ) -> pd.DataFrame:
        results = [
            _sliding_moments(*pair, window)
            for pair in zip(currency_series, anchor_series)
        ]
        return pd.DataFrame(results, columns=_MOMENTS)

    returns = daily.where(F.col("log_return").isNotNull())
    anchor_returns = returns.where(F.col("currency") == anchor).select(
        "rate_date", F.col("log_return").alias("anchor_return")
    )
    # Safe to broadcast: the anchor has at most one row per day.
    paired = returns.where(F.col("currency") != anchor).join(
        F.broadcast(anchor_returns), "rate_date"
    )
    daily_moments = F.arrays_zip(
        F.slice("dates", window, F.size("dates")).alias("rate_date"),
        *[F.col("moments")[name].alias(name) for name in _MOMENTS],
    )
    stddev_product = F.sqrt(F.col("variance") * F.col("anchor_variance"))
    return (
        collect_series(
            paired.withColumn("pair", F.struct("log_return", "anchor_return")), "pair"
        )
        .where(F.size("dates") >= window)
        .withColumn(
            "moments", compute_moments("values.log_return", "values.anchor_return")
        )
        .select("currency", F.inline(daily_moments))
        .select(
            "currency",
            "rate_date",
            F.try_divide("covariance", stddev_product).alias("correlation"),
            F.try_divide("covariance", "anchor_variance").alias("beta"),
        )
    )


def value_at_risk_backtest(daily: DataFrame, window: int = 250) -> DataFrame:
    """Compute each day's 99% historical value at risk (VaR) from the preceding days and flag breaches.

    A positive return is a loss for the holder. Spark can only compute a rolling order statistic by
    sorting the window frame for every row, so NumPy selects it from each currency's array instead.
    """
    rank = math.ceil(window / 100)

    @F.pandas_udf("array<double>")
    def compute_value_at_risk(series: pd.Series) -> pd.Series:
        return series.map(
            lambda returns: np.partition(
                sliding_window_view(returns[:-1], window), -rank
            )[:, -rank].copy()
        )

    n_backtest_days = F.size("values") - window
    backtest_rows = F.arrays_zip(
        F.slice("dates", window + 1, n_backtest_days).alias("rate_date"),
        F.slice("values", window + 1, n_backtest_days).alias("daily_return"),
        compute_value_at_risk("values").alias("var_99"),
    )
    return (
        collect_series(daily, "daily_return")
        .where(n_backtest_days > 0)
        .select("currency", F.inline(backtest_rows))
        .withColumn("breach", F.col("daily_return") > F.col("var_99"))
    )


def ewma_volatility(
    daily: DataFrame, decay: float = 0.94, days_per_year: int = DAYS_PER_YEAR
) -> DataFrame:
    """Compute annualised EWMA volatility, weighting the previous variance by ``decay``.

    A window function cannot reference its own previous result, so the recurrence runs over each currency's array.
    """

    def append_variance(acc: Column, log_return: Column) -> Column:
        squared_return = log_return * log_return
        next_variance = (
            decay * F.try_element_at(acc, F.lit(-1)) + (1 - decay) * squared_return
        )
        return F.concat(acc, F.array(F.coalesce(next_variance, squared_return)))

    variances = F.aggregate("values", F.array().cast("array<double>"), append_variance)
    daily_variances = F.arrays_zip(
        F.col("dates").alias("rate_date"), variances.alias("variance")
    )
    volatility = F.sqrt(F.col("variance") * days_per_year)
    return (
        collect_series(daily, "log_return")
        .select("currency", F.inline(daily_variances))
        .select("currency", "rate_date", volatility.alias("ewma_volatility"))
    )


def clipped_volatility(
    daily: DataFrame,
    n_sigma: float = 4.0,
    min_returns: int = 20,
    days_per_year: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Compute each currency's annualised volatility after sigma clipping until no outliers remain."""

    @F.pandas_udf("n_removed bigint, n_rounds int, spread double")
    def compute_clipped_stats(series: pd.Series) -> pd.DataFrame:
        results = [_sigma_clip(returns, n_sigma) for returns in series]
        return pd.DataFrame(results, columns=["n_removed", "n_rounds", "spread"])

    return (
        collect_series(daily, "log_return")
        .withColumn("n_returns", F.size("values").cast("long"))
        .where(F.col("n_returns") >= min_returns)
        .withColumn("clipped", compute_clipped_stats("values"))
        .select(
            "currency",
            "n_returns",
            "clipped.n_removed",
            "clipped.n_rounds",
            (F.col("clipped.spread") * math.sqrt(days_per_year)).alias(
                "clipped_volatility"
            ),
        )
    )


def basket_index(returns: DataFrame) -> DataFrame:
    """Compute a euro index against an equally weighted basket, chain-linked from daily mean log returns.

    Chain-linking lets currencies join and leave the basket without a jump in the index.
    """
    daily_stats = returns.groupBy("rate_date").agg(
        F.count("*").alias("n_currencies"),
        F.count_if(F.col("log_return") > 0).alias("n_up"),
        F.count_if(F.col("log_return") < 0).alias("n_down"),
        F.avg("log_return").alias("move"),
    )
    # An unpartitioned window is safe here: there is only one row per day.
    index = 100 * F.exp(F.sum("move").over(Window.orderBy("rate_date")))
    return daily_stats.withColumn("index_100", index).drop("move")


def _sliding_moments(
    x_values: np.ndarray, y_values: np.ndarray, window: int
) -> list[np.ndarray]:
    """Return the rolling sample covariance of two series and the rolling sample variance of each."""

    def demean_windows(values: np.ndarray) -> np.ndarray:
        frames = sliding_window_view(values, window)
        # Subtract the first value so that a constant frame gives exactly 0, with no floating-point error.
        shifted = frames - frames[:, :1]
        return shifted - shifted.mean(axis=1, keepdims=True)

    x = demean_windows(x_values)
    y = demean_windows(y_values)
    return [np.vecdot(a, b) / (window - 1) for a, b in ((x, y), (x, x), (y, y))]


def _sigma_clip(returns: np.ndarray, n_sigma: float) -> tuple[int, int, float]:
    """Remove outliers iteratively; return the outlier count, round count and remaining standard deviation."""
    inliers, n_rounds = returns, 0
    while np.ptp(inliers) > 0:
        stddev = inliers.std(ddof=1)
        is_inlier = np.abs(inliers - inliers.mean()) <= n_sigma * stddev
        if is_inlier.all():
            return len(returns) - len(inliers), n_rounds, stddev
        inliers = inliers[is_inlier]
        n_rounds = n_rounds + 1
    return len(returns) - len(inliers), n_rounds, 0.0
