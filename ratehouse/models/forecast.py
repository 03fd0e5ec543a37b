"""Forecast rolling volatility a given number of rows ahead, with one model pooled across all currencies.

The forecast is a weighted sum of volatilities measured over several horizons (Corsi, 2009). Most of
them exclude extreme moves, which are one-off outliers that inflate the raw volatility for a month.
The weights minimise the absolute error, so they are robust to the outliers that remain in the target.
Where extreme moves are frequent, the forecast falls back to the current volatility.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.models.convergence import NotConvergedError
from ratehouse.operators.gold import currency_date_window, is_extreme
from ratehouse.settings import DAYS_PER_YEAR, VOLATILITY_WINDOW
from ratehouse.sources.scratch import materialize

log = logging.getLogger(__name__)

_HORIZONS = (5, 20, 60)
FEATURES = (
    "volatility_20d",
    *(f"ordinary_{horizon}" for horizon in _HORIZONS),
    "ordinary_ever",
)
# Extreme moves are no longer treated as outliers once they make up this fraction of the window.
_HABITUAL_SHARE = 0.25
# The fit has converged when an iteration changes the total absolute error by at most this fraction.
_TOLERANCE = 1e-4
_MIN_RESIDUAL = 1e-3


@dataclass(frozen=True)
class VolatilityForecast:
    """Test set predictions, feature weights, and the test MAE of the model and of the no-change baseline."""

    predictions: DataFrame
    weights: dict[str, float]
    model_error: float | None
    unchanged_error: float | None


def forecast_volatility(
    daily: DataFrame,
    test_from: date,
    rows_ahead: int = VOLATILITY_WINDOW,
    max_passes: int = 500,
) -> VolatilityForecast:
    """Train on targets dated before ``test_from`` and forecast every row from that date on.

    Raises ``NotConvergedError`` if the fit needs more than ``max_passes`` iterations.
    """
    examples = materialize(_build_examples(daily, rows_ahead), "examples")
    is_finite = (F.col("actual") < math.inf) & (F.col("volatility_20d") < math.inf)
    train_df = examples.filter(
        (F.col("target_date") < test_from) & is_finite & ~F.col("erratic")
    )
    weights = _fit_least_absolute_deviations(train_df, max_passes)

    estimate = F.when(F.col("erratic"), F.col("volatility_20d")).otherwise(
        _weighted_sum(weights)
    )
    forecast = F.greatest(F.nanvl(estimate, F.lit(0.0)), F.lit(0.0))
    predictions = examples.filter(F.col("rate_date") >= test_from).select(
        "currency", "rate_date", "volatility_20d", "actual", forecast.alias("forecast")
    )
    errors = predictions.agg(
        *[
            F.avg(F.abs(F.col(name) - F.col("actual")))
            for name in ("forecast", "volatility_20d")
        ]
    ).first()
    log.info(
        "mean absolute test error: %s by the model, %s by unchanged volatility", *errors
    )
    return VolatilityForecast(predictions, weights, *errors)


def _build_examples(daily: DataFrame, rows_ahead: int) -> DataFrame:
    window = currency_date_window()
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    square = F.when(
        ~is_extreme(F.col("daily_return")), F.col("log_return") * F.col("log_return")
    )
    running_totals = daily.withColumns(
        {
            "total": F.sum(F.coalesce(square, F.lit(0.0))).over(cumulative),
            "n": F.count(square).over(cumulative),
        }
    )

    def to_volatility(sum_squares: Column, n: Column) -> Column:
        return F.sqrt(sum_squares / F.greatest(n, F.lit(1)) * DAYS_PER_YEAR)

    def lag_diff(name: str, offset: int) -> Column:
        return F.col(name) - F.lag(name, offset, 0).over(window)

    return running_totals.select(
        "currency",
        "rate_date",
        "volatility_20d",
        *[
            to_volatility(lag_diff("total", h), lag_diff("n", h)).alias(f"ordinary_{h}")
            for h in _HORIZONS
        ],
        to_volatility(F.col("total"), F.col("n")).alias("ordinary_ever"),
        (
            lag_diff("n", VOLATILITY_WINDOW)
            <= (1 - _HABITUAL_SHARE) * VOLATILITY_WINDOW
        ).alias("erratic"),
        F.lead("volatility_20d", rows_ahead).over(window).alias("actual"),
        F.lead("rate_date", rows_ahead).over(window).alias("target_date"),
    ).filter(F.col("volatility_20d").isNotNull())


def _fit_least_absolute_deviations(
    train_df: DataFrame, max_passes: int
) -> dict[str, float]:
    """Fit by iteratively reweighted least squares, aggregating the normal equations once per iteration."""
    weights = {"ordinary_60": 1.0}
    previous_error = math.inf
    for _ in range(max_passes):
        error = F.greatest(
            F.abs(F.col("actual") - _weighted_sum(weights)), F.lit(_MIN_RESIDUAL)
        )
        sums = [
            F.expr(f"sum({a} * {b} / error)")
            for a in FEATURES
            for b in (*FEATURES, "actual")
        ]
        total_error, *totals = (
            train_df.withColumn("error", error).agg(F.sum("error"), *sums).first()
        )
        if total_error is None:
            return {"volatility_20d": 1.0}
        if abs(previous_error - total_error) <= _TOLERANCE * total_error:
            return weights
        previous_error = total_error
        system = np.reshape(totals, (len(FEATURES), -1))
        weights = dict(
            zip(FEATURES, np.linalg.lstsq(system[:, :-1], system[:, -1])[0].tolist())
        )
    raise NotConvergedError(
        f"the forecast was still improving after {max_passes} passes"
    )


def _weighted_sum(weights: dict[str, float]) -> Column:
    return sum(F.col(name) * weight for name, weight in weights.items())
