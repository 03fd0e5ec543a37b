"""Detect calm and turbulent regimes per currency with a two-state Markov switching model of the variance.

The model is fitted by expectation-maximisation with Hamilton's (1989) filter and Kim's (1994)
smoother. It is kept only where the Bayesian information criterion prefers it to a constant variance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.models.batching import iter_padded_batches
from ratehouse.models.convergence import NotConvergedError
from ratehouse.operators.gold import currency_date_window
from ratehouse.operators.reshape import collect_series
from ratehouse.settings import DAYS_PER_YEAR

REGIMES = ("steady", "calm", "turbulent")

# A fit has converged when an iteration changes no parameter by more than this fraction.
_TOLERANCE = 1e-6
_EXTRA_PARAMETERS = 3
# Regimes last for weeks. Without the upper bound, the turbulent state would only capture isolated outliers.
_TRANSITION_PROBABILITIES = (1e-4, 0.02)
# Variance floor, as a fraction of the currency's overall variance; under a hard peg the calm variance is 0.
_MIN_VARIANCE = 1e-4
# Clip returns at three standard deviations so that a single outlier can't form its own regime.
_MAX_SQUARED_RETURN = 9


def detect_volatility_regimes(
    returns: DataFrame,
    min_returns: int = 60,
    days_per_year: int = DAYS_PER_YEAR,
    max_passes: int = 20_000,
) -> DataFrame:
    """Return one row per currency and ``spell`` (consecutive days in one regime), numbered from 1.

    ``regime`` is ``calm`` or ``turbulent``; a currency without two distinct regimes has a single
    ``steady`` spell. ``volatility`` is the annualised root mean square of the spell's returns.
    Fails the job with ``NotConvergedError`` if a fit hasn't converged after ``max_passes`` iterations.
    """

    @F.pandas_udf("array<int>")
    def decode_states(series: pd.Series) -> pd.Series:
        return pd.Series(
            [
                path
                for batch in iter_padded_batches(series, 1024)
                for path in _decode(*batch, max_passes)
            ]
        )

    daily_states = F.arrays_zip(
        F.col("dates").alias("rate_date"),
        F.col("values").alias("log_return"),
        decode_states("values").alias("state"),
    )
    cumulative = currency_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        collect_series(returns, "log_return")
        .where(F.size("values") >= min_returns)
        .select("currency", F.inline(daily_states))
        .withColumn(
            "switched", F.col("state") != F.lag("state").over(currency_date_window())
        )
        .withColumn("spell", F.count_if("switched").over(cumulative) + 1)
        .groupBy("currency", "spell")
        .agg(
            F.get(F.lit(list(REGIMES)), F.max("state")).alias("regime"),
            F.min("rate_date").alias("first_date"),
            F.max("rate_date").alias("last_date"),
            F.count("*").alias("n_returns"),
            F.sqrt(F.avg(F.col("log_return") ** 2) * days_per_year).alias("volatility"),
        )
    )


def _decode(returns: np.ndarray, mask: np.ndarray, max_passes: int) -> list[np.ndarray]:
    """Return each series' daily states as indices into ``REGIMES``."""
    lengths = mask.sum(axis=0)

    def scale_to_unit_mean(values: np.ndarray) -> np.ndarray:
        mean = values.sum(axis=0) / lengths
        return values / np.where(mean > 0, mean, 1)

    squares = scale_to_unit_mean(
        np.minimum(scale_to_unit_mean(returns**2), _MAX_SQUARED_RETURN)
    )
    var_calm, var_turbulent, p_enter, p_exit = _fit(squares, mask, max_passes)
    predicted, filtered, log_likelihood = _forward_filter(
        squares, mask, var_calm, var_turbulent, p_enter, p_exit
    )
    smoothed = _backward_smooth(predicted, filtered, p_exit)

    is_turbulent = (smoothed > 0.5) & (var_turbulent > var_calm) & mask
    has_both_regimes = is_turbulent.any(axis=0) & (is_turbulent.sum(axis=0) < lengths)
    # With squared returns scaled to mean 1, the constant-variance model has a log-likelihood of -n / 2.
    improves_bic = 2 * log_likelihood + lengths > _EXTRA_PARAMETERS * np.log(lengths)
    states = np.where(has_both_regimes & improves_bic, 1 + is_turbulent, 0).astype(
        np.int32
    )
    return [states[:length, column].copy() for column, length in enumerate(lengths)]


def _fit(squares: np.ndarray, mask: np.ndarray, max_passes: int) -> np.ndarray:
    """Estimate each series' calm and turbulent variances and the turbulent state's entry and exit probabilities."""
    active = np.arange(squares.shape[1])
    parameters = np.tile([[0.5], [2.0], [0.02], [0.02]], len(active))
    for _ in range(max_passes):
        previous = parameters[:, active]
        parameters[:, active] = updated = _run_em_step(
            squares[:, active], mask[:, active], *previous
        )
        active = active[np.abs(updated / previous - 1).max(axis=0) > _TOLERANCE]
        if not len(active):
            return parameters
    raise NotConvergedError(
        f"{len(active)} regime fits were still changing after {max_passes} passes"
    )


def _run_em_step(
    squares: np.ndarray,
    mask: np.ndarray,
    var_calm: np.ndarray,
    var_turbulent: np.ndarray,
    p_enter: np.ndarray,
    p_exit: np.ndarray,
) -> np.ndarray:
    """Run one expectation-maximisation iteration and return the updated parameters."""

    def weighted_mean(weights: np.ndarray) -> np.ndarray:
        return (squares * weights).sum(axis=0) / np.maximum(weights.sum(axis=0), 1e-12)

    predicted, filtered, _ = _forward_filter(
        squares, mask, var_calm, var_turbulent, p_enter, p_exit
    )
    smoothed = _backward_smooth(predicted, filtered, p_exit)
    p_calm = (1 - smoothed) * mask
    p_turbulent = smoothed * mask
    var_calm = np.maximum(weighted_mean(p_calm), _MIN_VARIANCE)
    var_turbulent = np.maximum(weighted_mean(p_turbulent), var_calm)
    entries = p_enter * ((1 - filtered[:-1]) * p_turbulent[1:] / predicted[1:]).sum(
        axis=0
    )
    exits = p_exit * (filtered[:-1] * p_calm[1:] / (1 - predicted[1:])).sum(axis=0)
    p_enter = np.clip(entries / (p_calm.sum(axis=0) + 1), *_TRANSITION_PROBABILITIES)
    p_exit = np.clip(exits / (p_turbulent.sum(axis=0) + 1), *_TRANSITION_PROBABILITIES)
    return np.array([var_calm, var_turbulent, p_enter, p_exit])


def _forward_filter(
    squares: np.ndarray,
    mask: np.ndarray,
    var_calm: np.ndarray,
    var_turbulent: np.ndarray,
    p_enter: np.ndarray,
    p_exit: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the daily predicted and filtered probabilities of the turbulent state, and the log-likelihood."""
    log_calm, log_turbulent = (
        -0.5 * (np.log(v) + squares / v) * mask for v in (var_calm, var_turbulent)
    )
    offset = np.maximum(log_calm, log_turbulent)
    density_calm = np.exp(log_calm - offset)
    density_turbulent = np.exp(log_turbulent - offset)

    predicted, filtered, density = (np.empty(squares.shape) for _ in range(3))
    prior = 0.5
    for day in range(len(squares)):
        predicted[day] = prior
        density[day] = prior * density_turbulent[day] + (1 - prior) * density_calm[day]
        filtered[day] = prior * density_turbulent[day] / density[day]
        prior = p_enter + filtered[day] * (1 - p_exit - p_enter)
    return predicted, filtered, (np.log(density) + offset).sum(axis=0)


def _backward_smooth(
    predicted: np.ndarray, filtered: np.ndarray, p_exit: np.ndarray
) -> np.ndarray:
    """Return the daily probability of the turbulent state, conditional on the full series."""
    smoothed = filtered.copy()
    for day in range(len(filtered) - 1, 0, -1):
        stay_term = (1 - p_exit) * smoothed[day] / predicted[day]
        exit_term = p_exit * (1 - smoothed[day]) / (1 - predicted[day])
        smoothed[day - 1] *= stay_term + exit_term
    return smoothed.clip(0, 1)
