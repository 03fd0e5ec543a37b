"""Fit a GARCH(1,1) model (Bollerslev, 1986) per currency by maximum likelihood.

The model is reparameterised so that it has only box constraints and the likelihood has no narrow
ridge. The three coordinates are the log of the long-run variance, ``-ln(1 - alpha - beta)``, and
``alpha / (alpha + beta)``. A grid search picks the starting point. A pattern search then tries
neighbouring points and momentum steps, accepting only improvements. It converges when the step size
has shrunk to a thousandth of its initial value.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.models.batching import iter_padded_batches
from ratehouse.models.convergence import NotConvergedError
from ratehouse.operators.reshape import collect_series
from ratehouse.settings import DAYS_PER_YEAR

_GRID_STEPS = 20
_LOWER_BOUNDS = np.array([-20.0, 0.0, 0.0])
_UPPER_BOUNDS = np.array([20.0, 14.0, 1.0])
_INITIAL_STEP_SIZES = np.array([0.1, 0.3, 0.03])
_SHORTEST_STRIDE = 0.001
_STEP_MULTIPLIERS = np.array([0.25, 0.5, 1, 2, 4, 8])
_MIN_IMPROVEMENT = 1e-6


def fit_garch(
    returns: DataFrame,
    min_returns: int = 250,
    days_per_year: int = DAYS_PER_YEAR,
    max_moves: int = 10_000,
) -> DataFrame:
    """Return the parameters, log-likelihood and next-day volatility of each currency with a non-zero return.

    Fails the job with ``NotConvergedError`` if a search hasn't converged after ``max_moves`` iterations.
    """

    @F.pandas_udf(
        "omega double, alpha double, beta double, log_likelihood double, next_variance double"
    )
    def fit_series(series: pd.Series) -> pd.DataFrame:
        return pd.concat(
            [_fit(*batch, max_moves) for batch in iter_padded_batches(series, 128)],
            ignore_index=True,
        )

    return (
        collect_series(returns, "log_return")
        .withColumn("n_returns", F.size("values").cast("long"))
        .where(
            (F.col("n_returns") >= min_returns)
            & F.exists("values", lambda value: value != 0)
        )
        .select("currency", "n_returns", fit_series("values").alias("fit"))
        .select("currency", "n_returns", "fit.*")
        .withColumn("next_volatility", F.sqrt(F.col("next_variance") * days_per_year))
        .drop("next_variance")
    )


def _fit(returns: np.ndarray, mask: np.ndarray, max_moves: int) -> pd.DataFrame:
    lengths = mask.sum(axis=0)
    scale = (returns**2).sum(axis=0) / lengths
    squares = returns**2 / scale

    grid = _build_parameter_grid()
    best = grid[
        _compute_deviance(squares, mask, np.tile(grid, (len(scale), 1, 1)))[0].argmin(
            axis=1
        )
    ]
    _run_pattern_search(squares, mask, best, max_moves)

    deviance, next_variance = _compute_deviance(squares, mask, best[:, None])
    omega, alpha, beta = _decode_parameters(best)
    return pd.DataFrame(
        {
            "omega": omega * scale,
            "alpha": alpha,
            "beta": beta,
            "log_likelihood": -0.5
            * (deviance[:, 0] + lengths * np.log(2 * np.pi * scale)),
            "next_variance": next_variance[:, 0] * scale,
        }
    )


def _run_pattern_search(
    squares: np.ndarray, mask: np.ndarray, best: np.ndarray, max_moves: int
) -> None:
    """Optimise each series' point in ``best`` in place until its step size reaches the minimum."""
    offsets = np.array(list(product((0, -1, 1), repeat=3))) * _INITIAL_STEP_SIZES
    step = np.ones(len(best))
    momentum = np.zeros(best.shape)
    for _ in range(max_moves):
        active = np.flatnonzero(step > _SHORTEST_STRIDE)
        if not len(active):
            return
        moves = np.hstack(
            [
                step[active, None, None] * offsets,
                momentum[active, None] * _STEP_MULTIPLIERS[:, None],
            ]
        )
        candidates = np.clip(best[active, None] + moves, _LOWER_BOUNDS, _UPPER_BOUNDS)
        deviance = _compute_deviance(squares[:, active], mask[:, active], candidates)[0]
        # The first candidate is the current point.
        improved = deviance.min(axis=1) < deviance[:, 0] - _MIN_IMPROVEMENT
        selected = candidates[
            np.arange(len(active)), np.where(improved, deviance.argmin(axis=1), 0)
        ]
        momentum[active] = 0.8 * momentum[active] + selected - best[active]
        best[active] = selected
        step[active] = np.minimum(step[active] * np.where(improved, 1.2, 0.3), 1)
    raise NotConvergedError(
        f"some GARCH fits were still improving after {max_moves} moves"
    )


def _build_parameter_grid() -> np.ndarray:
    """Build a grid of feasible alpha and beta in steps of 0.05, with the sample variance as long-run variance."""
    return np.array(
        [
            (0.0, -np.log1p(-total / _GRID_STEPS), alpha / max(total, 1))
            for total in range(_GRID_STEPS)
            for alpha in range(total + 1)
        ]
    )


def _decode_parameters(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    log_variance, log_timescale, alpha_share = np.moveaxis(points, -1, 0)
    persistence = 1 - np.exp(-log_timescale)
    return (
        np.exp(log_variance - log_timescale),
        persistence * alpha_share,
        persistence * (1 - alpha_share),
    )


def _compute_deviance(
    squares: np.ndarray, mask: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of ``ln v + r**2 / v`` and the one-step-ahead variance for each series and point."""
    omega, alpha, beta = _decode_parameters(points)
    variance = np.ones(omega.shape)
    deviance = np.zeros(omega.shape)
    for square, is_valid in zip(squares[:, :, None], mask[:, :, None]):
        deviance += is_valid * (np.log(variance) + square / variance)
        variance = np.where(
            is_valid, omega + alpha * square + beta * variance, variance
        )
    return deviance, variance
