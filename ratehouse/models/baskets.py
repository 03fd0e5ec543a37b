"""Estimate each currency's implicit basket by regressing its log returns on those of the major currencies."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.operators.reshape import to_wide
from ratehouse.settings import MAJOR_CURRENCIES

# Anchors are treated as collinear unless the smallest eigenvalue of their correlation matrix exceeds this.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_basket_weights(
    returns: DataFrame, anchors: Sequence[str] = MAJOR_CURRENCIES, min_days: int = 60
) -> DataFrame:
    """Return each currency's least-squares ``intercept``, weight per anchor and ``r_squared``.

    Only dates shared by the currency and all anchors are used. Spark aggregates each currency to its
    means and covariances, which leaves a small linear system to solve. The fitted values are null
    when the anchors are collinear, because there is no unique solution.
    """
    anchor_columns = [f"anchor_{i}" for i in range(len(anchors))]
    is_anchor = F.col("currency").isin(list(anchors))
    anchor_returns = to_wide(returns.where(is_anchor), "log_return", anchors)
    anchor_returns = anchor_returns.toDF("rate_date", *anchor_columns).dropna()

    @F.pandas_udf("intercept double, weights array<double>, r_squared double")
    def solve_ols(means: pd.Series, covariances: pd.Series) -> pd.DataFrame:
        return _solve_normal_equations(
            np.stack(means.to_numpy()), np.stack(covariances.to_numpy())
        )

    variables = [*anchor_columns, "log_return"]
    pairs = combinations_with_replacement(variables, 2)
    weights = [
        F.col("fit.weights")[i].alias(f"w_{code.lower()}")
        for i, code in enumerate(anchors)
    ]
    # The anchor returns have one row per day, so they are small enough to broadcast.
    return (
        returns.where(~is_anchor)
        .join(F.broadcast(anchor_returns), "rate_date")
        .groupBy("currency")
        .agg(
            F.count("*").alias("n_days"),
            F.array(*[F.avg(name) for name in variables]).alias("means"),
            F.array(*[F.covar_pop(left, right) for left, right in pairs]).alias(
                "covariances"
            ),
        )
        .where(F.col("n_days") >= min_days)
        .withColumn("fit", solve_ols("means", "covariances"))
        .select("currency", "n_days", "fit.intercept", *weights, "fit.r_squared")
    )


def _solve_normal_equations(
    means: np.ndarray, upper_triangles: np.ndarray
) -> pd.DataFrame:
    """Solve the normal equations for a batch of regressions; the last variable is the target."""
    n_fits, n_variables = means.shape
    covariance = np.empty((n_fits, n_variables, n_variables))
    rows, columns = np.triu_indices(n_variables)
    covariance[:, rows, columns] = covariance[:, columns, rows] = upper_triangles
    cov_xx = covariance[:, :-1, :-1]
    cov_xy = covariance[:, :-1, -1]
    var_y = covariance[:, -1, -1]

    stddev = np.sqrt(np.diagonal(cov_xx, axis1=1, axis2=2))
    stddev = np.where(stddev > 0, stddev, 1)
    full_rank = (
        np.linalg.eigvalsh(cov_xx / stddev[:, None] / stddev[:, :, None])[:, 0]
        > _COLLINEARITY_TOLERANCE
    )
    weights = np.full(cov_xy.shape, np.nan)
    weights[full_rank] = np.linalg.solve(cov_xx[full_rank], cov_xy[full_rank, :, None])[
        :, :, 0
    ]
    return pd.DataFrame(
        {
            "intercept": means[:, -1] - (weights * means[:, :-1]).sum(axis=1),
            "weights": [
                row if is_full_rank else None
                for row, is_full_rank in zip(weights, full_rank)
            ],
            "r_squared": (weights * cov_xy).sum(axis=1)
            / np.where(var_y > 0, var_y, np.nan),
        }
    )
