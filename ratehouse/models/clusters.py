"""Cluster currencies by risk, using k-means on their standardised volatility and drift."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.models.convergence import NotConvergedError
from ratehouse.settings import DAYS_PER_YEAR
from ratehouse.sources.scratch import materialize

_FEATURE_COLUMNS = ("volatility", "drift")
_SEEDS = range(20)
# K-means has converged when no centroid moves further than this, in standard deviations.
_TOLERANCE = 1e-4


def fit_risk_clusters(
    returns: DataFrame,
    n_clusters: int = 5,
    min_returns: int = 60,
    days_per_year: int = DAYS_PER_YEAR,
    max_passes: int = 1_000,
) -> DataFrame:
    """Return each currency's annualised volatility, drift and ``cluster``; cluster 0 is the least volatile.

    Raises ``NotConvergedError`` if k-means needs more than ``max_passes`` iterations, or if every
    seed leaves a cluster empty.
    """
    currency_stats = (
        returns.groupBy("currency")
        .agg(
            F.count("*").alias("n_returns"),
            (F.stddev_samp("log_return") * math.sqrt(days_per_year)).alias(
                "volatility"
            ),
            (F.avg("log_return") * days_per_year).alias("drift"),
        )
        .filter(F.col("n_returns") >= min_returns)
    )
    points = materialize(currency_stats.select("currency", *_FEATURE_COLUMNS), "points")
    n_distinct, *moments = points.agg(
        F.count_distinct(*_FEATURE_COLUMNS),
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURE_COLUMNS],
    ).first()
    if n_distinct < 2:
        return points.withColumn("cluster", F.lit(0))

    scaled = [
        (F.col(name) - mean) / (stddev or math.inf)
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, moments)
    ]
    features = points.withColumn("features", array_to_vector(F.array(*scaled)))
    model = _fit(features, min(n_clusters, n_distinct), max_passes)
    volatility_ranks = np.argsort(
        np.argsort([centroid[0] for centroid in model.clusterCenters()])
    )
    cluster = F.get(F.lit(volatility_ranks.tolist()), "prediction")
    return model.transform(features).select(*points.columns, cluster.alias("cluster"))


def _fit(features: DataFrame, n_clusters: int, max_passes: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed whenever a cluster ends up empty."""
    for seed in _SEEDS:
        kmeans = KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=3 + seed,
            tol=_TOLERANCE,
            maxIter=max_passes + 1,
        )
        model = kmeans.fit(features)
        if model.summary.numIter > max_passes:
            raise NotConvergedError(
                f"the centres were still moving after {max_passes} passes"
            )
        if np.count_nonzero(model.summary.clusterSizes) == n_clusters:
            return model
    raise NotConvergedError(f"each of {len(_SEEDS)} starts left a group empty")
