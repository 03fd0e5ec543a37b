"""Queries that fit statistical and machine learning models to exchange rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratehouse.models import (
    baskets,
    clusters,
    corrections,
    factors,
    forecast,
    garch,
    regimes,
)
from ratehouse.operators.profiles import return_profiles
from ratehouse.queries.dataset import TODAY, Dataset


def basket_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each currency's implied basket weights on the four major currencies."""
    return baskets.fit_basket_weights(Dataset(spark, data_dir).ordinary_returns())


def volatility_forecast(
    spark: SparkSession, data_dir: str, test_from: date = date(2026, 7, 1)
) -> DataFrame:
    """Return out-of-sample volatility forecasts with a horizon of 20 publication days."""
    return forecast.forecast_volatility(
        Dataset(spark, data_dir).daily(), test_from
    ).predictions


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per currency and forecast volatility for the next publication day."""
    return garch.fit_garch(Dataset(spark, data_dir).ordinary_returns())


def correction_risk_model(
    spark: SparkSession, data_dir: str, test_from: date = date(2026, 9, 1)
) -> DataFrame:
    """Score the risk that an initially loaded rate is later corrected, on out-of-sample dates."""
    rate_records = Dataset(spark, data_dir).copies()
    return corrections.score_correction_risk(rate_records, test_from, TODAY).predictions


def currency_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster currencies into five risk groups by volatility and drift."""
    return clusters.fit_risk_clusters(Dataset(spark, data_dir).ordinary_returns())


def common_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three factors that explain the most variance in daily returns across currencies."""
    return factors.compute_common_factors(
        return_profiles(Dataset(spark, data_dir).ordinary_returns())
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect low- and high-volatility regimes per currency, to date events such as a peg break."""
    return regimes.detect_volatility_regimes(
        Dataset(spark, data_dir).ordinary_returns()
    )
