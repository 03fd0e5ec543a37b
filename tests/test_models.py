"""Validate the models against NumPy reference implementations or by out-of-sample accuracy."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ratehouse.models import (
    baskets,
    clusters,
    corrections,
    factors,
    forecast,
    garch,
    regimes,
)
from ratehouse.models.batching import iter_padded_batches
from ratehouse.models.convergence import NotConvergedError
from ratehouse.operators.gold import gold_daily
from ratehouse.operators.profiles import return_profiles
from ratehouse.operators.silver import parse_rate_records
from ratehouse.queries import modelling, risk
from ratehouse.queries.dataset import Dataset
from ratehouse.queries.terms import IS_VALID_RATE, with_layer_ctes
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.samples import (
    TODAY,
    make_bronze_df,
    copy,
    nth_day,
    collect_sorted_rows,
    make_series_df,
)


@pytest.fixture(scope="module")
def returns(awkward_dir) -> pd.DataFrame:
    """Return the `ordinary` log returns, pivoted to one row per date and one column per currency."""
    returns_pdf = run_duckdb_sql(
        with_layer_ctes("FROM ordinary"), awkward_dir
    ).to_pandas()
    return returns_pdf.pivot(index="rate_date", columns="currency", values="log_return")


def run_garch_filter(series, omega, alpha, beta):
    """Return the GARCH(1,1) log-likelihood and one-step-ahead variance."""
    variance, log_likelihood = np.mean(series**2), 0
    for value in series:
        log_likelihood -= 0.5 * (np.log(2 * np.pi * variance) + value**2 / variance)
        variance = omega + alpha * value**2 + beta * variance
    return log_likelihood, variance


def test_basket_weights_match_least_squares_solution(spark, awkward_dir, returns):
    anchors = ["USD", "GBP", "JPY", "CHF"]
    expected = {}
    for currency in returns.columns.drop(anchors):
        sample = returns[[*anchors, currency]].dropna()
        if len(sample) >= 60:
            weights, (ss_res,), *_ = np.linalg.lstsq(
                np.c_[np.ones(len(sample)), sample[anchors]], sample[currency]
            )
            ss_tot = sample[currency].var(ddof=0) * len(sample)
            expected[currency] = pytest.approx(
                [len(sample), *weights, 1 - ss_res / ss_tot if ss_tot else None]
            )

    fits = modelling.basket_weights_fit(spark, awkward_dir).collect()
    assert {currency: fit for currency, *fit in fits} == expected


def test_collinear_anchors_yield_null_weights(spark):
    values = [0.01, -0.02, 0.03, 0.0]
    returns_df = make_series_df(
        spark, "log_return", A=values, B=[3 * value for value in values], C=values[::-1]
    )
    assert collect_sorted_rows(
        baskets.fit_basket_weights(returns_df, ["A", "B"], min_days=4)
    ) == [("C", 4, *[None] * 4)]


def test_garch_fits_are_valid_consistent_and_no_worse_than_grid_search(
    spark, awkward_dir, returns
):
    fits = modelling.garch_volatility_fit(spark, awkward_dir).collect()

    assert {fit.currency for fit in fits} == set(
        returns.columns[(returns.count() >= 250) & returns.any()]
    )
    alphas, betas = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    for currency, n_returns, omega, alpha, beta, log_likelihood, volatility in fits:
        series = returns[currency].dropna().to_numpy()
        assert (
            n_returns == len(series)
            and omega > 0
            and min(alpha, beta) >= 0
            and alpha + beta < 1
        )
        assert (log_likelihood, volatility**2 / 252) == pytest.approx(
            run_garch_filter(series, omega, alpha, beta)
        )
        grid_log_likelihoods, _ = run_garch_filter(
            series, np.mean(series**2) * (1 - alphas - betas), alphas, betas
        )
        assert log_likelihood >= grid_log_likelihoods.max() - 1e-6


def test_garch_recovers_parameters_of_simulated_series(spark):
    variance, series = 1e-5, []
    for shock in np.random.default_rng(10).normal(size=4000):
        series.append(math.sqrt(variance) * shock)
        variance = 7e-7 + 0.13 * series[-1] ** 2 + 0.8 * variance

    fit = garch.fit_garch(make_series_df(spark, "log_return", USD=series)).first()
    assert (fit.alpha, fit.beta) == pytest.approx((0.13, 0.8), abs=0.05)


@pytest.mark.parametrize(
    "fit",
    [
        lambda dataset: garch.fit_garch(dataset.ordinary_returns(), max_moves=2),
        lambda dataset: regimes.detect_volatility_regimes(
            dataset.ordinary_returns(), max_passes=2
        ),
        lambda dataset: clusters.fit_risk_clusters(
            dataset.ordinary_returns(), max_passes=0
        ),
        lambda dataset: forecast.forecast_volatility(
            dataset.daily(), TODAY, max_passes=1
        ).predictions,
    ],
    ids=["garch", "regimes", "clusters", "forecast"],
)
def test_fit_raises_when_not_converged_within_iteration_limit(spark, data_root, fit):
    with pytest.raises((NotConvergedError, PythonException), match="still .*ing after"):
        fit(Dataset(spark, str(data_root / "sf0.001"))).collect()


def test_fits_are_stable_under_tighter_tolerances(returns, monkeypatch):
    eligible_pdf = returns.loc[:, (returns.count() >= 250) & returns.any()]
    [batch] = iter_padded_batches(
        pd.Series(
            [eligible_pdf[currency].dropna().to_numpy() for currency in eligible_pdf]
        ),
        1000,
    )
    fits = garch._fit(*batch, 10_000)
    states = regimes._decode(*batch, 20_000)

    monkeypatch.setattr(garch, "_SHORTEST_STRIDE", garch._SHORTEST_STRIDE / 10)
    monkeypatch.setattr(regimes, "_TOLERANCE", regimes._TOLERANCE / 10)
    np.testing.assert_allclose(
        garch._fit(*batch, 100_000)["log_likelihood"], fits["log_likelihood"], atol=0.01
    )
    np.testing.assert_array_equal(
        np.concatenate(regimes._decode(*batch, 200_000)), np.concatenate(states)
    )


def test_factors_match_leading_singular_vectors(spark, awkward_dir, returns):
    eligible_pdf = (
        returns.loc[:, (returns.count() >= 60) & returns.any()]
        .dropna(how="all")
        .fillna(0)
    )
    singular_vectors, singular_values, _ = np.linalg.svd(
        eligible_pdf / np.linalg.norm(eligible_pdf, axis=0)
    )

    factors_pdf = modelling.common_return_factors(spark, awkward_dir).toPandas()

    weights = factors_pdf.pivot(index="rate_date", columns="factor", values="weight")
    assert list(weights.index) == list(eligible_pdf.index)
    np.testing.assert_allclose(
        np.abs(weights.T @ singular_vectors[:, :3]), np.eye(3), atol=1e-6
    )
    explained_variance_ratios = factors_pdf.groupby("factor")["explained_share"].first()
    np.testing.assert_allclose(
        explained_variance_ratios, singular_values[:3] ** 2 / eligible_pdf.shape[1]
    )


def test_approx_closest_peer_is_within_tolerance_for_highly_similar_currencies(
    spark, awkward_dir, returns
):
    eligible_pdf = returns.loc[:, (returns.count() >= 60) & returns.any()].fillna(0)
    unit_vectors = eligible_pdf / np.linalg.norm(eligible_pdf, axis=0)
    max_similarity = (
        unit_vectors.T @ unit_vectors - 2 * np.eye(unit_vectors.shape[1])
    ).max()

    actual = pd.Series(
        dict(
            collect_sorted_rows(
                risk.approx_closest_peer(spark, awkward_dir), "currency", "similarity"
            )
        )
    )
    assert (
        set(actual.index) == set(max_similarity.index)
        and (actual - max_similarity).max() < 1e-9
    )
    assert (max_similarity - actual)[max_similarity >= 0.9].max() <= 0.02


def test_factors_are_empty_with_fewer_currencies_than_factors(spark):
    returns_df = make_series_df(spark, "log_return", USD=[0.01] * 60, GBP=[0.02] * 60)
    assert factors.compute_common_factors(return_profiles(returns_df)).isEmpty()


def test_clusters_converge_with_inertia_no_worse_than_volatility_quantiles(
    spark, awkward_dir, returns
):
    clusters_pdf = (
        modelling.currency_risk_clusters(spark, awkward_dir)
        .toPandas()
        .set_index("currency")
    )

    eligible_pdf = returns.loc[:, returns.count() >= 60]
    expected = pd.DataFrame(
        {
            "volatility": eligible_pdf.std() * math.sqrt(252),
            "drift": eligible_pdf.mean() * 252,
        }
    )
    pd.testing.assert_frame_equal(
        clusters_pdf.drop(columns="cluster").sort_index(), expected
    )
    points = ((expected - expected.mean()) / expected.std(ddof=0)).sort_values(
        "volatility"
    )
    labels = clusters_pdf["cluster"][points.index].to_numpy()

    def compute_inertia(assignments):
        return (
            ((points - points.groupby(assignments).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = points.groupby(labels).mean()
    assert (
        list(centroids.index) == list(range(5))
        and centroids["volatility"].is_monotonic_increasing
    )
    assert compute_inertia(labels) <= compute_inertia(
        np.arange(len(points)) * 5 // len(points)
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95


@pytest.mark.parametrize("n_distinct", [1, 3, 5])
def test_cluster_count_equals_distinct_point_count_up_to_k(spark, n_distinct):
    series = {f"C{i}": [0, 0.01 * min(i, n_distinct - 1)] for i in range(30)}
    clusters_df = clusters.fit_risk_clusters(
        make_series_df(spark, "log_return", **series), min_returns=2
    )
    assert collect_sorted_rows(clusters_df.select("cluster").distinct()) == list(
        zip(range(n_distinct))
    )


def test_regimes_detect_peg_break_date(spark):
    noise = np.random.default_rng(11).normal(0, 0.005, size=(2, 300))
    returns_df = make_series_df(
        spark,
        "log_return",
        PEG=[0] * 200 + list(noise[0, 200:]),
        FREE=noise[1],
        FIX=[0] * 440,
    )

    spells_df = regimes.detect_volatility_regimes(returns_df)
    assert collect_sorted_rows(
        spells_df, "currency", "spell", "regime", "first_date", "n_returns"
    ) == [
        ("FIX", 1, "steady", nth_day(0), 440),
        ("FREE", 1, "steady", nth_day(0), 300),
        ("PEG", 1, "calm", nth_day(0), 200),
        ("PEG", 2, "turbulent", nth_day(200), 100),
    ]


def test_regimes_cover_all_returns_and_turbulent_volatility_exceeds_calm(
    spark, awkward_dir, returns
):
    spells_pdf = modelling.volatility_regimes(spark, awkward_dir).toPandas()

    counts = returns.count()
    assert (
        spells_pdf.groupby("currency")["n_returns"].sum().to_dict()
        == counts[counts >= 60].to_dict()
    )
    volatility_by_regime = spells_pdf.pivot_table("volatility", "currency", "regime")[
        ["calm", "turbulent"]
    ].dropna()
    assert (
        len(volatility_by_regime) > 0
        and (volatility_by_regime["turbulent"] > volatility_by_regime["calm"]).all()
    )


def test_forecast_beats_naive_baseline_without_lookahead_bias(spark, awkward_dir):
    rates_df = Dataset(spark, awkward_dir).stored_rates()
    test_start = date(2026, 7, 1)
    result = forecast.forecast_volatility(gold_daily(rates_df), test_start)

    predictions_pdf = result.predictions.toPandas()
    assert predictions_pdf["forecast"].between(0, math.inf, inclusive="left").all()
    assert result.model_error == pytest.approx(
        (predictions_pdf["forecast"] - predictions_pdf["actual"]).abs().mean()
    )
    assert (
        result.model_error
        < (predictions_pdf["volatility_20d"] - predictions_pdf["actual"]).abs().mean()
    )
    expected_sql = f"""
        SELECT currency, rate_date, volatility_20d,
               lead(volatility_20d, 20) OVER (PARTITION BY currency ORDER BY rate_date) AS actual
        FROM daily WHERE volatility_20d IS NOT NULL AND rate_date >= '{test_start}'"""
    assert_same_rows(
        result.predictions.drop("forecast"),
        run_duckdb_sql(with_layer_ctes(expected_sql), awkward_dir),
    )

    before_cutoff = F.col("rate_date") < date(2026, 8, 1)
    truncated_result = forecast.forecast_volatility(
        gold_daily(rates_df.where(before_cutoff)), test_start
    )
    assert_same_rows(
        truncated_result.predictions.drop("actual"),
        result.predictions.where(before_cutoff).drop("actual"),
    )


def test_forecast_falls_back_to_current_volatility_without_training_data(spark):
    daily_df = gold_daily(make_series_df(spark, USD=[1, 1.01, 1.03] * 9))
    pairs = collect_sorted_rows(
        forecast.forecast_volatility(daily_df, nth_day(0)).predictions,
        "volatility_20d",
        "forecast",
    )
    assert len(pairs) == 7 and all(current == predicted for current, predicted in pairs)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_correction_risk_auc_is_on_par_with_move_size_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    test_start = date(2026, 9, 1)
    result = corrections.score_correction_risk(
        Dataset(spark, data_dir).copies(), test_start, TODAY
    )

    expected_sql = f"""
        SELECT currency, rate_date, first_rate, first_rate <> units_per_eur AS corrected
        FROM daily JOIN (SELECT currency, rate_date,
                                first(units_per_eur ORDER BY loaded_at, source_file, units_per_eur) first_rate
                         FROM copies WHERE {IS_VALID_RATE} GROUP BY ALL) USING (currency, rate_date)
        WHERE prev_units_per_eur IS NOT NULL AND rate_date >= '{test_start}'"""
    assert_same_rows(
        result.predictions.drop("risk"),
        run_duckdb_sql(with_layer_ctes(expected_sql), data_dir),
    )
    predictions_pdf = result.predictions.toPandas()
    assert predictions_pdf["risk"].between(0, 1).all()
    positive_ranks = predictions_pdf["risk"].rank()[predictions_pdf["corrected"]]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(predictions_pdf) - len(positive_ranks)
    )
    assert result.model_auc == pytest.approx(auc, abs=0.005)
    assert auc >= result.move_auc - 0.02


def test_correction_risk_increases_with_move_size_without_training_corrections(spark):
    rows = [
        copy("USD", f"2026-10-0{day}", rate)
        for day, rate in ((1, "1"), (2, "1.01"), (5, "2"))
    ]
    result = corrections.score_correction_risk(
        parse_rate_records(make_bronze_df(spark, rows)), date(2026, 10, 1), TODAY
    )

    (_, small_move_risk), (_, large_move_risk) = collect_sorted_rows(
        result.predictions, "rate_date", "risk"
    )
    assert 0 < small_move_risk < large_move_risk < 1 and result.model_auc is None
