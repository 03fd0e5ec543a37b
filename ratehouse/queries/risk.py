"""Queries for risk metrics and currency correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators import risk, similarity
from ratehouse.operators.profiles import return_profiles
from ratehouse.queries.dataset import Dataset
from ratehouse.queries.terms import CURRENCY_DATE_WINDOW, with_layer_ctes


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's maximum drawdown against the euro and its recovery date, if any."""
    return risk.max_drawdown(Dataset(spark, data_dir).rates())


MAX_DRAWDOWN_SQL = with_layer_ctes(f"""
WITH falls AS (
    SELECT *, min(units_per_eur) OVER ({CURRENCY_DATE_WINDOW}) AS low, 1 - low / units_per_eur AS fall FROM checked),
worst AS (
    SELECT currency, fall AS max_drawdown, low, if(fall > 0, rate_date, NULL) AS trough_date
    FROM falls QUALIFY row_number() OVER (PARTITION BY currency ORDER BY fall DESC, rate_date) = 1)
SELECT currency, max_drawdown,
       min(rate_date) FILTER (rate_date <= trough_date AND units_per_eur = low) AS peak_date,
       trough_date,
       min(rate_date) FILTER (rate_date > trough_date AND units_per_eur <= low) AS recovered_on
FROM worst JOIN checked USING (currency) GROUP BY currency, max_drawdown, trough_date
""")


def rolling_usd_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's rolling correlation and beta to USD over the last 60 common dates."""
    return risk.rolling_correlation(Dataset(spark, data_dir).daily())


ROLLING_USD_CORRELATION_SQL = with_layer_ctes(f"""
WITH paired AS (
    SELECT d.currency, rate_date, d.log_return AS own, u.log_return AS usd
    FROM daily d JOIN daily u USING (rate_date)
    WHERE u.currency = 'USD' AND d.currency <> 'USD' AND own IS NOT NULL AND usd IS NOT NULL)
SELECT currency, rate_date,
       CASE WHEN min(own) OVER w < max(own) OVER w AND min(usd) OVER w < max(usd) OVER w
            THEN corr(own, usd) OVER w END AS correlation,
       CASE WHEN min(usd) OVER w < max(usd) OVER w THEN regr_slope(own, usd) OVER w END AS beta
FROM paired WINDOW w AS ({CURRENCY_DATE_WINDOW} ROWS 59 PRECEDING) QUALIFY count(*) OVER w = 60
""")


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's one-day 99% historical value at risk (VaR) and flag breaches."""
    return risk.value_at_risk_backtest(Dataset(spark, data_dir).daily())


VALUE_AT_RISK_BACKTEST_SQL = with_layer_ctes(f"""
SELECT currency, rate_date, daily_return, list_sort(list(daily_return) OVER w)[-3] AS var_99,
       daily_return > var_99 AS breach
FROM daily WHERE daily_return IS NOT NULL
WINDOW w AS ({CURRENCY_DATE_WINDOW} ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING) QUALIFY count(*) OVER w = 250
""")


def euro_basket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an index of the euro against an equally weighted basket of all currencies."""
    return risk.basket_index(Dataset(spark, data_dir).ordinary_returns())


EURO_BASKET_INDEX_SQL = with_layer_ctes("""
SELECT rate_date, count(*) AS n_currencies, count(*) FILTER (log_return > 0) AS n_up,
       count(*) FILTER (log_return < 0) AS n_down,
       100 * exp(sum(avg(log_return)) OVER (ORDER BY rate_date)) AS index_100
FROM ordinary GROUP BY rate_date
""")


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted (EWMA) volatility, which reacts faster than the 20-day window."""
    return risk.ewma_volatility(Dataset(spark, data_dir).daily())


EWMA_VOLATILITY_SQL = with_layer_ctes(f"""
WITH numbered AS (SELECT *, row_number() OVER ({CURRENCY_DATE_WINDOW}) AS n FROM daily WHERE log_return IS NOT NULL)
SELECT currency, rate_date,
       sqrt(252 * 0.94 ** n * sum(if(n = 1, 1, 0.06) * log_return ** 2 / 0.94 ** n) OVER ({CURRENCY_DATE_WINDOW}))
           AS ewma_volatility
FROM numbered
""")


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's volatility after removing outlier returns by iterative sigma clipping."""
    return risk.clipped_volatility(Dataset(spark, data_dir).daily())


CLIPPED_VOLATILITY_SQL = with_layer_ctes("""
WITH RECURSIVE passes AS (
    SELECT currency, count(*) AS n_returns, 0 AS n_rounds, list(log_return) AS kept
    FROM daily WHERE log_return IS NOT NULL GROUP BY 1 HAVING n_returns >= 20
    UNION ALL
    SELECT currency, n_returns, n_rounds + 1, [r FOR r IN kept IF abs(r - mean) <= 4 * spread] AS rest
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS spread FROM passes)
    WHERE list_min(kept) < list_max(kept)
      AND greatest(list_max(kept) - mean, mean - list_min(kept)) > 4 * spread)
SELECT currency, n_returns, n_returns - len(kept) AS n_removed, n_rounds,
       list_stddev_samp(kept) * sqrt(252) AS clipped_volatility
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY currency)
""")


def currency_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster currencies into blocs by return similarity to reveal pegs and duplicated series."""
    return similarity.currency_blocs(
        return_profiles(Dataset(spark, data_dir).ordinary_returns())
    )


CURRENCY_BLOCS_SQL = with_layer_ctes("""
WITH RECURSIVE entries AS (
    SELECT currency, rate_date, log_return / sqrt(sum(log_return ** 2) OVER whole) AS entry
    FROM ordinary WINDOW whole AS (PARTITION BY currency)
    QUALIFY count(*) OVER whole >= 60 AND bool_or(log_return <> 0) OVER whole),
links AS MATERIALIZED (
    SELECT a.currency, b.currency AS other FROM entries a JOIN entries b USING (rate_date)
    GROUP BY ALL HAVING sum(a.entry * b.entry) >= 0.95),
reached AS (
    FROM links UNION SELECT r.currency, l.other FROM reached r JOIN links l ON r.other = l.currency)
SELECT currency, min(other) AS bloc, count(*) AS bloc_size FROM reached GROUP BY 1
""")


def approx_closest_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each currency's approximate nearest neighbor by returns, for use as a hedge or proxy."""
    return similarity.find_closest_peers(
        return_profiles(Dataset(spark, data_dir).ordinary_returns())
    )
