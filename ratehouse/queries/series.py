"""Time series and cross-rate queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators import chains, series
from ratehouse.queries.dataset import TODAY, Dataset
from ratehouse.queries.terms import CURRENCY_DATE_WINDOW, with_layer_ctes
from ratehouse.schemas import CLOSING_DAYS
from ratehouse.settings import MAJOR_CURRENCIES


def missing_publication_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of publication days on which a currency has no valid rate."""
    dataset = Dataset(spark, data_dir)
    return series.find_publication_gaps(dataset.rates(), dataset.read(CLOSING_DAYS))


MISSING_PUBLICATION_DAYS_SQL = with_layer_ctes(f"""
WITH pairs AS (SELECT *, lag(rate_date) OVER ({CURRENCY_DATE_WINDOW}) AS earlier FROM checked),
days AS (
    SELECT currency, rate_date, earlier + unnest(range(1, rate_date - earlier))::INT AS day FROM pairs)
SELECT currency, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_missing
FROM days ANTI JOIN closing_days ON day = closed_on
WHERE isodow(day) <= 5 GROUP BY currency, rate_date
""")


def frozen_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged rates, which indicate a stale feed or a hard peg."""
    return series.find_constant_rate_runs(Dataset(spark, data_dir).rates())


FROZEN_RATE_RUNS_SQL = with_layer_ctes(f"""
SELECT currency, min(rate_date) AS first_date, max(rate_date) AS last_date, count(*) AS n_days,
       units_per_eur, last_date = max(final_date) AS ongoing
FROM (SELECT *, max(rate_date) OVER (PARTITION BY currency) AS final_date,
             row_number() OVER ({CURRENCY_DATE_WINDOW})
             - row_number() OVER (PARTITION BY currency, units_per_eur ORDER BY rate_date) AS run
      FROM checked)
GROUP BY currency, units_per_eur, run HAVING n_days >= 5
""")


def calendar_filled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per currency and calendar day, forward-filling rates over weekends and short gaps."""
    return series.fill_calendar_gaps(Dataset(spark, data_dir).stored_rates())


CALENDAR_FILLED_RATES_SQL = with_layer_ctes("""
WITH spans AS (
    SELECT currency, min(rate_date) AS since, max(max(rate_date)) OVER () AS until
    FROM checked GROUP BY 1),
days AS (SELECT currency, since + unnest(range(until - since + 1))::INT AS calendar_date FROM spans)
SELECT d.currency, calendar_date, rate_date, (calendar_date - rate_date)::INT AS age_days,
       if(age_days <= 6, c.units_per_eur, NULL) AS units_per_eur
FROM days d ASOF JOIN checked c ON d.currency = c.currency AND calendar_date >= rate_date
""")


def cross_rates(
    spark: SparkSession,
    data_dir: str,
    base_currencies: Sequence[str] = MAJOR_CURRENCIES,
) -> DataFrame:
    """Compute cross rates against each base currency, triangulated through the euro."""
    return series.cross_rates(Dataset(spark, data_dir).rates(), base_currencies)


CROSS_RATES_SQL = with_layer_ctes(f"""
SELECT rate_date, c.currency, b.currency AS base, c.units_per_eur / b.units_per_eur AS units_per_base
FROM checked c JOIN checked b USING (rate_date)
WHERE b.currency IN {MAJOR_CURRENCIES} AND c.currency <> b.currency
""")


def period_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's open, high, low, close and mean rate by week, quarter and year."""
    return series.period_summaries(Dataset(spark, data_dir).rates())


PERIOD_SUMMARIES_SQL = with_layer_ctes("""
SELECT grain, currency, date_trunc(grain, rate_date)::DATE AS period_start, count(*) AS n_days,
       arg_min(units_per_eur, rate_date) AS open_rate, arg_max(units_per_eur, rate_date) AS close_rate,
       min(units_per_eur) AS min_rate, max(units_per_eur) AS max_rate, avg(units_per_eur) AS avg_rate
FROM checked, unnest(['week', 'quarter', 'year']) t(grain) GROUP BY ALL
""")


def monthly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten currencies by absolute return against the euro."""
    return series.top_movers(Dataset(spark, data_dir).monthly())


MONTHLY_TOP_MOVERS_SQL = with_layer_ctes("""
WITH moves AS (
    SELECT m.month, m.currency, m.month_end_rate / p.month_end_rate - 1 AS month_return
    FROM monthly m JOIN monthly p ON m.currency = p.currency AND m.month = p.month + INTERVAL 1 MONTH)
SELECT month,
       (row_number() OVER (PARTITION BY month ORDER BY -abs(month_return), currency))::INT AS position,
       currency, month_return
FROM moves QUALIFY position <= 10
""")


def quote_chain_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive euro rates for currencies that are quoted only against other currencies."""
    return chains.derive_chained_rates(
        chains.get_latest_valid_quotes(Dataset(spark, data_dir).bronze(), TODAY)
    )


QUOTE_CHAIN_RATES_SQL = with_layer_ctes("""
WITH RECURSIVE routes AS (
    SELECT DISTINCT 'EUR' AS currency, rate_date, ['EUR'] AS path, 1::DOUBLE AS units_per_eur
    FROM quotes
    UNION ALL
    SELECT q.currency, q.rate_date, [q.currency] || path, q.units_per_eur * r.units_per_eur
    FROM routes r JOIN quotes q ON q.currency_denom = r.currency AND q.rate_date = r.rate_date
    WHERE NOT list_contains(path, q.currency))
SELECT currency, rate_date, len(path)::INT - 1 AS hops, path[2] AS via, units_per_eur
FROM routes
QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY hops, path) = 1 AND hops >= 2
""")
