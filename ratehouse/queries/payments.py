"""Queries that convert and value foreign currency payments in EUR."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators import payments
from ratehouse.operators.gold import with_returns
from ratehouse.queries.dataset import TODAY, Dataset
from ratehouse.queries.terms import (
    LATEST_FIRST,
    IS_VALID_RATE,
    code_sql,
    with_layer_ctes,
)
from ratehouse.schemas import PAYMENTS
from ratehouse.sources.scratch import materialize

# Shared CTEs: ``booked`` deduplicates payments and ``rated`` joins the rate as of the booking date.
RATED_PAYMENTS = f"""
WITH booked AS (
    SELECT DISTINCT payment_id, account_id, booked_at, booked_at::DATE AS booking_date, amount,
           {code_sql("currency")} AS code,
           booked_at IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL AS complete
    FROM foreign_payments),
rated AS (
    SELECT booked.*, complete AND (code = 'EUR' OR booking_date - c.rate_date <= 6) AS converted,
           CASE WHEN converted THEN if(code = 'EUR', booking_date, c.rate_date) END AS day,
           CASE WHEN converted THEN if(code = 'EUR', 1, c.units_per_eur) END AS rate
    FROM booked ASOF LEFT JOIN checked c ON code = c.currency AND booking_date >= c.rate_date)
"""
_LATEST_RATES = (
    "(FROM checked QUALIFY rate_date = max(rate_date) OVER (PARTITION BY currency))"
)


def payments_to_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment to EUR at the latest rate on or up to six days before its booking date."""
    dataset = Dataset(spark, data_dir)
    return payments.convert_payments(dataset.read(PAYMENTS), dataset.rates())


PAYMENTS_TO_EUR_SQL = with_layer_ctes(f"""{RATED_PAYMENTS}
SELECT payment_id, code AS currency,
       CASE WHEN converted THEN 'converted' WHEN complete THEN 'no_rate' ELSE 'incomplete' END AS status,
       day AS rate_date, rate AS units_per_eur, amount / rate AS amount_eur
FROM rated
""")


def payments_monthly_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each account's monthly totals to EUR at the monthly average and month-end rates."""
    dataset = Dataset(spark, data_dir)
    return payments.translate_monthly(
        dataset.read(PAYMENTS), materialize(dataset.monthly(), "monthly")
    )


PAYMENTS_MONTHLY_TRANSLATION_SQL = with_layer_ctes(f"""{RATED_PAYMENTS},
totals AS (
    SELECT account_id, date_trunc('month', booking_date)::DATE AS month, code AS currency,
           count(*) AS n_payments, sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM booked WHERE complete GROUP BY ALL)
SELECT totals.*, total_amount / if(currency = 'EUR', 1, nullif(avg_rate, 0)) AS eur_at_average,
       total_amount / if(currency = 'EUR', 1, month_end_rate) AS eur_at_month_end
FROM totals LEFT JOIN monthly USING (month, currency)
""")


def payments_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's point-in-time rate at booking and the restatement caused by later loads."""
    dataset = Dataset(spark, data_dir)
    return payments.restatements(dataset.read(PAYMENTS), dataset.bronze(), TODAY)


PAYMENTS_AS_KNOWN_SQL = with_layer_ctes(f"""{RATED_PAYMENTS},
held AS (
    SELECT payment_id, rate_date, units_per_eur
    FROM (SELECT *, code AS currency, booking_date - unnest(range(7))::INT AS rate_date FROM booked)
         JOIN copies USING (currency, rate_date)
    WHERE loaded_at <= booked_at AND rate_date <= '{TODAY}'
    QUALIFY row_number() OVER (PARTITION BY payment_id, rate_date ORDER BY {LATEST_FIRST}) = 1),
known AS (
    SELECT payment_id, max(rate_date) AS known_rate_date,
           arg_max(units_per_eur, rate_date) AS known_rate
    FROM held WHERE {IS_VALID_RATE} GROUP BY 1)
SELECT payment_id, code AS currency, known_rate_date, known_rate, rate AS final_rate,
       amount / rate - amount / known_rate AS restatement_eur
FROM rated LEFT JOIN known USING (payment_id) WHERE complete AND code <> 'EUR'
""")


def position_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each account's foreign currency positions and compute the gain or loss since booking."""
    dataset = Dataset(spark, data_dir)
    return payments.revalue_positions(dataset.read(PAYMENTS), dataset.stored_rates())


POSITION_REVALUATION_SQL = with_layer_ctes(f"""{RATED_PAYMENTS},
positions AS (
    SELECT account_id, code AS currency, sum(amount)::DECIMAL(28, 2) AS position,
           count(*) - count(rate) AS n_unconverted,
           sum(if(rate IS NULL, amount, 0))::DECIMAL(28, 2) AS unconverted_amount,
           sum(round_even(100 * (amount::DOUBLE / rate), 0)) AS booked
    FROM rated WHERE complete AND code <> 'EUR' GROUP BY ALL)
SELECT positions.* EXCLUDE booked, rate_date AS valued_on, booked / 100 AS booked_eur,
       round_even(100 * (position::DOUBLE / units_per_eur), 0) / 100 AS current_eur,
       (round_even(100 * ((position - unconverted_amount)::DOUBLE / units_per_eur), 0) - booked) / 100
           AS gain_eur
FROM positions LEFT JOIN {_LATEST_RATES} USING (currency)
""")


def account_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 99% historical value at risk and expected shortfall of each account's current holdings."""
    dataset = Dataset(spark, data_dir)
    return payments.account_value_at_risk(
        dataset.read(PAYMENTS), materialize(with_returns(dataset.rates()), "daily")
    )


ACCOUNT_VALUE_AT_RISK_SQL = with_layer_ctes(f"""{RATED_PAYMENTS},
holdings AS (
    SELECT account_id, currency, amount::DOUBLE / units_per_eur AS value
    FROM (SELECT account_id, code AS currency, sum(amount) AS amount
          FROM booked WHERE complete AND code <> 'EUR' GROUP BY ALL)
         LEFT JOIN {_LATEST_RATES} USING (currency)),
scenarios AS (SELECT DISTINCT rate_date FROM daily WHERE daily_return IS NOT NULL),
worst AS (
    SELECT account_id, sum(value * coalesce(daily_return / nullif(1 + daily_return, 0), 0)) AS loss
    FROM holdings CROSS JOIN scenarios LEFT JOIN daily USING (currency, rate_date)
    WHERE value IS NOT NULL GROUP BY account_id, rate_date
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loss DESC)
            <= (SELECT ceil(count(*) / 100) FROM scenarios))
FROM (SELECT account_id, count(*) AS n_holdings, n_holdings - count(value) AS n_unpriced
      FROM holdings GROUP BY 1)
     LEFT JOIN (SELECT account_id, min(loss) AS var_99_eur, avg(loss) AS shortfall_eur FROM worst GROUP BY 1)
     USING (account_id)
""")
