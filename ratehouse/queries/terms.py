"""DuckDB SQL fragments and warehouse layer CTEs shared by the queries' SQL definitions."""

from __future__ import annotations

from ratehouse.queries.dataset import MONTH_START, TODAY

LATEST_FIRST = "loaded_at DESC, source_file DESC, units_per_eur DESC NULLS LAST"
CURRENCY_DATE_WINDOW = "PARTITION BY currency ORDER BY rate_date"
IS_VALID_RATE = "(units_per_eur > 0 AND isfinite(units_per_eur))"
PERIOD_ROWS = """(
    SELECT period, daily.*
    FROM daily, (VALUES ('1 month', 1), ('3 months', 3), ('6 months', 6), ('All', NULL)) p(period, n)
    WHERE n IS NULL OR rate_date >= (SELECT max(rate_date) FROM daily) - to_months(n))"""


def upper_sql(expr: str) -> str:
    """Build a Unicode uppercase expression. DuckDB's ``upper`` alone does not expand sharp s to ``SS``."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


def code_sql(column: str) -> str:
    return upper_sql(_trim_sql(column))


def date_sql(column: str) -> str:
    pattern = r"^(\d{4}-\d\d?-\d\d?)($|[ T]\d\d?:\d\d)"
    date_expr = (
        f"regexp_extract(replace({_trim_sql(column)}, '/', '-'), '{pattern}', 1)"
    )
    return f"try_cast(replace({date_expr}, '0000-', 'no year') AS DATE)"


def rate_sql(column: str) -> str:
    pattern = r"(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)"
    trimmed = _trim_sql(column)
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS DOUBLE) END"


def layers_sql(bronze_relation: str, prefix: str = "") -> str:
    """Build the CTEs from ``typed`` to ``monthly`` over a relation of bronze rows."""
    return f"""
{prefix}typed AS (
    SELECT {code_sql("currency")} AS currency, currency_denom,
           {date_sql("time_period")} AS rate_date, {rate_sql("obs_value")} AS units_per_eur,
           _source_file AS source_file, _loaded_at AS loaded_at
    FROM {bronze_relation}),
{prefix}copies AS (
    SELECT rate_date, currency, units_per_eur, source_file, loaded_at
    FROM {prefix}typed WHERE currency_denom = 'EUR' AND rate_date IS NOT NULL),
{prefix}newest AS (
    SELECT * FROM {prefix}copies
    QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY {LATEST_FIRST}) = 1),
{prefix}silver AS (SELECT * FROM {prefix}newest WHERE units_per_eur IS NOT NULL),
{prefix}checked AS (
    SELECT rate_date, currency, units_per_eur FROM {prefix}silver
    WHERE currency IS NOT NULL AND {IS_VALID_RATE} AND rate_date <= DATE '{TODAY}'),
{prefix}daily AS (
    SELECT *, CASE WHEN row_number() OVER days > 20
                   THEN sqrt(252 * var_samp(log_return) OVER (days ROWS 19 PRECEDING))
              END AS volatility_20d
    FROM (SELECT *, lag(units_per_eur) OVER ({CURRENCY_DATE_WINDOW}) AS prev_units_per_eur,
                 units_per_eur / prev_units_per_eur - 1 AS daily_return,
                 CASE WHEN units_per_eur / prev_units_per_eur IN (0, 'inf')
                      THEN ln(units_per_eur) - ln(prev_units_per_eur)
                      ELSE ln(units_per_eur / prev_units_per_eur) END AS log_return
          FROM {prefix}checked)
    WINDOW days AS ({CURRENCY_DATE_WINDOW})),
{prefix}monthly AS (
    SELECT date_trunc('month', rate_date)::DATE AS month, currency, count(*) AS n_days,
           ((sum((units_per_eur::VARCHAR::DECIMAL(24, 12) * 1000000000000)::HUGEINT)
             + 50000000 * n_days) // (100000000 * n_days))::DOUBLE / 10000 AS avg_rate,
           min(units_per_eur) AS min_rate, max(units_per_eur) AS max_rate,
           last(units_per_eur ORDER BY rate_date) AS month_end_rate
    FROM {prefix}checked GROUP BY 1, 2)"""


def with_layer_ctes(query: str) -> str:
    """Prepend the layer CTEs to a query. Those prefixed with ``old_`` are as of the start of the month."""
    return f"""
WITH {layers_sql("bronze_rates")},
{layers_sql(f"(FROM bronze_rates WHERE _loaded_at < '{MONTH_START}')", "old_")},
ordinary AS (SELECT currency, rate_date, log_return FROM daily WHERE abs(daily_return) <= 0.1),
six_months AS (
    SELECT * FROM daily WHERE rate_date >= (SELECT max(rate_date) - INTERVAL 6 MONTH FROM daily)),
quotes AS (
    FROM typed WHERE currency IS NOT NULL AND rate_date <= '{TODAY}'
    QUALIFY {IS_VALID_RATE} AND 1 = row_number() OVER (
        PARTITION BY currency, currency_denom, rate_date ORDER BY {LATEST_FIRST})),
mark AS (SELECT max(rate_date) AS newest_date FROM typed),
tracked AS (
    SELECT {upper_sql("currency")} AS currency, min(list_position) AS list_position
    FROM tracked_currencies GROUP BY 1),
offered AS (
    SELECT *, {date_sql("time_period")} AS rate_date FROM rate_source
    WHERE freq = 'D' AND currency_denom = 'EUR' AND exr_type = 'SP00' AND exr_suffix = 'A'
      AND currency IN (SELECT currency FROM tracked)),
landed AS (SELECT * REPLACE (nullif(currency, '') AS currency) FROM offered)
SELECT * FROM ({query})"""


def _trim_sql(column: str) -> str:
    return f"trim({column}, ' ' || chr(160))"
