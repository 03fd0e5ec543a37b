"""Diagnostic queries for investigating build warnings and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators import checks, diagnosis
from ratehouse.operators.chains import get_latest_valid_quotes
from ratehouse.operators.gold import gold_daily, gold_monthly
from ratehouse.operators.silver import checked_rates
from ratehouse.queries.dataset import TODAY, Dataset
from ratehouse.queries.terms import CURRENCY_DATE_WINDOW, IS_VALID_RATE, with_layer_ctes
from ratehouse.schemas import CLOSING_DAYS
from ratehouse.sources.scratch import materialize


def build_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all silver and gold data quality checks, including those a failing build would skip."""
    silver = materialize(
        Dataset(spark, data_dir).silver().drop("source_file", "loaded_at"), "silver"
    )
    rates = checked_rates(silver, TODAY)
    gold_results = checks.audit_gold(gold_daily(rates), gold_monthly(rates))
    return checks.audit_silver(silver, TODAY).unionByName(gold_results)


BUILD_CHECK_REPORT_SQL = with_layer_ctes(
    " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{check}' AS "check", '{column}' AS column_name,
                   count(*) AS n_rows, count(*) FILTER ({violation_condition}) AS n_violations,
                   if(n_violations = 0, 'pass', '{status}') AS status
            FROM {table.removeprefix("gold_")}"""
        for table, check, column, violation_condition, status in (
            ("silver", "not_null", "rate_date", "rate_date IS NULL", "fail"),
            ("silver", "not_null", "currency", "currency IS NULL", "fail"),
            ("silver", "not_null", "units_per_eur", "units_per_eur IS NULL", "fail"),
            (
                "silver",
                "positive_finite",
                "units_per_eur",
                f"NOT {IS_VALID_RATE}",
                "fail",
            ),
            (
                "silver",
                "no_future_dates",
                "rate_date",
                f"rate_date > '{TODAY}'",
                "fail",
            ),
            ("silver", "unique_key", "currency, rate_date", "false", "fail"),
            ("gold_daily", "not_null", "rate_date", "rate_date IS NULL", "fail"),
            ("gold_daily", "not_null", "currency", "currency IS NULL", "fail"),
            (
                "gold_daily",
                "extreme_moves",
                "daily_return",
                "abs(daily_return) > 0.1",
                "warn",
            ),
            ("gold_monthly", "not_null", "month", "month IS NULL", "fail"),
        )
    )
)


def extreme_move_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each extreme move by pattern (e.g. spike or level shift) and likely data entry error."""
    return diagnosis.classify_extreme_moves(Dataset(spark, data_dir).daily())


EXTREME_MOVE_TRIAGE_SQL = with_layer_ctes(f"""
SELECT currency, rate_date, daily_return,
       CASE WHEN abs(before / earlier - 1) > 0.1 AND abs(rate / earlier - 1) <= 0.1 THEN 'rebound'
            WHEN later IS NULL THEN 'unconfirmed'
            WHEN abs(later / before - 1) <= 0.1 THEN 'spike' ELSE 'shift' END AS pattern,
       CASE WHEN abs(rate / (before * 10 ** round(log10(rate / before))) - 1) <= 0.1 THEN 'decimal_point'
            WHEN abs(rate / (1 / before) - 1) <= 0.1 THEN 'inverted' END AS likely_cause
FROM (SELECT *, units_per_eur AS rate, prev_units_per_eur AS before,
             lag(units_per_eur, 2) OVER ({CURRENCY_DATE_WINDOW}) AS earlier, lead(units_per_eur) OVER ({CURRENCY_DATE_WINDOW}) AS later
      FROM daily)
WHERE abs(daily_return) > 0.1
""")


def overruled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each source file's rates that other loads have superseded."""
    dataset = Dataset(spark, data_dir)
    return diagnosis.count_superseded_per_file(dataset.copies(), dataset.stored_rates())


OVERRULED_FILES_SQL = with_layer_ctes("""
SELECT source_file, count(*) AS n_compared,
       count(*) FILTER (copies.units_per_eur IS DISTINCT FROM checked.units_per_eur) AS n_overruled,
       n_overruled / n_compared AS overruled_share
FROM copies JOIN checked USING (currency, rate_date) GROUP BY 1
""")


def quote_triangle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far non-EUR quotes deviate from the cross rates implied by EUR rates or quote cycles."""
    quotes = materialize(
        get_latest_valid_quotes(Dataset(spark, data_dir).bronze(), TODAY), "quotes"
    )
    return diagnosis.compute_cross_rate_deviations(quotes)


QUOTE_TRIANGLE_GAPS_SQL = with_layer_ctes("""
WITH RECURSIVE foreign_quotes AS (
    SELECT currency, currency_denom AS via, rate_date, units_per_eur AS rate
    FROM quotes WHERE 'EUR' NOT IN (currency, currency_denom)),
paths AS (
    SELECT DISTINCT via AS start, rate_date, via AS reached, 1::DOUBLE AS lowest, 1::DOUBLE AS highest, [via] AS seen
    FROM foreign_quotes
    UNION ALL
    SELECT * REPLACE (seen || list(reached) OVER (PARTITION BY start, rate_date) AS seen)
    FROM (SELECT p.start, p.rate_date, o.via AS reached, min(p.lowest * o.rate), max(p.highest * o.rate),
                 any_value(p.seen) AS seen
          FROM paths p JOIN foreign_quotes o ON o.currency = p.reached AND o.rate_date = p.rate_date
          WHERE NOT list_contains(p.seen, o.via) GROUP BY 1, 2, 3))
SELECT currency, via, count(*) AS n_days, count(gap) AS n_compared,
       count(*) FILTER (gap > 0.005) AS n_inconsistent, max(gap) AS largest_gap,
       max(rate_date) FILTER (gap > 0.005) AS last_inconsistent
FROM (SELECT q.*, coalesce(abs(q.rate * b.units_per_eur / a.units_per_eur - 1),
                           greatest(abs(p.lowest * q.rate - 1), abs(p.highest * q.rate - 1))) AS gap
      FROM foreign_quotes q LEFT JOIN checked a USING (currency, rate_date)
           LEFT JOIN paths p ON p.start = q.via AND p.reached = q.currency AND p.rate_date = q.rate_date
           LEFT JOIN checked b ON b.currency = q.via AND b.rate_date = q.rate_date)
GROUP BY ALL
""")


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of expected currencies that have a valid rate on each publication day."""
    dataset = Dataset(spark, data_dir)
    return diagnosis.compute_daily_coverage(
        dataset.rates(), dataset.read(CLOSING_DAYS), TODAY
    )


DAILY_COVERAGE_SQL = with_layer_ctes(f"""
WITH spans AS (SELECT min(rate_date) AS since, max(rate_date) + 6 AS until FROM checked GROUP BY currency),
days AS (
    SELECT first + unnest(range(DATE '{TODAY}' - first + 1))::INT AS day
    FROM (SELECT min(since) AS first FROM spans))
SELECT *, n_present / nullif(n_expected, 0) AS coverage
FROM (SELECT day AS rate_date, (SELECT count(*) FROM checked c WHERE c.rate_date = day) AS n_present,
             (SELECT count(*) FROM spans WHERE day BETWEEN since AND until) AS n_expected
      FROM days ANTI JOIN closing_days ON day = closed_on WHERE isodow(day) <= 5)
""")
