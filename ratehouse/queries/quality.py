"""Data quality checks, load lineage reports and data profiling queries."""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.operators import checks, lineage, revisions, sketches
from ratehouse.operators.extract import high_water_mark
from ratehouse.operators.gold import by_currency, gold_daily, gold_monthly
from ratehouse.operators.silver import checked_rates
from ratehouse.queries.dataset import RUN_AT, TODAY, Dataset
from ratehouse.queries.terms import (
    LATEST_FIRST,
    IS_VALID_RATE,
    date_sql,
    rate_sql,
    with_layer_ctes,
)
from ratehouse.schemas import GOLD_DAILY, GOLD_MONTHLY, QUARANTINE, RATE_HISTORY, SILVER
from ratehouse.settings import FIRST_DATE
from ratehouse.sources.scratch import materialize

log = logging.getLogger(__name__)

_RATE_COLUMNS = ("rate_date", "currency", "units_per_eur")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null checks on silver and both gold tables."""
    silver = materialize(
        Dataset(spark, data_dir).silver().select(*_RATE_COLUMNS), "silver"
    )
    # Gold daily already requires this shuffle, which also limits the number of monthly groups per task.
    rates = by_currency(checked_rates(silver, TODAY))
    tables = {
        SILVER.name: silver,
        GOLD_DAILY.name: gold_daily(rates),
        GOLD_MONTHLY.name: gold_monthly(rates),
    }
    results = [
        checks.audit(name, df, checks.build_not_null_checks(name))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, results).select(
        "table_name",
        "column_name",
        "n_rows",
        F.col("n_violations").alias("n_null"),
        "status",
    )


CHECK_NOT_NULL_SQL = with_layer_ctes(
    " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
                   n_rows - count({column}) AS n_null, if(n_null = 0, 'pass', 'fail') AS status
            FROM {table.removeprefix("gold_")}"""
        for table, columns in checks.REQUIRED_COLUMNS.items()
        for column in columns
    )
)


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (currency, date) keys in bronze and count the records and distinct rates for each."""
    return checks.find_duplicate_keys(Dataset(spark, data_dir).copies())


CHECK_UNIQUE_KEY_SQL = with_layer_ctes("""
SELECT currency, rate_date, count(*) AS n_copies, count(DISTINCT units_per_eur) AS n_rates
FROM copies GROUP BY ALL HAVING n_copies > 1
""")


def check_positive_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver rates that are zero, negative, NaN or infinite. Any violation fails a build."""
    return (
        checks.positive_finite()
        .violations(Dataset(spark, data_dir).silver())
        .select(*_RATE_COLUMNS)
    )


CHECK_POSITIVE_FINITE_SQL = with_layer_ctes(
    f"SELECT rate_date, currency, units_per_eur FROM silver WHERE NOT {IS_VALID_RATE}"
)


def check_no_future_dates(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return silver rates dated after ``today``. Any violation fails a build."""
    return (
        checks.no_future_dates(today)
        .violations(Dataset(spark, data_dir).silver())
        .select(*_RATE_COLUMNS)
    )


CHECK_NO_FUTURE_DATES_SQL = with_layer_ctes(
    f"SELECT rate_date, currency, units_per_eur FROM silver WHERE rate_date > '{TODAY}'"
)


def check_extreme_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily moves above 10% in either direction. These log a warning but never fail a build."""
    moves = checks.build_extreme_move_check().violations(
        Dataset(spark, data_dir).daily()
    )
    moves = materialize(
        moves.select("rate_date", "currency", "daily_return"), "extreme-moves"
    )
    if n_moves := moves.count():
        log.warning("%d daily moves are extreme", n_moves)
    return moves


CHECK_EXTREME_MOVES_SQL = with_layer_ctes(
    "SELECT rate_date, currency, daily_return FROM daily WHERE abs(daily_return) > 0.1"
)


def check_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_AT
) -> DataFrame:
    """Check the age of the latest bronze observation at ``as_of`` against the freshness thresholds."""
    return checks.freshness(high_water_mark(Dataset(spark, data_dir).bronze()), [as_of])


_FRESHNESS = """
SELECT as_of, newest_date, date_diff('second', newest_date::TIMESTAMP, as_of) AS age_seconds,
       CASE WHEN age_seconds <= 4 * 86400 THEN 'pass' WHEN age_seconds <= 6 * 86400 THEN 'warn'
            ELSE 'error' END AS status
"""

CHECK_FRESHNESS_SQL = with_layer_ctes(
    f"{_FRESHNESS} FROM mark, (SELECT TIMESTAMP '{RUN_AT}' AS as_of)"
)


def source_freshness(spark: SparkSession, data_dir: str, n_days: int = 12) -> DataFrame:
    """Evaluate bronze freshness at the start of each of ``n_days`` days from today, assuming no new loads."""
    check_times = [
        datetime.combine(TODAY + timedelta(days=offset), time.min)
        for offset in range(n_days)
    ]
    return checks.freshness(
        high_water_mark(Dataset(spark, data_dir).bronze()), check_times
    )


SOURCE_FRESHNESS_SQL = with_layer_ctes(
    f"{_FRESHNESS} FROM mark, (SELECT DATE '{TODAY}' + to_days(range::INT) AS as_of FROM range(12))"
)


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows that are dropped or would fail a check, with the rejection reason."""
    dataset = Dataset(spark, data_dir)
    return dataset.new_warehouse().publish(
        QUARANTINE, lineage.find_rejected_rows(dataset.bronze(), TODAY)
    )


REJECTED_ROWS_QUARANTINE_SQL = f"""
SELECT * EXCLUDE (rate_date, units_per_eur),
       CASE WHEN currency_denom IS DISTINCT FROM 'EUR' THEN 'not_eur'
            WHEN rate_date IS NULL THEN 'unreadable_date'
            WHEN units_per_eur IS NULL THEN 'unreadable_rate'
            WHEN currency IS NULL THEN 'null_currency'
            WHEN NOT {IS_VALID_RATE} THEN 'bad_rate'
            WHEN rate_date > '{TODAY}' THEN 'future_date' END AS reason
FROM (SELECT *, {date_sql("time_period")} AS rate_date, {rate_sql("obs_value")} AS units_per_eur
      FROM bronze_rates)
WHERE reason IS NOT NULL
"""


def load_lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's load statistics and how many of its rows remain in silver."""
    dataset = Dataset(spark, data_dir)
    return lineage.build_load_lineage(dataset.bronze(), dataset.silver())


LOAD_LINEAGE_REPORT_SQL = with_layer_ctes("""
SELECT source_file, loaded_at, n_rows, coalesce(n_copies, 0) AS n_copies,
       coalesce(n_unreadable, 0) AS n_unreadable, first_date, last_date,
       coalesce(n_in_silver, 0) AS n_in_silver
FROM (SELECT source_file, max(loaded_at) AS loaded_at, count(*) AS n_rows FROM typed GROUP BY 1)
LEFT JOIN (SELECT source_file, count(*) AS n_copies, count(*) - count(units_per_eur) AS n_unreadable,
                  min(rate_date) AS first_date, max(rate_date) AS last_date
           FROM copies GROUP BY 1) USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n_in_silver FROM silver GROUP BY 1) USING (source_file)
""")


def series_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tracked currency's high-water mark, freshness and whether it needs a backfill."""
    dataset = Dataset(spark, data_dir)
    return lineage.check_currency_freshness(
        dataset.rates(), dataset.tracked(), high_water_mark(dataset.bronze()), RUN_AT
    )


SERIES_HIGH_WATER_MARKS_SQL = with_layer_ctes(f"""
SELECT currency, last_date,
       CASE WHEN last_date + INTERVAL 4 DAY >= '{RUN_AT}' THEN 'pass'
            WHEN last_date + INTERVAL 6 DAY >= '{RUN_AT}' THEN 'warn' ELSE 'error' END AS status,
       newest_date AS global_mark, coalesce(newest_date - 7, '{FIRST_DATE}') AS next_start,
       coalesce(last_date < next_start, true) AS needs_backfill
FROM mark, tracked
     LEFT JOIN (SELECT currency, max(rate_date) AS last_date FROM checked GROUP BY 1) USING (currency)
""")


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver against the provider's current data and return the mismatches."""
    dataset = Dataset(spark, data_dir)
    return lineage.reconcile(
        dataset.silver(),
        dataset.provider(),
        dataset.tracked(),
        high_water_mark(dataset.bronze()),
    )


SOURCE_RECONCILIATION_SQL = with_layer_ctes(f"""
WITH theirs AS (
    SELECT currency, rate_date, max({rate_sql("obs_value")}) AS source_rate
    FROM offered GROUP BY ALL HAVING source_rate IS NOT NULL),
ours AS (
    SELECT currency, rate_date, units_per_eur AS silver_rate
    FROM silver SEMI JOIN tracked USING (currency))
SELECT currency, rate_date,
       CASE WHEN silver_rate IS NULL THEN 'missing' WHEN source_rate IS NULL THEN 'extra'
            ELSE 'different' END AS finding,
       source_rate, silver_rate, coalesce((FROM mark) - rate_date > 7, false) AS beyond_lookback
FROM theirs FULL JOIN ours USING (currency, rate_date)
WHERE rate_date >= '{FIRST_DATE}' AND source_rate IS DISTINCT FROM silver_rate
""")


def rate_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 history table: every rate version with its validity interval."""
    dataset = Dataset(spark, data_dir)
    return dataset.new_warehouse().publish(
        RATE_HISTORY, revisions.revision_history(dataset.bronze())
    )


_LOAD_ORDER_WINDOW = "PARTITION BY currency, rate_date ORDER BY loaded_at"
_LATEST_PER_LOAD = f"row_number() OVER (PARTITION BY currency, rate_date, loaded_at ORDER BY {LATEST_FIRST}) = 1"

RATE_REVISION_HISTORY_SQL = with_layer_ctes(f"""
WITH loads AS (FROM copies WHERE currency IS NOT NULL QUALIFY {_LATEST_PER_LOAD}),
changes AS (
    FROM loads WINDOW w AS ({_LOAD_ORDER_WINDOW})
    QUALIFY row_number() OVER w = 1 OR units_per_eur IS DISTINCT FROM lag(units_per_eur) OVER w)
SELECT currency, rate_date, row_number() OVER ({_LOAD_ORDER_WINDOW}) AS version, units_per_eur,
       loaded_at AS valid_from, lead(loaded_at) OVER ({_LOAD_ORDER_WINDOW}) AS valid_to, source_file
FROM changes
""")


def correction_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days from rate date to correction, for sizing the lookback window."""
    return revisions.correction_delays(Dataset(spark, data_dir).bronze())


CORRECTION_DELAY_PROFILE_SQL = with_layer_ctes(f"""
WITH loads AS (FROM copies WHERE currency IS NOT NULL AND {IS_VALID_RATE} QUALIFY {_LATEST_PER_LOAD}),
corrections AS (
    SELECT *, lag(units_per_eur) OVER ({_LOAD_ORDER_WINDOW}) AS was FROM loads QUALIFY was <> units_per_eur)
SELECT (loaded_at::DATE - rate_date)::INT AS delay_days, count(*) AS n_corrections,
       count(DISTINCT currency) AS n_currencies, max(abs(units_per_eur / was - 1)) AS largest_change,
       sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_share
FROM corrections GROUP BY delay_days
""")


def approx_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of files, currencies and observations per load date and overall."""
    return sketches.bronze_profile(Dataset(spark, data_dir).bronze())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of absolute daily returns per month."""
    return sketches.move_quantiles(Dataset(spark, data_dir).daily())
