"""Warehouse maintenance queries: quality-gated builds, upserts and removal of bad loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators.changes import classify_silver_changes
from ratehouse.plans import build, upsert
from ratehouse.plans.repair import remove_loads
from ratehouse.queries.dataset import MONTH_START, RUN_AT, TODAY, Dataset
from ratehouse.queries.terms import (
    LATEST_FIRST,
    IS_VALID_RATE,
    layers_sql,
    with_layer_ctes,
)
from ratehouse.schemas import GOLD_DAILY, GOLD_MONTHLY, RECALLED_FILES
from ratehouse.sources.scratch import create_local_df
from ratehouse.sources.store import Transaction
from ratehouse.sources.warehouse import Warehouse

BUILD_TIMES = (MONTH_START, RUN_AT, RUN_AT + timedelta(days=11))

_BUILD_LOG = (
    "run_at timestamp_ntz, freshness string, outcome string, n_null_currency bigint, "
    "n_bad_rate bigint, n_future bigint, n_extreme bigint, daily_rows bigint, monthly_rows bigint"
)
_LOGGED_CHECKS = (
    ("not_null", "currency"),
    ("positive_finite", "units_per_eur"),
    ("no_future_dates", "rate_date"),
    ("extreme_moves", "daily_return"),
)


def gated_build(
    spark: SparkSession, data_dir: str, build_times: Sequence[datetime] = BUILD_TIMES
) -> DataFrame:
    """Run successive builds on one warehouse, each using the rows loaded before its run time.

    Return one log row per build with its check results and the published gold row counts after it.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    log_entries = []
    for run_at in build_times:
        try:
            report = build.gated_build(dataset.bronze_before(run_at), warehouse, run_at)
        except build.BuildRefusedError as exc:
            report = exc.report
        violation_counts = [report.violations(*check) for check in _LOGGED_CHECKS]
        row_counts = [
            warehouse.latest().read(table).count()
            for table in (GOLD_DAILY, GOLD_MONTHLY)
        ]
        log_entries.append(
            (run_at, report.freshness, report.outcome, *violation_counts, *row_counts)
        )
    return create_local_df(spark, log_entries, _BUILD_LOG)


GATED_BUILD_SQL = with_layer_ctes(f"""
WITH runs AS (
    SELECT run_at, run_at - max(rate_date)::TIMESTAMP AS age,
           CASE WHEN age <= INTERVAL 4 DAY THEN 'pass' WHEN age <= INTERVAL 6 DAY THEN 'warn'
                ELSE 'error' END AS freshness
    FROM unnest({[str(run_at) for run_at in BUILD_TIMES]}::TIMESTAMP[]) t(run_at)
         LEFT JOIN typed ON loaded_at < run_at
    GROUP BY run_at),
seen AS (
    SELECT run_at, copies.* FROM runs JOIN copies ON loaded_at < run_at
    QUALIFY row_number() OVER (PARTITION BY run_at, currency, rate_date ORDER BY {LATEST_FIRST}) = 1),
moves AS (
    SELECT *, units_per_eur / lag(units_per_eur) OVER (
                  PARTITION BY run_at, currency ORDER BY rate_date) - 1 AS move
    FROM seen WHERE units_per_eur IS NOT NULL),
counts AS (
    SELECT run_at, count(rate_date) FILTER (currency IS NULL) AS n_null_currency,
           count(*) FILTER (NOT {IS_VALID_RATE}) AS n_bad_rate,
           count(*) FILTER (rate_date > run_at::DATE) AS n_future,
           count(*) FILTER (abs(move) > 0.1) AS n_extreme, count(rate_date) AS n_days,
           count(DISTINCT currency || strftime(rate_date, '%Y%m')) AS n_months,
           n_null_currency + n_bad_rate + n_future = 0 AS passed
    FROM runs LEFT JOIN moves USING (run_at) WHERE freshness <> 'error' GROUP BY run_at)
SELECT run_at, freshness,
       CASE passed WHEN true THEN 'published' WHEN false THEN 'failed_checks' ELSE 'stale' END AS outcome,
       n_null_currency, n_bad_rate, n_future, if(passed, n_extreme, NULL) AS n_extreme,
       coalesce(last(if(passed, n_days, NULL) IGNORE NULLS) OVER so_far, 0) AS daily_rows,
       coalesce(last(if(passed, n_months, NULL) IGNORE NULLS) OVER so_far, 0) AS monthly_rows
FROM runs LEFT JOIN counts USING (run_at) WINDOW so_far AS (ORDER BY run_at)
""")


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver as of the start of the month, then overwrite it with a full refresh."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    for bronze in (dataset.bronze_before(MONTH_START), dataset.bronze()):
        build.replace_silver(bronze, warehouse)
    return warehouse.silver()


TABLE_REPLACE_SQL = with_layer_ctes("FROM silver")


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert this month's loads into last month's silver table and return the changed rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    before = build.replace_silver(dataset.bronze_before(MONTH_START), warehouse)
    after = upsert.merge_into_silver(dataset.bronze_since(MONTH_START), warehouse)
    return classify_silver_changes(upsert.compare_silver(before, after))


_JOIN_CONDITION = (
    "o.currency IS NOT DISTINCT FROM n.currency AND o.rate_date = n.rate_date"
)
_COALESCED_KEY_COLUMNS = "coalesce(o.currency, n.currency) AS currency, coalesce(o.rate_date, n.rate_date) AS rate_date"

SILVER_UPSERT_SQL = with_layer_ctes(f"""
SELECT {_COALESCED_KEY_COLUMNS},
       CASE WHEN o.rate_date IS NULL THEN 'insert' WHEN n.rate_date IS NULL THEN 'delete'
            WHEN o.units_per_eur <> n.units_per_eur THEN 'update' ELSE 'refresh' END AS action,
       o.units_per_eur AS old_rate, n.units_per_eur, n.source_file, n.loaded_at
FROM old_silver o FULL JOIN silver n ON {_JOIN_CONDITION}
WHERE action <> 'refresh' OR o.source_file <> n.source_file OR o.loaded_at <> n.loaded_at
""")


def gold_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh last month's gold daily table with this month's loads and return the restated rows."""
    warehouse = _build_warehouse_with_stale_gold(
        Dataset(spark, data_dir), upsert.rebuild_gold_daily
    )
    return upsert.refresh_gold_daily(warehouse, TODAY)


_CHANGED_DAYS = """(
    SELECT currency, rate_date FROM old_checked o FULL JOIN checked n USING (currency, rate_date)
    WHERE o.units_per_eur IS DISTINCT FROM n.units_per_eur)"""

GOLD_DAILY_UPSERT_SQL = with_layer_ctes(f"""
SELECT daily.*, restated_from
FROM daily JOIN (SELECT currency, min(rate_date) AS restated_from FROM {_CHANGED_DAYS} GROUP BY 1)
     USING (currency)
WHERE rate_date >= restated_from
""")


def gold_monthly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh last month's gold monthly table with this month's loads and return the restated rows."""
    warehouse = _build_warehouse_with_stale_gold(
        Dataset(spark, data_dir), upsert.restate_gold_monthly
    )
    return upsert.refresh_gold_monthly(warehouse, TODAY)


GOLD_MONTHLY_UPSERT_SQL = with_layer_ctes(f"""
SELECT month, currency, n.n_days, n.avg_rate, n.min_rate, n.max_rate, n.month_end_rate,
       CASE WHEN o.n_days IS NULL THEN 'insert' WHEN n.n_days IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       o.avg_rate AS old_avg_rate, o.month_end_rate AS old_month_end_rate
FROM (SELECT DISTINCT currency, date_trunc('month', rate_date)::DATE AS month FROM {_CHANGED_DAYS})
     LEFT JOIN old_monthly o USING (currency, month) LEFT JOIN monthly n USING (currency, month)
""")


def bad_load_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the recalled files' rows from bronze and return the resulting silver rate changes."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.bronze_warehouse()
    build.update_silver(warehouse)
    return remove_loads(dataset.read(RECALLED_FILES), warehouse)


BAD_LOAD_REMOVAL_SQL = with_layer_ctes(f"""
WITH {layers_sql("bronze_rates ANTI JOIN recalled_files ON _source_file = file_name", "new_")}
SELECT {_COALESCED_KEY_COLUMNS},
       CASE WHEN o.rate_date IS NULL THEN 'restored' WHEN n.rate_date IS NULL THEN 'removed'
            ELSE 'reverted' END AS change,
       o.units_per_eur AS old_rate, o.source_file AS old_file,
       n.units_per_eur AS new_rate, n.source_file AS new_file
FROM silver o FULL JOIN new_silver n ON {_JOIN_CONDITION}
WHERE o.units_per_eur IS DISTINCT FROM n.units_per_eur
""")


def _build_warehouse_with_stale_gold(
    dataset: Dataset, build_gold: Callable[[Transaction, date], None]
) -> Warehouse:
    """Build a warehouse as of the start of the month, then merge later loads into silver only."""
    warehouse = dataset.new_warehouse()
    transaction = build.replace_silver(
        dataset.bronze_before(MONTH_START), warehouse
    ).draft()
    build_gold(transaction, TODAY)
    transaction.commit()
    upsert.merge_into_silver(dataset.bronze_since(MONTH_START), warehouse)
    return warehouse
