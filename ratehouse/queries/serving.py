"""Serving queries over the stored gold tables: warehouse reads, snapshot reads and ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.plans.publish import (
    export_snapshot,
    refresh_dashboard,
    republish_snapshot,
)
from ratehouse.queries.dataset import MONTH_START, Dataset
from ratehouse.queries.terms import PERIOD_ROWS, with_layer_ctes
from ratehouse.schemas import GOLD_DAILY, GOLD_MONTHLY
from ratehouse.sources.scratch import scratch_path
from ratehouse.sources.store import TableStore
from ratehouse.sources.warehouse import Snapshot, Warehouse, open_gold

DAYS_ABOVE_MONTH_END = """
SELECT m.currency, m.month, m.month_end_rate,
       count(CASE WHEN d.units_per_eur > m.month_end_rate THEN 1 END) AS days_above,
       max(abs(d.daily_return)) AS largest_move
FROM gold_monthly m
JOIN gold_daily d
  ON d.currency = m.currency AND make_date(year(d.rate_date), month(d.rate_date), 1) = m.month
GROUP BY m.currency, m.month, m.month_end_rate
"""

YEARLY_VOLATILITY = """
SELECT currency, make_date(year(rate_date), 1, 1) AS year_start,
       avg(volatility_20d) AS mean_volatility, max(volatility_20d) AS peak_volatility
FROM gold_daily
GROUP BY 1, 2
"""


def gold_daily_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard's daily table from the warehouse, ordered by currency and date."""
    return Dataset(spark, data_dir).gold_warehouse().gold().dashboard_daily()


GOLD_DAILY_SCAN_SQL = with_layer_ctes(
    "SELECT * EXCLUDE (prev_units_per_eur, log_return) FROM daily ORDER BY currency, rate_date"
)


def gold_monthly_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly table from the warehouse, ordered by currency and month."""
    return Dataset(spark, data_dir).gold_warehouse().gold().dashboard_monthly()


GOLD_MONTHLY_SCAN_SQL = with_layer_ctes("FROM monthly ORDER BY currency, month")


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a gold snapshot, read it back and summarize each table."""
    gold = _create_snapshot(Dataset(spark, data_dir).gold_warehouse()).gold()

    def summarize_table(table_name: str, df: DataFrame, date_col: str) -> DataFrame:
        return df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_distinct("currency").alias("n_currencies"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )

    daily_summary_df = summarize_table(GOLD_DAILY.name, gold.daily, "rate_date")
    return daily_summary_df.unionByName(
        summarize_table(GOLD_MONTHLY.name, gold.monthly, "month")
    )


SNAPSHOT_EXPORT_SQL = with_layer_ctes("""
SELECT 'gold_daily' AS table_name, count(*) AS n_rows, count(DISTINCT currency) AS n_currencies,
       min(rate_date) AS first_date, max(rate_date) AS last_date
FROM daily
UNION ALL
SELECT 'gold_monthly', count(*), count(DISTINCT currency), min(month), max(month) FROM monthly
""")


def snapshot_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current gold tables over the start-of-month snapshot and return the row-level diff."""
    dataset = Dataset(spark, data_dir)
    snapshot = _create_snapshot(
        dataset.gold_warehouse(dataset.bronze_before(MONTH_START))
    )
    return republish_snapshot(dataset.gold_warehouse().gold(), snapshot)


def _published_sql(prefix: str, rate_alias: str) -> str:
    return f"""(
    SELECT 'gold_daily' AS table_name, currency, rate_date AS row_date, units_per_eur AS {rate_alias}
    FROM {prefix}daily UNION ALL SELECT 'gold_monthly', currency, month, avg_rate FROM {prefix}monthly)"""


SNAPSHOT_REPUBLISH_SQL = with_layer_ctes(f"""
SELECT *, CASE WHEN old_rate IS NULL THEN 'added' WHEN new_rate IS NULL THEN 'removed'
               WHEN old_rate <> new_rate THEN 'changed' ELSE 'same' END AS change
FROM {_published_sql("old_", "old_rate")} FULL JOIN {_published_sql("", "new_rate")}
     USING (table_name, currency, row_date)
""")


def snapshot_daily_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard's daily table from an exported snapshot."""
    return (
        _create_snapshot(Dataset(spark, data_dir).gold_warehouse())
        .gold()
        .dashboard_daily()
    )


SNAPSHOT_DAILY_READ_SQL = GOLD_DAILY_SCAN_SQL


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly table from an exported snapshot."""
    return (
        _create_snapshot(Dataset(spark, data_dir).gold_warehouse())
        .gold()
        .dashboard_monthly()
    )


SNAPSHOT_SCAN_SQL = GOLD_MONTHLY_SCAN_SQL


def gold_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read gold monthly with and without a populated warehouse, tagging rows with their ``source``.

    Both reads have the start-of-month snapshot available as a fallback.
    """
    dataset = Dataset(spark, data_dir)
    snapshot = _create_snapshot(
        dataset.gold_warehouse(dataset.bronze_before(MONTH_START))
    )

    def read_monthly(warehouse: Warehouse) -> DataFrame:
        gold = open_gold(spark, warehouse.root.path, snapshot.root.path)
        return gold.dashboard_monthly().select(F.lit(gold.source).alias("source"), "*")

    return read_monthly(dataset.gold_warehouse()).unionByName(
        read_monthly(dataset.new_warehouse())
    )


GOLD_SOURCE_FALLBACK_SQL = with_layer_ctes(
    "SELECT 'warehouse' AS source, * FROM monthly UNION ALL SELECT 'published', * FROM old_monthly"
)


def adhoc_answer(
    spark: SparkSession, data_dir: str, query: str = DAYS_ABOVE_MONTH_END
) -> DataFrame:
    """Run a read-only SQL query on gold; the default counts the days above each month-end rate."""
    return Dataset(spark, data_dir).gold_warehouse().gold().sql(query)


ADHOC_ANSWER_SQL = with_layer_ctes("""
SELECT currency, month, month_end_rate,
       count(*) FILTER (units_per_eur > month_end_rate) AS days_above,
       max(abs(daily_return)) AS largest_move
FROM monthly JOIN (SELECT *, date_trunc('month', rate_date)::DATE AS month FROM daily)
     USING (currency, month)
GROUP BY ALL
""")


def yearly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's yearly mean and peak volatility with a SQL query on stored gold."""
    return adhoc_answer(spark, data_dir, YEARLY_VOLATILITY)


YEARLY_VOLATILITY_SQL = with_layer_ctes(
    f"WITH gold_daily AS (FROM daily) {YEARLY_VOLATILITY}"
)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard's chart tables and summarize each one by period."""
    gold = Dataset(spark, data_dir).gold_warehouse().gold()
    return refresh_dashboard(gold, TableStore(spark, scratch_path(spark, "dashboard")))


DASHBOARD_REFRESH_SQL = with_layer_ctes(f"""
WITH shown AS {PERIOD_ROWS},
cells AS (
    SELECT period, 'rates' AS frame, rate_date, currency, units_per_eur AS value FROM shown
    UNION ALL
    SELECT period, 'index', rate_date, currency, units_per_eur
    FROM (SELECT DISTINCT period, rate_date FROM shown)
         JOIN (SELECT DISTINCT period, currency FROM shown) USING (period)
         LEFT JOIN shown USING (period, rate_date, currency)
    UNION ALL
    SELECT period, 'volatility', rate_date, currency, volatility_20d
    FROM shown WHERE volatility_20d IS NOT NULL)
SELECT period, frame, count(rate_date) AS n_rows, count(value) AS n_values,
       count(DISTINCT currency) AS n_currencies,
       min(rate_date) AS first_date, max(rate_date) AS last_date
FROM (SELECT period, unnest(['rates', 'index', 'volatility']) AS frame
      FROM unnest(['1 month', '3 months', '6 months', 'All']) t(period))
     LEFT JOIN cells USING (period, frame)
GROUP BY period, frame
""")


def _create_snapshot(warehouse: Warehouse) -> Snapshot:
    snapshot = Snapshot(warehouse.spark, scratch_path(warehouse.spark, "snapshot"))
    export_snapshot(warehouse.gold(), snapshot)
    return snapshot
