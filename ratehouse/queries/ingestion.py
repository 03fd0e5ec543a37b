"""Ingestion queries: provider extracts, landing files, incremental loads and backfills."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.operators import extract
from ratehouse.plans import daily, ingest
from ratehouse.plans.build import BuildRefusedError, update_silver
from ratehouse.plans.repair import backfill
from ratehouse.queries.dataset import RUN_AT, TODAY, Dataset
from ratehouse.queries.terms import layers_sql, with_layer_ctes
from ratehouse.schemas import GOLD_DAILY, PROVIDER_RATES
from ratehouse.settings import FIRST_DATE

log = logging.getLogger(__name__)

_PREVIOUS_RUN = RUN_AT - timedelta(days=1)


def series_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the provider's official daily EUR rates for tracked currencies from ``FIRST_DATE`` onward."""
    dataset = Dataset(spark, data_dir)
    return extract.select_series(dataset.provider(), dataset.tracked(), FIRST_DATE)


SERIES_EXTRACT_SQL = with_layer_ctes(
    f"SELECT * EXCLUDE rate_date FROM offered WHERE rate_date >= '{FIRST_DATE}'"
)


def extract_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series extract to the landing folder as raw CSV files and read it back."""
    dataset = Dataset(spark, data_dir)
    landing = dataset.new_landing_folder()
    batch = ingest.extract_to_landing(
        dataset.provider(), dataset.tracked(), landing, RUN_AT, FIRST_DATE
    )
    return (
        landing.reader()
        .read(batch.file_names, list(PROVIDER_RATES.columns))
        .records.drop("file_name")
    )


EXTRACT_TO_LANDING_SQL = with_layer_ctes(
    f"SELECT nullif(COLUMNS(* EXCLUDE rate_date), '') FROM offered WHERE rate_date >= '{FIRST_DATE}'"
)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest parseable rate date across all of bronze."""
    return extract.high_water_mark(Dataset(spark, data_dir).bronze())


HIGH_WATER_MARK_SQL = with_layer_ctes("FROM mark")


def incremental_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date of the next incremental extract."""
    start_date = extract.next_start(F.col("newest_date"))
    return high_water_mark(spark, data_dir).select(start_date.alias("start_date"))


INCREMENTAL_START_SQL = with_layer_ctes(
    f"SELECT coalesce(newest_date - 7, DATE '{FIRST_DATE}') AS start_date FROM mark"
)


def currency_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from ``FIRST_DATE`` and count the silver rows added, removed and changed per currency."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.bronze_warehouse()
    update_silver(warehouse)
    return backfill(
        dataset.provider(),
        dataset.tracked(),
        dataset.new_landing_folder(),
        warehouse,
        RUN_AT,
    )


CURRENCY_BACKFILL_SQL = with_layer_ctes(f"""
WITH fetched AS (
    SELECT currency, currency_denom, time_period, obs_value, 'backfill', TIMESTAMP '9999-01-01'
    FROM landed WHERE rate_date >= '{FIRST_DATE}'),
{layers_sql("(FROM bronze_rates UNION ALL FROM fetched)", "new_")},
days AS (
    SELECT currency, s.units_per_eur AS was, n.units_per_eur AS now
    FROM silver s FULL JOIN new_silver n USING (currency, rate_date))
SELECT t.currency,
       (SELECT count(*) FROM fetched f WHERE coalesce(f.currency, '') = t.currency) AS rows_fetched,
       count(was) AS days_before, count(now) AS days_after,
       count(now) FILTER (was IS NULL) AS days_added,
       count(was) FILTER (now IS NULL) AS days_removed,
       count(*) FILTER (was <> now) AS days_changed
FROM tracked t LEFT JOIN days USING (currency) GROUP BY t.currency
""")


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for yesterday and today on a new warehouse and return the published gold daily table."""
    dataset = Dataset(spark, data_dir)
    landing = dataset.new_landing_folder()
    warehouse = dataset.new_warehouse()
    for run_at in (_PREVIOUS_RUN, RUN_AT):
        try:
            daily.daily_run(
                dataset.provider(), dataset.tracked(), landing, warehouse, run_at
            )
        except BuildRefusedError as exc:
            log.warning("the run at %s published nothing: %s", run_at, exc)
    return warehouse.latest().read(GOLD_DAILY)


DAILY_RUN_SQL = with_layer_ctes(f"""
WITH first_run AS MATERIALIZED (
    SELECT *, 'first' AS _source_file, TIMESTAMP '{_PREVIOUS_RUN}' AS _loaded_at
    FROM landed WHERE rate_date BETWEEN '{FIRST_DATE}' AND '{_PREVIOUS_RUN.date()}'),
second_run AS MATERIALIZED (
    SELECT *, 'second', TIMESTAMP '{RUN_AT}' FROM landed
    WHERE rate_date BETWEEN (SELECT coalesce(max(rate_date) - 7, '{FIRST_DATE}') FROM first_run)
                        AND '{TODAY}'),
{layers_sql("first_run", "one_")},
{layers_sql("(FROM first_run UNION ALL FROM second_run)", "two_")},
published AS (
    SELECT (SELECT max(rate_date) + INTERVAL 6 DAY >= '{_PREVIOUS_RUN}' FROM one_typed)
               AND (SELECT count(*) FROM one_silver) = (SELECT count(*) FROM one_checked) AS one,
           (SELECT max(rate_date) + INTERVAL 6 DAY >= '{RUN_AT}' FROM two_typed)
               AND (SELECT count(*) FROM two_silver) = (SELECT count(*) FROM two_checked) AS two)
FROM two_daily WHERE (SELECT two FROM published)
UNION ALL FROM one_daily WHERE (SELECT one AND two IS NOT TRUE FROM published)
""")
