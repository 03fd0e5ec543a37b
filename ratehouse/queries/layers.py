"""Queries for the silver and gold layers and their intermediate transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.operators import gold, silver
from ratehouse.plans.build import replace_silver
from ratehouse.queries.dataset import Dataset
from ratehouse.queries.terms import with_layer_ctes
from ratehouse.schemas import GOLD_DAILY, GOLD_MONTHLY
from ratehouse.settings import DAYS_PER_YEAR, VOLATILITY_WINDOW


def quote_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter bronze to EUR-denominated rows."""
    return silver.filter_by_denominator(Dataset(spark, data_dir).bronze())


QUOTE_FILTER_SQL = "SELECT * FROM bronze_rates WHERE currency_denom = 'EUR'"


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the currency code, date and rate from each bronze row's raw strings."""
    return silver.typed(Dataset(spark, data_dir).bronze())


NORMALIZE_TYPES_SQL = with_layer_ctes("FROM typed")


def dedup_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest record per currency and date, even if its rate is unparseable."""
    return silver.newest_copies(Dataset(spark, data_dir).copies())


DEDUP_LATEST_LOAD_SQL = with_layer_ctes("FROM newest")


def drop_unreadable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop deduplicated records with unparseable rates, producing silver without writing it."""
    return silver.drop_unparseable(dedup_latest_load(spark, data_dir))


DROP_UNREADABLE_SQL = with_layer_ctes("FROM newest WHERE units_per_eur IS NOT NULL")


def silver_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return silver: one typed rate per currency and date, with corrections applied."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    replace_silver(dataset.bronze(), warehouse)
    return warehouse.silver()


SILVER_RATES_SQL = with_layer_ctes("FROM silver")


def series_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort silver by currency and date, with null currencies last."""
    return (
        Dataset(spark, data_dir)
        .silver()
        .orderBy(F.asc_nulls_last("currency"), "rate_date")
    )


SERIES_SORT_SQL = with_layer_ctes("FROM silver ORDER BY currency NULLS LAST, rate_date")


def previous_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validated rate with the previous rate for the same currency."""
    return gold.with_previous_rate(Dataset(spark, data_dir).rates())


PREVIOUS_RATE_SQL = with_layer_ctes(
    "SELECT rate_date, currency, units_per_eur, prev_units_per_eur FROM daily"
)


def simple_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simple daily return for each validated rate."""
    returns = gold.with_returns(Dataset(spark, data_dir).rates())
    return returns.select("rate_date", "currency", "daily_return")


SIMPLE_RETURN_SQL = with_layer_ctes(
    "SELECT rate_date, currency, daily_return FROM daily"
)


def log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily log return for each validated rate."""
    returns = gold.with_returns(Dataset(spark, data_dir).rates())
    return returns.select("rate_date", "currency", "log_return")


LOG_RETURN_SQL = with_layer_ctes("SELECT rate_date, currency, log_return FROM daily")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility over a rolling window of 20 daily returns."""
    return (
        Dataset(spark, data_dir)
        .daily()
        .select("rate_date", "currency", "volatility_20d")
    )


ROLLING_VOLATILITY_SQL = with_layer_ctes(
    "SELECT rate_date, currency, volatility_20d FROM daily"
)


def gold_daily(
    spark: SparkSession,
    data_dir: str,
    window: int = VOLATILITY_WINDOW,
    days_per_year: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Publish and return the gold daily table: validated rates with returns and volatility."""
    dataset = Dataset(spark, data_dir)
    daily = gold.gold_daily(dataset.rates(), window, days_per_year)
    return dataset.new_warehouse().publish(GOLD_DAILY, daily)


GOLD_DAILY_SQL = with_layer_ctes("FROM daily")


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observation count and the mean, minimum and maximum rate per currency and month."""
    return Dataset(spark, data_dir).monthly().drop("month_end_rate")


MONTHLY_STATS_SQL = with_layer_ctes("SELECT * EXCLUDE month_end_rate FROM monthly")


def month_end_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last observed rate per currency and month."""
    return (
        Dataset(spark, data_dir).monthly().select("month", "currency", "month_end_rate")
    )


MONTH_END_RATE_SQL = with_layer_ctes(
    "SELECT month, currency, month_end_rate FROM monthly"
)


def gold_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the gold monthly table."""
    dataset = Dataset(spark, data_dir)
    return dataset.new_warehouse().publish(GOLD_MONTHLY, dataset.monthly())


GOLD_MONTHLY_SQL = with_layer_ctes("FROM monthly")
