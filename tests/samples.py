"""Helpers for building small test DataFrames and landing files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ratehouse.schemas import BRONZE, PROVIDER_RATES
from ratehouse.sources.landing import LandingFolder
from ratehouse.sources.scratch import create_local_df

TODAY = date(2026, 10, 9)
NOW = datetime(2026, 10, 9, 17)
FIRST_DAY = date(2025, 1, 6)


def at(day: int, hour: int = 17) -> datetime:
    """Return a timestamp for the given day and hour in October 2026."""
    return datetime(2026, 10, day, hour)


def copy(
    currency: str | None,
    rate_date: str | None,
    rate: str | None,
    loaded_at: datetime = NOW,
    file: str = "rates_a.csv",
    denominator: str | None = "EUR",
) -> tuple:
    """Build a row matching the bronze schema."""
    return currency, denominator, rate_date, rate, file, loaded_at


def make_bronze_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, BRONZE.ddl)


def make_provider_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build the provider's official daily euro rates from (currency, date, rate) string tuples."""
    provider_rows = [
        ("key", "D", currency, "EUR", "SP00", "A", rate_date, rate)
        for currency, rate_date, rate in rows
    ]
    return create_local_df(spark, provider_rows, PROVIDER_RATES.ddl)


def make_series_df(
    spark: SparkSession, value: str = "units_per_eur", **series: Sequence
) -> DataFrame:
    """Build a daily time series per currency starting at ``FIRST_DAY``, omitting days whose value is None."""
    rows = [
        (nth_day(offset), currency, float(observation))
        for currency, observations in series.items()
        for offset, observation in enumerate(observations)
        if observation is not None
    ]
    return create_local_df(
        spark, rows, f"rate_date date, currency string, {value} double"
    )


def nth_day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def write_landing_file(landing: LandingFolder, file_name: str, *records: str) -> None:
    """Write a raw CSV file to the landing folder from ``currency,date,rate`` records."""
    lines = [
        "CURRENCY_DENOM,CURRENCY,TIME_PERIOD,OBS_VALUE",
        *[f"EUR,{record}" for record in records],
    ]
    Path(landing.folder.path, file_name).write_text("\n".join(lines))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = df.select(*columns or df.columns).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
