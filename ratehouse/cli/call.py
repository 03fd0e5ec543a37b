"""Command context that resolves CLI arguments into job inputs."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators.dashboard import filter_trailing_period
from ratehouse.operators.extract import currency_list
from ratehouse.operators.gold import ordinary_returns
from ratehouse.operators.silver import parse_rate_records
from ratehouse.schemas import (
    CLOSING_DAYS,
    PAYMENTS,
    PROVIDER_RATES,
    TRACKED_CURRENCIES,
    Table,
)
from ratehouse.settings import Settings
from ratehouse.sources.landing import LandingFolder
from ratehouse.sources.scratch import create_local_df
from ratehouse.sources.warehouse import GoldTables, Warehouse, open_gold

_MAX_DISPLAY_ROWS = 50


class UsageError(ValueError):
    """Raised when a required argument is missing or the settings are invalid."""


@dataclass(frozen=True)
class Call:
    """Inputs for one command run. They are opened lazily, so a command requires only the paths it uses."""

    spark: SparkSession
    settings: Settings
    arguments: Namespace

    def now(self) -> datetime:
        return (self.arguments.at or datetime.now()).replace(tzinfo=None)

    def today(self) -> date:
        return self.now().date()

    def optional_path(self, name: str) -> str | None:
        return getattr(self.arguments, name) or self.settings.paths.get(name)

    def path(self, name: str) -> str:
        if path := self.optional_path(name):
            return path
        raise UsageError(f"give --{name}, or set {name} under [paths] in the settings")

    @property
    def start(self) -> date:
        return self.arguments.start or self.settings.first_date

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.path("warehouse"))

    @property
    def output(self) -> Warehouse:
        return Warehouse(self.spark, self.path("output"))

    @property
    def landing(self) -> LandingFolder:
        return LandingFolder(
            self.spark, self.path("landing"), self.settings.file_prefix
        )

    @property
    def tracked(self) -> DataFrame:
        if self.optional_path("tracked"):
            return self._read("tracked", TRACKED_CURRENCIES)
        return currency_list(self.spark, self.settings.currencies)

    @property
    def files(self) -> DataFrame:
        return create_local_df(
            self.spark, zip(self.arguments.files), "file_name string"
        )

    @property
    def provider(self) -> DataFrame:
        return self._read("provider", PROVIDER_RATES)

    @property
    def payments(self) -> DataFrame:
        return self._read("payments", PAYMENTS)

    @property
    def closing_days(self) -> DataFrame:
        return self._read("calendar", CLOSING_DAYS)

    @cached_property
    def bronze(self) -> DataFrame:
        return self.warehouse.bronze.rows()

    @property
    def copies(self) -> DataFrame:
        return parse_rate_records(self.bronze)

    @cached_property
    def gold(self) -> GoldTables:
        """A single version of the gold tables, read from the warehouse with the snapshot as fallback."""
        return open_gold(
            self.spark, self.optional_path("warehouse"), self.optional_path("snapshot")
        )

    @property
    def period_rows(self) -> DataFrame:
        return filter_trailing_period(self.gold.daily, self.arguments.period)

    @property
    def returns(self) -> DataFrame:
        return ordinary_returns(self.gold.daily, self.settings.extreme_move)

    def hand_over(self, df: DataFrame) -> None:
        """Write ``df`` as Parquet to ``--output``, which must not exist yet. If unset, print the first rows."""
        if self.arguments.output:
            df.write.parquet(self.arguments.output)
        else:
            df.show(_MAX_DISPLAY_ROWS, truncate=False)

    def _read(self, option: str, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(option))
