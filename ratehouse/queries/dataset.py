"""An input dataset with one Parquet file or folder per table, and its as-of timestamps."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.functions.clock import timestamp_literal
from ratehouse.operators.gold import (
    gold_daily,
    gold_monthly,
    ordinary_returns,
    with_returns,
)
from ratehouse.operators.silver import checked_rates, parse_rate_records, silver_rates
from ratehouse.plans.build import replace_gold
from ratehouse.schemas import BRONZE, PROVIDER_RATES, TRACKED_CURRENCIES, Table
from ratehouse.sources.landing import LandingFolder
from ratehouse.sources.scratch import materialize, scratch_path
from ratehouse.sources.warehouse import Warehouse

# Fixed run date and time for the queries. Jobs and operators take these as arguments instead.
TODAY = date(2026, 10, 9)
RUN_AT = datetime(2026, 10, 9, 17)
# Change queries compare the current warehouse state with its state as of this timestamp.
MONTH_START = datetime(2026, 10, 1)


class Dataset:
    """The tables of a data folder, and the layers derived from them on demand."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def provider(self) -> DataFrame:
        return self.read(PROVIDER_RATES)

    def tracked(self) -> DataFrame:
        return self.read(TRACKED_CURRENCIES)

    def bronze(self) -> DataFrame:
        return self.read(BRONZE)

    def bronze_before(self, cutoff: datetime) -> DataFrame:
        return self.bronze().filter(F.col("_loaded_at") < timestamp_literal(cutoff))

    def bronze_since(self, cutoff: datetime) -> DataFrame:
        return self.bronze().filter(F.col("_loaded_at") >= timestamp_literal(cutoff))

    def copies(self) -> DataFrame:
        return parse_rate_records(self.bronze())

    def silver(self) -> DataFrame:
        return silver_rates(self.bronze())

    def rates(self) -> DataFrame:
        """Return the validated rates."""
        return checked_rates(self.silver(), TODAY)

    def stored_rates(self) -> DataFrame:
        """Materialize the validated rates for a query that reads them multiple times."""
        return materialize(self.rates(), "rates")

    def daily(self) -> DataFrame:
        return gold_daily(self.rates())

    def monthly(self) -> DataFrame:
        return gold_monthly(self.rates())

    def ordinary_returns(self) -> DataFrame:
        return ordinary_returns(with_returns(self.rates()))

    def new_landing_folder(self) -> LandingFolder:
        return LandingFolder(self.spark, scratch_path(self.spark, "landing"))

    def new_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, scratch_path(self.spark, "warehouse"))

    def bronze_warehouse(self) -> Warehouse:
        """Create a warehouse seeded with the dataset's bronze files, without copying or modifying them."""
        warehouse = self.new_warehouse()
        warehouse.bronze.adopt(self.path(BRONZE))
        return warehouse

    def gold_warehouse(self, bronze_df: DataFrame | None = None) -> Warehouse:
        """Create a warehouse with both gold tables, built from ``bronze_df`` (default: all bronze rows)."""
        silver_df = self.silver() if bronze_df is None else silver_rates(bronze_df)
        warehouse = self.new_warehouse()
        replace_gold(checked_rates(silver_df, TODAY), warehouse)
        return warehouse
