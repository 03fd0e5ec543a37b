"""Schemas for the external source tables and the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

RATE_KEY = ("currency", "rate_date")

# New loads touch recent days, so an upsert rewrites one or two monthly partitions, not the whole table.
RATE_MONTH_PARTITION = "trunc(rate_date, 'month')"
# Constant partition expression for tables that are only bucketed by currency.
SINGLE_PARTITION = "'all'"


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, and partition expression.

    Rows are repartitioned by that expression before a write, unless ``grouped`` marks them as already
    clustered by it. If the store enables bucketing, ``by_currency`` tables are bucketed by currency hash.
    """

    name: str
    columns: Mapping[str, str]
    partition: str | None = None
    grouped: bool = False
    by_currency: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


PROVIDER_RATES = Table(
    "rate_source",
    {
        "series_key": "string",
        "freq": "string",
        "currency": "string",
        "currency_denom": "string",
        "exr_type": "string",
        "exr_suffix": "string",
        "time_period": "string",
        "obs_value": "string",
    },
)

TRACKED_CURRENCIES = Table(
    "tracked_currencies", {"list_position": "bigint", "currency": "string"}
)

RECALLED_FILES = Table(
    "recalled_files",
    {"file_name": "string", "recalled_at": "timestamp_ntz", "reason": "string"},
)

CLOSING_DAYS = Table("closing_days", {"closed_on": "date", "reason": "string"})

PAYMENTS = Table(
    "foreign_payments",
    {
        "payment_id": "bigint",
        "account_id": "bigint",
        "booked_at": "timestamp_ntz",
        "currency": "string",
        "amount": "decimal(18,2)",
    },
)

BRONZE = Table(
    "bronze_rates",
    {
        "currency": "string",
        "currency_denom": "string",
        "time_period": "string",
        "obs_value": "string",
        "_source_file": "string",
        "_loaded_at": "timestamp_ntz",
    },
)

# Silver stores a null-rate tombstone for each key whose latest record cannot be parsed. Tombstones
# stop a late-arriving older record from restoring the rate, and are filtered out on read.
SILVER = Table(
    "silver",
    {
        "rate_date": "date",
        "currency": "string",
        "units_per_eur": "double",
        "source_file": "string",
        "loaded_at": "timestamp_ntz",
    },
    partition=RATE_MONTH_PARTITION,
    by_currency=True,
)

GOLD_DAILY = Table(
    "gold_daily",
    {
        "rate_date": "date",
        "currency": "string",
        "units_per_eur": "double",
        "prev_units_per_eur": "double",
        "daily_return": "double",
        "log_return": "double",
        "volatility_20d": "double",
    },
    partition=RATE_MONTH_PARTITION,
    by_currency=True,
)

GOLD_MONTHLY = Table(
    "gold_monthly",
    {
        "month": "date",
        "currency": "string",
        "n_days": "bigint",
        "avg_rate": "double",
        "min_rate": "double",
        "max_rate": "double",
        "month_end_rate": "double",
    },
    partition="month",
    by_currency=True,
)

QUARANTINE = Table("quarantine", {**BRONZE.columns, "reason": "string"})

RATE_HISTORY = Table(
    "rate_history",
    {
        "currency": "string",
        "rate_date": "date",
        "version": "bigint",
        "units_per_eur": "double",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "source_file": "string",
    },
)
