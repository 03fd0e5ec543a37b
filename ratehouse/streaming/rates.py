"""Streaming updates from bronze to the silver, gold monthly, latest rates and alerts tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratehouse.operators.dashboard import get_latest_rows
from ratehouse.operators.gold import gold_daily
from ratehouse.operators.monitoring import move_alerts
from ratehouse.operators.silver import (
    checked_rates,
    first_and_final_rates,
    get_first_and_latest_records,
    merge_first_and_newest,
    parse_rate_records,
)
from ratehouse.plans.upsert import Restatement, draft_silver_merge, restate_gold_monthly
from ratehouse.schemas import (
    RATE_MONTH_PARTITION,
    GOLD_MONTHLY,
    SILVER,
    SINGLE_PARTITION,
    Table,
)
from ratehouse.settings import DEFAULTS, Settings
from ratehouse.sources.store import Transaction, TableStore
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming.runner import start_merge_stream

DateProvider = Callable[[], date]

LATEST_RATES = Table(
    "latest_rates",
    {
        "currency": "string",
        "rate_date": "date",
        "units_per_eur": "double",
        "daily_return": "double",
        "volatility_20d": "double",
    },
    partition=SINGLE_PARTITION,
    by_currency=True,
)

ALERTS = Table(
    "move_alerts",
    {
        "currency": "string",
        "rate_date": "date",
        "first_return": "double",
        "final_return": "double",
        "status": "string",
    },
    partition=RATE_MONTH_PARTITION,
    by_currency=True,
)

_RATE_VERSION_TYPE = (
    "struct<loaded_at: timestamp_ntz, source_file: string, units_per_eur: double>"
)
_FIRST_AND_LATEST_VERSIONS = Table(
    "first_and_newest_copies",
    {
        "currency": "string",
        "rate_date": "date",
        "first": _RATE_VERSION_TYPE,
        "newest": _RATE_VERSION_TYPE,
    },
    partition=RATE_MONTH_PARTITION,
    by_currency=True,
)


def maintain_silver(
    bronze: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts into silver, keeping each rate's latest version regardless of arrival order."""
    return start_merge_stream(SILVER.name, bronze, warehouse, draft_silver_merge, every)


def maintain_gold_monthly(
    bronze: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    today: DateProvider = date.today,
) -> StreamingQuery:
    """Start a stream that updates silver and gold monthly, retracting corrected or invalidated rates."""

    def merge(txn: Transaction, batch_df: DataFrame) -> None:
        draft_silver_merge(txn, batch_df)
        restate_gold_monthly(txn, today())

    return start_merge_stream(GOLD_MONTHLY.name, bronze, warehouse, merge, every)


def maintain_board(
    bronze: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    today: DateProvider = date.today,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Start a stream that updates silver and ``LATEST_RATES`` (latest rate, return and volatility per currency)."""

    def merge(txn: Transaction, batch_df: DataFrame) -> None:
        _merge_latest_rates(txn, batch_df, today(), settings)

    return start_merge_stream(LATEST_RATES.name, bronze, warehouse, merge, every)


def maintain_alerts(
    bronze: DataFrame,
    store: TableStore,
    every: str | None = None,
    today: DateProvider = date.today,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Start a stream that records extreme moves in ``ALERTS`` and withdraws alerts cleared by a correction."""

    def merge(txn: Transaction, batch_df: DataFrame) -> None:
        _merge_alerts(txn, batch_df, today(), settings.extreme_move)

    return start_merge_stream(ALERTS.name, bronze, store, merge, every)


def _merge_latest_rates(
    txn: Transaction, batch_df: DataFrame, today: date, settings: Settings
) -> None:
    changes_df = _add_newly_effective_dates(
        draft_silver_merge(txn, batch_df), txn, SILVER, today
    )
    restatement = Restatement.of(changes_df.withColumn("rate_date", F.lit(today)), txn)

    # A currency's row depends only on its latest window of returns, regardless of which date changed.
    to_rates = partial(checked_rates, today=today)
    history_df = restatement.history(
        txn, SILVER, to_rates, settings.volatility_window + 1
    )
    updated_df = get_latest_rows(
        gold_daily(history_df, settings.volatility_window, settings.days_per_year)
    )
    partition_keys = txn.keys_touched(LATEST_RATES, restatement.starts)
    unchanged_df = txn.read(LATEST_RATES, partition_keys).join(
        restatement.starts, "currency", "left_anti"
    )
    txn.replace(
        LATEST_RATES,
        unchanged_df.unionByName(updated_df.select(*LATEST_RATES.columns)),
        partition_keys,
    )


def _merge_alerts(
    txn: Transaction, batch_df: DataFrame, today: date, threshold: float
) -> None:
    changes_df = txn.merge(
        _FIRST_AND_LATEST_VERSIONS,
        get_first_and_latest_records(parse_rate_records(batch_df)),
        merge_first_and_newest,
    )
    restatement = Restatement.of(
        _add_newly_effective_dates(changes_df, txn, _FIRST_AND_LATEST_VERSIONS, today),
        txn,
    )
    to_rates = partial(first_and_final_rates, today=today)
    history_df = restatement.history(
        txn, _FIRST_AND_LATEST_VERSIONS, to_rates, lead_in=1, counted="final_rate"
    )
    restatement.store(txn, ALERTS, move_alerts(history_df, threshold))


def _add_newly_effective_dates(
    changes_df: DataFrame, txn: Transaction, table: Table, today: date
) -> DataFrame:
    """Append stored rows that were future-dated at the previous batch and have since become effective."""
    metadata_key = f"{table.name}_due_until"
    last_run_date = date.fromisoformat(txn.notes.get(metadata_key, str(today)))
    txn.notes[metadata_key] = str(today)
    if last_run_date >= today:
        return changes_df
    is_newly_effective = (F.col("rate_date") > last_run_date) & (
        F.col("rate_date") <= today
    )
    return changes_df.unionByName(txn.read(table).filter(is_newly_effective))
