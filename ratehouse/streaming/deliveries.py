"""Streaming monitors for delivery volume, data quality and gaps between deliveries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratehouse.operators.monitoring import (
    MAX_SESSION_GAP,
    QUALITY_COUNTS,
    delivery_spells,
    aggregate_file_quality,
    aggregate_hourly_quality,
    merge_file_quality,
    merge_sessions,
)
from ratehouse.schemas import SINGLE_PARTITION, Table
from ratehouse.sources.store import Transaction, TableStore
from ratehouse.streaming.runner import start_merge_stream

_BY_LOAD_MONTH = "trunc(cast(hour_start AS date), 'month')"
_QUALITY_COLUMNS = {
    **dict.fromkeys(QUALITY_COUNTS[1:], "bigint"),
    "newest_date": "date",
}

HOURLY_LOADS = Table(
    "hourly_loads",
    {
        "hour_start": "timestamp_ntz",
        "n_rows": "bigint",
        "n_files": "bigint",
        **_QUALITY_COLUMNS,
    },
    partition=_BY_LOAD_MONTH,
)

# A file's rows can span micro-batches, so counting distinct files requires per-file state.
_FILE_LOADS = Table(
    "hourly_file_loads",
    {
        "hour_start": "timestamp_ntz",
        "source_file": "string",
        "n_rows": "bigint",
        **_QUALITY_COLUMNS,
    },
    partition=_BY_LOAD_MONTH,
)

DELIVERY_SESSIONS = Table(
    "delivery_spells",
    {
        "currency": "string",
        "first_load": "timestamp_ntz",
        "last_load": "timestamp_ntz",
        "n_rows": "bigint",
    },
    partition=SINGLE_PARTITION,
    by_currency=True,
)


def monitor_loads(
    bronze: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``HOURLY_LOADS`` with row, file and quality issue counts per load hour."""

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.merge(_FILE_LOADS, aggregate_file_quality(batch_df), merge_file_quality)
        changed_months = txn.keys_changed_since(store.latest(), _FILE_LOADS)
        txn.replace(
            HOURLY_LOADS,
            aggregate_hourly_quality(txn.read(_FILE_LOADS, changed_months)),
            changed_months,
        )

    return start_merge_stream(HOURLY_LOADS.name, bronze, store, merge_batch, every)


def track_spells(
    bronze: DataFrame,
    store: TableStore,
    every: str | None = None,
    longest_pause: timedelta = MAX_SESSION_GAP,
) -> StreamingQuery:
    """Start a stream that sessionizes each currency's deliveries into ``DELIVERY_SESSIONS``."""

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.merge(
            DELIVERY_SESSIONS,
            delivery_spells(batch_df, longest_pause),
            lambda df: merge_sessions(df, longest_pause),
        )

    return start_merge_stream(DELIVERY_SESSIONS.name, bronze, store, merge_batch, every)
