"""Streaming aggregation of payments into daily totals in euros."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratehouse.operators.payments import (
    deduplicate_payments,
    to_euros,
    is_complete,
    with_booking_rate,
)
from ratehouse.schemas import Table
from ratehouse.settings import ERROR_AFTER_DAYS
from ratehouse.sources.scratch import materialize
from ratehouse.sources.store import Transaction, TableStore
from ratehouse.streaming.runner import start_merge_stream

PAYMENT_TOTALS = Table(
    "payment_totals",
    {
        "booking_date": "date",
        "currency": "string",
        "n_payments": "bigint",
        "total_amount": "decimal(28,2)",
        "total_eur": "double",
    },
    partition="trunc(booking_date, 'month')",
    by_currency=True,
)

_COUNTED_PAYMENTS = Table(
    "counted_payments",
    {
        "payment_id": "bigint",
        "booking_date": "date",
        "currency": "string",
        "amount": "decimal(18,2)",
    },
    partition=PAYMENT_TOTALS.partition,
    by_currency=True,
)


def start_payment_totals_stream(
    payments: DataFrame,
    load_rates: Callable[[], DataFrame],
    store: TableStore,
    every: str | None = None,
    max_age_days: int = ERROR_AFTER_DAYS,
) -> StreamingQuery:
    """Start a stream that updates ``PAYMENT_TOTALS``, deduplicating payments across all batches.

    ``load_rates`` returns the stored, validated rates. Each batch reloads them and recomputes the euro
    totals for the affected months, so a running stream picks up newly published rates.
    """

    def merge(txn: Transaction, batch_df: DataFrame) -> None:
        incoming_df = deduplicate_payments(batch_df.filter(is_complete())).select(
            *_COUNTED_PAYMENTS.columns
        )
        incoming_df = materialize(incoming_df, "arrived")
        partition_keys = txn.keys_touched(_COUNTED_PAYMENTS, incoming_df)
        if not partition_keys:
            return
        # Duplicates share a booking date and currency, so they land in the same partition.
        txn.replace(
            _COUNTED_PAYMENTS,
            txn.read(_COUNTED_PAYMENTS, partition_keys)
            .unionByName(incoming_df)
            .distinct(),
            partition_keys,
        )

        totals_df = _aggregate_payments(txn.read(_COUNTED_PAYMENTS, partition_keys))
        start_date = F.lit(partition_keys[0][:10]).cast("date")
        rates_df = load_rates().filter(
            F.col("rate_date") >= F.date_sub(start_date, max_age_days)
        )
        totals_with_rate_df = with_booking_rate(totals_df, rates_df, max_age_days)
        total_eur = to_euros("total_amount", "units_per_eur")
        txn.replace(
            PAYMENT_TOTALS,
            totals_with_rate_df.withColumn("total_eur", total_eur),
            partition_keys,
        )

    return start_merge_stream(PAYMENT_TOTALS.name, payments, store, merge, every)


def _aggregate_payments(payments: DataFrame) -> DataFrame:
    return payments.groupBy("booking_date", "currency").agg(
        F.count("*").alias("n_payments"), F.sum("amount").alias("total_amount")
    )
