"""Tests for streaming queries under interruptions, restarts and out-of-order data."""

from __future__ import annotations

import os
import random
from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ratehouse.operators.dashboard import get_latest_rows
from ratehouse.operators.gold import gold_daily, gold_monthly
from ratehouse.operators.silver import checked_rates, silver_rates
from ratehouse.schemas import BRONZE, GOLD_MONTHLY, PAYMENTS
from ratehouse.sources.scratch import create_local_df
from ratehouse.sources.store import Transaction
from ratehouse.streaming import deliveries, payments, rates
from ratehouse.streaming.landing import start_bronze_ingestion
from ratehouse.streaming.runner import CURRENCY_BUCKETS, read_parquet_stream
from tests.awkward import generate_edge_case_bronze_rows
from tests.comparing import assert_same_rows
from tests.failing import patch_to_fail_once
from tests.samples import (
    TODAY,
    at,
    make_bronze_df,
    copy,
    write_landing_file,
    collect_sorted_rows,
)

DAY = "2026-10-01"


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Append rows to the source as one batch, then start a stream and wait for it to process them."""

    def feed_rows(start_stream, rows, table=BRONZE):
        source_dir = str(tmp_path / "arrivals")
        create_local_df(spark, rows, table.ddl).write.mode("append").parquet(source_dir)
        start_stream(
            read_parquet_stream(spark, table, source_dir), warehouse
        ).awaitTermination()

    return feed_rows


def on(day, start_stream):
    return partial(start_stream, today=lambda: day)


def remove_last_checkpoint_commit(store):
    """Simulate a crash after a batch was written but before Spark committed it to the checkpoint."""
    last_commit = max(Path(store.root.path).glob("streams/*/commits/[0-9]*"))
    for file in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        file.unlink(missing_ok=True)


def test_late_older_record_does_not_restore_invalidated_rate(feed, warehouse):
    feed(
        rates.maintain_silver,
        [copy("USD", DAY, "n/a", at(3)), copy("GBP", DAY, "1", at(1))],
    )
    feed(
        rates.maintain_silver,
        [copy("USD", DAY, "1", at(2)), copy("GBP", DAY, "2", at(2))],
    )
    assert collect_sorted_rows(warehouse.silver(), "currency", "units_per_eur") == [
        ("GBP", 2)
    ]


@pytest.mark.parametrize(
    ("start", "table", "in_one_go"),
    [
        (rates.maintain_gold_monthly, GOLD_MONTHLY, gold_monthly),
        (
            rates.maintain_board,
            rates.LATEST_RATES,
            lambda valid_rates: get_latest_rows(gold_daily(valid_rates)),
        ),
    ],
    ids=["monthly", "board"],
)
def test_removes_invalidated_rates_and_adds_future_dated_rates_once_due(
    spark, feed, warehouse, start, table, in_one_go
):
    first_batch = [
        *generate_edge_case_bronze_rows(random.Random(13), 900),
        copy("GONE", "2026-05-04", "1", at(1)),
    ]
    second_batch = [copy("GONE", "2026-05-04", "0", at(2))]

    feed(on(TODAY - timedelta(days=12), start), first_batch)
    feed(on(TODAY, start), second_batch)

    valid_rates = checked_rates(
        silver_rates(make_bronze_df(spark, first_batch + second_batch)), TODAY
    )
    assert_same_rows(
        warehouse.latest().read(table), in_one_go(valid_rates).select(*table.columns)
    )


def test_correction_withdraws_alert(feed, warehouse):
    def read_alerts():
        return collect_sorted_rows(
            warehouse.latest().read(rates.ALERTS),
            "first_return",
            "final_return",
            "status",
        )

    feed(
        on(TODAY, rates.maintain_alerts),
        [copy("USD", "2026-08-03", "1"), copy("USD", DAY, "10", at(1))],
    )
    assert read_alerts() == [(9, 9, "standing")]
    feed(on(TODAY, rates.maintain_alerts), [copy("USD", DAY, "1", at(2))])
    assert read_alerts() == [(9, 0, "withdrawn")]


def test_late_row_merges_two_sessions(feed, warehouse):
    def read_sessions():
        return collect_sorted_rows(
            warehouse.latest().read(deliveries.DELIVERY_SESSIONS)
        )

    feed(
        deliveries.track_spells,
        [copy("USD", None, None, at(1)), copy("usd", None, None, at(9))],
    )
    assert len(read_sessions()) == 2
    feed(deliveries.track_spells, [copy("USD", None, None, at(5))])
    assert read_sessions() == [("USD", at(1), at(9), 3)]


@pytest.mark.parametrize(
    "start",
    [
        on(TODAY, rates.maintain_gold_monthly),
        on(TODAY, rates.maintain_board),
        deliveries.track_spells,
    ],
    ids=["monthly", "board", "spells"],
)
def test_late_row_rewrites_only_affected_partition_of_each_table(
    feed, warehouse, start
):
    feed(
        start,
        [
            copy(f"C{n}", day, "1", at(1))
            for n in range(20)
            for day in ("2026-09-01", DAY)
        ],
    )
    before = warehouse.latest()
    feed(start, [copy("C7", "2026-09-01", "2", at(2))])

    for name, parts in warehouse.latest().parts.items():
        assert (
            len(parts) >= CURRENCY_BUCKETS
            and len(parts.items() - before.parts[name].items()) == 1
        )


def test_batch_is_applied_exactly_once_across_restarts(feed, warehouse):
    rows = [copy("USD", DAY, "n/a", at(1))]
    with patch_to_fail_once(Transaction, "commit"), pytest.raises(
        StreamingQueryException
    ):
        feed(deliveries.monitor_loads, rows)
    feed(deliveries.monitor_loads, rows)
    remove_last_checkpoint_commit(warehouse)
    feed(deliveries.monitor_loads, rows)

    hourly_loads = collect_sorted_rows(warehouse.latest().read(deliveries.HOURLY_LOADS))
    assert hourly_loads == [(at(1), 3, 1, 0, 0, 3, date(2026, 10, 1))]


def test_payments_are_deduplicated_regardless_of_lateness(spark, feed, warehouse):
    valid_rates = checked_rates(
        silver_rates(make_bronze_df(spark, [copy("USD", "2026-09-30", "2")])), TODAY
    )

    def start_stream(stream_df, store):
        return payments.start_payment_totals_stream(
            stream_df, lambda: valid_rates, store
        )

    payment = (1, 1, at(1), "USD", Decimal(10))
    feed(start_stream, [payment, payment, (2, 1, None, "USD", Decimal(1))], PAYMENTS)
    feed(start_stream, [payment, (3, 1, at(1), " usd", Decimal(-4))], PAYMENTS)

    assert collect_sorted_rows(warehouse.latest().read(payments.PAYMENT_TOTALS)) == [
        (date(2026, 10, 1), "USD", 2, 6, 3)
    ]


def test_file_is_processed_exactly_once_regardless_of_modification_time(
    spark, landing, warehouse, tmp_path
):
    source_dir = tmp_path / "arrivals"
    for currency, age_days in (("USD", 0), ("GBP", 400), ("JPY", 0)):
        make_bronze_df(spark, [copy(currency, DAY, "1")]).write.mode("append").parquet(
            str(source_dir / "_new")
        )
        write_landing_file(landing, f"rates_{currency}.csv", f"{currency},{DAY},1")
        files = [
            file.rename(source_dir / file.name)
            for file in source_dir.glob("_new/*.parquet")
        ]
        for file in (*files, Path(landing.folder.path, f"rates_{currency}.csv")):
            os.utime(file, (0, file.stat().st_mtime - age_days * 86_400))
        deliveries.track_spells(
            read_parquet_stream(spark, BRONZE, str(source_dir)), warehouse
        ).awaitTermination()
        start_bronze_ingestion(landing, warehouse.bronze).awaitTermination()

    expected = [("GBP", 1), ("JPY", 1), ("USD", 1)]
    assert (
        collect_sorted_rows(
            warehouse.latest().read(deliveries.DELIVERY_SESSIONS), "currency", "n_rows"
        )
        == expected
    )
    assert (
        collect_sorted_rows(warehouse.bronze.rows().groupBy("currency").count())
        == expected
    )


def test_ingestion_loads_files_once_and_reports_malformed_files(landing, warehouse):
    reports = []
    write_landing_file(landing, "rates_1.csv", f"USD,{DAY},1")
    start_bronze_ingestion(landing, warehouse.bronze).awaitTermination()
    remove_last_checkpoint_commit(warehouse.bronze.store)

    write_landing_file(landing, "rates_0.csv", f"USD,{DAY},2")
    Path(landing.folder.path, "rates_junk.csv").write_text("not a table")
    start_bronze_ingestion(
        landing, warehouse.bronze, on_load=reports.append
    ).awaitTermination()

    assert collect_sorted_rows(warehouse.bronze.rows(), "obs_value") == [("1",), ("2",)]
    assert [(r.rows_added, r.unusable_files) for r in reports] == [
        (0, ()),
        (1, ("rates_junk.csv",)),
    ]
