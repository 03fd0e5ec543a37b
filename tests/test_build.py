"""Test quality-gated builds and the daily run."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from ratehouse.plans import build, upsert
from ratehouse.plans.daily import daily_run
from ratehouse.settings import Settings
from ratehouse.sources.store import Transaction
from tests.failing import SimulatedCrashError, patch_to_fail_once
from tests.samples import (
    NOW,
    TODAY,
    at,
    make_bronze_df,
    copy,
    write_landing_file,
    collect_sorted_rows,
)

GOOD = [copy("USD", "2026-09-30", "1.00"), copy("USD", "2026-10-08", "1.01")]
HISTORY = [
    ("USD", str(TODAY - timedelta(days=days_ago)), f"1.{days_ago % 7:02d}")
    for days_ago in range(90)
]


def read_gold_rates(warehouse):
    return [
        rate
        for _, rate in collect_sorted_rows(
            warehouse.gold().daily, "rate_date", "units_per_eur"
        )
    ]


def test_gold_is_unchanged_after_stale_data_failed_checks_or_crash(spark, warehouse):
    build.gated_build(make_bronze_df(spark, GOOD), warehouse, NOW)
    updated_rows = [*GOOD, copy("USD", "2026-10-09", "1.02")]

    with pytest.raises(build.BuildRefusedError, match="too old"):
        build.gated_build(make_bronze_df(spark, updated_rows), warehouse, at(20))
    with pytest.raises(build.BuildRefusedError, match="positive_finite") as exc_info:
        build.gated_build(
            make_bronze_df(spark, [*updated_rows, copy("GBP", "2026-10-09", "0")]),
            warehouse,
            NOW,
        )
    assert (
        exc_info.value.report.outcome == "failed_checks"
        and warehouse.silver().count() == 4
    )
    with patch_to_fail_once(Transaction, "commit", after=1), pytest.raises(
        SimulatedCrashError
    ):
        build.gated_build(make_bronze_df(spark, updated_rows), warehouse, NOW)

    assert read_gold_rates(warehouse) == [1.0, 1.01]


def test_extreme_move_and_freshness_warnings_do_not_block_publish(spark, warehouse):
    report = build.gated_build(
        make_bronze_df(spark, [*GOOD, copy("USD", "2026-10-09", "2")]),
        warehouse,
        at(13),
    )
    assert (report.outcome, report.freshness) == ("published", "warn")
    assert report.violations("extreme_moves", "daily_return") == 1


def test_invalid_historical_rate_blocks_publish_until_corrected(spark, warehouse):
    build.replace_silver(
        make_bronze_df(spark, [copy("USD", "2026-08-03", "-1", at(1))]), warehouse
    )
    build.publish_lenient(warehouse, TODAY)
    upsert.merge_into_silver(make_bronze_df(spark, GOOD), warehouse)

    with pytest.raises(build.BuildRefusedError):
        build.publish_checked(warehouse, TODAY)
    upsert.merge_into_silver(
        make_bronze_df(spark, [copy("USD", "2026-08-03", "0.99", at(2))]), warehouse
    )
    build.publish_checked(warehouse, TODAY)

    assert read_gold_rates(warehouse) == [0.99, 1.0, 1.01]


def test_changing_volatility_window_requires_full_rebuild(spark, warehouse):
    build.gated_build(
        make_bronze_df(spark, [copy(*row) for row in HISTORY]), warehouse, NOW
    )
    with pytest.raises(ValueError, match="must be rebuilt"):
        upsert.refresh_gold_daily(warehouse, TODAY, Settings(volatility_window=2))
    build.publish_checked(warehouse, TODAY, Settings(volatility_window=2))
    assert warehouse.gold().daily.filter("volatility_20d IS NULL").count() == 2


def test_rebuild_treats_last_file_by_name_as_latest(landing, warehouse):
    write_landing_file(landing, "rates_2.csv", "USD,2025-01-02,1.1")
    write_landing_file(landing, "rates_1.csv", "USD,2025-01-02,1.2")
    build.rebuild_from_raw_files(landing, warehouse, NOW)
    assert read_gold_rates(warehouse) == [1.1]
