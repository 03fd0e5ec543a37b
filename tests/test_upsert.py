"""Changing stored tables in place must give what a full build gives."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import batched

import pytest

from ratehouse.operators.changes import classify_silver_changes
from ratehouse.operators.lineage import audit_landing_files
from ratehouse.plans import build, ingest, repair, upsert
from ratehouse.sources.scratch import create_local_df
from ratehouse.sources.store import Transaction
from tests.awkward import generate_edge_case_bronze_rows
from tests.comparing import assert_matches_full_build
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

DAY = "2026-10-01"


@pytest.fixture
def merge(spark, warehouse):
    def merge_rows(*rows):
        before = warehouse.latest()
        after = upsert.merge_into_silver(make_bronze_df(spark, rows), warehouse)
        return classify_silver_changes(upsert.compare_silver(before, after))

    return merge_rows


def test_merge_reports_actions_and_is_idempotent(merge):
    merge(
        *[
            copy(currency, DAY, "1", at(1))
            for currency in ("GONE", "SAME", "KEPT", None)
        ]
    )
    batch = [
        copy(currency, DAY, rate, at(2))
        for currency, rate in [("GONE", "?"), ("SAME", "1.0"), (None, "2")]
    ]
    batch += [copy("NEW", DAY, "1"), copy("NEVER", DAY, "?")]

    actions = collect_sorted_rows(merge(*batch), "currency", "action")
    assert actions == [
        (None, "update"),
        ("GONE", "delete"),
        ("NEW", "insert"),
        ("SAME", "refresh"),
    ]
    assert merge(*batch, copy("GONE", DAY, "1", at(1))).isEmpty()


def test_out_of_order_batches_across_run_dates_match_full_build(
    spark, warehouse, merge
):
    rows = generate_edge_case_bronze_rows(random.Random(12), 600)
    for days_back, batch in zip((20, 10, 0), batched(rows, 250), strict=True):
        merge(*batch)
        upsert.refresh_gold_daily(warehouse, TODAY - timedelta(days=days_back))
        upsert.refresh_gold_monthly(warehouse, TODAY - timedelta(days=days_back))
    assert_matches_full_build(warehouse, make_bronze_df(spark, rows), TODAY)


def test_restatement_lookback_covers_sparse_series(spark, warehouse, merge):
    monthly_rows = [
        copy("THIN", str(TODAY - timedelta(days=31 * n)), f"1.{n % 5}", at(1))
        for n in range(25)
    ]
    merge(*monthly_rows)
    build.publish_lenient(warehouse, TODAY)

    invalid_row = copy("THIN", "2026-09-08", "n/a", at(2))
    merge(invalid_row)
    restated_df = upsert.refresh_gold_daily(warehouse, TODAY)

    assert collect_sorted_rows(restated_df, "rate_date", "restated_from") == [
        (TODAY, date(2026, 9, 8))
    ]
    monthly_changes_df = upsert.refresh_gold_monthly(warehouse, TODAY)
    assert collect_sorted_rows(
        monthly_changes_df, "month", "action", "old_avg_rate"
    ) == [(date(2026, 9, 1), "delete", 1.1)]
    assert_matches_full_build(
        warehouse, make_bronze_df(spark, [*monthly_rows, invalid_row]), TODAY
    )
    assert upsert.refresh_gold_daily(warehouse, TODAY).isEmpty()


@pytest.mark.parametrize("stopped", [False, True])
def test_remove_loads_reverts_removes_and_restores_silver_rows(
    spark, landing, warehouse, stopped
):
    write_landing_file(
        landing,
        "rates_1.csv",
        *[f"{currency},{DAY},1" for currency in ("", "SPOILED", "SAME")],
    )
    write_landing_file(
        landing,
        "rates_2.csv",
        f",{DAY},2",
        f"SPOILED,{DAY},?",
        f"SAME,{DAY},1",
        f"ONLY,{DAY},1",
    )
    ingest.load_new_files(landing, warehouse.bronze, NOW)
    build.update_silver(warehouse)
    files_to_remove_df = create_local_df(
        spark, [("rates_2.csv",), ("rates_2.csv",), ("unknown",)], "file_name string"
    )

    if stopped:
        with patch_to_fail_once(Transaction, "commit", after=1), pytest.raises(
            SimulatedCrashError
        ):
            repair.remove_loads(files_to_remove_df, warehouse)
    changes = collect_sorted_rows(
        repair.remove_loads(files_to_remove_df, warehouse), "currency", "change"
    )

    assert changes == [(None, "reverted"), ("ONLY", "removed"), ("SPOILED", "restored")]
    assert (
        collect_sorted_rows(warehouse.silver(), "source_file") == [("rates_1.csv",)] * 3
    )
    assert warehouse.bronze.rows().count() == 3
    assert repair.remove_loads(files_to_remove_df, warehouse).isEmpty()


def test_reload_ingests_corrected_file_and_allows_absent_file_to_load_later(
    spark, landing, warehouse
):
    write_landing_file(landing, "rates_1.csv", f"USD,{DAY},10", f"GBP,{DAY},2")
    ingest.load_new_files(landing, warehouse.bronze, at(1))
    build.update_silver(warehouse)
    write_landing_file(
        landing, "rates_1.csv", f"USD,{DAY},1", f"GBP,{DAY},2", f"JPY,{DAY},?"
    )
    files_to_reload_df = create_local_df(
        spark, [("rates_1.csv",), ("rates_2.csv",)], "file_name string"
    )

    reload_results = collect_sorted_rows(
        repair.reload_files(files_to_reload_df, landing, warehouse, at(2))
    )
    assert reload_results == [
        ("rates_1.csv", "reloaded", 2, 3, 2, 1),
        ("rates_2.csv", "absent", 0, 0, 0, 0),
    ]

    write_landing_file(landing, "rates_2.csv", f"CHF,{DAY},1")
    assert collect_sorted_rows(
        audit_landing_files(landing, warehouse.bronze.rows()), "status"
    ) == [("loaded",), ("waiting",)]
    assert ingest.load_new_files(landing, warehouse.bronze, at(3)).rows_added == 1


def test_compaction_preserves_rows_and_load_tracking_after_crash(landing, warehouse):
    assert repair.compact_bronze(warehouse) == repair.CompactionReport(0, 0, 0, 0)
    for day in (1, 2, 3):
        write_landing_file(
            landing, f"rates_{day}.csv", f"USD,{DAY},{day}", f"USD,{DAY},{day}"
        )
        ingest.load_new_files(landing, warehouse.bronze, at(day))
    build.update_silver(warehouse)
    rows_before = collect_sorted_rows(warehouse.bronze.rows())

    with patch_to_fail_once(Transaction, "commit"), pytest.raises(SimulatedCrashError):
        repair.compact_bronze(warehouse)
    assert repair.compact_bronze(warehouse) == repair.CompactionReport(3, 6, 1, 6)

    assert collect_sorted_rows(warehouse.bronze.rows()) == rows_before
    assert ingest.load_new_files(landing, warehouse.bronze, NOW).rows_added == 0
    assert build.loads_in_silver(warehouse.latest()) == warehouse.bronze.load_ids()
    assert (
        sum(
            "/bronze_rates/" in path
            for path in repair.obsolete_folders(warehouse.bronze.store, 1)
        )
        == 3
    )
