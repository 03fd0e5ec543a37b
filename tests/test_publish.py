"""Tests for snapshot exports, dashboard chart tables and gold table queries."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratehouse.plans import publish
from ratehouse.plans.build import replace_gold
from ratehouse.plans.publish import CHART_FRAMES, export_snapshot, refresh_dashboard
from ratehouse.schemas import GOLD_DAILY, GOLD_MONTHLY
from ratehouse.sources.snapshot import PublishedTable
from ratehouse.sources.store import TableStore
from ratehouse.sources.warehouse import (
    GoldTables,
    NoGoldError,
    NotAQueryError,
    Snapshot,
    Warehouse,
    open_gold,
)
from tests.comparing import assert_same_rows
from tests.failing import SimulatedCrashError
from tests.samples import collect_sorted_rows, make_series_df


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    replace_gold(
        make_series_df(
            spark, **{f"C{i}": [None] * 23 + [i + 1, 2, 3, 4] for i in range(5)}
        ),
        warehouse,
    )
    return warehouse


@pytest.fixture
def snapshot(spark, tmp_path) -> Snapshot:
    return Snapshot(spark, str(tmp_path / "snapshot"))


def list_table_files(snapshot, table):
    return sorted(Path(snapshot.root.path, table.name).iterdir())


def read_snapshot_files(snapshot):
    root = Path(snapshot.root.path)
    return {
        file.relative_to(root): file.read_bytes()
        for file in root.rglob("*")
        if file.is_file()
    }


@pytest.mark.parametrize("rows_per_file", [1000, 10, 2])
def test_export_is_sorted_deterministic_and_respects_rows_per_file(
    spark, built, snapshot, rows_per_file
):
    gold = built.gold()
    assert export_snapshot(gold, snapshot, rows_per_file) == {
        "gold_daily": 20,
        "gold_monthly": 10,
    }
    baseline_files = [
        list_table_files(snapshot, table) for table in (GOLD_DAILY, GOLD_MONTHLY)
    ]

    repartitioned_gold = GoldTables(
        gold.source, gold.daily.repartition(3), gold.monthly.repartition(5)
    )
    other_snapshot = Snapshot(spark, f"{snapshot.root.path}-elsewhere")
    export_snapshot(repartitioned_gold, other_snapshot, rows_per_file)

    for table, df, expected_files in zip(
        (GOLD_DAILY, GOLD_MONTHLY), (gold.daily, gold.monthly), baseline_files
    ):
        files = list_table_files(other_snapshot, table)
        assert [file.read_bytes() for file in files] == [
            file.read_bytes() for file in expected_files
        ]
        rows_by_file = [pq.ParquetFile(file).read().to_pylist() for file in files]
        assert max(map(len, rows_by_file)) <= rows_per_file
        assert [
            tuple(row.values()) for file_rows in rows_by_file for row in file_rows
        ] == collect_sorted_rows(df)


def test_export_is_deterministic_across_processes(spark, built, snapshot):
    export_snapshot(built.gold(), snapshot)
    other_snapshot = Snapshot(spark, f"{snapshot.root.path} 100% elsewhere")
    command = [
        "-m",
        "ratehouse",
        "export",
        "--warehouse",
        built.root.path,
        "--snapshot",
        other_snapshot.root.path,
    ]
    subprocess.run(
        [sys.executable, *command],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )
    assert read_snapshot_files(other_snapshot) == read_snapshot_files(snapshot)


def test_export_rewrites_only_changed_months_and_removes_stale_rows(built, snapshot):
    gold = built.gold()
    export_snapshot(gold, snapshot)
    january_mtime = list_table_files(snapshot, GOLD_DAILY)[0].stat().st_mtime_ns

    in_february = F.month("rate_date") == 2
    corrected_df = gold.daily.withColumn("volatility_20d", F.when(in_february, 0.5))
    updated_gold = GoldTables(
        gold.source, corrected_df, gold.monthly.filter(F.month("month") == 2)
    )
    assert export_snapshot(updated_gold, snapshot) == {
        "gold_daily": 20,
        "gold_monthly": 5,
    }

    assert list_table_files(snapshot, GOLD_DAILY)[0].stat().st_mtime_ns == january_mtime
    assert_same_rows(
        pq.read_table(f"{snapshot.root.path}/gold_daily"), updated_gold.daily
    )
    assert_same_rows(
        pq.read_table(f"{snapshot.root.path}/gold_monthly"), updated_gold.monthly
    )


def test_empty_export_reads_back_empty_even_after_interrupted_export(built, snapshot):
    gold = built.gold()
    empty_gold = GoldTables(gold.source, gold.daily.limit(0), gold.monthly.limit(0))
    export_snapshot(empty_gold, snapshot)
    assert_same_rows(
        pq.read_table(f"{snapshot.root.path}/gold_daily"), empty_gold.daily
    )

    with patch.object(
        PublishedTable, "_files", side_effect=[set(), SimulatedCrashError]
    ), pytest.raises(SimulatedCrashError):
        publish._export_table(snapshot.daily, gold.daily, 1000)
    assert snapshot.gold().daily.count() == 20
    export_snapshot(empty_gold, snapshot)
    assert snapshot.gold().daily.isEmpty()


def test_open_gold_falls_back_to_snapshot_only_when_warehouse_is_missing(
    spark, built, warehouse, snapshot
):
    with pytest.raises(NoGoldError, match="no snapshot"):
        open_gold(spark, warehouse.root.path, snapshot.root.path)
    export_snapshot(built.gold(), snapshot)

    warehouse_gold, snapshot_gold = (
        open_gold(spark, store.root.path, snapshot.root.path)
        for store in (built, warehouse)
    )
    assert (warehouse_gold.source, snapshot_gold.source) == ("warehouse", "published")
    assert (
        snapshot_gold.dashboard_daily().collect()
        == warehouse_gold.dashboard_daily().collect()
    )
    assert (
        snapshot_gold.dashboard_monthly().collect()
        == warehouse_gold.dashboard_monthly().collect()
    )

    warehouse.bronze.create()
    with pytest.raises(NoGoldError, match="no gold tables"):
        open_gold(spark, warehouse.root.path, snapshot.root.path)


def test_dashboard_refresh_replaces_all_chart_tables_and_reports_empty_tables(
    spark, built, tmp_path
):
    gold = built.gold()
    output_store = TableStore(spark, str(tmp_path))

    summary_df = refresh_dashboard(gold, output_store).filter("period = 'All'")
    assert collect_sorted_rows(summary_df, "frame", "n_rows") == [
        ("index", 20),
        ("rates", 20),
        ("volatility", 0),
    ]

    empty_summary_df = refresh_dashboard(
        GoldTables(gold.source, gold.daily.limit(0), gold.monthly), output_store
    )
    assert (
        collect_sorted_rows(empty_summary_df.drop("period", "frame"))
        == [(0, 0, 0, None, None)] * 12
    )
    assert output_store.latest().read(CHART_FRAMES).isEmpty()


def test_sql_accepts_read_only_queries(built):
    sql = "WITH d AS (SELECT count(*) AS n FROM gold_daily) SELECT n, '{;}' AS braces FROM d -- remark\n;"
    assert collect_sorted_rows(built.gold().sql(sql)) == [(20, "{;}")]
    assert collect_sorted_rows(
        built.gold().sql("SELECT '; -- reflect'; -- it's done")
    ) == [("; -- reflect",)]


@pytest.mark.parametrize(
    "text",
    [
        "DROP TABLE gold_daily",
        "DELETE FROM gold_daily",
        "WITH d AS (SELECT * FROM gold_daily) INSERT INTO gold_daily SELECT * FROM d",
        "FROM gold_daily INSERT OVERWRITE DIRECTORY 'elsewhere' USING parquet SELECT *",
        "SELECT 1); DROP TABLE gold_daily; (SELECT 1",
        "SELECT TRANSFORM(currency) USING 'cat' FROM gold_daily",
        "SELECT reflect('java.lang.Math', 'abs', 1)",
        "SELECT (SELECT try_reflect('java.lang.Math', 'abs', 1))",
        "SELECT IDENTIFIER('java_' || 'method')('java.lang.Math', 'abs', 1)",
    ],
)
def test_sql_rejects_writes_and_code_execution(built, text):
    with pytest.raises(NotAQueryError):
        built.gold().sql(text)
