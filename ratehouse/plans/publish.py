"""Publish gold to downstream consumers: the Parquet snapshot and the dashboard's chart tables."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.clock import date_literal, start_of_month
from ratehouse.operators.changes import diff_published_rates
from ratehouse.operators.dashboard import (
    PERIODS,
    in_period,
    rebased_grid,
    volatility_percent,
)
from ratehouse.operators.ordering import with_position
from ratehouse.plans.concurrency import run_concurrently
from ratehouse.schemas import GOLD_DAILY, GOLD_MONTHLY, Table
from ratehouse.sources.scratch import create_local_df, materialize
from ratehouse.sources.snapshot import PublishedTable
from ratehouse.sources.store import TableStore
from ratehouse.sources.warehouse import GoldTables, Snapshot

log = logging.getLogger(__name__)

# A task holds one file's rows in memory, at about 60 bytes per row.
ROWS_PER_FILE = 2_000_000

CHART_FRAMES = Table(
    "chart_frames",
    {
        "period": "string",
        "frame": "string",
        "rate_date": "date",
        "currency": "string",
        "value": "double",
    },
    partition="concat(frame, '-', replace(lower(period), ' ', '-'))",
    grouped=True,
)

# Per-chart transforms from a period's gold daily rows to (rate_date, currency, value).
FRAMES = {
    "rates": lambda daily_df: daily_df.select("rate_date", "currency", "units_per_eur"),
    "index": rebased_grid,
    "volatility": volatility_percent,
}


def export_snapshot(
    gold: GoldTables, snapshot: Snapshot, rows_per_file: int = ROWS_PER_FILE
) -> dict[str, int]:
    """Overwrite the snapshot with both gold tables, sorted on all columns, and return their row counts.

    The output files are deterministic. Months unchanged since the last export are skipped, and an
    interrupted export is safe to rerun.
    """
    n_daily, n_monthly = run_concurrently(
        snapshot.root.spark,
        partial(_export_table, snapshot.daily, gold.daily, rows_per_file),
        partial(_export_table, snapshot.monthly, gold.monthly, rows_per_file),
    )
    return {GOLD_DAILY.name: n_daily, GOLD_MONTHLY.name: n_monthly}


def republish_snapshot(gold: GoldTables, snapshot: Snapshot) -> DataFrame:
    """Overwrite an existing snapshot and return each rate's value before and after."""

    def read_published_rates() -> DataFrame:
        tables = snapshot.gold()
        daily_df = tables.daily.select(
            F.lit(GOLD_DAILY.name), "currency", "rate_date", "units_per_eur"
        )
        monthly_df = tables.monthly.select(
            F.lit(GOLD_MONTHLY.name), "currency", "month", "avg_rate"
        )
        return daily_df.union(monthly_df).toDF(
            "table_name", "currency", "row_date", "units_per_eur"
        )

    before_df = materialize(read_published_rates(), "published")
    export_snapshot(gold, snapshot)
    return diff_published_rates(before_df, read_published_rates())


def refresh_dashboard(gold: GoldTables, output_store: TableStore) -> DataFrame:
    """Atomically replace the chart tables for all periods and return summary statistics for each."""
    latest_date = date_literal(
        gold.daily.agg(F.max("rate_date")).first()[0] or date.max
    )
    chart_dfs = [
        transform(gold.daily.filter(in_period(period, latest_date)))
        .toDF("rate_date", "currency", "value")
        .withColumns({"period": F.lit(period), "frame": F.lit(frame)})
        for period in PERIODS
        for frame, transform in FRAMES.items()
    ]
    published_df = output_store.publish(
        CHART_FRAMES, reduce(DataFrame.unionByName, chart_dfs)
    )

    summary_df = published_df.groupBy("period", "frame").agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
        F.count_distinct("currency").alias("n_currencies"),
        F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"),
    )
    chart_keys = [(period, frame) for period in PERIODS for frame in FRAMES]
    expected_df = create_local_df(
        output_store.spark, chart_keys, "period string, frame string"
    )
    return expected_df.join(summary_df, ["period", "frame"], "left").fillna(0)


def _export_table(
    published: PublishedTable, rows: DataFrame, rows_per_file: int
) -> int:
    """Write the months of a gold table whose digest has changed, and return the table's total row count."""
    table = published.table
    date_col = next(iter(table.columns))
    month_stats = (
        rows.groupBy(date_col)
        .agg(
            F.count("*").alias("n"),
            F.bit_xor(F.xxhash64(*table.columns)).alias("digest"),
        )
        .groupBy(start_of_month(F.col(date_col)).cast("string").alias("month"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.max("n").alias("per_day"),
            F.bit_xor("digest").alias("digest"),
        )
        .collect()
    )
    # Round down to a power of two, so file boundaries don't shift every time a currency is added.
    max_days_per_file = rows_per_file // max(
        (row.per_day for row in month_stats), default=1
    )
    days_per_file = min((1 << max_days_per_file.bit_length()) // 2, 32)
    digests = {
        row.month: f"{row.n_rows}:{row.digest}:{days_per_file}:{rows_per_file}"
        for row in month_stats
    }
    changed_months = sorted(
        {month for month, _ in digests.items() ^ published.digests().items()}
    )

    changed_df = rows.filter(
        start_of_month(F.col(date_col)).isin(
            [F.lit(month).cast("date") for month in changed_months]
        )
    )
    published.replace(
        _assign_output_files(changed_df, date_col, days_per_file, rows_per_file),
        changed_months,
        digests,
    )

    n_rows = sum(row.n_rows for row in month_stats)
    log.info(
        "the snapshot has %d rows of %s; %d months changed",
        n_rows,
        table.name,
        len(changed_months),
    )
    return n_rows


def _assign_output_files(
    rows: DataFrame, date_col: str, days_per_file: int, rows_per_file: int
) -> DataFrame:
    """Add a ``file`` key in (date, currency) order. Each file covers days within a month, or part of a day."""
    if days_per_file:
        offset = F.floor((F.dayofmonth(date_col) - 1) / days_per_file) * days_per_file
        return rows.withColumn(
            "file", F.date_add(start_of_month(F.col(date_col)), offset.cast("int"))
        )
    currencies_df = with_position(
        rows.select("currency").distinct(), [F.col("currency")]
    )
    part_number = F.lpad(
        F.floor((F.col("position") - 1) / rows_per_file).cast("string"), 8, "0"
    )
    return rows.join(currencies_df, "currency").withColumn(
        "file", F.concat_ws("-", date_col, part_number)
    )
