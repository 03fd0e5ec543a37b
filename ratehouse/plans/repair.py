"""Warehouse maintenance: backfill currencies, replace bad loads, compact files, find reclaimable storage."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.operators import changes
from ratehouse.operators.extract import tracked_codes
from ratehouse.operators.silver import (
    drop_unparseable,
    newest_copies,
    parse_rate_records,
)
from ratehouse.plans.build import loads_in_silver, record_loads, update_silver
from ratehouse.plans.ingest import ingest_from, load_new_files
from ratehouse.plans.upsert import Lineage, compare_silver
from ratehouse.schemas import GOLD_DAILY, GOLD_MONTHLY, RATE_KEY, SILVER
from ratehouse.settings import FIRST_DATE
from ratehouse.sources.landing import LandingFolder
from ratehouse.sources.lock import writer_lock
from ratehouse.sources.scratch import materialize
from ratehouse.sources.store import TableStore
from ratehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 << 20


@dataclass(frozen=True)
class CompactionReport:
    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


def backfill(
    provider: DataFrame,
    tracked: DataFrame,
    landing: LandingFolder,
    warehouse: Warehouse,
    run_at: datetime,
    start: date = FIRST_DATE,
) -> DataFrame:
    """Ingest all rates from ``start``, update silver, and return change counts per tracked currency.

    Run this once for a newly tracked currency, since the daily run looks back only a few days.
    """
    old_version = warehouse.latest()
    old_silver_df = warehouse.silver()
    report = ingest_from(provider, tracked, landing, warehouse.bronze, run_at, start)
    new_version = update_silver(warehouse)

    loaded_df = warehouse.bronze.rows(report.load.load_ids)
    # Every fetched row has a tracked code, so a null read from a raw file can only be the empty string.
    fetched_df = loaded_df.filter(
        F.col("_source_file").startswith(report.delivery.stem)
    ).fillna("", ["currency"])
    dfs_by_metric = {
        "rows_fetched": fetched_df,
        "days_before": old_silver_df,
        "days_after": warehouse.silver(),
    }
    count_dfs = [
        df.groupBy("currency").agg(F.count("*").alias(name))
        for name, df in dfs_by_metric.items()
    ]
    result_df = tracked_codes(tracked).select("currency")
    for count_df in (
        *count_dfs,
        changes.count_changes_per_currency(compare_silver(old_version, new_version)),
    ):
        result_df = result_df.join(count_df, "currency", "left")
    return result_df.fillna(0)


def remove_loads(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Delete the rows of each ``file_name`` from bronze and silver, and return the rates that changed.

    If a run fails between the two deletes, the next finds silver out of sync with bronze and rebuilds it.
    A file left in the landing folder is reloaded by the next run, so correct or remove it.
    """
    old_version = warehouse.latest()
    in_sync = loads_in_silver(old_version) == warehouse.bronze.load_ids()
    log.info("removed %d rows from bronze", warehouse.bronze.remove(files_df))
    if in_sync:
        return changes.classify_removal_effects(
            _remove_from_silver(files_df, warehouse)
        )
    return changes.classify_removal_effects(
        compare_silver(old_version, update_silver(warehouse))
    )


def reload_files(
    files_df: DataFrame, landing: LandingFolder, warehouse: Warehouse, run_at: datetime
) -> DataFrame:
    """Delete the rows of each ``file_name`` from bronze, load all pending files, and update silver.

    Returns counts for each requested or loaded file: rows removed, rows added, silver rows now sourced
    from it, and how many of those changed. An interrupted reload is safe to rerun.
    """
    bronze = warehouse.bronze
    old_silver_df = warehouse.silver()
    file_names_df = files_df.select("file_name").distinct()
    removed_by_file = file_names_df.join(bronze.ledger(), "file_name", "left").groupBy(
        "file_name"
    )
    bronze.remove(file_names_df)
    load_ids = load_new_files(landing, bronze, run_at).load_ids
    update_silver(warehouse)

    added_df = bronze.ledger().filter(F.col("load_id").isin(list(load_ids)))
    is_removed = F.col("rows_removed") > 0
    is_added = F.col("rows_added") > 0
    status = (
        F.when(is_removed & is_added, "reloaded")
        .when(is_removed, "removed")
        .when(is_added, "loaded")
        .otherwise("absent")
    )
    return (
        removed_by_file.agg(F.sum("n_rows").alias("rows_removed"))
        .join(
            added_df.select("file_name", F.col("n_rows").alias("rows_added")),
            "file_name",
            "full",
        )
        .join(
            changes.count_changes_per_file(
                changes.join_versions(old_silver_df, warehouse.silver())
            ),
            "file_name",
            "left",
        )
        .fillna(0)
        .select(
            "file_name",
            status.alias("status"),
            "rows_removed",
            "rows_added",
            "n_in_silver",
            "n_changed",
        )
    )


def compact_bronze(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionReport:
    """Compact bronze's small data files in a single commit while holding the warehouse lock.

    ``obsolete_folders`` then lists the replaced files. Silver stays valid if it included all merged loads.
    """
    bronze = warehouse.bronze
    with writer_lock(warehouse.root):
        counts_before = bronze.data_files().count(), bronze.rows().count()
        load_id_map = bronze.compact(target_file_bytes)
        txn = warehouse.latest().draft()
        processed_ids = loads_in_silver(txn) or set()
        if load_id_map and load_id_map.keys() <= processed_ids:
            record_loads(
                txn, {load_id_map.get(load_id, load_id) for load_id in processed_ids}
            )
            txn.commit()
        report = CompactionReport(
            *counts_before, bronze.data_files().count(), bronze.rows().count()
        )
    log.info("%s", report)
    return report


def obsolete_folders(store: TableStore, keep: int) -> list[str]:
    """List the folders not needed by the latest ``keep`` versions or by the next build.

    Jobs never delete an earlier run's output, since only an operator knows whether it still has readers.
    """
    latest = store.latest()
    retained_versions = {
        *range(max(latest.number - keep + 1, 1), latest.number),
        latest.number,
    }
    retained_versions |= {
        Lineage.of(latest, table).silver_version for table in (GOLD_DAILY, GOLD_MONTHLY)
    }
    historical_paths, retained_paths = (
        {
            path
            for number in version_numbers
            for path in store.version(number).own_folders()
        }
        for version_numbers in (range(1, latest.number), retained_versions)
    )
    return [
        folder.path
        for path in sorted(historical_paths - retained_paths)
        if (folder := store.root / path).exists()
    ]


def _remove_from_silver(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the files' silver rows with the latest remaining bronze records; return old and new rows."""
    txn = warehouse.latest().draft()
    source_files_df = files_df.select(F.col("file_name").alias("source_file"))
    removed_df = materialize(
        txn.read(SILVER).join(source_files_df, "source_file", "left_semi"), "withdrawn"
    )

    joined_df = changes.join_versions(
        removed_df, newest_copies(parse_rate_records(warehouse.bronze.rows()))
    )
    replacements_df = joined_df.filter(F.isnotnull("old") & F.isnotnull("new")).select(
        *RATE_KEY, "new.*"
    )
    replacements_df = materialize(replacements_df, "successors")

    months = txn.keys_touched(SILVER, removed_df)
    retained_df = txn.read(SILVER, months).join(
        source_files_df, "source_file", "left_anti"
    )
    txn.replace(SILVER, retained_df.unionByName(replacements_df), months)
    record_loads(txn, warehouse.bronze.load_ids())
    txn.commit()
    return changes.join_versions(
        drop_unparseable(removed_df), drop_unparseable(replacements_df)
    )
