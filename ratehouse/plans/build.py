"""Build silver and gold from bronze using the write-audit-publish pattern.

Each step processes only what changed since its last run. After a silver rebuild that is the whole
table; after a daily load it is one or two monthly partitions, regardless of history length.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from ratehouse.operators import checks
from ratehouse.operators.extract import high_water_mark
from ratehouse.operators.gold import gold_daily, gold_monthly
from ratehouse.operators.silver import (
    drop_unparseable,
    newest_copies,
    parse_rate_records,
)
from ratehouse.plans.concurrency import run_concurrently
from ratehouse.plans.ingest import load_new_files
from ratehouse.plans.upsert import (
    Lineage,
    draft_silver_merge,
    restate_gold_monthly,
    find_stale_months,
    update_gold_daily,
)
from ratehouse.schemas import GOLD_DAILY, GOLD_MONTHLY, SILVER
from ratehouse.settings import DEFAULTS, Settings
from ratehouse.sources.landing import LandingFolder
from ratehouse.sources.sizing import tasks_to_sort
from ratehouse.sources.store import Transaction, TableStore, Version
from ratehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOG_LEVELS = {"pass": logging.INFO, "warn": logging.WARNING}
_LOADS_NOTE = "loads_in_silver"


@dataclass(frozen=True)
class CheckResult:
    table_name: str
    check: str
    column_name: str
    n_rows: int
    n_violations: int
    status: str


@dataclass(frozen=True)
class BuildReport:
    """The result of a build. ``outcome`` is ``published``, ``failed_checks`` or ``stale``."""

    outcome: str
    freshness: str | None = None
    checks: tuple[CheckResult, ...] = ()

    def violations(self, check: str, column_name: str) -> int | None:
        """Return the number of rows that violated a check, or None if the check did not run."""
        counts = [
            r.n_violations
            for r in self.checks
            if (r.check, r.column_name) == (check, column_name)
        ]
        return sum(counts) if counts else None


class BuildRefusedError(RuntimeError):
    """The data is stale or failed a quality check. Readers still see the last published gold tables."""

    def __init__(self, report: BuildReport) -> None:
        failures = [
            f"{r.check} on {r.table_name}.{r.column_name}: {r.n_violations} violations"
            for r in report.checks
            if r.status == "fail"
        ]
        super().__init__("; ".join(failures) or "the newest rate in bronze is too old")
        self.report = report


def require_fresh(
    mark: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> str:
    """Check a high-water mark's freshness: return ``pass`` or ``warn``, or raise ``BuildRefusedError``."""
    result = checks.freshness(
        mark, [as_of], settings.warn_after_days, settings.error_after_days
    ).first()
    level = _LOG_LEVELS.get(result.status, logging.ERROR)
    log.log(
        level,
        "freshness: %s, the newest rate is of %s",
        result.status,
        result.newest_date,
    )
    if result.status == "error":
        raise BuildRefusedError(BuildReport("stale", result.status))
    return result.status


def replace_silver(bronze_df: DataFrame, warehouse: Warehouse) -> Version:
    """Rebuild the silver table from the given bronze rows."""
    txn = warehouse.latest().draft()
    txn.replace(SILVER, newest_copies(parse_rate_records(bronze_df)))
    txn.notes.pop(_LOADS_NOTE, None)
    return txn.commit()


def update_silver(warehouse: Warehouse, rebuild: bool = False) -> Version:
    """Sync the silver table with the warehouse's bronze table.

    Reads only unprocessed loads. Does a full rebuild on request, or if silver has loads not in bronze.
    """
    version = warehouse.latest()
    load_ids = warehouse.bronze.load_ids()
    processed_ids = None if rebuild else loads_in_silver(version)
    if processed_ids == load_ids:
        return version
    txn = version.draft()
    if processed_ids and processed_ids < load_ids:
        draft_silver_merge(txn, warehouse.bronze.rows(load_ids - processed_ids))
    else:
        txn.replace(
            SILVER, newest_copies(parse_rate_records(warehouse.bronze.rows(load_ids)))
        )
    record_loads(txn, load_ids)
    return txn.commit()


def loads_in_silver(version: Version) -> set[str] | None:
    """Return the bronze load IDs that silver was built from, or None if it was built from other rows."""
    return set(version.notes[_LOADS_NOTE]) if _LOADS_NOTE in version.notes else None


def record_loads(txn: Transaction, load_ids: Collection[str]) -> None:
    txn.notes[_LOADS_NOTE] = sorted(load_ids)


def replace_gold(
    rates_df: DataFrame, store: TableStore, settings: Settings = DEFAULTS
) -> Version:
    """Rebuild both gold tables from validated rates, in a store that has no silver table.

    The rates are read once. Large inputs are repartitioned by currency and each task writes its own
    monthly files, since repartitioning the wide rows by month would shuffle more than all other steps.
    """
    txn = store.latest().draft()
    daily_table = GOLD_DAILY
    if n_tasks := tasks_to_sort(rates_df):
        rates_df = rates_df.repartition(n_tasks, "currency")
        daily_table = replace(GOLD_DAILY, grouped=True)
    txn.replace(
        daily_table,
        gold_daily(rates_df, settings.volatility_window, settings.days_per_year),
    )
    txn.replace(GOLD_MONTHLY, gold_monthly(txn.read(GOLD_DAILY)))
    return txn.commit()


def publish_checked(
    warehouse: Warehouse,
    today: date,
    settings: Settings = DEFAULTS,
    freshness: str | None = None,
) -> BuildReport:
    """Validate silver and update gold from it, or raise ``BuildRefusedError``.

    The checks cover all months written since they last passed, so a failure blocks every build until
    it is fixed. Silver stays committed either way, so the violating rows can be inspected.
    """
    version = warehouse.latest()
    silver_df = drop_unparseable(
        version.read(SILVER, find_stale_months(version, SILVER, today))
    )
    results = _enforce_quality_checks(
        checks.audit_silver(silver_df, today), (), freshness
    )

    txn = _build_gold_draft(version, today, settings)
    Lineage(version.number, today).record(txn, SILVER)
    staged_dfs = (
        txn.read(t, txn.keys_changed_since(version, t))
        for t in (GOLD_DAILY, GOLD_MONTHLY)
    )
    results = _enforce_quality_checks(
        checks.audit_gold(*staged_dfs, settings.extreme_move), results, freshness
    )
    txn.commit()
    return BuildReport("published", freshness, results)


def publish_lenient(
    warehouse: Warehouse, today: date, settings: Settings = DEFAULTS
) -> Version:
    """Update gold from silver, excluding rates that would fail a quality check.

    Use this when one bad feed must not block all other currencies.
    """
    return _build_gold_draft(warehouse.latest(), today, settings).commit()


def gated_build(
    bronze_df: DataFrame,
    warehouse: Warehouse,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> BuildReport:
    """Check the bronze rows' freshness, rebuild silver from them, and publish gold if no check fails."""
    freshness = require_fresh(high_water_mark(bronze_df), run_at, settings)
    replace_silver(bronze_df, warehouse)
    return publish_checked(warehouse, run_at.date(), settings, freshness)


def rebuild_from_raw_files(
    landing: LandingFolder,
    warehouse: Warehouse,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> BuildReport:
    """Bootstrap or recover a warehouse from the retained raw files, skipping the freshness check."""
    load_new_files(landing, warehouse.bronze, run_at)
    update_silver(warehouse)
    return publish_checked(warehouse, run_at.date(), settings)


def _build_gold_draft(version: Version, today: date, settings: Settings) -> Transaction:
    txn = version.draft()
    run_concurrently(
        version.store.spark,
        partial(update_gold_daily, txn, today, settings),
        partial(restate_gold_monthly, txn, today),
    )
    return txn


def _enforce_quality_checks(
    audit_df: DataFrame, prior_results: tuple[CheckResult, ...], freshness: str | None
) -> tuple[CheckResult, ...]:
    results = tuple(CheckResult(**row.asDict()) for row in audit_df.collect())
    for result in results:
        log.log(_LOG_LEVELS.get(result.status, logging.ERROR), "%s", result)
    if any(result.status == "fail" for result in results):
        raise BuildRefusedError(
            BuildReport("failed_checks", freshness, prior_results + results)
        )
    return prior_results + results
