"""Ingest rates: extract from the provider to the landing folder, then load into bronze."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.operators.extract import next_start, select_series
from ratehouse.settings import DEFAULTS, Settings
from ratehouse.sources.bronze import Bronze
from ratehouse.sources.landing import Delivery, LandingFolder

log = logging.getLogger(__name__)

# Commit a large backlog in batches, so an interrupted run loses at most one batch.
FILES_PER_LOAD = 10_000


@dataclass(frozen=True)
class LoadReport:
    """``unusable_files`` are missing a header or a required column; they stay in the landing folder."""

    load_ids: tuple[str, ...]
    rows_added: int
    total_rows: int
    unusable_files: tuple[str, ...]


@dataclass(frozen=True)
class IngestReport:
    start: date
    delivery: Delivery
    load: LoadReport


def extract_to_landing(
    provider: DataFrame,
    tracked: DataFrame,
    landing: LandingFolder,
    run_at: datetime,
    start: date,
    end: date | None = None,
) -> Delivery:
    """Land the tracked currencies' raw rates from ``start`` onward. An empty extract is not an error."""
    delivery = landing.land(select_series(provider, tracked, start, end), run_at)
    log.info(
        "saved %d rows from %s on in %d files",
        delivery.n_rows,
        start,
        len(delivery.file_names),
    )
    if delivery.n_rewritten:
        log.warning(
            "line breaks in %d rows were saved as their Unicode symbols",
            delivery.n_rewritten,
        )
    return delivery


def load_new_files(
    landing: LandingFolder,
    bronze: Bronze,
    loaded_at: datetime,
    candidates: DataFrame | None = None,
    files_per_load: int = FILES_PER_LOAD,
) -> LoadReport:
    """Append the landed files whose names are not yet in the bronze ledger. Idempotent.

    ``candidates`` holds the ``file_name`` values to consider and defaults to the whole landing folder.
    Only the names of new files are collected to the driver, and only those files are opened.
    """
    base_version = bronze.create().number
    candidates_df = landing.listing() if candidates is None else candidates
    deliveries_df = candidates_df.filter(landing.is_delivery(F.col("file_name")))
    pending_df = deliveries_df.join(bronze.ledger(), "file_name", "left_anti")
    # Load in file name order, so a resumed load cannot let an older file supersede a newer one.
    sorted_names = (
        row.file_name for row in pending_df.orderBy("file_name").toLocalIterator()
    )

    reader = landing.reader()
    load_ids, invalid_files = [], []
    for file_names in batched(sorted_names, files_per_load):
        raw_batch = reader.read(file_names)
        valid_files = {
            row.file_name for row in raw_batch.headers.filter("complete").collect()
        }
        invalid_files += [name for name in file_names if name not in valid_files]
        if valid_files:
            load_ids.append(
                bronze.append(
                    raw_batch.records, loaded_at, after=base_version + len(load_ids)
                )
            )
    for name in invalid_files:
        log.warning("%s lacks a needed column and was not loaded", name)

    rows_added_expr = F.sum(F.when(F.col("load_id").isin(load_ids), F.col("n_rows")))
    rows_added, total_rows = (
        n or 0 for n in bronze.ledger().agg(rows_added_expr, F.sum("n_rows")).first()
    )
    log.info("added %d rows to bronze, which now has %d", rows_added, total_rows)
    return LoadReport(tuple(load_ids), rows_added, total_rows, tuple(invalid_files))


def ingest(
    provider: DataFrame,
    tracked: DataFrame,
    landing: LandingFolder,
    bronze: Bronze,
    run_at: datetime,
    settings: Settings = DEFAULTS,
    end: date | None = None,
) -> IngestReport:
    """Extract from the high-water mark minus the lookback window, then load all pending files.

    The load runs even after an empty extract, to pick up files landed by an interrupted run.
    """
    start_expr = next_start(
        F.col("newest_date"), settings.first_date, settings.lookback_days
    )
    start = bronze.high_water_mark().select(start_expr).first()[0]
    delivery = extract_to_landing(provider, tracked, landing, run_at, start, end)
    return IngestReport(start, delivery, load_new_files(landing, bronze, run_at))


def ingest_from(
    provider: DataFrame,
    tracked: DataFrame,
    landing: LandingFolder,
    bronze: Bronze,
    run_at: datetime,
    start: date,
) -> IngestReport:
    """Ingest from ``start``, ignoring the high-water mark, with a load timestamp later than any in bronze."""
    last_loaded_at = bronze.last_loaded_at()
    loaded_at = (
        max(run_at, last_loaded_at + timedelta(microseconds=1))
        if last_loaded_at
        else run_at
    )
    delivery = extract_to_landing(provider, tracked, landing, run_at, start)
    return IngestReport(start, delivery, load_new_files(landing, bronze, loaded_at))
