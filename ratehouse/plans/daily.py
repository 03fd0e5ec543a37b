"""The weekday job, for a scheduler to start once the provider has published."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame

from ratehouse.plans import build
from ratehouse.plans.build import BuildRefusedError, BuildReport
from ratehouse.plans.ingest import IngestReport, ingest
from ratehouse.settings import DEFAULTS, Settings
from ratehouse.sources.landing import LandingFolder
from ratehouse.sources.lock import writer_lock
from ratehouse.sources.scratch import scratch_scope
from ratehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class DailyReport:
    ingest: IngestReport
    build: BuildReport


def daily_run(
    provider: DataFrame,
    tracked: DataFrame,
    landing: LandingFolder,
    warehouse: Warehouse,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> DailyReport:
    """Ingest up to the run's day, check freshness, then build; each only if the one before passed.

    The tables come out as from a full rebuild, but earlier bronze is not read again. Raises
    ``BuildRefusedError`` for stale or faulty data, and ``ConcurrentWriteError`` if another run holds
    the warehouse.
    """
    today, bronze = run_at.date(), warehouse.bronze

    def attempt(step: Callable[..., Result], *arguments: object) -> Result:
        """Try a step twice. A refusal of the data is final, as a second look would find the same."""
        try:
            return step(*arguments)
        except BuildRefusedError:
            raise
        except Exception:
            log.exception("%s failed and will be tried once more", step.__name__)
        time.sleep(settings.retry_delay_seconds)
        return step(*arguments)

    with writer_lock(warehouse.root), scratch_scope(warehouse.spark):
        ingested = attempt(
            ingest, provider, tracked, landing, bronze, run_at, settings, today
        )
        freshness = attempt(
            build.require_fresh, bronze.high_water_mark(), run_at, settings
        )
        attempt(build.update_silver, warehouse)
        built = attempt(build.publish_checked, warehouse, today, settings, freshness)
    return DailyReport(ingested, built)
