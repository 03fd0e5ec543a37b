"""CLI command handlers. Their docstrings are used as the help text."""

from __future__ import annotations

from ratehouse.cli.call import Call
from ratehouse.cli.reports import REPORTS
from ratehouse.operators import lineage, revisions
from ratehouse.plans import build as building
from ratehouse.plans import ingest as ingestion
from ratehouse.plans import publish, repair
from ratehouse.plans.daily import daily_run
from ratehouse.schemas import BRONZE, PAYMENTS, QUARANTINE, RATE_HISTORY
from ratehouse.sources.warehouse import Snapshot
from ratehouse.streaming import deliveries, payments, rates
from ratehouse.streaming.landing import start_bronze_ingestion
from ratehouse.streaming.runner import read_parquet_stream, initialize_store

STREAMS = ("silver", "monthly", "board", "alerts", "loads", "spells", "payments")


def daily(call: Call) -> None:
    """Run the weekday job: ingest, check freshness, then build and validate silver and gold."""
    daily_run(
        call.provider,
        call.tracked,
        call.landing,
        call.warehouse,
        call.now(),
        call.settings,
    )


def extract(call: Call) -> None:
    """Extract the provider's rates from the start date onward to raw CSV files."""
    ingestion.extract_to_landing(
        call.provider, call.tracked, call.landing, call.now(), call.start
    )


def load(call: Call) -> None:
    """Append new raw files to bronze, skipping those already loaded."""
    ingestion.load_new_files(call.landing, call.warehouse.bronze, call.now())


def ingest(call: Call) -> None:
    """Fetch rates from the high-water mark with a short lookback, then load all pending files."""
    bronze = call.warehouse.bronze
    ingestion.ingest(
        call.provider, call.tracked, call.landing, bronze, call.now(), call.settings
    )


def freshness(call: Call) -> None:
    """Check the freshness of the latest rate in bronze; fail if it is stale."""
    print(
        building.require_fresh(
            call.warehouse.bronze.high_water_mark(), call.now(), call.settings
        )
    )


def build(call: Call) -> None:
    """Update silver from bronze, validate it, and publish gold."""
    building.update_silver(call.warehouse, rebuild=call.arguments.full)
    publish_gold = (
        building.publish_lenient if call.arguments.lenient else building.publish_checked
    )
    publish_gold(call.warehouse, call.today(), call.settings)


def export(call: Call) -> None:
    """Overwrite the snapshot with sorted Parquet copies of both gold tables."""
    publish.export_snapshot(
        call.warehouse.gold(), Snapshot(call.spark, call.path("snapshot"))
    )


def dashboard(call: Call) -> None:
    """Write the chart tables for every period from the warehouse, falling back to the snapshot."""
    publish.refresh_dashboard(call.gold, call.output).orderBy("period", "frame").show()


def sql(call: Call) -> None:
    """Run a read-only query on the warehouse's gold tables, falling back to the snapshot."""
    call.hand_over(call.gold.sql(call.arguments.text))


def report(call: Call) -> None:
    """Run a dashboard, data quality, currency conversion or risk report."""
    call.hand_over(REPORTS[call.arguments.name](call))


def quarantine(call: Call) -> None:
    """Quarantine bronze rows that cleaning drops or that would fail a check, with the rejection reason."""
    call.warehouse.publish(
        QUARANTINE, lineage.find_rejected_rows(call.bronze, call.today())
    )


def history(call: Call) -> None:
    """Store every version of each rate with its validity interval."""
    call.warehouse.publish(RATE_HISTORY, revisions.revision_history(call.bronze))


def backfill(call: Call) -> None:
    """Refetch the full history, e.g. after adding currencies, and report what was added to silver."""
    added_df = repair.backfill(
        call.provider,
        call.tracked,
        call.landing,
        call.warehouse,
        call.now(),
        call.start,
    )
    call.hand_over(added_df)


def remove(call: Call) -> None:
    """Remove bad files from bronze and silver. Move them out of the landing folder or they will be reloaded."""
    call.hand_over(repair.remove_loads(call.files, call.warehouse))


def reload(call: Call) -> None:
    """Replace loaded files with corrected files of the same name from the landing folder."""
    call.hand_over(
        repair.reload_files(call.files, call.landing, call.warehouse, call.now())
    )


def compact(call: Call) -> None:
    """Compact the small data files that daily loads create in bronze."""
    print(repair.compact_bronze(call.warehouse, call.arguments.file_mb << 20))


def adopt(call: Call) -> None:
    """Register an existing Parquet table of bronze rows in the warehouse without copying it."""
    call.warehouse.bronze.adopt(call.path("source"))


def rebuild(call: Call) -> None:
    """Bootstrap or recover a warehouse using only the raw files."""
    building.rebuild_from_raw_files(
        call.landing, call.warehouse, call.now(), call.settings
    )


def obsolete(call: Call) -> None:
    """List folders referenced only by old versions, for an operator to delete."""
    for store in (call.warehouse, call.warehouse.bronze.store):
        for path in repair.obsolete_folders(store, call.arguments.keep):
            print(path)


def watch(call: Call) -> None:
    """Append raw files to bronze as they land."""
    bronze = call.warehouse.bronze
    start_bronze_ingestion(
        call.landing, bronze, call.arguments.every, clock=call.now
    ).awaitTermination()


def stream(call: Call) -> None:
    """Incrementally update a table from streaming bronze rows, or from payments and the warehouse's rates."""
    table = call.arguments.table
    interval = call.arguments.every
    store = call.output
    stream_df = read_parquet_stream(
        call.spark, PAYMENTS if table == "payments" else BRONZE, call.path("source")
    )
    initialize_store(store, call.arguments.buckets)
    match table:
        case "silver":
            query = rates.maintain_silver(stream_df, store, interval)
        case "monthly":
            query = rates.maintain_gold_monthly(stream_df, store, interval, call.today)
        case "board":
            query = rates.maintain_board(
                stream_df, store, interval, call.today, call.settings
            )
        case "alerts":
            query = rates.maintain_alerts(
                stream_df, store, interval, call.today, call.settings
            )
        case "loads":
            query = deliveries.monitor_loads(stream_df, store, interval)
        case "spells":
            query = deliveries.track_spells(stream_df, store, interval)
        case _:
            query = payments.start_payment_totals_stream(
                stream_df, lambda: call.warehouse.gold().daily, store, interval
            )
    query.awaitTermination()
