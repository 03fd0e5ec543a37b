"""Load, build, check and publish a warehouse of daily euro exchange rates.

The exit status is 0 on success, 2 for a usage error, 3 if the data is stale or fails a check, and 4
if another job is writing to the warehouse.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from ratehouse.cli import commands
from ratehouse.cli.call import Call, UsageError
from ratehouse.cli.reports import REPORTS, format_report_list
from ratehouse.operators.dashboard import DEFAULT_PERIOD, PERIODS
from ratehouse.plans.build import BuildRefusedError
from ratehouse.session import open_session
from ratehouse.settings import DEFAULTS, Settings
from ratehouse.sources.lock import writer_lock
from ratehouse.sources.store import ConcurrentWriteError
from ratehouse.sources.warehouse import NoGoldError, NotAQueryError
from ratehouse.streaming.runner import CURRENCY_BUCKETS

EXIT_STATUS = {
    UsageError: 2,
    AnalysisException: 2,
    NoGoldError: 2,
    NotAQueryError: 2,
    BuildRefusedError: 3,
    ConcurrentWriteError: 4,
}

_ARGUMENTS = {
    "--config": {
        "help": "TOML file of settings; its [paths] table stands in for the path options"
    },
    "--at": {
        "type": datetime.fromisoformat,
        "help": "the time of the run (default: now)",
    },
    "--provider": {"help": "Parquet table of the provider's rates"},
    "--currencies": {
        "nargs": "+",
        "metavar": "CODE",
        "help": "codes to use instead of the configured ones",
    },
    "--tracked": {
        "help": "Parquet table of the currencies to fetch (default: the configured ones)"
    },
    "--payments": {"help": "Parquet table of foreign payments"},
    "--calendar": {"help": "Parquet table of the provider's closing days"},
    "--landing": {"help": "folder of raw CSV files"},
    "--warehouse": {"help": "folder of the warehouse"},
    "--snapshot": {"help": "folder of the published snapshot"},
    "--source": {"help": "folder of the Parquet files to take in"},
    "--output": {
        "help": "folder for the result; a report without one prints its first rows"
    },
    "--start": {
        "type": date.fromisoformat,
        "help": "first day to fetch (default: the first date)",
    },
    "--full": {
        "action": "store_true",
        "help": "rebuild from all of bronze, not only from new loads",
    },
    "--lenient": {
        "action": "store_true",
        "help": "leave faulty rates out of gold instead of failing",
    },
    "--every": {
        "help": "keep running with this pause, such as '1 minute' (default: stop when done)"
    },
    "--buckets": {
        "type": int,
        "default": CURRENCY_BUCKETS,
        "help": "into how many parts a new output splits the currencies (default: %(default)s)",
    },
    "--keep": {
        "type": int,
        "default": 7,
        "help": "how many versions must stay readable (default: 7)",
    },
    "--file-mb": {
        "type": int,
        "default": 256,
        "help": "size of a merged file (default: %(default)s)",
    },
    "--period": {
        "choices": PERIODS,
        "default": DEFAULT_PERIOD,
        "help": "default: %(default)s",
    },
    "name": {"choices": REPORTS, "metavar": "name", "help": "one of the reports below"},
    "files": {"nargs": "+", "help": "base names of raw files"},
    "text": {"help": "one query over gold_daily and gold_monthly"},
    "table": {"choices": commands.STREAMS, "help": "the table to keep current"},
}

_FETCH_OPTIONS = ("--provider", "--currencies", "--tracked", "--landing")
_SERVING_OPTIONS = ("--warehouse", "--snapshot", "--output")

# Each entry is (handler, whether main() must acquire the warehouse lock for it, argument names).
_COMMANDS = (
    (commands.daily, False, (*_FETCH_OPTIONS, "--warehouse")),
    (commands.extract, False, (*_FETCH_OPTIONS, "--start")),
    (commands.load, True, ("--landing", "--warehouse")),
    (commands.ingest, True, (*_FETCH_OPTIONS, "--warehouse")),
    (commands.freshness, False, ("--warehouse",)),
    (commands.build, True, ("--warehouse", "--full", "--lenient")),
    (commands.export, False, ("--warehouse", "--snapshot")),
    (commands.dashboard, False, _SERVING_OPTIONS),
    (commands.sql, False, ("text", *_SERVING_OPTIONS)),
    (
        commands.report,
        False,
        (
            "name",
            "--period",
            *_SERVING_OPTIONS,
            *_FETCH_OPTIONS,
            "--payments",
            "--calendar",
        ),
    ),
    (commands.quarantine, True, ("--warehouse",)),
    (commands.history, True, ("--warehouse",)),
    (commands.backfill, True, (*_FETCH_OPTIONS, "--warehouse", "--start", "--output")),
    (commands.remove, True, ("files", "--warehouse", "--output")),
    (commands.reload, True, ("files", "--landing", "--warehouse", "--output")),
    (commands.compact, False, ("--warehouse", "--file-mb")),
    (commands.adopt, True, ("--source", "--warehouse")),
    (commands.rebuild, True, ("--landing", "--warehouse")),
    (commands.obsolete, False, ("--warehouse", "--keep")),
    (commands.watch, False, ("--landing", "--warehouse", "--every")),
    (
        commands.stream,
        False,
        ("table", "--source", "--output", "--warehouse", "--every", "--buckets"),
    ),
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratehouse").setLevel(logging.INFO)
    try:
        settings = _resolve_settings(args)
        call = Call(spark or open_session(), settings, args)
        with writer_lock(call.warehouse.root) if args.needs_lock else nullcontext():
            args.run(call)
    except tuple(EXIT_STATUS) as error:
        print(f"ratehouse: {str(error).splitlines()[0]}", file=sys.stderr)
        return next(
            status
            for error_type, status in EXIT_STATUS.items()
            if isinstance(error, error_type)
        )
    return 0


def _resolve_settings(args: argparse.Namespace) -> Settings:
    try:
        settings = Settings.from_file(args.config) if args.config else DEFAULTS
    except (OSError, TypeError, ValueError) as error:
        raise UsageError(f"cannot use {args.config}: {error}") from error
    return replace(
        settings, currencies=getattr(args, "currencies", None) or settings.currencies
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratehouse", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for handler, needs_lock, arg_names in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=format_report_list() if handler is commands.report else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler, needs_lock=needs_lock)
        for name in (*arg_names, "--config", "--at"):
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser
