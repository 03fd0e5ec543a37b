"""Load lineage and auditing: which data was rejected, loaded, retained or missed."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.clock import freshness_status, timestamp_literal
from ratehouse.functions.rates import is_usable
from ratehouse.functions.text import readable_date, readable_rate
from ratehouse.operators.changes import join_versions
from ratehouse.operators.extract import next_start, select_series, tracked_codes
from ratehouse.operators.silver import typed
from ratehouse.schemas import RATE_KEY
from ratehouse.settings import DEFAULTS, EURO, Settings
from ratehouse.sources.landing import LandingFolder


def find_rejected_rows(bronze: DataFrame, today: date) -> DataFrame:
    """Return bronze rows that are dropped in cleaning or fail validation, with the first matching ``reason``."""
    rate_date, rate = F.col("_day"), F.col("_rate")
    reason = (
        F.when(~F.col("currency_denom").eqNullSafe(EURO), "not_eur")
        .when(rate_date.isNull(), "unreadable_date")
        .when(rate.isNull(), "unreadable_rate")
        .when(F.col("currency").isNull(), "null_currency")
        .when(~is_usable(rate), "bad_rate")
        .when(rate_date > today, "future_date")
    )
    parsed_fields = F.struct(
        readable_date(F.col("time_period")).alias("_day"),
        readable_rate(F.col("obs_value")).alias("_rate"),
    )
    parsed = bronze.select("*", F.inline(F.array(parsed_fields)))
    return parsed.select(*bronze.columns, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def audit_landing_files(landing: LandingFolder, bronze: DataFrame) -> DataFrame:
    """Return each landing file's load status, source record count and bronze row count."""
    raw = landing.reader().read()
    bronze_counts = bronze.groupBy(F.col("_source_file").alias("file_name")).agg(
        F.count("*").alias("n_bronze_rows")
    )
    has_complete_header = F.coalesce("complete", F.lit(False))
    status = (
        F.when(~landing.is_delivery(F.col("file_name")), "ignored")
        .when(F.col("n_bronze_rows").isNotNull(), "loaded")
        .when(~has_complete_header, "bad_header")
        .when(F.col("n_records").isNull(), "no_records")
        .otherwise("waiting")
    )
    return (
        landing.listing()
        .join(raw.headers, "file_name", "left")
        .join(raw.sizes, "file_name", "left")
        .join(bronze_counts, "file_name", "left")
        .select(
            "file_name",
            status.alias("status"),
            F.when(has_complete_header, F.coalesce("n_records", F.lit(0))).alias(
                "n_records"
            ),
            F.coalesce("n_bronze_rows", F.lit(0)).alias("n_bronze_rows"),
        )
    )


def build_load_lineage(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Summarize each loaded file: row counts, date range, unparseable rates and rows still in silver."""
    euro_rate_date = F.when(F.col("currency_denom") == EURO, F.col("rate_date"))
    file_stats = (
        typed(bronze)
        .groupBy("source_file")
        .agg(
            F.max("loaded_at").alias("loaded_at"),
            F.count("*").alias("n_rows"),
            F.count(euro_rate_date).alias("n_copies"),
            F.count_if(euro_rate_date.isNotNull() & F.isnull("units_per_eur")).alias(
                "n_unreadable"
            ),
            F.min(euro_rate_date).alias("first_date"),
            F.max(euro_rate_date).alias("last_date"),
        )
    )
    silver_counts = silver.groupBy("source_file").agg(F.count("*").alias("n_in_silver"))
    return file_stats.join(silver_counts, "source_file", "left").fillna(
        0, ["n_in_silver"]
    )


def check_currency_freshness(
    rates: DataFrame,
    tracked: DataFrame,
    watermark: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each tracked currency's freshness status and whether it needs a backfill.

    The next fetch starts from a single watermark for all of bronze, so it would leave a gap for a
    currency that is new or lagging.
    """
    last_dates = rates.groupBy("currency").agg(F.max("rate_date").alias("last_date"))
    last_date = F.col("last_date")
    status = freshness_status(
        last_date,
        timestamp_literal(as_of),
        settings.warn_after_days,
        settings.error_after_days,
    )
    start = next_start(
        F.col("global_mark"), settings.first_date, settings.lookback_days
    )
    return (
        tracked_codes(tracked)
        .join(last_dates, "currency", "left")
        .select(
            "currency",
            last_date,
            status.alias("status"),
            watermark.scalar().alias("global_mark"),
        )
        .withColumns(
            {
                "next_start": start,
                "needs_backfill": last_date.isNull() | (last_date < start),
            }
        )
    )


def reconcile(
    silver: DataFrame,
    provider: DataFrame,
    tracked: DataFrame,
    watermark: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return mismatches between silver and the provider for the tracked currencies.

    ``beyond_lookback`` flags those that are too old for an incremental fetch to fix.
    """
    source_rates = (
        select_series(provider, tracked, settings.first_date)
        .groupBy("currency", readable_date(F.col("time_period")).alias("rate_date"))
        .agg(F.max(readable_rate(F.col("obs_value"))).alias("rate"))
        .filter(F.col("rate").isNotNull())
    )
    silver_rates = (
        silver.filter(F.col("rate_date") >= settings.first_date)
        .join(tracked_codes(tracked), "currency")
        .select(*RATE_KEY, F.col("units_per_eur").alias("rate"))
    )
    finding = (
        F.when(F.col("old").isNull(), "missing")
        .when(F.col("new").isNull(), "extra")
        .otherwise("different")
    )
    is_beyond_lookback = F.col("rate_date") < F.date_sub(
        watermark.scalar(), settings.lookback_days
    )
    return (
        join_versions(silver_rates, source_rates)
        .filter(~F.col("old.rate").eqNullSafe(F.col("new.rate")))
        .select(
            *RATE_KEY,
            finding.alias("finding"),
            F.col("new.rate").alias("source_rate"),
            F.col("old.rate").alias("silver_rate"),
            F.coalesce(is_beyond_lookback, F.lit(False)).alias("beyond_lookback"),
        )
    )
