"""Ingestion monitoring metrics that can be merged incrementally across batches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.clock import interval_literal, hour_of, time_bucket
from ratehouse.functions.rates import simple_return
from ratehouse.functions.text import currency_code
from ratehouse.operators.gold import currency_date_window, is_extreme
from ratehouse.operators.silver import typed
from ratehouse.settings import EURO, EXTREME_MOVE, WARN_AFTER_DAYS

MAX_SESSION_GAP = timedelta(days=WARN_AFTER_DAYS)
QUALITY_COUNTS = ("n_rows", "n_not_eur", "n_unreadable_date", "n_unreadable_rate")


def aggregate_file_quality(bronze: DataFrame) -> DataFrame:
    """Aggregate row counts, error counts and the latest rate date per file and load hour."""
    return (
        typed(bronze)
        .groupBy(hour_of(F.col("loaded_at")).alias("hour_start"), "source_file")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~F.col("currency_denom").eqNullSafe(EURO)).alias("n_not_eur"),
            F.count_if(F.isnull("rate_date")).alias("n_unreadable_date"),
            F.count_if(F.isnull("units_per_eur")).alias("n_unreadable_rate"),
            F.max("rate_date").alias("newest_date"),
        )
    )


def merge_file_quality(files: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_file_quality`` results into one row per file and hour."""
    return files.groupBy("hour_start", "source_file").agg(*_quality_aggregates())


def aggregate_hourly_quality(files: DataFrame) -> DataFrame:
    """Roll up per-file quality metrics to hourly totals with a file count."""
    return files.groupBy("hour_start").agg(
        F.count("*").alias("n_files"), *_quality_aggregates()
    )


def delivery_spells(
    bronze: DataFrame, max_gap: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Sessionize each currency's loads, starting a new session after a gap longer than ``max_gap``.

    Loads in the same ``max_gap`` time bucket share a session regardless of their order, so they
    are pre-aggregated before the shuffle and only the aggregates are sorted.
    """
    bucket = time_bucket(F.col("_loaded_at"), max_gap)
    partial_sessions = (
        bronze.filter(F.col("currency").isNotNull())
        .groupBy(
            currency_code(F.col("currency")).alias("currency"), bucket.alias("stretch")
        )
        .agg(
            F.min("_loaded_at").alias("first_load"),
            F.max("_loaded_at").alias("last_load"),
            F.count("*").alias("n_rows"),
        )
        .drop("stretch")
    )
    return merge_sessions(partial_sessions, max_gap)


def merge_sessions(
    sessions: DataFrame, max_gap: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Merge each currency's sessions that overlap or are at most ``max_gap`` apart."""
    start_window = Window.partitionBy("currency").orderBy("first_load")
    prev_max_end = F.max("last_load").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause",
            F.col("first_load") - prev_max_end > interval_literal(max_gap),
        )
        .withColumn("spell", F.count_if("after_pause").over(start_window))
        .groupBy("currency", "spell")
        .agg(
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("spell")
    )


def move_alerts(rates: DataFrame, threshold: float = EXTREME_MOVE) -> DataFrame:
    """Return alerts for days with an extreme move in ``first_rate`` or ``final_rate``.

    An alert is ``standing`` if the final rates confirm it, and ``withdrawn`` otherwise.
    """
    first_return = simple_return(
        F.col("first_rate"), F.lag("first_rate").over(currency_date_window())
    )
    prior_window = currency_date_window().rowsBetween(Window.unboundedPreceding, -1)
    final_return = simple_return(
        F.col("final_rate"), F.last("final_rate", ignorenulls=True).over(prior_window)
    )
    is_confirmed = is_extreme(F.col("final_return"), threshold)
    return (
        rates.withColumns({"first_return": first_return, "final_return": final_return})
        .filter(is_confirmed | is_extreme(F.col("first_return"), threshold))
        .withColumn("status", F.when(is_confirmed, "standing").otherwise("withdrawn"))
    )


def _quality_aggregates() -> list[Column]:
    counts = [F.sum(name).alias(name) for name in QUALITY_COUNTS]
    return [*counts, F.max("newest_date").alias("newest_date")]
