"""Bronze to silver: parse raw text into typed rates and keep the latest record per currency and date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.clock import date_literal
from ratehouse.functions.rates import is_usable
from ratehouse.functions.text import currency_code, readable_date, readable_rate
from ratehouse.schemas import RATE_KEY, SILVER
from ratehouse.settings import EURO
from ratehouse.sources.sizing import estimate_sort_partitions, tasks_to_sort

# Sort order that determines the latest record. An unparseable rate sorts lowest and NaN highest.
DEDUP_ORDER = ("loaded_at", "source_file", "units_per_eur")
# Maximum number of salt buckets, and therefore tasks, that one key's records are spread across.
_NUM_BUCKETS = 1_024
# Salt buckets are sized smaller than a task, since several may hash to the same partition.
_BUCKETS_PER_TASK = 8


def filter_by_denominator(bronze: DataFrame, denominator: str = EURO) -> DataFrame:
    """Keep rows that match ``denominator`` exactly, with no trimming or case folding."""
    return bronze.filter(F.col("currency_denom") == denominator)


def typed(bronze: DataFrame) -> DataFrame:
    """Parse the currency code, date and rate of every bronze row; unparseable values become null."""
    parsed_values = F.struct(
        readable_date(F.col("time_period")).alias("rate_date"),
        readable_rate(F.col("obs_value")).alias("units_per_eur"),
    )
    return bronze.select(
        currency_code(F.col("currency")).alias("currency"),
        "currency_denom",
        # With a plain projection, predicate pushdown would repeat the parsing in every downstream filter.
        F.inline(F.array(parsed_values)),
        F.col("_source_file").alias("source_file"),
        F.col("_loaded_at").alias("loaded_at"),
    )


def parse_rate_records(bronze: DataFrame) -> DataFrame:
    """Parse euro-denominated bronze rows into the silver schema, dropping those with an unparseable date."""
    return (
        typed(filter_by_denominator(bronze))
        .filter(F.col("rate_date").isNotNull())
        .select(*SILVER.columns)
    )


def newest_copies(copies: DataFrame, key: Sequence[str] = RATE_KEY) -> DataFrame:
    """Return the latest record per key, even if its rate is unparseable.

    Hot keys are partially aggregated in each task first, so any number of duplicates shuffles without skew.
    """
    sort_key = F.struct(*[name for name in DEDUP_ORDER if name not in key])
    latest = _min_max_by_key(
        copies.select(*key, sort_key.alias("newest")),
        key,
        F.max("newest").alias("newest"),
    )
    return latest.select(*key, "newest.*").select(*copies.columns)


def drop_unparseable(newest: DataFrame) -> DataFrame:
    """Drop rows with a null date or rate. NaN rates are kept for the data quality checks to flag."""
    return newest.filter(
        F.col("rate_date").isNotNull() & F.col("units_per_eur").isNotNull()
    )


def silver_rates(bronze: DataFrame) -> DataFrame:
    """Build silver rates. A key whose latest record is unparseable is dropped, with no fallback to older records."""
    return drop_unparseable(newest_copies(parse_rate_records(bronze)))


def checked_rates(silver: DataFrame, today: date) -> DataFrame:
    """Return valid rates: positive and finite, with a currency code, and dated no later than ``today``."""
    return silver.filter(
        F.col("currency").isNotNull()
        & (F.col("rate_date") <= date_literal(today))
        & is_usable(F.col("units_per_eur"))
    ).select("rate_date", "currency", "units_per_eur")


def get_first_and_latest_records(copies: DataFrame) -> DataFrame:
    """Return the ``first`` record with a usable rate and the ``newest`` record overall, per currency and date."""
    record = F.struct(*DEDUP_ORDER)
    usable_record = F.when(is_usable(F.col("units_per_eur")), record)
    return merge_first_and_newest(
        copies.withColumns({"first": usable_record, "newest": record})
    )


def merge_first_and_newest(ends: DataFrame) -> DataFrame:
    """Merge several ``get_first_and_latest_records`` results into one row per currency and date."""
    return _min_max_by_key(
        ends, RATE_KEY, F.min("first").alias("first"), F.max("newest").alias("newest")
    )


def first_and_final_rates(ends: DataFrame, today: date) -> DataFrame:
    """Return each day's ``first_rate`` as delivered and its ``final_rate``, which is null if invalid."""
    first_rate = F.col("first.units_per_eur")
    latest_rate = F.col("newest.units_per_eur")
    return ends.filter(
        F.col("currency").isNotNull()
        & (F.col("rate_date") <= today)
        & first_rate.isNotNull()
    ).select(
        *RATE_KEY,
        first_rate.alias("first_rate"),
        F.when(is_usable(latest_rate), latest_rate).alias("final_rate"),
    )


def _min_max_by_key(df: DataFrame, key: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Apply min/max aggregations per key. Each must be aliased to the name of its input column.

    Spark uses a sort-based aggregation here, so a large input is first split into small partitions. The most
    frequent currencies are salted and pre-aggregated; no other currency exceeds one partition's share of rows.
    The salt hashes the record's values, so it splits a key even within one file and is deterministic on retry.
    When the key is ``RATE_KEY``, rows are partitioned by currency, so downstream windows need no shuffle.
    """
    if n_partitions := tasks_to_sort(df):
        top_currencies = (
            df.groupBy("currency")
            .count()
            .orderBy(F.desc("count"))
            .limit(n_partitions)
            .collect()
        )
        hot_keys = [row.currency for row in top_currencies if row.currency is not None]
        is_hot_key = F.isnull("currency") | F.col("currency").isin(hot_keys)
        max_count = max((row["count"] for row in top_currencies), default=1)
        n_buckets = min(
            estimate_sort_partitions(max_count * _BUCKETS_PER_TASK), _NUM_BUCKETS
        )
        salted = df.filter(is_hot_key).withColumn(
            "_lot", F.pmod(F.xxhash64("*", F.spark_partition_id()), n_buckets)
        )
        reduced = (
            salted.repartition(n_partitions, *key, "_lot")
            .groupBy(*key, "_lot")
            .agg(*agg_exprs)
            .drop("_lot")
        )
        partition_cols = ["currency"] if set(key) == set(RATE_KEY) else key
        df = reduced.union(df.filter(~is_hot_key).select(*reduced.columns)).repartition(
            n_partitions, *partition_cols
        )
    return df.groupBy(*key).agg(*agg_exprs)
