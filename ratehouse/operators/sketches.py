"""Approximate aggregations using mergeable sketches, which need one scan and minimal shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.clock import start_of_month
from ratehouse.functions.text import currency_code, readable_date
from ratehouse.settings import EURO

# 2^14 registers give a standard error of 0.8 percent.
_LOG_REGISTERS = 14
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def move_quantiles(daily: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate monthly quantiles of absolute daily returns, used to calibrate the extreme-move threshold."""
    estimates = F.percentile_approx(
        F.abs("daily_return"), list(_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        daily.filter(F.col("daily_return").isNotNull())
        .groupBy(start_of_month(F.col("rate_date")).alias("month"))
        .agg(F.count("*").alias("n_returns"), estimates.alias("estimates"))
        .select(
            "month",
            "n_returns",
            *[F.col("estimates")[i].alias(q) for i, q in enumerate(_QUANTILES)],
        )
    )


def bronze_profile(bronze: DataFrame) -> DataFrame:
    """Count rows and estimate distinct files, currencies and observations per load date; totals have a null date."""
    code = currency_code(F.col("currency"))
    day = F.when(F.col("currency_denom") == EURO, readable_date(F.col("time_period")))
    parsed = bronze.select(
        F.col("_loaded_at").cast("date").alias("load_date"),
        "_source_file",
        code.alias("code"),
        day.alias("day"),
    )
    sketch_columns = {
        "approx_files": ["_source_file"],
        "approx_currencies": ["code"],
        "approx_observations": ["code", "day"],
    }
    daily_stats = parsed.groupBy("load_date").agg(
        F.count("*").alias("n_rows"),
        *[_build_hll_sketch(cols).alias(name) for name, cols in sketch_columns.items()],
    )
    totals = daily_stats.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *[F.hll_union_agg(name).alias(name) for name in sketch_columns],
    )
    return daily_stats.unionByName(totals, allowMissingColumns=True).withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_columns}
    )


def _build_hll_sketch(columns: list[str]) -> Column:
    """Build a HyperLogLog sketch of ``columns``, skipping rows with a null. Hashing first lets empty strings count."""
    row_hash = F.xxhash64(*columns)
    for column in columns:
        row_hash = F.when(F.col(column).isNotNull(), row_hash)
    return F.hll_sketch_agg(row_hash, _LOG_REGISTERS)
