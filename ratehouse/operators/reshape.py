"""Reshape time series between long format, per-currency arrays and wide format."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# A write task buffers every column regardless of row count. This caps the total columns across all tasks.
_MAX_COLUMNS_PER_BATCH = 200_000


def collect_series(df: DataFrame, value_col: str) -> DataFrame:
    """Collect each currency's rows into ``dates`` and ``values`` arrays, oldest first, excluding null values.

    Rows must be unique per currency and date, so that array size is bounded by the number of dates.
    """
    points = F.sort_array(F.collect_list(F.struct("rate_date", value_col)))
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy("currency")
        .agg(points.alias("points"))
        .select(
            "currency",
            F.col("points.rate_date").alias("dates"),
            F.col(f"points.{value_col}").alias("values"),
        )
    )


def pad_missing_dates(series: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``cells``: the series' date-value pairs, followed by each missing ``rate_date`` with a null value."""
    all_dates = dates.agg(F.collect_set("rate_date")).scalar()
    padded_dates = F.concat("dates", F.array_except(all_dates, "dates"))
    return series.withColumn(
        "cells",
        F.arrays_zip(padded_dates.alias("rate_date"), F.col("values").alias("value")),
    )


def to_wide(df: DataFrame, value_col: str, currencies: Sequence[str]) -> DataFrame:
    """Pivot to one row per input date and one column per listed currency, in the order given.

    Rows must be unique per currency and date.
    """
    pivot_key = F.when(F.col("currency").isin(list(currencies)), F.col("currency"))
    # Unlisted currencies only contribute their dates, so collapse them to a null key before the shuffle.
    return (
        df.select("rate_date", pivot_key.alias("currency"), value_col)
        .groupBy("rate_date")
        .pivot("currency", list(currencies))
        .agg(F.max(value_col))
    )


def to_long(wide: DataFrame, value_col: str) -> DataFrame:
    """Unpivot a wide table to one row per date and currency, keeping null values."""
    unpivoted = wide.unpivot("rate_date", None, "currency", value_col)
    return unpivoted.withColumn("currency", F.upper("currency"))


def to_wide_ordered(df: DataFrame, value_col: str, order: DataFrame) -> DataFrame:
    """Pivot to one row per date and one column per currency in ``order``, sorted by ``position``.

    Rows must be unique per currency and date. Each date's cells are collected into one array and expanded
    into columns on the executors, so the query plan has no per-currency expressions. Each column still
    costs memory downstream; ``to_sheets`` avoids that overhead.
    """
    currencies = [
        row.currency for row in sorted(order.select("position", "currency").collect())
    ]

    def pivot_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, values = batch["cells"].flatten().flatten()
            # The extra last row is a catch-all for unlisted currencies.
            indices = np.full((len(currencies) + 1, len(batch)), -1)
            col_indices = pc.index_in(
                codes, pa.array(currencies, codes.type)
            ).fill_null(len(currencies))
            indices[
                col_indices.to_numpy(),
                pc.list_parent_indices(batch["cells"]).to_numpy(),
            ] = np.arange(len(values))
            grid = values.take(pa.array(indices.ravel(), mask=indices.ravel() < 0))
            columns = [
                grid.slice(i * len(batch), len(batch)) for i in range(len(currencies))
            ]
            yield pa.record_batch(
                [batch["rate_date"], *columns], names=["rate_date", *currencies]
            )

    cells_by_date = df.groupBy("rate_date").agg(
        F.collect_list(F.struct("currency", value_col)).alias("cells")
    )
    n_partitions = max(_MAX_COLUMNS_PER_BATCH // (len(currencies) + 1), 2)
    if n_partitions < df.sparkSession.sparkContext.defaultParallelism:
        cells_by_date = cells_by_date.repartition(n_partitions, "rate_date")
    value_type = df.schema[value_col].dataType
    fields = [
        df.schema["rate_date"],
        *[StructField(currency, value_type) for currency in currencies],
    ]
    return cells_by_date.mapInArrow(pivot_batches, StructType(fields))


def to_sheets(
    df: DataFrame, value_col: str, order: DataFrame, currencies_per_sheet: int = 2_000
) -> DataFrame:
    """Return one row per date and numbered ``sheet``, with a currency-to-value map ordered by ``position``."""
    sheet = F.ceil(F.col("position") / currencies_per_sheet).alias("sheet")
    cell = F.struct("position", F.struct("currency", value_col).alias("entry"))
    value_map = F.map_from_entries(F.sort_array(F.collect_list(cell))["entry"])
    return (
        df.join(order, "currency")
        .groupBy("rate_date", sheet)
        .agg(value_map.alias(value_col))
    )
