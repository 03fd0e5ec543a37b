"""Estimate partition counts from the size of the stored input.

Spark sizes tasks by compressed bytes. A rate takes about 4 bytes in Parquet but over 100 in a sort, so
a default-sized task would sort gigabytes. Pegged or redelivered rates compress far better yet take just
as much space to sort, so the row count is also considered. The partition count never affects results.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratehouse.session import configure_listing_parallelism
from ratehouse.sources.location import Location

# About a million rates.
BYTES_PER_TASK = 4 << 20
# Minimum assumed row size, regardless of compression.
_MIN_BYTES_PER_ROW = 3
# Inputs below this fraction of BYTES_PER_TASK aren't worth a row count job.
_TINY_SHARE = 1 / 16
_MAX_TASKS = 20_000
# Above this many input files, a directory is sized in one call, which includes any other files in it.
_FEW_FILES = 8


def tasks_to_sort(*dfs: DataFrame) -> int | None:
    """Return the partition count for sorting these DataFrames, or None if Spark's default is sufficient.

    Spark defaults to one task per core, or fewer for small files, regardless of row count.
    It never splits a Parquet row group, which may hold all the rows of a compacted table.
    """
    spark = dfs[0].sparkSession
    files_per_df = [
        [unquote(path) for path in df.inputFiles()] for df in dfs if not df.isStreaming
    ]
    total_bytes = sum(_total_file_bytes(spark, files) for files in files_per_df)
    if total_bytes < _TINY_SHARE * BYTES_PER_TASK:
        return None
    row_counts = [
        n_rows for files in files_per_df for n_rows in _rows_per_scan_task(spark, files)
    ]
    tasks_by_bytes = math.ceil(total_bytes / BYTES_PER_TASK)
    tasks_by_rows = estimate_sort_partitions(sum(row_counts))
    n_cores = spark.sparkContext.defaultParallelism
    if (
        tasks_by_rows <= tasks_by_bytes <= n_cores
        and estimate_sort_partitions(max(row_counts, default=0)) <= 1
    ):
        return None
    return min(max(tasks_by_rows, tasks_by_bytes, n_cores), _MAX_TASKS)


def estimate_sort_partitions(n_rows: int) -> int:
    """Return the minimum partition count for sorting ``n_rows`` rows."""
    return math.ceil(n_rows * _MIN_BYTES_PER_ROW / BYTES_PER_TASK)


def repartition_by_key(df: DataFrame, n_partitions: int | None, *key: str) -> DataFrame:
    """Repartition by key if a count is given. A join, window or aggregation on that key reuses the shuffle."""
    return df.repartition(n_partitions, *key) if n_partitions else df


def _total_file_bytes(spark: SparkSession, files: Sequence[str]) -> int:
    """Return the total size of the files. Sampling would miss a backfill among many daily loads."""
    files_by_dir = defaultdict(list)
    for path in files:
        files_by_dir[path.rpartition("/")[0]].append(path)
    paths = []
    for directory, dir_files in files_by_dir.items():
        paths += dir_files if len(dir_files) <= _FEW_FILES else [f"{directory}/"]
    return sum(Location(spark, path).size() for path in paths)


def _rows_per_scan_task(spark: SparkSession, files: Sequence[str]) -> list[int]:
    """Count rows per scan task for the Parquet files in ``files``. With an empty schema, only footers are read."""
    # Escape glob characters, since Spark treats paths as patterns.
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        for path in files
        if path.endswith(".parquet")
    ]
    if not paths:
        return []
    configure_listing_parallelism(spark)
    df = spark.read.schema(StructType()).parquet(*paths, recursiveFileLookup=True)
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
