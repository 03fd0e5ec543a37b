"""Landing zone that permanently stores every delivery as raw CSV."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratehouse.functions.text import currency_code, readable_date, readable_rate
from ratehouse.settings import FILE_PREFIX
from ratehouse.sources.location import Location
from ratehouse.sources.raw_files import CSV_DIALECT, HEADER, RawFileReader
from ratehouse.sources.scratch import materialize, scratch_scope

FILE_SUFFIX = ".csv"

_LINE_BREAK_SYMBOLS = "\N{SYMBOL FOR LINE FEED}\N{SYMBOL FOR CARRIAGE RETURN}"
_STAGING_PREFIX = "_staging-"


@dataclass(frozen=True)
class Delivery:
    """The files written for one extract, identified by the unique file name prefix ``stem``.

    ``n_rewritten`` counts the rows whose line breaks were escaped to keep each record on one line.
    """

    stem: str
    file_names: tuple[str, ...]
    n_rows: int
    n_rewritten: int


class LandingFolder:
    """An append-only directory of delivery files, named ``rates_*.csv`` by default."""

    def __init__(
        self, spark: SparkSession, path: str, prefix: str = FILE_PREFIX
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, path)
        self.prefix = prefix
        self.pattern = f"{prefix}*{FILE_SUFFIX}"

    def is_delivery(self, file_name: Column) -> Column:
        """Return whether the file name matches the delivery naming pattern."""
        return file_name.startswith(self.prefix) & file_name.endswith(FILE_SUFFIX)

    def listing(self) -> DataFrame:
        """List each non-staging entry as ``file_name``, including empty and hidden files that scans skip."""
        return self.folder.listing().filter(
            ~F.col("file_name").startswith(_STAGING_PREFIX)
        )

    def reader(self) -> RawFileReader:
        """Return a reader for the delivery files in this directory."""
        return RawFileReader(self.folder, self.pattern)

    def land(self, extract_df: DataFrame, run_at: datetime) -> Delivery:
        """Write provider rows to new files whose names sort by run time. An empty extract writes no files.

        Files are staged and then renamed, so loaders never see a partially written file.
        """
        staging_dir = self.folder / f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
        stem = f"{self.prefix}{run_at:%Y%m%d_%H%M%S}_x{time.time_ns():x}_"
        metrics = Observation()
        n_rewritten = F.count_if(_has_line_break(F.concat_ws("", *HEADER)))
        observed_df = extract_df.observe(
            metrics, F.count("*").alias("n_rows"), n_rewritten.alias("n_rewritten")
        )
        try:
            # Materialize first, or sampling for range partitioning would scan the provider a second time.
            with scratch_scope(self.spark):
                part_files = _write_parts(
                    _partition_in_dedup_order(materialize(observed_df, "extract")),
                    staging_dir,
                )
            file_names = tuple(
                f"{stem}{index:06d}{FILE_SUFFIX}" for index in range(len(part_files))
            )
            for part_file, name in zip(part_files, file_names):
                part_file.rename(self.folder / name)
        finally:
            staging_dir.remove()
        return (
            Delivery(stem, file_names, **metrics.get)
            if file_names
            else Delivery(stem, (), 0, 0)
        )


def _partition_in_dedup_order(extract_df: DataFrame) -> DataFrame:
    """Range-partition rows so that the output files deduplicate the same way a single file would.

    When duplicates of a currency and date span several files, a higher rate is never in an earlier file.
    The source partition ID is the last key: it spreads out even identical rows and is stable on task retry.
    """
    return extract_df.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        currency_code(F.col("currency")),
        readable_date(F.col("time_period")),
        readable_rate(F.col("obs_value")),
        F.col("origin"),
    )


def _write_parts(df: DataFrame, staging_dir: Location) -> list[Location]:
    """Write one CSV file with a header per non-empty partition, and return the files in partition order."""
    fields = [
        _escape_line_breaks(F.col(name)).alias(header_name)
        for name, header_name in HEADER.items()
    ]
    # A constant partition column stops empty tasks from writing header-only files.
    writer = df.select(*fields, F.lit("csv").alias("files")).write.partitionBy("files")
    writer.options(emptyValue="", compression="none", **CSV_DIALECT).csv(
        staging_dir.path
    )
    output_dir = staging_dir / "files=csv"
    file_names = [name for name in output_dir.names() if name.startswith("part-")]
    return [
        output_dir / name
        for name in sorted(file_names, key=lambda name: int(name.split("-")[1]))
    ]


def _has_line_break(text: Column) -> Column:
    return text.contains("\n") | text.contains("\r")


def _escape_line_breaks(text: Column) -> Column:
    """Replace line breaks with their Unicode symbols to keep each record on one line."""
    return F.when(
        _has_line_break(text), F.translate(text, "\n\r", _LINE_BREAK_SYMBOLS)
    ).otherwise(text)
