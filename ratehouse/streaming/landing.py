"""Streaming ingestion of raw files from the landing zone."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratehouse.plans.ingest import LoadReport, load_new_files
from ratehouse.session import configure_listing_parallelism
from ratehouse.sources.bronze import Bronze
from ratehouse.sources.landing import LandingFolder
from ratehouse.streaming.runner import UNLIMITED_FILE_AGE, FILES_PER_BATCH, start_stream


def start_bronze_ingestion(
    landing: LandingFolder,
    bronze: Bronze,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    clock: Callable[[], datetime] = datetime.now,
    on_load: Callable[[LoadReport], None] | None = None,
) -> StreamingQuery:
    """Watch the landing directory and append each new delivery to bronze exactly once.

    The stream only discovers files; the batch loader reads them, because each has its own header.
    The bronze ledger makes batch replays idempotent. ``on_load`` is called with each load report.
    """
    landing.folder.make_folder()
    configure_listing_parallelism(landing.spark)
    new_files_df = (
        landing.spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            pathGlobFilter=landing.pattern,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        .load(landing.folder.path)
        .select(F.substring_index("path", "/", -1).alias("file_name"))
    )

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        report = load_new_files(landing, bronze, clock(), candidates=batch_df)
        if on_load:
            on_load(report)

    return start_stream("landing", new_files_df, bronze.store, load_batch, every)
