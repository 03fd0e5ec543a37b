"""Reading a folder as a stream and applying each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratehouse.schemas import Table
from ratehouse.sources.scratch import scratch_scope
from ratehouse.sources.store import Transaction, TableStore

FILES_PER_BATCH = 1_000
CURRENCY_BUCKETS = 4
# By default, Spark silently skips files modified over a week before the newest, such as moved or restored files.
UNLIMITED_FILE_AGE = "365000d"


def read_parquet_stream(
    spark: SparkSession,
    table: Table,
    input_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(input_dir)


def initialize_store(store: TableStore, currency_buckets: int) -> None:
    """Set the number of currency buckets for a new store's streams. It cannot be changed later.

    Each batch rewrites the affected months and buckets, so larger tables benefit from more buckets.
    """
    txn = store.latest().draft()
    if not txn.parts:
        txn.split_by_currency(currency_buckets)
        txn.commit()


def start_stream(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``process_batch`` on each micro-batch.

    ``every`` is the trigger interval. By default, the stream processes all available input and stops.
    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent. The
    checkpoint is stored alongside the target tables and must be moved with them.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_with_cleanup)
        .option("checkpointLocation", (store.root / "streams" / name).path)
        .trigger(**trigger)
        .start()
    )


def start_merge_stream(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    merge: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Like ``start_stream``, but merge each batch into the store's tables exactly once.

    A batch's changes and its ID are committed atomically, and already committed batches are skipped.
    """

    def merge_once(batch_df: DataFrame, batch_id: int) -> None:
        txn = store.latest().draft()
        last_batch_ids = txn.notes.setdefault("last_batches", {})
        if batch_id < last_batch_ids.get(name, 0):
            raise RuntimeError(
                f"the checkpoint of {name} is older than the tables that it feeds"
            )
        if batch_id != last_batch_ids.get(name):
            txn.split_by_currency(CURRENCY_BUCKETS)
            merge(txn, batch_df)
            last_batch_ids[name] = batch_id
            txn.commit()

    return start_stream(name, stream_df, store, merge_once, every)
