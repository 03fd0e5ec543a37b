"""Bronze storage: all ingested rows as raw strings, plus a ledger of their source files.

Rows and ledger are updated in one commit, so each file is loaded atomically. The ledger lets a daily
run look up already loaded files and the high-water mark without scanning the bronze table.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.functions.clock import timestamp_literal
from ratehouse.functions.text import readable_date
from ratehouse.schemas import BRONZE, Table
from ratehouse.sources.location import Location
from ratehouse.sources.store import Transaction, TableStore, Version

LEDGER = Table(
    "loaded_files",
    {
        "file_name": "string",
        "load_id": "string",
        "loaded_at": "timestamp_ntz",
        "n_rows": "bigint",
        "newest_date": "date",
    },
)


class Bronze:
    """The bronze table, stored in a dedicated directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = TableStore(spark, path)

    def create(self) -> Version:
        """Create an empty table if none exists and return the current version."""
        version = self.store.latest()
        return version if version.number else version.draft().commit()

    def load_ids(self) -> set[str]:
        """Return the table's load IDs. Loads are immutable; a rewritten load gets a new ID."""
        return set(self.store.latest().keys(BRONZE))

    def rows(self, load_ids: Collection[str] | None = None) -> DataFrame:
        """Read the bronze rows, optionally limited to the given loads."""
        return self.store.latest().read(BRONZE, load_ids)

    def ledger(self) -> DataFrame:
        """Read the ledger, which has one row per loaded file."""
        return self.store.latest().read(LEDGER)

    def high_water_mark(self) -> DataFrame:
        """Return one row with the latest parseable date as ``newest_date``, null if there is none."""
        return self.ledger().agg(F.max("newest_date").alias("newest_date"))

    def last_loaded_at(self) -> datetime | None:
        return self.ledger().agg(F.max("loaded_at")).first()[0]

    def append(
        self, raw_df: DataFrame, loaded_at: datetime, after: int | None = None
    ) -> str:
        """Append raw records with their ``file_name`` and load time as lineage; return the load ID.

        ``after`` is the version against which the files were identified as new. The load is rejected if
        another writer has committed since then, as it may have loaded the same files.
        """
        bronze_df = raw_df.withColumns(
            {
                "_source_file": F.col("file_name"),
                "_loaded_at": timestamp_literal(loaded_at),
            }
        )
        return self.append_rows(bronze_df, after)

    def append_rows(self, bronze_df: DataFrame, after: int | None = None) -> str:
        """Like ``append``, for rows that already have lineage columns, e.g. from another warehouse."""
        txn = (
            self.store.latest() if after is None else self.store.version(after)
        ).draft()
        return _commit_load(txn, txn.append(BRONZE, bronze_df))

    def adopt(self, path: str) -> None:
        """Register an existing Parquet table of bronze rows in place. This operation is idempotent."""
        txn = self.store.latest().draft()
        uri = Location(self.store.spark, path).uri()
        registered_uris = txn.notes.setdefault("adopted", [])
        if uri not in registered_uris:
            registered_uris.append(uri)
            _commit_load(txn, txn.attach(BRONZE, uri))

    def remove(self, files_df: DataFrame) -> int:
        """Delete the rows loaded from each ``file_name`` and return the deleted row count.

        Only the affected loads are rewritten. The files are also removed from the ledger, so the next
        load ingests any file with the same name in the landing directory.
        """
        txn = self.store.latest().draft()
        ledger_df = txn.read(LEDGER)
        affected_df = (
            ledger_df.join(files_df, "file_name", "left_semi")
            .groupBy("load_id")
            .agg(F.sum("n_rows"))
        )
        removed_per_load = dict(affected_df.collect())
        if removed_per_load:
            _rewrite_loads_excluding_files(txn, list(removed_per_load), files_df)
            txn.commit()
        return sum(removed_per_load.values())

    def data_files(self) -> DataFrame:
        """List each data file's ``load_id`` and ``length``, excluding external tables added by ``adopt``."""
        spark = self.store.spark
        version = self.store.latest()
        managed_ids = {folder.rpartition("/")[2] for folder in version.own_folders()}
        files_df = spark.read.format("binaryFile").load(
            version.paths(BRONZE, managed_ids)
        )
        return files_df.select(
            F.element_at(F.split("path", "/"), -2).alias("load_id"), "length"
        )

    def compact(self, target_file_bytes: int) -> dict[str, str]:
        """Compact loads whose files average under half the target size; return an old-to-new ID mapping.

        Rows and lineage are unchanged. The replaced files are retained for readers of earlier versions.
        """
        txn = self.store.latest().draft()
        loads_df = (
            self.data_files()
            .groupBy("load_id")
            .agg(F.count("*").alias("n"), F.sum("length").alias("size"))
        )
        small_file_loads = loads_df.filter(
            2 * F.col("size") < F.col("n") * target_file_bytes
        ).collect()
        n_files = math.ceil(
            sum(load.size for load in small_file_loads) / target_file_bytes
        )
        if n_files >= sum(load.n for load in small_file_loads):
            return {}
        load_ids = [load.load_id for load in small_file_loads]
        df = txn.read(BRONZE, load_ids)
        # Prefer coalesce to avoid a shuffle: shuffled rows take several times their stored size.
        compacted_df = (
            df.coalesce(n_files)
            if df.rdd.getNumPartitions() >= n_files
            else df.repartition(n_files)
        )
        new_load_id = _replace_loads(txn, load_ids, compacted_df, txn.read(LEDGER))
        txn.commit()
        return dict.fromkeys(load_ids, new_load_id)


def _rewrite_loads_excluding_files(
    txn: Transaction, load_ids: list[str], files_df: DataFrame
) -> None:
    """Rewrite the loads as a single load, excluding rows from the given files."""
    excluded_files_df = files_df.select(F.col("file_name").alias("_source_file"))
    remaining_df = txn.read(BRONZE, load_ids).join(
        excluded_files_df, "_source_file", "left_anti"
    )
    _replace_loads(
        txn,
        load_ids,
        remaining_df,
        txn.read(LEDGER).join(files_df, "file_name", "left_anti"),
    )


def _replace_loads(
    txn: Transaction, load_ids: list[str], bronze_df: DataFrame, ledger_df: DataFrame
) -> str:
    new_load_id = txn.append(BRONZE, bronze_df)
    for load_id in load_ids:
        txn.detach(BRONZE, load_id)
    remapped_load_id = F.when(F.col("load_id").isin(load_ids), new_load_id).otherwise(
        F.col("load_id")
    )
    txn.replace(LEDGER, ledger_df.withColumn("load_id", remapped_load_id))
    return new_load_id


def _commit_load(txn: Transaction, load_id: str) -> str:
    ledger_entries_df = (
        txn.read(BRONZE, [load_id])
        .groupBy(F.col("_source_file").alias("file_name"))
        .agg(
            F.lit(load_id).alias("load_id"),
            F.max("_loaded_at").alias("loaded_at"),
            F.count("*").alias("n_rows"),
            F.max(readable_date(F.col("time_period"))).alias("newest_date"),
        )
    )
    txn.append(LEDGER, ledger_entries_df)
    txn.compact(LEDGER)
    txn.commit()
    return load_id
