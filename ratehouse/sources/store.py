"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory is not atomic, so data files are immutable. Spark writes each change
to a new directory, and a numbered commit file then lists the directories that make up every table.
Until that file appears, readers see the previous version; a failed job leaves only orphaned
directories behind. The file system must support atomic file renames.

    <root>/commits/00000007.json
    <root>/<table>/<write id>/[part=<key>/]*.parquet
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.schemas import Table
from ratehouse.sources.location import Location
from ratehouse.sources.scratch import create_local_df, materialize

_PARTITION_COLUMN = "part"
# Large enough that two months rarely hash to the same bucket, regardless of the session's shuffle partitions.
_PARTITION_BUCKETS = 200
# Above roughly this many directories, Spark launches a separate job just to list a table's files.
MAX_APPENDED_PARTITIONS = 30
_BUCKETS_METADATA_KEY = "currency_buckets"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job is writing to the same location or has modified it since this job read it."""


class TableStore:
    """A directory of tables that are versioned together."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.commits = self.root / "commits"

    def latest(self) -> Version:
        """Return the latest committed version, or the empty version 0 if there are no commits."""
        version_numbers = [
            int(name[:-5]) for name in self.commits.names() if name.endswith(".json")
        ]
        return self.version(max(version_numbers, default=0))

    def version(self, number: int) -> Version:
        if number == 0:
            return Version(self, 0)
        return Version(self, number, **json.loads(self.commit_file(number).read_text()))

    def commit_file(self, number: int) -> Location:
        return self.commits / f"{number:08d}.json"

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table, commit, and return the stored result."""
        txn = self.latest().draft()
        txn.replace(table, df)
        return txn.commit().read(table)


@dataclass
class Version:
    """The store as of one commit: each table's partition paths (``parts``) and job metadata (``notes``)."""

    store: TableStore
    number: int
    parts: dict[str, dict[str, str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        return table.name in self.parts

    def keys(self, table: Table) -> list[str]:
        """Return the table's sorted partition keys."""
        return sorted(self.parts.get(table.name, {}))

    def keys_changed_since(self, base_version: Version, table: Table) -> list[str]:
        """Return the keys of partitions added, rewritten or dropped since ``base_version``."""
        old_partitions, new_partitions = (
            version.parts.get(table.name, {}) for version in (base_version, self)
        )
        return sorted(
            {key for key, _ in old_partitions.items() ^ new_partitions.items()}
        )

    def keys_touched(self, table: Table, df: DataFrame) -> list[str]:
        """Return the distinct partition keys of ``df``. The date range and bucket count bound the result size."""
        return sorted(
            row.key
            for row in df.select(self._key_of(table).alias("key")).distinct().collect()
        )

    def currency_bucket(self) -> Column:
        """Return the partition key suffix for a currency's bucket, or an empty string if the store is unbucketed."""
        n_buckets = self.notes.get(_BUCKETS_METADATA_KEY)
        return (
            F.concat(F.lit("_"), F.pmod(F.xxhash64("currency"), n_buckets))
            if n_buckets
            else F.lit("")
        )

    def paths(self, table: Table, keys: Collection[str] | None = None) -> list[str]:
        """Return the table's partition paths in key order, for use by any Parquet reader."""
        partitions = sorted(self.parts.get(table.name, {}).items())
        selected_paths = [
            path for key, path in partitions if keys is None or key in keys
        ]
        return [
            path if _is_external_path(path) else (self.store.root / path).path
            for path in selected_paths
        ]

    def own_folders(self) -> set[str]:
        """Return the directories under the store root that this version references."""
        return {
            path
            for paths in self.parts.values()
            for path in paths.values()
            if not _is_external_path(path)
        }

    def read(self, table: Table, keys: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. A table that was never written reads as empty."""
        paths = self.paths(table, keys)
        if not paths:
            return create_local_df(self.store.spark, [], table.ddl)
        return self.store.spark.read.schema(table.ddl).parquet(*paths)

    def draft(self) -> Transaction:
        """Begin a transaction for the next version."""
        return Transaction(
            self.store, self.number + 1, *copy.deepcopy((self.parts, self.notes))
        )

    def _key_of(self, table: Table) -> Column:
        key = F.expr(table.partition).cast("string")
        return F.concat(key, self.currency_bucket()) if table.by_currency else key


class Transaction(Version):
    """An uncommitted version. The writer can read and validate it, but other readers cannot see it."""

    def split_by_currency(self, n_buckets: int) -> None:
        """Bucket by currency so that an update rewrites only its bucket. A non-empty store keeps its layout."""
        if not self.parts:
            self.notes.setdefault(_BUCKETS_METADATA_KEY, n_buckets)

    def replace(
        self, table: Table, df: DataFrame, keys: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the partitions in ``keys``; ``df`` may add new partitions."""
        self._swap(table, self._write(table, df), keys)

    def merge(
        self,
        table: Table,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert rows with unique keys into the affected partitions, and return the materialized updates.

        ``merge_fn`` reduces the union of existing and new rows to one row per key.
        """
        if not self.keys(table):
            self.replace(table, updates_df)
            return self.read(table)
        updates_df = materialize(updates_df, "arrived")
        keys = self.keys_touched(table, updates_df)
        self.replace(
            table, merge_fn(self.read(table, keys).unionByName(updates_df)), keys
        )
        return updates_df

    def append(self, table: Table, df: DataFrame) -> str:
        """Append rows as a new partition and return its key. Only for tables without a partition expression."""
        if table.partition:
            raise ValueError(f"{table.name} is partitioned; replace its parts instead")
        new_partitions = self._write(table, df)
        self.parts.setdefault(table.name, {}).update(new_partitions)
        return next(iter(new_partitions))

    def compact(self, table: Table, max_parts: int = MAX_APPENDED_PARTITIONS) -> None:
        """Compact an unpartitioned table into one directory if appends have created more than ``max_parts``."""
        if len(self.keys(table)) > max_parts:
            self.replace(table, self.read(table).hint("rebalance"))

    def attach(self, table: Table, path: str) -> str:
        """Register external Parquet files as a new partition without copying them, and return its key."""
        key = uuid.uuid4().hex
        self.parts.setdefault(table.name, {})[key] = Location(
            self.store.spark, path
        ).uri()
        return key

    def detach(self, table: Table, key: str) -> None:
        """Drop a partition from the table. Its files are retained for earlier versions."""
        del self.parts[table.name][key]

    def commit(self) -> Version:
        """Make this version visible to readers. Raise ``ConcurrentWriteError`` if another writer committed first."""
        pending_file = self.store.commits / f"{uuid.uuid4().hex}.pending"
        pending_file.write_text(
            json.dumps({"parts": self.parts, "notes": self.notes}, indent=1)
        )
        try:
            pending_file.rename(self.store.commit_file(self.number))
        except FileExistsError as error:
            pending_file.remove()
            raise ConcurrentWriteError(
                f"version {self.number} of {self.store.root.path} was committed by another job"
            ) from error
        return Version(self.store, self.number, self.parts, self.notes)

    def _swap(
        self, table: Table, new_partitions: dict[str, str], keys: Collection[str] | None
    ) -> None:
        existing_partitions = {} if keys is None else self.parts.get(table.name, {})
        retained_partitions = {
            key: path for key, path in existing_partitions.items() if key not in keys
        }
        if retained_partitions.keys() & new_partitions.keys():
            raise ValueError(
                f"some rows belong to parts of {table.name} that are being kept"
            )
        self.parts[table.name] = retained_partitions | new_partitions

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        df = df.select(*table.columns)
        if table.partition:
            keyed_df = df.withColumn(_PARTITION_COLUMN, self._key_of(table))
            if not table.grouped:
                # Rebalancing splits large partitions across tasks and coalesces small ones.
                keyed_df = keyed_df.hint(
                    "rebalance", _PARTITION_BUCKETS, _PARTITION_COLUMN
                )
            return self._write_parts(table, keyed_df)
        key = uuid.uuid4().hex
        df.write.parquet((self.store.root / table.name / key).path)
        return {key: f"{table.name}/{key}"}

    def _write_parts(self, table: Table, keyed_df: DataFrame) -> dict[str, str]:
        relative_path = f"{table.name}/{uuid.uuid4().hex}"
        output_dir = self.store.root / relative_path
        keyed_df.write.partitionBy(_PARTITION_COLUMN).parquet(output_dir.path)
        partition_dirs = [
            name
            for name in output_dir.names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            name.partition("=")[2]: f"{relative_path}/{name}" for name in partition_dirs
        }


def _is_external_path(path: str) -> bool:
    """Return whether a partition is outside the store. External partitions are recorded as full URIs."""
    return ":/" in path
