"""Tests for versioned tables, the writer lock and the shared scratch directory."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratehouse.plans.repair import obsolete_folders
from ratehouse.schemas import RATE_MONTH_PARTITION, Table
from ratehouse.sources.lock import writer_lock
from ratehouse.sources.scratch import materialize, scratch_scope, shared_root
from ratehouse.sources.store import ConcurrentWriteError
from tests.samples import collect_sorted_rows, make_series_df

RATES = Table(
    "rates",
    {"rate_date": "date", "currency": "string", "units_per_eur": "double"},
    RATE_MONTH_PARTITION,
)
MONTH = [None] * 30


def stored(snapshot):
    return [
        rate
        for _, rate in collect_sorted_rows(
            snapshot.read(RATES), "rate_date", "units_per_eur"
        )
    ]


def test_reader_snapshot_is_isolated_from_table_overwrite(spark, warehouse):
    warehouse.publish(RATES, make_series_df(spark, USD=[1, *MONTH, 2]))
    snapshot = warehouse.latest()
    warehouse.publish(RATES, make_series_df(spark, USD=[3]))
    assert (stored(snapshot), stored(warehouse.latest())) == ([1, 2], [3])


def test_failed_and_uncommitted_writes_are_not_visible(spark, warehouse):
    rates = warehouse.publish(RATES, make_series_df(spark, USD=[1]))
    failing_df = rates.withColumn(
        "currency", F.raise_error("lost an executor").cast("string")
    )

    with pytest.raises(Exception, match="lost an executor"):
        warehouse.publish(RATES, failing_df)
    warehouse.latest().draft().replace(RATES, make_series_df(spark, USD=[2]))

    assert stored(warehouse.latest()) == [1]


def test_second_commit_on_same_version_is_rejected(warehouse):
    first_txn = warehouse.latest().draft()
    second_txn = warehouse.latest().draft()
    first_txn.commit()
    with pytest.raises(ConcurrentWriteError):
        second_txn.commit()


def test_partition_overwrite_keeps_other_partitions_and_makes_old_files_obsolete(
    spark, warehouse
):
    warehouse.publish(RATES, make_series_df(spark, USD=[1, *MONTH, 2]))
    january_path, february_path = warehouse.latest().paths(RATES)

    txn = warehouse.latest().draft()
    with pytest.raises(ValueError, match="being kept"):
        txn.replace(RATES, make_series_df(spark, USD=[5]), ["2025-02-01"])
    txn.replace(RATES, make_series_df(spark, USD=[5]), ["2025-01-01"])
    snapshot = txn.commit()

    assert stored(snapshot) == [5, 2] and snapshot.paths(RATES)[1] == february_path
    assert (
        obsolete_folders(warehouse, keep=1),
        obsolete_folders(warehouse, keep=2),
    ) == ([january_path], [])


def test_appended_parts_are_compacted_above_max_parts(spark, warehouse):
    log_table = Table("log", RATES.columns)
    txn = warehouse.latest().draft()
    part_counts = []
    for rate in (1, 2, 3):
        txn.append(log_table, make_series_df(spark, USD=[rate]))
        txn.compact(log_table, max_parts=2)
        part_counts.append(len(txn.keys(log_table)))

    assert part_counts == [1, 2, 1]
    assert collect_sorted_rows(txn.commit().read(log_table), "units_per_eur") == [
        (1,),
        (2,),
        (3,),
    ]


def test_writer_lock_is_exclusive_and_renews_its_lease(warehouse):
    with writer_lock(warehouse.root, lease_seconds=1):
        time.sleep(1.5)
        with pytest.raises(ConcurrentWriteError), writer_lock(
            warehouse.root, lease_seconds=1
        ):
            pass
    with writer_lock(warehouse.root):
        pass


def test_stale_lock_from_killed_job_expires(warehouse):
    lock_file = Path(warehouse.root.path, "locks", "killed")
    lock_file.parent.mkdir(parents=True)
    lock_file.touch()
    os.utime(lock_file, (0, time.time() - 3600))

    with writer_lock(warehouse.root):
        assert lock_file.exists()


def test_intermediate_results_stay_in_shared_directory_until_scope_exits(spark):
    with scratch_scope(spark):
        file = Path(
            materialize(spark.range(3), "numbers")
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(
            shared_root(spark).removeprefix("file:")
        )
    assert not file.exists()
