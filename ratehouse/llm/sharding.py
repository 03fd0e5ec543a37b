"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Each round computes the exact byte count below a set of probe keys and narrows each splitter's range
to the two probes around its target. This reads only keys and sizes. The documents themselves are
shuffled once, after all splitters have converged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.llm.arrays import lengths_to_offsets
from ratehouse.llm.frames import array_literal, materialize

ROW_OVERHEAD_BYTES = 8

_ID_BITS = 23
_PROBES_PER_ROUND = 1 << 14
_MIN_PROBES_PER_RANGE = 8
_MAX_PART_BYTES = 1 << 30


@dataclass(frozen=True)
class _Histogram:
    """Statistics for the non-empty bins between probes, in key order."""

    lowest: np.ndarray
    highest: np.ndarray
    n_bytes: np.ndarray
    n_rows: np.ndarray
    largest_row: np.ndarray


def shard(docs: DataFrame, n_shards: int, tolerance: float = 0.001) -> DataFrame:
    """Return each input row as the struct ``row``, with its ``size``, ``shard`` and ``slot`` within the shard.

    A row's size is the UTF-8 byte length of its text (0 for null) plus 8. Slots are consecutive from 0.
    Each boundary is within ``tolerance`` times the shard size of its ideal position, or as close as
    document boundaries allow. Rows are ordered by text hash, so duplicates are adjacent; a group of
    duplicates with more bytes than the largest document may be split by id. Rows with the same id and
    text go to the same shard. Small inputs may leave some shards empty.

    Each shard is sorted in as many partitions as the session's shuffle partition count requires, so
    the number of shards doesn't limit parallelism.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), _sort_key().alias("key"), size.alias("size")
    )
    sizes = materialize(keyed_docs.drop("row"), "sizes")

    histogram = _build_histogram(
        sizes, _generate_probes(np.array([0]), np.array([np.iinfo(np.int64).max]))
    )
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions_per_shard = math.ceil(
        max(n_tasks, histogram.n_bytes.sum() / _MAX_PART_BYTES) / n_shards
    )
    n_partitions = n_shards * partitions_per_shard
    splitters, row_offsets = _refine_partition_bounds(
        sizes, histogram, n_partitions, tolerance * histogram.n_bytes.sum() / n_shards
    )

    row_offsets = row_offsets.reshape(n_shards, partitions_per_shard)
    first_slot = F.get(
        array_literal((row_offsets - row_offsets[:, :1]).ravel()), "part"
    )
    partition_window = Window.partitionBy("part").orderBy(
        "key", "row.doc_id", F.xxhash64("row.text")
    )
    return (
        keyed_docs.withColumn("part", _range_partition_index(splitters))
        .repartitionById(n_partitions, "part")
        .select(
            "row",
            "size",
            F.floor(F.col("part") / partitions_per_shard).cast("int").alias("shard"),
            (first_slot + F.row_number().over(partition_window) - 1).alias("slot"),
        )
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of ``shard`` to one new directory per shard. File name order matches slot order."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _sort_key() -> Column:
    """Build a non-negative sort key with the text hash in the high bits and the id hash in the low bits."""
    text_bits = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64("text"), _ID_BITS + 1), _ID_BITS
    )
    return text_bits + F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _ID_BITS)


def _refine_partition_bounds(
    sizes: DataFrame, histogram: _Histogram, n_partitions: int, tolerance_bytes: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return partition start keys (omitting the first and trailing empty partitions) and all row offsets."""
    if not len(histogram.lowest):
        return np.zeros(0, np.int64), np.zeros(n_partitions, np.int64)
    targets = histogram.n_bytes.sum() * (np.arange(1, n_partitions) / n_partitions)
    while True:
        byte_offsets = lengths_to_offsets(histogram.n_bytes)
        bins = byte_offsets.searchsorted(targets, "right") - 1
        nearest_edges = bins + (
            byte_offsets[bins + 1] - targets < targets - byte_offsets[bins]
        )
        lowest = histogram.lowest[bins]
        highest = histogram.highest[bins]
        is_oversized = histogram.n_bytes[bins] > histogram.largest_row.max()
        is_splittable = (lowest >> _ID_BITS < highest >> _ID_BITS) | is_oversized & (
            lowest < highest
        )
        needs_refinement = is_splittable & (
            np.abs(byte_offsets[nearest_edges] - targets) > tolerance_bytes
        )
        if not needs_refinement.any():
            splitters = histogram.lowest[
                nearest_edges[nearest_edges < len(histogram.lowest)]
            ]
            return (
                splitters,
                lengths_to_offsets(histogram.n_rows)[
                    np.concatenate([[0], nearest_edges])
                ],
            )
        next_bin_starts = histogram.lowest[
            np.minimum(bins + 1, len(histogram.lowest) - 1)
        ]
        probes = np.concatenate(
            [
                lowest,
                next_bin_starts,
                _generate_probes(lowest[needs_refinement], highest[needs_refinement]),
            ]
        )
        histogram = _build_histogram(sizes, np.unique(probes))


def _generate_probes(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """Generate evenly spaced probes in each key range, always including one that separates its endpoints."""
    probes_per_range = max(_PROBES_PER_ROUND // len(lowest), _MIN_PROBES_PER_RANGE)
    steps = np.maximum((highest - lowest) // probes_per_range, 1)
    return np.unique(
        np.maximum(
            highest[:, None] - steps[:, None] * np.arange(probes_per_range),
            lowest[:, None],
        )
    )


def _build_histogram(sizes: DataFrame, probes: np.ndarray) -> _Histogram:
    @F.arrow_udf("long")
    def assign_bins(keys: pa.Array) -> pa.Array:
        return pa.array(probes.searchsorted(keys.to_numpy(), "right"))

    bins = sizes.groupBy(assign_bins("key").alias("bin")).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*"), F.max("size")
    )
    return _Histogram(
        *(column.to_numpy() for column in bins.toArrow().sort_by("bin").columns[1:])
    )


def _range_partition_index(splitters: np.ndarray) -> Column:
    """Count the splitters at or below ``key``. The binary search runs in the JVM, so the texts stay there."""
    if not len(splitters):
        return F.lit(0)
    sorted_splitters = array_literal(splitters)
    steps = [1 << power for power in reversed(range(len(splitters).bit_length()))]

    def advance_search(rank: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_splitters, rank + step - 1) <= F.col("key"), rank + step
        ).otherwise(rank)

    return F.aggregate(F.lit(steps), F.lit(0), advance_search)
