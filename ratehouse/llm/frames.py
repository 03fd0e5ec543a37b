"""Shared Spark helpers for the corpus operators: row identity, text batching and materialization."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratehouse.llm.arrays import run_starts, split_by_weight
from ratehouse.sources.scratch import scratch_path, scratch_scope

# Texts are processed in slices of about this size, so that their arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
IDENTITY_SCHEMA = "struct<unnamed: boolean, doc_id: long, text_hash: long>"

_MATERIALIZE_CONF = {
    # A materialized step's shuffle files are never reread, but would otherwise remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch has two copies outside the JVM heap, and rows here can be large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def identity() -> Column:
    """Return a key that distinguishes documents even with duplicate or null ids. It sorts by id, nulls last."""
    # The cast matches the materialized type exactly, so joining on this key needs no second shuffle.
    return F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")).cast(
        IDENTITY_SCHEMA
    )


def wrap_with_identity(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct alongside its ``identity`` to avoid column collisions in joins."""
    return docs.select(F.struct("*").alias("row"), identity().alias("identity"))


def array_literal(values: Iterable[int]) -> Column:
    """Build an array literal of one or more integers without a JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage, where it survives executor loss, and free its shuffle files."""
    return _write_and_reload(df, scratch_path(df.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, build_result: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the output of ``build_result``, then delete any intermediate results it materialized."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return _write_and_reload(build_result(), path)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Split a column into slices of whole texts, as UTF-8 bytes. Nulls become empty texts."""
    texts = texts.cast(pa.large_binary())
    for row_slice in split_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes
    ):
        yield row_slice, [text or b"" for text in texts[row_slice].to_pylist()]


def iter_sorted_groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Group rows already sorted by ``key`` into (value, batches) pairs, without buffering a whole group."""

    def split_by_key(batch: pa.RecordBatch) -> Batches:
        starts = run_starts(batch[key].to_numpy()).tolist()
        return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))

    return groupby(
        chain.from_iterable(map(split_by_key, batches)),
        lambda batch: batch[key][0].as_py(),
    )


def map_stream(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each task's Arrow batch stream; it yields output batches as columns in ``ddl`` order."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Columns]], ddl: str
) -> DataFrame:
    """Like ``map_stream``, but apply ``func`` to one batch at a time."""
    return map_stream(df, lambda batches: chain.from_iterable(map(func, batches)), ddl)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, list[bytes]], Columns],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of rows and their ``text`` values; it returns the columns of ``ddl``."""

    def map_slices(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice, texts in iter_text_slices(batch["text"], slice_bytes):
            yield func(batch[row_slice], texts)

    return map_batches(df, map_slices, ddl)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with ExitStack() as stack:
        for key, value in _MATERIALIZE_CONF.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
