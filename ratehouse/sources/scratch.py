"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratehouse.sources.location import Location

_APPLICATION_FOLDER = f"ratehouse-{uuid.uuid4().hex}"
_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratehouse-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, deleted when the enclosing scratch scope or the application ends."""
    parent_dir = _scope.get()
    if parent_dir is None:
        parent_dir = Location(spark, shared_root(spark)) / _APPLICATION_FOLDER
        if not parent_dir.exists():
            parent_dir.make_folder()
            parent_dir.remove_at_exit()
    return (parent_dir / f"{label}-{uuid.uuid4().hex}").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data created inside the block. Streams need this for every micro-batch."""
    scope_dir = Location(spark, scratch_path(spark, "scope"))
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage by writing it to Parquet.

    Unlike a cache, a written table survives executor loss and gives the optimizer its true size.
    A later join broadcasts it only if it is small, and can otherwise split a skewed key, which
    Spark won't do when one side comes directly from an aggregation on that key.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame (parameters, names or report rows) without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
