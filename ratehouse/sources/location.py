"""Listing, renaming and small-file I/O on any file system the Spark session can access."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _apache(self):
        return self.spark.sparkContext._jvm.org.apache

    @cached_property
    def _path(self):
        return self._apache.hadoop.fs.Path(self.path)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def modified_at(self) -> float:
        """Return the modification time in epoch seconds, according to the storage system's clock."""
        return self._system.getFileStatus(self._path).getModificationTime() / 1000

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return sorted entry names, or an empty list if the directory is missing. For bounded listings only."""
        # Join in the JVM, because one Py4J call per entry is slow.
        joined_paths = self._apache.commons.lang3.StringUtils.join(
            self._entries(), "\0"
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def listing(self) -> DataFrame:
        """List each directory entry as ``file_name``, including empty and hidden files that scans skip.

        As in Spark's own listing, the names go from the file system to the tasks without leaving the JVM.
        """
        collections = self._apache.commons.collections4
        to_string = collections.TransformerUtils.stringValueTransformer()
        paths = collections.CollectionUtils.collect(self._entries(), to_string)
        dataset = self.spark._jsparkSession.createDataset(
            paths, self._apache.spark.sql.Encoders.STRING()
        )
        return DataFrame(dataset.toDF(), self.spark).select(
            F.substring_index("value", "/", -1).alias("file_name")
        )

    def _entries(self):
        statuses = self._system.listStatus(self._path) if self.exists() else None
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return self._apache.commons.collections4.IteratorUtils.getIterator(paths)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        stream = self._system.create(self._path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, target: Location) -> None:
        """Rename this file. Raise ``FileExistsError`` if the target exists or the rename fails."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by the current job."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this path on application exit. Use only on paths created by the current application."""
        self._system.deleteOnExit(self._path)
