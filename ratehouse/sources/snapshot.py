"""Published tables, stored as plain Parquet at fixed paths so that any tool can read them.

    <root>/<table>/<file>.parquet
    <root>/<table>.json             manifest of per-month digests, written last

Executors write the files with Arrow, because Spark's writer orders the Parquet footer differently from
one process to the next. The directory must therefore be on a file system that Arrow also supports.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratehouse.schemas import Table
from ratehouse.sources.location import Location

_SUFFIX = ".parquet"
_NO_ROWS = "empty"
_OWN_FILE = re.compile(rf"(\d{{4}}-\d\d-\d\d(-\d+)?|{_NO_ROWS})\{_SUFFIX}")


class PublishedTable:
    """One table of a snapshot. Each file is replaced atomically, but a multi-file export is not atomic."""

    def __init__(self, root: Location, table: Table) -> None:
        self.table = table
        self.folder = root / table.name
        self._digests = root / f"{table.name}.json"

    def exists(self) -> bool:
        """Return whether at least one export has completed."""
        return self._digests.exists()

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.table.ddl).parquet(self.folder.path)

    def digests(self) -> dict[str, str | None]:
        """Return each month's content digest, or None for months whose export was interrupted."""
        default_digests = dict.fromkeys(
            map(_get_file_month, self._files() - {_NO_ROWS})
        )
        try:
            return default_digests | (
                json.loads(self._digests.read_text()) if self.exists() else {}
            )
        except json.JSONDecodeError:
            return default_digests

    def replace(
        self, df: DataFrame, months: Collection[str], digests: dict[str, str]
    ) -> None:
        """Overwrite the given months and record all digests. Each row's ``file`` must start with its month.

        Existing files in those months that receive no rows are rewritten as empty files.
        """
        if self.exists():
            self._note(
                {
                    month: digest
                    for month, digest in digests.items()
                    if month not in months
                }
            )
        self.folder.make_folder()
        dir_uri = self.folder.uri()
        schema = to_arrow_schema(StructType.fromDDL(self.table.ddl))

        def write_group(group: pa.Table) -> pa.Table:
            _write_sorted_file(
                group.select(schema.names).cast(schema),
                dir_uri,
                group["file"][0].as_py(),
            )
            return group.select(["file"]).slice(0, 1)

        groups = df.select(*self.table.columns, F.col("file").cast("string")).groupBy(
            "file"
        )
        written = (
            {
                row.file
                for row in groups.applyInArrow(write_group, "file string").collect()
            }
            if months
            else set()
        )
        existing = self._files()
        to_truncate = (
            {name for name in existing - written if _get_file_month(name) in months}
            if existing
            else {_NO_ROWS}
        )
        for name in to_truncate:
            _write_sorted_file(schema.empty_table(), dir_uri, name)
        self._note(digests)

    def _files(self) -> set[str]:
        return {
            name.removesuffix(_SUFFIX)
            for name in self.folder.names()
            if _OWN_FILE.fullmatch(name)
        }

    def _note(self, digests: dict[str, str]) -> None:
        self._digests.write_text(
            json.dumps(digests, indent=1, sort_keys=True), overwrite=True
        )


def _get_file_month(file: str) -> str:
    return f"{file[:7]}-01"


def _write_sorted_file(arrow_table: pa.Table, dir_uri: str, name: str) -> None:
    """Write sorted rows via a hidden temp file, so a failed or retried task never exposes a partial file."""
    fs, path = FileSystem.from_uri(quote(dir_uri, safe=":/@"))
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    sorted_table = arrow_table.sort_by(
        [(column, "ascending") for column in arrow_table.column_names]
    ).combine_chunks()
    pq.write_table(sorted_table, temp_path, filesystem=fs)
    fs.move(temp_path, f"{path}/{name}{_SUFFIX}")
