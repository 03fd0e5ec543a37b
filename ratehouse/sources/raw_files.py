"""Read raw CSV files as strings, resolving columns from each file's header.

Spark binds CSV columns by position across all files, but each delivery has its own column order.
Reading therefore takes two scans: one extracts each file's header, the other reads the records by
position and maps them to columns using that header. Both scans split large files across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.text import trim_spaces
from ratehouse.session import configure_listing_parallelism
from ratehouse.sources.location import Location
from ratehouse.sources.scratch import create_local_df, materialize

# Maps provider columns to CSV header names, in the usual delivery order.
HEADER = {
    "series_key": "KEY",
    "freq": "FREQ",
    "currency": "CURRENCY",
    "currency_denom": "CURRENCY_DENOM",
    "exr_type": "EXR_TYPE",
    "exr_suffix": "EXR_SUFFIX",
    "time_period": "TIME_PERIOD",
    "obs_value": "OBS_VALUE",
}
REQUIRED_COLUMNS = ("currency", "currency_denom", "time_period", "obs_value")

CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    # A newline never occurs within a line. The default, NUL, would be dropped before a quote.
    "charToEscapeQuoteEscaping": "\n",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On a mounted directory, Hadoop's checksum file lookup fails if the file name contains a colon.
_NO_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_GLOB_CHARACTERS = frozenset("*?[]{}\\")
_DEFAULT_MAX_FIELDS = 2_048
_NOT_BLANK = r"[^\x00-\x20]"
_HEADER_FIELD = r'\G("(?:[^"]++|"")*+"|[^,]*+),'


@dataclass(frozen=True)
class RawFiles:
    """Headers, records and record counts for a set of raw files.

    ``headers`` has ``file_name`` and ``complete`` for each file with a header. ``records`` has
    ``file_name`` and the requested columns, as strings, for files with a complete header. ``sizes``
    has ``n_records`` for each file with records, counted without shuffling the records themselves.
    """

    headers: DataFrame
    records: DataFrame
    sizes: DataFrame


class RawFileReader:
    """Reads the files in a directory that match a glob. Reading files by name avoids a directory listing."""

    def __init__(self, folder: Location, pattern: str) -> None:
        self._folder = folder
        self._pattern = pattern

    def read(
        self,
        file_names: Sequence[str] | None = None,
        columns: Sequence[str] = REQUIRED_COLUMNS,
    ) -> RawFiles:
        """Read the named files, or all matching files by default. Empty and missing fields become null."""
        lines_df = self._scan(file_names, "text", ("value",), lineSep="\n")
        layouts_df = materialize(
            _column_positions(_extract_headers(lines_df, HEADER[columns[-1]]), columns),
            "layouts",
        )

        max_position = F.when(F.col("complete"), F.array_max(F.array(*columns)))
        n_fields, n_commas = layouts_df.agg(
            F.max(max_position), F.max("n_commas")
        ).first()
        fields = tuple(
            f"field_{position}" for position in range(1, (n_fields or 1) + 1)
        )
        # A single line exceeding the parser's maxColumns would fail the scan for all files.
        max_columns = max(_DEFAULT_MAX_FIELDS, (n_commas or 0) + 2)
        raw_df = self._scan(
            file_names, "csv", fields, maxColumns=max_columns, **CSV_DIALECT
        )

        records_df = (
            raw_df.join(layouts_df.filter("complete"), "file_name")
            .withColumns({name: F.elt(name, *fields) for name in columns})
            .select(
                *[_strip_trailing_cr(F.col(name)).alias(name) for name in columns],
                "file_name",
            )
            .replace("", None, list(columns))
        )
        counts_df = raw_df.groupBy("file_name").agg(F.count("*").alias("n_records"))
        return RawFiles(
            layouts_df.select("file_name", "complete"), records_df, counts_df
        )

    def _scan(
        self,
        file_names: Sequence[str] | None,
        file_format: str,
        columns: tuple[str, ...],
        **options: object,
    ) -> DataFrame:
        spark = self._folder.spark
        ddl = ", ".join(f"{name} string" for name in columns)
        if not self._folder.exists():
            return create_local_df(
                spark, [], f"{ddl}, file_name string, split_start bigint"
            )
        # Spark would expand names containing glob characters, so filter a directory scan for those instead.
        load_by_path = bool(file_names) and _GLOB_CHARACTERS.isdisjoint(
            "".join(file_names)
        )
        paths = (
            [(self._folder / name).path for name in file_names]
            if load_by_path
            else self._folder.path
        )
        configure_listing_parallelism(spark)
        reader = spark.read.options(
            pathGlobFilter=self._pattern, **_NO_CHECKSUMS, **options
        )
        df = reader.load(paths, file_format, ddl).withColumns(
            {
                "file_name": _file_name(),
                "split_start": F.col("_metadata.file_block_start"),
            }
        )
        return (
            df
            if load_by_path or file_names is None
            else df.filter(F.col("file_name").isin(*file_names))
        )


def _extract_headers(lines_df: DataFrame, header_name: str) -> DataFrame:
    """Return each file's first non-blank line as ``header``, or an empty string if it lacks ``header_name``.

    Blanking lines that lack the name collapses a file's records into one group. ``n_commas`` is the
    maximum comma count among the file's very long lines, or null if it has none.
    """
    line = F.col("value")
    # Cheap pre-filter: most records lack the header name's underscore and skip the case-insensitive match.
    may_be_header = line.contains("_") if "_" in header_name else F.lit(True)
    header = F.when(
        may_be_header & F.upper(line).contains(header_name), line
    ).otherwise("")
    n_commas = F.when(
        F.octet_length(line) >= _DEFAULT_MAX_FIELDS, F.regexp_count(line, F.lit(","))
    )
    return (
        lines_df.filter(line.rlike(_NOT_BLANK))
        .withColumns({"header": header, "number": F.monotonically_increasing_id()})
        .groupBy("file_name", "split_start", "header")
        .agg(F.min("number").alias("number"), F.max(n_commas).alias("n_commas"))
        .groupBy("file_name")
        .agg(
            F.min_by("header", F.struct("split_start", "number")).alias("header"),
            F.max("n_commas").alias("n_commas"),
        )
    )


def _column_positions(headers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's 1-based position per header (0 if missing), and ``complete`` if all are present."""
    header = F.concat(_strip_trailing_cr(F.col("header")), F.lit(","))
    header_names = F.transform(
        F.regexp_extract_all(header, F.lit(_HEADER_FIELD)),
        lambda field: F.upper(trim_spaces(F.btrim(trim_spaces(field), F.lit('"')))),
    )
    positions = [
        F.array_position("titles", HEADER[name]).cast("int").alias(name)
        for name in columns
    ]
    return (
        headers_df.withColumn("titles", header_names)
        .select("file_name", "n_commas", *positions)
        .withColumn("complete", F.array_min(F.array(*columns)) > 0)
    )


def _file_name() -> Column:
    """Return the decoded base name of each row's source file. Spark reports it URL-encoded."""
    name = F.col("_metadata.file_name")
    return F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)


def _strip_trailing_cr(text: Column) -> Column:
    """Strip the carriage return that a CRLF line ending leaves on the last field."""
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
