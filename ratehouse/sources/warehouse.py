"""Read access to the warehouse and its published snapshot."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.schemas import GOLD_DAILY, GOLD_MONTHLY, SILVER
from ratehouse.sources.bronze import Bronze
from ratehouse.sources.location import Location
from ratehouse.sources.snapshot import PublishedTable
from ratehouse.sources.store import TableStore

DASHBOARD_COLUMNS = (
    "rate_date",
    "currency",
    "units_per_eur",
    "daily_return",
    "volatility_20d",
)

# Matches quoted text and hints (captured in group 1 and preserved) or SQL comments (stripped).
_QUOTED_OR_COMMENT = re.compile(
    r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|/\*\+.*?\*/)|--[^\n]*|/\*.*?\*/""",
    re.DOTALL,
)
# Query plan nodes that can run an external program or call into the JVM.
_EXTERNAL_CODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)


class NoGoldError(LookupError):
    """Raised when no gold tables exist at the requested location."""


class NotAQueryError(ValueError):
    """Raised when SQL text is not a single read-only query."""


@dataclass(frozen=True)
class GoldTables:
    """The daily and monthly gold tables of one version. ``source`` is ``warehouse`` or ``published``."""

    source: str
    daily: DataFrame
    monthly: DataFrame

    def dashboard_daily(self) -> DataFrame:
        """Return the daily dashboard columns, ordered by currency and date."""
        return self.daily.select(*DASHBOARD_COLUMNS).orderBy("currency", "rate_date")

    def dashboard_monthly(self) -> DataFrame:
        """Return the monthly table, ordered by currency and month."""
        return self.monthly.orderBy("currency", "month")

    def sql(self, query: str) -> DataFrame:
        """Run a read-only query against ``gold_daily`` and ``gold_monthly``.

        The query is wrapped in a subquery, where Spark's grammar does not allow write statements.
        Script transforms and reflection are also rejected, since they could write. The query can still
        read anything the session can access.
        """
        stripped_query = _QUOTED_OR_COMMENT.sub(lambda match: match[1] or " ", query)
        subquery = (
            stripped_query.rstrip("; \t\r\n").replace("{", "{{").replace("}", "}}")
        )
        try:
            result_df = self.daily.sparkSession.sql(
                "WITH gold_daily AS (SELECT * FROM {daily}),"
                " gold_monthly AS (SELECT * FROM {monthly})"
                f" SELECT * FROM (\n{subquery}\n)",
                daily=self.daily,
                monthly=self.monthly,
            )
        except ParseException as error:
            raise NotAQueryError(
                f"expected a single read-only query: {query!r}"
            ) from error
        if _EXTERNAL_CODE_PATTERN.search(
            result_df._jdf.queryExecution().analyzed().toJSON()
        ):
            raise NotAQueryError(
                f"a query may not run scripts or use reflection: {query!r}"
            )
        return result_df


class Warehouse(TableStore):
    """A directory containing the bronze layer and its derived tables. The latter are versioned together."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.bronze = Bronze(spark, (self.root / "bronze").path)

    def silver(self) -> DataFrame:
        """Return the non-null silver rates, one per currency and date."""
        return self.latest().read(SILVER).filter(F.col("units_per_eur").isNotNull())

    def gold(self) -> GoldTables:
        version = self.latest()
        if not (version.has(GOLD_DAILY) and version.has(GOLD_MONTHLY)):
            raise NoGoldError(f"{self.root.path} holds no gold tables yet")
        return GoldTables(
            "warehouse", version.read(GOLD_DAILY), version.read(GOLD_MONTHLY)
        )


class Snapshot:
    """A directory with sorted copies of the gold tables, readable without the warehouse."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = Location(spark, root)
        self.daily = PublishedTable(self.root, GOLD_DAILY)
        self.monthly = PublishedTable(self.root, GOLD_MONTHLY)

    def gold(self) -> GoldTables:
        if not (self.daily.exists() and self.monthly.exists()):
            raise NoGoldError(f"{self.root.path} holds no gold tables yet")
        return GoldTables("published", self.daily.read(), self.monthly.read())


def open_gold(
    spark: SparkSession, warehouse_path: str | None, snapshot_path: str | None
) -> GoldTables:
    """Read the gold tables from the warehouse, falling back to the snapshot if no warehouse exists.

    A warehouse without gold tables is an error, so stale data cannot mask a build that never ran.
    """
    for source_cls, path in ((Warehouse, warehouse_path), (Snapshot, snapshot_path)):
        if path and (source := source_cls(spark, path)).root.exists():
            return source.gold()
    raise NoGoldError(
        f"no warehouse at {warehouse_path} and no snapshot at {snapshot_path}"
    )
