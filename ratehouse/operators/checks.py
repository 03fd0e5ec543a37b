"""Data quality checks. Each can list its violations; ``audit`` counts them for many checks in one scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.clock import (
    freshness_status,
    timestamp_literal,
    start_of_day,
    seconds_between,
)
from ratehouse.functions.rates import is_usable
from ratehouse.operators.gold import is_extreme
from ratehouse.schemas import GOLD_DAILY, GOLD_MONTHLY, RATE_KEY, SILVER
from ratehouse.settings import ERROR_AFTER_DAYS, EXTREME_MOVE, WARN_AFTER_DAYS
from ratehouse.sources.sizing import repartition_by_key, tasks_to_sort

REQUIRED_COLUMNS = {
    SILVER.name: ("rate_date", "currency", "units_per_eur"),
    GOLD_DAILY.name: ("rate_date", "currency"),
    GOLD_MONTHLY.name: ("month",),
}


@dataclass(frozen=True, eq=False)
class Check:
    """A row-level data quality rule; ``severity`` is the status reported if any row violates it."""

    name: str
    column: str
    violated: Column
    severity: str = "fail"

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.violated)


def not_null(column: str) -> Check:
    return Check("not_null", column, F.col(column).isNull())


def build_not_null_checks(table_name: str) -> list[Check]:
    """Build a not-null check for each required column of a silver or gold table."""
    return [not_null(column) for column in REQUIRED_COLUMNS[table_name]]


def positive_finite() -> Check:
    """Build a check that no rate is zero, negative, NaN or infinite."""
    return Check("positive_finite", "units_per_eur", ~is_usable(F.col("units_per_eur")))


def no_future_dates(today: date) -> Check:
    return Check("no_future_dates", "rate_date", F.col("rate_date") > today)


def build_silver_checks(today: date) -> list[Check]:
    """Build the checks that every silver row must pass before the gold tables are built."""
    return [
        *build_not_null_checks(SILVER.name),
        positive_finite(),
        no_future_dates(today),
    ]


def build_extreme_move_check(threshold: float = EXTREME_MOVE) -> Check:
    """Build a check for extreme moves. It only warns, because a real devaluation looks just like a typo."""
    return Check(
        "extreme_moves",
        "daily_return",
        is_extreme(F.col("daily_return"), threshold),
        "warn",
    )


def find_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once for every ``check`` that it violates."""
    failed_checks = F.array_compact(
        F.array(*[F.when(check.violated, check.name) for check in checks])
    )
    return df.withColumn("check", F.explode(failed_checks))


def find_duplicate_keys(rates: DataFrame) -> DataFrame:
    """Return the duplicated (currency, date) keys with their counts of records and distinct rates."""
    per_rate = rates.groupBy(*RATE_KEY, "units_per_eur").count()
    return (
        per_rate.groupBy(*RATE_KEY)
        .agg(
            F.sum("count").alias("n_copies"), F.count("units_per_eur").alias("n_rates")
        )
        .filter(F.col("n_copies") > 1)
    )


def audit(
    table_name: str, df: DataFrame, checks: Sequence[Check], unique: Sequence[str] = ()
) -> DataFrame:
    """Run the checks and return one row per check with ``n_rows``, ``n_violations`` and ``status``.

    If ``unique`` lists key columns, an extra ``unique_key`` row counts the duplicated keys.
    """
    counts = [F.count("*").alias("n_rows")]
    counts += [
        F.count_if(check.violated).alias(f"n_{i}") for i, check in enumerate(checks)
    ]
    check_metadata = [(check.name, check.column, check.severity) for check in checks]
    if unique:
        # Repartition first: nearly all keys are unique, so map-side aggregation would only waste memory.
        per_key = (
            repartition_by_key(df, tasks_to_sort(df), *unique)
            .groupBy(*unique)
            .agg(*counts)
            .drop(*unique)
        )
        totals = per_key.agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in per_key.columns
            ],
            F.count_if(F.col("n_rows") > 1).alias(f"n_{len(checks)}"),
        )
        check_metadata.append(("unique_key", ", ".join(unique), "fail"))
    else:
        totals = df.agg(*counts)

    results = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("check"),
            F.lit(column).alias("column_name"),
            "n_rows",
            F.col(f"n_{i}").alias("n_violations"),
            F.when(F.col(f"n_{i}") > 0, severity).otherwise("pass").alias("status"),
        )
        for i, (name, column, severity) in enumerate(check_metadata)
    ]
    return totals.select(F.inline(F.array(*results)))


def audit_silver(silver: DataFrame, today: date) -> DataFrame:
    """Run all checks on the silver table."""
    return audit(SILVER.name, silver, build_silver_checks(today), unique=RATE_KEY)


def audit_gold(
    daily: DataFrame, monthly: DataFrame, extreme_move: float = EXTREME_MOVE
) -> DataFrame:
    """Run all checks on the gold tables."""
    daily_checks = [
        *build_not_null_checks(GOLD_DAILY.name),
        build_extreme_move_check(extreme_move),
    ]
    return audit(GOLD_DAILY.name, daily, daily_checks).unionByName(
        audit(GOLD_MONTHLY.name, monthly, build_not_null_checks(GOLD_MONTHLY.name))
    )


def freshness(
    high_water_mark: DataFrame,
    check_times: Sequence[datetime],
    warn_after_days: int = WARN_AFTER_DAYS,
    error_after_days: int = ERROR_AFTER_DAYS,
) -> DataFrame:
    """Return the age and freshness status of a high-water mark at each check time.

    Age is measured from the latest observation date rather than the last load, so a feed that keeps
    resending old dates is reported as stale.
    """
    as_of = F.col("as_of")
    newest_date = F.col("newest_date")
    timestamps = F.explode(
        F.array(*[timestamp_literal(check_time) for check_time in check_times])
    )
    return high_water_mark.select(timestamps.alias("as_of"), newest_date).withColumns(
        {
            "age_seconds": seconds_between(start_of_day(newest_date), as_of),
            "status": freshness_status(
                newest_date, as_of, warn_after_days, error_after_days
            ),
        }
    )
