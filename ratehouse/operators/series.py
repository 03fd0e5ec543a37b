"""Time series operations on validated rates: gaps, constant runs, forward fills and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.rates import simple_return
from ratehouse.operators.dashboard import latest_date
from ratehouse.operators.gold import by_currency, currency_date_window
from ratehouse.settings import ERROR_AFTER_DAYS, MAJOR_CURRENCIES

GRAINS = ("week", "quarter", "year")
_SATURDAY = 5


def is_publication_day(day: Column, closing_days: DataFrame) -> Column:
    """Return whether ``day`` is a weekday on which the provider is open."""
    closed_dates = closing_days.agg(F.collect_set("closed_on")).scalar()
    return (F.weekday(day) < _SATURDAY) & ~F.array_contains(closed_dates, day)


def find_publication_gaps(rates: DataFrame, closing_days: DataFrame) -> DataFrame:
    """Find ranges of missing publication days between consecutive rates of each currency."""
    missing_dates = F.sequence(
        F.date_add("previous_date", 1), F.date_sub("rate_date", 1)
    )
    return (
        rates.withColumn(
            "previous_date", F.lag("rate_date").over(currency_date_window())
        )
        .filter(F.datediff("rate_date", "previous_date") > 1)
        .select("currency", "rate_date", F.explode(missing_dates).alias("day"))
        .filter(is_publication_day(F.col("day"), closing_days))
        .groupBy("currency", "rate_date")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            F.count("*").alias("n_missing"),
        )
        .drop("rate_date")
    )


def find_constant_rate_runs(rates: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive rows with an unchanged rate."""
    date_window = currency_date_window()
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Nearly every row is a single-row run; filter those out early to keep the aggregation small.
    is_too_short = F.coalesce(
        F.col("moved") & F.col("moves_next"), F.lit(False)
    ) & F.lit(min_days > 1)
    return (
        rates.withColumns(
            {
                "moved": F.col("units_per_eur")
                != F.lag("units_per_eur").over(date_window),
                "moves_next": F.col("units_per_eur")
                != F.lead("units_per_eur").over(date_window),
                "newest": F.lead("rate_date").over(date_window).isNull(),
            }
        )
        .withColumn("run", F.count_if("moved").over(cumulative_window))
        .filter(~is_too_short)
        .groupBy("currency", "run")
        .agg(
            F.min("rate_date").alias("first_date"),
            F.max("rate_date").alias("last_date"),
            F.count("*").alias("n_days"),
            F.min("units_per_eur").alias("units_per_eur"),
            F.bool_or("newest").alias("ongoing"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("run")
    )


def forward_fill_rates(rates: DataFrame, end_date: Column) -> DataFrame:
    """Forward-fill each rate to every ``calendar_date`` before the next rate, up to ``end_date``."""
    next_date = F.lead("rate_date").over(currency_date_window())
    return (
        by_currency(rates)
        .withColumn("next_date", next_date)
        .withColumn("last_day", F.least(F.date_sub("next_date", 1), end_date))
        .select(
            "currency",
            F.explode(F.sequence("rate_date", "last_day")).alias("calendar_date"),
            "rate_date",
            "units_per_eur",
        )
    )


def fill_calendar_gaps(
    rates: DataFrame, max_age_days: int = ERROR_AFTER_DAYS
) -> DataFrame:
    """Forward-fill every day since a currency's first rate; rates older than ``max_age_days`` become null."""
    age = F.datediff("calendar_date", "rate_date")
    return forward_fill_rates(rates, latest_date(rates)).select(
        "currency",
        "calendar_date",
        "rate_date",
        age.alias("age_days"),
        F.when(age <= max_age_days, F.col("units_per_eur")).alias("units_per_eur"),
    )


def cross_rates(rates: DataFrame, bases: Sequence[str] = MAJOR_CURRENCIES) -> DataFrame:
    """Compute each currency's cross rate against every other base, on dates when both have a rate."""
    base_rates = rates.filter(F.col("currency").isin(list(bases))).select(
        "rate_date",
        F.col("currency").alias("base"),
        F.col("units_per_eur").alias("base_rate"),
    )
    units_per_base = F.col("units_per_eur") / F.col("base_rate")
    # Safe to broadcast: there is at most one row per base and day.
    return (
        rates.join(F.broadcast(base_rates), "rate_date")
        .filter(F.col("currency") != F.col("base"))
        .select("rate_date", "currency", "base", units_per_base.alias("units_per_base"))
    )


def period_summaries(rates: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Compute the open, close, low, high and mean rate per currency and period at each grain."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("rate_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    # A partition rarely holds two days of one period, so map-side aggregation would only shuffle more and wider rows.
    return (
        rates.repartition("currency")
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "currency", "period_start")
        .agg(
            F.count("*").alias("n_days"),
            F.min_by("units_per_eur", "rate_date").alias("open_rate"),
            F.max_by("units_per_eur", "rate_date").alias("close_rate"),
            F.min("units_per_eur").alias("min_rate"),
            F.max("units_per_eur").alias("max_rate"),
            F.avg("units_per_eur").alias("avg_rate"),
        )
    )


def top_movers(monthly: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` currencies by absolute return since the previous month-end."""
    month_window = Window.partitionBy("currency").orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    month_return = simple_return(
        F.col("month_end_rate"), F.lag("month_end_rate").over(month_window)
    )
    # Spark applies the rank limit below before the shuffle, so no task receives all of a month's currencies.
    rank_window = Window.partitionBy("month").orderBy(
        F.abs("month_return").desc(), "currency"
    )
    return (
        monthly.withColumn("month_return", F.when(is_consecutive, month_return))
        .filter(F.col("month_return").isNotNull())
        .select(
            "month",
            F.row_number().over(rank_window).alias("position"),
            "currency",
            "month_return",
        )
        .filter(F.col("position") <= top_n)
    )
