"""Root-cause diagnostics for issues flagged by the data quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.rates import simple_return
from ratehouse.operators.chains import find_quote_cycles
from ratehouse.operators.gold import currency_date_window, is_extreme
from ratehouse.operators.series import is_publication_day
from ratehouse.schemas import RATE_KEY
from ratehouse.settings import ERROR_AFTER_DAYS, EURO, EXTREME_MOVE


def classify_extreme_moves(
    daily: DataFrame, threshold: float = EXTREME_MOVE
) -> DataFrame:
    """Label each extreme move with a ``pattern`` and, if its magnitude suggests one, a ``likely_cause``.

    A ``spike`` is reversed by the next rate, which is its ``rebound``. A ``shift`` persists, as in a
    devaluation, and a move on the latest date is ``unconfirmed``. The cause is ``decimal_point`` if
    the rate changed by about a power of ten, or ``inverted`` if it became its reciprocal.
    """
    rate = F.col("units_per_eur")
    prev_rate = F.col("prev_units_per_eur")

    def is_close(actual: Column, expected: Column) -> Column:
        return ~is_extreme(simple_return(actual, expected), threshold)

    currency_window = currency_date_window()
    next_rate = F.lead(rate).over(currency_window)
    prev_is_extreme = is_extreme(F.lag("daily_return").over(currency_window), threshold)
    pattern = (
        F.when(
            prev_is_extreme & is_close(rate, F.lag(prev_rate).over(currency_window)),
            "rebound",
        )
        .when(next_rate.isNull(), "unconfirmed")
        .when(is_close(next_rate, prev_rate), "spike")
        .otherwise("shift")
    )
    power_of_ten = F.pow(10, F.rint(F.log10(rate / prev_rate)))
    is_decimal_error = is_close(rate, prev_rate * power_of_ten)
    is_inverted = is_close(rate, 1 / prev_rate)
    cause = F.when(is_decimal_error, "decimal_point").when(is_inverted, "inverted")
    classified = daily.select(
        *RATE_KEY, "daily_return", pattern.alias("pattern"), cause.alias("likely_cause")
    )
    return classified.filter(is_extreme(F.col("daily_return"), threshold))


def count_superseded_per_file(records: DataFrame, rates: DataFrame) -> DataFrame:
    """Count the records in each file that differ from the current validated rate.

    A file with a high ``overruled_share`` is a candidate for a recall, since its dates that were never
    redelivered are probably wrong too. ``rates`` should be materialized so that Spark can split a
    skewed date in the join.
    """
    current_rates = rates.select(*RATE_KEY, F.col("units_per_eur").alias("standing"))
    is_superseded = ~F.col("units_per_eur").eqNullSafe(F.col("standing"))
    return (
        records.join(current_rates, list(RATE_KEY))
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_compared"),
            F.count_if(is_superseded).alias("n_overruled"),
        )
        .withColumn("overruled_share", F.col("n_overruled") / F.col("n_compared"))
    )


def compute_cross_rate_deviations(
    quotes: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Compute how far quotes deviate from same-day implied rates, per currency and non-euro denominator.

    A quote must match the cross rate implied by the two euro rates. If those are missing but the quote is
    on a cycle, the rates along the shortest cycle must multiply to 1. A deviation means one of them is wrong.
    ``n_compared`` counts the days with either check, so an unchecked pair is not mistaken for a consistent one.
    """
    euro_quotes = quotes.filter(F.col("via") == EURO)
    direct_rates = euro_quotes.select(*RATE_KEY, F.col("rate").alias("own_rate"))
    via_rates = euro_quotes.select(
        F.col("currency").alias("via"), "rate_date", F.col("rate").alias("via_rate")
    )
    cross_deviation = simple_return(
        F.col("rate") * F.col("via_rate"), F.col("own_rate")
    )
    deviation = F.abs(F.coalesce(cross_deviation, F.col("product") - 1))
    return (
        quotes.filter(F.col("via") != EURO)
        .join(direct_rates, list(RATE_KEY), "left")
        .join(via_rates, ["via", "rate_date"], "left")
        .join(find_quote_cycles(quotes), [*RATE_KEY, "via"], "left")
        .groupBy("currency", "via")
        .agg(
            F.count("*").alias("n_days"),
            F.count(deviation).alias("n_compared"),
            F.count_if(deviation > tolerance).alias("n_inconsistent"),
            F.max(deviation).alias("largest_gap"),
            F.max(F.when(deviation > tolerance, F.col("rate_date"))).alias(
                "last_inconsistent"
            ),
        )
    )


def compute_daily_coverage(
    rates: DataFrame,
    closing_days: DataFrame,
    today: date,
    max_age_days: int = ERROR_AFTER_DAYS,
) -> DataFrame:
    """Compute the share of expected currencies that have a rate on each publication day up to today.

    The freshness check passes as long as any currency arrives; this detects partial or missing days.
    A currency is expected from its first rate until its last is more than ``max_age_days`` old.
    ``coverage`` is null on days when no currency is expected.
    """
    currency_window = currency_date_window()

    def make_event(day: Column, n_present: int, delta: Column) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(n_present).alias("n_present"),
            delta.cast("int").alias("joined"),
        )

    arrival = make_event(
        F.col("rate_date"), 1, F.lag("rate_date").over(currency_window).isNull()
    )
    expiry = make_event(F.date_add("rate_date", max_age_days + 1), 0, F.lit(-1))
    events = F.array(
        arrival, F.when(F.lead("rate_date").over(currency_window).isNull(), expiry)
    )
    daily_counts = (
        rates.select(events.alias("events"))
        .select(F.inline("events"))
        .filter(F.col("day") <= today)
        .groupBy("day")
        .agg(F.sum("n_present").alias("n_present"), F.sum("joined").alias("joined"))
    )
    # An unpartitioned window is safe here: there is only one row per day.
    date_window = Window.orderBy("day")
    end_date = F.coalesce(F.date_sub(F.lead("day").over(date_window), 1), F.lit(today))
    n_present = F.when(
        F.col("rate_date") == F.col("day"), F.col("n_present")
    ).otherwise(0)
    return (
        daily_counts.withColumns(
            {"n_expected": F.sum("joined").over(date_window), "until": end_date}
        )
        .withColumn("rate_date", F.explode(F.sequence("day", "until")))
        .filter(is_publication_day(F.col("rate_date"), closing_days))
        .select("rate_date", n_present.alias("n_present"), "n_expected")
        .withColumn("coverage", F.try_divide("n_present", "n_expected"))
    )
