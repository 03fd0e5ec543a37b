"""Convert foreign-currency payments to euros."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.clock import start_of_month
from ratehouse.functions.rates import is_usable
from ratehouse.functions.text import currency_code
from ratehouse.operators.ordering import as_of_join
from ratehouse.operators.reshape import collect_series
from ratehouse.operators.revisions import load_time_slices, rate_changes
from ratehouse.operators.scenarios import compute_worst_losses
from ratehouse.operators.series import forward_fill_rates
from ratehouse.operators.silver import checked_rates, parse_rate_records, silver_rates
from ratehouse.settings import ERROR_AFTER_DAYS, EURO
from ratehouse.sources.scratch import materialize

_BOOKING_KEY = ["currency", "booking_date"]


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate payments, normalize the currency code and add ``booking_date``.

    Assumes that rows with the same payment ID are identical.
    """
    return payments.distinct().withColumns(
        {
            "currency": currency_code(F.col("currency")),
            "booking_date": F.col("booked_at").cast("date"),
        }
    )


def is_complete() -> Column:
    """Return whether a payment has all the fields required for conversion."""
    return F.isnotnull("booked_at") & F.isnotnull("currency") & F.isnotnull("amount")


def with_booking_rate(
    bookings: DataFrame, rates: DataFrame, max_age_days: int = ERROR_AFTER_DAYS
) -> DataFrame:
    """Add the latest rate as of the booking date, at most ``max_age_days`` old; 1 for the euro.

    Rates are forward-filled over the dates they cover, which makes this an equi-join on currency and date:
    a hot currency is spread across its dates, and Spark splits a hot date like any skewed key.
    """
    filled_rates = forward_fill_rates(rates, F.date_add("rate_date", max_age_days))
    joined = bookings.join(
        filled_rates.withColumnRenamed("calendar_date", "booking_date"),
        _BOOKING_KEY,
        "left",
    )
    return joined.withColumns(
        {
            "rate_date": _override_for_euro(F.col("rate_date"), F.col("booking_date")),
            "units_per_eur": _override_for_euro(F.col("units_per_eur"), F.lit(1.0)),
        }
    )


def to_euros(amount_col: str, rate: str | Column) -> Column:
    """Convert an amount to euros by dividing by its rate; null if the rate is missing or 0."""
    return F.try_divide(F.col(amount_col).cast("double"), rate)


def convert_payments(
    payments: DataFrame, rates: DataFrame, max_age_days: int = ERROR_AFTER_DAYS
) -> DataFrame:
    """Convert each payment to euros; ``status`` gives the reason if it cannot be converted."""
    # Euro and incomplete payments need no rate, and would be the most skewed join keys.
    needs_rate = is_complete() & (currency_code(F.col("currency")) != EURO)
    foreign = with_booking_rate(
        deduplicate_payments(payments.filter(needs_rate)), rates, max_age_days
    )
    par_rate_cols = {"rate_date": F.col("booking_date"), "units_per_eur": F.lit(1.0)}
    passthrough = deduplicate_payments(payments.filter(~needs_rate)).withColumns(
        par_rate_cols
    )
    is_converted = is_complete() & F.col("units_per_eur").isNotNull()
    status = (
        F.when(is_converted, "converted")
        .when(is_complete(), "no_rate")
        .otherwise("incomplete")
    )
    return foreign.unionByName(passthrough).select(
        "payment_id",
        "currency",
        status.alias("status"),
        F.when(is_converted, F.col("rate_date")).alias("rate_date"),
        F.when(is_converted, F.col("units_per_eur")).alias("units_per_eur"),
        F.when(is_converted, to_euros("amount", "units_per_eur")).alias("amount_eur"),
    )


def translate_monthly(payments: DataFrame, monthly: DataFrame) -> DataFrame:
    """Convert totals per account, month and currency to euros at the month's average and closing rates.

    ``monthly`` should be materialized: Spark splits a skewed key only if it shuffles both join sides itself.
    """
    totals = (
        deduplicate_payments(payments.filter(is_complete()))
        .groupBy(
            "account_id",
            start_of_month(F.col("booking_date")).alias("month"),
            "currency",
        )
        .agg(F.count("*").alias("n_payments"), F.sum("amount").alias("total_amount"))
    )
    avg_rate, month_end_rate = (
        _override_for_euro(F.col(c), F.lit(1.0)) for c in ("avg_rate", "month_end_rate")
    )
    return totals.join(monthly, ["month", "currency"], "left").select(
        *totals.columns,
        to_euros("total_amount", avg_rate).alias("eur_at_average"),
        to_euros("total_amount", month_end_rate).alias("eur_at_month_end"),
    )


def revalue_positions(
    payments: DataFrame, rates: DataFrame, max_age_days: int = ERROR_AFTER_DAYS
) -> DataFrame:
    """Value each account's net foreign-currency positions in euros, as booked and at the latest rate.

    ``position`` sums all complete payments. Those without a rate on their booking date are also reported
    in ``n_unconverted`` and ``unconverted_amount``; they have no book value and are excluded from the
    gain. Euro values are rounded to cents, as in accounting, which also makes their sum exact.
    ``rates`` should be materialized because it is read twice.
    """
    is_unconverted = F.col("units_per_eur").isNull()
    positions = (
        with_booking_rate(_foreign_bookings(payments), rates, max_age_days)
        .groupBy("account_id", "currency")
        .agg(
            F.sum("amount").alias("position"),
            F.count_if(is_unconverted).alias("n_unconverted"),
            F.sum(F.when(is_unconverted, F.col("amount")).otherwise(0)).alias(
                "unconverted_amount"
            ),
            F.sum(F.rint(100 * to_euros("amount", "units_per_eur"))).alias(
                "booked_cents"
            ),
        )
        .withColumn("converted_amount", F.col("position") - F.col("unconverted_amount"))
    )
    current_cents, revalued_cents = (
        F.rint(100 * to_euros(c, "newest_rate"))
        for c in ("position", "converted_amount")
    )
    return positions.join(_get_latest_rates(rates), "currency", "left").select(
        "account_id",
        "currency",
        "position",
        "n_unconverted",
        "unconverted_amount",
        "valued_on",
        (F.col("booked_cents") / 100).alias("booked_eur"),
        (current_cents / 100).alias("current_eur"),
        ((revalued_cents - F.col("booked_cents")) / 100).alias("gain_eur"),
    )


def account_value_at_risk(payments: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute each account's one-day 99% value at risk and expected shortfall in euros.

    Uses historical simulation: every date with at least one return is a scenario, applied to all of the
    account's current holdings at once. A currency with no return that day is treated as unchanged, and
    one with no rate at all is unpriced. ``daily`` should be materialized.
    """
    loss_fractions = daily.withColumn(
        "lost_share", F.try_divide("daily_return", 1 + F.col("daily_return"))
    )
    holdings = (
        _foreign_bookings(payments)
        .groupBy("account_id", "currency")
        .agg(F.sum("amount").alias("amount"))
    )
    holdings_with_rates = materialize(holdings, "holdings").join(
        _get_latest_rates(daily), "currency", "left"
    )
    counts = holdings_with_rates.groupBy("account_id").agg(
        F.count("*").alias("n_holdings"),
        F.count_if(F.isnull("newest_rate")).alias("n_unpriced"),
    )

    scenarios = (
        daily.filter(F.isnotnull("daily_return"))
        .select("rate_date")
        .distinct()
        .collect()
    )
    tail_size = math.ceil(len(scenarios) / 100)
    losses = compute_worst_losses(
        holdings_with_rates.select(
            "account_id", "currency", to_euros("amount", "newest_rate").alias("value")
        ),
        collect_series(loss_fractions, "lost_share"),
        [row.rate_date for row in scenarios],
        tail_size,
    )
    tail_losses = F.coalesce("losses", F.array_repeat(F.lit(0.0), tail_size))
    total_tail_loss = F.aggregate("worst", F.lit(0.0), lambda acc, loss: acc + loss)
    return (
        counts.join(losses, "account_id", "left")
        .withColumn(
            "worst", F.when(F.col("n_unpriced") < F.col("n_holdings"), tail_losses)
        )
        .select(
            *counts.columns,
            F.array_min("worst").alias("var_99_eur"),
            F.try_divide(total_tail_loss, F.lit(tail_size)).alias("shortfall_eur"),
        )
    )


def rates_known_at(
    bookings: DataFrame,
    bronze: DataFrame,
    today: date,
    max_age_days: int = ERROR_AFTER_DAYS,
) -> DataFrame:
    """Return the point-in-time booking rate per currency and ``booked_at``, using only records loaded by then.

    A booking can use the rate of its own date or of the preceding days, with one column per rate age.
    Each rate change becomes an event in the matching age column of every booking date it may apply to.
    """
    ages = range(max_age_days + 1)
    load_date = F.col("loaded_at").cast("date")
    records = parse_rate_records(bronze).filter(F.col("rate_date") <= today)
    on_time_records = records.filter(F.datediff(load_date, "rate_date") <= max_age_days)
    changes = rate_changes(on_time_records, load_time_slices(bronze)).select(
        "currency",
        "rate_date",
        "loaded_at",
        # Null means "no event", so use NaN for an unparseable rate: it invalidates the previous value.
        F.coalesce("units_per_eur", F.lit(math.nan)).alias("rate"),
    )
    applicable_changes = (
        changes.withColumn("age", F.explode(F.lit(list(ages))))
        .withColumn("booking_date", F.date_add("rate_date", "age"))
        .filter(load_date <= F.col("booking_date"))
        .join(bookings.select(*_BOOKING_KEY).distinct(), _BOOKING_KEY, "left_semi")
    )
    events = materialize(applicable_changes, "rate-changes").select(
        *_BOOKING_KEY,
        F.col("loaded_at").alias("booked_at"),
        *[
            F.when(F.col("age") == age, F.col("rate")).alias(f"aged_{age}")
            for age in ages
        ],
    )
    min_valid_age = F.coalesce(
        *[F.when(is_usable(F.col(f"aged_{age}")), age) for age in ages]
    )
    return as_of_join(bookings, events, _BOOKING_KEY, "booked_at").select(
        "currency",
        "booked_at",
        F.date_sub("booking_date", min_valid_age).alias("known_rate_date"),
        F.get(F.array(*[f"aged_{age}" for age in ages]), min_valid_age).alias(
            "known_rate"
        ),
    )


def restatements(
    payments: DataFrame,
    bronze: DataFrame,
    today: date,
    max_age_days: int = ERROR_AFTER_DAYS,
) -> DataFrame:
    """Return each foreign payment's rate as known at booking, its final rate and the difference in euros."""
    bookings = materialize(_foreign_bookings(payments).drop("account_id"), "bookings")
    known_rates = rates_known_at(bookings, bronze, today, max_age_days)
    restated = with_booking_rate(
        bookings, checked_rates(silver_rates(bronze), today), max_age_days
    )
    difference = to_euros("amount", "units_per_eur") - to_euros("amount", "known_rate")
    return restated.join(known_rates, ["currency", "booked_at"], "left").select(
        "payment_id",
        "currency",
        "known_rate_date",
        "known_rate",
        F.col("units_per_eur").alias("final_rate"),
        difference.alias("restatement_eur"),
    )


def _foreign_bookings(payments: DataFrame) -> DataFrame:
    return deduplicate_payments(payments.filter(is_complete())).filter(
        F.col("currency") != EURO
    )


def _get_latest_rates(rates: DataFrame) -> DataFrame:
    latest_rates = rates.groupBy("currency").agg(
        F.max("rate_date").alias("valued_on"),
        F.max_by("units_per_eur", "rate_date").alias("newest_rate"),
    )
    return materialize(latest_rates, "newest-rates")


def _override_for_euro(value: Column, euro_value: Column) -> Column:
    return F.when(F.col("currency") == EURO, euro_value).otherwise(value)
