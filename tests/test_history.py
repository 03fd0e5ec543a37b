"""Test temporal logic: time-sliced windows, revisions and as-of rates for payment conversion."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ratehouse.operators import payments
from ratehouse.operators.silver import checked_rates, silver_rates
from ratehouse.schemas import PAYMENTS
from ratehouse.sources.scratch import create_local_df
from tests.samples import TODAY, at, make_bronze_df, copy, collect_sorted_rows

TEN = Decimal(10)


def generate_random_events(seed, n_hot_events):
    """Generate events for a hot key and a rare key, so a time slice has zero, one or many events per key."""
    rng = random.Random(seed)
    return [
        (key, at(1) + timedelta(seconds=10 * step), rng.choice([None, 1.0, 2.0, 3.0]))
        for key, count in (("hot", n_hot_events), ("cold", 4))
        for step in rng.sample(range(90), count)
    ]


@pytest.fixture
def events(spark):
    return create_local_df(
        spark,
        generate_random_events(5, 40),
        "key string, time timestamp_ntz, value double",
    )


def test_payment_conversion_uses_rates_up_to_six_days_old(spark):
    rates_df = checked_rates(
        silver_rates(make_bronze_df(spark, [copy("USD", "2026-10-02", "2")])), TODAY
    )
    payment_rows = [
        (at(1), "USD", TEN),
        (at(8), " usd", -TEN),
        (at(9), "USD", TEN),
        (at(9), "eur", TEN),
    ]
    payment_rows += [(None, "EUR", TEN), (at(2), "USD", None)]
    payments_df = create_local_df(
        spark,
        [(n, 1, *payment) for n, payment in enumerate(payment_rows)] * 2,
        PAYMENTS.ddl,
    )

    assert collect_sorted_rows(
        payments.convert_payments(payments_df, rates_df),
        "payment_id",
        "status",
        "amount_eur",
    ) == [
        (0, "no_rate", None),
        (1, "converted", -5),
        (2, "no_rate", None),
        (3, "converted", 10),
        (4, "incomplete", None),
        (5, "incomplete", None),
    ]


def test_booked_rate_uses_only_data_loaded_as_of_booking_time(spark):
    bronze_rows = [
        copy("USD", "2026-10-01", "1", at(1)),
        copy("USD", "2026-10-02", "2", at(2)),
        copy("USD", "2026-10-02", "n/a", at(3)),
        copy("USD", "2026-10-02", "5", at(9)),
    ]
    booking_times = [at(1, 16), at(2, 16), at(2), at(3)]
    payments_df = create_local_df(
        spark,
        [(n, 1, time, "USD", TEN) for n, time in enumerate(booking_times)],
        PAYMENTS.ddl,
    )

    actual_df = payments.restatements(
        payments_df, make_bronze_df(spark, bronze_rows), TODAY
    )
    assert collect_sorted_rows(actual_df.drop("currency")) == [
        (0, None, None, 1, None),
        (1, date(2026, 10, 1), 1, 5, -8),
        (2, date(2026, 10, 2), 2, 5, -3),
        (3, date(2026, 10, 1), 1, 5, -8),
    ]


def test_positions_include_payments_without_matching_rate(spark):
    bronze_df = make_bronze_df(
        spark, [copy("USD", "2026-10-05", "2"), copy("USD", "2026-10-08", "4")]
    )
    payment_rows = [
        (1, 7, at(1), "USD", TEN),
        (2, 7, at(5), "USD", TEN),
        (3, 7, at(5), "XXX", TEN),
    ]
    actual_df = payments.revalue_positions(
        create_local_df(spark, payment_rows, PAYMENTS.ddl),
        checked_rates(silver_rates(bronze_df), TODAY),
    )
    assert collect_sorted_rows(actual_df) == [
        (7, "USD", 20, 1, 10, date(2026, 10, 8), 5, 5, -2.5),
        (7, "XXX", 10, 1, 10, None, None, None, None),
    ]
