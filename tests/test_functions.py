"""Test string parsing, rate arithmetic and timestamp functions."""

from __future__ import annotations

import math
import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ratehouse.functions import clock, rates, text
from ratehouse.sources.scratch import create_local_df
from tests.awkward import NBSP


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_local_df(spark, zip(values), f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_currency_code_uppercases_and_trims_only_spaces(spark):
    expected = {
        " usd ": "USD",
        f"{NBSP} gbp{NBSP}": "GBP",
        "\tchf": "\tCHF",
        "ß": "SS",
        " ": "",
        None: None,
    }
    assert evaluate(spark, text.currency_code, expected) == expected


def test_parses_only_complete_valid_dates(spark, either_ansi_mode):
    valid_dates = [
        "2026-01-05",
        "2026/1/5",
        "2026-1/05",
        f" 2026-01-05{NBSP}",
        "2026-01-05T9:30+02:00\nx",
    ]
    invalid_dates = [
        "2026-10",
        "2026",
        "2026-02-30",
        "0000-01-01",
        "26-01-05",
        "12026-01-05",
        "",
        None,
    ]
    invalid_dates += [
        "2026-01-05 junk",
        "2026-01-05T",
        "2026-01-05\n",
        "٢٠٢٦-01-05",
        "infinity",
    ]
    expected = dict.fromkeys(valid_dates, date(2026, 1, 5)) | dict.fromkeys(
        invalid_dates
    )
    assert evaluate(spark, text.readable_date, expected) == expected


def test_parses_rates_as_plain_decimal_numbers(spark, either_ansi_mode):
    rng = random.Random(1)
    fragments = [*"01..eE-+ \tdxp_", "25", "nan", "Inf", "inity"]
    values = {
        "".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(5000)
    } | {"0x1p3", "1e999"}

    def parse_float(value):
        try:
            return None if re.search(r"[_\t]", value) else float(value)
        except ValueError:
            return None

    actual = evaluate(spark, text.readable_rate, values)
    assert {v: repr(actual[v]) for v in values} == {
        v: repr(parse_float(v)) for v in values
    }


def test_usable_rates_are_positive_and_finite(spark):
    values = [1e-300, 0.0, -1.0, math.inf, math.nan]
    assert (
        list(evaluate(spark, rates.is_usable, values, "double").values())
        == [True] + [False] * 4
    )


def test_mean_matches_decimal_half_up_rounding(spark, either_ansi_mode):
    rng = random.Random(2)
    groups = [
        [Decimal(rng.randrange(1, 10**7)) / 10**4 for _ in range(2)] for _ in range(300)
    ]
    groups += [
        [Decimal("0.00004")],
        [Decimal("0.00005")],
        [Decimal("1e15"), Decimal("3e15")],
    ]
    groups += [[Decimal("1e11"), Decimal(1), Decimal(2)]]
    rows = [
        (group_id, float(rate))
        for group_id, group in enumerate(groups)
        for rate in group
    ]

    grouped = create_local_df(spark, rows, "n int, rate double").groupBy("n")
    actual = dict(grouped.agg(rates.mean_to_four_places(F.col("rate"))).collect())

    expected = [
        (sum(group) / len(group)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for group in groups
    ]
    assert actual == dict(enumerate(map(float, expected)))


def test_display_rounds_half_to_even(spark):
    expected = {0.125: 0.12, 0.375: 0.38, 100.126: 100.13}
    assert evaluate(spark, rates.to_two_places, expected, "double") == expected


def test_hour_truncation_ignores_dst_gap_in_session_timezone(spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    assert evaluate(spark, clock.hour_of, [dst_gap_time], "timestamp_ntz") == {
        dst_gap_time: datetime(2026, 3, 8, 2)
    }
