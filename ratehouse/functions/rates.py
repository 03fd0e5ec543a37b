"""Arithmetic on exchange rates."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_FOUR_DECIMAL_PLACES = Decimal("0.0001")
# No decimal type has enough precision for both larger rates and the smallest ones.
_MAX_DECIMAL_RATE = 1e11


def is_usable(rate: Column) -> Column:
    """Check that a rate is positive and finite. Spark orders NaN above infinity, so NaN fails too."""
    return (rate > 0) & (rate < math.inf)


def simple_return(rate: Column, previous_rate: Column) -> Column:
    """Compute the relative change between two rates; 0.002 means 0.2% more units per euro."""
    return F.try_divide(rate, previous_rate) - 1


def log_return(rate: Column, previous_rate: Column) -> Column:
    """Compute the natural log of the ratio of two rates; finite even if the ratio overflows or underflows a double."""
    ratio = F.try_divide(rate, previous_rate)
    return F.when(is_usable(ratio), F.log(ratio)).otherwise(
        F.log(rate) - F.log(previous_rate)
    )


def mean_to_four_places(rate: Column) -> Column:
    """Aggregate positive rates to their mean in decimal arithmetic, rounded half up to four places.

    Means of quoted rates often fall exactly on a rounding tie, where summing doubles would make the
    result depend on row order. A decimal sum and integer division keep it deterministic.
    """
    total = F.sum(rate.try_cast("decimal(29,18)")).try_cast("decimal(36,18)")
    divisor = F.count(rate).cast("int") * F.lit(_FOUR_DECIMAL_PLACES)
    scaled_mean = F.call_function(
        "div", total + divisor * F.lit(Decimal("0.5")), divisor
    )
    return F.when(F.max(rate) < _MAX_DECIMAL_RATE, scaled_mean / 1e4).otherwise(
        F.round(F.avg(rate), 4)
    )


def to_two_places(value: Column) -> Column:
    """Round half to even to two decimal places, as displayed in tables."""
    return F.rint(value * 100) / 100
