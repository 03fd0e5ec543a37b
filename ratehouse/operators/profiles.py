"""L2-normalized return vectors, with one dimension per date, for comparing how currencies move."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.operators.reshape import collect_series, pad_missing_dates
from ratehouse.sources.scratch import materialize

MIN_RETURNS = 60


@dataclass(frozen=True)
class Profiles:
    """Per-currency return profiles.

    ``rows`` has the columns ``currency``, ``n_returns`` and ``profile``, a unit vector with one entry per date.
    """

    rows: DataFrame
    dates: list[date]
    count: int


def return_profiles(returns: DataFrame, min_returns: int = MIN_RETURNS) -> Profiles:
    """Build a profile for each currency with at least ``min_returns`` returns and a non-zero norm.

    Dates without a return are filled with 0.
    """
    norm = F.sqrt(
        F.aggregate("values", F.lit(0.0), lambda acc, value: acc + value * value)
    )
    series = collect_series(returns, "log_return").filter(
        F.size("values") >= min_returns
    )
    series = materialize(
        series.withColumn("length", norm).filter(F.col("length") > 0), "series"
    )
    exploded_dates = series.select(F.posexplode("dates").alias("index", "rate_date"))
    n_currencies, dates = exploded_dates.agg(
        F.count_if(F.col("index") == 0), F.collect_set("rate_date")
    ).first()
    profile = F.transform(
        F.sort_array("cells"),
        lambda cell: F.coalesce(cell["value"] / F.col("length"), F.lit(0.0)),
    )
    profiles = pad_missing_dates(series, exploded_dates).select(
        "currency",
        F.size("values").cast("long").alias("n_returns"),
        profile.alias("profile"),
    )
    return Profiles(profiles, sorted(dates), n_currencies)
