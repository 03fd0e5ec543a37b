"""Derive euro rates for currencies that are quoted only against other currencies."""

from __future__ import annotations

from datetime import date
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ratehouse.functions.rates import is_usable
from ratehouse.operators.silver import newest_copies, typed
from ratehouse.schemas import RATE_KEY
from ratehouse.settings import EURO
from ratehouse.sources.scratch import materialize, scratch_path
from ratehouse.sources.sizing import repartition_by_key, tasks_to_sort


def get_latest_valid_quotes(bronze: DataFrame, today: date) -> DataFrame:
    """Return the latest ``rate`` per currency, date and denominator (``via``), dropping it if invalid."""
    quotes = typed(bronze.filter(F.col("currency_denom").isNotNull()))
    quotes = quotes.filter((F.col("currency") != EURO) & (F.col("rate_date") <= today))
    return (
        newest_copies(quotes, (*RATE_KEY, "currency_denom"))
        .filter(is_usable(F.col("units_per_eur")))
        .select(
            *RATE_KEY,
            F.col("currency_denom").alias("via"),
            F.col("units_per_eur").alias("rate"),
        )
    )


def derive_chained_rates(quotes: DataFrame) -> DataFrame:
    """Derive the euro rates that require two or more same-day quotes, using the shortest chain.

    Runs a breadth-first search from the euro over all dates at once, one join per hop, until the
    frontier is empty. Each hop writes only the newly resolved rates and the unresolved quotes, so the
    state keeps shrinking. Ties between equally short chains go to the smallest denominator code.
    """
    spark = quotes.sparkSession
    state = materialize(
        quotes.withColumn("hops", F.when(F.col("via") == EURO, 1)), "quotes"
    )
    scratch_dir = scratch_path(spark, "chains")
    for hops in count(2):
        observation = Observation()
        path = f"{scratch_dir}/{hops}"
        _next_hop(state, hops).observe(
            observation, F.count("hops").alias("reached")
        ).write.parquet(path)
        state = spark.read.schema(state.schema).parquet(path)
        if not observation.get["reached"]:
            break
    all_hops = (
        spark.read.schema(state.schema)
        .option("recursiveFileLookup", "true")
        .parquet(scratch_dir)
    )
    return all_hops.filter(F.col("hops").isNotNull()).select(
        *RATE_KEY, "hops", "via", F.col("rate").alias("units_per_eur")
    )


def find_quote_cycles(quotes: DataFrame) -> DataFrame:
    """Return each quote on a cycle of same-day quotes, with the ``product`` of rates along its shortest cycle.

    Runs a breadth-first search from every denominator, one join per hop, until the frontier is empty.
    It tracks the minimum and maximum product of the shortest paths per start, date and visited
    currency, so that ties between equally short cycles go to the product farthest from 1.
    """
    cross_quotes = materialize(quotes.filter(F.col("via") != EURO), "foreign")
    edges = cross_quotes.withColumnRenamed("currency", "at")
    key = ["start", "rate_date", "at"]
    min_product = F.col("lowest") * F.col("rate")
    max_product = F.col("highest") * F.col("rate")
    sources = cross_quotes.select("via", "rate_date", "via").toDF(*key).distinct()
    visited = frontier = materialize(
        sources.withColumns({"lowest": F.lit(1.0), "highest": F.lit(1.0)}), "paths"
    )
    while not frontier.isEmpty():
        neighbours = (
            frontier.join(edges, ["at", "rate_date"])
            .groupBy("start", "rate_date", F.col("via").alias("at"))
            .agg(
                F.min(min_product).alias("lowest"), F.max(max_product).alias("highest")
            )
        )
        frontier = materialize(neighbours.join(visited, key, "left_anti"), "paths")
        visited = visited.unionByName(frontier)
    return_paths = visited.withColumnsRenamed({"start": "via", "at": "currency"})
    product = F.when(max_product - 1 > 1 - min_product, max_product).otherwise(
        min_product
    )
    return cross_quotes.join(return_paths, [*RATE_KEY, "via"]).select(
        *RATE_KEY, "via", product.alias("product")
    )


def _next_hop(state: DataFrame, hops: int) -> DataFrame:
    """Advance the breadth-first search by one hop.

    Rows with non-null ``hops`` form the frontier and hold a euro rate; the rest are unresolved quotes.
    Both joins and the route selection sort their input, so the partition count is based on the stored
    size of the state. Partitioning by date as well avoids skew from a frequently used denominator.
    """
    n_partitions = tasks_to_sort(state)
    key = ["via", "rate_date"]
    frontier = state.filter(F.col("hops").isNotNull())
    # Spark shuffles the unresolved quotes to match this partitioning.
    resolved = repartition_by_key(frontier, n_partitions, *RATE_KEY)
    unresolved = state.filter(F.col("hops").isNull()).join(
        resolved, list(RATE_KEY), "left_anti"
    )
    via_rates = frontier.select(
        F.col("currency").alias("via"), "rate_date", F.col("rate").alias("via_rate")
    )
    route = F.struct("via", (F.col("rate") * F.col("via_rate")).alias("rate"))
    routes = repartition_by_key(unresolved, n_partitions, *key).join(
        repartition_by_key(via_rates, n_partitions, *key), key
    )
    next_frontier = (
        repartition_by_key(routes, n_partitions, *RATE_KEY)
        .groupBy(*RATE_KEY)
        .agg(F.min(route).alias("route"))
        .select(*RATE_KEY, "route.*", F.lit(hops).alias("hops"))
    )
    return next_frontier.unionByName(unresolved)
