"""Historical simulation of portfolio losses across many accounts.

To avoid a row per account and day, accounts are hashed into blocks with a bounded number of holdings.
Each block receives the series for each of its currencies once and outputs the worst losses per account.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratehouse.sources.scratch import materialize

HOLDINGS_PER_BLOCK = 4_096
_BLOCKS_PER_TASK = 4


def compute_worst_losses(
    holdings: DataFrame,
    loss_series: DataFrame,
    scenarios: Sequence[date],
    n_worst: int,
    block_size: int = HOLDINGS_PER_BLOCK,
) -> DataFrame:
    """Return the ``n_worst`` largest ``losses``, descending, for each account with a non-null holding ``value``.

    ``loss_series`` holds each currency's fraction of value lost (``values``) in a subset of the scenarios (``dates``).
    Accounts too large for one block are simulated in parts, and the partial losses are summed per day.
    """
    scenario_dates = np.array(sorted(scenarios), dtype="datetime64[D]")

    def simulate_block(block_holdings: pa.Table, block_series: pa.Table) -> pa.Table:
        block_series = block_series.combine_chunks()
        date_indices = np.searchsorted(
            scenario_dates, pc.list_flatten(block_series["dates"]).to_numpy()
        )
        loss_fractions = pc.list_flatten(block_series["values"]).to_numpy()
        end_offsets = np.cumsum(
            pc.list_value_length(block_series["values"]).to_numpy()
        ).tolist()
        currency_slices = dict(
            zip(
                block_series["currency"].to_pylist(),
                map(slice, [0, *end_offsets], end_offsets),
            )
        )

        accounts = block_holdings.sort_by("currency").group_by(
            ["account_id", "whole"], use_threads=False
        )
        accounts = accounts.aggregate([("currency", "list"), ("value", "list")])
        results = []
        for account in accounts.to_pylist():
            losses = np.zeros(len(scenario_dates))
            for currency, value in zip(account["currency_list"], account["value_list"]):
                if currency_slice := currency_slices.get(currency):
                    losses[date_indices[currency_slice]] += (
                        value * loss_fractions[currency_slice]
                    )
            results.append(
                np.sort(losses)[::-1][:n_worst].copy() if account["whole"] else losses
            )
        losses_column = pa.array(results, pa.list_(pa.float64()))
        return accounts.select(["account_id", "whole"]).append_column(
            "losses", losses_column
        )

    priced = materialize(holdings.filter(F.isnotnull("value")), "priced")
    n_blocks = priced.count() // block_size + 1
    sizes = priced.groupBy("account_id").agg(
        F.ceil(F.count("*") / block_size).alias("n_parts")
    )
    salt = F.pmod(F.xxhash64("currency"), "n_parts")
    holdings_by_block = priced.join(
        materialize(sizes.filter(F.col("n_parts") > 1), "large-accounts"),
        "account_id",
        "left",
    ).select(
        F.pmod(F.xxhash64("account_id", salt), n_blocks).alias("block"),
        "account_id",
        F.isnull("n_parts").alias("whole"),
        "currency",
        "value",
    )
    series_by_block = materialize(
        holdings_by_block.select("block", "currency").distinct(), "needed"
    ).join(loss_series, "currency")

    n_partitions = max(
        n_blocks // _BLOCKS_PER_TASK,
        min(n_blocks, holdings.sparkSession.sparkContext.defaultParallelism),
    )
    grouped_holdings, grouped_series = (
        df.repartition(n_partitions, "block").groupBy("block")
        for df in (holdings_by_block, series_by_block)
    )
    schema = StructType(
        [
            priced.schema["account_id"],
            *StructType.fromDDL("whole boolean, losses array<double>"),
        ]
    )
    simulated = materialize(
        grouped_holdings.cogroup(grouped_series).applyInArrow(simulate_block, schema),
        "replayed",
    )
    split_account_losses = (
        simulated.filter(~F.col("whole"))
        .select("account_id", F.posexplode("losses").alias("day", "loss"))
        .groupBy("account_id", "day")
        .agg(F.sum("loss").alias("loss"))
        .groupBy("account_id")
        .agg(
            F.slice(F.sort_array(F.collect_list("loss"), asc=False), 1, n_worst).alias(
                "losses"
            )
        )
    )
    return simulated.filter("whole").drop("whole").unionByName(split_account_losses)
