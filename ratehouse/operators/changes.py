"""Diff two versions of a keyed table and label the differences with job-specific change types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.schemas import RATE_KEY
from ratehouse.sources.sizing import tasks_to_sort


def join_versions(
    old: DataFrame, new: DataFrame, key: Sequence[str] = RATE_KEY
) -> DataFrame:
    """Full outer join two table versions into ``old`` and ``new`` structs, null where the key is absent."""
    n_partitions = tasks_to_sort(old, new)
    # A struct key makes the join null-safe. Casting both sides to the same type avoids an extra shuffle.
    join_key = F.struct(*key).cast(old.select(*key).schema.toNullable())

    def to_key_value(df: DataFrame, name: str) -> DataFrame:
        value_columns = [column for column in df.columns if column not in key]
        keyed = df.select(join_key.alias("key"), F.struct(*value_columns).alias(name))
        return keyed.repartition(n_partitions, "key") if n_partitions else keyed

    return (
        to_key_value(old, "old")
        .join(to_key_value(new, "new"), "key", "full")
        .select("key.*", "old", "new")
    )


def find_changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the currency and date of each rate that was added, removed or changed."""
    return join_versions(old, new).filter(_rate_differs()).select(*RATE_KEY)


def classify_silver_changes(joined: DataFrame) -> DataFrame:
    """Return the silver rows changed by a merge, with their new values, ``action`` and ``old_rate``.

    The action is ``insert``, ``delete``, ``update``, or ``refresh`` if only the lineage changed.
    """
    action = (
        _classify_by_presence("insert", "delete")
        .when(_rate_differs(), "update")
        .otherwise("refresh")
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *RATE_KEY,
        action.alias("action"),
        F.col("old.units_per_eur").alias("old_rate"),
        "new.*",
    )


def classify_monthly_changes(
    old: DataFrame, new: DataFrame, restated: DataFrame
) -> DataFrame:
    """Return the ``restated`` gold monthly rows with their ``action`` and previous average and month-end rates."""
    key = ["month", "currency"]
    old, new = (df.join(restated, key, "left_semi") for df in (old, new))
    return join_versions(old, new, key).select(
        *key,
        "new.*",
        _classify_by_presence("insert", "delete").otherwise("update").alias("action"),
        F.col("old.avg_rate").alias("old_avg_rate"),
        F.col("old.month_end_rate").alias("old_month_end_rate"),
    )


def classify_removal_effects(joined: DataFrame) -> DataFrame:
    """Return the rates changed by removing files, with their old and new value and source file.

    A rate is ``reverted`` to an older record, ``removed``, or ``restored`` if a removed file had invalidated it.
    """
    return joined.filter(_rate_differs()).select(
        *RATE_KEY,
        _classify_by_presence("restored", "removed")
        .otherwise("reverted")
        .alias("change"),
        F.col("old.units_per_eur").alias("old_rate"),
        F.col("old.source_file").alias("old_file"),
        F.col("new.units_per_eur").alias("new_rate"),
        F.col("new.source_file").alias("new_file"),
    )


def diff_published_rates(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each published rate's old and new value, labelled ``added``, ``removed``, ``changed`` or ``same``."""
    key = ["table_name", "currency", "row_date"]
    return join_versions(old, new, key).select(
        *key,
        F.col("old.units_per_eur").alias("old_rate"),
        F.col("new.units_per_eur").alias("new_rate"),
        _classify_by_presence("added", "removed")
        .when(_rate_differs(), "changed")
        .otherwise("same")
        .alias("change"),
    )


def count_changes_per_file(joined: DataFrame) -> DataFrame:
    """Count each source file's rows in the new silver version, and how many have a new or changed rate."""
    by_file = joined.filter(F.isnotnull("new")).groupBy(
        F.col("new.source_file").alias("file_name")
    )
    return by_file.agg(
        F.count("*").alias("n_in_silver"),
        F.count_if(_rate_differs()).alias("n_changed"),
    )


def count_changes_per_currency(joined: DataFrame) -> DataFrame:
    """Count the days added, removed and changed for each currency."""
    return joined.groupBy("currency").agg(
        F.count_if(F.isnull("old.units_per_eur")).alias("days_added"),
        F.count_if(F.isnull("new.units_per_eur")).alias("days_removed"),
        F.count_if(F.col("old.units_per_eur") != F.col("new.units_per_eur")).alias(
            "days_changed"
        ),
    )


def _classify_by_presence(added_label: str, removed_label: str) -> Column:
    return F.when(F.col("old").isNull(), added_label).when(
        F.col("new").isNull(), removed_label
    )


def _rate_differs() -> Column:
    return ~F.col("old.units_per_eur").eqNullSafe(F.col("new.units_per_eur"))
