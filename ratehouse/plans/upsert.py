"""Incremental updates of silver and gold.

A merge rewrites only the monthly silver partitions that a batch touches. Each gold table records the
silver version it was built from, and catches up on the partitions rewritten since. Any step can
therefore be rerun, deferred or interrupted, and the tables still converge to the result of a full
rebuild.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.clock import start_of_month
from ratehouse.operators import changes
from ratehouse.operators.gold import gold_daily, gold_monthly
from ratehouse.operators.silver import (
    checked_rates,
    drop_unparseable,
    newest_copies,
    parse_rate_records,
)
from ratehouse.schemas import GOLD_DAILY, GOLD_MONTHLY, SILVER, Table
from ratehouse.settings import DEFAULTS, Settings
from ratehouse.sources.scratch import materialize
from ratehouse.sources.store import Transaction, Version
from ratehouse.sources.warehouse import Warehouse

_VOLATILITY_NOTE = "volatility_settings"


@dataclass(frozen=True)
class Lineage:
    """The silver version and run date of a table's last build or validation."""

    silver_version: int
    today: date

    @classmethod
    def of(cls, version: Version, table: Table) -> Lineage:
        metadata = version.notes.get(table.name)
        return (
            cls(metadata["silver_version"], date.fromisoformat(metadata["today"]))
            if metadata
            else cls(0, date.min)
        )

    def record(self, draft: Transaction, table: Table) -> None:
        draft.notes[table.name] = {
            "silver_version": self.silver_version,
            "today": str(self.today),
        }


@dataclass(frozen=True)
class Restatement:
    """The date ranges to recompute: ``starts`` holds a ``since`` date per currency."""

    starts: DataFrame
    earliest: date
    buckets: tuple[str, ...]

    @classmethod
    def of(cls, changed_days_df: DataFrame, version: Version) -> Restatement:
        """Start each currency at its earliest changed date, since all later returns depend on it."""
        starts_df = changed_days_df.groupBy("currency").agg(
            F.min("rate_date").alias("since")
        )
        starts_df = materialize(starts_df, "starts")
        earliest, buckets = starts_df.agg(
            F.min("since"), F.collect_set(version.currency_bucket())
        ).first()
        return cls(starts_df, earliest or date.max, tuple(buckets))

    def history(
        self,
        version: Version,
        source: Table,
        to_rates: Callable[[DataFrame], DataFrame],
        lead_in: int,
        counted: str = "units_per_eur",
    ) -> DataFrame:
        """Return the input rates from each currency's start date onward, plus a lookback window.

        The lookback covers at least ``lead_in`` rows with a non-null ``counted`` column, or all available
        rows. The weeks before the earliest start date are enough for nearly every currency; older
        partitions are read only for the rest.
        """
        lookback = min(timedelta(days=2 * lead_in + 7), self.earliest - date.min)
        recent_months = self._keys_from(version, source, self.earliest - lookback)
        recent_df = to_rates(version.read(source, recent_months)).join(
            self.starts, "currency"
        )
        older_months = set(self._keys_from(version, source, date.min)).difference(
            recent_months
        )
        if not older_months:
            return recent_df

        full_lookback_df = (
            recent_df.filter(~_is_restated())
            .groupBy("currency")
            .agg(F.count(counted).alias("n_rows"))
            .filter(F.col("n_rows") >= lead_in)
        )
        short_lookback_df = materialize(
            self.starts.join(full_lookback_df, "currency", "left_anti"),
            "short-histories",
        )
        buckets = tuple(
            short_lookback_df.agg(F.collect_set(version.currency_bucket())).first()[0]
        )
        older_months = [key for key in older_months if key.endswith(buckets)]
        return recent_df.unionByName(
            to_rates(version.read(source, older_months)).join(
                short_lookback_df, "currency"
            )
        )

    def store(self, draft: Transaction, table: Table, recomputed_df: DataFrame) -> None:
        """Overwrite each currency's rows from its start date onward with those computed from ``history``."""
        months = self._keys_from(draft, table, self.earliest)
        existing_df = draft.read(table, months).join(self.starts, "currency", "left")
        retained_df = existing_df.filter(~_is_restated().eqNullSafe(True)).select(
            *table.columns
        )
        draft.replace(
            table,
            retained_df.unionByName(
                recomputed_df.filter(_is_restated()).select(*table.columns)
            ),
            months,
        )

    def read(self, version: Version, table: Table) -> DataFrame:
        """Read each currency's rows from its start date onward, adding that date as ``restated_from``."""
        months = self._keys_from(version, table, self.earliest)
        existing_df = version.read(table, months).join(self.starts, "currency")
        return existing_df.filter(_is_restated()).select(
            *table.columns, F.col("since").alias("restated_from")
        )

    def _keys_from(self, version: Version, table: Table, start_date: date) -> list[str]:
        return [
            key
            for key in _months_from(version, table, start_date)
            if key.endswith(self.buckets)
        ]


def merge_into_silver(batch: DataFrame, warehouse: Warehouse) -> Version:
    """Upsert bronze rows into silver without rereading earlier batches. Arrival order doesn't matter."""
    txn = warehouse.latest().draft()
    draft_silver_merge(txn, batch)
    return txn.commit()


def draft_silver_merge(draft: Transaction, batch: DataFrame) -> DataFrame:
    """Upsert bronze rows into silver within a transaction, and return the deduplicated batch."""
    return draft.merge(SILVER, newest_copies(parse_rate_records(batch)), newest_copies)


def compare_silver(old_version: Version, new_version: Version) -> DataFrame:
    """Join two versions of silver for comparison, reading only the partitions written between them."""
    months = new_version.keys_changed_since(old_version, SILVER)
    return changes.join_versions(
        *(drop_unparseable(v.read(SILVER, months)) for v in (old_version, new_version))
    )


def find_stale_months(version: Version, table: Table, today: date) -> list[str]:
    """Return the monthly partitions whose validated rates may have changed since a table's recorded lineage."""
    lineage = Lineage.of(version, table)
    months = set(
        version.keys_changed_since(
            version.store.version(lineage.silver_version), SILVER
        )
    )
    if lineage.today != today:
        # Rates dated between the two run dates were future-dated in one of the runs.
        start_date, end_date = sorted((lineage.today, today))
        months |= {
            month
            for month in _months_from(version, SILVER, start_date)
            if month[:10] <= str(end_date)
        }
    return sorted(months)


def find_pending_changes(version: Version, table: Table, today: date) -> DataFrame:
    """Return the currency and date of validated rates inserted, updated or deleted since a table was built."""
    lineage = Lineage.of(version, table)
    months = find_stale_months(version, table, today)
    old_rates_df = checked_rates(
        version.store.version(lineage.silver_version).read(SILVER, months),
        lineage.today,
    )
    return changes.find_changed_days(
        old_rates_df, checked_rates(version.read(SILVER, months), today)
    )


def rebuild_gold_daily(
    draft: Transaction, today: date, settings: Settings = DEFAULTS
) -> None:
    """Fully rebuild gold daily from silver within a transaction."""
    rates_df = checked_rates(draft.read(SILVER), today)
    draft.replace(GOLD_DAILY, gold_daily(rates_df, *_volatility_parameters(settings)))
    _record_gold_daily(draft, today, settings)


def restate_gold_daily(
    draft: Transaction, today: date, settings: Settings = DEFAULTS
) -> Restatement:
    """Update gold daily from silver within a transaction, recomputing only the affected rows."""
    volatility_params = _volatility_parameters(settings)
    if draft.notes.get(_VOLATILITY_NOTE, volatility_params) != volatility_params:
        raise ValueError(
            "gold daily was built with other volatility settings and must be rebuilt"
        )
    restatement = Restatement.of(find_pending_changes(draft, GOLD_DAILY, today), draft)
    to_rates = partial(checked_rates, today=today)
    history_df = restatement.history(
        draft, SILVER, to_rates, settings.volatility_window
    )
    restatement.store(draft, GOLD_DAILY, gold_daily(history_df, *volatility_params))
    _record_gold_daily(draft, today, settings)
    return restatement


def update_gold_daily(
    draft: Transaction, today: date, settings: Settings = DEFAULTS
) -> None:
    """Update gold daily within a transaction, incrementally where possible.

    Does a full rebuild if the volatility settings changed, or if every month is stale and rebuilding is cheaper.
    """
    same_settings = draft.notes.get(_VOLATILITY_NOTE) == _volatility_parameters(
        settings
    )
    if same_settings and set(draft.keys(SILVER)).difference(
        find_stale_months(draft, GOLD_DAILY, today)
    ):
        restate_gold_daily(draft, today, settings)
    else:
        rebuild_gold_daily(draft, today, settings)


def restate_gold_monthly(draft: Transaction, today: date) -> None:
    """Update gold monthly from silver within a transaction.

    Stale months are fully reaggregated, since a corrected rate cannot be retracted from a minimum.
    """
    months = find_stale_months(draft, GOLD_MONTHLY, today)
    draft.replace(
        GOLD_MONTHLY,
        gold_monthly(checked_rates(draft.read(SILVER, months), today)),
        months,
    )
    Lineage(draft.number, today).record(draft, GOLD_MONTHLY)


def refresh_gold_daily(
    warehouse: Warehouse, today: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update and commit gold daily, and return the restated rows with their ``restated_from`` date."""
    txn = warehouse.latest().draft()
    restatement = restate_gold_daily(txn, today, settings)
    return restatement.read(txn.commit(), GOLD_DAILY)


def refresh_gold_monthly(warehouse: Warehouse, today: date) -> DataFrame:
    """Update and commit gold monthly, and return the months in which any rate changed."""
    old_version = warehouse.latest()
    txn = old_version.draft()
    restate_gold_monthly(txn, today)
    new_version = txn.commit()

    months = new_version.keys_changed_since(old_version, GOLD_MONTHLY)
    changed_days_df = find_pending_changes(old_version, GOLD_MONTHLY, today)
    restated_df = changed_days_df.select(
        start_of_month(F.col("rate_date")).alias("month"), "currency"
    ).distinct()
    return changes.classify_monthly_changes(
        *(v.read(GOLD_MONTHLY, months) for v in (old_version, new_version)), restated_df
    )


def _months_from(version: Version, table: Table, start_date: date) -> list[str]:
    return [
        month
        for month in version.keys(table)
        if month >= str(start_date.replace(day=1))
    ]


def _is_restated() -> Column:
    return F.col("rate_date") >= F.col("since")


def _volatility_parameters(settings: Settings) -> list[int]:
    return [settings.volatility_window, settings.days_per_year]


def _record_gold_daily(draft: Transaction, today: date, settings: Settings) -> None:
    Lineage(draft.number, today).record(draft, GOLD_DAILY)
    draft.notes[_VOLATILITY_NOTE] = _volatility_parameters(settings)
