"""Registry of read-only warehouse reports, each with its one-line help text."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from ratehouse.cli.call import Call
from ratehouse.models import (
    baskets,
    clusters,
    corrections,
    factors,
    forecast,
    garch,
    regimes,
)
from ratehouse.operators import (
    chains,
    checks,
    dashboard,
    diagnosis,
    lineage,
    payments,
    revisions,
    risk,
    series,
    similarity,
    sketches,
)
from ratehouse.operators.profiles import return_profiles

# Holdout period: the models train on earlier data and predict on this trailing window.
_RECENT_PERIOD = timedelta(days=60)

Report = tuple[str, Callable[[Call], DataFrame]]

_DASHBOARD_REPORTS: dict[str, Report] = {
    "summary": (
        "newest date and number of currencies",
        lambda c: dashboard.summarize_dataset(c.gold.daily),
    ),
    "order": (
        "the currencies in display order",
        lambda c: dashboard.get_display_order(c.gold.daily, c.tracked),
    ),
    "cards": (
        "newest figures and trend per currency",
        lambda c: dashboard.build_rate_cards(c.gold.daily),
    ),
    "rates": (
        "the first configured currency's rates in the period",
        lambda c: dashboard.filter_by_currency(
            c.period_rows, c.settings.currencies[0]
        ).orderBy("rate_date"),
    ),
    "index": (
        "the configured currencies rebased to 100 in the period",
        lambda c: _build_data_table(c, dashboard.rebase(c.period_rows), "index_100"),
    ),
    "volatility": (
        "their volatility in percent in the period",
        lambda c: _build_data_table(
            c, dashboard.volatility_percent(c.period_rows), "volatility_pct"
        ),
    ),
    "monthly": (
        "gold monthly by currency and month",
        lambda c: c.gold.dashboard_monthly(),
    ),
    "performance": (
        "range and change in each period",
        lambda c: dashboard.compute_period_performance(c.gold.daily),
    ),
    "spans": (
        "summaries by week, quarter and year",
        lambda c: series.period_summaries(c.gold.daily),
    ),
    "movers": (
        "each month's ten largest moves",
        lambda c: series.top_movers(c.gold.monthly),
    ),
}

_QUALITY_REPORTS: dict[str, Report] = {
    "violations": (
        "silver rows that fail a check, with their files",
        lambda c: checks.find_violations(
            c.warehouse.silver(), checks.build_silver_checks(c.today())
        ),
    ),
    "files": (
        "landed files: loaded, waiting, unusable or ignored",
        lambda c: lineage.audit_landing_files(c.landing, c.bronze),
    ),
    "loads": (
        "what each file delivered",
        lambda c: lineage.build_load_lineage(c.bronze, c.warehouse.silver()),
    ),
    "overruled": (
        "files whose rates were overruled by others",
        lambda c: diagnosis.count_superseded_per_file(c.copies, c.gold.daily),
    ),
    "marks": (
        "tracked currencies that are stale or need a backfill",
        lambda c: lineage.check_currency_freshness(
            c.gold.daily, c.tracked, _get_high_water_mark(c), c.now(), c.settings
        ),
    ),
    "reconciliation": (
        "days on which silver and the provider disagree",
        lambda c: lineage.reconcile(
            c.warehouse.silver(),
            c.provider,
            c.tracked,
            _get_high_water_mark(c),
            c.settings,
        ),
    ),
    "moves": (
        "extreme moves: spikes, shifts and typing errors",
        lambda c: diagnosis.classify_extreme_moves(
            c.gold.daily, c.settings.extreme_move
        ),
    ),
    "move-sizes": (
        "monthly quantiles of the daily moves",
        lambda c: sketches.move_quantiles(c.gold.daily),
    ),
    "coverage": (
        "share of the expected currencies present per day",
        lambda c: diagnosis.compute_daily_coverage(
            c.gold.daily, c.closing_days, c.today()
        ),
    ),
    "gaps": (
        "missed publication days",
        lambda c: series.find_publication_gaps(c.gold.daily, c.closing_days),
    ),
    "frozen": (
        "runs in which a rate stands still",
        lambda c: series.find_constant_rate_runs(c.gold.daily),
    ),
    "triangles": (
        "quotes that contradict the others",
        lambda c: diagnosis.compute_cross_rate_deviations(_get_quotes(c)),
    ),
    "delays": (
        "how late corrections arrive",
        lambda c: revisions.correction_delays(c.bronze),
    ),
    "redelivery": (
        "rows and distinct rates per load day",
        lambda c: sketches.bronze_profile(c.bronze),
    ),
}

_CONVERSION_REPORTS: dict[str, Report] = {
    "filled": (
        "a rate for every calendar day",
        lambda c: series.fill_calendar_gaps(c.gold.daily),
    ),
    "crosses": (
        "all currencies against the configured ones",
        lambda c: series.cross_rates(c.gold.daily, c.settings.currencies),
    ),
    "chains": (
        "euro rates by way of other currencies",
        lambda c: chains.derive_chained_rates(_get_quotes(c)),
    ),
    "payments": (
        "each payment in euros",
        lambda c: payments.convert_payments(c.payments, c.gold.daily),
    ),
    "translation": (
        "each account's monthly totals in euros",
        lambda c: payments.translate_monthly(c.payments, c.gold.monthly),
    ),
    "restatements": (
        "payments at the rate known when booked, and as it stands",
        lambda c: payments.restatements(c.payments, c.bronze, c.today()),
    ),
    "positions": (
        "gains on each account's foreign holdings",
        lambda c: payments.revalue_positions(c.payments, c.gold.daily),
    ),
}

_RISK_REPORTS: dict[str, Report] = {
    "drawdown": (
        "each currency's deepest loss",
        lambda c: risk.max_drawdown(c.gold.daily),
    ),
    "correlation": (
        "rolling correlation with the dollar",
        lambda c: risk.rolling_correlation(c.gold.daily),
    ),
    "value-at-risk": (
        "daily limits and their breaches",
        lambda c: risk.value_at_risk_backtest(c.gold.daily),
    ),
    "account-risk": (
        "value at risk of each account's holdings",
        lambda c: payments.account_value_at_risk(c.payments, c.gold.daily),
    ),
    "ewma": (
        "exponentially weighted volatility",
        lambda c: risk.ewma_volatility(c.gold.daily),
    ),
    "clipped": (
        "volatility without outliers",
        lambda c: risk.clipped_volatility(c.gold.daily),
    ),
    "euro-index": (
        "the euro against all currencies",
        lambda c: risk.basket_index(c.returns),
    ),
    "blocs": (
        "groups that move together",
        lambda c: similarity.currency_blocs(return_profiles(c.returns)),
    ),
    "peers": (
        "each currency's closest peer",
        lambda c: similarity.find_closest_peers(return_profiles(c.returns)),
    ),
    "factors": (
        "three common factors",
        lambda c: factors.compute_common_factors(return_profiles(c.returns)),
    ),
    "baskets": (
        "implicit weights of the major currencies",
        lambda c: baskets.fit_basket_weights(c.returns),
    ),
    "clusters": ("five risk groups", lambda c: clusters.fit_risk_clusters(c.returns)),
    "garch": ("a GARCH(1,1) model per currency", lambda c: garch.fit_garch(c.returns)),
    "regimes": (
        "calm and turbulent spells",
        lambda c: regimes.detect_volatility_regimes(c.returns),
    ),
    "forecast": (
        "volatility 20 publication days ahead",
        lambda c: forecast.forecast_volatility(
            c.gold.daily, c.today() - _RECENT_PERIOD
        ).predictions,
    ),
    "correction-risk": (
        "how likely recent rates are to be corrected",
        lambda c: corrections.score_correction_risk(
            c.copies, c.today() - _RECENT_PERIOD, c.today()
        ).predictions,
    ),
}

_REPORTS_BY_TOPIC = {
    "dashboard": _DASHBOARD_REPORTS,
    "data quality": _QUALITY_REPORTS,
    "conversion": _CONVERSION_REPORTS,
    "risk": _RISK_REPORTS,
}

REPORTS = {
    name: builder
    for reports in _REPORTS_BY_TOPIC.values()
    for name, (_, builder) in reports.items()
}


def format_report_list() -> str:
    """Format the available reports, grouped by topic, for the CLI help."""
    lines = []
    for topic, reports in _REPORTS_BY_TOPIC.items():
        lines += [
            f"\n{topic}:",
            *[
                f"  {name:17}{description}"
                for name, (description, _) in reports.items()
            ],
        ]
    return "\n".join(lines)


def _build_data_table(call: Call, df: DataFrame, value_col: str) -> DataFrame:
    return dashboard.pivot_by_currency(df, value_col, call.settings.currencies).orderBy(
        "rate_date"
    )


def _get_high_water_mark(call: Call) -> DataFrame:
    return call.warehouse.bronze.high_water_mark()


def _get_quotes(call: Call) -> DataFrame:
    return chains.get_latest_valid_quotes(call.bronze, call.today())
