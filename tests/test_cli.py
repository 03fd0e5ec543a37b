"""Test the CLI and its settings."""

from __future__ import annotations

from dataclasses import FrozenInstanceError
from datetime import date

import pyarrow.parquet as pq
import pytest

from ratehouse.cli.main import main
from ratehouse.cli.reports import REPORTS
from ratehouse.schemas import QUARANTINE, RATE_HISTORY
from ratehouse.settings import Settings
from ratehouse.sources.lock import writer_lock
from ratehouse.sources.warehouse import Warehouse
from tests.samples import (
    NOW,
    make_bronze_df,
    copy,
    write_landing_file,
    make_provider_df,
    collect_sorted_rows,
)


@pytest.fixture
def ratehouse(spark, tmp_path, landing, warehouse):
    provider_rows = [
        (currency, f"2026-10-0{day}", "1.5")
        for currency in ("USD", "GBP")
        for day in (7, 8)
    ]
    make_provider_df(spark, provider_rows).write.parquet(str(tmp_path / "provider"))
    paths = [
        f"{name} = '{tmp_path / name}'"
        for name in ("provider", "landing", "warehouse", "snapshot")
    ]
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        "\n".join(
            ["currencies = ['usd']", "retry_delay_seconds = 0", "[paths]", *paths]
        )
    )

    def run_cli(command, *args):
        return main(
            [command, "--config", str(config_path), "--at", str(NOW), *map(str, args)],
            spark,
        )

    return run_cli


def test_daily_pipeline_end_to_end(ratehouse, tmp_path, capsys):
    assert [ratehouse("daily"), ratehouse("export"), ratehouse("freshness")] == [
        0,
        0,
        0,
    ]
    assert capsys.readouterr().out == "pass\n"

    query = "SELECT currency, n_days FROM gold_monthly"
    assert ratehouse("sql", query, "--warehouse", tmp_path / "none") == 0
    assert "|USD     |2     |" in capsys.readouterr().out
    assert ratehouse("dashboard", "--output", tmp_path / "charts") == 0
    assert "volatility" in capsys.readouterr().out


def test_bad_file_can_be_identified_removed_and_reloaded(
    spark, ratehouse, landing, warehouse, tmp_path, capsys
):
    write_landing_file(landing, "rates_bad.csv", "USD,2026-10-08,-1")
    assert [ratehouse("ingest"), ratehouse("build")] == [0, 3]
    assert [
        ratehouse("report", "violations"),
        ratehouse("quarantine"),
        ratehouse("history"),
    ] == [0, 0, 0]
    assert "rates_bad.csv" in capsys.readouterr().out
    assert [
        warehouse.latest().read(table).count() for table in (QUARANTINE, RATE_HISTORY)
    ] == [1, 2]

    assert ratehouse("remove", "rates_bad.csv", "--output", tmp_path / "changes") == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "changes")), "change", "new_rate"
    ) == [("reverted", 1.5)]
    assert [ratehouse("build", "--full"), ratehouse("obsolete", "--keep", 1)] == [0, 0]
    assert "/silver/" in capsys.readouterr().out

    write_landing_file(landing, "rates_bad.csv", "USD,2026-10-08,1.6")
    assert [ratehouse("reload", "rates_bad.csv"), ratehouse("compact")] == [0, 0]
    assert collect_sorted_rows(warehouse.silver(), "units_per_eur") == [(1.5,), (1.6,)]


@pytest.fixture(scope="module")
def sample_options(spark, data_root, tmp_path_factory):
    """Build a warehouse from the sample tables and return its CLI options."""
    data_dir = data_root / "sf0.001"
    work_dir = tmp_path_factory.mktemp("sample")
    common_args = ["--warehouse", f"{work_dir}/warehouse", "--at", str(NOW)]
    feed_args = [
        "--provider",
        f"{data_dir}/rate_source.parquet",
        "--landing",
        f"{work_dir}/landing",
    ]
    assert (
        main(
            ["adopt", "--source", f"{data_dir}/bronze_rates.parquet", *common_args],
            spark,
        )
        == 0
    )
    assert (
        main(["extract", *feed_args], spark)
        == main(["build", "--lenient", *common_args], spark)
        == 0
    )
    input_args = [
        f"--payments={data_dir}/foreign_payments.parquet",
        f"--calendar={data_dir}/closing_days.parquet",
    ]
    return common_args + feed_args + input_args


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_returns_rows_for_sample_tables(
    spark, sample_options, tmp_path, name
):
    output_path = str(tmp_path / "report")
    assert main(["report", name, "--output", output_path, *sample_options], spark) == 0
    assert pq.read_table(output_path).num_rows > 0


def test_stream_stops_after_processing_available_input(spark, ratehouse, tmp_path):
    make_bronze_df(spark, [copy("USD", "2026-10-01", "1")]).write.parquet(
        str(tmp_path / "new")
    )
    assert (
        ratehouse(
            "stream",
            "silver",
            "--source",
            tmp_path / "new",
            "--output",
            tmp_path / "live",
        )
        == 0
    )
    assert Warehouse(spark, str(tmp_path / "live")).silver().count() == 1


def test_exit_code_identifies_failure_type(spark, ratehouse, warehouse):
    assert main(["freshness"], spark) == 2
    assert (
        ratehouse("export")
        == ratehouse("extract", "--provider", warehouse.root.path)
        == 2
    )
    assert ratehouse("freshness") == 3
    with writer_lock(warehouse.root):
        assert ratehouse("load") == 4


def test_settings_apply_defaults_and_are_immutable(tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text("currencies = ['sek', 'USD']\nfirst_date = '2025-06-01'")

    settings = Settings.from_file(str(config_path))

    assert settings == Settings(("SEK", "USD"), date(2025, 6, 1), lookback_days=7)
    with pytest.raises(FrozenInstanceError):
        settings.lookback_days = 1


@pytest.mark.parametrize(
    "wrong", [{"lookback_days": -1}, {"volatility_window": 1}, {"warn_after_days": 7}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
