"""Test ingestion from the provider through the landing folder into bronze."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from ratehouse.operators.lineage import audit_landing_files
from ratehouse.operators.silver import silver_rates
from ratehouse.plans import ingest
from ratehouse.sources.landing import LandingFolder
from ratehouse.sources.location import Location
from ratehouse.sources.store import ConcurrentWriteError, Transaction
from tests.awkward import EDGE_CASE_FILES
from tests.failing import SimulatedCrashError, patch_to_fail_once
from tests.samples import (
    NOW,
    at,
    make_bronze_df,
    copy,
    write_landing_file,
    make_provider_df,
    collect_sorted_rows,
)


def test_parses_each_file_by_its_header_and_classifies_skipped_files(
    landing, warehouse
):
    for file_name, content in EDGE_CASE_FILES.items():
        Path(landing.folder.path, file_name).write_bytes(content.encode())

    report = ingest.load_new_files(landing, warehouse.bronze, NOW)

    assert collect_sorted_rows(
        warehouse.bronze.rows().drop("_source_file", "_loaded_at")
    ) == [
        (None, None, None, None),
        ("#USD", None, None, None),
        ("CHF", "EUR", "2026-10-02", "0.93"),
        ("CHF", "EUR", "2026-10-05", "null"),
        ("CURRENCY", "CURRENCY_DENOM", "TIME_PERIOD", "OBS_VALUE"),
        ("GBP", "EUR", "2026-10-02", "0.87"),
        ("JPY", "EUR", "2026-1", None),
        ("USD", "EUR", "2026-10-02", "1.1730"),
        ("back\\slash", None, None, " 1.5 "),
        ('say "usd"', "EUR", "2026-10-02", "1,25"),
    ]
    assert report.unusable_files == (
        "rates_empty.csv",
        "rates_late_header.csv",
        "rates_no_table.csv",
    )
    audit_df = audit_landing_files(landing, warehouse.bronze.rows())
    status_counts = dict(audit_df.groupBy("status").count().collect())
    assert status_counts == {
        "loaded": 5,
        "bad_header": 3,
        "no_records": 1,
        "ignored": 3,
    }


def test_skips_already_loaded_file_even_if_content_changes(landing, warehouse):
    write_landing_file(landing, "rates_1.csv", "USD,2026-10-01,1")
    ingest.load_new_files(landing, warehouse.bronze, at(1))
    write_landing_file(landing, "rates_1.csv", "USD,2026-10-01,9")
    write_landing_file(landing, "rates_2.csv", "USD,2026-10-02,2", "USD,2026-10-02,2")

    report = ingest.load_new_files(landing, warehouse.bronze, at(2))

    assert (report.rows_added, report.total_rows) == (2, 3)
    lineage = collect_sorted_rows(
        warehouse.bronze.rows(), "obs_value", "_source_file", "_loaded_at"
    )
    assert lineage == [("1", "rates_1.csv", at(1)), *[("2", "rates_2.csv", at(2))] * 2]


def test_load_avoids_python_file_listing_and_reads_only_requested_files(
    landing, warehouse
):
    write_landing_file(landing, "rates_1.csv", "USD,2026-10-01,1")
    with patch.object(
        Location, "names", autospec=True, side_effect=Location.names
    ) as mock_names:
        assert ingest.load_new_files(landing, warehouse.bronze, NOW).rows_added == 1
    assert landing.folder not in [call.args[0] for call in mock_names.call_args_list]

    write_landing_file(landing, "rates_2.csv", "USD,2026-10-01,1")
    assert not any(
        "rates_1" in file
        for file in landing.reader().read(["rates_2.csv"]).records.inputFiles()
    )


def test_interrupted_load_resumes_with_uncommitted_files(landing, warehouse):
    warehouse.bronze.create()
    for i in range(3):
        write_landing_file(landing, f"rates_{i}.csv", f"USD,2026-10-01,{i}")

    with patch_to_fail_once(Transaction, "commit", after=1), pytest.raises(
        SimulatedCrashError
    ):
        ingest.load_new_files(landing, warehouse.bronze, at(1), files_per_load=1)
    ingest.load_new_files(landing, warehouse.bronze, at(2))

    loaded_rows = collect_sorted_rows(
        warehouse.bronze.rows(), "obs_value", "_loaded_at"
    )
    assert loaded_rows == [("0", at(1)), ("1", at(2)), ("2", at(2))]


def test_concurrent_loaders_load_file_exactly_once(spark, landing, warehouse):
    class RacingLandingFolder(LandingFolder):
        def reader(self):
            ingest.load_new_files(landing, warehouse.bronze, NOW)
            return super().reader()

    write_landing_file(landing, "rates_1.csv", "USD,2026-10-01,1")
    with pytest.raises(ConcurrentWriteError):
        ingest.load_new_files(
            RacingLandingFolder(spark, landing.folder.path), warehouse.bronze, NOW
        )
    assert warehouse.bronze.rows().count() == 1


def test_adopt_is_idempotent_and_marks_source_files_as_loaded(
    spark, landing, warehouse, tmp_path
):
    make_bronze_df(
        spark, [copy("USD", "2026-10-01", "1", file="rates_1.csv")]
    ).write.parquet(f"{tmp_path}/old")
    write_landing_file(landing, "rates_1.csv", "USD,2026-10-01,9")
    for _ in range(2):
        warehouse.bronze.adopt(f"{tmp_path}/old")

    report = ingest.load_new_files(landing, warehouse.bronze, NOW)
    assert (report.rows_added, report.total_rows) == (0, 1)


def test_skewed_date_is_split_across_files_and_deduplicates_to_max_rate(
    spark, landing, warehouse
):
    rate_col = (
        F.when(F.col("id") == 7, "10")
        .when(F.col("id") % 100 == 0, "n/a")
        .otherwise("9")
    )
    template_row = (
        make_provider_df(spark, [("USD", "2026-10-01", None)]).first().asDict()
    )
    skewed_df = spark.range(0, 120_000, numPartitions=8).withColumns(
        {name: F.lit(v) for name, v in template_row.items()}
    )
    skewed_df = skewed_df.withColumns(
        {"obs_value": rate_col, "series_key": F.md5(F.col("id").cast("string"))}
    )

    delivery = landing.land(skewed_df, NOW)
    report = ingest.load_new_files(landing, warehouse.bronze, NOW)

    assert (
        len(delivery.file_names) > 2 and report.rows_added == delivery.n_rows == 120_000
    )
    assert collect_sorted_rows(
        silver_rates(warehouse.bronze.rows()), "units_per_eur"
    ) == [(10,)]
