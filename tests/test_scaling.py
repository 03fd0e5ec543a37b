"""Scalability tests that use small synthetic tables to check that work stays bounded as data grows."""

from __future__ import annotations

import math
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratehouse.operators import (
    chains,
    changes,
    checks,
    gold,
    reshape,
    silver,
    similarity,
)
from ratehouse.operators.profiles import return_profiles
from ratehouse.operators.scenarios import compute_worst_losses
from ratehouse.operators.series import find_constant_rate_runs
from ratehouse.plans import build, ingest, repair
from ratehouse.queries import diagnosis, modelling, quality, risk, series
from ratehouse.queries.dataset import Dataset
from ratehouse.schemas import BRONZE
from ratehouse.session import LISTING_PARALLELISM_KEY
from ratehouse.sources import sizing
from ratehouse.sources.scratch import create_local_df, materialize
from ratehouse.sources.store import Transaction
from ratehouse.streaming.landing import start_bronze_ingestion
from tests.comparing import assert_same_rows
from tests.samples import (
    TODAY,
    at,
    make_bronze_df,
    copy,
    write_landing_file,
    nth_day,
    collect_sorted_rows,
    make_series_df,
)


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan


def test_wide_table_plan_avoids_per_currency_expressions(spark, plan_of):
    rates = make_series_df(
        spark,
        **{"B": [1, None, 3], "A.1": [None, 2], "": [4], "UNLISTED": [5, 6, 7, 8]},
    )
    codes = ["B", "ABSENT", "", "A.1"]
    order_df = create_local_df(
        spark, zip((1, 4, 5, 9), codes), "position bigint, currency string"
    )

    wide_df = reshape.to_wide_ordered(rates, "units_per_eur", order_df)

    assert "pivot" not in plan_of(wide_df).lower()
    assert wide_df.columns == ["rate_date", *codes]
    expected = [
        (1, None, 4, None),
        (None, None, None, 2),
        (3, None, None, None),
        (None, None, None, None),
    ]
    assert [row[1:] for row in sorted(wide_df.collect())] == expected


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on a function and return a list that collects the arguments of each subsequent call."""
    calls, original = [], getattr(target, name)

    def spy(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_compaction_does_not_shuffle(spark, warehouse, monkeypatch, plan_of):
    warehouse.bronze.append_rows(
        make_bronze_df(spark, [copy("USD", "2026-10-01", "1")] * 8)
    )
    append_calls = record_calls(monkeypatch, Transaction, "append")

    report = repair.compact_bronze(warehouse)

    assert (report.files_after, report.rows_after) == (1, 8)
    assert "Exchange" not in plan_of(append_calls[0][-1])


@pytest.fixture(scope="module")
def profiles(spark):
    vectors = np.random.default_rng(1).normal(size=(60, 64))
    return return_profiles(
        make_series_df(
            spark, "log_return", **{f"C{n}": vector for n, vector in enumerate(vectors)}
        )
    )


def test_tiles_are_stored_once_and_paired_without_shuffle(
    profiles, monkeypatch, plan_of
):
    spanning_link_calls = record_calls(monkeypatch, similarity, "_spanning_links")
    component_calls = record_calls(monkeypatch, similarity, "connected_components")

    similarity.currency_blocs(profiles, tile_size=10)

    names = [
        name for tile in spanning_link_calls[0][0].collect() for name in tile.names
    ]
    assert len(names) == len(set(names)) > 50
    assert "Exchange" not in plan_of(component_calls[0][0])


@pytest.mark.parametrize("block_size", [2, 100])
def test_worst_losses_are_independent_of_block_size(spark, block_size):
    moves = make_series_df(
        spark,
        "lost",
        A=[0.5, -0.5, 0.25],
        B=[-0.5, None, 0.5],
        C=[None, 0.25],
        D=[0.125] * 3,
    )
    rows = [(1, code, 8.0) for code in ("A", "B", "C", "D", "STILL")]
    rows += [
        (2, "C", -4.0),
        (2, "UNPRICED", None),
        (3, "STILL", 1.0),
        (4, "UNPRICED", None),
    ]
    holdings = create_local_df(
        spark, rows, "account_id bigint, currency string, value double"
    )

    losses = compute_worst_losses(
        holdings,
        reshape.collect_series(moves, "lost"),
        [nth_day(n) for n in range(3)],
        2,
        block_size,
    )

    assert collect_sorted_rows(losses) == [(1, [7, 1]), (2, [0, 0]), (3, [0, 0])]


@pytest.fixture
def n_deliveries(spark, landing):
    """Write many small landing files, unset the session's listing parallelism and yield the file count."""
    for i in range(40):
        write_landing_file(landing, f"rates_{i}.csv", "USD,2026-10-01,1")
    original_parallelism = spark.conf.get(LISTING_PARALLELISM_KEY)
    spark.conf.unset(LISTING_PARALLELISM_KEY)
    yield 40
    spark.conf.set(LISTING_PARALLELISM_KEY, original_parallelism)


def get_max_stage_tasks(spark, job_group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


def test_stream_does_not_launch_one_task_per_file(
    spark, landing, warehouse, n_deliveries
):
    stream = start_bronze_ingestion(landing, warehouse.bronze)
    stream.awaitTermination()
    assert (
        get_max_stage_tasks(spark, stream.runId)
        < n_deliveries
        == warehouse.bronze.rows().count()
    )


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    """Write synthetic bronze with corrected and invalid rates, a null currency, a non-EUR denominator and a hot key."""
    random_walks = np.exp(
        np.random.default_rng(2).normal(0, 0.04, (30, 70)).cumsum(axis=1)
    )
    rows = [
        copy(f"C{i}" if i else None, str(nth_day(day)), f"{rate:.4f}", at(1))
        for i, walk in enumerate(random_walks)
        for day, rate in enumerate(walk)
    ]
    for i, (code, _, day, *_) in enumerate(rows[::41]):
        rows.append(copy(code, day, ("n/a", "1.5", "-1")[i % 3], at(2), "rates_b.csv"))
    rows += [copy("C1", str(nth_day(0)), str(1 + i / 1000), at(3)) for i in range(300)]
    rows.append(copy("C2", str(nth_day(0)), "2", denominator="C1"))
    data = Dataset(spark, str(tmp_path_factory.mktemp("stored tables")))
    make_bronze_df(spark, rows).write.parquet(data.path(BRONZE))
    return data


def treat_input_as_large(monkeypatch) -> None:
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 2_000)


def assert_balanced_partitions(monkeypatch, build_df) -> None:
    """Assert that treating the input as large gives the same rows, with under a third of them in any partition."""
    expected = build_df().toArrow()
    treat_input_as_large(monkeypatch)
    actual = build_df().withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(actual.drop_columns("task").flatten(), expected.flatten())
    assert np.bincount(actual["task"]).max() < len(actual) / 3


def test_large_bronze_deduplication_has_balanced_partitions(data, monkeypatch):
    assert_balanced_partitions(monkeypatch, data.silver)


def test_large_table_comparison_has_balanced_partitions(data, monkeypatch):
    old_df, new_df = (
        materialize(silver.silver_rates(data.bronze_before(at(day))), "silver")
        for day in (2, 4)
    )
    assert_balanced_partitions(
        monkeypatch, lambda: changes.join_versions(old_df, new_df)
    )


def test_batch_load_does_not_launch_one_task_per_file(
    spark, landing, warehouse, n_deliveries
):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "many files")
    try:
        report = ingest.load_new_files(landing, warehouse.bronze, at(1))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_max_stage_tasks(spark, "many files") < n_deliveries == report.rows_added


def test_first_and_latest_records_have_balanced_partitions(data, monkeypatch):
    assert_balanced_partitions(
        monkeypatch, lambda: silver.get_first_and_latest_records(data.copies())
    )


@pytest.mark.parametrize(
    ("min_days", "lengths"), [(1, [1, 1, 2, 1, 2, 1]), (2, [2, 2])]
)
def test_single_day_runs_are_filtered_before_aggregation_unless_min_days_is_one(
    spark, plan_of, min_days, lengths
):
    runs = find_constant_rate_runs(
        make_series_df(spark, USD=[1, 2, 3, 3, 4, 3, 3, 5]), min_days
    )
    assert ("Filter" in plan_of(runs).rpartition("Aggregate")[2]) == (min_days > 1)
    assert [
        n_days for _, n_days in collect_sorted_rows(runs, "first_date", "n_days")
    ] == lengths


def test_replacement_lookup_for_removed_rates_scales_partitions(
    spark, data, monkeypatch, without_broadcasts
):
    warehouse = data.bronze_warehouse()
    build.update_silver(warehouse)
    treat_input_as_large(monkeypatch)
    materialize_calls = record_calls(monkeypatch, repair, "materialize")

    repair.remove_loads(
        create_local_df(spark, [("rates_b.csv",)], "file_name string"), warehouse
    )

    assert_same_rows(
        warehouse.silver(),
        silver.silver_rates(data.bronze().filter("_source_file = 'rates_a.csv'")),
    )
    assert (
        materialize_calls[-1][0].rdd.getNumPartitions()
        > spark.sparkContext.defaultParallelism
    )


def test_large_gold_write_does_not_shuffle_wide_rows(data, monkeypatch, plan_of):
    expected = data.daily().toArrow()
    treat_input_as_large(monkeypatch)
    write_calls = record_calls(monkeypatch, Transaction, "_write_parts")

    assert_same_rows(data.gold_warehouse().gold().daily, expected)
    assert "Exchange" not in plan_of(write_calls[0][-1]).partition("Window")[0]


def test_quote_deduplication_has_balanced_partitions(data, monkeypatch):
    assert_balanced_partitions(
        monkeypatch, lambda: chains.get_latest_valid_quotes(data.bronze(), TODAY)
    )


def test_lsh_bands_contain_sketches_instead_of_profiles(profiles, monkeypatch):
    compare_calls = record_calls(monkeypatch, similarity, "_compare")
    similarity.find_closest_peers(profiles)
    member = compare_calls[0][0].first()
    assert "profile" not in member and len(member.sketch) == 2 * len(profiles.dates)


@pytest.mark.parametrize(
    "query",
    [
        quality.approx_return_quantiles,
        diagnosis.build_check_report,
        series.calendar_filled_rates,
        quality.check_extreme_moves,
        quality.check_not_null,
        quality.check_positive_finite,
        risk.clipped_volatility,
        modelling.common_return_factors,
    ],
)
def test_query_sizes_tasks_from_bronze_without_changing_results(
    spark, data, monkeypatch, query
):
    expected = query(spark, data.folder).toArrow()
    treat_input_as_large(monkeypatch)
    sizing_calls = record_calls(monkeypatch, silver, "tasks_to_sort")

    assert_same_rows(query(spark, data.folder), expected)
    assert len(expected) and sizing.tasks_to_sort(*sizing_calls[0])


def get_min_shuffle_partitions(plan: str) -> int:
    """Return the smallest partition count among the plan's shuffles by currency, denominator or date."""
    counts = re.findall(
        r"Exchange hashpartitioning\((?:currency|via|rate_date)#.*, (\d+)\)", plan
    )
    return min(map(int, counts))


def test_chain_hop_scales_partitions_for_many_quotes(
    spark, monkeypatch, plan_of, without_broadcasts
):
    edges = [
        ("A", "EUR", 2.0),
        ("B", "EUR", 3.0),
        ("B", "A", 9.0),
        ("C", "B", 7.0),
        ("C", "A", 5.0),
        ("D", "C", 0.5),
    ]
    days = [nth_day(i) for i in range(600)]
    rows = [(code, day, via, rate) for code, via, rate in edges for day in days]
    quotes = create_local_df(
        spark, rows, "currency string, rate_date date, via string, rate double"
    )
    treat_input_as_large(monkeypatch)
    hop_calls = record_calls(monkeypatch, chains, "_next_hop")

    rates = chains.derive_chained_rates(quotes)

    assert collect_sorted_rows(rates) == [("C", day, 2, "A", 10) for day in days] + [
        ("D", day, 3, "C", 5) for day in days
    ]
    assert (
        get_min_shuffle_partitions(plan_of(chains._next_hop(*hop_calls[0])))
        > spark.sparkContext.defaultParallelism
    )


@pytest.fixture(scope="module")
def uneven(spark, data, tmp_path_factory) -> Dataset:
    """Split the synthetic bronze table into 32 single-row files and one file with the remaining rows."""
    uneven = Dataset(spark, str(tmp_path_factory.mktemp("uneven files")))
    folder = Path(uneven.path(BRONZE))
    arrow_table = data.bronze().toArrow()
    folder.mkdir()
    parts = [arrow_table.slice(i, 1) for i in range(32)]
    parts.insert(1, arrow_table.slice(32))
    for i, part in enumerate(parts):
        pq.write_table(
            part, folder / f"{i:02d}.parquet", compression="none", use_dictionary=False
        )
    return uneven


@pytest.mark.parametrize("n_files", [2, 33])
def test_task_count_uses_total_size_of_uneven_files(
    spark, uneven, monkeypatch, n_files
):
    files = sorted(Path(uneven.path(BRONZE)).iterdir())[:n_files]
    treat_input_as_large(monkeypatch)

    n_tasks = sizing.tasks_to_sort(spark.read.parquet(*map(str, files)))

    assert n_tasks == math.ceil(
        sum(file.stat().st_size for file in files) / sizing.BYTES_PER_TASK
    )


@pytest.fixture
def on_uneven_files(spark, data, uneven, monkeypatch):
    """Run a query on input that counts as large only because of one file, and assert its results are unchanged."""

    def run(query):
        expected = query(spark, data.folder).toArrow()
        monkeypatch.setattr(sizing, "BYTES_PER_TASK", 25_000)
        result_df = query(spark, uneven.folder)
        assert_same_rows(result_df, expected)
        assert len(expected)
        return result_df

    return run


def test_quantiles_scale_partitions_for_uneven_files(spark, on_uneven_files, plan_of):
    quantiles = on_uneven_files(quality.approx_return_quantiles)
    assert (
        get_min_shuffle_partitions(plan_of(quantiles))
        > spark.sparkContext.defaultParallelism
    )


def test_audit_of_materialized_silver_scales_partitions(
    spark, data, monkeypatch, plan_of
):
    treat_input_as_large(monkeypatch)
    silver_df = materialize(data.silver(), "silver")
    duplicated_df = silver_df.union(silver_df.filter("currency = 'C1'"))

    results = checks.audit_silver(duplicated_df, TODAY)

    assert (
        get_min_shuffle_partitions(plan_of(results))
        > spark.sparkContext.defaultParallelism
    )
    assert (
        "unique_key",
        duplicated_df.count() - silver_df.count(),
    ) in collect_sorted_rows(results, "check", "n_violations")


def test_gold_from_stored_rates_has_balanced_partitions(data, monkeypatch):
    assert_balanced_partitions(
        monkeypatch, lambda: gold.gold_daily(data.stored_rates())
    )


def test_gold_from_large_bronze_adds_no_shuffle_after_silver(
    data, monkeypatch, plan_of
):
    treat_input_as_large(monkeypatch)
    assert plan_of(data.daily()).count("Exchange") == plan_of(data.silver()).count(
        "Exchange"
    )


def test_forward_fill_of_stored_rates_has_balanced_partitions(spark, data, monkeypatch):
    assert_balanced_partitions(
        monkeypatch, lambda: series.calendar_filled_rates(spark, data.folder)
    )


def test_extreme_moves_check_scales_partitions_for_uneven_files(
    spark, on_uneven_files, monkeypatch, plan_of
):
    materialize_calls = record_calls(monkeypatch, quality, "materialize")
    on_uneven_files(quality.check_extreme_moves)
    assert (
        get_min_shuffle_partitions(plan_of(materialize_calls[-1][0]))
        > spark.sparkContext.defaultParallelism
    )


def test_not_null_check_scales_partitions_for_uneven_files(
    spark, on_uneven_files, monkeypatch, plan_of
):
    materialize_calls = record_calls(monkeypatch, quality, "materialize")
    on_uneven_files(quality.check_not_null)
    assert (
        get_min_shuffle_partitions(plan_of(materialize_calls[-1][0]))
        > spark.sparkContext.defaultParallelism
    )


def test_positive_finite_check_scales_partitions_for_uneven_files(
    spark, on_uneven_files, plan_of
):
    violations = on_uneven_files(quality.check_positive_finite)
    assert (
        get_min_shuffle_partitions(plan_of(violations))
        > spark.sparkContext.defaultParallelism
    )


def test_clipped_volatility_scales_partitions_for_uneven_files(
    spark, on_uneven_files, plan_of
):
    volatilities = on_uneven_files(risk.clipped_volatility)
    assert (
        get_min_shuffle_partitions(plan_of(volatilities))
        > spark.sparkContext.defaultParallelism
    )


def test_return_profiles_scale_partitions_for_uneven_files(
    spark, on_uneven_files, monkeypatch, plan_of
):
    profile_calls = record_calls(monkeypatch, modelling, "return_profiles")
    on_uneven_files(modelling.common_return_factors)
    series_df = reshape.collect_series(profile_calls[-1][0], "log_return")
    assert (
        get_min_shuffle_partitions(plan_of(series_df))
        > spark.sparkContext.defaultParallelism
    )


@pytest.fixture(scope="module")
def redelivered(spark, data, tmp_path_factory) -> Dataset:
    """Write each synthetic bronze row 20 times to one file, where the duplicates compress to almost nothing."""
    redelivered = Dataset(spark, str(tmp_path_factory.mktemp("redelivered rows")))
    arrow_table = data.bronze().toArrow()
    pq.write_table(
        arrow_table.take(np.arange(len(arrow_table)).repeat(20)),
        redelivered.path(BRONZE),
        compression="zstd",
    )
    return redelivered


@pytest.fixture
def on_redelivered_rows(spark, data, redelivered, monkeypatch):
    """Run a query on input that fits one task by bytes but not by row count, and assert its results are unchanged."""

    def run(query):
        expected = query(spark, data.folder).toArrow()
        monkeypatch.setattr(
            sizing, "BYTES_PER_TASK", Path(redelivered.path(BRONZE)).stat().st_size
        )
        result_df = query(spark, redelivered.folder)
        assert_same_rows(result_df, expected)
        assert len(expected)
        return result_df

    return run


@pytest.mark.parametrize(("millions", "n_tasks"), [(1, None), (2, 4), (7, 6), (21, 16)])
def test_task_size_is_bounded_regardless_of_compression_ratio(
    spark, tmp_path, millions, n_tasks
):
    rates = np.random.default_rng(3).random(50_000, np.float32).repeat(20 * millions)
    pq.write_table(pa.table({"rate": rates}), tmp_path / "pegged [1] {50%}.parquet")
    assert sizing.tasks_to_sort(spark.read.parquet(str(tmp_path))) == n_tasks


def test_task_count_falls_back_to_file_size_without_row_counts(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "rates.csv").write_text("1.5\n" * 5_000)
    treat_input_as_large(monkeypatch)
    assert sizing.tasks_to_sort(spark.read.csv(str(tmp_path), "rate double")) == 10


def test_extreme_moves_check_scales_partitions_for_redelivered_rows(
    spark, on_redelivered_rows, monkeypatch, plan_of
):
    materialize_calls = record_calls(monkeypatch, quality, "materialize")
    on_redelivered_rows(quality.check_extreme_moves)
    assert (
        get_min_shuffle_partitions(plan_of(materialize_calls[-1][0]))
        > spark.sparkContext.defaultParallelism
    )


def test_not_null_check_scales_partitions_for_redelivered_rows(
    spark, on_redelivered_rows, monkeypatch, plan_of
):
    materialize_calls = record_calls(monkeypatch, quality, "materialize")
    on_redelivered_rows(quality.check_not_null)
    assert (
        get_min_shuffle_partitions(plan_of(materialize_calls[-1][0]))
        > spark.sparkContext.defaultParallelism
    )


def test_positive_finite_check_scales_partitions_for_redelivered_rows(
    spark, on_redelivered_rows, plan_of
):
    violations = on_redelivered_rows(quality.check_positive_finite)
    assert (
        get_min_shuffle_partitions(plan_of(violations))
        > spark.sparkContext.defaultParallelism
    )


def test_clipped_volatility_scales_partitions_for_redelivered_rows(
    spark, on_redelivered_rows, plan_of
):
    volatilities = on_redelivered_rows(risk.clipped_volatility)
    assert (
        get_min_shuffle_partitions(plan_of(volatilities))
        > spark.sparkContext.defaultParallelism
    )


def test_return_profiles_scale_partitions_for_redelivered_rows(
    spark, on_redelivered_rows, monkeypatch, plan_of
):
    profile_calls = record_calls(monkeypatch, modelling, "return_profiles")
    on_redelivered_rows(modelling.common_return_factors)
    series_df = reshape.collect_series(profile_calls[-1][0], "log_return")
    assert (
        get_min_shuffle_partitions(plan_of(series_df))
        > spark.sparkContext.defaultParallelism
    )


@pytest.fixture(scope="module")
def stuck(spark, data, tmp_path_factory) -> Dataset:
    """Write the synthetic bronze table to one file, skewed by thousands of earlier deliveries of a single rate."""
    stuck = Dataset(spark, str(tmp_path_factory.mktemp("stuck feed")))
    hot_key_rows = [
        copy("C3", str(nth_day(5)), "-7", at(1, 9), f"rates_{i}.csv")
        for i in range(6_000)
    ]
    pq.write_table(
        data.bronze().union(make_bronze_df(spark, hot_key_rows)).toArrow(),
        stuck.path(BRONZE),
        compression="zstd",
    )
    return stuck


@pytest.fixture
def largest_share(spark, data, stuck, monkeypatch):
    """Run a query on skewed input, assert unchanged results and return the largest partition's share of bronze rows."""

    def run(query):
        expected = query(spark, data.folder).toArrow()
        bronze_df = stuck.bronze()
        with monkeypatch.context() as patch:
            treat_input_as_large(patch)
            repartition_calls = record_calls(patch, type(bronze_df), "repartition")
            assert_same_rows(query(spark, stuck.folder), expected)
        assert len(expected)
        partition_ids = [
            df.repartition(*args).select(F.spark_partition_id()).toArrow()[0]
            for df, *args in repartition_calls
        ]
        return max(np.bincount(ids).max() for ids in partition_ids) / bronze_df.count()

    return run


def test_positive_finite_check_avoids_hot_key_skew(largest_share):
    assert largest_share(quality.check_positive_finite) < 1 / 3


def test_large_bronze_filtered_to_no_rows_gives_empty_silver(data, monkeypatch):
    treat_input_as_large(monkeypatch)
    assert collect_sorted_rows(silver.silver_rates(data.bronze_before(at(1, 0)))) == []


@pytest.fixture
def on_one_row_group(spark, data, tmp_path, monkeypatch):
    """Run a query on an unsplittable file sized for one task per core, and assert its results are unchanged."""

    def run(query):
        expected = query(spark, data.folder).toArrow()
        file = Path(Dataset(spark, str(tmp_path)).path(BRONZE))
        pq.write_table(data.bronze().toArrow(), file, compression="zstd")
        bytes_per_core = math.ceil(
            file.stat().st_size / spark.sparkContext.defaultParallelism
        )
        monkeypatch.setattr(sizing, "BYTES_PER_TASK", bytes_per_core)
        result_df = query(spark, str(tmp_path))
        assert_same_rows(result_df, expected)
        assert len(expected)
        return result_df

    return run


def has_sort_before_shuffle(plan: str) -> bool:
    """Return whether the plan sorts the output of a file scan before any shuffle redistributes it."""
    return any(
        "Sort" in downstream.rpartition("Exchange")[2]
        for downstream in plan.split("FileScan")[:-1]
    )


def test_clipped_volatility_shuffles_single_row_group_before_sorting(
    on_one_row_group, plan_of
):
    assert not has_sort_before_shuffle(
        plan_of(on_one_row_group(risk.clipped_volatility))
    )


def test_clipped_volatility_avoids_hot_key_skew(largest_share):
    assert largest_share(risk.clipped_volatility) < 1 / 3


def test_not_null_check_avoids_hot_key_skew(largest_share):
    assert largest_share(quality.check_not_null) < 1 / 3


def test_not_null_check_scales_partitions_for_monthly_aggregation(
    spark, data, monkeypatch, plan_of
):
    treat_input_as_large(monkeypatch)
    plan = plan_of(quality.check_not_null(spark, data.folder))
    counts = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    assert min(map(int, counts)) > spark.sparkContext.defaultParallelism


def test_return_profiles_shuffle_single_row_group_before_sorting(
    on_one_row_group, monkeypatch, plan_of
):
    profile_calls = record_calls(monkeypatch, modelling, "return_profiles")
    on_one_row_group(modelling.common_return_factors)
    assert not has_sort_before_shuffle(plan_of(profile_calls[-1][0]))


def test_return_profiles_avoid_hot_key_skew(largest_share):
    assert largest_share(modelling.common_return_factors) < 1 / 3
