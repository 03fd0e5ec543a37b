"""Test that sharding is balanced, lossless and deterministic."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ratehouse.llm import sharding
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def placed(docs_df, n_shards, **options):
    rows = (
        sharding.shard(docs_df, n_shards, **options)
        .select("row.doc_id", "row.text", "size", "shard", "slot")
        .collect()
    )
    slots_by_shard = defaultdict(list)
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 8
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return rows


def test_shards_are_balanced_and_deterministic_with_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_PROBES_PER_ROUND", 64)
    rows = [
        (n, generate_text(n if n % 3 else 0, 5 + n % 3 * (n % 20))) for n in range(3000)
    ]
    actual = placed(documents(spark, rows), 7)

    assert sort_rows(row[:2] for row in actual) == rows
    shard_sizes = Counter()
    for row in actual:
        shard_sizes[row.shard] += row.size
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 7)
        <= max(row.size for row in actual)
        for shard in range(7)
    )
    assert sort_rows(
        placed(documents(spark, rows[::-1]).repartition(5), 7)
    ) == sort_rows(actual)


@pytest.mark.parametrize("n_shards", [1, 3, 24])
def test_assigns_one_slot_per_edge_case_row(spark, n_shards):
    assert sort_rows(
        row[:2] for row in placed(documents(spark, EDGE_CASE_ROWS), n_shards)
    ) == sort_rows(EDGE_CASE_ROWS)


def test_empty_input_produces_no_shards(spark):
    assert placed(documents(spark, []), 4) == []


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, [(n, generate_text(n, 10)) for n in range(100)])
    sharding.write_shards(sharding.shard(docs_df, 2), str(tmp_path / "shards"))

    shard_files = [
        sorted(shard_dir.glob("*.parquet"))
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    shard_rows = [
        [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
        for files in shard_files
    ]
    assert all(
        [row["slot"] for row in rows] == list(range(len(rows))) for rows in shard_rows
    )
    assert sort_rows(
        row["row"].values() for rows in shard_rows for row in rows
    ) == sort_rows(docs_df.collect())
