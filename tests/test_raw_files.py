"""Round-trip tests for every supported raw CSV format variant, using random synthetic data."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratehouse.sources.raw_files import REQUIRED_COLUMNS
from tests.awkward import BOM, NBSP
from tests.samples import write_landing_file, collect_sorted_rows

FIELD_FRAGMENTS = [*' ",\\#\t\0;1.é𝔸', NBSP, "\N{LINE SEPARATOR}", "null", '""']


def format_csv_line(rng: random.Random, values: list[str]) -> str:
    """Format values as a CSV line, quoting fields when required and at random otherwise."""
    fields = [
        (
            '"' + value.replace('"', '""') + '"'
            if "," in value
            or value.startswith('"')
            or len(values) == 1
            or rng.random() < 0.2
            else value
        )
        for value in values
    ]
    return ",".join(fields)


def generate_random_csv(rng: random.Random) -> tuple[str, list[tuple]]:
    """Return random CSV text and each record's expected values for the required columns."""
    columns = [
        *REQUIRED_COLUMNS,
        *rng.sample(["key", "", "a,b", "obs_value_2"], rng.randint(0, 4)),
    ]
    rng.shuffle(columns)
    lines = [
        format_csv_line(
            rng,
            [rng.choice([name, name.upper(), f" {name.title()} "]) for name in columns],
        )
    ]
    records = []
    for _ in range(rng.randint(0, 30)):
        n_fields = rng.choice([len(columns), rng.randint(1, 10)])
        values = [
            "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randint(0, 3)))
            for _ in range(n_fields)
        ]
        lines.append(format_csv_line(rng, values))
        records.append(
            tuple(
                dict(zip(columns, values)).get(name) or None
                for name in REQUIRED_COLUMNS
            )
        )
    for _ in range(rng.randint(0, 3)):
        lines.insert(rng.randint(0, len(lines)), rng.choice(["", " ", "\t "]))
    return rng.choice(["", BOM]) + rng.choice(["\n", "\r\n"]).join(lines), records


def test_csv_records_round_trip(landing):
    rng, expected = random.Random(14), Counter()
    for file_index in range(200):
        text, records = generate_random_csv(rng)
        Path(landing.folder.path, f"rates_{file_index}.csv").write_bytes(text.encode())
        expected.update((*record, f"rates_{file_index}.csv") for record in records)

    actual = Counter(collect_sorted_rows(landing.reader().read().records))
    assert (list(expected - actual)[:5], list(actual - expected)[:5]) == ([], [])


@pytest.mark.parametrize(
    "name", ["rates_a b %41+é.csv", "rates_[*]?{#}\\.csv", "rates_17:00.csv"]
)
def test_preserves_special_characters_in_file_name(landing, name):
    write_landing_file(landing, name, "USD,2026-10-01,1")
    write_landing_file(landing, name.replace("rates", "stray"), "USD,2026-10-01,2")
    assert collect_sorted_rows(landing.reader().read([name]).records, "file_name") == [
        (name,)
    ]


def test_large_file_with_single_header_is_split_across_partitions(landing):
    write_landing_file(
        landing, "rates_large.csv", *[f"USD,2026-10-01,{i}" for i in range(60_000)]
    )
    records_df = (
        landing.reader().read().records.withColumn("task", F.spark_partition_id())
    )

    assert records_df.select("task").distinct().count() > 1
    assert (
        records_df.count()
        == records_df.select("obs_value").distinct().count()
        == 60_000
    )


def test_unterminated_quote_preserves_partial_record(landing):
    write_landing_file(landing, "rates_cut.csv", 'USD,"2026-10', 'GBP,2026-10-01,"1,2')
    records = collect_sorted_rows(
        landing.reader().read().records, "currency", "time_period", "obs_value"
    )
    assert records == [("GBP", "2026-10-01", "1,2"), ("USD", "2026-10", None)]
