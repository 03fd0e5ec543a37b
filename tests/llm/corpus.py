"""Synthetic documents and pure-Python reference implementations of the tokenization rules."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.sources.scratch import create_local_df

SYLLABLES = "ba de ki lo mu na pé ri so tü ve zo".split()

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row identity text_hash first fingerprint overlap removed spans size key part shard slot lane ids "
    "trusted verdict kept repeat n_words items a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_word(text: str, position: int, word: str) -> str:
    words = text.split(" ")
    words[position] = word
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-9, None),
    (-8, ""),
    (-7, " \t\r\n\x0b\x0c "),
    (-6, "One"),
    (-5, "ÉCOLE école Kelvin İ no break 日本語 🙂 nul\x00inside"),
    (-4, "x" * 70_000),
    (-3, generate_text(-3, 30_000)),
    (-2, generate_text(-2000, 30)),
    (-2, generate_text(-2000, 30)),
    (None, generate_text(-1000, 70)),
    (None, None),
    (2**63 - 1, "The end."),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    docs = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )


def assert_extra_columns_preserved(result: DataFrame, docs: DataFrame) -> list[tuple]:
    """Assert that the extra columns are unchanged and return the sorted (doc_id, text) rows."""
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert all(
        row[2:] == tuple(f"own {name}" for name in CONFLICTING_COLUMNS) for row in rows
    )
    return sort_rows(row[:2] for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def bare_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def grams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    labels, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
