"""Test winnowing against a brute-force n-gram search, using both broadcast and shuffle joins."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from ratehouse.llm import decontamination
from ratehouse.llm.decontamination import ContaminationRule
from ratehouse.sources.scratch import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    bare_words,
    documents,
    grams,
    sort_rows,
    generate_text,
)

JOIN_STRATEGIES = pytest.mark.parametrize(
    "rule",
    [ContaminationRule(), ContaminationRule(max_broadcast_bytes=0)],
    ids=["broadcast", "shuffle"],
)


def generate_small_vocab_text(seed: int, n_words: int) -> str:
    """Generate text from a two-word vocabulary to cause hash ties and chance n-gram matches."""
    return " ".join(random.Random(seed).choices("ab", k=n_words))


BENCHMARK_ITEMS = [
    *((n, generate_small_vocab_text(n, 30)) for n in range(8, 13)),
    (20, generate_text(20, 40)),
    (20, generate_text(21, 13)),
    (21, generate_text(22, 12)),
    (22, "one"),
    (23, "a " * 20),
    (None, "The end"),
    (24, "?!"),
    (25, None),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_small_vocab_text(-n, 200)) for n in range(100, 130)),
    (
        1,
        f"{generate_text(1, 247)} {generate_text(20, 13).replace(' ', ', ').replace('k', 'K')}",
    ),
    (2, f"{generate_text(20, 13)} {generate_text(2, 248)}"),
    (
        3,
        f"{generate_text(20, 12)} other {generate_text(22, 12)} {generate_text(21, 13)} {generate_text(20, 40)}",
    ),
    (4, "a " * 3000),
]


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def compute_expected_contamination(doc_id, text):
    words = bare_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, bare_words(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if bare_words(item_text)
    ):
        ngram_size = min(len(item_words), 13)
        item_ngrams = set(grams(item_words, ngram_size))
        for start, ngram in enumerate(grams(words, ngram_size)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add("" if item_id is None else str(item_id))
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(item_ids),
        sorted(hit_positions),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@JOIN_STRATEGIES
def test_finds_all_shared_ngrams(spark, rule, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 500)
    overlaps = decontamination.find_overlaps(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS), rule
    ).collect()
    actual = [
        (
            *row[:4],
            [n for start, length in row.spans for n in range(start, start + length)],
            row[5],
        )
        for row in overlaps
    ]
    assert sort_rows(actual) == sort_rows(
        compute_expected_contamination(*row) for row in ROWS
    )


@JOIN_STRATEGIES
def test_drops_documents_with_at_least_five_percent_overlap(spark, rule):
    rows = [row for row in ROWS if row[0] in (1, 2, -2, None)]
    docs = documents(spark, rows)
    actual = assert_extra_columns_preserved(
        decontamination.filter_uncontaminated(
            docs, benchmark(spark, BENCHMARK_ITEMS), rule
        ),
        docs,
    )
    assert actual == sort_rows(row for row in rows if row[0] != 1)


def test_handles_empty_tables(spark):
    assert decontamination.find_overlaps(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    overlaps = decontamination.find_overlaps(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect()
    assert sort_rows(overlaps) == [(1, 2, 0, [], [], False)]


def test_identical_spans_across_items_are_extended_once(monkeypatch):
    items = pa.table(
        {"item_id": [f"{n:03}" for n in range(200)], "text": ["0 " * 100] * 200}
    )
    index = decontamination._FingerprintIndex(
        items, decontamination.ContaminationRule()
    )
    candidate_counts = []
    original_extend = index._extend

    def extend_spy(words, text_positions, entries):
        candidate_counts.append(len(entries))
        return original_extend(words, text_positions, entries)

    monkeypatch.setattr(index, "_extend", extend_spy)
    [overlap] = index.overlaps([b"0 " * 500 + b"end"]).to_pylist()
    assert (overlap["n_hit"], overlap["item_ids"]) == (
        500,
        items["item_id"].to_pylist(),
    )
    assert sum(candidate_counts) < 10 * 500
