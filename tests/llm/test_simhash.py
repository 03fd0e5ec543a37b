"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from ratehouse.llm import simhash
from ratehouse.sources.scratch import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    grams,
    sort_rows,
    lower,
    generate_text,
    find_connected_components,
    spaced_words,
    replace_word,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, replace_word(generate_text(1, 400), n * 6, "edit")) for n in range(60)),
    *((n, generate_text(n, 50)) for n in range(60, 80)),
    *((n, "Two WORDS" if n % 2 else "two\twords") for n in range(80, 140)),
    (None, "two words"),
]


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = spaced_words(lower(text))
    shingles = grams(words, min(len(words), 3)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    """Return each row with its fingerprint and the first row of its near-duplicate group."""
    rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    roots = find_connected_components(range(len(rows)), edges)
    assert any(
        hamming_distance(fingerprints[node], fingerprints[root]) > 2
        for node, root in roots.items()
    )
    return [
        (rows[node], fingerprints[node], rows[root]) for node, root in roots.items()
    ]


def test_groups_match_connected_components_of_near_duplicate_pairs(spark, expected):
    actual = simhash.find_near_duplicate_groups(documents(spark, ROWS)).collect()
    assert sort_rows(actual) == sort_rows(
        (row[0], bits, root_row[0]) for row, bits, root_row in expected
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, expected):
    docs_df = documents(spark, ROWS)
    actual = assert_extra_columns_preserved(
        simhash.deduplicate_by_simhash(docs_df), docs_df
    )
    assert actual == sort_rows({root_row for _, _, root_row in expected})


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_finds_all_pairs_within_max_distance_regardless_of_bit_positions(
    spark, max_distance
):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    variants = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for centre in centres
        for n in range(40)
    ]
    fingerprints = sorted(set(map(signed, variants)))

    actual = simhash.find_near_duplicate_pairs(
        create_local_df(spark, zip(fingerprints), "fingerprint long"), max_distance
    ).collect()
    assert set(map(tuple, actual)) == {
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    }


def test_empty_input_produces_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
