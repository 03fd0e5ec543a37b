"""Test the clustering of shingle sets into families against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from ratehouse.llm.families import families
from ratehouse.sources.scratch import create_local_df

BOILERPLATE = list(range(-80, 0))


def compute_families(
    spark, rows: list[tuple[int, list[int]]], similarity: float = 0.8
) -> dict[int, int]:
    assignments = families(
        create_local_df(spark, rows, "paragraph long, shingles array<long>"), similarity
    ).collect()
    assert len(dict(assignments)) == len(assignments)
    return dict(assignments)


def own(paragraph_id: int, n_shingles: int) -> list[int]:
    return list(range(1000 * paragraph_id, 1000 * paragraph_id + n_shingles))


@pytest.mark.parametrize("similarity", [0.5, 0.8])
def test_similar_pairs_share_a_family(spark, similarity):
    rng = random.Random(1)
    shingle_sets = {
        n: {*rng.sample(own(n // 3, 10), rng.randint(5, 10)), *BOILERPLATE[: n % 4]}
        for n in range(600)
    }
    rows = [(n, list(shingles)) for n, shingles in shingle_sets.items()]
    family_ids = compute_families(spark, rows + rows[::7], similarity)

    pairs = combinations(shingle_sets, 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        >= similarity
    ]
    assert len(similar_pairs) > 10
    assert all(family_ids[a] == family_ids[b] for a, b in similar_pairs)
    assert len(set(family_ids.values())) > 10


def test_shared_boilerplate_groups_only_sets_with_few_unique_shingles(spark):
    # Two of these sets are similar if they have at most 20 non-boilerplate shingles combined.
    unique_counts = {0: 8, 1: 12, 2: 12} | {n: 13 + n % 40 for n in range(3, 300)}
    rows = [(n, BOILERPLATE + own(n, size)) for n, size in unique_counts.items()]
    family_ids = compute_families(spark, [*rows, (300, BOILERPLATE + own(30, 40))])
    assert family_ids == {0: 0, 1: 0, 2: 0, 30: 30, 300: 30}


def test_unmatched_sets_have_no_family(spark):
    assert (
        compute_families(spark, [])
        == compute_families(spark, [(1, []), (2, [7]), (3, [8])])
        == {}
    )
