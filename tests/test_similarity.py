"""Tests for currency blocs and closest peers, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import re

import numpy as np
import pytest

from ratehouse.operators import similarity
from ratehouse.operators.components import connected_components
from ratehouse.operators.profiles import return_profiles
from ratehouse.sources.scratch import create_local_df
from tests.samples import collect_sorted_rows, make_series_df

N_DAYS = 64
LAYOUTS = pytest.mark.parametrize(
    "layout", [{}, {"tile_size": 20}], ids=["large tiles", "small tiles"]
)


@pytest.fixture(scope="module")
def vectors() -> dict[str, np.ndarray]:
    """Generate returns for a pegged cluster, a chain with dissimilar ends, correlated pairs and independent series."""
    rng = np.random.default_rng(8)
    anchor, basis_x, basis_y = rng.normal(size=(3, N_DAYS))
    series = {f"PEG{n}": anchor + rng.normal(0, 0.02, N_DAYS) for n in range(100)}
    series |= {
        f"ARC{n}": np.cos(n / 5) * basis_x + np.sin(n / 5) * basis_y for n in range(9)
    }
    for n, base in enumerate(rng.normal(size=(160, N_DAYS))):
        series[f"OWN{n}"] = base
        if n < 30:
            series[f"TWIN{n}"] = base + rng.normal(0, 0.3, N_DAYS)
    return dict(sorted(series.items()))


@pytest.fixture(scope="module")
def cosines(vectors) -> np.ndarray:
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    return unit_vectors @ unit_vectors.T


@pytest.fixture(scope="module")
def profiles(spark, vectors):
    return return_profiles(
        make_series_df(
            spark, "log_return", STILL=[0] * N_DAYS, SHORT=[1] * 59, **vectors
        )
    )


@LAYOUTS
def test_blocs_match_connected_components_of_similarity_graph(
    profiles, vectors, cosines, layout
):
    reachability = np.linalg.matrix_power(cosines >= 0.95, 16)
    names = list(vectors)
    expected = [
        (name, names[row.argmax()], row.sum()) for name, row in zip(names, reachability)
    ]

    assert (
        collect_sorted_rows(similarity.currency_blocs(profiles, **layout)) == expected
    )
    assert ("ARC8", "ARC0", 9) in expected


@LAYOUTS
def test_peers_are_near_optimal_with_exact_similarity_scores(
    profiles, vectors, cosines, layout
):
    names = list(vectors)
    peers = collect_sorted_rows(similarity.find_closest_peers(profiles, **layout))

    assert [(name, n) for name, n, *_ in peers] == [(name, N_DAYS) for name in names]
    assert all(name != peer for name, _, peer, _ in peers)
    peer_cosines = np.array(
        [cosines[i, names.index(peer)] for i, (_, _, peer, _) in enumerate(peers)]
    )
    np.testing.assert_allclose([score for *_, score in peers], peer_cosines)
    max_cosines = (cosines - 2 * np.eye(len(names))).max(axis=1)
    assert np.mean((max_cosines - peer_cosines)[max_cosines >= 0.9] <= 0.02) >= 0.95


def test_peer_search_partitions_by_bucket_and_tile_pair(
    profiles, without_broadcasts, capsys
):
    similarity.find_closest_peers(profiles, tile_size=60).explain()
    assert re.search(
        r"Exchange hashpartitioning\(bucket\S+ low\S+ high", capsys.readouterr().out
    )


def test_tile_pairs_with_no_possible_edge_are_pruned(profiles):
    tiles = similarity._assign_candidate_tiles(
        *similarity._assign_to_probes(profiles, 0.95), np.arccos(0.95), tile_size=20
    )
    tile_pairs = collect_sorted_rows(tiles.select("tile", "partner").distinct())
    n_tiles = len({tile for tile, _ in tile_pairs})
    assert 1 < len(tile_pairs) < n_tiles**2
    assert tiles.filter("currency LIKE 'PEG%'").isEmpty()


@pytest.mark.parametrize("n_profiles", [2, 300, 10**9])
def test_lsh_params_bound_bucket_size_and_miss_probability_at_any_scale(n_profiles):
    bands, bits = similarity.choose_lsh_params(n_profiles, 0.9, 0.01)
    assert bits > 0 and n_profiles / 2**bits <= 32
    assert (1 - (1 - np.arccos(0.9) / np.pi) ** bits) ** bands <= 0.01


def test_empty_profiles_give_no_blocs_or_peers(spark):
    empty_profiles = return_profiles(make_series_df(spark, "log_return", SHORT=[0.01]))
    assert (
        similarity.currency_blocs(empty_profiles).isEmpty()
        and similarity.find_closest_peers(empty_profiles).isEmpty()
    )


def test_single_currency_has_no_peer(spark):
    single_profile = return_profiles(
        make_series_df(spark, "log_return", USD=[0.01] * 60)
    )
    assert collect_sorted_rows(similarity.find_closest_peers(single_profile)) == [
        ("USD", 60, None, None)
    ]


def test_connected_components_handle_long_paths(spark):
    path = np.random.default_rng(9).permutation(200).tolist()
    edges = create_local_df(
        spark, [*zip(path, path[1:]), (301, 300), (400, 400)], "one int, other int"
    )
    assert collect_sorted_rows(connected_components(edges)) == [
        *((node, 0) for node in range(1, 200)),
        (301, 300),
    ]
