"""Find currencies that move together, using the cosine similarity of their return profiles.

To avoid a row per currency pair, profiles are grouped into tiles of bounded size. Each tile pair is
compared with one matrix product and yields at most one row per currency. All profiles are first compared
with a few sampled probes to find clusters (``crowd``) of near-identical profiles, such as pegs to one
currency, whose members need no pairwise comparison. Further pruning depends on the query, not the data size:

* Blocs must be exact. Profiles are assigned to cells by their angle to the nearest probe, and a cell pair
  is pruned only if the triangle inequality rules out every edge between them. Each tile is materialized
  once and read for each comparison, so only compute and reads grow with the number of pairs.
* Peers may be approximate. Random hyperplane LSH assigns the profiles to buckets (Charikar, 2002),
  with enough bands to keep the miss probability below a given bound. The bands use quantized sketches a
  quarter of a profile's size, and the top few candidates are then rescored using the full profiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ratehouse.operators.components import connected_components
from ratehouse.operators.profiles import Profiles
from ratehouse.sources.scratch import create_local_df, materialize

TILE_SIZE = 4096
_MAX_PROBES = 256
_PROFILES_PER_BUCKET = 32
_HYPERPLANE_SEED = 0
# Tolerance for the limited floating-point precision of acos near 1.
_ANGLE_MARGIN = 1e-6
_TILE_PAIR = ("bucket", "low", "high")
# Sketches can misrank candidates within this margin, so the top few of those are rescored exactly.
_SKETCH_MARGIN = 1e-4
_NUM_RERANK_CANDIDATES = 3


@dataclass(frozen=True)
class _TileComparison:
    """Result of comparing two tiles, or a tile with itself; ``similarity`` is a left-by-right matrix."""

    names: np.ndarray
    left: slice
    right: slice
    similarity: np.ndarray


def currency_blocs(
    profiles: Profiles, threshold: float = 0.95, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Assign each currency to a bloc: its connected component over edges with similarity >= ``threshold``."""
    assignments, probes = _assign_to_probes(profiles, threshold)
    tiles = _assign_candidate_tiles(
        assignments, probes, math.acos(threshold) + _ANGLE_MARGIN, tile_size
    )
    edges = _spanning_links(
        _materialize_tiles(tiles, profiles.count // tile_size + 1), threshold
    )
    cluster_edges = assignments.where(F.col("crowd").isNotNull()).select(
        "currency", "crowd"
    )
    roots = connected_components(edges.union(cluster_edges)).toDF("currency", "bloc")
    sizes = materialize(
        roots.groupBy("bloc").agg((F.count("*") + 1).alias("bloc_size")), "sizes"
    )
    return (
        profiles.rows.join(roots, "currency", "left")
        .withColumn("bloc", F.coalesce("bloc", "currency"))
        .join(sizes, "bloc", "left")
        .select(
            "currency", "bloc", F.coalesce("bloc_size", F.lit(1)).alias("bloc_size")
        )
    )


def find_closest_peers(
    profiles: Profiles,
    threshold: float = 0.9,
    tolerance: float = 0.02,
    miss_probability: float = 0.01,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find each currency's approximate nearest neighbour (``peer``) and their exact ``similarity``.

    If the true nearest neighbour scores at least ``threshold``, the result is within ``tolerance`` of it,
    except with probability ``miss_probability``. Other currencies get the best candidate they were compared with.
    """

    def get_best_matches(comparison: _TileComparison) -> pd.DataFrame:
        left = comparison.names[comparison.left]
        right = comparison.names[comparison.right]
        directions = [(left, right, comparison.similarity)]
        if comparison.left != comparison.right:
            directions.append((right, left, comparison.similarity.T))
        return pd.concat(
            pd.DataFrame(
                {
                    "currency": currencies,
                    "peer": candidates[scores.argmax(1)],
                    "similarity": scores.max(1),
                }
            )
            for currencies, candidates, scores in directions
        )

    assignments, _ = _assign_to_probes(profiles, 1 - tolerance)
    hashed = _assign_lsh_buckets(
        assignments, *choose_lsh_params(profiles.count, threshold, miss_probability)
    )
    matches = _compare(
        _split_buckets_into_tiles(hashed, tile_size),
        get_best_matches,
        "currency string, peer string, similarity double",
    )
    probe_matches = assignments.select("currency", "probe", "probe_similarity")
    best_matches = (
        _rescore_candidates(matches, assignments)
        .union(probe_matches)
        .union(probe_matches.select("probe", "currency", "probe_similarity"))
        .where(F.col("currency") != F.col("peer"))
        .groupBy("currency")
        .agg(F.max(F.struct("similarity", "peer")).alias("best"))
    )
    return profiles.rows.join(best_matches, "currency", "left").select(
        "currency", "n_returns", "best.peer", "best.similarity"
    )


def choose_lsh_params(
    n_profiles: int, threshold: float, miss_probability: float
) -> tuple[int, int]:
    """Return the number of bands and of hyperplanes per band, keeping the expected bucket size constant."""
    n_bits = max((n_profiles // _PROFILES_PER_BUCKET).bit_length(), 1)
    p_collision = (1 - math.acos(threshold) / math.pi) ** n_bits
    return (
        math.ceil(math.log(miss_probability) / math.log1p(-p_collision))
        if p_collision < 1
        else 1
    ), n_bits


def _assign_to_probes(
    profiles: Profiles, cluster_threshold: float
) -> tuple[DataFrame, dict[str, np.ndarray]]:
    """Return the profiles with their nearest ``probe`` and nullable cluster (``crowd``), plus the probe vectors."""
    n_probes = min(math.isqrt(profiles.count), _MAX_PROBES)
    probe_rows = profiles.rows.orderBy(F.xxhash64("currency")).limit(n_probes).collect()
    names = np.array([row.currency for row in probe_rows], dtype=object)
    probes = np.reshape(
        [row.profile for row in probe_rows], (n_probes, len(profiles.dates))
    )
    clusters = names[_find_component_roots(probes @ probes.T >= cluster_threshold)]

    @F.pandas_udf("probe string, probe_similarity double, crowd string")
    def find_nearest_probe(profile: pd.Series) -> pd.DataFrame:
        similarity = np.stack(profile.to_numpy()) @ probes.T
        nearest = similarity.argmax(1)
        score = similarity.max(1)
        cluster = np.where(score >= cluster_threshold, clusters[nearest], None)
        return pd.DataFrame(
            {"probe": names[nearest], "probe_similarity": score, "crowd": cluster}
        )

    assignments = profiles.rows.withColumn("placement", find_nearest_probe("profile"))
    return materialize(
        assignments.select("currency", "profile", "placement.*"), "placed"
    ), dict(zip(names, probes))


def _assign_candidate_tiles(
    assignments: DataFrame,
    probes: dict[str, np.ndarray],
    max_angle: float,
    tile_size: int,
) -> DataFrame:
    """Return one row per profile and candidate tile that may contain a neighbour within ``max_angle``.

    Each probe has two cells: its cluster members, and the surrounding ring that their edges could reach.
    One more cell holds the profiles far from all probes. Only cell sizes and angles are collected to the driver.
    """
    angle = F.acos(F.greatest(F.least("probe_similarity", F.lit(1.0)), F.lit(-1.0)))
    centre = F.when(angle <= 2 * max_angle, F.col("probe"))
    members = assignments.withColumns(
        {"angle": angle, "cell": F.struct(centre.alias("centre"), "crowd")}
    )
    cells = (
        members.groupBy("cell")
        .agg(
            F.min("angle").alias("inner"),
            F.max("angle").alias("outer"),
            F.ceil(F.count("*") / tile_size).alias("n"),
        )
        .collect()
    )

    def is_candidate_pair(a: Row, b: Row) -> bool:
        if a.cell.centre is None or b.cell.centre is None:
            return max(a.inner - b.outer, b.inner - a.outer) <= max_angle
        if a.cell.crowd is not None and a.cell.crowd == b.cell.crowd:
            return False
        centre_angle = math.acos(
            np.clip(probes[a.cell.centre] @ probes[b.cell.centre], -1, 1)
        )
        return centre_angle - a.outer - b.outer <= max_angle

    tile_ranges = [
        (end - cell.n, end - 1)
        for cell, end in zip(cells, accumulate(cell.n for cell in cells))
    ]
    layout = create_local_df(
        assignments.sparkSession,
        [
            (
                cell.cell.asDict(),
                first_tile,
                cell.n,
                [
                    bounds
                    for other, bounds in zip(cells, tile_ranges)
                    if is_candidate_pair(cell, other)
                ],
            )
            for cell, (first_tile, _) in zip(cells, tile_ranges)
        ],
        "cell struct<centre: string, crowd: string>, first bigint, n bigint, met array<array<bigint>>",
    )
    partners = F.flatten(
        F.transform("met", lambda bounds: F.sequence(bounds[0], bounds[1]))
    )
    return (
        members.join(F.broadcast(layout), "cell")
        .withColumn("tile", F.col("first") + F.pmod(F.xxhash64("currency"), "n"))
        .select(
            "currency",
            "profile",
            "tile",
            F.posexplode(partners).alias("turn", "partner"),
        )
    )


def _materialize_tiles(tiles: DataFrame, n_files: int) -> DataFrame:
    """Materialize one row per ``tile``: its ``names``, serialized ``vectors`` and ``partners`` to compare with."""

    def serialize_tile(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(members["profile"].to_numpy()).tobytes()
        return pd.DataFrame(
            {"tile": key, "names": [members["currency"].tolist()], "vectors": [vectors]}
        )

    members = (
        tiles.where(F.col("turn") == 0)
        .select("tile", "currency", "profile")
        .repartition(n_files, "tile")
    )
    serialized = members.groupBy("tile").applyInPandas(
        serialize_tile, "tile bigint, names array<string>, vectors binary"
    )
    tile_pairs = (
        tiles.select("tile", "partner")
        .distinct()
        .where(F.col("partner") >= F.col("tile"))
    )
    partners = tile_pairs.groupBy("tile").agg(
        F.collect_list("partner").alias("partners")
    )
    return materialize(serialized.join(F.broadcast(partners), "tile", "left"), "tiles")


def _spanning_links(tiles: DataFrame, threshold: float) -> DataFrame:
    """For each tile pair, return just enough edges to preserve its connected components."""

    def find_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (
                is_self_pair,
                names,
                vectors,
                other_names,
                other_vectors,
            ) in batch.itertuples(index=False):
                left = np.frombuffer(vectors).reshape(len(names), -1)
                is_similar = (
                    left @ np.frombuffer(other_vectors).reshape(len(other_names), -1).T
                    >= threshold
                )
                if is_self_pair:
                    np.fill_diagonal(is_similar, False)
                left_mask = is_similar.any(axis=1)
                right_mask = is_similar.any(axis=0)
                nodes = np.concatenate([names[left_mask], other_names[right_mask]])
                n_left = left_mask.sum()
                adjacency = np.zeros((len(nodes),) * 2, dtype=bool)
                adjacency[:n_left, n_left:] = is_similar[np.ix_(left_mask, right_mask)]
                edges = pd.DataFrame(
                    {
                        "currency": nodes,
                        "other": nodes[_find_component_roots(adjacency | adjacency.T)],
                    }
                )
                yield edges[edges["currency"] != edges["other"]]

    # Despite its name, a shuffle_replicate_nl join does not shuffle: each task reads one split of each side.
    other_tiles = tiles.select("tile", "names", "vectors").toDF(
        "other", "other_names", "other_vectors"
    )
    pairs = tiles.join(
        other_tiles.hint("shuffle_replicate_nl"),
        F.array_contains("partners", F.col("other")),
    )
    pair_vectors = pairs.select(
        (F.col("tile") == F.col("other")).alias("alone"),
        "names",
        "vectors",
        "other_names",
        "other_vectors",
    )
    return pair_vectors.mapInPandas(find_edges, "currency string, other string")


def _assign_lsh_buckets(assignments: DataFrame, n_bands: int, n_bits: int) -> DataFrame:
    @F.pandas_udf("array<bigint>")
    def hash_to_buckets(profile: pd.Series) -> pd.Series:
        vectors = np.stack(profile.to_numpy())
        planes = np.random.default_rng(_HYPERPLANE_SEED).normal(
            size=(vectors.shape[1], n_bands * n_bits)
        )
        sign_bits = (vectors @ planes > 0).reshape(len(vectors), n_bands, n_bits)
        return pd.Series(
            list(sign_bits @ (1 << np.arange(n_bits)) + (np.arange(n_bands) << n_bits))
        )

    @F.pandas_udf("binary")
    def quantize(profile: pd.Series) -> pd.Series:
        vectors = np.stack(profile.to_numpy())
        scaled = (
            vectors
            / np.abs(vectors).max(axis=1, keepdims=True)
            * np.iinfo(np.int16).max
        )
        return pd.Series([row.tobytes() for row in np.rint(scaled).astype(np.int16)])

    hashed = assignments.select(
        "currency",
        "crowd",
        quantize("profile").alias("sketch"),
        hash_to_buckets("profile").alias("buckets"),
    )
    return materialize(hashed, "hashed")


def _split_buckets_into_tiles(hashed: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket into tiles. Its largest cluster gets dedicated tiles that are not paired with each other."""
    members = hashed.select(
        "currency", "sketch", "crowd", F.explode("buckets").alias("bucket")
    )
    cluster_size = F.when(F.col("crowd").isNotNull(), F.col("count")).otherwise(0)
    layouts = (
        members.groupBy("bucket", "crowd")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct(cluster_size.alias("size"), "crowd")).alias("top"),
        )
        .select(
            "bucket",
            F.col("top.crowd").alias("top_crowd"),
            F.ceil(F.col("top.size") / tile_size).alias("crowd_tiles"),
            F.ceil((F.col("size") - F.col("top.size")) / tile_size).alias(
                "other_tiles"
            ),
        )
    )
    in_top_cluster = F.col("crowd") == F.col("top_crowd")
    n_other_tiles = F.col("other_tiles")
    n_cluster_tiles = F.col("crowd_tiles")
    salt = F.xxhash64("currency", "bucket")
    tile = F.when(
        in_top_cluster, n_other_tiles + F.pmod(salt, n_cluster_tiles)
    ).otherwise(F.pmod(salt, n_other_tiles))
    n_partners = F.when(in_top_cluster, n_other_tiles).otherwise(
        n_other_tiles + n_cluster_tiles
    )
    return (
        members.join(materialize(layouts.where(n_other_tiles > 0), "layouts"), "bucket")
        .withColumn("tile", tile)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
    )


def _compare(
    tiles: DataFrame, summarise: Callable[[_TileComparison], pd.DataFrame], schema: str
) -> DataFrame:
    """Compare the sketches of each ``tile`` in a ``bucket`` with those of each of its ``partner`` tiles."""

    def compare_tile_pair(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        members = members.sort_values(["tile", "currency"])
        n_low = int((members["tile"] == low).sum())
        left = slice(0, n_low)
        right = left if low == high else slice(n_low, len(members))
        vectors = (
            np.frombuffer(b"".join(members["sketch"]), np.int16)
            .reshape(len(members), -1)
            .astype(float)
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        similarity = vectors[left] @ vectors[right].T
        if similarity.size == 0:
            return pd.DataFrame()
        if low == high:
            np.fill_diagonal(similarity, -np.inf)
        return summarise(
            _TileComparison(members["currency"].to_numpy(), left, right, similarity)
        )

    paired = tiles.withColumns(
        {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
    )
    # Repartition explicitly, or Spark would reuse the partitioning by bucket and run a hot bucket in one task.
    pairs = paired.select(*_TILE_PAIR, "tile", "currency", "sketch").repartition(
        *_TILE_PAIR
    )
    return pairs.groupBy(*_TILE_PAIR).applyInPandas(compare_tile_pair, schema)


def _rescore_candidates(matches: DataFrame, assignments: DataFrame) -> DataFrame:
    """Rescore each currency's top sketch matches with the exact ``similarity`` of the full profiles."""

    @F.pandas_udf("double")
    def cosine_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(
            np.vecdot(np.stack(left.to_numpy()), np.stack(right.to_numpy()))
        )

    rank_window = Window.partitionBy("currency").orderBy(
        F.desc("similarity"), F.desc("peer")
    )
    top_candidates = (
        matches.repartition("currency")
        .groupBy("currency", "peer")
        .agg(F.max("similarity").alias("similarity"))
        .where(F.col("currency") != F.col("peer"))
        .withColumns(
            {
                "place": F.row_number().over(rank_window),
                "best": F.first("similarity").over(rank_window),
            }
        )
        .where(
            (F.col("place") <= _NUM_RERANK_CANDIDATES)
            & (F.col("similarity") >= F.col("best") - _SKETCH_MARGIN)
        )
    )
    profiles = assignments.select("currency", "profile")
    return (
        top_candidates.join(profiles, "currency")
        .join(profiles.toDF("peer", "peer_profile"), "peer")
        .select(
            "currency",
            "peer",
            cosine_similarity("profile", "peer_profile").alias("similarity"),
        )
    )


def _find_component_roots(linked: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(linked))
    visited = ~linked.any(axis=1)
    for start in np.flatnonzero(~visited):
        frontier = [] if visited[start] else [start]
        while len(frontier):
            visited[frontier], roots[frontier] = True, start
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & ~visited)
    return roots
