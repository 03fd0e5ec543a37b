"""Near-duplicate paragraph detection using MinHash LSH (Broder, 1997), verified by exact Jaccard similarity.

Identical paragraphs are deduplicated before banding. Each paragraph is first compared with its bucket's
leader, which resolves a large group of near-duplicates in linear time. Members that don't match the
leader are then compared with the whole bucket in tiles of bounded size, so no edge is missed and no
task holds a whole bucket. Each tile returns only enough edges to connect its matches.

Paragraphs that share boilerplate collide without being similar, and would all be unmatched. A bucket with
more than one tile of unmatched members is therefore first split into components, each with its own leader.

Every line is treated as a paragraph, regardless of length. Unrelated texts share short lines by chance, so
duplicate paragraphs are only reported when a contiguous run of them meets a minimum word count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.llm.arrays import lengths_to_offsets, expand_ranges, to_list_array
from ratehouse.llm.clusters import assign_cluster_representatives, contract_to_stars
from ratehouse.llm.families import families
from ratehouse.llm.frames import Columns, map_batches, map_texts, materialize
from ratehouse.llm.words import (
    WHITESPACE_TRANSLATION,
    WordBatch,
    extend_ngram_hashes,
    rolling_hashes,
    mix64,
)

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH settings, including the similarity threshold for duplicates and the target recall."""

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    rows_per_band: int = 4
    tile_shingles: int = 50_000

    @property
    def n_bands(self) -> int:
        """The fewest bands that meet the target recall at the threshold. More similar pairs have higher recall."""
        band_miss_prob = 1 - self.similarity**self.rows_per_band
        return (
            math.ceil(math.log(1 - self.recall, band_miss_prob))
            if band_miss_prob
            else 1
        )


@dataclass(frozen=True)
class _ParagraphBatch:
    """A batch's non-blank lines and their flattened shingles. A line shorter than a shingle yields one shingle."""

    owners: np.ndarray
    first_words: np.ndarray
    n_words: np.ndarray
    digests: np.ndarray
    bounds: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], shingle_words: int) -> _ParagraphBatch:
        n_lines = [text.count(b"\n") + 1 for text in texts]
        words = WordBatch.of(b"\n".join(texts).split(b"\n"), WHITESPACE_TRANSLATION)
        nonblank_lines = np.flatnonzero(words.counts())
        doc_indices = np.repeat(np.arange(len(texts)), n_lines)[nonblank_lines]
        starts = words.bounds[nonblank_lines]
        n_words = words.counts()[nonblank_lines]
        widths = np.minimum(n_words, shingle_words)
        offsets = lengths_to_offsets(n_words - widths + 1)
        paragraph_indices, positions = expand_ranges(starts, np.diff(offsets))
        shingles = np.empty(len(positions), np.uint64)
        for width in np.unique(widths).tolist():
            mask = (widths == width)[paragraph_indices]
            shingles[mask] = rolling_hashes(words.hashes, width)[positions[mask]]
        digests = np.add.reduceat(shingles, offsets[:-1]).view(np.int64)
        return cls(
            doc_indices,
            starts - words.bounds[lengths_to_offsets(n_lines)[doc_indices]],
            n_words,
            digests,
            offsets,
            shingles,
        )

    def buckets(self, banding: LshConfig) -> np.ndarray:
        """Return one row per paragraph with the hash of each band of its MinHash signature."""
        seeds = mix64(
            np.arange(1, banding.n_bands * banding.rows_per_band + 1, dtype=np.uint64)
        )
        multipliers = (seeds.astype(np.uint32) | 1).reshape(banding.n_bands, -1)
        shingles = self.shingles.astype(np.uint32)
        buckets = np.empty((banding.n_bands, len(self.owners)), np.uint64)
        for band, permutations in enumerate(multipliers):
            buckets[band] = seeds[band]
            for multiplier in permutations:
                min_hashes = np.minimum.reduceat(
                    shingles * multiplier, self.bounds[:-1]
                )
                buckets[band] = extend_ngram_hashes(buckets[band], min_hashes)
        return buckets.T.view(np.int64)


class ParagraphSearch:
    """Two-pass near-duplicate search: ``suspects`` selects the candidate documents that ``repeats`` verifies."""

    def __init__(self, texts: DataFrame, min_words: int, banding: LshConfig) -> None:
        self._min_words = min_words
        self._banding = banding
        self._places = materialize(_compute_sketches(texts, banding), "paragraphs")
        distinct_paragraphs = self._places.groupBy("paragraph").agg(
            F.min(F.struct("doc_id", "text_hash", "first_word")).alias("first"),
            F.count("*").alias("n_copies"),
            F.first("n_words").alias("n_words"),
            F.first("buckets").alias("buckets"),
        )
        self._distinct = materialize(distinct_paragraphs, "distinct")
        # Each paragraph explodes to one row per band, so join its other columns only to the few rows that collide.
        members = _find_bucket_collisions(
            self._distinct.select(F.explode("buckets").alias("bucket"), "paragraph")
        )
        metadata = self._distinct.select(
            "paragraph", "first.doc_id", "n_copies", "n_words"
        )
        self._collisions = materialize(
            members.join(metadata, "paragraph"), "collisions"
        )

    def suspects(self) -> DataFrame:
        """Return each ``doc_id`` that may contain a duplicate paragraph, with the ``paragraphs`` to verify."""
        exact_duplicates = self._places.join(
            self._distinct.filter(F.col("n_copies") > 1), "paragraph", "left_semi"
        )
        exact_duplicates = _find_long_spans(exact_duplicates, self._min_words)
        candidates = self._collisions.select("doc_id", "paragraph").union(
            exact_duplicates.select("doc_id", F.lit(None))
        )
        return candidates.groupBy("doc_id").agg(
            F.collect_set("paragraph").alias("paragraphs")
        )

    def repeats(self, candidates: DataFrame) -> DataFrame:
        """Return contiguous duplicate spans of at least ``min_words``, excluding each cluster's first occurrence."""
        shingles = materialize(
            _build_shingle_sets(candidates, self._banding), "shingles"
        )
        edges = _verify_candidates(self._collisions, shingles, self._banding)
        representatives = assign_cluster_representatives(
            self._distinct.select(F.col("paragraph").alias("node"), "first"), edges
        )
        occurrences = self._places.join(
            representatives.toDF("paragraph", "first"), "paragraph"
        )
        duplicates = occurrences.filter(
            F.struct("doc_id", "text_hash", "first_word") != F.col("first")
        )
        return _find_long_spans(duplicates, self._min_words)


def _find_long_spans(occurrences: DataFrame, min_words: int) -> DataFrame:
    """Merge adjacent paragraphs into spans and keep those with at least ``min_words`` words. Input rows may repeat."""
    doc_window = Window.partitionBy("doc_id", "text_hash").orderBy("first_word")
    end = F.col("first_word") + F.col("n_words")
    return (
        occurrences.withColumn(
            "apart", F.col("first_word") > F.lag(end).over(doc_window)
        )
        .withColumn("stretch", F.count_if("apart").over(doc_window))
        .groupBy("doc_id", "text_hash", "stretch")
        .agg(F.min("first_word").alias("first_word"), F.max(end).alias("end"))
        .select(
            "doc_id",
            "text_hash",
            "first_word",
            (F.col("end") - F.col("first_word")).alias("n_words"),
        )
        .filter(F.col("n_words") >= min_words)
    )


def _compute_sketches(texts: DataFrame, banding: LshConfig) -> DataFrame:
    def sketch_batch(rows: pa.RecordBatch, batch: list[bytes]) -> Columns:
        paragraphs = _ParagraphBatch.of(batch, banding.shingle_words)
        buckets = to_list_array(
            np.arange(len(paragraphs.owners) + 1) * banding.n_bands,
            paragraphs.buckets(banding).ravel(),
        )
        doc_keys = rows.select(["doc_id", "text_hash"]).take(paragraphs.owners)
        return (
            *doc_keys.columns,
            paragraphs.first_words,
            paragraphs.n_words,
            paragraphs.digests,
            buckets,
        )

    schema = "doc_id long, text_hash long, first_word long, n_words long, paragraph long, buckets array<long>"
    return map_texts(texts, sketch_batch, schema)


def _build_shingle_sets(candidates: DataFrame, banding: LshConfig) -> DataFrame:
    def shingle_batch(rows: pa.RecordBatch, batch: list[bytes]) -> Columns:
        paragraphs = _ParagraphBatch.of(batch, banding.shingle_words)
        digests, indices, _ = np.intersect1d(
            paragraphs.digests, rows["paragraphs"].flatten(), return_indices=True
        )
        shingle_sets = [
            np.unique(
                paragraphs.shingles[paragraphs.bounds[i] : paragraphs.bounds[i + 1]]
            ).view(np.int64)
            for i in indices
        ]
        return digests, shingle_sets

    docs_to_verify = candidates.filter(F.size("paragraphs") > 0).select(
        "text", "paragraphs"
    )
    return map_texts(
        docs_to_verify, shingle_batch, "paragraph long, shingles array<long>"
    )


def _verify_candidates(
    collisions: DataFrame, shingles: DataFrame, banding: LshConfig
) -> DataFrame:
    """Return enough edges to connect all similar paragraphs that share a bucket."""
    members = _compare_with_leaders(collisions, shingles, banding)
    layouts = _plan_tile_layouts(members, banding)
    is_oversized = F.col("n_loose") > 1
    oversized_buckets = layouts.filter(is_oversized)
    if not oversized_buckets.isEmpty():
        split_collisions = _split_buckets_by_component(
            collisions.join(oversized_buckets, "bucket", "left_semi"), shingles, banding
        )
        split_members = _compare_with_leaders(split_collisions, shingles, banding)
        members = members.unionByName(split_members)
        layouts = layouts.filter(~is_oversized).unionByName(
            _plan_tile_layouts(split_members, banding)
        )
    leader_edges = members.filter("follows").select("paragraph", "leader").distinct()
    return leader_edges.union(
        _compare_unmatched_members(members.join(layouts, "bucket"), shingles, banding)
    )


def _split_buckets_by_component(
    collisions: DataFrame, shingles: DataFrame, banding: LshConfig
) -> DataFrame:
    """Split each bucket into one sub-bucket per component (``family``). Similar pairs are never separated."""
    components = families(
        shingles.join(collisions, "paragraph", "left_semi"), banding.similarity
    )
    rebucketed = collisions.join(components, "paragraph").withColumn(
        "bucket", F.xxhash64("bucket", "family")
    )
    return _find_bucket_collisions(rebucketed.drop("family", "bucket_size"))


def _find_bucket_collisions(members: DataFrame) -> DataFrame:
    """Keep rows whose ``bucket`` has more than one member, and add ``bucket_size``."""
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter(F.col("count") > 1), "shared"
    )
    return materialize(
        members.join(shared_buckets.toDF("bucket", "bucket_size"), "bucket"),
        "collisions",
    )


def _compare_with_leaders(
    collisions: DataFrame, shingles: DataFrame, banding: LshConfig
) -> DataFrame:
    """Return each bucket's non-leader members, with ``follows`` indicating whether they match the leader.

    The leader is the paragraph with the most collisions across all its bands. In a group of near-duplicates,
    this is the original or the copy closest to it.
    """
    n_collisions = F.sum("bucket_size").over(Window.partitionBy("paragraph"))
    leader = F.max_by("paragraph", F.struct("n_met", "n_copies", "paragraph")).alias(
        "leader"
    )
    leaders = materialize(
        collisions.withColumn("n_met", n_collisions).groupBy("bucket").agg(leader),
        "leaders",
    )
    members = collisions.join(leaders, "bucket").filter(
        F.col("paragraph") != F.col("leader")
    )
    n_shared = F.size(F.array_intersect("shingles", "leading"))
    matches_leader = (
        n_shared / (F.size("shingles") + F.size("leading") - n_shared)
        >= banding.similarity
    )
    comparisons = (
        members.groupBy("paragraph", "leader", "n_words")
        .agg(F.collect_list("bucket").alias("buckets"))
        .join(shingles, "paragraph")
        .join(shingles.toDF("leader", "leading"), "leader")
        .select(
            "buckets", "paragraph", "leader", "n_words", matches_leader.alias("follows")
        )
    )
    return (
        materialize(comparisons, "compared")
        .withColumn("bucket", F.explode("buckets"))
        .drop("buckets")
    )


def _plan_tile_layouts(members: DataFrame, banding: LshConfig) -> DataFrame:
    """Count total (``n_tiles``) and unmatched (``n_loose``) tiles per ``bucket`` with unmatched members to compare."""
    matches_leader = F.col("follows")

    def count_tiles(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("n_words")).otherwise(0))
            / banding.tile_shingles
        )

    layouts = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("n_members"),
            count_tiles(~matches_leader).alias("n_loose"),
            (count_tiles(~matches_leader) + count_tiles(matches_leader)).alias(
                "n_tiles"
            ),
        )
        .filter((F.col("n_members") > 1) & (F.col("n_loose") > 0))
    )
    return materialize(layouts, "layouts")


def _compare_unmatched_members(
    members: DataFrame, shingles: DataFrame, banding: LshConfig
) -> DataFrame:
    """Find edges from members that don't match their leader to the rest of their bucket, using its tile layout."""
    matches_leader, n_unmatched_tiles, n_tiles, tile = map(
        F.col, ["follows", "n_loose", "n_tiles", "tile"]
    )
    # Unmatched members fill the first tiles, which pair with all others; two tiles of matched members never pair.
    assigned_tile = F.when(
        matches_leader,
        n_unmatched_tiles + F.pmod("paragraph", n_tiles - n_unmatched_tiles),
    ).otherwise(F.pmod("paragraph", n_unmatched_tiles))
    paired_tiles = F.sequence(
        F.lit(0), F.when(matches_leader, n_unmatched_tiles).otherwise(n_tiles) - 1
    )
    cells = (
        members.join(shingles, "paragraph")
        .withColumn("tile", assigned_tile)
        .withColumn(
            "other",
            F.explode(
                F.when(n_tiles == 1, paired_tiles).otherwise(
                    F.array_remove(paired_tiles, tile)
                )
            ),
        )
        .groupBy("bucket", F.least("tile", "other"), F.greatest("tile", "other"))
        .agg(
            F.collect_list(F.struct("paragraph", "follows", "shingles")).alias(
                "members"
            )
        )
    )

    def compare_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        cell_edges = [
            _find_edges_in_cell(cell.values, banding.similarity)
            for cell in batch["members"]
        ]
        yield contract_to_stars(
            *(np.concatenate(endpoints) for endpoints in zip(*cell_edges, strict=True))
        )

    return map_batches(
        cells.select("members"), compare_batch, "paragraph long, other long"
    )


def _find_edges_in_cell(
    members: pa.StructArray, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find similarity edges using an incidence matrix product, omitting shingles unique to one member."""
    paragraphs, matches_leader, shingle_sets = members.flatten()
    unmatched_indices = np.flatnonzero(~matches_leader.to_numpy(zero_copy_only=False))
    sizes = shingle_sets.value_lengths().to_numpy()
    _, shingle_ids, counts = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    n_columns = np.count_nonzero(counts > 1)

    n_shared = np.zeros((len(unmatched_indices), len(sizes)))
    for start in range(0, n_columns, _SHINGLE_BATCH_SIZE):
        incidence = np.zeros(
            (len(sizes), min(_SHINGLE_BATCH_SIZE, n_columns - start)), np.float32
        )
        mask = (columns >= start) & (columns < start + _SHINGLE_BATCH_SIZE)
        incidence[rows[mask], columns[mask] - start] = 1
        n_shared += incidence[unmatched_indices] @ incidence.T
    left, right = np.nonzero(
        n_shared / (sizes[unmatched_indices, None] + sizes - n_shared) >= min_similarity
    )
    paragraphs = paragraphs.to_numpy()
    return contract_to_stars(paragraphs[unmatched_indices[left]], paragraphs[right])
