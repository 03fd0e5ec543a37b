"""Near-duplicate detection with SimHash (Charikar, 2002) and an anchor-point join (Afrati et al., 2012).

The anchors are the 2^26 codewords of the length-31 Hamming code, applied to a fingerprint's lowest 31
bits. The code is perfect with covering radius 1, so each fingerprint has exactly one home anchor within
Hamming distance 1. Each fingerprint is also replicated to every anchor within that radius plus the
distance threshold, so it joins with every possible match at that match's home anchor.

Each anchor is subpartitioned by the other 33 bits to avoid skew from large groups of near duplicates.
A replica that uses part of the distance threshold on the code bits can differ in only the remaining
``r`` of the other bits, so it agrees with its match on at least one of ``r + 1`` blocks of those bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, pairwise, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.llm.clusters import assign_cluster_representatives
from ratehouse.llm.frames import (
    IDENTITY_SCHEMA,
    Columns,
    wrap_with_identity,
    identity,
    map_texts,
    materialize,
)
from ratehouse.sources.scratch import create_local_df

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_VOTE_BATCH_SIZE = 1 << 14
_CHECK_BITS = 5
_CODE_BITS = 2**_CHECK_BITS - 1
_COVERING_RADIUS = 1
# Each fingerprint is replicated to 156 anchors at distance 2 and about 1,140 at distance 3.
_MAX_SUPPORTED_DISTANCE = 3


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and the near-duplicate group's ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked. Each connected component is
    identified by its smallest id, which is null only if all its ids are null. Texts with no words,
    including nulls, have fingerprint 0 and are linked like any other.
    """
    fingerprinted_docs = _fingerprint_documents(docs, shingle_words)
    grouped_docs = fingerprinted_docs.join(
        _find_group_representatives(fingerprinted_docs, max_distance), "fingerprint"
    )
    return grouped_docs.select(
        "identity.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def deduplicate_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the one with the smallest id, nulls last."""
    representatives = _find_group_representatives(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    representative_ids = representatives.select(
        F.col("first").alias("identity")
    ).distinct()
    identity_window = Window.partitionBy("identity").orderBy(F.lit(0))
    numbered_docs = wrap_with_identity(docs).withColumn(
        "repeat", F.row_number().over(identity_window)
    )
    return (
        numbered_docs.filter(F.col("repeat") == 1)
        .join(representative_ids, "identity", "left_semi")
        .select("row.*")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return every pair of distinct ``fingerprint`` values within ``max_distance`` bits, at least once.

    A fingerprint has at most 2,080 others within Hamming distance 2, regardless of corpus size.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}")
    block_masks = [
        mask
        for distance in range(max_distance + 1)
        for mask in _build_block_masks(distance)
    ]
    build_routes = [
        (flips, mask)
        for flips in _enumerate_bit_flips(_COVERING_RADIUS)
        for mask in block_masks
    ]
    probe_routes = [
        (flips, mask)
        for flips in _enumerate_bit_flips(_COVERING_RADIUS + max_distance)
        for mask in _build_block_masks(
            max_distance - max(len(flips) - _COVERING_RADIUS, 0)
        )
    ]
    build_hash = F.col("resident")
    probe_hash = F.col("visitor")
    return (
        _route_to_cells(fingerprints, probe_routes, "visitor")
        .join(
            _route_to_cells(fingerprints, build_routes, "resident").hint(
                "shuffle_hash"
            ),
            "cell",
        )
        .filter(
            (probe_hash < build_hash)
            & (F.bit_count(probe_hash.bitwiseXOR(build_hash)) <= max_distance)
        )
        .select("visitor", "resident")
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(rows: pa.RecordBatch, texts: list[bytes]) -> Columns:
        fingerprints = b"".join(
            _compute_fingerprint(text, shingle_words) for text in texts
        )
        return rows["identity"], np.frombuffer(fingerprints, "<i8")

    keyed_docs = docs.select(identity().alias("identity"), "text")
    return materialize(
        map_texts(
            keyed_docs,
            fingerprint_batch,
            f"identity {IDENTITY_SCHEMA}, fingerprint long",
        ),
        "fingerprints",
    )


def _find_group_representatives(
    fingerprinted_docs: DataFrame, max_distance: int
) -> DataFrame:
    """Map each ``fingerprint`` to its group's ``first`` document, deduplicating fingerprints before replication."""
    unique_fingerprints = materialize(
        fingerprinted_docs.groupBy("fingerprint").agg(F.min("identity").alias("first")),
        "distinct",
    )
    representatives = assign_cluster_representatives(
        unique_fingerprints.toDF("node", "first"),
        find_near_duplicate_pairs(unique_fingerprints, max_distance),
    )
    return representatives.toDF("fingerprint", "first")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Take a bitwise majority vote of the shingle hashes. Text shorter than a shingle counts as one shingle."""
    words = text.lower().split()
    shifted_words = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(votes > len(hashes) // 2).tobytes()


def _enumerate_bit_flips(radius: int) -> list[tuple[int, ...]]:
    """Return all combinations of at most ``radius`` code bit positions (1-based)."""
    return [
        bits
        for n in range(radius + 1)
        for bits in combinations(range(1, _CODE_BITS + 1), n)
    ]


def _build_block_masks(distance: int) -> list[int]:
    """Build signed masks that each select the code bits and one of ``distance + 1`` blocks of the other bits."""
    edges = [
        _CODE_BITS + (64 - _CODE_BITS) * n // (distance + 1)
        for n in range(distance + 2)
    ]
    masks = [
        (1 << high) - (1 << low) + (1 << _CODE_BITS) - 1
        for low, high in pairwise(edges)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _syndrome(fingerprint: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the positions of the set code bits. It is 0 for anchors."""
    parity_masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> n & 1)
        for n in range(_CHECK_BITS)
    ]
    return sum(
        F.bit_count(fingerprint.bitwiseAND(mask)) % 2 * 2**n
        for n, mask in enumerate(parity_masks)
    )


def _route_to_cells(
    fingerprints: DataFrame, routes: list[tuple[tuple[int, ...], int]], output_col: str
) -> DataFrame:
    """Emit each fingerprint with a ``cell`` join key for every route whose bit flips map it to an anchor."""
    rows = [
        (reduce(xor, bits, 0), sum(1 << (bit - 1) for bit in bits), mask)
        for bits, mask in routes
    ]
    routing_table = create_local_df(
        fingerprints.sparkSession, rows, "syndrome int, flips long, block long"
    )
    fingerprint = F.col("fingerprint")
    join_key = fingerprint.bitwiseXOR(F.col("flips")).bitwiseAND(F.col("block"))
    return (
        fingerprints.select(fingerprint, _syndrome(fingerprint).alias("syndrome"))
        .join(F.broadcast(routing_table), "syndrome")
        .select(join_key.alias("cell"), fingerprint.alias(output_col))
    )
