"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A chunk in size class ``k`` fills at most ``1/k`` of a sequence, and each sequence holds exactly ``k`` chunks
of one class. A chunk's rank therefore determines its placement, with no search for free space. Chunks are
hash-partitioned into lanes of bounded size, and each (lane, class) group is packed independently on a worker.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.llm.arrays import lengths_to_offsets, pack_binary_array
from ratehouse.llm.frames import Columns, select_id_and_text, map_texts
from ratehouse.llm.tokens import TOKEN_ID, Encoder, Vocabulary

_LAST_HARMONIC_CLASS = 16
_SEQUENCES_PER_CLASS = 1 << 28


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    eos_token_id: int = 1,
    max_slack: int = 32,
    lane_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a packed sequence.

    Each document is encoded as its token ids followed by ``eos_token_id``; null text is treated as empty.
    ``start`` is the chunk's token offset in the document, ``offset`` is its token offset in the sequence, and
    ``ids`` holds little-endian 32-bit integers. Every input row is packed, even if its id is null or duplicated.

    Documents are split into full sequences and a remainder. The remainder stays intact if its size class leaves
    at most ``max_slack`` tokens of its slot unused; otherwise it is split to fill the next smaller slot. Setting
    ``max_slack`` to ``capacity`` never splits a document that fits, at the cost of more padding. Only the last
    sequence in each (lane, class) group may have empty slots. Sequence ids are unique but not consecutive.
    """
    docs = select_id_and_text(docs)
    n_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 1
    )
    lane = F.pmod(F.xxhash64("doc_id", "start", "ids"), math.ceil(n_bytes / lane_bytes))
    chunks = _tokenize_and_split(
        docs, Encoder(vocabulary), capacity, eos_token_id, max_slack
    ).withColumn("lane", lane)

    class_window = Window.partitionBy("lane", "class").orderBy(
        "doc_id", "start", "doc_tokens", "ids"
    )
    running_window = class_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = chunks.withColumns(
        {
            "rank": F.row_number().over(class_window) - 1,
            "before": F.sum("length").over(running_window) - F.col("length"),
        }
    )
    is_sequence_start = F.col("rank") % F.col("per_sequence") == 0
    tokens_before_sequence = F.max(F.when(is_sequence_start, F.col("before"))).over(
        running_window
    )
    base_sequence_id = (
        F.col("lane") * len(_build_size_classes(capacity)) + F.col("class")
    ) * _SEQUENCES_PER_CLASS
    return ranked.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        (base_sequence_id + F.floor(F.col("rank") / F.col("per_sequence"))).alias(
            "sequence_id"
        ),
        (F.col("before") - tokens_before_sequence).alias("offset"),
        "ids",
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids`` and the ``doc_ids`` and ``lengths`` of its chunks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _build_size_classes(capacity: int) -> np.ndarray:
    """Return the chunks per sequence for each size class, descending. Short chunks use power-of-two classes."""
    geometric_counts = _LAST_HARMONIC_CLASS << np.arange(3, 0, -1)
    counts = np.concatenate([geometric_counts, np.arange(_LAST_HARMONIC_CLASS, 0, -1)])
    return counts[counts <= capacity]


def _plan_splits(slot_sizes: np.ndarray, max_slack: int) -> list[list[int]]:
    """Build a lookup table from each length below the largest slot size to the chunk lengths it is split into."""
    splits: list[list[int]] = [[]]
    for length in range(1, slot_sizes[-1]):
        slot_idx = slot_sizes.searchsorted(length)
        head = (
            length
            if slot_idx == 0 or slot_sizes[slot_idx] - length <= max_slack
            else int(slot_sizes[slot_idx - 1])
        )
        splits.append([head, *splits[length - head]])
    return splits


def _tokenize_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int, eos_token_id: int, max_slack: int
) -> DataFrame:
    chunks_per_sequence = _build_size_classes(capacity)
    slot_sizes = capacity // chunks_per_sequence
    splits = _plan_splits(slot_sizes, max_slack)

    def chunk_batch(rows: pa.RecordBatch, texts: list[bytes]) -> Columns:
        token_ids = [
            np.append(encoder.encode(text), TOKEN_ID.type(eos_token_id))
            for text in texts
        ]
        token_counts = np.array([len(ids) for ids in token_ids])
        split_plans = [
            [capacity] * (n // capacity) + splits[n % capacity]
            for n in token_counts.tolist()
        ]
        doc_indices = np.repeat(
            np.arange(len(split_plans)), [len(plan) for plan in split_plans]
        )
        lengths = np.concatenate(split_plans)
        chunk_offsets = lengths_to_offsets(lengths)
        size_classes = slot_sizes.searchsorted(lengths)
        return (
            rows["doc_id"].take(doc_indices),
            chunk_offsets[:-1] - lengths_to_offsets(token_counts)[doc_indices],
            lengths,
            token_counts[doc_indices],
            size_classes,
            chunks_per_sequence[size_classes],
            pack_binary_array(chunk_offsets, np.concatenate(token_ids)),
        )

    schema = "doc_id long, start long, length long, doc_tokens long, class long, per_sequence long, ids binary"
    return map_texts(docs, chunk_batch, schema)
