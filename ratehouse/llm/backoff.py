"""Stupid-backoff language-model scores by counting and joining n-grams (Brants et al., 2007).

The corpus is split into blocks of dictionary-encoded words. Each block's n-grams are exploded, deduplicated
and hash-partitioned, so even the most frequent one takes a single entry per block. Aggregating each
partition gives the count table. For scoring, the n-grams are shuffled again and joined with that table,
and the counts are grouped by block, where the scores of each document are summed.

A block's n-grams for one partition are packed into a single row to avoid per-row overhead.
A task holds only one partition's distinct n-grams in memory, about a million, and streams the block rows.
Each step runs in several passes, and only one pass's shuffle data is on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    to_list_array,
    pack_binary_array,
    run_starts,
    unpack_binary_array,
)
from ratehouse.llm.frames import (
    Batches,
    Columns,
    iter_sorted_groups,
    select_id_and_text,
    map_batches,
    map_stream,
    map_texts,
    materialize,
    materialize_with_cleanup,
)
from ratehouse.llm.words import PUNCTUATION_TRANSLATION, WordBatch, extend_ngram_hashes

BACKOFF = 0.4

_BLOCK_BYTES = 2 << 20
_GRAMS_PER_PARTITION = 1 << 20
_MIN_PARTITIONS = 64


@dataclass(frozen=True)
class PartitionLayout:
    """Assignment of n-grams to partitions and passes for a corpus of ``n_words`` words."""

    order: int
    n_words: int
    n_passes: int

    @property
    def n_partitions(self) -> int:
        return max(
            math.ceil(self.order * self.n_words / _GRAMS_PER_PARTITION), _MIN_PARTITIONS
        )

    @property
    def count_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_words)

    def partitions(self, grams: np.ndarray) -> np.ndarray:
        """Assign partitions by equal hash ranges, so that sorted n-grams are also sorted by partition."""
        return ((grams >> 32) * np.uint64(self.n_partitions) >> 32).view(np.int64)

    def passes(self) -> list[range]:
        step = math.ceil(self.n_partitions / self.n_passes)
        return [
            range(start, start + step) for start in range(0, self.n_partitions, step)
        ]


@dataclass(frozen=True)
class NgramModel:
    """N-gram counts of every order. ``counts`` has the columns ``partition``, ``gram`` (a hash) and ``count``."""

    counts: DataFrame
    layout: PartitionLayout


def fit(
    docs: DataFrame, order: int = 3, min_count: int = 1, n_passes: int = 3
) -> NgramModel:
    """Count the n-grams of all documents, and keep those that occur at least ``min_count`` times.

    Words are split on ASCII punctuation and whitespace, ignoring ASCII case. N-grams never cross
    document boundaries. Duplicate rows are counted every time they occur.
    """
    return _fit(_build_blocks(docs), order, min_count, n_passes)


def score(docs: DataFrame, model: NgramModel, backoff: float = BACKOFF) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_backoffs``, ``log10_score`` and ``perplexity`` for each input row.

    A word's score is the count of the longest known n-gram ending in it divided by the count of that
    n-gram's context, times ``backoff`` for each longer n-gram that is unknown. The unigram score is
    (count + 1) / (corpus word count + 1). ``n_backoffs`` counts the words that backed off at least once.
    A null text or one without words scores 0 and has a null perplexity.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _score(_build_blocks(docs), model, backoff, leave_out=False),
        "scores",
    )


def score_corpus(
    docs: DataFrame, order: int = 3, backoff: float = BACKOFF, n_passes: int = 3
) -> DataFrame:
    """Score documents like ``score``, using leave-one-out counts from the corpus itself.

    If the scored document were included, every n-gram would be known and repetitive text would score best.
    N-grams that occur once are always unknown under leave-one-out, so they are pruned without affecting scores.
    """

    def fit_and_score() -> DataFrame:
        blocks = _build_blocks(docs)
        return _score(blocks, _fit(blocks, order, 2, n_passes), backoff, leave_out=True)

    return materialize_with_cleanup(docs.sparkSession, fit_and_score, "scores")


def _build_blocks(docs: DataFrame) -> DataFrame:
    def encode_block(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        words = WordBatch.of(texts, PUNCTUATION_TRANSLATION)
        encoded = pa.array(words.hashes).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )
        offsets = np.array([0, len(texts)])
        vocabulary = encoded.dictionary.to_numpy().tobytes()
        return (
            to_list_array(offsets, batch["doc_id"]),
            to_list_array(offsets, words.counts()),
            [len(codes)],
            [vocabulary],
            [codes.tobytes()],
        )

    ddl = "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, codes binary"
    blocks = map_texts(select_id_and_text(docs), encode_block, ddl, _BLOCK_BYTES)
    return materialize(
        blocks.withColumn("block", F.monotonically_increasing_id()), "blocks"
    )


def _extract_ngrams(
    blocks: pa.RecordBatch, row: int, order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each word's position in its document and, per order, the n-gram hashes ordered by end position."""
    vocabulary = np.frombuffer(blocks["vocabulary"][row].as_buffer(), np.uint64)
    words = vocabulary[
        np.frombuffer(
            blocks["codes"][row].as_buffer(), np.min_scalar_type(len(vocabulary))
        )
    ]
    lengths = blocks["lengths"][row].values.to_numpy()
    positions = expand_ranges(np.zeros_like(lengths), lengths)[1]
    grams, ngram_hashes = [words], words
    for context_length in range(1, order):
        ngram_hashes = extend_ngram_hashes(np.roll(ngram_hashes, 1), words)
        grams.append(ngram_hashes[positions >= context_length])
    return positions, grams


def _partition_ngrams(
    blocks: DataFrame, layout: PartitionLayout, partitions: range
) -> DataFrame:
    """Return one row per block and partition, with the sorted distinct ``grams`` and their ``counts`` in the block."""

    def partition_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            grams = np.concatenate(_extract_ngrams(batch, row, layout.order)[1])
            partition_ids = layout.partitions(grams)
            in_pass = (partition_ids >= partitions.start) & (
                partition_ids < partitions.stop
            )
            grams, counts = np.unique(grams[in_pass], return_counts=True)
            partition_ids = layout.partitions(grams)
            starts = run_starts(partition_ids)
            offsets = np.append(starts, len(grams))
            counts = pack_binary_array(offsets, counts.astype(layout.count_type))
            yield partition_ids[starts], np.full(
                len(starts), block_id
            ), pack_binary_array(offsets, grams), counts

    return map_batches(
        blocks.drop("doc_ids"),
        partition_batch,
        "partition long, block long, grams binary, counts binary",
    )


def _fit(blocks: DataFrame, order: int, min_count: int, n_passes: int) -> NgramModel:
    if order < 1 or n_passes < 1:
        raise ValueError("order and n_passes must be at least 1")
    layout = PartitionLayout(
        order, blocks.agg(F.sum("n_words")).first()[0] or 0, n_passes
    )

    def aggregate_counts(batches: Batches) -> Iterator[Columns]:
        for partition, partition_batches in iter_sorted_groups(batches, "partition"):
            grams, counts = _sum_ngram_counts(partition_batches, layout.count_type)
            frequent_indices = np.flatnonzero(counts >= min_count)
            yield np.full(len(frequent_indices), partition), grams[
                frequent_indices
            ], counts[frequent_indices]

    def run_count_pass(partitions: range) -> DataFrame:
        ngrams = _partition_ngrams(blocks, layout, partitions).drop("block")
        sorted_df = ngrams.repartition("partition").sortWithinPartitions("partition")
        return materialize(
            map_stream(
                sorted_df, aggregate_counts, "partition long, gram long, count long"
            ),
            "counts",
        )

    return NgramModel(
        reduce(DataFrame.union, map(run_count_pass, layout.passes())), layout
    )


def _sum_ngram_counts(
    batches: Batches, count_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return one partition's distinct n-grams and total counts, aggregating whenever the buffer fills."""

    def merge_counts(
        entries: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        grams, counts = map(np.concatenate, zip(*entries, strict=True))
        encoded = pa.array(grams).dictionary_encode()
        return encoded.dictionary.to_numpy(), np.bincount(
            encoded.indices, counts
        ).astype(np.int64)

    buffer, n_pending = [], 0
    for batch in batches:
        if n_pending >= _GRAMS_PER_PARTITION:
            buffer, n_pending = [merge_counts(buffer)], 0
        grams = unpack_binary_array(batch["grams"], np.int64)[1]
        buffer.append((grams, unpack_binary_array(batch["counts"], count_type)[1]))
        n_pending += len(grams)
    return merge_counts(buffer)


def _lookup_ngram_counts(blocks: DataFrame, model: NgramModel) -> DataFrame:
    """Look up the model's ``counts`` of the distinct n-grams in each block and partition; unknown ones get 0."""
    layout = model.layout

    def left_join(batches: Batches) -> Iterator[Columns]:
        for _, partition_batches in iter_sorted_groups(batches, "partition"):
            yield from _hash_join_partition(partition_batches, layout.count_type)

    def run_lookup_pass(partitions: range) -> DataFrame:
        build_df = model.counts.where(
            F.col("partition").between(partitions[0], partitions[-1])
        )
        probe_df = _partition_ngrams(blocks, layout, partitions).drop("counts")
        sorted_df = (
            build_df.unionByName(probe_df, allowMissingColumns=True)
            .repartition("partition")
            .withColumn("asks", F.isnotnull("block").cast("int"))
            # A single numeric sort key lets Spark use radix sort.
            .sortWithinPartitions(2 * F.col("partition") + F.col("asks"))
        )
        return materialize(
            map_stream(
                sorted_df, left_join, "block long, partition long, counts binary"
            ),
            "answers",
        )

    return reduce(DataFrame.union, map(run_lookup_pass, layout.passes()))


def _hash_join_partition(
    partition_batches: Batches, count_type: np.dtype
) -> Iterator[Columns]:
    """Hash join one partition. The build side (the count table) comes first, then the probe side is streamed."""
    gram_index = pd.Index([], np.int64)
    counts = np.zeros(1, count_type)
    for is_probe, batches in iter_sorted_groups(partition_batches, "asks"):
        if not is_probe:
            table = pa.Table.from_batches(batches)
            # An unknown n-gram gets index -1, which selects the appended 0.
            gram_index = pd.Index(table["gram"].to_numpy())
            counts = np.append(table["count"], 0).astype(count_type)
            continue
        for batch in batches:
            offsets, grams = unpack_binary_array(batch["grams"], np.int64)
            yield batch["block"], batch["partition"], pack_binary_array(
                offsets, counts[gram_index.get_indexer(grams)]
            )


def _score(
    blocks: DataFrame, model: NgramModel, backoff: float, leave_out: bool
) -> DataFrame:
    layout = model.layout
    lookup_results = _lookup_ngram_counts(blocks, model)

    def sum_scores(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row in range(len(batch)):
            positions, grams = _extract_ngrams(batch, row, layout.order)
            lengths = batch["lengths"][row].values.to_numpy()
            doc_indices = np.repeat(np.arange(len(lengths)), lengths)
            gram_ids = np.unique(np.concatenate(grams), return_inverse=True)[1]
            counts = np.frombuffer(
                b"".join(batch["answers"][row].as_py() or []), layout.count_type
            )[gram_ids]
            n_words = layout.n_words
            if leave_out:
                gram_doc_indices = np.concatenate(
                    [doc_indices[positions >= n] for n in range(layout.order)]
                )
                counts = np.maximum(
                    counts
                    - _count_occurrences(gram_doc_indices * len(gram_ids) + gram_ids),
                    0,
                )
                n_words = n_words - lengths[doc_indices]
            counts_by_order = np.split(
                counts, lengths_to_offsets(list(map(len, grams)))[1:-1]
            )
            scores, backed_off = _score_words(
                positions, counts_by_order, n_words, backoff
            )
            totals = np.bincount(doc_indices, np.log10(scores), len(lengths))
            yield batch["doc_ids"][row].values, lengths, np.bincount(
                doc_indices[backed_off], minlength=len(lengths)
            ), totals

    def run_score_pass(pass_index: int) -> DataFrame:
        in_pass = F.pmod(F.xxhash64("block"), layout.n_passes) == pass_index
        ordered_counts = F.sort_array(F.collect_list(F.struct("partition", "counts")))[
            "counts"
        ]
        block_counts = (
            lookup_results.where(in_pass)
            .groupBy("block")
            .agg(ordered_counts.alias("answers"))
        )
        ddl = "doc_id long, n_words long, n_backoffs long, log10_score double"
        return materialize(
            map_batches(
                blocks.where(in_pass).join(block_counts, "block", "left"),
                sum_scores,
                ddl,
            ),
            "scores",
        )

    scores = reduce(DataFrame.union, map(run_score_pass, range(layout.n_passes)))
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _score_words(
    positions: np.ndarray,
    counts: list[np.ndarray],
    n_words: int | np.ndarray,
    backoff: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's score, computed from unigrams upward, and whether its longest n-gram is unknown."""
    context_counts = counts[0].astype(np.float64)
    scores = (context_counts + 1) / (n_words + 1)
    backed_off = np.zeros(len(positions), bool)
    for context_length, gram_counts in enumerate(counts[1:], start=1):
        ends = np.flatnonzero(positions >= context_length)
        scores[ends] = np.where(
            gram_counts > 0,
            gram_counts / np.maximum(context_counts[ends - 1], 1),
            backoff * scores[ends],
        )
        backed_off[ends] = gram_counts == 0
        context_counts[ends] = gram_counts
    return scores, backed_off
