"""Detect benchmark text in training documents by winnowing (Schleimer et al., 2003).

The minimum k-gram hash in each window of words is kept as a fingerprint. Identical windows have the
same fingerprint, so every shared window produces a hit when documents and benchmark items are joined
on it. Each hit is then extended word by word, and counts as a match if it covers a full window.
Identical segments, from repetitive items or a shared template, are deduplicated and extended only once.

A benchmark within the size limit is broadcast, and the corpus is scanned once without a shuffle. A larger
one uses a shuffle join, which pairs each document with the items it shares a fingerprint with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.arrays import (
    expand_ranges,
    to_list_array,
    run_starts,
    split_by_weight,
    to_struct_array,
    merge_overlapping_ranges,
)
from ratehouse.llm.frames import (
    Columns,
    wrap_with_identity,
    select_id_and_text,
    map_texts,
    materialize,
    iter_text_slices,
)
from ratehouse.llm.words import (
    PUNCTUATION_TRANSLATION,
    WordBatch,
    extend_ngram_hashes,
    rolling_hashes,
    sliding_argmin,
)

_HITS_AT_ONCE = 1 << 18
_BYTES_PER_ITEM = 64
_OVERLAP_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<first_word: long, n_words: long>>"


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if matching benchmark windows cover at least ``min_percent`` of its words."""

    window_words: int = 13
    gram_words: int = 8
    min_percent: int = 5
    max_broadcast_bytes: int = 32 << 20

    @property
    def reach(self) -> range:
        """Offsets of the words that can share a window with a fingerprint, relative to its first word."""
        return range(min(self.gram_words - self.window_words, 0), self.window_words)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for each input row.

    Words are split on ASCII punctuation and whitespace, and compared ignoring ASCII case. An item's
    windows are all its runs of ``window_words`` consecutive words; a shorter item is one window, and one
    without words has none. ``spans`` are the document's zero-based word ranges covered by a matching
    window, and ``item_ids`` are the distinct ids of the matched items, sorted as
    strings. A null text has no words, and a null ``item_id`` becomes the empty string.
    """
    overlaps = _compute_overlaps(select_id_and_text(docs), benchmark, rule)
    return overlaps.select(
        "row.doc_id", "overlap.*", _is_contaminated(rule).alias("contaminated")
    )


def filter_uncontaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows that ``find_overlaps`` doesn't flag as contaminated, unchanged."""
    return (
        _compute_overlaps(docs, benchmark, rule)
        .filter(~_is_contaminated(rule))
        .select("row.*")
    )


def _is_contaminated(rule: ContaminationRule) -> Column:
    n_hit = F.col("overlap.n_hit")
    return (n_hit > 0) & (100 * n_hit >= rule.min_percent * F.col("overlap.n_words"))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each input ``row`` with its benchmark ``overlap``."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("item_id"), "text").filter(
        F.isnotnull("text")
    )
    item_bytes = (
        F.octet_length("item_id").cast("long")
        + F.octet_length("text")
        + _BYTES_PER_ITEM
    )
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) > rule.max_broadcast_bytes:
        return _compute_overlaps_by_shuffle(docs, items, rule)

    broadcast_items = docs.sparkSession.sparkContext.broadcast(items.toArrow())

    @F.arrow_udf(_OVERLAP_SCHEMA)
    def overlap_udf(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _FingerprintIndex(broadcast_items.value, rule)
        for text_array in text_arrays:
            yield pa.concat_arrays(
                [index.overlaps(texts) for _, texts in iter_text_slices(text_array)]
            )

    return docs.select(F.struct("*").alias("row"), overlap_udf("text").alias("overlap"))


def _compute_overlaps_by_shuffle(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items = items.withColumn("item", F.xxhash64("item_id", "text"))

    def fingerprint_items(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        index = _FingerprintIndex(batch, rule)
        return (
            index.fingerprints,
            batch["item"].take(index.owners),
            index.windows[index.owners],
        )

    item_fingerprints = materialize(
        map_texts(
            items, fingerprint_items, "fingerprint long, item long, window long"
        ).distinct(),
        "items",
    )
    window_lengths = [
        row.window for row in item_fingerprints.select("window").distinct().collect()
    ]

    def fingerprint_docs(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        words = WordBatch.of(texts, PUNCTUATION_TRANSLATION)
        positions, fingerprints, _ = _winnow(words, window_lengths, rule)
        return fingerprints, batch["text_hash"].take(words.owners(positions))

    hashed_texts = docs.select("text", F.xxhash64("text").alias("text_hash"))
    candidates = (
        map_texts(hashed_texts, fingerprint_docs, "fingerprint long, text_hash long")
        .join(item_fingerprints, "fingerprint")
        .select("text_hash", "item")
        .distinct()
        .join(items, "item")
        .groupBy("text_hash")
        .agg(F.collect_set(F.struct("item_id", "text")).alias("items"))
    )

    @F.arrow_udf(_OVERLAP_SCHEMA)
    def overlap_udf(text_array: pa.Array, candidate_items: pa.Array) -> pa.Array:
        distinct_items = (
            pa.Table.from_struct_array(candidate_items.flatten())
            .group_by(["item_id", "text"])
            .aggregate([])
        )
        index = _FingerprintIndex(distinct_items, rule)
        return pa.concat_arrays(
            [index.overlaps(texts) for _, texts in iter_text_slices(text_array)]
        )

    join_condition = F.col("identity.text_hash") == F.col("text_hash")
    joined = wrap_with_identity(docs).join(
        materialize(candidates, "candidates"), join_condition, "left"
    )
    return joined.select("row", overlap_udf("row.text", "items").alias("overlap"))


def _winnow(
    words: WordBatch, window_lengths: list[int], rule: ContaminationRule
) -> np.ndarray:
    """Return the fingerprints for each window length as three rows: positions, hashes and window lengths."""
    results = [np.zeros((3, 0), np.int64)]
    for window_length in window_lengths:
        gram_words = min(window_length, rule.gram_words)
        grams = rolling_hashes(words.hashes, gram_words)
        minima = sliding_argmin(grams, window_length - gram_words + 1)[
            words.window_starts(window_length)
        ]
        positions = minima[run_starts(minima)]
        results.append(
            [
                positions,
                grams[positions].view(np.int64) ^ window_length,
                np.full(len(positions), window_length),
            ]
        )
    return np.concatenate(results, axis=1)


class _FingerprintIndex:
    """A sorted fingerprint index over tokenized benchmark items.

    Entries with the same fingerprint and context (the words within ``rule.reach``) are adjacent and
    form one group. ``stretches`` holds the start offset of each group.
    """

    def __init__(
        self, items: pa.Table | pa.RecordBatch, rule: ContaminationRule
    ) -> None:
        self.rule = rule
        self.names, self.name_of = np.unique(
            np.array(items["item_id"].to_pylist(), object), return_inverse=True
        )
        self.words = WordBatch.of(
            items["text"].cast(pa.large_binary()).to_pylist(), PUNCTUATION_TRANSLATION
        )
        self.windows = np.minimum(self.words.counts(), rule.window_words)
        self.window_lengths = np.unique(self.windows[self.windows > 0]).tolist()
        positions, fingerprints, lengths = _winnow(
            self.words, self.window_lengths, rule
        )
        valid_indices = np.flatnonzero(
            lengths == self.windows[self.words.owners(positions)]
        )
        context_hashes = self._wordings(
            positions[valid_indices], fingerprints[valid_indices]
        )
        order = np.lexsort((context_hashes, fingerprints[valid_indices]))
        self.positions = positions[valid_indices[order]]
        self.fingerprints = fingerprints[valid_indices[order]]
        self.owners = self.words.owners(self.positions)
        self.stretches = run_starts(context_hashes[order])
        self.stretch_sizes = np.diff(self.stretches, append=len(order))
        self.stretch_prints = self.fingerprints[self.stretches]

    def overlaps(self, texts: list[bytes]) -> pa.StructArray:
        words = WordBatch.of(texts, PUNCTUATION_TRANSLATION)
        positions, fingerprints, _ = _winnow(words, self.window_lengths, self.rule)
        first_groups = self.stretch_prints.searchsorted(fingerprints)
        n_hits = self.stretch_prints.searchsorted(fingerprints, "right") - first_groups

        starts = ends = matches = np.zeros(0, np.int64)
        for chunk in split_by_weight(n_hits, _HITS_AT_ONCE):
            hits, groups = expand_ranges(first_groups[chunk], n_hits[chunk])
            new_starts, new_ends, is_full_window = self._extend(
                words, positions[chunk][hits], self.stretches[groups]
            )
            matches = np.union1d(
                matches, groups[is_full_window] * len(texts) + words.owners(new_starts)
            )
            starts, ends = merge_overlapping_ranges(
                np.concatenate([starts, new_starts]), np.concatenate([ends, new_ends])
            )

        span_docs = words.owners(starts)
        doc_range = np.arange(len(texts) + 1)
        matched_docs, item_id_indices = self._names_by_text(
            *np.divmod(matches, len(texts))
        )
        spans = to_struct_array(
            first_word=starts - words.bounds[span_docs], n_words=ends - starts
        )
        return to_struct_array(
            n_words=words.counts(),
            n_hit=np.bincount(span_docs, ends - starts, len(texts)).astype(np.int64),
            item_ids=to_list_array(
                matched_docs.searchsorted(doc_range),
                pa.array(self.names[item_id_indices], pa.string()),
            ),
            spans=to_list_array(span_docs.searchsorted(doc_range), spans),
        )

    def _wordings(self, positions: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Hash each fingerprint together with its context: its item's words within ``rule.reach``."""
        item_indices = self.words.owners(positions)
        context_hashes = fingerprints.view(np.uint64)
        starts = self.words.bounds[item_indices]
        ends = self.words.bounds[item_indices + 1]
        for offset in self.rule.reach:
            word_positions = positions + offset
            in_bounds = (starts <= word_positions) & (word_positions < ends)
            context_hashes = extend_ngram_hashes(
                context_hashes,
                self.words.hashes.take(word_positions, mode="clip") * in_bounds,
            )
        return context_hashes

    def _names_by_text(
        self, groups: np.ndarray, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand matched groups into sorted, distinct pairs of document index and item id index."""
        pairs = np.zeros(0, np.int64)
        for chunk in split_by_weight(self.stretch_sizes[groups], _HITS_AT_ONCE):
            rows, entries = expand_ranges(
                self.stretches[groups[chunk]], self.stretch_sizes[groups[chunk]]
            )
            pairs = np.union1d(
                pairs,
                doc_indices[chunk][rows] * len(self.names)
                + self.name_of[self.owners[entries]],
            )
        return np.divmod(pairs, max(len(self.names), 1))

    def _extend(
        self, words: WordBatch, doc_positions: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Extend hits in both directions; return the starts, ends and mask of those covering a full window."""
        doc_indices = words.owners(doc_positions)
        item_indices = self.owners[entries]
        item_positions = self.positions[entries]

        def count_matching_words(offsets: range, max_lengths: np.ndarray) -> np.ndarray:
            lengths = np.zeros(len(entries), np.int64)
            active = np.arange(len(entries))
            for step, offset in enumerate(offsets):
                active = active[max_lengths[active] > step]
                active = active[
                    words.hashes[doc_positions[active] + offset]
                    == self.words.hashes[item_positions[active] + offset]
                ]
                lengths[active] += 1
            return lengths

        max_backward = np.minimum(
            doc_positions - words.bounds[doc_indices],
            item_positions - self.words.bounds[item_indices],
        )
        max_forward = np.minimum(
            words.bounds[doc_indices + 1] - doc_positions,
            self.words.bounds[item_indices + 1] - item_positions,
        )
        starts = doc_positions - count_matching_words(
            range(-1, self.rule.reach.start - 1, -1), max_backward
        )
        ends = doc_positions + count_matching_words(
            range(self.rule.reach.stop), max_forward
        )
        is_full_window = ends - starts >= self.windows[item_indices]
        return starts[is_full_window], ends[is_full_window], is_full_window
