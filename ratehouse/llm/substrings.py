"""Deduplicate paragraphs and passages across a corpus, keeping the first occurrence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.arrays import merge_overlapping_ranges
from ratehouse.llm.frames import (
    Columns,
    select_id_and_text,
    map_texts,
    materialize,
    materialize_with_cleanup,
)
from ratehouse.llm.paragraphs import LshConfig, ParagraphSearch
from ratehouse.llm.passages import PassageSearch
from ratehouse.llm.words import WHITESPACE_TRANSLATION, WordBatch

MIN_WORDS = 50

_SPANS_SCHEMA = "array<struct<first_word: long, n_words: long>>"


def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_removed_words`` and ``removed`` for each input row.

    Words are split on ASCII whitespace and compared ignoring ASCII case; each line is a paragraph.
    Paragraphs of any length are linked if they meet the ``banding`` similarity threshold, or match exactly
    when shorter than a shingle. In each connected component, all but the first paragraph (by ``doc_id``,
    then position) are duplicates. These are removed if they span at least ``min_words`` words, alone or
    with adjacent duplicates. Any run of ``min_words`` words that also occurs in a document with a smaller
    id is removed too. ``removed`` lists the word spans, with 0-based positions.

    Text with nothing to remove, including null, is returned unchanged; fully removed text becomes empty.
    Rows with the same id and text count as one document and get the same result. Rows with a null id
    are excluded from matching.
    """
    return _apply_edits(select_id_and_text(docs), min_words, banding).select(
        "row.doc_id",
        "row.text",
        F.aggregate(
            "removed.n_words", F.lit(0).cast("long"), lambda acc, n: acc + n
        ).alias("n_removed_words"),
        "removed",
    )


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Return the input rows with text deduplicated as in ``find_repeats``, dropping rows whose text is fully removed."""
    edited_docs = _apply_edits(docs, min_words, banding)
    return edited_docs.filter(
        (F.size("removed") == 0) | (F.col("row.text") != "")
    ).select("row.*")


def _apply_edits(docs: DataFrame, min_words: int, banding: LshConfig) -> DataFrame:
    """Return each input ``row`` with its deduplicated text and the ``removed`` spans."""
    if min_words < banding.shingle_words:
        raise ValueError("min_words must be at least the length of a shingle")
    texts = (
        select_id_and_text(docs)
        .filter(F.isnotnull("doc_id"))
        .withColumn("text_hash", F.xxhash64("text"))
    )
    edits = materialize_with_cleanup(
        docs.sparkSession, lambda: _compute_edits(texts, min_words, banding), "edits"
    )
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    return rows.join(edits, ["doc_id", "text_hash"], "left").select(
        F.col("row")
        .withField("text", F.coalesce(F.col("text").cast("string"), "row.text"))
        .alias("row"),
        F.coalesce("removed", F.array().cast(_SPANS_SCHEMA)).alias("removed"),
    )


def _compute_edits(texts: DataFrame, min_words: int, banding: LshConfig) -> DataFrame:
    """Compute the deduplicated text of each document that has spans to remove."""
    # Run the passage search first so it frees its disk space before the paragraph search uses any.
    passage_search = PassageSearch(texts, min_words)
    paragraph_search = ParagraphSearch(texts, min_words, banding)
    candidate_matches = materialize(
        paragraph_search.suspects().join(passage_search.suspects(), "doc_id", "full"),
        "marks",
    )
    candidate_docs = materialize(
        texts.join(candidate_matches, "doc_id").dropDuplicates(["doc_id", "text_hash"]),
        "suspects",
    )

    duplicates = paragraph_search.repeats(candidate_docs).unionByName(
        passage_search.repeats(candidate_docs)
    )
    span = F.struct("first_word", "n_words")
    spans = duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_set(span).alias("spans")
    )
    docs_with_spans = candidate_docs.select("doc_id", "text_hash", "text").join(
        spans, ["doc_id", "text_hash"]
    )
    return map_texts(
        docs_with_spans,
        _remove_spans_from_batch,
        f"doc_id long, text_hash long, text binary, removed {_SPANS_SCHEMA}",
    )


def _remove_spans_from_batch(rows: pa.RecordBatch, texts: list[bytes]) -> Columns:
    words = WordBatch.of(texts, WHITESPACE_TRANSLATION)
    edited_texts, removed_spans = [], []
    for i, (text, spans) in enumerate(zip(texts, rows["spans"], strict=True)):
        span_starts, lengths = (field.to_numpy() for field in spans.values.flatten())
        # Pad each span by one word so adjacent spans are merged too.
        span_starts, padded_ends = merge_overlapping_ranges(
            span_starts, span_starts + lengths + 1
        )
        span_ends = padded_ends - 1
        edited_texts.append(
            _remove_spans(text, *words.byte_ranges(i), span_starts, span_ends)
        )
        removed_spans.append(
            list(
                zip(
                    span_starts.tolist(),
                    (span_ends - span_starts).tolist(),
                    strict=True,
                )
            )
        )
    return rows["doc_id"], rows["text_hash"], edited_texts, removed_spans


def _remove_spans(
    text: bytes,
    byte_starts: np.ndarray,
    byte_ends: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
) -> bytes:
    """Remove word spans from the text. Of the two separators around a span, keep the one with more newlines."""
    chunks, cursor = [], 0
    for start, end in zip(span_starts, span_ends, strict=True):
        if start > 0:
            chunks.append(text[cursor : byte_ends[start - 1]])
        cursor = byte_starts[end] if end < len(byte_starts) else len(text)
        if start > 0 and end < len(byte_starts):
            separators = (
                text[byte_ends[start - 1] : byte_starts[start]],
                text[byte_ends[end - 1] : cursor],
            )
            chunks.append(max(separators, key=lambda separator: separator.count(b"\n")))
    return b"".join([*chunks, text[cursor:]])
