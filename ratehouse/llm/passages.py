"""Detection of exact duplicate passages that cover part of a paragraph or span several short ones.

Paragraph-level similarity misses these passages, so each sliding window of words is bucketed like a
paragraph, using a single MinHash value as its signature. Adjacent windows usually share that hash
and are shuffled as one run. Identical runs are deduplicated by digest; individual windows are only
compared where different runs share a bucket, which happens at passage boundaries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.arrays import expand_ranges, run_starts
from ratehouse.llm.frames import (
    Columns,
    map_texts,
    materialize,
    materialize_with_cleanup,
)
from ratehouse.llm.words import (
    WHITESPACE_TRANSLATION,
    WordBatch,
    rolling_hashes,
    sliding_argmin,
)


class PassageSearch:
    """Two-pass exact duplicate search: ``suspects`` selects the candidate documents that ``repeats`` verifies."""

    def __init__(self, texts: DataFrame, window_words: int) -> None:
        def find_colliding_runs() -> DataFrame:
            runs = materialize(_runs(texts, window_words), "runs")
            runs = materialize(
                runs.join(
                    _find_cross_document_keys(runs, "bucket"), "bucket", "left_semi"
                ),
                "colliding",
            )
            first_docs = materialize(
                runs.groupBy("digest").agg(F.min("doc_id").alias("first_doc")), "firsts"
            )
            return runs.join(first_docs, "digest").withColumn(
                "is_copy", F.col("doc_id") > F.col("first_doc")
            )

        self._window_words = window_words
        self._runs = materialize_with_cleanup(
            texts.sparkSession, find_colliding_runs, "collisions"
        )

    def suspects(self) -> DataFrame:
        """Return each ``doc_id`` that may contain a duplicate passage, with the ``runs`` to verify."""
        originals = self._runs.filter(~F.col("is_copy"))
        variants = originals.join(
            _find_cross_document_keys(originals, "bucket"), "bucket", "left_semi"
        )
        candidates = variants.select(
            "doc_id", F.struct("first_word", "n_windows").alias("run")
        )
        candidates = candidates.union(
            self._runs.filter("is_copy").select("doc_id", F.lit(None))
        )
        return candidates.groupBy("doc_id").agg(F.collect_set("run").alias("runs"))

    def repeats(self, candidates: DataFrame) -> DataFrame:
        """Return the spans of word windows that also occur in a document with a smaller id."""
        windows = materialize(
            _compute_window_hashes(candidates, self._window_words), "windows"
        )
        duplicates = windows.join(
            _find_cross_document_keys(windows, "window"), "window"
        )
        duplicates = duplicates.filter(F.col("doc_id") > F.col("first_doc")).withColumn(
            "n_windows", F.lit(1)
        )
        span_cols = [
            "doc_id",
            "text_hash",
            "first_word",
            (F.col("n_windows") + self._window_words - 1).alias("n_words"),
        ]
        return (
            self._runs.filter("is_copy")
            .select(*span_cols)
            .union(duplicates.select(*span_cols))
        )


def _runs(texts: DataFrame, window_words: int) -> DataFrame:
    ngram_size = (window_words + 1) // 2

    def extract_runs(rows: pa.RecordBatch, batch: list[bytes]) -> Columns:
        words = WordBatch.of(batch, WHITESPACE_TRANSLATION)
        ngrams = rolling_hashes(words.hashes, ngram_size)
        starts = words.window_starts(window_words)
        minimizer_positions = sliding_argmin(ngrams, window_words - ngram_size + 1)[
            starts
        ]
        run_offsets = run_starts(minimizer_positions)
        doc_indices = words.owners(starts[run_offsets])
        return (
            ngrams[minimizer_positions[run_offsets]].view(np.int64),
            np.add.reduceat(
                rolling_hashes(words.hashes, window_words)[starts], run_offsets
            ).view(np.int64),
            *rows.select(["doc_id", "text_hash"]).take(doc_indices).columns,
            starts[run_offsets] - words.bounds[doc_indices],
            np.diff(run_offsets, append=len(starts)),
        )

    schema = "bucket long, digest long, doc_id long, text_hash long, first_word long, n_windows long"
    return map_texts(texts, extract_runs, schema)


def _compute_window_hashes(candidates: DataFrame, window_words: int) -> DataFrame:
    def hash_windows(rows: pa.RecordBatch, batch: list[bytes]) -> Columns:
        words = WordBatch.of(batch, WHITESPACE_TRANSLATION)
        run_indices, first_words = expand_ranges(
            *(field.to_numpy() for field in rows["runs"].flatten().flatten())
        )
        doc_indices = np.repeat(np.arange(len(batch)), rows["runs"].value_lengths())[
            run_indices
        ]
        # Check bounds because a run may come from a different text with the same doc_id.
        in_bounds = first_words + window_words <= words.counts()[doc_indices]
        doc_indices = doc_indices[in_bounds]
        first_words = first_words[in_bounds]
        window_hashes = rolling_hashes(words.hashes, window_words)[
            words.bounds[doc_indices] + first_words
        ]
        return (
            window_hashes.view(np.int64),
            *rows.select(["doc_id", "text_hash"]).take(doc_indices).columns,
            first_words,
        )

    docs_to_verify = candidates.filter(F.size("runs") > 0).select(
        "doc_id", "text_hash", "text", "runs"
    )
    return map_texts(
        docs_to_verify,
        hash_windows,
        "window long, doc_id long, text_hash long, first_word long",
    )


def _find_cross_document_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return the keys that occur in more than one document, each with its smallest ``doc_id`` as ``first_doc``."""
    doc_id_ranges = df.groupBy(key_col).agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    return materialize(
        doc_id_ranges.filter(F.col("first_doc") < F.col("last_doc")).drop("last_doc"),
        "shared",
    )
