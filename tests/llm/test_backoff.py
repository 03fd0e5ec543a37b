"""Test backoff scores against a recursive pure-Python reference implementation."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
import pytest

from ratehouse.llm import backoff
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bare_words,
    documents,
    grams,
    sort_rows,
    generate_text,
)

ROWS = EDGE_CASE_ROWS + [
    (n, f"{generate_text(n % 40, 60)}. The, the THE {generate_text(n, 10)}")
    for n in range(60)
]


def assert_scores(actual_df, rows, corpus, order):
    def count_ngrams(text):
        words = bare_words(text)
        return Counter(
            [ngram for n in range(order) for ngram in grams(words, n + 1)]
            + [()] * len(words)
        )

    corpus_counts = Counter(
        ngram for _, text in corpus for ngram in count_ngrams(text).elements()
    )

    def score_document(doc_id, text):
        held_out_counts = count_ngrams(text if rows is corpus else None)

        def count(ngram):
            return corpus_counts[ngram] - held_out_counts[ngram]

        def score(ngram):
            if len(ngram) == 1:
                return (count(ngram) + 1) / (count(()) + 1)
            return (
                count(ngram) / count(ngram[:-1])
                if count(ngram)
                else 0.4 * score(ngram[1:])
            )

        words = bare_words(text)
        longest_ngrams = [
            tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        ]
        log_score = sum(math.log10(score(ngram)) for ngram in longest_ngrams)
        n_backoffs = sum(
            len(ngram) > 1 and not count(ngram) for ngram in longest_ngrams
        )
        return (
            doc_id,
            len(words),
            n_backoffs,
            log_score,
            10 ** (-log_score / len(words)) if words else None,
        )

    expected = sort_rows(score_document(*row) for row in rows)
    assert sort_rows(actual_df.collect()) == [pytest.approx(row) for row in expected]


def test_score_corpus_uses_leave_one_out_counts(spark, monkeypatch):
    monkeypatch.setattr(backoff, "_BLOCK_BYTES", 3000)
    assert_scores(backoff.score_corpus(documents(spark, ROWS)), ROWS, ROWS, order=3)


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_ngram_in_every_block_is_counted_across_batches(
    spark, small_batches, monkeypatch
):
    monkeypatch.setattr(backoff, "_BLOCK_BYTES", 1)
    rows = [(n, f"in the end {generate_text(n % 90, 4)}") for n in range(200)]
    assert_scores(
        backoff.score_corpus(documents(spark, rows), n_passes=2), rows, rows, order=3
    )


def test_summing_frequent_ngram_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr(backoff, "_GRAMS_PER_PARTITION", 2000)
    ones = [np.ones(1000, np.int64).tobytes()]
    batch = pa.record_batch({"grams": ones, "counts": ones})
    backoff._sum_ngram_counts(repeat(batch, 3), np.int64)

    tracemalloc.start()
    ngrams, counts = backoff._sum_ngram_counts(repeat(batch, 2000), np.int64)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (ngrams.tolist(), counts.tolist()) == ([1], [2_000_000])
    assert peak_bytes < 50 * batch.nbytes


@pytest.mark.parametrize("order", [1, 4])
def test_scores_new_documents_with_fitted_model(spark, order):
    rows = [(1, generate_text(1, 70)), (2, "never seen before"), (3, None)]
    model = backoff.fit(documents(spark, ROWS), order, n_passes=1)
    assert_scores(backoff.score(documents(spark, rows), model), rows, ROWS, order)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "...")]], ids=["no rows", "no words"]
)
def test_handles_corpus_without_words(spark, rows):
    assert_scores(
        backoff.score_corpus(documents(spark, rows), n_passes=1), rows, rows, order=3
    )
