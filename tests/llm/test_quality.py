"""Test the quality rules against a Python reference and the likelihood ratio against held-out labels."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratehouse.llm import quality
from ratehouse.llm.queries import read_table, read_trusted_ids
from ratehouse.sources.scratch import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    grams,
    sort_rows,
    generate_text,
    spaced_words,
)

NEUTRAL_MODEL = quality.LikelihoodRatio((0,))
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a b\n\n \na b\na b \n \na b\r\na b"),
    (2, "#*$%&|<> é| " + generate_text(2, 20)),
    (3, "la " * 12),
    (4, f"a b c d e {generate_text(4, 40)} a b c d e"),
    (5, f"a b c d e {generate_text(5, 39)} a b c d e"),
    (6, f"a b c d e f {generate_text(6, 50)} A b c d e f a b c d"),
    (7, generate_text(7, 9)),
    (8, generate_text(8, 10)),
]


def compute_expected_quality(doc_id, text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngram_counts = Counter(grams(words, 5))
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(grams(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
        not failed,
    )


def test_counts_and_base_rules_match_reference(spark):
    actual = (
        quality.assess_quality(documents(spark, ROWS), NEUTRAL_MODEL)
        .drop("log_ratio")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        compute_expected_quality(*row) for row in ROWS
    )


def test_quality_filter_keeps_passing_rows_with_all_columns(spark):
    docs_df = documents(spark, ROWS)
    actual = assert_extra_columns_preserved(
        quality.filter_by_quality(docs_df, NEUTRAL_MODEL), docs_df
    )
    assert actual == sort_rows(
        row for row in ROWS if compute_expected_quality(*row)[-1]
    )


def test_score_is_mean_log_ratio_of_smoothed_counts(spark):
    rows = [(1, "a b a b c"), (2, "a b x"), (3, "x x x y"), (4, None)]
    trusted_df = create_local_df(spark, [(1,), (1,), (None,), (99,)], "doc_id long")
    model = quality.fit_likelihood_ratio(
        documents(spark, rows), trusted_df, smoothing=0.5
    )

    features = {
        doc_id: grams(spaced_words(text), 1) + grams(spaced_words(text), 2)
        for doc_id, text in rows
    }
    target_counts = Counter(features[1])
    corpus_counts = Counter(sum(features.values(), []))
    scale = target_counts.total() / corpus_counts.total()
    expected = {
        doc_id: sum(
            math.log((target_counts[f] + 0.5) / (corpus_counts[f] * scale + 0.5))
            for f in ngrams
        )
        / max(len(ngrams), 1)
        for doc_id, ngrams in features.items()
    }
    actual = (
        quality.assess_quality(documents(spark, rows), model)
        .select("doc_id", "log_ratio")
        .collect()
    )
    assert dict(actual) == pytest.approx(expected, abs=1e-3)


def test_model_separates_high_and_low_quality_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = F.col("doc_id") % 3 == 0
    model = quality.fit_likelihood_ratio(
        docs_df, read_trusted_ids(spark, data_dir).filter(~is_held_out)
    )

    scored_df = quality.assess_quality(docs_df.filter(is_held_out), model).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        scored_df.filter(~F.col("base_failed"))
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.25


def test_empty_corpus_fits_neutral_model_and_scoring_avoids_udfs_and_shuffles(
    spark, capsys
):
    docs_df = spark.range(0).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    model = quality.fit_likelihood_ratio(docs_df, docs_df, bucket_bits=2)
    assert model.weights == (0, 0, 0, 0)

    quality.assess_quality(docs_df, model).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert quality.assess_quality(docs_df, model).isEmpty()
