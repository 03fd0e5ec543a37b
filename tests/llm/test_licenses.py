"""Test exact license matching against a brute-force search, and fuzzy matching on synthetically edited notices."""

from __future__ import annotations

import random

import pytest

from ratehouse.llm import licenses
from ratehouse.llm.license_templates import NOTICES, TEMPLATES, Template
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bare_words,
    documents,
    grams,
    sort_rows,
    generate_text,
)


def test_finds_all_occurrences_of_exact_templates(spark):
    rng = random.Random(2)
    fragments = [
        "CC",
        "by",
        "NC",
        "cc_by-nc",
        "under the",
        "MIT License.",
        "Apache License,\nVersion",
        "2.0",
        "20",
        "é",
    ]
    rows = (
        EDGE_CASE_ROWS
        + [(n, " ".join(rng.choices(fragments, k=30))) for n in range(150)]
        + [(None, "cc by nc")] * 2
    )
    templates = [template for template in TEMPLATES if template.exact] + [
        Template("echo", "cc cc cc", exact=True)
    ]

    def find_expected_matches(text):
        phrases = enumerate(tuple(bare_words(template.text)) for template in templates)
        words = bare_words(text)
        return sorted(
            (start, n)
            for n, phrase in phrases
            for start, ngram in enumerate(grams(words, len(phrase)))
            if ngram == phrase
        )

    results = licenses.scan_licenses(documents(spark, rows), templates).collect()
    assert sort_rows(
        (row.doc_id, row.n_words, [(m.first_word, m.template) for m in row.matches])
        for row in results
    ) == (
        sort_rows(
            (doc_id, len(bare_words(text)), find_expected_matches(text))
            for doc_id, text in rows
        )
    )


def test_each_notice_matches_only_its_own_template(spark):
    rows = [
        (n, f"{generate_text(n, 20)} {notice.text} {generate_text(-n, 20)}")
        for n, notice in enumerate(NOTICES)
    ]
    for row in licenses.scan_licenses(documents(spark, rows), NOTICES).collect():
        assert [(m.first_word, m.template, m.similarity) for m in row.matches] == [
            (20, row.doc_id, 1)
        ]


def test_matches_edited_notice_across_nearby_alignment_diagonals(spark):
    words = bare_words(next(notice.text for notice in NOTICES if notice.label == "mit"))
    edited = [
        *words[:10],
        "two",
        "more",
        *words[10:25],
        *words[26:40],
        "other",
        *words[41:],
    ]
    swapped = [
        word
        for n in range(0, len(words), 8)
        for word in words[n + 4 : n + 8] + words[n : n + 4]
    ]
    rows = enumerate(
        " ".join(variant) for variant in (edited, edited * 2, words[:25], swapped)
    )

    matches_by_doc = {
        row.doc_id: row.matches
        for row in licenses.scan_licenses(documents(spark, rows)).collect()
    }
    similarity = pytest.approx((len(words) - 2) / len(edited))
    assert [
        (m.first_word, m.n_words, m.label, m.similarity) for m in matches_by_doc[0]
    ] == [(0, len(edited), "mit", similarity)]
    assert [m.first_word for m in matches_by_doc[1]] == [0, len(edited)]
    assert matches_by_doc[2] == matches_by_doc[3] == []


def test_allows_long_insertion_or_deletion_within_similarity_threshold(spark):
    words = bare_words(next(notice.text for notice in NOTICES if notice.label == "mit"))
    rows = [
        (n, " ".join([*words[:24], generate_text(n, n), *words[24:]]))
        for n in range(8, 14)
    ]
    rows += [(-n, " ".join(words[:20] + words[20 + n :])) for n in (9, 10)]

    results = licenses.scan_licenses(documents(spark, rows)).collect()
    matches_by_doc = {
        row.doc_id: [
            (m.first_word, m.n_words, m.label, m.similarity) for m in row.matches
        ]
        for row in results
    }
    insertion_matches = {n: [(0, 49 + n, "mit", 49 / (49 + n))] for n in range(8, 13)}
    assert matches_by_doc == insertion_matches | {
        13: [],
        -9: [(0, 40, "mit", 40 / 49)],
        -10: [],
    }


def test_spurious_hits_between_two_notices_do_not_merge_them(spark):
    words = bare_words(next(notice.text for notice in NOTICES if notice.label == "mit"))
    # Synthetic noise: the notice's last and first words, repeated on alignment diagonals ten apart.
    noise_words = [*bare_words(generate_text(1, 7)), *words[-3:]] * 5 + [
        *words[:3],
        *bare_words(generate_text(2, 7)),
    ] * 5
    [row] = licenses.scan_licenses(
        documents(spark, [(1, " ".join(words + noise_words + words))])
    ).collect()
    assert [(m.first_word, m.n_words, m.similarity) for m in row.matches] == [
        (0, 49, 1),
        (149, 49, 1),
    ]


def test_handles_empty_tables_and_rejects_short_templates(spark):
    assert licenses.scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 words"):
        licenses.scan_licenses(documents(spark, []), [Template("mit", "MIT license")])
