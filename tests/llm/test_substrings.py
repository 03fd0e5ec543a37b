"""Test paragraph and substring deduplication against a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from ratehouse.llm import substrings
from ratehouse.llm.paragraphs import LshConfig
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    grams,
    sort_rows,
    lower,
    generate_text,
    find_connected_components,
    spaced_words,
    replace_word,
)

PARAGRAPH = generate_text(100, 70)
PASSAGE = generate_text(101, 51)
BEFORE = generate_text(102, 90)
AFTER = generate_text(103, 80)


def compute_expected_removed_positions(rows: list[tuple]) -> dict[tuple, set[int]]:
    """Return the word positions to remove from each distinct row with a non-null ID."""
    docs = sorted({row for row in rows if row[0] is not None})
    removed_positions = {doc: set() for doc in docs}
    paragraphs = []
    first_doc_by_window = {}
    for doc in docs:
        text, word_offset = lower(doc[1]), 0
        for words in map(spaced_words, text.split("\n")):
            if words:
                shingles = set(grams(words, min(len(words), 5)))
                paragraphs.append(
                    (shingles, doc, range(word_offset, word_offset + len(words)))
                )
            word_offset += len(words)
        for position, window in enumerate(grams(spaced_words(text), 50)):
            if first_doc_by_window.setdefault(window, doc) != doc:
                removed_positions[doc].update(range(position, position + 50))
    shingle_sets = [shingles for shingles, *_ in paragraphs]
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        >= 0.8
    ]
    duplicate_positions = {doc: set() for doc in docs}
    for node, root in find_connected_components(
        range(len(shingle_sets)), edges
    ).items():
        if node != root:
            duplicate_positions[paragraphs[node][1]].update(paragraphs[node][2])
    for doc, positions in duplicate_positions.items():
        for position in positions:
            if positions.issuperset(window := range(position, position + 50)):
                removed_positions[doc].update(window)
    return removed_positions


def generate_chained_near_duplicates(n_copies: int) -> list[str]:
    """Generate texts by editing earlier ones, so many match another text but not their LSH bucket's leader."""
    rng = random.Random(3)
    variants = [generate_text(104, 64)]
    for n in range(n_copies):
        variants.append(
            replace_word(rng.choice(variants), rng.randrange(15, 49), f"edit{n}")
        )
    return rng.sample(variants, n_copies * 2 // 3)


@pytest.mark.parametrize(
    "tile_shingles", [700, 50_000], ids=["crowded buckets", "small buckets"]
)
def test_removed_spans_match_brute_force(spark, tile_shingles):
    texts = [
        f"{PARAGRAPH}\n{BEFORE} {PASSAGE} {AFTER}",
        f"Short line\n{replace_word(PARAGRAPH, 35, 'edit')}",
        f"{generate_text(105, 200)} {PASSAGE.replace(' ', chr(10), 9).replace('b', 'B')}",
        " ".join(PASSAGE.split()[:49]),
        f"{generate_text(106, 60)}\n{generate_text(106, 60)}",
        f"{generate_text(108, 30)} {PASSAGE} {generate_text(109, 30)} " * 2,
        *generate_chained_near_duplicates(240),
        *[generate_text(107, 55)] * 80,
        *[
            f"{generate_text(110, 45)} {generate_text(200 + n, 1 + n % 30)} {generate_text(111, 45)}"
            for n in range(90)
        ],
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts)) + [(1, texts[1]), (None, PARAGRAPH)]
    lsh_config = LshConfig(recall=1 - 1e-7, tile_shingles=tile_shingles)
    actual_df = substrings.find_repeats(documents(spark, rows), banding=lsh_config)

    expected_positions = compute_expected_removed_positions(rows)
    expected_rows = []
    for row in rows:
        removed_positions = expected_positions.get(row, set())
        remaining_words = [
            word
            for i, word in enumerate(spaced_words(row[1]))
            if i not in removed_positions
        ]
        expected_rows.append(
            (row[0], remaining_words, len(removed_positions), sorted(removed_positions))
        )
    assert sort_rows(expected_rows) == sort_rows(
        (
            doc_id,
            spaced_words(text),
            n_removed,
            [i for start, length in spans for i in range(start, start + length)],
        )
        for doc_id, text, n_removed, spans in actual_df.collect()
    )
    assert [len(expected_positions[row]) for row in enumerate(texts[:5])] == [
        0,
        70,
        51,
        0,
        60,
    ]


def test_removes_short_lines_when_adjacent_duplicates_reach_min_words(spark):
    first = generate_text(300, 20)
    second = generate_text(301, 28)
    third = generate_text(302, 30)
    edited = replace_word(second, 27, "edit")
    texts = [
        f"{first}\n{second}\nA heading\n{third}\nEnd",
        f"{first}\n{edited}\n\nA heading\n{BEFORE}",
        f"End\n{edited}\n{first}",
        f"{third}\nOwn\n{second}",
        f"{AFTER}\n{third}\n{first}",
        f"{replace_word(third, 0, 'other')}\n{replace_word(first, 0, 'other')}",
    ]
    rows = [*enumerate(texts), (2, texts[2])]
    actual = {
        row.doc_id: row.removed
        for row in substrings.find_repeats(documents(spark, rows)).collect()
    }
    assert actual == {0: [], 1: [(0, 50)], 2: [], 3: [], 4: [(80, 50)], 5: [(0, 50)]}
    assert [
        len(positions)
        for positions in compute_expected_removed_positions(rows).values()
    ] == [0, 50, 0, 0, 50, 50]


def test_remove_repeats_preserves_remaining_text_and_columns(spark):
    unchanged_rows = [
        *EDGE_CASE_ROWS,
        (1, f" {PARAGRAPH}\r\n\n{PASSAGE} "),
        (4, "Another text with the same id"),
    ]
    expected_texts = {
        (2, f"Title\n\n{PARAGRAPH}\nEnd\n"): "Title\n\nEnd\n",
        (3, f"{BEFORE} {PASSAGE} {AFTER}"): f"{BEFORE} {AFTER}",
        (4, f"{PASSAGE}\nOnly  this\n{PARAGRAPH}"): "Only  this",
    }
    docs_df = documents(spark, [*unchanged_rows, *expected_texts, (5, PARAGRAPH)])
    actual = assert_extra_columns_preserved(substrings.remove_repeats(docs_df), docs_df)
    assert actual == sort_rows(
        unchanged_rows
        + [(doc_id, text) for (doc_id, _), text in expected_texts.items()]
    )


def test_band_count_is_minimum_for_target_recall():
    n_bands = LshConfig().n_bands
    miss_probability = 1 - 0.8**4
    assert miss_probability**n_bands <= 0.001 < miss_probability ** (n_bands - 1)
    assert LshConfig(similarity=1).n_bands == 1


def test_rejects_min_words_below_shingle_length(spark):
    with pytest.raises(ValueError, match="min_words"):
        substrings.find_repeats(documents(spark, []), min_words=4)
