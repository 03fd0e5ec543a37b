"""Test the array helpers against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratehouse.llm.arrays import merge_overlapping_ranges
from ratehouse.llm.clusters import contract_to_stars
from ratehouse.llm.words import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    WordBatch,
    rolling_hashes,
    sliding_argmin,
)
from tests.llm.corpus import (
    bare_words,
    grams,
    lower,
    find_connected_components,
    spaced_words,
)

examples = settings(deadline=None, database=None, derandomize=True)
small = st.integers(0, 30)


def is_same_grouping(left: list, right: list) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@pytest.mark.parametrize(
    ("alphabet", "split"),
    [(WHITESPACE_TRANSLATION, spaced_words), (PUNCTUATION_TRANSLATION, bare_words)],
    ids=["spaced", "bare"],
)
@examples
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAé\x00,_ \n", "a" * 8])).map("".join), max_size=4
    )
)
def test_hashes_are_equal_iff_words_are_equal(alphabet, split, texts):
    batch = WordBatch.of([text.encode() for text in texts], alphabet)
    expected = [split(lower(text)) for text in texts]
    assert batch.counts().tolist() == [len(words) for words in expected]
    assert is_same_grouping(batch.hashes.tolist(), sum(expected, []))


@examples
@given(st.lists(st.sampled_from("abc")), st.integers(1, 6), st.integers(1, 7))
def test_rolling_hashes_and_sliding_argmin_match_reference(
    letters, ngram_size, window_size
):
    hashes = rolling_hashes(
        WordBatch.of([" ".join(letters).encode()], WHITESPACE_TRANSLATION).hashes,
        ngram_size,
    )
    assert is_same_grouping(hashes.tolist(), grams(letters, ngram_size))
    expected = [
        start + hashes[start : start + window_size].argmin()
        for start in range(len(hashes) - window_size + 1)
    ]
    assert sliding_argmin(hashes, window_size).tolist() == expected


@examples
@given(st.lists(st.tuples(small, st.integers(1, 5))))
def test_merged_ranges_cover_each_position_once(ranges):
    starts, lengths = np.array(ranges, np.int64).reshape(-1, 2).T
    covered = [
        n
        for start, end in zip(*merge_overlapping_ranges(starts, starts + lengths))
        for n in range(start, end)
    ]
    assert covered == sorted(
        {start + n for start, length in ranges for n in range(length)}
    )


@examples
@given(st.lists(st.tuples(small, small)))
def test_star_contraction_maps_nodes_to_smallest_reachable_node(edges):
    expected = {
        node: root
        for node, root in find_connected_components(range(31), edges).items()
        if node != root
    }
    assert (
        dict(zip(*contract_to_stars(*np.array(edges, np.int64).reshape(-1, 2).T)))
        == expected
    )
