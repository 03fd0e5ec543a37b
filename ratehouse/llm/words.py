"""Vectorized 64-bit hashing of words and n-grams over batches of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

from ratehouse.llm.arrays import lengths_to_offsets, expand_ranges

_SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_SCRAMBLE_1 = 0xBF58476D1CE4E5B9
_SCRAMBLE_2 = 0x94D049BB133111EB
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps every separator to a space."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# The two word-splitting modes. Non-ASCII characters are always treated as word characters.
WHITESPACE_TRANSLATION = _build_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TRANSLATION = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class WordBatch:
    """The words of several texts in flat arrays. Text ``i`` covers the slice ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], translation_table: bytes) -> WordBatch:
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts, ends = edges[::2].copy(), edges[1::2]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            _hash_ranges(data, starts, ends),
            starts.searchsorted(text_starts),
            starts,
            ends,
            text_starts,
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return self.bounds.searchsorted(positions, "right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all ``length``-word windows that fit within a single text."""
        return expand_ranges(
            self.bounds[:-1], np.maximum(self.counts() - length + 1, 0)
        )[1]

    def byte_ranges(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word in a text, relative to that text."""
        word_slice = slice(self.bounds[text_index], self.bounds[text_index + 1])
        return (
            self.byte_starts[word_slice] - self.text_starts[text_index],
            self.byte_ends[word_slice] - self.text_starts[text_index],
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(_SCRAMBLE_1)
    values ^= values >> 27
    values *= np.uint64(_SCRAMBLE_2)
    values ^= values >> 31
    return values


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, next_hashes: np.ndarray
) -> np.ndarray:
    """Combine each n-gram hash with the next element to get the (n + 1)-gram hash."""
    return mix64(ngram_hashes * np.uint64(_GOLDEN) + next_hashes)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute the rolling hash of every ``length``-word window. The cost is independent of ``length``."""
    n_grams = max(len(hashes) - length + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_GOLDEN, len(hashes)), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[length:] - prefix_sums[:n_grams])
        * _powers(pow(_GOLDEN, -1, 1 << 64), n_grams)
    )


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, choosing the leftmost on ties.

    Only the upper 32 bits of each hash are compared, so the lower 32 bits can store its position.
    """
    keys = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        keys = np.minimum(keys[:-step], keys[step:])
        current_size += step
    return (keys & _LOW_32_BITS_MASK).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. ``data`` must have 8 bytes of padding after the last range."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_view[offsets] & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return extend_ngram_hashes(remaining_bytes.view(np.uint64), chunks)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    range_indices, chunk_indices = expand_ranges(
        np.ones(len(long_word_indices), np.int64), (lengths[long_word_indices] - 1) // 8
    )
    word_indices = long_word_indices[range_indices]
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + 8 * chunk_indices,
            lengths[word_indices] - 8 * chunk_indices,
        ),
    )
    return hashes
