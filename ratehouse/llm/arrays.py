"""NumPy helpers for ragged arrays: many short sequences stored in one flat array."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence in the flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and positions, with one entry per position."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def merge_overlapping_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open ranges and merge those that overlap. Adjacent ranges are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] >= running_max_end[:-1]
    return starts[is_new_range], running_max_end[np.roll(is_new_range, -1)]


def split_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Return consecutive slices that each total about ``target_weight``. An oversized item is never split."""
    starts = run_starts(lengths_to_offsets(weights)[:-1] // target_weight).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(weights)])]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Like ``to_list_array``, but store each row as raw bytes, which Spark transfers without decoding."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def unpack_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a column built by ``pack_binary_array``."""
    rows = column.to_pylist()
    values = np.frombuffer(b"".join(rows), dtype)
    return lengths_to_offsets([len(row) for row in rows]) // values.itemsize, values
