"""Batch short time series so that model fitting is vectorised across them in a single loop over time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def iter_padded_batches(
    series: pd.Series, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``batch_size`` arrays at a time as the columns of a zero-padded matrix, with its validity mask."""
    for start in range(0, len(series), batch_size):
        arrays = series.iloc[start : start + batch_size].to_list()
        lengths = np.array([len(array) for array in arrays])
        mask = np.arange(lengths.max())[:, None] < lengths
        values = np.zeros(mask.shape)
        values.T[mask.T] = np.concatenate(arrays)
        yield values, mask
