"""Pad series into matrices so that NumPy operations can be vectorized across keywords."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from searchtide.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WIDTH_STEP = 32
_CELLS_PER_BLOCK = 50_000


class SeriesBlock(NamedTuple):
    """Series of similar length, one per row, padded with zeros where ``filled`` is false."""

    keywords: pa.Array
    lengths: np.ndarray
    filled: np.ndarray
    days: np.ndarray
    values: np.ndarray


def iter_series_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[SeriesBlock]:
    """Bucket ``series.collect_series_arrays`` rows by length and yield padded blocks of bounded size."""
    for batch in batches:
        lengths = batch["days"].value_lengths().to_numpy()
        widths = np.ceil(lengths / _WIDTH_STEP).astype(int) * _WIDTH_STEP
        for width in np.unique(widths):
            bucket_indices = np.flatnonzero(widths == width)
            rows_per_block = max(1, _CELLS_PER_BLOCK // width)
            for start in range(0, len(bucket_indices), rows_per_block):
                block_indices = bucket_indices[start : start + rows_per_block]
                rows = batch.take(block_indices)
                mask = np.arange(width) < lengths[block_indices, None]
                days = np.zeros(mask.shape, np.int32)
                values = np.zeros(mask.shape)
                days[mask] = rows["days"].flatten().to_numpy()
                values[mask] = rows["values"].flatten().to_numpy()
                yield SeriesBlock(
                    rows["keyword"], lengths[block_indices], mask, days, values
                )
