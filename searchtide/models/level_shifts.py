"""Change point detection for sustained level shifts in each keyword's series."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from searchtide.models.padding import SeriesBlock, iter_series_blocks
from searchtide.operators.series import collect_series_arrays
from searchtide.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SEGMENTS_SCHEMA = "keyword string, segment_no int, first_date date, last_date date, n_points int, mean_value double"


def detect_level_shifts(
    points: DataFrame, penalty: float = 2000.0, min_points: int = 8
) -> DataFrame:
    """Segment each series to minimize within-segment squared error plus ``penalty`` per change point.

    A segment has at least ``min_points`` points, unless the whole series has fewer. Dynamic
    programming finds the exact optimum over a keyword's points (at most one per day).
    """
    if min_points < 1:
        raise ValueError("A segment holds at least one point")
    segment_fn = partial(_segment_batches, penalty=penalty, min_points=min_points)
    return collect_series_arrays(points).mapInArrow(segment_fn, _SEGMENTS_SCHEMA)


def _segment_batches(
    batches: Iterator[pa.RecordBatch], penalty: float, min_points: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_series_blocks(batches):
        is_start = _find_segment_starts(block, penalty, min_points)
        days = block.days[block.filled]
        values = block.values[block.filled]
        starts = np.flatnonzero(is_start[block.filled])
        sizes = np.diff(starts, append=len(days))
        yield pa.record_batch(
            {
                "keyword": block.keywords.take(np.nonzero(is_start)[0]),
                "segment_no": is_start.cumsum(axis=1, dtype=np.int32)[is_start],
                "first_date": pa.array(days[starts], pa.date32()),
                "last_date": pa.array(days[starts + sizes - 1], pa.date32()),
                "n_points": sizes.astype(np.int32),
                "mean_value": np.add.reduceat(values, starts) / sizes,
            }
        )


def _find_segment_starts(
    block: SeriesBlock, penalty: float, min_points: int
) -> np.ndarray:
    """Return a boolean mask of the segment starts in each series' optimal segmentation."""
    n_series, width = block.values.shape
    rows = np.arange(n_series)
    # Squared errors are differences of large sums, so use integers to avoid losing precision: int64
    # if the sums fit, as they do for scores, and Python's arbitrary-precision integers otherwise.
    fits_int64 = np.abs(block.values).max() * width < 2**31
    values = np.pad(block.values.astype(np.int64), [(0, 0), (1, 0)]).astype(
        np.int64 if fits_int64 else object
    )
    cumsum = values.cumsum(axis=1)
    cumsum_sq = (values * values).cumsum(axis=1)

    # For the first n points, min_cost[:, n] is the optimal cost and last_start[:, n] the last segment's start.
    min_cost = np.full((n_series, width + 1), np.inf)
    min_cost[:, 0] = 0.0
    last_start = np.zeros((n_series, width + 1), np.int64)
    for end in range(min_points, block.lengths.max() + 1):
        n_starts = end - min_points + 1
        sizes = end - np.arange(n_starts)
        totals = cumsum[:, end, None] - cumsum[:, :n_starts]
        sse = (
            sizes * (cumsum_sq[:, end, None] - cumsum_sq[:, :n_starts])
            - totals * totals
        ) / sizes
        costs = min_cost[:, :n_starts] + sse
        last_start[:, end] = costs.argmin(axis=1)
        min_cost[:, end] = costs[rows, last_start[:, end]] + penalty

    is_start = np.zeros((n_series, width), bool)
    ends = block.lengths
    while ends.any():
        ends = last_start[rows, ends]
        is_start[rows, ends] = True
    return is_start
