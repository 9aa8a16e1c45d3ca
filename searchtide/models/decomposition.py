"""Decompose each keyword's time series into a smooth trend, yearly seasonality and one-off bursts.

Trend and seasonality are fitted in one penalised regression on the actual dates, a spline plus yearly
harmonics, so gaps and mixed weekly and daily sampling need no imputation. The fit is iteratively
reweighted to downweight points far above it, which keeps a burst from distorting the trend or being
mistaken for seasonality. A series gets a seasonal component or a flexible trend only if the better fit
justifies the extra degrees of freedom, so noise and level shifts are not reported as seasonality. One
case is not identifiable: in two years of data, a level shift after exactly one year is equivalent to
a linear trend plus a yearly sawtooth.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from searchtide.models.padding import SeriesBlock, iter_series_blocks
from searchtide.operators.series import collect_series_arrays
from searchtide.session import register_pickle_by_value

register_pickle_by_value(__name__)

_DECOMPOSITION_SCHEMA = (
    "keyword string, date date, value int, "
    "trend double, seasonal double, burst double, remainder double"
)

_DAYS_PER_YEAR = 365.25
_N_SPLINES = 12
_HARMONICS = np.arange(1, 7)
_N_FITS = 3

# Seasonality is only separable from the trend if this many monthly bins have data in at least two years.
_MIN_REPEATED_SEASONAL_BINS = 6

# Cutoff periods in days: the trend follows slower variation. Seasonal fits require the smooth trend.
_FLEXIBLE_TREND_PERIOD = 90.0
_SMOOTH_TREND_PERIOD = 730.0

# A penalty large enough to force a coefficient to effectively zero.
_PROHIBITIVE_PENALTY = 1e12

# Converts the median absolute deviation of Gaussian noise to its standard deviation.
_MAD_TO_STDDEV = 1.4826


class _FitResult(NamedTuple):
    coefficients: np.ndarray
    excess: np.ndarray
    burst_limit: np.ndarray
    weights: np.ndarray


def decompose_series(
    points: DataFrame, burst_deviations: float = 4.0, min_burst: float = 10.0
) -> DataFrame:
    """Decompose each point's ``value`` into ``trend + seasonal + burst + remainder``.

    ``burst`` is the full residual of a point that exceeds the fit by at least ``min_burst`` and at
    least ``burst_deviations`` robust standard deviations, and 0 elsewhere. ``seasonal`` averages 0
    over a year; it is 0 throughout for a series with no detectable seasonality.
    """
    if min_burst <= 0:
        raise ValueError("min_burst must be positive")
    decompose = partial(
        _decompose_batches, burst_deviations=burst_deviations, min_burst=min_burst
    )
    return collect_series_arrays(points).mapInArrow(decompose, _DECOMPOSITION_SCHEMA)


def _decompose_batches(
    batches: Iterator[pa.RecordBatch], burst_deviations: float, min_burst: float
) -> Iterator[pa.RecordBatch]:
    for block in iter_series_blocks(batches):
        design = _build_design_matrix(block)
        penalties = _build_candidate_penalties(block)
        fit_robustly = partial(
            _fit_reweighted,
            block,
            design,
            burst_deviations=burst_deviations,
            min_burst=min_burst,
        )
        initial_fit = fit_robustly(penalties[0], block.filled.astype(float))
        penalty = _select_penalty(block, design, penalties, initial_fit)
        coefficients, residuals, burst_threshold, _ = fit_robustly(
            penalty, initial_fit.weights
        )

        seasonal_coefficients = coefficients[:, _N_SPLINES:] * (
            penalty[:, -1:, -1:] < _PROHIBITIVE_PENALTY
        )
        seasonal = (design[..., _N_SPLINES:] @ seasonal_coefficients)[..., 0]
        burst = np.where(residuals >= burst_threshold, residuals, 0.0)
        yield pa.record_batch(
            {
                "keyword": block.keywords.take(np.nonzero(block.filled)[0]),
                "date": pa.array(block.days[block.filled], pa.date32()),
                "value": block.values[block.filled].astype(np.int32),
                "trend": (block.values - residuals - seasonal)[block.filled],
                "seasonal": seasonal[block.filled],
                "burst": burst[block.filled],
                "remainder": (residuals - burst)[block.filled],
            }
        )


def _fit_reweighted(
    block: SeriesBlock,
    design: np.ndarray,
    penalty: np.ndarray,
    weights: np.ndarray,
    burst_deviations: float,
    min_burst: float,
) -> _FitResult:
    """Run iteratively reweighted least squares, downweighting points far above the previous fit."""
    for _ in range(_N_FITS):
        weighted = design.transpose(0, 2, 1) * weights[:, None, :]
        coefficients = np.linalg.solve(
            weighted @ design + penalty, weighted @ block.values[..., None]
        )
        residuals = block.values - (design @ coefficients)[..., 0]
        burst_threshold = np.maximum(
            burst_deviations * _robust_stddev(residuals, block), min_burst
        )
        weights = block.filled / (
            1 + np.square(np.square(2 * residuals.clip(min=0) / burst_threshold))
        )
    return _FitResult(coefficients, residuals, burst_threshold, weights)


def _select_penalty(
    block: SeriesBlock,
    design: np.ndarray,
    penalties: np.ndarray,
    initial_fit: _FitResult,
) -> np.ndarray:
    """Select the penalty with the lowest Bayesian information criterion (BIC) for each series."""
    weighted = design.transpose(0, 2, 1) * initial_fit.weights[:, None, :]
    gram = weighted @ design
    inverses = np.linalg.inv(gram + penalties)
    residuals = (
        block.values
        - (design @ (inverses @ (weighted @ block.values[..., None])))[..., 0]
    )
    # Clip bursts so they penalise all candidates equally. The scores' rounding variance (1/12) sets a floor.
    errors = block.filled * np.minimum(residuals, initial_fit.burst_limit)
    variance = (errors**2).sum(axis=2) / block.lengths + 1 / 12
    effective_dof = (inverses * gram).sum(axis=(2, 3))
    bic = block.lengths * np.log(variance) + effective_dof * np.log(block.lengths)
    return penalties[bic.argmin(axis=0), np.arange(len(design))]


def _elapsed_days(block: SeriesBlock) -> np.ndarray:
    return np.where(block.filled, block.days - block.days[:, :1], 0)


def _knot_spacing(elapsed: np.ndarray) -> np.ndarray:
    return np.maximum(elapsed.max(axis=1), _FLEXIBLE_TREND_PERIOD) / (_N_SPLINES - 3)


def _build_design_matrix(block: SeriesBlock) -> np.ndarray:
    """Build each series' design matrix: cubic B-splines over its date range, then the yearly harmonics."""
    elapsed = _elapsed_days(block)
    offsets = np.abs(
        (elapsed / _knot_spacing(elapsed)[:, None])[..., None]
        + 1
        - np.arange(_N_SPLINES)
    )
    outer = (2 - offsets).clip(min=0)
    inner = (1 - offsets).clip(min=0)
    splines = (outer * outer * outer - 4 * inner * inner * inner) / 6
    angles = (
        2 * np.pi / _DAYS_PER_YEAR * np.outer(np.arange(elapsed.max() + 1), _HARMONICS)
    )
    return np.concatenate(
        [splines, np.hstack([np.sin(angles), np.cos(angles)])[elapsed]], axis=2
    )


def _build_candidate_penalties(block: SeriesBlock) -> np.ndarray:
    """Build three penalties per series: seasonal (flexible if coverage is too low), flexible and smooth."""
    elapsed = _elapsed_days(block)
    identity = np.eye(_N_SPLINES, _N_SPLINES + 2 * len(_HARMONICS))
    first_diff = np.diff(identity, 1, axis=0)
    second_diff = np.diff(identity, 2, axis=0)

    def build_penalty(period: float, ridge: np.ndarray) -> np.ndarray:
        smoothing = (
            block.lengths
            / (_N_SPLINES - 3)
            * (period / (2 * np.pi * _knot_spacing(elapsed))) ** 4
        )
        # A small first-difference penalty gives a single-point series a flat trend.
        base_penalty = 1e-4 * (first_diff.T @ first_diff) + np.diag(
            [*np.zeros(_N_SPLINES), *ridge, *ridge]
        )
        return smoothing[:, None, None] * (second_diff.T @ second_diff) + base_penalty

    no_seasonality = np.full(len(_HARMONICS), _PROHIBITIVE_PENALTY)
    flexible = build_penalty(_FLEXIBLE_TREND_PERIOD, no_seasonality)
    smooth = build_penalty(_SMOOTH_TREND_PERIOD, no_seasonality)
    seasonal = build_penalty(_SMOOTH_TREND_PERIOD, 0.1 * _HARMONICS**2)
    return np.stack(
        [
            np.where(
                _has_seasonal_coverage(elapsed)[:, None, None], seasonal, flexible
            ),
            flexible,
            smooth,
        ]
    )


def _has_seasonal_coverage(elapsed: np.ndarray) -> np.ndarray:
    """Check whether each series has enough monthly bins with data in at least two different years."""
    month_bins = (elapsed * 12 / _DAYS_PER_YEAR).astype(int)
    has_data = np.zeros((len(elapsed), month_bins.max() // 12 + 1, 12), bool)
    has_data[np.arange(len(elapsed))[:, None], month_bins // 12, month_bins % 12] = True
    return (has_data.sum(axis=1) >= 2).sum(axis=1) >= _MIN_REPEATED_SEASONAL_BINS


def _robust_stddev(residuals: np.ndarray, block: SeriesBlock) -> np.ndarray:
    """Estimate each series' residual standard deviation from the MAD, so bursts do not inflate it."""
    sorted_abs_residuals = np.sort(
        np.where(block.filled, np.abs(residuals), np.inf), axis=1
    )
    return _MAD_TO_STDDEV * np.take_along_axis(
        sorted_abs_residuals, block.lengths[:, None] // 2, axis=1
    )
