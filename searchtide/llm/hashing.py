"""Set membership and MinHash utilities for 64-bit hashes."""

from __future__ import annotations

import math

import numpy as np

from searchtide.llm.words import combine_hashes, mix_hash


class HashSet:
    """A sorted array of hashes with a sparse prefix filter that rejects most non-members in one lookup."""

    def __init__(self, hashes: np.ndarray):
        self._sorted = np.sort(hashes)
        prefix_bits = len(hashes).bit_length() + 4
        self._shift = 64 - prefix_bits
        self._marks = np.zeros(1 << prefix_bits, bool)
        self._marks[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that are in the set, in ascending order."""
        candidates = np.flatnonzero(self._marks[(hashes >> self._shift).view(np.int64)])
        return candidates[
            find_sorted_indices(self._sorted, hashes[candidates]) < len(self._sorted)
        ]


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in ``sorted_array``, or the array's length if the value is absent."""
    if not len(sorted_array):
        return np.zeros(len(values), np.int64)
    indices = np.searchsorted(sorted_array, values)
    return np.where(
        sorted_array.take(indices, mode="clip") == values, indices, len(sorted_array)
    )


def required_trials(p_success: float, miss_probability: float) -> int:
    """Return how many independent trials keep the probability of no success within ``miss_probability``."""
    return (
        1
        if p_success >= 1
        else max(1, math.ceil(math.log(miss_probability) / math.log1p(-p_success)))
    )


def minhash_keys(
    elements: np.ndarray, offsets: np.ndarray, n_keys: int, rows_per_key: int
) -> np.ndarray:
    """Compute ``n_keys`` LSH band keys for each non-empty set starting at ``offsets`` in ``elements``.

    Each key hashes its band index and ``rows_per_key`` MinHash values, so two sets share a given key
    with probability ``jaccard_similarity ** rows_per_key``.
    """
    hashes32 = (mix_hash(elements) >> 32).astype(np.uint32)
    multipliers = (
        mix_hash(np.arange(1, n_keys * rows_per_key + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.array(
        [
            np.minimum.reduceat(hashes32 * multiplier, offsets)
            for multiplier in multipliers
        ]
    )
    keys = np.arange(1, n_keys + 1, dtype=np.uint64)[:, None]
    for row in signatures.reshape(rows_per_key, n_keys, len(offsets)):
        keys = mix_hash(combine_hashes(keys, row))
    return keys.T
