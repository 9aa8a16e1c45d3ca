"""A Bloom filter cascade for exact membership tests over a known universe of keys.

The first level holds the members, the second the non-members that pass the first, the third the
members that pass the second, and so on until a level has no false positives (Larisch et al., "CRLite",
2017). A key is a member if it passes an odd number of levels. Spark computes each level's keys and
bit array; only the bit array is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtide.llm.batches import matrix_to_list_array, broadcast_udf
from searchtide.llm.words import combine_hashes, hash_texts, mix_hash
from searchtide.workspace import materialize, temporary_steps

_KEY_BATCH_SIZE = 1 << 16


def _hashes(keys: pa.Array, depth: int) -> np.ndarray:
    """Hash keys with a per-level seed, so that no two keys collide at every level."""
    return hash_texts(
        keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False), seed=depth
    )


def _bit_positions(hashes: np.ndarray, probe: int, n_words: int) -> np.ndarray:
    return (mix_hash(combine_hashes(hashes, probe)) % (64 * n_words)).view(np.int64)


@dataclass(frozen=True)
class BloomFilter:
    depth: int
    n_probes: int
    words: np.ndarray

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test membership. Each probe rejects half the remaining non-members, so they average two probes."""
        matches = np.zeros(len(keys), bool)
        for offset in range(0, len(keys), _KEY_BATCH_SIZE):
            hashes = _hashes(keys.slice(offset, _KEY_BATCH_SIZE), self.depth)
            candidates = np.arange(len(hashes))
            for probe in range(self.n_probes):
                bits = _bit_positions(hashes[candidates], probe, len(self.words))
                candidates = candidates[self.words[bits >> 6] >> (bits & 63) & 1 == 1]
            matches[offset + candidates] = True
        return matches


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.contains(keys.take(candidates))]
            is_member[candidates] = level.depth % 2 == 0
        return is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, first_level_probes: int
) -> BloomCascade:
    """Build a cascade that separates each distinct ``key`` in ``members`` from the rest of ``universe``.

    ``universe`` has a ``keys`` array column, which may contain duplicates. It is scanned once, and only
    the fraction that passes the first level (about ``2 ** -first_level_probes``) is shuffled.
    """
    levels, included, excluded = [], members, universe
    with temporary_steps():
        while n_keys := included.count():
            level = _build_filter(
                included, n_keys, len(levels), 4 if levels else first_level_probes
            )
            matching_keys = make_membership_filter_udf(
                members.sparkSession, level.contains
            )(F.col("keys"))
            false_positives = excluded.select(F.explode(matching_keys).alias("key"))
            false_positives = materialize(
                false_positives
                if levels
                else false_positives.distinct().subtract(members)
            )
            included, excluded = false_positives, included.select(
                F.array("key").alias("keys")
            )
            levels.append(level)
    return BloomCascade(tuple(levels))


def _build_filter(
    keys: DataFrame, n_keys: int, depth: int, n_probes: int
) -> BloomFilter:
    """Build a Bloom filter on the ``key`` column with a false positive rate of about ``2 ** -n_probes``."""
    n_words = math.ceil(n_keys * n_probes / math.log(2) / 64)

    def compute_probe_bits(keys: pa.Array) -> pa.Array:
        hashes = _hashes(keys, depth)
        return matrix_to_list_array(
            np.column_stack(
                [_bit_positions(hashes, probe, n_words) for probe in range(n_probes)]
            )
        )

    bits = keys.select(
        F.explode(F.arrow_udf(compute_probe_bits, "array<bigint>")("key")).alias("bit")
    )
    nonzero_words = bits.groupBy(F.shiftright("bit", 6)).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit % 64))"))
    )
    indices, values = (column.to_numpy() for column in nonzero_words.toArrow().columns)
    words = np.zeros(n_words, np.int64)
    words[indices] = values
    return BloomFilter(depth, n_probes, words)


def make_membership_filter_udf(
    spark: SparkSession, contains: Callable[[pa.Array], np.ndarray]
) -> Callable[[Column], Column]:
    """Create a UDF that filters an array of keys by membership. Arrays and keys must be non-null."""

    def filter_members(lists: pa.Array) -> pa.Array:
        keys = lists.flatten()
        offsets = lists.offsets.to_numpy()
        member_indices = np.flatnonzero(contains(keys))
        return pa.ListArray.from_arrays(
            member_indices.searchsorted(offsets - offsets[0]), keys.take(member_indices)
        )

    return broadcast_udf(spark, filter_members, "array<string>")
