"""Near-duplicate text detection using MinHash LSH with tensored banding.

Each text gets two small collections of half-keys, and every pair of one half-key from each is the key
of a hash table. So ``m * m`` tables require the MinHash values of only ``2 * m`` half-keys (Andoni and
Indyk, 2006; Christiani, 2019). Texts that share a bucket are candidates, and every edge is verified on
the full shingle sets.

A skewed bucket may hold a large share of the corpus, so its pairs are never fully enumerated:

1. Texts with identical shingle sets are deduplicated.
2. A bucket's members are verified against its smallest id, the pivot, and the resulting edges form
   connected components. A cluster of near duplicates collides in many tables, so all buckets with the
   same pivot are merged into one group. A group within a single component needs no more comparisons.
3. In other groups, members outside the largest component are joined to the remaining members in tiles
   of bounded size. A lossless bitmap filter (Sandes et al., 2017) prunes pairs before verification.
   A long text would saturate a fixed-size bitmap, so it also has a fine bitmap that scales with its set.

Every similar pair that shares a bucket therefore ends up in the same component.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtide.llm.batches import matrix_to_list_array, utf8, add_text_metrics
from searchtide.llm.hashing import minhash_keys, required_trials
from searchtide.llm.words import NON_SPACE, Words
from searchtide.operators.components import connected_components
from searchtide.operators.joins import (
    broadcast_if_small,
    join_lookup,
    disable_broadcast,
)
from searchtide.workspace import materialize, temporary_steps

_BITMAP_BITS = 1024
_MIN_BITS_PER_SHINGLE = 2
_SKETCH = (
    "n_shingles bigint, digest binary, half_keys array<bigint>, "
    "bitmap array<bigint>, fine_bitmap array<bigint>"
)
_OUTLINE = ("n_shingles", "bitmap", "fine_bitmap")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings for near-duplicate detection.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its distinct
    n-grams of ``shingle_words`` words, or a single shingle if it has fewer words. Texts match if the
    Jaccard similarity of their sets is at least ``threshold``. A pair exactly at the threshold shares no
    bucket with probability at most ``miss_probability``; more similar pairs are missed far less often.
    Increasing ``rows_per_half_key`` reduces random collisions but requires more tables.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    rows_per_half_key: int = 4
    miss_probability: float = 1e-4

    @property
    def collection_size(self) -> int:
        """Number of half-keys per collection. A pair must match in both collections to share a bucket."""
        return required_trials(
            self.threshold**self.rows_per_half_key, self.miss_probability / 2
        )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def sketch(self, texts: list[bytes]) -> tuple:
        """Compute each text's shingle count, shingle set digest, half-keys and parity bitmaps."""
        hashes, text_indices = self._hashed_sets(texts)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        sizes = np.diff(offsets)
        digests = [
            (
                hashlib.blake2b(hashes[start:end], digest_size=16).digest()
                if end > start
                else None
            )
            for start, end in pairwise(offsets)
        ]
        keys = np.zeros((len(texts), 2 * self.collection_size), np.uint64)
        keys[sizes > 0] = minhash_keys(
            hashes, offsets[:-1][sizes > 0], keys.shape[1], self.rows_per_half_key
        )
        # The lowest bit of a half-key identifies its collection.
        half_keys = keys.view(np.int64) << 1 | np.arange(keys.shape[1]) % 2
        bitmaps = _build_parity_bitmaps(
            hashes, text_indices, np.full(len(texts), _BITMAP_BITS)
        )
        n_bits = 1 << np.ceil(
            np.log2(np.maximum(_MIN_BITS_PER_SHINGLE * sizes, 1))
        ).astype(np.int64)
        is_long = n_bits > _BITMAP_BITS
        fine_bitmaps = _build_parity_bitmaps(
            hashes[is_long[text_indices]],
            text_indices[is_long[text_indices]],
            n_bits * is_long,
        )
        return sizes, digests, matrix_to_list_array(half_keys), bitmaps, fine_bitmaps

    def _hashed_sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes, concatenated, and their text indices."""
        words = Words.of(texts, NON_SPACE)
        text_indices = words.owners()
        is_complete = (
            words.remaining()
            >= np.minimum(words.counts(), self.shingle_words)[text_indices]
        )
        hashes = words.runs(self.shingle_words)[is_complete]
        text_indices = text_indices[is_complete]
        for start, end in pairwise(
            np.searchsorted(text_indices, np.arange(len(texts) + 1))
        ):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return hashes[is_first], text_indices[is_first]


def find_near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    tile_rows: int = 2000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts are
    never truncated. A null or blank text matches nothing. Rows that share an id are treated as one
    document, which can match on any of their texts. A row with a null id matches nothing, has a null
    component and is kept. Other columns are ignored. ``tile_rows`` controls task size and does not
    affect the result.
    """
    texts = docs.select("doc_id", F.col(text).alias("text"))
    with temporary_steps() as keep:
        sketches = materialize(
            add_text_metrics(texts, "text", similarity.sketch, _SKETCH).drop("text")
        )
        sketch_aggs = [F.first(name).alias(name) for name in ("half_keys", *_OUTLINE)]
        by_digest = sketches.dropna().groupBy("digest")
        unique_sketches = materialize(
            by_digest.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
        )

        members = materialize(_assign_bucket_pivots(unique_sketches))
        candidate_ids = broadcast_if_small(
            materialize(members.select("doc_id").distinct())
        )
        candidate_texts = materialize(texts.join(candidate_ids, "doc_id", "left_semi"))

        pivot_pairs = members.select("doc_id", F.col("pivot").alias("other"))
        components = connected_components(
            _verified(pivot_pairs, candidate_texts, similarity)
        )
        cross_component_pairs = _find_cross_component_candidates(
            _add_component_ids(members, components),
            unique_sketches,
            similarity,
            tile_rows,
        )
        edges = components.toDF("doc_id", "other").unionByName(
            _verified(cross_component_pairs, candidate_texts, similarity)
        )
        digest_matches = join_lookup(
            sketches,
            unique_sketches.select("digest", F.col("doc_id").alias("other")),
            ["digest"],
        )
        components = connected_components(
            edges.unionByName(digest_matches.select("doc_id", "other"))
        )

        result = _add_component_ids(sketches.select("doc_id", "n_shingles"), components)
        return keep(
            result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_components`` keeps, with all columns unchanged.

    Rows that share a kept id are deduplicated to the one whose JSON serialisation sorts first. All rows
    with a null id are kept.
    """
    with temporary_steps() as keep:
        id_counts = (
            find_near_duplicate_components(docs, similarity, text)
            .dropna()
            .groupBy("doc_id", "kept")
            .count()
        )
        duplicates = keep(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_by_id = docs.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        ).groupBy("doc_id")
        first_row = F.min_by(F.struct("*"), F.to_json(F.struct("*")))
        deduplicated = deduplicated.unionByName(
            repeated_by_id.agg(first_row.alias("row")).select("row.*")
        )
    return deduplicated.select(
        [f"`{name.replace('`', '``')}`" for name in docs.columns]
    )


def _build_parity_bitmaps(
    hashes: np.ndarray, text_indices: np.ndarray, n_bits: np.ndarray
) -> pa.Array:
    """Build a bitmap of ``n_bits`` per text, where a bit is set if an odd number of hashes map to it."""
    offsets = np.append(0, np.cumsum(n_bits))
    bit_indices = (
        offsets[text_indices] + (hashes >> 32).view(np.int64) % n_bits[text_indices]
    )
    parities = np.bincount(bit_indices, minlength=offsets[-1]).astype(np.uint8) & 1
    return pa.ListArray.from_arrays(
        (offsets // 64).astype(np.int32), np.packbits(parities).view(np.int64)
    )


def _assign_bucket_pivots(sketches: DataFrame) -> DataFrame:
    """Return distinct (``pivot``, ``doc_id``) pairs for all shared buckets, including self-pairs.

    A half-key unique to one text cannot be part of a shared key, so it is dropped before keys are built.
    Half-keys that occur in exactly the same texts would yield identical buckets, so they are deduplicated.
    """
    half_keys = sketches.select("doc_id", F.explode("half_keys").alias("half"))
    doc_set_hash = F.bit_xor(F.xxhash64("doc_id")).alias("holders")
    shared_half_keys = (
        half_keys.groupBy("half")
        .agg(doc_set_hash, F.count("*").alias("size"))
        .filter("size > 1")
    )
    collection_aggs = [
        F.collect_set(
            F.when(F.col("half").bitwiseAND(1) == side, F.col("holders"))
        ).alias(name)
        for side, name in enumerate(("lefts", "rights"))
    ]
    doc_collections = (
        join_lookup(half_keys, shared_half_keys, ["half"])
        .groupBy("doc_id")
        .agg(*collection_aggs)
    )
    bucket_keys = (
        materialize(
            doc_collections.filter((F.size("lefts") > 0) & (F.size("rights") > 0))
        )
        .select("doc_id", "rights", F.explode("lefts").alias("left"))
        .select("doc_id", "left", F.explode("rights").alias("right"))
        .select(F.xxhash64("left", "right").alias("bucket"), "doc_id")
    )
    buckets = bucket_keys.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    members = join_lookup(
        disable_broadcast(bucket_keys), buckets.filter("size > 1"), ["bucket"]
    )
    return members.select("pivot", "doc_id").distinct()


def _add_component_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = join_lookup(
        df, components.toDF("doc_id", "component_id"), ["doc_id"], "left"
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct (``doc_id``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""

    def are_similar(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(4)(similarity.shingles)
        threshold = similarity.exact_threshold
        matches = []
        for text, other_text in zip(texts, other_texts):
            left = get_shingles(text.as_py() or b"")
            right = get_shingles(other_text.as_py() or b"")
            overlap = len(left & right)
            matches.append(
                overlap > 0
                and overlap >= threshold * (len(left) + len(right) - overlap)
            )
        return pa.array(matches, pa.bool_())

    pairs = pairs.filter(F.col("doc_id") != F.col("other")).distinct()
    pairs = pairs.join(texts.toDF("other", "other_text"), "other").join(texts, "doc_id")
    is_similar = F.arrow_udf(are_similar, "boolean")(utf8("text"), utf8("other_text"))
    return pairs.filter(is_similar).select("doc_id", "other")


def _find_cross_component_candidates(
    members: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    tile_rows: int,
) -> DataFrame:
    """Return pairs that share a pivot, belong to different components and pass the bitmap filter."""
    component_sizes = members.groupBy("pivot", "component_id").count()
    pivot_groups = component_sizes.groupBy("pivot").agg(
        F.max(F.struct("count", "component_id"))["component_id"].alias("main"),
        F.ceil(F.sum("count") / tile_rows).alias("n_columns"),
        F.ceil((F.sum("count") - F.max("count")) / tile_rows).alias("n_rows"),
    )
    unresolved = materialize(
        join_lookup(members, pivot_groups.filter("n_rows > 0"), ["pivot"])
    )
    unresolved = disable_broadcast(
        unresolved.join(sketches.select("doc_id", *_OUTLINE), "doc_id")
    )
    unresolved = unresolved.withColumn(
        "is_stray", F.col("component_id") != F.col("main")
    )

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str, alias: str
    ) -> DataFrame:
        return df.select(
            "pivot",
            F.pmod(F.xxhash64("doc_id"), F.col(f"n_{hashed_axis}s")).alias(hashed_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replicated_axis}s") - 1)).alias(
                replicated_axis
            ),
            F.struct("doc_id", "component_id", "is_stray", *_OUTLINE).alias(alias),
        )

    left, right = F.col("stray"), F.col("member")
    return (
        assign_tiles(unresolved.filter("is_stray"), "row", "column", "stray")
        .join(
            assign_tiles(unresolved, "column", "row", "member"),
            ["pivot", "row", "column"],
        )
        .filter(~right.is_stray | (left.component_id < right.component_id))
        .filter(_may_be_similar(left, right, similarity.exact_threshold))
        .select(left.doc_id.alias("doc_id"), right.doc_id.alias("other"))
    )


def _may_be_similar(left: Column, right: Column, threshold: Fraction) -> Column:
    """Prefilter pairs using bitmap Hamming distance, a lower bound on the symmetric difference size."""
    coarse_distance = sum(
        F.bit_count(left.bitmap[i].bitwiseXOR(right.bitmap[i]))
        for i in range(_BITMAP_BITS // 64)
    )
    numerator, denominator = threshold.as_integer_ratio()

    def is_within_bound(distance: Column) -> Column:
        return distance * (denominator + numerator) <= (
            left.n_shingles + right.n_shingles
        ) * (denominator - numerator)

    passes_coarse_filter = is_within_bound(
        F.greatest(coarse_distance, F.abs(left.n_shingles - right.n_shingles))
    )
    return passes_coarse_filter & is_within_bound(
        _hamming_distance(left.fine_bitmap, right.fine_bitmap)
    )


def _hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fine bitmaps.

    A bitmap twice as long as the other is XOR-folded to match. Other length mismatches give no lower
    bound and return 0.
    """

    def xor(first: Column, second: Column) -> Column:
        return F.zip_with(first, second, lambda x, y: x.bitwiseXOR(y))

    def xor_fold(bitmap: Column, half_size: Column) -> Column:
        return xor(
            F.slice(bitmap, 1, half_size), F.slice(bitmap, half_size + 1, half_size)
        )

    n_left, n_right = F.size(left), F.size(right)
    diff_bitmap = (
        F.when(n_left == n_right, xor(left, right))
        .when(n_left == 2 * n_right, xor(xor_fold(left, n_right), right))
        .when(n_right == 2 * n_left, xor(left, xor_fold(right, n_left)))
    )
    return F.zeroifnull(
        F.aggregate(
            diff_bitmap, F.lit(0).cast("long"), lambda acc, x: acc + F.bit_count(x)
        )
    )
