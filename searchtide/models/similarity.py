"""Find keywords with similar profiles using approximate nearest neighbor search.

Once profiles are centered and scaled to unit length, their correlation is a dot product. Sorting by
a random-hyperplane locality-sensitive hash (LSH) puts similar profiles near each other (Charikar,
"Similarity Estimation Techniques from Rounding Algorithms", 2002). Each keyword is compared only
with nearby rows in several such sort orders. The work per keyword is constant, even when a third of
all keywords have identical profiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtide.operators.matrices import MONTH_COLUMNS
from searchtide.operators.ordering import add_row_numbers
from searchtide.session import register_pickle_by_value
from searchtide.workspace import materialize

register_pickle_by_value(__name__)

_N_MONTHS = len(MONTH_COLUMNS)
_ROTATIONS_PER_ORDER = 3
_WINDOWS_PER_RUN = 32
_MATCHES_SCHEMA = "keyword string, neighbor string, correlation double"


def find_similar_keywords(
    profiles: DataFrame, k: int = 5, n_orders: int = 6, reach: int = 192, seed: int = 0
) -> DataFrame:
    """Find the approximate top ``k`` most correlated neighbors of each non-constant monthly profile.

    Correlations are exact; only neighbor selection is approximate. To improve recall, increase
    ``n_orders`` or ``reach``, the search radius in rows within each sort order.
    """
    if not 1 <= k <= reach or n_orders < 1:
        raise ValueError(
            "k must be from 1 to reach, and there must be at least one order"
        )
    hashed = materialize(
        profiles.filter(F.least(*MONTH_COLUMNS) < F.greatest(*MONTH_COLUMNS))
    ).mapInArrow(
        partial(
            _compute_lsh_sort_keys, hyperplanes=_generate_hyperplanes(n_orders, seed)
        ),
        "order_no int, code bigint, " + profiles.schema.toDDL(),
    )
    numbered = add_row_numbers(
        hashed,
        "place",
        ["order_no", "code", F.xxhash64("keyword", "order_no"), "keyword"],
    )
    # Replicate rows near a run boundary into the adjacent run so that neighbors across it are not missed.
    run_ids = [
        F.floor((F.col("place") + offset) / (_WINDOWS_PER_RUN * reach))
        for offset in (0, -reach, reach)
    ]
    matches = (
        numbered.withColumn("run", F.explode(F.array_distinct(F.array(*run_ids))))
        .withColumn("is_own", F.col("run") == run_ids[0])
        .groupBy("order_no", "run")
        .applyInArrow(
            lambda run: _find_top_neighbors_in_run(run, k, reach), _MATCHES_SCHEMA
        )
    )
    rank_window = Window.partitionBy("keyword").orderBy(
        F.desc("correlation"), "neighbor"
    )
    return (
        matches.repartition("keyword")
        .groupBy("keyword", "neighbor")
        .agg(F.max("correlation").alias("correlation"))
        .select(
            "keyword",
            F.row_number().over(rank_window).alias("rank"),
            "neighbor",
            "correlation",
        )
        .filter(F.col("rank") <= k)
    )


def _generate_hyperplanes(n_orders: int, seed: int) -> list[np.ndarray]:
    """Generate random orthogonal bases of the centered profile space for each sort order."""
    rng = np.random.default_rng(seed)
    samples = rng.normal(
        size=(n_orders, _ROTATIONS_PER_ORDER, _N_MONTHS, _N_MONTHS - 1)
    )
    bases, _ = np.linalg.qr(samples - samples.mean(axis=2, keepdims=True))
    return [np.hstack(rotations) for rotations in bases]


def _normalize_profiles(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    means = np.column_stack([rows[name].to_numpy() for name in MONTH_COLUMNS])
    centered = means - means.mean(axis=1, keepdims=True)
    return centered / np.linalg.norm(centered, axis=1, keepdims=True)


def _compute_lsh_sort_keys(
    batches: Iterator[pa.RecordBatch], hyperplanes: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        profiles = _normalize_profiles(batch)
        for order_no, normals in enumerate(hyperplanes):
            hashes = (profiles @ normals > 0) @ (
                1 << np.arange(normals.shape[1], dtype=np.int64)
            )
            columns = [np.full(len(hashes), order_no, np.int32), hashes, *batch.columns]
            yield pa.record_batch(columns, ["order_no", "code", *batch.schema.names])


def _find_top_neighbors_in_run(run: pa.Table, k: int, reach: int) -> pa.Table:
    run, k = run.sort_by("place"), min(k, len(run) - 1)
    profiles = _normalize_profiles(run)
    neighbors = np.empty((len(profiles), k), np.int64)
    for start in range(0, len(profiles), reach):
        candidate_start = max(0, start - reach)
        scores = (
            profiles[start : start + reach]
            @ profiles[candidate_start : start + 2 * reach].T
        )
        query_indices = np.arange(len(scores))
        scores[query_indices, query_indices + start - candidate_start] = -np.inf
        neighbors[start : start + reach] = (
            candidate_start + np.argpartition(-scores, k)[:, :k]
        )

    query_indices = np.flatnonzero(run["is_own"])
    query_rows = np.repeat(query_indices, k)
    neighbor_rows = neighbors[query_indices].ravel()
    return pa.table(
        {
            "keyword": run["keyword"].take(query_rows),
            "neighbor": run["keyword"].take(neighbor_rows),
            "correlation": (profiles[query_rows] * profiles[neighbor_rows])
            .sum(axis=1)
            .clip(-1, 1),
        }
    )
