import math

import numpy as np
import pytest

from searchtide.llm import embedding_duplicates, queries
from searchtide.llm.embedding_duplicates import (
    CollisionCounter,
    find_embedding_components,
)
from searchtide.llm.training import normalize_rows
from tests.llm.support import reference_connected_components, with_clashing_columns
from tests.support import assert_rows, make_df, read_input_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_duplicates(vectors, labels):
    adjacency = (
        normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93
    ) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def test_lsh_accepts_pairs_at_threshold_and_rejects_unrelated_pairs():
    counter = CollisionCounter()
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    similar_vectors = 0.93 * vectors + math.sqrt(1 - 0.93**2) * orthogonal
    is_candidate = (
        counter.collisions(vectors, similar_vectors) >= counter.min_collisions
    )
    in_same_cell = (
        counter.cells(vectors, 10) == counter.cells(similar_vectors, 10)
    ).any(axis=1)
    assert (is_candidate.diagonal() & in_same_cell).mean() >= 0.999
    assert is_candidate.mean() < 0.001


@pytest.mark.parametrize("cell_rows", [1024, 40], ids=["one cell", "cells and tiles"])
def test_components_match_brute_force(spark, many_tasks, cell_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 24))[np.maximum(rng.integers(-30, 60, 900), 0)]
    vectors = (
        centroids
        + rng.normal(size=(900, 24)) * rng.choice([0, 0.05, 0.1, 0.2, 0.3], (900, 1))
    ) * 3
    labels = rng.integers(0, 2, 900)
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, zip(range(900), vectors.tolist(), labels.tolist())
    )
    components_df = find_embedding_components(
        vectors_df, CollisionCounter(cell_rows=cell_rows)
    )
    assert_rows(components_df, brute_force_duplicates(vectors, labels))


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(3000, 24))
    vectors[100:] = vectors[0] + 0.02 * vectors[100:]
    tile_counts = []
    make_tiles = embedding_duplicates._tiles

    def tiles_spy(*args):
        tiles = make_tiles(*args)
        tile_counts.extend(
            row[2]
            for row in tiles.filter("vec_id >= 100")
            .groupBy("vec_id", "cut")
            .count()
            .collect()
        )
        return tiles

    monkeypatch.setattr(embedding_duplicates, "_tiles", tiles_spy)
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())],
    )
    components_df = find_embedding_components(
        vectors_df, CollisionCounter(cell_rows=100)
    )
    assert_rows(
        components_df.groupBy("n_links", "kept").count(),
        [(0, True, 99), (2900, True, 1), (2900, False, 2900)],
    )
    assert max(tile_counts) == 1


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (None, 0, None, True)
    ]
    rows += [(None, [1.0, 1.0], 1), (1, [1e300, 1e300], 1), (2, [1e-300, 1e-300], 1)]
    rows += [(3, [1.0, 1.1], 1)] * 2
    expected += [(1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False), (3, 3, 1, False)]
    assert_rows(
        find_embedding_components(
            with_clashing_columns(make_df(spark, VECTORS_SCHEMA, rows), "digest")
        ),
        expected,
    )
    assert find_embedding_components(make_df(spark, VECTORS_SCHEMA, [])).collect() == []


def test_query_matches_brute_force_on_stored_vectors(spark, small_dir):
    rows = sorted(
        read_input_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    assert_rows(
        queries.near_duplicate_embeddings(spark, small_dir),
        brute_force_duplicates(vectors, labels),
    )
