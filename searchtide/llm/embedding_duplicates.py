"""Near copies among vectors, by counting collisions of one-dimensional projections.

Unit vectors are projected on many random lines, and each line is sorted. Two vectors collide on a line
if one falls into a window centred on the other (Huang et al., "Query-Aware Locality-Sensitive Hashing",
2015). Close vectors collide on most lines. The count that a pair at the threshold almost surely reaches
follows from the binomial distribution, and only pairs that reach it have their cosine computed.

A window holds a fixed share of all vectors, so counting is done within cells of bounded size. A label
with more vectors is cut by random hyperplanes, several times over, until a close pair almost surely
shares a cell; the pair belongs to the first one that it shares. A cell that stays large is cut into
tiles. Tiles report link counts and a spanning forest, never their pairs.

No hyperplane thins out a crowd of near copies. Vectors within half the threshold angle of one centre are
all linked, though, so such a crowd is only counted, and compared with the vectors outside it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.llm.batches import list_array_to_matrix, broadcast_udf
from searchtide.llm.hashing import required_trials
from searchtide.llm.training import normalize_rows
from searchtide.operators.components import connected_components
from searchtide.operators.joins import join_lookup
from searchtide.workspace import materialize, replace_materialized, temporary_steps

# Centres of crowds are looked for among this many vectors. A crowd that is missed costs time, not links.
_CROWD_SAMPLE = 1024

_CELL = ["space", "cut", "cell"]


@dataclass(frozen=True)
class CollisionCounter:
    """Links vectors whose cosine reaches ``min_cosine``, and misses a link with at most ``miss_probability``.

    A window reaches ``window_sigmas`` standard deviations of a threshold pair's projected gap to each side.
    """

    min_cosine: float = 0.93
    miss_probability: float = 1e-4
    n_projections: int = 48
    window_sigmas: float = 1.6
    cell_rows: int = 1024

    @property
    def half_window(self) -> float:
        return self.window_sigmas * math.sqrt(2 - 2 * self.min_cosine) + 1e-9

    @property
    def min_collisions(self) -> int:
        """The highest count that a threshold pair falls short of with half the miss probability at most."""
        n = self.n_projections
        hit = math.erf(self.window_sigmas / math.sqrt(2))
        at_most = accumulate(
            math.comb(n, k) * hit**k * (1 - hit) ** (n - k) for k in range(n)
        )
        return sum(chance <= self.miss_probability / 2 for chance in at_most)

    def cells(self, vectors: np.ndarray, n_planes: int) -> np.ndarray:
        """Each vector's cell in as many cuts by ``n_planes`` as use up the other half of that probability."""
        same_side = 1 - math.acos(self.min_cosine) / math.pi
        n_cuts = required_trials(same_side**n_planes, self.miss_probability / 2)
        planes = np.random.default_rng(1).standard_normal(
            (vectors.shape[1], n_cuts * n_planes)
        )
        sides = (_rescale_vectors(vectors) @ planes > 0).reshape(
            len(vectors), n_cuts, n_planes
        )
        return sides @ (1 << np.arange(n_planes))

    def surround(self, vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Whether each vector is so near each centre that it links with all others that are."""
        cosines = (
            normalize_rows(_rescale_vectors(vectors))
            @ normalize_rows(_rescale_vectors(centres)).T
        )
        return cosines > math.cos(math.acos(self.min_cosine) / 2) + 1e-9

    def collisions(self, queries: np.ndarray, others: np.ndarray) -> np.ndarray:
        """For each query and other vector, on how many lines the other lies in the query's window."""
        lines = np.random.default_rng(0).standard_normal(
            (self.n_projections, queries.shape[1])
        )
        rank_type = np.min_scalar_type(2 * len(others))
        counts = np.zeros(
            (len(queries), len(others)), np.min_scalar_type(self.n_projections)
        )
        for centres, points in zip(
            lines @ normalize_rows(queries).T, lines @ normalize_rows(others).T
        ):
            order = np.argsort(points)
            ranks = np.argsort(order).astype(rank_type)
            ordered = points[order]
            first = ordered.searchsorted(centres - self.half_window).astype(rank_type)[
                :, None
            ]
            end = ordered.searchsorted(centres + self.half_window, "right").astype(
                rank_type
            )[:, None]
            # Ranks below the window wrap around to large numbers, so one comparison tests both ends.
            counts += (ranks - first < end - first).view(np.uint8)
        return counts

    def links(
        self, queries: np.ndarray, others: np.ndarray, eligible: np.ndarray
    ) -> np.ndarray:
        """Those of the ``eligible`` pairs that collide often enough and whose cosine holds up."""
        queries = _rescale_vectors(queries)
        others = _rescale_vectors(others)
        linked = eligible & (self.collisions(queries, others) >= self.min_collisions)
        rows = linked.any(axis=1)
        columns = linked.any(axis=0)
        left, right = queries[rows], others[columns]
        lengths = np.sqrt(
            np.outer((left * left).sum(axis=1), (right * right).sum(axis=1))
        )
        linked[np.ix_(rows, columns)] &= left @ right.T / lengths >= self.min_cosine
        return linked


def find_embedding_components(
    vectors: DataFrame, counter: CollisionCounter = CollisionCounter()
) -> DataFrame:
    """For each row of ``vec_id``, ``embedding`` and ``label``: ``n_links``, ``component_id`` and ``kept``.

    Only vectors of equal label and length are compared, in double precision. ``n_links`` counts the other
    rows linked directly, copies and repeated rows included. ``component_id`` is the smallest id that links
    lead to, and that vector is kept. A row links with nothing if its id, label or vector is null, or if
    the vector is empty or zero or holds a null or non-finite number. A row with a null id has a null
    component and is kept. Rows that share an id share a component. Other columns are ignored.
    """
    embedding = F.col("embedding")
    largest = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    # NaN sorts above infinity.
    is_finite = (largest < math.inf) & (
        F.size(F.array_compact(embedding)) == F.size(embedding)
    )
    is_usable = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & (largest > 0)
    )
    digest = F.when(
        is_usable, F.unhex(F.md5(F.to_json(F.struct("label", embedding))))
    ).alias("digest")
    rows = vectors.select("vec_id", "label", embedding, digest)

    with temporary_steps() as keep:
        space = F.struct("label", F.size(embedding).alias("width")).alias("space")
        copies = rows.filter(is_usable).groupBy("digest", space, "embedding")
        distinct = materialize(
            copies.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n_copies"))
        )
        distinct = replace_materialized(distinct, _assign_cells(distinct, counter))

        tiles = _tiles(distinct, 2 * counter.cell_rows).groupBy(*_CELL, "row", "column")
        found = "digest binary, vec_id bigint, root bigint, n_links bigint"
        searched = tiles.applyInArrow(lambda tile: _search_tile(tile, counter), found)
        reports = materialize(searched.unionByName(_build_guaranteed_edges(distinct)))
        totals = reports.groupBy("digest").agg(
            F.min("vec_id").alias("root"), F.sum("n_links").alias("n_links")
        )
        counted = materialize(
            join_lookup(rows.select("vec_id", "digest"), totals, ["digest"], "left")
        )

        forest = reports.select("vec_id", "root").unionByName(
            counted.select("vec_id", "root")
        )
        components = connected_components(forest).toDF("vec_id", "component")
        component = F.coalesce("component", "vec_id")
        return keep(
            join_lookup(counted, components, ["vec_id"], "left").select(
                "vec_id",
                F.zeroifnull("n_links").alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Doubles times a power of two: the cosines are the same, and no square overflows."""
    return np.ldexp(
        vectors.astype(float), -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )


def _find_dense_cluster_centres(
    distinct: DataFrame, counter: CollisionCounter
) -> dict[int, np.ndarray]:
    """By the hash of their space, sampled vectors whose crowds would fill a cell; the largest first."""
    sample = (
        distinct.orderBy("digest")
        .limit(_CROWD_SAMPLE)
        .select(F.xxhash64("space"), "embedding")
        .toArrow()
    )
    spaces, centres = sample[0].to_numpy(), {}
    min_sampled = max(2, counter.cell_rows * len(sample) / max(distinct.count(), 1))
    for space in np.unique(spaces).tolist():
        lists = sample["embedding"].filter(spaces == space)
        vectors = list_array_to_matrix(lists, len(lists[0]))
        sizes = counter.surround(vectors, vectors).sum(axis=0)
        if n_crowded := np.count_nonzero(sizes >= min_sampled):
            centres[space] = vectors[np.argsort(-sizes)[:n_crowded]]
    return centres


def _assign_cells(distinct: DataFrame, counter: CollisionCounter) -> DataFrame:
    """Add each vector's ``cells``, and as ``crowd`` the first centre that it surrounds, or -1."""
    centres = _find_dense_cluster_centres(distinct, counter)

    def route(rows: pa.Array) -> pa.Array:
        spaces, embeddings, n_planes = rows.flatten()
        cells = [None] * len(rows)
        crowds = np.full(len(rows), -1)
        for space in spaces.unique().to_pylist():
            places = np.flatnonzero(spaces.to_numpy() == space)
            vectors = list_array_to_matrix(
                embeddings.take(places), len(embeddings[places[0]])
            )
            for place, own in zip(
                places, counter.cells(vectors, n_planes[places[0]].as_py())
            ):
                cells[place] = own
            if space in centres:
                near = counter.surround(vectors, centres[space])
                crowds[places] = np.where(near.any(axis=1), near.argmax(axis=1), -1)
        return pa.StructArray.from_arrays(
            [pa.array(cells, pa.list_(pa.int64())), crowds], ["cells", "crowd"]
        )

    n_planes = F.greatest(
        F.ceil(F.log2(F.count("*") / counter.cell_rows)), F.lit(0)
    ).alias("n_planes")
    sized = join_lookup(
        distinct, materialize(distinct.groupBy("space").agg(n_planes)), ["space"]
    )
    routes = broadcast_udf(
        distinct.sparkSession, route, "cells array<bigint>, crowd bigint"
    )
    routed = sized.withColumn(
        "route", routes(F.struct(F.xxhash64("space"), "embedding", "n_planes"))
    )
    return routed.select(*distinct.columns, "route.*")


def _build_guaranteed_edges(distinct: DataFrame) -> DataFrame:
    """Each vector's links with its own copies and with its crowd, which need no comparison."""
    crowds = distinct.filter("crowd >= 0").groupBy("space", "crowd")
    crowds = crowds.agg(F.min("vec_id").alias("root"), F.sum("n_copies").alias("size"))
    # There are no more crowds than sampled vectors.
    members = distinct.join(F.broadcast(crowds), ["space", "crowd"], "left")
    links = {
        "root": F.coalesce("root", "vec_id"),
        "n_links": F.coalesce("size", "n_copies") - 1,
    }
    return (
        members.withColumns(links)
        .filter("n_links > 0")
        .select("digest", "vec_id", *links)
    )


def _tiles(distinct: DataFrame, block_rows: int) -> DataFrame:
    """Each vector once for each tile that it takes part in, with the cells of the cuts before.

    A tile is a pair of a cell's blocks. Its largest crowd gets the last blocks, which never meet each other.
    """
    placed = distinct.select("*", F.posexplode("cells").alias("cut", "cell"))
    largest = F.max(F.when(F.col("crowd") >= 0, F.struct("count", "crowd")))
    in_largest = F.zeroifnull(largest["count"])
    layouts = (
        placed.groupBy(*_CELL, "crowd")
        .count()
        .groupBy(*_CELL)
        .agg(
            largest["crowd"].alias("largest"),
            F.ceil(in_largest / block_rows).alias("n_last"),
            F.ceil((F.sum("count") - in_largest) / block_rows).alias("n_first"),
        )
    )
    split = join_lookup(
        placed, materialize(layouts.filter("n_first <> 1 OR n_last > 0")), _CELL, "left"
    )

    n_first = F.coalesce("n_first", F.lit(1))
    n_last = F.zeroifnull("n_last")
    is_last = F.col("crowd") == F.col("largest")
    lot = F.xxhash64("digest")
    block = F.when(is_last, n_first + F.pmod(lot, n_last)).otherwise(
        F.pmod(lot, n_first)
    )
    n_partners = F.when(is_last, n_first).otherwise(n_first + n_last)
    return (
        split.withColumns({"block": block, "cells": F.slice("cells", 1, "cut")})
        .withColumn(
            "partner",
            F.explode(F.when(n_partners > 0, F.sequence(F.lit(0), n_partners - 1))),
        )
        .withColumns(
            {
                "row": F.least("block", "partner"),
                "column": F.greatest("block", "partner"),
            }
        )
        .drop("largest", "n_first", "n_last", "partner")
    )


def _search_tile(tile: pa.Table, counter: CollisionCounter) -> pa.Table:
    """The vectors with links in this tile: how many rows they link to, and the root of their tree."""
    vectors = list_array_to_matrix(tile["embedding"], len(tile["embedding"][0]))
    block, copies, crowd = (
        tile[name].to_numpy() for name in ("block", "n_copies", "crowd")
    )
    row = tile["row"][0].as_py()
    column = tile["column"][0].as_py()
    left = np.flatnonzero(block == row)
    right = np.flatnonzero(block == column)

    linked = (
        left[:, None] < right
        if row == column
        else np.ones((len(left), len(right)), bool)
    )
    linked &= (crowd[left, None] != crowd[right]) | (crowd[right] < 0)
    for earlier in list_array_to_matrix(tile["cells"], tile["cut"][0].as_py()).T:
        linked &= earlier[left, None] != earlier[right]
    if linked.any():
        linked = counter.links(vectors[left], vectors[right], linked)

    ends, other_ends = (
        side[places] for side, places in zip((left, right), np.nonzero(linked))
    )
    n_links = np.bincount(
        np.append(ends, other_ends), copies[np.append(other_ends, ends)], len(tile)
    )
    ids = tile["vec_id"].cast(pa.int64())
    roots = ids.take(_find_component_roots(ends, other_ends, len(tile)))
    report = {
        "digest": tile["digest"],
        "vec_id": ids,
        "root": roots,
        "n_links": n_links.astype(np.int64),
    }
    return pa.table(report).filter(n_links > 0)


def _find_component_roots(
    ends: np.ndarray, other_ends: np.ndarray, n_nodes: int
) -> np.ndarray:
    """The first node of each node's component, by hooking roots together and jumping pointers."""
    roots = np.arange(n_nodes)
    while len(ends):
        np.minimum.at(roots, np.maximum(ends, other_ends), np.minimum(ends, other_ends))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        apart = roots[ends] != roots[other_ends]
        ends = roots[ends[apart]]
        other_ends = roots[other_ends[apart]]
    return roots
