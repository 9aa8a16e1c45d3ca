"""Best-fit packing of documents into training sequences, with related documents in separate sequences.

A document is split only if it is longer than a sequence (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Pieces are hash-partitioned into evenly sized shards, which spreads a dominant source or
a large duplicate cluster across all tasks. Each shard is packed independently, longest pieces first.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.llm.batches import map_rows
from searchtide.workspace import materialize


class _Piece(NamedTuple):
    shard: int
    doc_id: Hashable
    first_token: int
    n_tokens: int
    source: Hashable
    cluster: Hashable


class Bins:
    """Open bins sorted by remaining capacity, each with bitmasks of its sources and clusters."""

    def __init__(self, capacity: int):
        self._capacity, self._count = capacity, 0
        self._open: list[tuple[int, int, int, int]] = []
        self._source_bits: dict[Hashable, int] = {}
        self._cluster_bits: dict[Hashable, int] = {}

    def place(self, size: int, source: Hashable, cluster: Hashable) -> tuple[int, int]:
        """Place a piece in the best-fitting conflict-free bin and return the bin index and offset.

        Ties go to the oldest bin.
        """
        source_bit = _get_or_assign_bit(self._source_bits, source)
        cluster_bit = _get_or_assign_bit(self._cluster_bits, cluster)
        for i in range(bisect_left(self._open, (size,)), len(self._open)):
            remaining, bin_index, source_mask, cluster_mask = self._open[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del self._open[i]
                break
        else:
            remaining = self._capacity
            bin_index = self._count
            source_mask = 0
            cluster_mask = 0
            self._count += 1
        if remaining > size:
            insort(
                self._open,
                (
                    remaining - size,
                    bin_index,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
        return bin_index, self._capacity - remaining


def _get_or_assign_bit(bit_positions: dict[Hashable, int], key: Hashable) -> int:
    return 0 if key is None else 1 << bit_positions.setdefault(key, len(bit_positions))


def _sort_by_source_frequency(pieces: list[_Piece]) -> list[_Piece]:
    """Move the most frequent source's pieces to the front, otherwise preserving order.

    That source needs a separate bin per piece. If its short pieces came last, the existing bins would
    already be full.
    """
    source_counts = Counter(
        piece.source for piece in pieces if piece.source is not None
    )
    top_source = max(source_counts, key=source_counts.get, default=None)
    return sorted(pieces, key=lambda piece: piece.source != top_source)


def pack_documents(
    docs: DataFrame, capacity: int = 2048, shard_pieces: int = 4096
) -> DataFrame:
    """Pack rows of ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` into bins of ``capacity`` tokens.

    Returns one row per piece: tokens ``first_token`` to ``first_token + n_tokens`` of ``doc_id`` go in
    ``bin_id`` starting at ``bin_offset``. Every token is placed once, and no bin holds two pieces with the
    same ``source`` or the same duplicate ``cluster``. A null source or cluster never conflicts. A source
    with more pieces than the number of bins otherwise needed therefore lowers packing efficiency.

    A document with a null or zero token count yields one row with 0 tokens and no bin. Duplicate rows and
    null ids are packed like any others. Ties are broken by id, so the layout does not depend on the input
    partitioning. Other columns are ignored.
    """
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("length")
    # Count and then number duplicate rows so that they hash to different shards.
    row_counts = materialize(
        docs.groupBy("doc_id", "source", "cluster", length).agg(
            F.count("*").alias("rows")
        )
    )
    n_pieces = F.greatest(F.ceil(F.col("length") / capacity), F.lit(1))
    n_shards = math.ceil(
        (row_counts.agg(F.sum(n_pieces * F.col("rows"))).first()[0] or 1) / shard_pieces
    )
    start_offsets = F.sequence(F.lit(0), (n_pieces - 1) * capacity, F.lit(capacity))
    pieces = (
        row_counts.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
        .withColumn("first_token", F.explode(start_offsets))
        .select(
            F.pmod(
                F.xxhash64(*row_counts.columns, "row", "first_token"), F.lit(n_shards)
            ).alias("shard"),
            "doc_id",
            "first_token",
            F.least(F.col("length") - F.col("first_token"), F.lit(capacity)).alias(
                "n_tokens"
            ),
            "source",
            "cluster",
        )
    )

    def pack_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_rows in groupby(map(_Piece._make, rows), attrgetter("shard")):
            bins = Bins(capacity)
            for (
                _,
                doc_id,
                first_token,
                size,
                source,
                cluster,
            ) in _sort_by_source_frequency(list(shard_rows)):
                bin_index, offset = (
                    bins.place(size, source, cluster) if size else (None, None)
                )
                bin_id = shard << 32 | bin_index if size else None
                yield doc_id, first_token, size, source, cluster, bin_id, offset

    sort_keys = [
        "shard",
        F.desc("n_tokens"),
        "doc_id",
        "first_token",
        "source",
        "cluster",
    ]
    piece_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in pieces.drop("shard").dtypes
    )
    sorted_pieces = pieces.repartition("shard").sortWithinPartitions(*sort_keys)
    return map_rows(
        sorted_pieces, pack_shards, f"{piece_schema}, bin_id bigint, bin_offset bigint"
    )


def build_packed_sequences(layout: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one row per ``bin_id`` with its ``tokens`` and its pieces' ``doc_ids`` and ``offsets``.

    ``docs`` must have one row of ``tokens`` for each ``doc_id`` in the ``pack_documents`` layout.
    """
    piece_tokens = F.slice("tokens", F.col("first_token") + 1, F.col("n_tokens")).alias(
        "tokens"
    )
    pieces = layout.filter("n_tokens > 0").join(
        docs.select("doc_id", "tokens"), "doc_id"
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("bin_offset", "doc_id", piece_tokens))
    )
    return pieces.groupBy("bin_id").agg(
        F.flatten(sorted_pieces["tokens"]).alias("tokens"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["bin_offset"].alias("offsets"),
    )
