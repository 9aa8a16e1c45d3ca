"""Detect benchmark contamination in training texts and remove the matching spans or documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased. The hashes
of all benchmark n-grams are broadcast, every n-gram of every text is looked up, and each match is
verified against the words to rule out hash collisions. The corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtide.llm.batches import unique_column_name, utf8, add_text_metrics
from searchtide.llm.hashing import HashSet
from searchtide.llm.words import ALPHANUMERIC, Words
from searchtide.operators.ordering import add_running_totals
from searchtide.workspace import materialize, replace_materialized

WINDOW = 10
MAX_INDEX_BYTES = 8 << 20

_SPANS_SCHEMA = "array<struct<first_word: bigint, end_word: bigint, first_byte: int, end_byte: int>>"


class WindowIndex:
    """An index of benchmark n-grams, sorted by hash, that keeps the items' words to verify matches."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].to_pylist()
        self._words = words = Words.of(items["text"].to_pylist(), ALPHANUMERIC)
        self._widths = np.minimum(words.counts(), window)
        starts = np.flatnonzero(words.remaining() >= self._widths[words.owners()])
        hashes = words.runs(window)[starts]
        order = np.argsort(hashes)
        self._firsts = starts[order]
        self._hashes = hashes[order]
        self._set = HashSet(hashes)

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, list, list]:
        """Return the word count, matched spans and matching benchmark item ids for each text."""
        words = Words.of(texts, ALPHANUMERIC)
        intervals_by_text = defaultdict(list)
        item_ids = defaultdict(set)
        for start, end, matched_ids in sorted(
            self._hits(words), key=lambda hit: hit[:2]
        ):
            text_index = int(np.searchsorted(words.bounds, start, "right")) - 1
            item_ids[text_index] |= matched_ids
            intervals = intervals_by_text[text_index]
            if intervals and start <= intervals[-1][1]:
                intervals[-1][1] = max(intervals[-1][1], end)
            else:
                intervals.append([start, end])
        spans = [
            [
                (
                    start - word_base,
                    end - word_base,
                    words.starts[start] - byte_base,
                    words.ends[end - 1] - byte_base,
                )
                for start, end in intervals_by_text[text_index]
            ]
            for text_index, (word_base, byte_base) in enumerate(
                zip(words.bounds[:-1], words.text_starts)
            )
        ]
        return (
            words.counts(),
            spans,
            [list(item_ids[text_index]) for text_index in range(len(texts))],
        )

    def _hits(self, words: Words) -> Iterator[tuple[int, int, set]]:
        remaining, ids_by_phrase = words.remaining(), {}
        for width in np.unique(self._widths[self._widths > 0]).tolist():
            hashes = words.runs(width)
            candidates = self._set.find(hashes)
            for start in candidates[remaining[candidates] >= width].tolist():
                phrase = words.phrase(start, width)
                if phrase not in ids_by_phrase:
                    ids_by_phrase[phrase] = self._items_with(phrase, hashes[start])
                if ids_by_phrase[phrase]:
                    yield start, start + width, ids_by_phrase[phrase]

    def _items_with(self, phrase: bytes, key: np.uint64) -> set:
        starts = self._firsts[
            self._hashes.searchsorted(key) : self._hashes.searchsorted(key, "right")
        ]
        item_indices = self._words.bounds.searchsorted(starts, "right") - 1
        return {
            self._item_ids[item_index]
            for start, item_index in zip(starts, item_indices)
            if self._words.phrase(start, self._widths[item_index]) == phrase
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text_col: str = "text",
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids``; other columns pass through.

    ``benchmark`` has ``item_id`` and ``text``. An n-gram is ``window`` consecutive words of an item, or
    the whole item if it is shorter. ``n_hit`` counts the words covered by a matching n-gram. ``hit_spans``
    are the maximal runs of those words, as zero-based, end-exclusive word and UTF-8 byte offsets.

    Null or empty texts have no words, and items without words have no n-grams. Rows sharing an item id
    (even null) are one item. Duplicate documents are each reported. Existing columns with the output names
    are replaced. A benchmark larger than ``max_index_bytes`` is broadcast in shards, with one pass each.
    """
    annotated, matches_col = _annotate_contamination(
        docs, benchmark, window, text_col, max_index_bytes
    )
    spans = F.col(matches_col)["spans"]
    lengths = F.transform(spans, lambda span: span.end_word - span.first_word)
    output_columns = {
        "n_words": F.col(matches_col)["n_words"],
        "n_hit": F.aggregate(
            lengths, F.lit(0).cast("long"), lambda total, length: total + length
        ),
        "hit_spans": spans,
        "item_ids": F.sort_array(F.col(matches_col)["item_ids"]),
    }
    return annotated.withColumns(output_columns).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text_col: str = "text",
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no matches, with all columns unchanged."""
    annotated, matches_col = _annotate_contamination(
        docs, benchmark, window, text_col, max_index_bytes
    )
    return annotated.filter(F.size(F.col(matches_col)["spans"]) == 0).drop(matches_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text_col: str = "text",
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from each text, keeping all rows.

    Null texts stay null. New n-grams formed by removing a span are not rescanned.
    """
    annotated, matches_col = _annotate_contamination(
        docs, benchmark, window, text_col, max_index_bytes
    )
    spans = F.col(matches_col)["spans"]
    text_bytes = utf8(text_col)
    starts = F.array_prepend(spans.end_byte, 0)
    ends = F.array_append(spans.first_byte, F.length(text_bytes))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
    )
    return annotated.withColumn(
        text_col, F.when(text_bytes.isNotNull(), F.array_join(segments, ""))
    ).drop(matches_col)


def _annotate_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    text_col: str,
    max_index_bytes: int,
) -> tuple[DataFrame, str]:
    """Add a struct of ``n_words``, ``spans`` and ``item_ids``; return the DataFrame and the column name."""
    matches_col, n_words_col, spans_col, items_col = (
        unique_column_name(docs, name) for name in ("found", "words", "spans", "items")
    )
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema_ddl = f"{n_words_col} bigint, {spans_col} {_SPANS_SCHEMA}, {items_col} array<{id_type}>"
    checkpoint = None
    for shard in _split_benchmark(benchmark, max_index_bytes):
        all_spans = F.col(spans_col)
        all_items = F.col(items_col)
        if matches_col in docs.columns:
            # Materialize between passes so that no executor holds two benchmark shards at once.
            docs = checkpoint = (
                materialize(docs)
                if checkpoint is None
                else replace_materialized(checkpoint, docs)
            )
            all_spans = _merge_spans(F.concat(all_spans, F.col(matches_col)["spans"]))
            all_items = F.array_union(all_items, F.col(matches_col)["item_ids"])
        merged_matches = F.struct(
            F.col(n_words_col).alias("n_words"),
            all_spans.alias("spans"),
            all_items.alias("item_ids"),
        )
        docs = add_text_metrics(
            docs, text_col, WindowIndex(shard, window).scan, schema_ddl
        )
        docs = docs.withColumn(matches_col, merged_matches).drop(
            n_words_col, spans_col, items_col
        )
    return docs, matches_col


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark in one or more shards, each exceeding ``max_bytes`` by at most one item."""
    items = benchmark.select("item_id", utf8("text").alias("text")).filter(
        F.length("text") > 0
    )
    n_shards = math.ceil(
        items.agg(F.zeroifnull(F.sum(F.length("text")))).first()[0] / max_bytes
    )
    if n_shards <= 1:
        yield items.toArrow()
        return
    with_offsets = add_running_totals(
        items.distinct(), {"end": F.length("text")}, ["item_id", "text"]
    )
    for shard in range(n_shards):
        yield with_offsets.filter(
            F.col("end").between(shard * max_bytes + 1, (shard + 1) * max_bytes)
        ).toArrow()


def _merge_spans(spans: Column) -> Column:
    """Sort the spans and merge those that are adjacent or overlapping."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended_span = last.withField("end_word", span.end_word).withField(
            "end_byte", span.end_byte
        )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return (
            F.when(span.end_word <= last.end_word, acc)
            .when(span.first_word <= last.end_word, merged)
            .otherwise(F.array_append(acc, span))
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(_SPANS_SCHEMA), merge_span)
