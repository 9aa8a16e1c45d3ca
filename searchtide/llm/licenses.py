"""Licence notice detection, using MinHash LSH for candidate retrieval and exact containment to verify.

A template matches any text span that contains enough of its word shingles and is at most 25% longer than
the template. Templates are grouped by length. For each group, the text is split into sliding windows with
50% overlap, so every such span fits entirely within one window. This gives a lower bound on the Jaccard
similarity of the window and the template, which determines the number of bands.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from searchtide.llm.batches import add_text_metrics
from searchtide.llm.hashing import HashSet, minhash_keys, required_trials
from searchtide.llm.license_notices import NOTICES
from searchtide.llm.words import ALPHANUMERIC, Words, group_ids_and_offsets

_ROWS_PER_BAND = 2
_WINDOW_BATCH_SIZE = 1024
_MATCHES_SCHEMA = "array<struct<license: string, containment: double, first_word: bigint, end_word: bigint>>"


class Match(NamedTuple):
    license: str
    containment: float
    first_word: int
    end_word: int


@dataclass(frozen=True, eq=False)
class Template:
    license: str
    width: int
    shingles: frozenset[bytes]
    hashes: np.ndarray
    needed: int
    reach: int

    @classmethod
    def of(
        cls, license: str, text: str, shingle_words: int, min_containment: float
    ) -> Template:
        words = Words.of([text.encode()], ALPHANUMERIC)
        width = min(shingle_words, len(words.hashes))
        if not width:
            raise ValueError(f"A template of {license} has no word")
        length = len(words.hashes) - width + 1
        shingles = frozenset(words.phrase(start, width) for start in range(length))
        min_shingles = max(1, math.ceil(min_containment * len(shingles) - 1e-9))
        return cls(
            license,
            width,
            shingles,
            words.runs(width)[:length],
            min_shingles,
            math.ceil(1.25 * length),
        )

    def best_match(self, shingles: Sequence[tuple[int, bytes]]) -> Match | None:
        """Return the best span of ``(position, shingle)`` pairs, or None if containment is too low.

        Spans are ranked by highest containment, then shortest length, then earliest position.
        """
        hits = [(pos, shingle) for pos, shingle in shingles if shingle in self.shingles]
        window_counts, left, matches = Counter(), 0, []
        for pos, shingle in hits:
            window_counts[shingle] += 1
            while hits[left][0] <= pos - self.reach or window_counts[hits[left][1]] > 1:
                evicted = hits[left][1]
                window_counts[evicted] -= 1
                if not window_counts[evicted]:
                    del window_counts[evicted]
                left += 1
            if len(window_counts) >= self.needed:
                containment = len(window_counts) / len(self.shingles)
                matches.append(
                    Match(self.license, containment, hits[left][0], pos + self.width)
                )
        return min(matches, key=_match_sort_key, default=None)


class BandIndex:
    """A MinHash LSH index of templates that share a shingle width and fit within one ``stride``."""

    def __init__(
        self, templates: Sequence[Template], stride: int, miss_probability: float
    ):
        self.stride = stride
        self._needed = min(template.needed for template in templates)
        min_jaccard = min(
            template.needed / (2 * stride + len(template.shingles) - template.needed)
            for template in templates
        )
        self.n_bands = required_trials(min_jaccard**_ROWS_PER_BAND, miss_probability)
        hashes = np.concatenate([template.hashes for template in templates])
        offsets = np.cumsum([0, *(len(template.hashes) for template in templates[:-1])])
        self._buckets = defaultdict(list)
        for template, keys in zip(
            templates, minhash_keys(hashes, offsets, self.n_bands, _ROWS_PER_BAND)
        ):
            for key in keys.tolist():
                self._buckets[key].append(template)
        self._shingles, self._keys = HashSet(hashes), HashSet(
            np.array(list(self._buckets), np.uint64)
        )

    def matches(
        self, words: Words, shingles: np.ndarray, width: int
    ) -> Iterator[tuple[int, Match]]:
        """Yield ``(text_idx, match)`` for each candidate window-template pair that passes verification."""
        hits = self._shingles.find(shingles)
        text_indices, starts, ends = self._windows(words, hits)
        for offset in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
            batch = slice(offset, offset + _WINDOW_BATCH_SIZE)
            for window, templates in self._retrieve(
                shingles, starts[batch], ends[batch]
            ).items():
                text_idx, start, end = (
                    text_indices[offset + window],
                    starts[offset + window],
                    ends[offset + window],
                )
                positions = hits[
                    hits.searchsorted(start) : hits.searchsorted(end)
                ].tolist()
                window_hits = [
                    (pos - int(words.bounds[text_idx]), words.phrase(pos, width))
                    for pos in positions
                ]
                yield from (
                    (text_idx, match)
                    for template in templates
                    if (match := template.best_match(window_hits))
                )

    def _windows(
        self, words: Words, hit_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of each window with enough shingle hits for a match."""
        text_indices, window_indices = group_ids_and_offsets(
            -(-words.counts() // self.stride)
        )
        starts = words.bounds[text_indices] + window_indices * self.stride
        ends = np.minimum(starts + 2 * self.stride, words.bounds[text_indices + 1])
        is_candidate = (
            hit_positions.searchsorted(ends) - hit_positions.searchsorted(starts)
            >= self._needed
        )
        return text_indices[is_candidate], starts[is_candidate], ends[is_candidate]

    def _retrieve(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> dict[int, set]:
        window_indices, positions = group_ids_and_offsets(ends - starts)
        elements = shingles[starts[window_indices] + positions]
        offsets = np.flatnonzero(positions == 0)
        keys = minhash_keys(elements, offsets, self.n_bands, _ROWS_PER_BAND).ravel()
        candidates = defaultdict(set)
        for key_idx in self._keys.find(keys).tolist():
            candidates[key_idx // self.n_bands].update(
                self._buckets[int(keys[key_idx])]
            )
        return candidates


class LicenseScanner:
    """Finds licence ``templates``, with a false negative rate of at most ``miss_probability`` per match.

    Case and ASCII punctuation are ignored. A template of fewer than ``shingle_words`` words is one shingle.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] = NOTICES,
        shingle_words: int = 3,
        min_containment: float = 0.8,
        miss_probability: float = 1e-6,
    ):
        groups = defaultdict(list)
        for license, texts in templates.items():
            for text in texts:
                template = Template.of(license, text, shingle_words, min_containment)
                groups[template.width, 1 << (template.reach - 1).bit_length()].append(
                    template
                )
        self._indexes = defaultdict(list)
        for (width, stride), group in groups.items():
            self._indexes[width].append(BandIndex(group, stride, miss_probability))

    def scan(self, texts: list[bytes]) -> tuple[list[list[str]], list[list[Match]]]:
        words = Words.of(texts, ALPHANUMERIC)
        raw_matches = [set() for _ in texts]
        for width, indexes in self._indexes.items():
            shingles = words.runs(width)
            for index in indexes:
                for text_idx, match in index.matches(words, shingles, width):
                    raw_matches[text_idx].add(match)
        matches = list(map(_resolve_overlapping_matches, raw_matches))
        return [
            [match.license for match in text_matches] for text_matches in matches
        ], matches


def _match_sort_key(match: Match) -> tuple:
    return -match.containment, match.end_word - match.first_word, match.first_word


def _resolve_overlapping_matches(matches: set[Match]) -> list[Match]:
    """Keep the best match per licence, then drop any that overlap one with higher containment."""
    best = {
        match.license: match
        for match in sorted(matches, key=_match_sort_key, reverse=True)
    }.values()

    def is_suppressed_by(match: Match, other: Match) -> bool:
        overlaps = (
            other.first_word < match.end_word and match.first_word < other.end_word
        )
        return overlaps and other.containment > match.containment

    return sorted(
        match
        for match in best
        if not any(is_suppressed_by(match, other) for other in best)
    )


def scan_licenses(
    docs: DataFrame, scanner: LicenseScanner | None = None, text_col: str = "text"
) -> DataFrame:
    """Add each text's sorted ``licenses`` and ``matches``, the best span per licence in word offsets.

    Every row, including duplicates, is scanned in full in a single pass with no shuffle. Licences that tie
    on the same span are all reported. A null or empty text yields two empty arrays. Existing ``licenses``
    and ``matches`` columns are replaced; others pass through.
    """
    scan = (scanner or LicenseScanner()).scan
    return add_text_metrics(
        docs, text_col, scan, f"licenses array<string>, matches {_MATCHES_SCHEMA}"
    )
