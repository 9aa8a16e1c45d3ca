"""Vectorized word tokenization and hashing for chunks of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Lookup tables of word bytes. NON_SPACE excludes ASCII whitespace; ALPHANUMERIC includes all non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)
_SPAN_BATCH_SIZE = 1 << 14


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def combine_hashes(prefix_hashes: np.ndarray, last_hashes: np.ndarray) -> np.ndarray:
    """Compute each sequence's hash from the hashes of its prefix and its last element."""
    return prefix_hashes * _GOLDEN + last_hashes


def group_ids_and_offsets(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group id and offset within its group, given the sizes of contiguous groups."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


def hash_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        span_ids, block_indices = group_ids_and_offsets(
            np.maximum((ends[batch] - starts[batch] + 7) >> 3, 1)
        )
        byte_offsets = starts[batch][span_ids] + 8 * block_indices
        remaining_bytes = ends[batch][span_ids] - byte_offsets
        salt = (remaining_bytes + (seed << 32)).view(np.uint64) * _GOLDEN
        block_hashes = mix_hash(
            (uint64_view[byte_offsets] & _LOW_BYTES[np.minimum(remaining_bytes, 8)])
            ^ salt
        )
        hashes[batch] = np.add.reduceat(
            block_hashes, np.flatnonzero(block_indices == 0)
        )
    return hashes


def hash_texts(texts: Sequence[bytes], seed: int = 0) -> np.ndarray:
    bounds = np.cumsum([0, *map(len, texts)])
    return hash_spans(b"".join(texts), bounds[:-1], bounds[1:], seed)


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored as flat arrays. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into ``data``, where text ``i`` begins at ``text_starts[i]``.
    ``hashes`` are case-insensitive for ASCII letters.
    """

    data: bytes
    text_starts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], word_bytes: bytes) -> Words:
        data = b" ".join([b"", *texts, b""])
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        starts, ends = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(starts, text_starts)
        return cls(
            data,
            text_starts,
            bounds,
            starts,
            ends,
            hash_spans(data.lower(), starts, ends),
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.hashes))

    def preceding(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word ``values`` by one word, filling with 0 at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts() > 0]] = 0
        return shifted

    def runs(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        remaining = self.remaining()
        for offset in range(1, ngram_size):
            extended_hashes = combine_hashes(
                ngram_hashes[:-offset], self.hashes[offset:]
            )
            np.copyto(
                ngram_hashes[:-offset],
                extended_hashes,
                where=remaining[:-offset] > offset,
            )
        return ngram_hashes

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each word. Shorter words keep their full-word hash."""
        char_starts = np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 != 0x80)
        stem_ends = char_starts.take(
            char_starts.searchsorted(self.starts) + length, mode="clip"
        )
        return hash_spans(
            self.data.lower(), self.starts, np.minimum(stem_ends, self.ends)
        )

    def phrase(self, index: int, n_words: int) -> bytes:
        """Return ``n_words`` consecutive words starting at ``index``, lowercased and joined by spaces."""
        spans = zip(
            self.starts[index : index + n_words].tolist(),
            self.ends[index : index + n_words].tolist(),
        )
        return b" ".join(self.data[start:end] for start, end in spans).lower()
