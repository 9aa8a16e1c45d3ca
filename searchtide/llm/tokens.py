"""Tokenization and token counting with a given byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import uuid
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from searchtide.llm.batches import add_text_metrics
from searchtide.llm.words import hash_spans

# GPT-2-style pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHE_BITS = 21


class Tokenizer:
    """A BPE tokenizer loaded from a ``.tiktoken`` rank file. Executors do not need the file."""

    def __init__(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        # A special token that appears in no text, used as a delimiter to encode many words in one call.
        self._separator, self._separator_id = (
            f"\0{uuid.uuid4().hex}",
            max(self._ranks.values()) + 1,
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_encoding", "_memo")
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        special_tokens = {self._separator: self._separator_id}
        return tiktoken.Encoding(
            "",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=special_tokens,
        )

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache holding the hash and token count of the latest word in each slot."""
        return np.zeros((1 << _CACHE_BITS, 2), np.int64)

    def encode(self, text: bytes) -> list[int]:
        return self._encoding.encode_ordinary(text.decode(errors="replace"))

    def count(self, texts: list[bytes]) -> list[int]:
        """Return each text's token count, encoding only the words that miss the cache.

        No token spans a visible ASCII character and a following space, so texts are split there.
        """
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (byte_values[1:] == 32) & (byte_values[:-1] > 32) & (byte_values[:-1] < 127)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        hashes = hash_spans(data, word_offsets[:-1], word_offsets[1:]).view(np.int64)
        slots = hashes & (len(self._memo) - 1)
        cached_hashes, token_counts = self._memo.take(slots, axis=0).T
        misses = np.flatnonzero(cached_hashes != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        words = [
            data[start:end]
            for start, end in zip(
                word_offsets[unique_misses].tolist(),
                word_offsets[unique_misses + 1].tolist(),
            )
        ]
        token_counts[misses] = self._lengths(words)[inverse]
        self._memo[slots[unique_misses]] = np.column_stack(
            [hashes[unique_misses], token_counts[unique_misses]]
        )
        return np.diff(
            np.append(0, np.cumsum(token_counts))[
                np.searchsorted(word_offsets, text_offsets)
            ]
        ).tolist()

    def _lengths(self, words: list[bytes]) -> np.ndarray:
        joined = self._separator.encode().join([*words, b""]).decode(errors="replace")
        tokens = self._encoding.encode_to_numpy(joined, allowed_special="all")
        return np.diff(np.flatnonzero(tokens == self._separator_id), prepend=-1) - 1


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, which is 0 for a null or empty text."""
    return add_text_metrics(
        docs, text, lambda texts: [tokenizer.count(texts)], "n_tokens bigint"
    )


def tokenize(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Add or replace ``tokens``, the full text's token ids; a null or empty text yields an empty array."""
    return add_text_metrics(
        docs,
        text,
        lambda texts: [list(map(tokenizer.encode, texts))],
        "tokens array<int>",
    )
