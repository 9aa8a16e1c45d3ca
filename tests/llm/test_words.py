import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from searchtide.llm.hashing import HashSet, minhash_keys
from searchtide.llm.words import ALPHANUMERIC, NON_SPACE, Words, hash_texts

PATTERNS = {
    NON_SPACE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}

texts = st.lists(st.text("aAbÉé1 \n\x0b\x1c\xa0_\0🎵", max_size=30), max_size=6)


@given(texts, st.sampled_from(list(PATTERNS)), st.integers(1, 4))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, word_bytes, ngram_size):
    tokenized = [
        re.findall(PATTERNS[word_bytes], text.replace("A", "a")) for text in texts
    ]
    ngrams = [
        " ".join(tokens[start : start + ngram_size])
        for tokens in tokenized
        for start in range(len(tokens))
    ]
    words = Words.of([text.encode() for text in texts], word_bytes)
    hashes = words.runs(ngram_size).tolist()
    assert words.counts().tolist() == list(map(len, tokenized))
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )
    sizes = np.minimum(words.remaining(), ngram_size)
    assert [
        words.phrase(start, size).decode() for start, size in enumerate(sizes)
    ] == ngrams


def test_hash_depends_on_every_byte_and_position():
    texts = [b"", b"\0", b"\0" * 8, b"\0" * 9, b"a" * 8 + b"b" * 8, b"b" * 8 + b"a" * 8]
    texts += [b"x" * offset + b"y" + b"x" * (40 - offset) for offset in range(41)]
    assert len(
        {*hash_texts(texts).tolist(), *hash_texts(texts, seed=1).tolist()}
    ) == 2 * len(texts)


@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_set_finds_only_members(members, extra_keys):
    lookup_keys = [*extra_keys, *members]
    match_indices = HashSet(np.array(list(members), np.uint64)).find(
        np.array(lookup_keys, np.uint64)
    )
    assert match_indices.tolist() == [
        i for i, key in enumerate(lookup_keys) if key in members
    ]


def test_minhash_collision_rate_follows_jaccard_similarity():
    # Each pair of sets shares 80 of its 100 distinct elements (Jaccard similarity 0.8).
    elements = np.arange(100_000, dtype=np.uint64).reshape(-1, 100)
    sides = elements[:, :90], elements[:, 10:]
    left, right = (
        minhash_keys(side.ravel(), np.arange(1000) * 90, 40, 4) for side in sides
    )
    collision_counts = (left == right).sum(axis=1)
    assert abs(collision_counts.mean() - 40 * 0.8**4) < 0.4
    assert abs(collision_counts.var() - 40 * 0.8**4 * (1 - 0.8**4)) < 1.5


def test_stems_truncate_by_character_and_stop_at_word_boundary():
    words = Words.of(
        ["Éclairs, OK?".encode(), b"", "a 🎵🎵🎵🎵 Tail".encode()], ALPHANUMERIC
    )
    expected_stems = Words.of(["Écl ok a 🎵🎵🎵 tai".encode()], ALPHANUMERIC)
    assert words.stems(3).tolist() == expected_stems.hashes.tolist()
    assert not len(Words.of([b""], ALPHANUMERIC).stems(3))
