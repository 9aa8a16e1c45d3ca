import os
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searchtide.llm import queries
from searchtide.llm.packing import Bins, build_packed_sequences, pack_documents
from searchtide.llm.tokens import Tokenizer, tokenize
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_rows, collect_multiset, make_df, read_input_rows

SIZES_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"

keys = st.none() | st.integers(0, 4)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))


def assert_valid_packing(layout_df, token_counts, capacity):
    """Assert each token is packed once, with no gaps, overflow or key conflicts. Return the bin count."""
    bins = defaultdict(list)
    spans_by_doc = defaultdict(list)
    for chunk in layout_df.orderBy("bin_offset").collect():
        spans_by_doc[chunk.doc_id].append((chunk.first_token, chunk.n_tokens))
        if chunk.n_tokens:
            bins[chunk.bin_id].append(chunk)
    assert {doc_id: sorted(spans) for doc_id, spans in spans_by_doc.items()} == {
        doc_id: [
            (start, min(capacity, length - start))
            for start in range(0, length or 1, capacity)
        ]
        for doc_id, length in token_counts.items()
    }
    for chunks in bins.values():
        *offsets, used = accumulate((chunk.n_tokens for chunk in chunks), initial=0)
        assert offsets == [chunk.bin_offset for chunk in chunks] and used <= capacity
        for column in ("source", "cluster"):
            assert set(
                Counter(
                    chunk[column] for chunk in chunks if chunk[column] is not None
                ).values()
            ) <= {1}
    return len(bins)


@given(st.lists(st.tuples(st.integers(1, 10), keys, keys), max_size=40))
def test_placement_matches_brute_force_best_fit(chunks):
    bins, chunks_by_bin = Bins(10), defaultdict(list)
    for size, source, cluster in chunks:
        candidates = [
            (-used, bin_id)
            for bin_id, bin_chunks in chunks_by_bin.items()
            if (used := sum(chunk[0] for chunk in bin_chunks)) + size <= 10
            and (source is None or source not in [chunk[1] for chunk in bin_chunks])
            and (cluster is None or cluster not in [chunk[2] for chunk in bin_chunks])
        ]
        neg_used, bin_id = min(candidates, default=(0, len(chunks_by_bin)))
        assert bins.place(size, source, cluster) == (bin_id, -neg_used)
        chunks_by_bin[bin_id].append((size, source, cluster))


def test_packing_handles_skewed_keys_regardless_of_partitioning(spark, many_tasks):
    rng = Random(0)
    rows = [
        (
            n,
            rng.randint(1, 250),
            "hot" if n % 3 == 0 else f"s{n % 20}",
            -1 if n % 3 == 1 else n // 2,
        )
        for n in range(3000)
    ]
    token_counts = {row[0]: row[1] for row in rows}
    docs_df = make_df(spark, SIZES_SCHEMA, rows)
    layout_df = pack_documents(docs_df, capacity=128, shard_pieces=500)
    assert (
        assert_valid_packing(layout_df, token_counts, 128)
        < 1.03 * sum(token_counts.values()) / 128
    )
    shard_sizes = Counter(chunk.bin_id >> 32 for chunk in layout_df.collect())
    assert max(shard_sizes.values()) < 600
    assert collect_multiset(
        pack_documents(docs_df.repartition(7), capacity=128, shard_pieces=500)
    ) == collect_multiset(layout_df)


def test_short_chunks_from_skewed_source_use_minimum_bins(spark):
    rows = [(n, 1, "hot", None) if n < 4 else (n, 4, f"s{n}", None) for n in range(8)]
    layout_df = pack_documents(make_df(spark, SIZES_SCHEMA, rows), capacity=8)
    assert assert_valid_packing(layout_df, {row[0]: row[1] for row in rows}, 8) == 4


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a", 1),
        (2, 0, None, None),
        (None, 3, None, None),
        (4, 2, "a", 4),
        (4, 2, "a", 4),
    ]
    layout_df = pack_documents(
        with_clashing_columns(make_df(spark, SIZES_SCHEMA, rows), "shard", "bin_id"),
        capacity=8,
    )
    expected = [
        (1, 0, None, None),
        (2, 0, None, None),
        (4, 2, 0, 0),
        (4, 2, 1, 0),
        (None, 3, 0, 2),
    ]
    assert_rows(
        layout_df.select("doc_id", "n_tokens", "bin_id", "bin_offset"), expected
    )
    assert pack_documents(make_df(spark, SIZES_SCHEMA, [])).collect() == []


@settings(deadline=None)
@given(st.lists(st.text("as' \n\t\xa0.1é🎵", max_size=90), min_size=1, max_size=5))
def test_token_counts_match_full_text_encoding(tokenizer, texts):
    texts = [text.encode() for text in texts]
    assert tokenizer.count(texts) == [len(tokenizer.encode(text)) for text in texts]


def test_packed_sequences_preserve_document_tokens(spark, small_dir, tokenizer):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_input_rows(small_dir, "documents")
    ]
    rows += [
        (-i, text and text[:5000], None)
        for i, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ]
    tokens_by_doc = {
        doc_id: tokenizer.encode((text or "").encode()) for doc_id, text, _ in rows
    }
    token_counts = {doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()}
    docs_df = make_df(spark, "doc_id bigint, text string, source string", rows)
    layout_df = queries.build_sequence_layout(docs_df)
    assert (
        assert_valid_packing(layout_df, token_counts, 2048)
        < 1.05 * sum(token_counts.values()) / 2048
    )

    sequences = {
        row.bin_id: row
        for row in build_packed_sequences(
            layout_df, tokenize(docs_df, tokenizer)
        ).collect()
    }
    assert sum(len(row.tokens) for row in sequences.values()) == sum(
        token_counts.values()
    )
    for doc_id, start, size, _, _, bin_id, offset in layout_df.filter(
        "n_tokens > 0"
    ).collect():
        sequence = sequences[bin_id]
        assert (
            sequence.tokens[offset : offset + size]
            == tokens_by_doc[doc_id][start : start + size]
        )
        assert (doc_id, offset) in zip(sequence.doc_ids, sequence.offsets)
