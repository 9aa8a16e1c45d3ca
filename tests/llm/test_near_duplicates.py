import re
from itertools import combinations
from random import Random

import pytest

from searchtide.llm import near_duplicates, queries
from searchtide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_docs,
    generate_words,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, read_input_rows


def brute_force_duplicates(texts, width):
    shingle_sets = {}
    for doc_id, text in texts.items():
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        shingle_sets[doc_id] = {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}
    pairs = combinations(
        [doc_id for doc_id, shingles in shingle_sets.items() if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.random()}"
    return words


@pytest.mark.parametrize(("width", "tile_rows"), [(2, 7), (5, 2000)])
def test_components_match_brute_force_for_chained_edits(
    spark, many_tasks, width, tile_rows
):
    rng = Random(width)
    boilerplate = generate_words(rng, 60)
    docs = [generate_words(rng, 30 * width) for _ in range(3)]
    for _ in range(250):
        docs.append(apply_random_edits(rng, rng.choice(docs), rng.randrange(6)))
    docs += [boilerplate + generate_words(rng, rng.randrange(3, 30)) for _ in range(80)]
    texts = [" ".join(words) for words in rng.sample(docs, len(docs))]
    components_df = find_near_duplicate_components(
        make_docs(spark, texts), SimilarityConfig(width), tile_rows=tile_rows
    )
    assert_rows(components_df, brute_force_duplicates(dict(enumerate(texts)), width))


def test_applies_exact_threshold_and_handles_edge_case_texts(spark):
    long_text = generate_words(Random(0), 100_000)
    texts = [
        "a b c d e",
        "A b\tc\nd e f",
        "p q r s t u v w",
        "p q r s t u v w x y",
        "É",
        "é",
        "X",
    ]
    texts += EDGE_CASE_TEXTS * 2
    texts += [
        " ".join(long_text),
        " ".join(long_text[:95_000]),
        " ".join(long_text[:50_000]),
    ]
    expected = brute_force_duplicates(dict(enumerate(texts)), 2)
    assert [root for _, _, root, _ in expected[:6]] == [0, 0, 2, 3, 4, 5]
    assert_rows(
        find_near_duplicate_components(make_docs(spark, texts), SimilarityConfig(2)),
        expected,
    )


@pytest.fixture
def compared(monkeypatch):
    """Record how many pairs each pass verifies on the text: first against pivots, then among unmatched documents."""
    original_verify = near_duplicates._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    return pair_counts


def test_large_cluster_needs_few_comparisons_per_document(spark, compared):
    rng = Random(0)
    words = generate_words(rng, 150)
    texts = [
        " ".join(apply_random_edits(rng, words, 2 if i < 1500 else 14))
        for i in range(1600)
    ]
    assert (
        find_near_duplicate_components(make_docs(spark, texts), SimilarityConfig(2))
        .filter("kept")
        .count()
        == 101
    )
    assert sum(compared) < 30 * len(texts)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        ("same", 3),
        ("Same", 2),
        ("twice", 5),
        ("twice", 5),
        ("same", None),
        (None, 7),
        (None, 8),
    ]
    docs = with_clashing_columns(
        make_df(spark, "text string, doc_id bigint", rows), "kept", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [("Same", 2), ("twice", 5), ("same", None), (None, 7), (None, 8)]
    assert_rows(
        deduplicated_df.select("text", "doc_id", "kept"),
        [(*row, "mine") for row in expected],
    )
    assert drop_near_duplicates(make_docs(spark, [])).collect() == []


def test_query_matches_brute_force_on_stored_documents(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(small_dir, "documents")
    }
    assert_rows(
        queries.near_duplicate_documents(spark, small_dir),
        brute_force_duplicates(texts, 2),
    )


def test_long_texts_with_shared_passage_avoid_pairwise_verification(spark, compared):
    """Shingle set sizes fall both above and below 4,096, so bitmaps of two different lengths are compared."""
    rng = Random(0)
    passage = generate_words(rng, 3300)
    docs = [passage + generate_words(rng, rng.randrange(700, 900)) for _ in range(80)]
    docs += [words + generate_words(rng, 300) for words in docs[-10:]]
    components_df = find_near_duplicate_components(
        make_docs(spark, map(" ".join, docs))
    )
    assert collect_ordered_by_id(components_df, "component_id") == [
        *range(80),
        *range(70, 80),
    ]
    assert compared[-1] <= 10
