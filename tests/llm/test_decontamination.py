from random import Random

import numpy as np
import pyarrow as pa
import pytest

from searchtide.llm import queries
from searchtide.llm.decontamination import (
    WindowIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from searchtide.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_docs,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    get_executed_plan,
    make_df,
)


def make_benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


@pytest.mark.parametrize("max_index_bytes", [10_000, 50], ids=["one index", "in parts"])
def test_hits_match_brute_force_window_comparison(spark, max_index_bytes):
    rng = Random(0)
    items = [rng.choices("abcé", k=rng.randint(3, 8)) for _ in range(10)]
    tokenized_docs = [rng.choices("abcé", k=rng.randrange(40)) for _ in range(300)]
    expected = []
    for words in tokenized_docs:
        hits = {
            (item_id, doc_start + offset)
            for item_id, item in enumerate(items)
            for window in [
                item[start : start + 4] for start in range(max(1, len(item) - 3))
            ]
            for doc_start in range(len(words))
            for offset in range(len(window))
            if words[doc_start : doc_start + len(window)] == window
        }
        expected.append(
            (
                len(words),
                len({pos for _, pos in hits}),
                sorted({item for item, _ in hits}),
            )
        )
    benchmark = make_benchmark(spark, enumerate(map(" ".join, items)))
    docs = make_docs(
        spark, [", ".join(words).replace("a", "A") for words in tokenized_docs]
    )
    result_df = find_contamination(
        docs, benchmark, window=4, max_index_bytes=max_index_bytes
    )
    assert collect_ordered_by_id(result_df, "n_words", "n_hit", "item_ids") == expected


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(
        Words, "runs", lambda words, width: np.zeros(len(words.hashes), np.uint64)
    )
    index = WindowIndex(
        pa.table({"item_id": [1, 2], "text": [b"one two", b"three four"]}), 2
    )
    assert index.scan([b"two one", b"so three four"])[2] == [[], [2]]


def test_removes_spans_or_documents_without_shuffle(spark):
    benchmark = make_benchmark(spark, [(1, "what is 🎵 plus two"), (2, "four")])
    texts = [
        "Né: What is 🎵, plus two? So four!",
        "what is",
        "word " * 300_000 + "four",
        None,
    ]
    docs = make_docs(spark, texts)
    cleaned_df = remove_contaminated_spans(docs, benchmark, 3)
    assert collect_ordered_by_id(cleaned_df, "text") == [
        "Né: ? So !",
        "what is",
        texts[2][:-4],
        None,
    ]
    filtered_df = drop_contaminated(docs, benchmark, 3)
    assert collect_ordered_by_id(filtered_df, "text") == [
        "what is",
        None,
    ] and "Exchange" not in get_executed_plan(filtered_df)


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(make_docs(spark, EDGE_CASE_TEXTS), "n_hit")
    benchmark = make_benchmark(
        spark, [(1, None), (2, "?!"), (None, "X"), (4, "x"), (4, "x")]
    )
    contaminated_df = find_contamination(docs.union(docs), benchmark).filter(
        "n_hit > 0"
    )
    assert (
        collect_ordered_by_id(contaminated_df, "text", "item_ids", "spans")
        == [("x", [None, 4], "mine")] * 2
    )
    assert collect_multiset(
        drop_contaminated(docs, make_benchmark(spark, []))
    ) == collect_multiset(docs)
    assert find_contamination(make_docs(spark, []), benchmark).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    overlap_df = queries.benchmark_overlap(spark, small_dir)
    assert_matches_sql(overlap_df, queries.BENCHMARK_OVERLAP_SQL, small_dir)
    assert not overlap_df.filter("contaminated").isEmpty()
