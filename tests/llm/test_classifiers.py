"""Tests for the quality, language and toxicity classifiers: holdout accuracy, scoring and edge cases."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from searchtide.llm import language, quality, queries, toxicity
from searchtide.llm.words import ALPHANUMERIC, Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_docs,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, read_input_rows

# Synthetic languages: two closely related pairs and one unrelated language.
SYLLABLES = {
    "da": "sk og er en de ik",
    "sv": "sk och er en de ik",
    "es": "os la ra do mi ña",
    "pt": "os la ra do mi ão",
    "xx": "zu qi wy",
}


def make_examples(spark, rows, label_type="int"):
    return make_df(spark, f"text string, label {label_type}", rows)


def collect_holdout_predictions(query, spark, data_dir, label_column):
    true_labels = {
        row["doc_id"]: row[label_column] for row in read_input_rows(data_dir, "labels")
    }
    scored_rows = query(spark, data_dir).collect()
    assert len(scored_rows) == len(read_input_rows(data_dir, "documents"))
    assert all(0 <= row.score <= 1 for row in scored_rows)
    holdout_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    return np.array(
        [(true_labels[row.doc_id], row.predicted) for row in holdout_rows]
    ).T


def test_quality_holdout_accuracy(spark, medium_dir):
    y_true, y_pred = collect_holdout_predictions(
        queries.quality_scores, spark, medium_dir, "quality"
    )
    assert y_pred[y_true == 1].mean() >= 0.98 and y_pred[y_true == 0].mean() <= 0.1


def test_toxicity_holdout_accuracy(spark, large_dir):
    y_true, y_pred = collect_holdout_predictions(
        queries.toxicity_scores, spark, large_dir, "toxic"
    )
    assert y_pred[y_true == 1].mean() >= 0.9 and y_pred[y_true == 0].mean() <= 0.01


def test_language_holdout_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(medium_dir, "documents")
    }
    rows = queries.document_languages(spark, medium_dir).filter("held_out").collect()
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id] and 0 <= row.score <= 1
                for row in rows
            ]
        )
        >= 0.99
    )


@pytest.mark.parametrize(
    ("query", "fold", "n_folds"),
    [
        (queries.quality_scores, 1, 3),
        (queries.document_languages, 1, 3),
        (queries.toxicity_scores, 2, 4),
    ],
)
def test_holdout_labels_do_not_leak_into_scores(
    spark, small_dir, tmp_path, query, fold, n_folds
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % n_folds == fold

    for table, overrides in {
        "documents": {"lang": "xx", "source": "?"},
        "labels": {"quality": 0, "toxic": 1},
    }.items():
        rows = [
            row | overrides if is_held_out(row["doc_id"]) else row
            for row in read_input_rows(small_dir, table)
        ]
        pq.write_table(pa.Table.from_pylist(rows[::-1]), tmp_path / f"{table}.parquet")
    baseline_rows = query(spark, small_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in baseline_rows)
    assert_rows(query(spark, str(tmp_path)), map(tuple, baseline_rows))


def test_quality_score_matches_exact_weighted_knn_on_bounded_sample(spark):
    rng = Random(0)
    rows = [(" ".join(generate_words(rng, 30)), rng.randrange(2)) for _ in range(400)]
    model = quality.fit_quality_model(
        make_examples(spark, rows + rows[:1] * 200), max_examples=100, n_neighbours=5
    )
    assert 60 <= len(np.unique(model.vectors, axis=0)) == len(model.vectors) <= 100

    texts = [" ".join(generate_words(rng, 30)) for _ in range(50)]
    expected = []
    for text in texts:
        similarities = model.vectors @ model.embed([text.encode()])[0]
        nearest = np.argsort(-similarities)[:5]
        expected.append(
            np.average(model.labels[nearest], weights=similarities[nearest])
        )
    assert collect_ordered_by_id(
        quality.score_quality(make_docs(spark, texts), model), "score"
    ) == pytest.approx(expected)


def test_distinguishes_similar_languages_within_family(spark):
    rng = Random(0)
    rows = [
        (" ".join(generate_words(rng, 40, syllables)), lang)
        for lang, syllables in [*SYLLABLES.items()] * 40
    ]
    model = language.fit_language_model(make_examples(spark, rows[:100], "string"))
    assert list(model.families.classes) == ["Germanic", "Romance", "xx"]
    assert list(model.languages["Romance"].classes) == ["es", "pt"]

    docs = make_docs(spark, [*(text for text, _ in rows[100:]), "12 + 3"])
    assert collect_ordered_by_id(
        language.identify_languages(docs, model), "lang_pred"
    ) == [*SYLLABLES] * 20 + ["und"]
    assert language.drop_other_languages(docs, model).count() == 100
    assert language.drop_other_languages(docs, model, wanted=["sv", "xx"]).count() == 40
    untrained_model = language.fit_language_model(
        make_examples(spark, [("no label", None)], "string")
    )
    assert language.drop_other_languages(docs, untrained_model).count() == 100


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Fit a model on synthetic texts where "grr" and "get lost" are toxic, but "get" and "lost" alone are not."""
    rng = Random(0)

    def make_text(*phrases):
        return " ".join(
            rng.sample([*generate_words(rng, 40), *phrases], 40 + len(phrases))
        )

    rows = [(make_text("get", "lost"), 0) for _ in range(600)]
    rows += [
        (make_text(*phrases), 1)
        for phrases in [("get lost",), ("grr", "get", "lost")] * 60
    ]
    rows += [("grr and a harmless passage that is much copied", 1)] * 300
    return toxicity.fit_toxicity_model(make_examples(spark, rows))


def test_flags_toxic_words_and_phrases_and_ignores_duplicate_examples(toxicity_model):
    texts = [
        b"ka grr lo",
        b"ka get lost lo",
        b"ka lost lo get mi",
        b"a harmless passage that is much copied",
    ]
    assert (toxicity_model.score(texts)[2] >= 0.3).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_only_rare_words_fall_back_to_stem_counts(spark):
    """In these synthetic texts, every form of "grämb" except "grämbling" is toxic and occurs once."""
    rng = Random(0)
    rows = [(" ".join([*generate_words(rng, 40), "grämbling"]), 0) for _ in range(300)]
    rows += [
        (" ".join([f"grämb{i}", *generate_words(rng, 40), "grämbling"]), 1)
        for i in range(30)
    ]
    model = toxicity.fit_toxicity_model(make_examples(spark, rows))
    texts = [
        f"ka {word} lo".encode()
        for word in ("Grämbest", "grämb", "grämbling", "grämlich")
    ]
    assert (model.score(texts)[2] >= 0.3).tolist() == [True, True, False, False]


def test_exceeding_broadcast_limit_does_not_change_toxicity_scores(spark):
    """These synthetic texts contain six toxic words and six toxic bigrams made of non-toxic words."""
    rng = Random(0)
    non_toxic_words = [f"{prefix}{i}" for prefix in "ab" for i in range(6)]
    rows = [
        (" ".join([*generate_words(rng, 20), *non_toxic_words]), 0) for _ in range(200)
    ]
    for i in [*range(6)] * 30:
        phrases = [f"grr{i}", f"a{i} b{i}", *generate_words(rng, 20)]
        rows.append((" ".join(rng.sample(phrases, len(phrases))), 1))
    toxic_texts = [f"ka grr{i}" for i in range(6)]
    texts = [*EDGE_CASE_TEXTS, *(text for text, _ in rows[190:220] * 2), *toxic_texts]
    docs = with_clashing_columns(make_docs(spark, texts), "score", "digest", "scores")

    def fit_and_score(smoothing):
        return toxicity.score_toxicity(
            docs, toxicity.fit_toxicity_model(make_examples(spark, rows), smoothing)
        )

    broadcast_df = fit_and_score(toxicity.Smoothing())
    joined_df = fit_and_score(toxicity.Smoothing(max_entries=3))
    assert (
        joined_df.dtypes == broadcast_df.dtypes
        and min(collect_ordered_by_id(joined_df, "score")[-6:]) >= 0.3
    )
    assert_rows(joined_df, map(tuple, broadcast_df.collect()))


def test_both_models_give_valid_distributions_for_any_context(toxicity_model):
    *context_ids, unseen_id = toxicity.word_ids(
        Words.of([b"get grr ka strange unseen"], ALPHANUMERIC)
    )
    vocab_ids = np.append(toxicity_model.words.keys, unseen_id)
    for context_id in context_ids:
        probabilities = toxicity_model.probabilities(
            np.full_like(vocab_ids, context_id), vocab_ids, vocab_ids
        )
        assert probabilities.min() > 0 and probabilities.sum(axis=0) == pytest.approx(
            [1, 1]
        )


@pytest.mark.parametrize(
    ("fit", "apply", "label_type"),
    [
        (quality.fit_quality_model, quality.score_quality, "int"),
        (language.fit_language_model, language.identify_languages, "string"),
        (toxicity.fit_toxicity_model, toxicity.score_toxicity, "int"),
    ],
    ids=["quality", "language", "toxicity"],
)
@pytest.mark.parametrize(
    "labels", [[], [1], [0, 1, None]], ids=["no examples", "one class", "tied classes"]
)
def test_handles_edge_case_rows(spark, fit, apply, label_type, labels):
    examples = make_examples(
        spark, [(text, label) for text in EDGE_CASE_TEXTS for label in labels]
    )
    model = fit(examples.withColumn("label", examples.label.cast(label_type)))
    docs = with_clashing_columns(
        make_docs(spark, [*EDGE_CASE_TEXTS, "word " * 300_000]), "score"
    )
    scores, passthrough_values = zip(
        *collect_ordered_by_id(apply(docs.union(docs), model), "score", "measured")
    )
    assert (
        scores[:6] == (0,) * 6
        and scores[::2] == scores[1::2]
        and all(0 <= score <= 1 for score in scores)
    )
    assert passthrough_values == ("mine",) * 2 * (len(EDGE_CASE_TEXTS) + 1)
    assert apply(make_docs(spark, []), model).collect() == []
