"""Text quality scoring with k-nearest neighbours in a latent semantic space.

A text's terms are its words and their shape features. A truncated SVD of a labelled sample's TF-IDF
matrix defines the latent space. The sample's vectors are broadcast, every document is compared with all
of them, and its score is the vote of its nearest neighbours, weighted by cosine similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from searchtide.llm.batches import filter_by_text, add_text_metrics
from searchtide.llm.training import sample_features, normalize_rows
from searchtide.llm.words import NON_SPACE, Words

# Lowercase letters and non-ASCII bytes are class 0; any other unlisted byte falls in the last class.
_CHAR_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-"]
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2

# Number of terms per feature group: hashed words, word shapes, word lengths and repetition patterns.
_TERM_COUNTS = (1400, _N_CHAR_CLASSES**4, 19, 4)
_N_TERMS = sum(_TERM_COUNTS)


def _classify_byte(byte: int) -> int:
    if byte > 127 or bytes([byte]).islower():
        return 0
    return next(
        (class_id for class_id, chars in enumerate(_CHAR_CLASSES, 1) if byte in chars),
        _N_CHAR_CLASSES - 1,
    )


_CHAR_CLASS_BY_BYTE = np.array([_classify_byte(byte) for byte in range(256)])


def term_frequencies(texts: list[bytes]) -> np.ndarray:
    """Return square-root-scaled term counts, one row per text.

    Every word contributes four terms: its hash, its shape (the classes of its first two and last two
    characters), its length, and whether it repeats either of the two preceding words.
    """
    words = Words.of(texts, NON_SPACE)
    data = np.frombuffer(words.data, np.uint8)
    first = words.starts
    last = words.ends - 1
    word_shapes = 0
    for positions in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        word_shapes = (
            word_shapes * _N_CHAR_CLASSES + _CHAR_CLASS_BY_BYTE[data[positions]]
        )
    prev_hashes = words.preceding(words.hashes)
    terms = (
        (words.hashes % _TERM_COUNTS[0]).view(np.int64),
        word_shapes,
        np.minimum(last - first, _TERM_COUNTS[2] - 1),
        (words.hashes == prev_hashes)
        + 2 * (words.hashes == words.preceding(prev_hashes)),
    )
    text_indices = words.owners()
    counts = [
        np.bincount(
            text_indices * size + term_ids, minlength=len(texts) * size
        ).reshape(len(texts), size)
        for term_ids, size in zip(terms, _TERM_COUNTS)
    ]
    return np.sqrt(np.hstack(counts, dtype=np.float32))


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the projection from terms to the latent space and the labelled unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def embed(self, texts: list[bytes]) -> np.ndarray:
        return normalize_rows(term_frequencies(texts) @ self.projection)

    def score(self, texts: list[bytes]) -> np.ndarray:
        similarities = self.embed(texts) @ self.vectors.T
        k = min(self.n_neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]] if k else 0
        text_indices, neighbour_indices = np.nonzero(
            similarities >= np.maximum(kth_similarity - 1e-12, 1e-9)
        )
        weights = similarities[text_indices, neighbour_indices]
        positive_weight = np.bincount(
            text_indices, weights * self.labels[neighbour_indices], len(texts)
        )
        total_weight = np.bincount(text_indices, weights, len(texts))
        default_scores = np.array([0.5 if text.strip() else 0.0 for text in texts])
        return np.divide(
            positive_weight, total_weight, out=default_scores, where=total_weight > 0
        )


def fit_quality_model(
    examples: DataFrame,
    max_examples: int = 6000,
    dimensions: int = 48,
    n_neighbours: int = 9,
) -> QualityModel:
    """Fit a model on ``text`` and ``label`` (1 good, 0 poor), skipping rows with a null or an empty text.

    At most ``max_examples`` rows are used, which caps the model at that many vectors of size ``dimensions``.
    """
    matrix, labels = sample_features(examples, term_frequencies, _N_TERMS, max_examples)
    idf = 1 + np.log((1 + len(labels)) / (1 + np.count_nonzero(matrix, axis=0)))
    for row in matrix:
        row[:] = normalize_rows(row[None] * idf)
    components = _top_singular_vectors(matrix, dimensions)
    vectors = normalize_rows((matrix @ components).astype(float))
    return QualityModel(idf[:, None] * components, vectors, labels == 1, n_neighbours)


def _top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], n_components + 16), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False)[2][:n_components].T
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the similarity-weighted fraction of neighbours labelled good, from 0 to 1.

    Every row, including duplicates, is scored on its full text. All neighbours tied for k-th place are
    included. A null, empty or blank text scores 0; a text with no similar example, as when the training
    set is empty, scores 0.5. Other columns pass through, and an existing ``score`` column is replaced.
    """
    return add_text_metrics(
        docs, text, lambda texts: [model.score(texts)], "score double"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``min_score``, with columns unchanged."""
    return filter_by_text(docs, text, lambda texts: model.score(texts) >= min_score)
