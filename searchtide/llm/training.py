"""Shared classifier utilities: joining labels, drawing a bounded sample, and calibrating scores."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.llm.batches import add_text_metrics
from searchtide.operators.joins import broadcast_if_small


def get_labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Join documents to non-null ``label_col`` values on ``doc_id``, returning ``text`` and ``label``."""
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    return (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(valid_labels), "doc_id")
        .select("text", "label")
    )


def sample_features(
    examples: DataFrame,
    featurize: Callable[[list[bytes]], np.ndarray],
    n_features: int,
    max_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for at most ``max_rows`` distinct examples, roughly balanced by label.

    Sampling uses a hash of the text, so it is independent of ids and partitioning. Executors compute
    ``n_features`` features from each full text, and only the compressed vectors are collected.
    """
    examples = examples.select("text", "label").filter(F.col("label").isNotNull())
    top_labels = (
        examples.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(max_rows)
    )
    label_counts = top_labels.toArrow()
    approx_rank = (F.xxhash64("text") / 2.0**64 + 0.5) * F.col("count")
    sampled = (
        examples.join(
            F.broadcast(
                examples.sparkSession.createDataFrame(label_counts, top_labels.schema)
            ),
            "label",
        )
        .select("text", "label", approx_rank.alias("place"))
        .filter(
            (F.col("text") != "")
            & (F.col("place") <= max_rows / max(len(label_counts), 1))
        )
        .distinct()
    )

    def extract_compressed_features(texts: list[bytes]) -> list[list[bytes]]:
        return [[zlib.compress(row, 1) for row in featurize(texts).astype(np.float32)]]

    with_features = add_text_metrics(
        sampled, "text", extract_compressed_features, "features binary"
    ).drop("text")
    sample_rows = with_features.orderBy("place", "label").take(max_rows)
    matrix = np.empty((len(sample_rows), n_features), np.float32)
    for row, example in zip(matrix, sample_rows):
        row[:] = np.frombuffer(zlib.decompress(example.features), np.float32)
    return matrix, np.array([example.label for example in sample_rows], object)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class Sigmoid:
    """Calibration function that maps a classifier's margin to a probability."""

    slope: float = 0.0
    shift: float = 0.0

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(0, -(self.slope * margins.astype(float) + self.shift))
        )

    @classmethod
    def fit(
        cls,
        margins: np.ndarray,
        is_positive: np.ndarray,
        counts: np.ndarray | None = None,
    ) -> Sigmoid:
        """Fit Platt scaling: logistic regression on smoothed labels, which stays finite on separable data."""
        if not len(margins):
            return cls()
        counts = np.ones(len(margins)) if counts is None else counts
        n_positive = counts[is_positive].sum()
        n_negative = counts[~is_positive].sum()
        targets = np.where(
            is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design = np.column_stack([margins, np.ones(len(margins))])

        def log_loss(weights: np.ndarray) -> float:
            logits = design @ weights
            return counts @ (np.logaddexp(0, logits) - targets * logits)

        weights = np.zeros(2)
        for _ in range(50):
            probs = cls(*weights)(margins)
            hessian = design.T @ (design * (counts * probs * (1 - probs))[:, None])
            step = np.linalg.lstsq(
                hessian, design.T @ (counts * (targets - probs)), rcond=1e-12
            )[0]
            weights = min(
                (weights + step / 4**exponent for exponent in range(5)), key=log_loss
            )
        return cls(*weights)
