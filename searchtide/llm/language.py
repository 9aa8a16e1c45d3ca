"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear SVMs on hashed byte n-grams. The SVM for two related languages is
trained on only those two, so its weights focus on the features that distinguish them.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.llm.batches import filter_by_text, add_text_metrics
from searchtide.llm.training import Sigmoid, sample_features, normalize_rows

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Turkic": ("az", "kk", "tr", "uz"),
    "Finnic": ("et", "fi"),
    "Malayic": ("id", "ms"),
}

_LETTERS_ONLY = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 32 for byte in range(256)
).lower()
_FIBONACCI_MULTIPLIER = np.uint32(2654435769)


def compute_ngram_profiles(texts: list[bytes], feature_bits: int) -> np.ndarray:
    """Return each text's hashed byte n-gram counts (n = 2 to 4), square-root scaled and L2-normalized."""
    counts = np.zeros((len(texts), 1 << feature_bits), np.float32)
    for row, text in zip(counts, texts):
        letters = np.frombuffer(
            b" %b " % text.translate(_LETTERS_ONLY), np.uint8
        ).astype(np.uint32)
        ngrams = letters
        for offset in (1, 2, 3):
            ngrams = ngrams[:-1] << 8 | letters[offset:]
            row += np.bincount(
                ngrams * _FIBONACCI_MULTIPLIER >> (32 - feature_bits),
                minlength=len(row),
            )
    return normalize_rows(np.sqrt(counts))


def _contains_letters(texts: list[bytes]) -> np.ndarray:
    return np.array(
        [any(map(str.isalpha, text.decode(errors="replace"))) for text in texts]
    )


def fit_svm(
    features: np.ndarray, targets: np.ndarray, cost: float = 10.0, n_epochs: int = 30
) -> np.ndarray:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    Feature rows must have unit norm. Targets are 1 or -1; rows with a target of 0 are ignored.
    """
    rows = np.flatnonzero(targets)
    targets = targets.tolist()
    weights = np.zeros(features.shape[1], np.float32)
    duals = [0.0] * len(targets)
    rng = np.random.default_rng(0)
    for _ in range(n_epochs):
        for row in rng.permutation(rows).tolist():
            dual = min(
                max(
                    duals[row] + 1 - targets[row] * float(features[row] @ weights), 0.0
                ),
                cost,
            )
            if dual != duals[row]:
                weights += (dual - duals[row]) * targets[row] * features[row]
                duals[row] = dual
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A classifier with one SVM per class pair. A positive margin is a vote for the pair's first class."""

    classes: np.ndarray
    machines: dict[tuple[int, int], tuple[np.ndarray, Sigmoid]]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, classes: np.ndarray
    ) -> OneVsOneClassifier:
        """Fit a calibrated SVM for each pair of ``classes``, ignoring rows with other labels."""
        machines = {}
        for first, second in combinations(range(len(classes)), 2):
            targets = (labels == classes[first]).astype(int) - (
                labels == classes[second]
            )
            weights = fit_svm(features, targets)
            margins = (features @ weights)[targets != 0]
            is_positive = targets[targets != 0] > 0
            # Mirrored samples make the sigmoid symmetric, so a positive margin always maps above 0.5.
            calibrator = Sigmoid.fit(
                np.append(margins, -margins), np.append(is_positive, ~is_positive)
            )
            machines[first, second] = weights.astype(float), calibrator
        return cls(classes, machines)

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its lowest pairwise probability, which breaks ties."""
        votes = np.zeros((len(self.classes), len(features)))
        min_probs = np.ones_like(votes)
        for pair, (weights, calibrator) in self.machines.items():
            first_prob = calibrator(features @ weights)
            for class_idx, probability in zip(pair, (first_prob, 1 - first_prob)):
                votes[class_idx] += probability > 0.5
                min_probs[class_idx] = np.minimum(min_probs[class_idx], probability)
        best_idx = np.argmax(votes + min_probs / 2, axis=0)
        return self.classes[best_idx], min_probs[best_idx, np.arange(len(features))]


@dataclass(frozen=True)
class LanguageModel:
    feature_bits: int
    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.languages:
            has_letter = _contains_letters(texts)
            features = compute_ngram_profiles(texts, self.feature_bits).astype(float)
            family, family_score = self.families.decide(features)
            for name, classifier in self.languages.items():
                in_family = has_letter & (family == name)
                language[in_family], language_score = classifier.decide(
                    features[in_family]
                )
                score[in_family] = family_score[in_family] * language_score
        return language, score


def fit_language_model(
    examples: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    max_examples: int = 4000,
    feature_bits: int = 12,
) -> LanguageModel:
    """Fit a model on ``text`` and its language ``label``, skipping rows with a null or no letters.

    Uses at most ``max_examples`` rows, split evenly across languages. The model stores one vector
    of ``2 ** feature_bits`` weights for each pair of families and each pair of related languages.
    """
    features, languages = sample_features(
        examples.filter(F.col("text").rlike(r"\p{L}")),
        lambda texts: compute_ngram_profiles(texts, feature_bits),
        1 << feature_bits,
        max_examples,
    )
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    family = np.array(
        [family_by_language.get(language, language) for language in languages], object
    )
    names = np.unique(family)
    classifiers = {
        name: OneVsOneClassifier.fit(
            features, languages, np.unique(languages[family == name])
        )
        for name in names
    }
    return LanguageModel(
        feature_bits, OneVsOneClassifier.fit(features, family, names), classifiers
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the product of the family and language confidences.

    Every row, including duplicates, is classified on its full text. Exact ties go to the name that sorts
    first. Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had
    no training data. Existing ``lang_pred`` and ``score`` columns are replaced; others pass through.
    """
    return add_text_metrics(docs, text, model.predict, "lang_pred string, score double")


def drop_other_languages(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in a ``wanted`` language with a score of at least ``min_score``.

    ``wanted`` defaults to all languages the model was trained on. If it is omitted and the model had no
    training data, no text can be classified, so every row that contains a letter is kept.
    """
    if wanted is None and not model.languages:
        return filter_by_text(docs, text, _contains_letters)

    def should_keep(texts: list[bytes]) -> np.ndarray:
        language, score = model.predict(texts)
        is_wanted = (
            language != UNDETERMINED
            if wanted is None
            else np.isin(language, list(wanted))
        )
        return is_wanted & (score >= min_score)

    return filter_by_text(docs, text, should_keep)
