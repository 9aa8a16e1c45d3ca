"""Toxicity scoring with two interpolated Kneser-Ney models, one for toxic and one for ordinary text.

For class ``c``, word ``w`` and preceding word ``h``::

    P_c(w | h) = max(N_c(. h w) - D, 0) / N_c(. h .)  +  backoff_c(h) * P_c(w)
    P_c(w)     = max(N_c(. w) - D, 0) / N_c(. .)      +  backoff_c    * P_shared(w)

Each ``N`` is a continuation count: the number of distinct words seen in the position of a dot.
Duplicated passages therefore count once. ``P_shared`` is built from the counts discounted from both
classes. An n-gram that is too rare or too evenly distributed to discriminate between the classes is
fully discounted, so it is equally likely in both models and adds no noise to the likelihood ratio.

An insult may have many inflected forms, each too rare to be learned. In ``P_c(w)``, a rare or unseen
word therefore falls back to its stem, pooling its counts with the other rare words of that stem.

Counts are aggregated in Spark over all labelled texts. For scoring, the model's most frequent entries
are broadcast, and words that need any other entry are looked up with joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtide.llm.batches import (
    iter_text_chunks,
    unique_column_name,
    utf8,
    add_text_metrics,
)
from searchtide.llm.hashing import find_sorted_indices
from searchtide.llm.training import Sigmoid
from searchtide.llm.words import ALPHANUMERIC, Words, mix_hash
from searchtide.operators.joins import broadcast_if_small, join_lookup
from searchtide.workspace import materialize, temporary_steps

# Truncating words to five characters approximates stemming in many languages (McNamee et al., 2009).
_STEM_LENGTH = 5

_CLASSES = ("ordinary", "toxic")
_SCORES_SCHEMA = (
    "toxic_log_likelihood double, ordinary_log_likelihood double, score double"
)
_PARTIAL_SUMS_SCHEMA = "n_words bigint, ordinary double, toxic double, deferred array<struct<history:int,word:int,stem:int>>"

# A smaller bitmap has more false positives, which only sends more tokens through the joins.
_BITMAP_WORDS_PER_KEY = 4
_MAX_BITMAP_WORDS = 1 << 21


@dataclass(frozen=True)
class ClassTable:
    """Lookup table of sorted keys with one value per class. A trailing row holds the default values.

    If it holds only the most frequent keys of a larger table, each omitted key has a bit set in ``marks``.
    """

    keys: np.ndarray
    values: np.ndarray
    marks: np.ndarray | None = None

    @classmethod
    def of(
        cls, entries: DataFrame, default_values: np.ndarray, max_entries: int
    ) -> ClassTable:
        """Build a table from rows with a ``key``, its frequency ``seen``, and one value per class."""
        top_entries = entries.orderBy(F.desc("seen"), "key").limit(max_entries)
        collected = top_entries.drop("seen").toArrow().sort_by("key")
        values = np.column_stack([collected[name].to_numpy() for name in _CLASSES])
        n_omitted = (
            entries.count() - len(collected) if len(collected) == max_entries else 0
        )
        bitmap = (
            _marks(entries.join(top_entries, "key", "left_anti"), n_omitted)
            if n_omitted
            else None
        )
        return cls(
            collected["key"].to_numpy(), np.vstack([values, default_values]), bitmap
        )

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return find_sorted_indices(self.keys, keys) < len(self.keys)

    def defers(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that must be looked up in the full table."""
        if self.marks is None:
            return np.zeros(len(keys), bool)
        bits = keys.astype(np.int64) % (64 * len(self.marks) - 1)
        is_deferred = self.marks[bits >> 6] >> (bits & 63) & 1 == 1
        is_deferred[is_deferred] = ~self.holds(keys[is_deferred])
        return is_deferred

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values.take(find_sorted_indices(self.keys, keys), axis=0)


@dataclass(frozen=True)
class Smoothing:
    """Smoothing and feature selection parameters.

    An n-gram keeps its class-specific counts, minus ``discount``, if it is at least ``min_ratio`` times as
    frequent in one class as in the other and its G statistic exceeds ``caution`` times ln n, for n n-grams.
    A word is rare if it follows fewer than ``min_contexts`` distinct words. At most ``max_entries`` unigrams,
    bigrams and histories each are broadcast; the rest are joined, so this limit does not affect scores.
    """

    discount: float = 0.75
    min_ratio: float = 8.0
    caution: float = 2.0
    min_contexts: int = 10
    max_entries: int = 250_000


@dataclass(frozen=True)
class ToxicityModel:
    """Unigram, bigram and backoff tables. If too large to broadcast, the full tables are in ``stored``."""

    words: ClassTable
    pairs: ClassTable
    backoffs: ClassTable
    calibration: Sigmoid | None = None
    stored: tuple[DataFrame, ...] = ()

    @property
    def fits_in_memory(self) -> bool:
        return all(
            table.marks is None for table in (self.words, self.pairs, self.backoffs)
        )

    def probabilities(
        self, histories: np.ndarray, words: np.ndarray, stems: np.ndarray
    ) -> np.ndarray:
        """Return each word's probability given its history, under the ordinary and toxic models."""
        unigram_probs = self.words[np.where(self.words.holds(words), words, stems)]
        return (
            self.pairs[_pair_ids(histories, words)]
            + self.backoffs[histories] * unigram_probs
        )

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.fits_in_memory:
            raise ValueError(
                "Part of this model is stored in tables; use score_toxicity"
            )
        word_counts, *log_prob_sums, _ = self.partial_sums(texts)
        ordinary, toxic = (
            total / np.maximum(word_counts, 1) for total in log_prob_sums
        )
        probability = self.calibration(toxic - ordinary) if self.calibration else 0.0
        return toxic, ordinary, np.where(word_counts > 0, probability, 0.0)

    def partial_sums(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Return each text's word count, per-class log-probability sums, and words deferred to joins."""
        words = Words.of(texts, ALPHANUMERIC)
        ids = word_ids(words)
        stems = stem_ids(words)
        text_indices = words.owners()
        histories = words.preceding(ids)
        is_deferred = self.pairs.defers(
            _pair_ids(histories, ids)
        ) | self.backoffs.defers(histories)
        if self.words.marks is not None:
            is_deferred |= self.words.defers(ids) | (
                self.words.defers(stems) & ~self.words.holds(ids)
            )
        log_probs = np.log(self.probabilities(histories, ids, stems))
        log_probs[is_deferred] = 0
        offsets = (
            text_indices[is_deferred]
            .searchsorted(np.arange(len(texts) + 1))
            .astype(np.int32)
        )
        columns = [column[is_deferred] for column in (histories, ids, stems)]
        deferred = pa.StructArray.from_arrays(columns, ["history", "word", "stem"])
        sums = (
            np.bincount(text_indices, class_log_probs, len(texts))
            for class_log_probs in log_probs.T
        )
        return words.counts(), *sums, pa.ListArray.from_arrays(offsets, deferred)


def word_ids(words: Words) -> np.ndarray:
    return (words.hashes >> 32).astype(np.int32)


def stem_ids(words: Words) -> np.ndarray:
    return (words.stems(_STEM_LENGTH) >> 32).astype(np.int32)


def _pair_ids(histories: np.ndarray, words: np.ndarray) -> np.ndarray:
    return histories.astype(np.int64) << 32 | words.view(np.uint32)


def fit_toxicity_model(
    examples: DataFrame, smoothing: Smoothing = Smoothing()
) -> ToxicityModel:
    """Fit the model on all rows of ``text`` and ``label`` (1 toxic, 0 not), dropping rows with a null."""
    examples = examples.select(
        "text", (F.col("label").cast("int") == 1).alias("is_toxic")
    ).dropna()
    with temporary_steps() as persist:
        bigrams = materialize(_count_pairs(examples))
        continuation_counts = [
            F.count_if(F.col(name) > 0).alias(name) for name in _CLASSES
        ]
        unigrams = (
            bigrams.groupBy("word")
            .agg(*continuation_counts)
            .join(_word_stems(examples), "word")
        )
        is_rare = F.col("ordinary") + F.col("toxic") < smoothing.min_contexts
        pooled = unigrams.groupBy(
            F.when(is_rare, F.col("stem")).otherwise(F.col("word")).alias("word")
        )
        unigrams = materialize(
            pooled.agg(*[F.sum(name).alias(name) for name in _CLASSES])
        )
        unigram_table, oov_probs = _build_unigram_table(unigrams, smoothing)
        tables = [unigram_table, *_build_bigram_tables(bigrams, smoothing)]
        defaults = [oov_probs, np.zeros(2), np.ones(2)]
        model = ToxicityModel(
            *[
                ClassTable.of(*args, smoothing.max_entries)
                for args in zip(tables, defaults)
            ]
        )
        if not model.fits_in_memory:
            model = replace(model, stored=tuple(map(persist, tables)))
    with temporary_steps():
        return replace(model, calibration=_calibrate(examples, model))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add each class's mean log-likelihood per word, and the toxicity probability as ``score``.

    Every row, including duplicates, is scored on its full text. A text that is null or has no words gets 0
    in all three columns, and a model fitted on empty data always scores 0. Other columns pass through;
    existing ``toxic_log_likelihood``, ``ordinary_log_likelihood`` and ``score`` columns are overwritten.
    """
    if model.fits_in_memory:
        return add_text_metrics(docs, text, model.score, _SCORES_SCHEMA)
    join_key = unique_column_name(docs, "digest")
    scores_col = unique_column_name(docs, "scores")
    scores_by_digest = _score_with_joins(
        docs.select(utf8(text).alias("text")), model
    ).toDF(join_key, scores_col)
    scored = join_lookup(
        docs.withColumn(join_key, _digest(text)), scores_by_digest, [join_key], "left"
    )
    field_names = scores_by_digest.schema[scores_col].dataType.names
    return scored.withColumns(
        {name: F.col(scores_col)[name] for name in field_names}
    ).drop(join_key, scores_col)


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(utf8(text), F.lit(b"")), 256))


def _score_with_joins(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the digest and a struct of scores for each distinct ``text``."""
    with temporary_steps() as persist:
        partial_sums = add_text_metrics(
            texts, "text", replace(model, stored=()).partial_sums, _PARTIAL_SUMS_SCHEMA
        )
        with_ids = partial_sums.withColumns(
            {"digest": _digest("text"), "text_no": F.monotonically_increasing_id()}
        )
        partial_sums = materialize(with_ids.drop("text"))
        deferred_sums = _sum_log_probs_with_joins(
            partial_sums.select("text_no", F.inline("deferred")), model
        )
        ordinary, toxic = (
            (F.col(name) + F.zeroifnull(F.col("rest")[name]))
            / F.greatest("n_words", F.lit(1))
            for name in _CLASSES
        )
        probability = F.lit(0.0)
        if model.calibration:
            logit = (toxic - ordinary) * float(model.calibration.slope) + float(
                model.calibration.shift
            )
            probability = F.when(
                F.col("n_words") > 0, 1 / (1 + F.exp(-logit))
            ).otherwise(probability)
        scores = (
            F.struct(toxic, ordinary, probability)
            .cast(f"struct<{_SCORES_SCHEMA}>")
            .alias("scores")
        )
        return persist(
            partial_sums.join(deferred_sums, "text_no", "left")
            .select("digest", scores)
            .dropDuplicates(["digest"])
        )


def _sum_log_probs_with_joins(tokens: DataFrame, model: ToxicityModel) -> DataFrame:
    """Sum each class's log-probabilities from the stored tables by ``text_no``, into the struct ``rest``."""
    unigrams, bigrams, backoffs = model.stored
    lookups = [
        ("by_stem", unigrams, F.col("stem")),
        ("by_word", unigrams, F.col("word")),
        ("by_pair", bigrams, _pair_key()),
        ("backoff", backoffs, F.col("history")),
    ]
    for name, table, join_key in lookups:
        values = table.select("key", F.struct(*_CLASSES).alias(name))
        tokens = tokens.withColumn("key", join_key).join(values, "key", "left")

    def sum_log_probs(name: str, oov_prob: float) -> Column:
        by_stem, by_word, by_pair, backoff = (
            F.col(lookup)[name] for lookup, _, _ in lookups
        )
        unigram_prob = F.coalesce(by_word, by_stem, F.lit(oov_prob))
        return F.sum(
            F.log(
                F.zeroifnull(by_pair) + F.coalesce(backoff, F.lit(1.0)) * unigram_prob
            )
        ).alias(name)

    sums = map(sum_log_probs, _CLASSES, model.words.values[-1].tolist())
    return tokens.groupBy("text_no").agg(F.struct(*sums).alias("rest"))


def _pair_key() -> Column:
    """Build the bigram key from the ``history`` and ``word`` columns, matching ``_pair_ids``."""
    history = F.col("history").cast("bigint")
    word = F.col("word").cast("bigint")
    return F.shiftleft(history, 32).bitwiseOR(word.bitwiseAND(2**32 - 1))


def _marks(entries: DataFrame, n_entries: int) -> np.ndarray:
    """Build a bitmap with a bit set per ``key``. The modulus is odd so both halves of a bigram key count."""
    bitmap = np.zeros(
        min(_BITMAP_WORDS_PER_KEY * n_entries, _MAX_BITMAP_WORDS), np.int64
    )
    bits = entries.select(F.pmod("key", F.lit(64 * len(bitmap) - 1)).alias("bit"))
    bitmap_words = bits.groupBy(F.shiftright("bit", 6)).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit % 64))"))
    )
    indices, values = (column.to_numpy() for column in bitmap_words.toArrow().columns)
    bitmap[indices] = values
    return bitmap


def _count_pairs(examples: DataFrame) -> DataFrame:
    """Count the distinct words preceding each (``history``, ``word``) bigram, per class."""
    n_shards = 8 * int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
            for label in (False, True):
                for texts in iter_text_chunks(batch["text"].filter(is_toxic == label)):
                    yield _distinct_triples(texts, label, n_shards)

    # Packing trigrams into arrays halves the shuffle size. All trigrams ending in a bigram share a shard.
    packed = examples.select(utf8("text").alias("text"), "is_toxic").mapInArrow(
        extract_trigrams,
        "shard int, is_toxic boolean, before array<int>, history array<int>, word array<int>",
    )
    trigrams = packed.repartition("shard").select(
        "shard", "is_toxic", F.inline(F.arrays_zip("before", "history", "word"))
    )
    counts = [
        F.count_if(~F.col("is_toxic")).alias("ordinary"),
        F.count_if("is_toxic").alias("toxic"),
    ]
    return (
        trigrams.distinct()
        .groupBy("shard", "history", "word")
        .agg(*counts)
        .drop("shard")
    )


def _distinct_triples(
    texts: list[bytes], is_toxic: bool, n_shards: int
) -> pa.RecordBatch:
    words = Words.of(texts, ALPHANUMERIC)
    word = word_ids(words)
    history = words.preceding(word)
    before = words.preceding(history)
    bigram_hash = mix_hash(_pair_ids(history, word).view(np.uint64))
    shard = (bigram_hash % n_shards).astype(np.int32)
    unique_indices = np.unique(bigram_hash + before.view(np.uint32), return_index=True)[
        1
    ]
    unique_indices = unique_indices[np.argsort(shard[unique_indices])]
    shards, shard_starts = np.unique(shard[unique_indices], return_index=True)
    offsets = np.append(shard_starts, len(unique_indices)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, ids[unique_indices])
        for ids in (before, history, word)
    ]
    names = ["shard", "is_toxic", "before", "history", "word"]
    return pa.record_batch(
        [shards, np.full(len(shards), is_toxic), *list_arrays], names
    )


def _word_stems(examples: DataFrame) -> DataFrame:
    """Return one row per distinct ``word``, with its ``stem``."""

    def extract_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                words = Words.of(texts, ALPHANUMERIC)
                ids, first_indices = np.unique(word_ids(words), return_index=True)
                yield pa.record_batch(
                    [ids, stem_ids(words)[first_indices]], ["word", "stem"]
                )

    vocabulary = examples.select(utf8("text").alias("text")).mapInArrow(
        extract_vocabulary, "word int, stem int"
    )
    return vocabulary.groupBy("word").agg(F.min("stem").alias("stem"))


def _compute_g_statistic(
    counts: DataFrame, smoothing: Smoothing
) -> tuple[Column, np.ndarray]:
    """Return each n-gram's G statistic (0 if it is not discriminative) and the total count per class."""
    n_tests, *totals = counts.agg(
        F.count("*"), *[F.zeroifnull(F.sum(name)) for name in _CLASSES]
    ).first()
    if not all(totals):
        return F.lit(0.0), np.maximum(totals, 1)
    rates = [F.col(name) / total for name, total in zip(_CLASSES, totals)]
    pooled_rate = (F.col("ordinary") + F.col("toxic")) / sum(totals)
    terms = [
        F.col(name) * F.log(rate / pooled_rate) for name, rate in zip(_CLASSES, rates)
    ]
    statistic = 2 * sum(map(F.zeroifnull, terms))
    is_significant = statistic > smoothing.caution * math.log(n_tests)
    meets_min_ratio = F.greatest(*rates) >= smoothing.min_ratio * F.least(*rates)
    return F.when(is_significant & meets_min_ratio, statistic).otherwise(0.0), np.array(
        totals
    )


def _discounted_count(class_name: str, smoothing: Smoothing) -> Column:
    return F.greatest(F.col(class_name) - smoothing.discount, F.lit(0.0))


def _build_unigram_table(
    unigrams: DataFrame, smoothing: Smoothing
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``P_c(w)`` table and the out-of-vocabulary probabilities, estimated from stems seen once."""
    g_statistic, totals = _compute_g_statistic(unigrams, smoothing)
    frequency = F.col("ordinary") + F.col("toxic")
    vocabulary = unigrams.filter(frequency > 1)
    class_counts = [
        F.when(g_statistic > 0, _discounted_count(name, smoothing)).otherwise(0.0)
        for name in _CLASSES
    ]
    vocab_mass, *class_mass = vocabulary.agg(
        *[F.zeroifnull(F.sum(count)) for count in (frequency, *class_counts)]
    ).first()
    backoffs = 1 - np.array(class_mass) / totals
    shared_mass = int(totals.sum()) - sum(class_mass) + 1
    shared_prob = (frequency - sum(class_counts)) / shared_mass
    probs = [
        (count / total + shared_prob * backoff).alias(name)
        for name, count, total, backoff in zip(
            _CLASSES, class_counts, totals.tolist(), backoffs.tolist()
        )
    ]
    entries = vocabulary.select(
        F.col("word").alias("key"), frequency.alias("seen"), *probs
    )
    return entries, (1 - (vocab_mass - sum(class_mass)) / shared_mass) * backoffs


def _build_bigram_tables(
    bigrams: DataFrame, smoothing: Smoothing
) -> tuple[DataFrame, DataFrame]:
    """Return the tables for the discounted term of ``P_c(w | h)`` and for ``backoff_c(h)``."""
    discriminative = materialize(
        bigrams.filter(_compute_g_statistic(bigrams, smoothing)[0] > 0)
    )
    continuations = bigrams.join(
        broadcast_if_small(discriminative.select("history")), "history", "left_semi"
    )
    totals = F.struct(*[F.sum(name).alias(name) for name in _CLASSES]).alias("totals")
    probs = [
        (
            _discounted_count(name, smoothing)
            / F.greatest(F.col("totals")[name], F.lit(1))
        ).alias(name)
        for name in _CLASSES
    ]
    frequency = (F.col("ordinary") + F.col("toxic")).alias("seen")
    with_totals = join_lookup(
        discriminative, continuations.groupBy("history").agg(totals), ["history"]
    )
    entries = materialize(
        with_totals.select("history", _pair_key().alias("key"), frequency, *probs)
    )
    backoff_weights = [(1 - F.sum(name)).alias(name) for name in _CLASSES]
    backoffs = entries.groupBy(F.col("history").alias("key")).agg(
        F.sum("seen").alias("seen"), *backoff_weights
    )
    return entries.drop("history"), backoffs


def _calibrate(examples: DataFrame, model: ToxicityModel) -> Sigmoid | None:
    """Fit Platt scaling on a histogram of all log-likelihood ratios (small, as they are at most in the tens)."""
    scored = score_toxicity(examples, model).filter(
        F.col("ordinary_log_likelihood") < 0
    )
    margin = F.round(
        F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood"), 3
    ).alias("margin")
    histogram = scored.groupBy(margin, "is_toxic").count().toArrow()
    histogram = histogram.sort_by([("margin", "ascending"), ("is_toxic", "ascending")])
    return (
        Sigmoid.fit(*(column.to_numpy() for column in histogram.columns))
        if len(histogram)
        else None
    )
