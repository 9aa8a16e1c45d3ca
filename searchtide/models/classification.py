"""Predict a category for every keyword from its words.

The model is naive Bayes, stored as a table of per-word weights and applied with a join, so it scales
with the vocabulary. Each word's category distribution is smoothed towards the prior: a word seen
once has little effect, and an unseen word has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.filters import columns_equal, all_not_null
from searchtide.functions.tasks import repartition_by_keys, estimate_num_partitions
from searchtide.functions.text import fold_spelling
from searchtide.operators.joins import join_lookup
from searchtide.workspace import materialize


def classify_keywords(
    facts: DataFrame, test_modulus: int = 5, smoothing: float = 20.0
) -> DataFrame:
    """Return each keyword's ``predicted`` category, along with its ``label`` and ``split``.

    Keywords with exactly one category are labelled. Those whose lowest id is a multiple of
    ``test_modulus`` are held out as ``test``; the rest are ``train``. ``smoothing`` is the number
    of keywords a word must appear in for its observed counts to outweigh the prior.
    """
    keywords = materialize(_label_keywords(facts, test_modulus))
    examples = keywords.filter(columns_equal(split="train"))
    n_examples = examples.agg(F.count("*")).scalar()
    priors = materialize(
        examples.groupBy("label")
        .count()
        .select("label", (F.col("count") / n_examples).alias("prior"))
    )

    by_word_and_label = examples.select(
        "label", F.explode("words").alias("word")
    ).groupBy("word", "label")
    weight = F.log1p(F.col("count") / (F.col("prior") * smoothing)).alias("evidence")
    # The collected list has at most one entry per category.
    model = (
        by_word_and_label.count()
        .join(priors, "label")
        .groupBy("word")
        .agg(F.collect_list(F.struct("label", "prior", weight)).alias("votes"))
    )

    words = keywords.select("keyword", F.explode("words").alias("word"))
    # Shuffle the weights before exploding the per-word arrays, then aggregate within each partition.
    n_partitions = estimate_num_partitions(
        keywords, F.array_size("words").cast("bigint") * priors.count()
    )
    packed = repartition_by_keys(
        join_lookup(words, model, ["word"]).select("keyword", "votes"),
        n_partitions,
        "keyword",
    )
    word_weights = packed.select("keyword", F.inline("votes"))
    scores = word_weights.groupBy("keyword", "label", "prior").agg(
        F.sum("evidence").alias("evidence")
    )
    score = F.round(F.log("prior") + F.col("evidence"), 9).alias("score")
    top_classes = scores.groupBy("keyword").agg(
        F.max(F.struct(score, "label")).alias("favourite")
    )

    # A category with no supporting words can only be predicted if it has the highest prior.
    majority_class = priors.agg(
        F.max(F.struct(F.log("prior").alias("score"), "label"))
    ).scalar()
    return keywords.join(top_classes, "keyword", "left").select(
        "keyword",
        "label",
        "split",
        F.greatest("favourite", majority_class)["label"].alias("predicted"),
    )


def compute_test_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the keyword count and prediction accuracy of the test split."""
    is_correct = F.col("predicted").eqNullSafe(F.col("label"))
    return predictions.filter(columns_equal(split="test")).agg(
        F.count("*").alias("n_keywords"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def _label_keywords(facts: DataFrame, test_modulus: int) -> DataFrame:
    keyword_categories = facts.groupBy("keyword", "trend_type").agg(
        F.min("id").alias("id")
    )
    keywords = keyword_categories.groupBy("keyword").agg(
        F.when(F.count("trend_type") == 1, F.max("trend_type")).alias("label"),
        F.min("id").alias("id"),
    )
    split = (
        F.when(~all_not_null("label"), "unlabelled")
        .when(F.col("id") % test_modulus == 0, "test")
        .otherwise("train")
    )
    words = F.regexp_extract_all(fold_spelling("keyword"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return keywords.select(
        "keyword", "label", split.alias("split"), F.array_distinct(words).alias("words")
    )
