"""Pipeline that turns raw documents into a packed training sequence layout.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage
except the last filters rows without changing the schema. ``sf_dir`` contains the input tables described in
``searchtide.llm.queries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.llm import queries
from searchtide.llm.decontamination import drop_contaminated
from searchtide.llm.language import drop_other_languages
from searchtide.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from searchtide.llm.quality import drop_low_quality
from searchtide.workspace import delete_materialized, temporary_steps


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or whose nearest labelled neighbours are mostly low quality."""
    return drop_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not confidently classified as a known language."""
    return drop_other_languages(
        docs, queries.train_language_model(docs), min_score=0.65
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, each containing at most one document per source."""
    return queries.build_sequence_layout(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = raw_docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_steps() as materialize_result:
            previous_docs, docs = docs, materialize_result(stage(spark, docs, sf_dir))
        if previous_docs is not raw_docs:
            delete_materialized(previous_docs)
    return docs
