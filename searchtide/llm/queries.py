"""Queries that apply the operators to a directory of tables, stored as ``<data_dir>/<name>.parquet``.

``documents``   doc_id, text, lang, source
``labels``      doc_id, quality, toxic
``benchmark``   item_id, text
``pages``       page_id, url
``embeddings``  vec_id, embedding, label

The classifiers fit on a training split, score all documents, and flag the test split as ``held_out``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtide.llm import language, quality, toxicity
from searchtide.llm.batches import map_rows, utf8
from searchtide.llm.chat import parse_turns, unescape
from searchtide.llm.decontamination import find_contamination
from searchtide.llm.embedding_duplicates import (
    CollisionCounter,
    find_embedding_components,
)
from searchtide.llm.licenses import scan_licenses
from searchtide.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_components,
)
from searchtide.llm.packing import pack_documents
from searchtide.llm.tokens import Tokenizer, count_tokens
from searchtide.llm.training import get_labelled_texts
from searchtide.llm.url_filter import ALLOW, BLOCK, apply_url_rules

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(utf8("doc_id")) % n_folds).eqNullSafe(fold).alias("held_out")


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "matches"
    )


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``chat.format_conversations_sorted`` and hash its turns and loss-span text.

    SHA-256 cannot be parallelised, so a conversation's chunks are streamed sequentially through one task.
    """

    def hash_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, chunks in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for _, text, spans in chunks:
                formatted_chars += len(text)
                for role, content in parse_turns(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                for span in spans:
                    loss_text = unescape(text[span["start"] : span["end"]])
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    schema = (
        f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return map_rows(
        formatted.select("conv_id", "text", "loss_spans"), hash_conversations, schema
    )


def build_sequence_layout(
    docs: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Pack documents by token count, treating identical texts as duplicate clusters.

    The vocabulary defaults to ``VOCABULARY_FILE`` in the directory given by the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer = Tokenizer(
        vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    clustered = docs.select(
        "doc_id", "source", "text", F.xxhash64("text").alias("cluster")
    )
    return pack_documents(count_tokens(clustered, tokenizer))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 2,048-token sequences."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
    WITH split AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM split p LEFT JOIN (VALUES {", ".join(map(repr, URL_RULES))}) r(verdict, host, path)
      ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage, and summarise the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"), benchmark
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
    windows AS (
        SELECT item_id, width,
               unnest(list_transform(range(1, len(words) - width + 2),
                                     lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
        FROM items WHERE width > 0),
    runs AS (
        SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first_word,
               unnest(list_transform(range(1, len(words) - width + 2),
                                     lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
        FROM docs, (SELECT DISTINCT width FROM windows)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word
        FROM runs JOIN windows USING (phrase))
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's toxicity probability; scores of 0.3 or more are predicted toxic."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    examples = get_labelled_texts(
        docs, read_table(spark, data_dir, "labels").filter(~held_out), "toxic"
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(examples)),
        held_out,
        0.3,
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with a word-bigram Jaccard similarity of at least 0.8."""
    return find_near_duplicate_components(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model on the documents that are not held out."""
    examples = docs.filter(~_in_fold(1, 3)).select("text", F.col("lang").alias("label"))
    return language.fit_language_model(examples)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(docs, train_language_model(docs))
    return predictions.select("doc_id", _in_fold(1, 3), "lang_pred", "score")


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a quality model on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    examples = get_labelled_texts(
        read_table(spark, data_dir, "documents"), labels, "quality"
    )
    return quality.fit_quality_model(examples)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality; scores of 0.5 or more are predicted good."""
    scored = quality.score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, _in_fold(1, 3), 0.5)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label vectors with a cosine similarity of at least 0.93."""
    return find_embedding_components(
        read_table(spark, data_dir, "embeddings"), CollisionCounter(min_cosine=0.93)
    )
