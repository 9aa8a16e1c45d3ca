"""Detection of near-duplicate keywords: spelling variants and typos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtide.functions.text import fold_spelling
from searchtide.operators.components import connected_components
from searchtide.operators.joins import join_lookup
from searchtide.workspace import materialize, temporary_steps


def keyword_spelling_groups(facts: DataFrame) -> DataFrame:
    """Aggregate keywords that differ only in case, accents, Unicode form or whitespace."""
    spellings = facts.groupBy("keyword").agg(
        F.count("*").alias("n_rows"), F.sum("value").alias("total")
    )
    return spellings.groupBy(fold_spelling("keyword").alias("folded")).agg(
        F.count("*").alias("n_spellings"),
        _most_frequent_keyword().alias("main_spelling"),
        F.sum("total").alias("total"),
    )


def keyword_typo_clusters(facts: DataFrame) -> DataFrame:
    """Cluster keywords connected by single-character edits and pick each cluster's main spelling."""
    with temporary_steps() as persist_result:
        keywords = materialize(
            facts.groupBy("keyword").agg(F.count("*").alias("n_rows"))
        )
        components = connected_components(
            build_one_edit_edges(keywords)
        ).withColumnRenamed("node", "keyword")
        clusters = (
            components.join(keywords, "keyword")
            .groupBy("component")
            .agg(
                _most_frequent_keyword().alias("main_spelling"),
                F.count("*").alias("cluster_size"),
            )
        )
        return persist_result(
            join_lookup(components, clusters, ["component"]).drop("component")
        )


def build_one_edit_edges(keywords: DataFrame) -> DataFrame:
    """Build enough edges to connect all keywords at edit distance 1, and no others.

    Each keyword is expanded into itself (``gap`` 0) and one deletion variant (``remainder``) per
    character position. A variant that is itself a keyword indicates an insertion. Keywords with the
    same variant and position differ by a substitution; they are linked to the smallest keyword in
    the group rather than pairwise. Skew is bounded regardless of the number of keywords: a variant
    is shared by at most one keyword per position and character.
    """
    deletion_pos = F.col("gap")
    deletion_variant = F.concat(
        F.left("keyword", deletion_pos - 1), F.substr("keyword", deletion_pos + 1)
    )
    variants = keywords.select(
        "keyword", F.explode(F.sequence(F.lit(0), F.length("keyword"))).alias("gap")
    ).withColumn("remainder", deletion_variant)

    variant_is_keyword = F.min("gap").over(Window.partitionBy("remainder")) == 0
    min_keyword = F.min("keyword").over(Window.partitionBy("remainder", "gap"))
    candidates = variants.repartition("remainder").withColumn("alike", min_keyword)
    target = F.when(variant_is_keyword, F.col("remainder")).otherwise(F.col("alike"))
    edges = candidates.select("keyword", target.alias("partner"))
    return edges.filter(F.col("keyword") != F.col("partner"))


def _most_frequent_keyword() -> Column:
    return F.min_by("keyword", F.struct(-F.col("n_rows"), "keyword"))
