"""Allow or block URLs using host and path rules, without joining the pages to the rules.

Each URL is expanded into the few candidate keys that a matching rule could have. A Bloom filter cascade,
built over the candidate keys of all pages, determines exactly which of them belong to a rule.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from searchtide.llm.batches import unique_column_name
from searchtide.llm.bloom import build_cascade, make_membership_filter_udf
from searchtide.workspace import delete_materialized, materialize, replace_materialized

ALLOW, BLOCK = "allow", "block"

# A cascade uses at most about 10 bytes per rule, regardless of the number of pages.
MAX_RULES_PER_CASCADE = 10_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_SHAPES_SCHEMA = "array<struct<verdict: string, n_labels: int, path_length: int>>"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    otherwise: str = ALLOW,
    max_rules_per_cascade: int = MAX_RULES_PER_CASCADE,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` (null, empty or starting with ``/``) and ``verdict`` (allow or block).
    Rows without a host or verdict are ignored; other malformed rows fail the job. A rule matches its host
    and all subdomains if its path is a prefix of the URL's. The longest match wins; ties go to the longer
    host, then to blocking. If no rule matches, ``rule`` is null and the verdict is ``otherwise``.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate pages are preserved, and
    rules are deduplicated. The four output columns are overwritten if present; others pass through.
    ``pages`` is read more than once and must not change between reads. Rule sets larger than
    ``max_rules_per_cascade`` are split into shards, with one pass per shard.
    """
    rule_keys = materialize(_build_rule_keys(rules))
    # At most one row per combination of verdict, host label count and path length.
    shapes = rule_keys.select("verdict", "n_labels", "path_length").distinct().collect()
    n_rules = rule_keys.count()
    n_keys = pages.count() * len(shapes)
    n_shards = math.ceil(n_rules / max_rules_per_cascade)
    candidate_keys = _candidate_keys(shapes)

    matches_col = unique_column_name(pages, "fits")
    checkpoint = None
    result = pages.withColumns(
        {"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}
    )
    all_candidates = result.select(candidate_keys.alias("keys"))
    result = result.withColumn(matches_col, F.array().cast("array<string>"))
    for shard in range(n_shards):
        if shard:
            # Materialize between passes so that no executor holds two cascades at once.
            result = checkpoint = (
                materialize(result)
                if checkpoint is None
                else replace_materialized(checkpoint, result)
            )
        shard_keys = rule_keys.filter(
            F.pmod(F.xxhash64("key"), F.lit(n_shards)) == shard
        ).select("key")
        # With this many hash functions, the first level has about as many false positives as there are rules.
        cascade = build_cascade(
            shard_keys,
            all_candidates,
            math.ceil(math.log2(2 + n_keys * n_shards / n_rules)),
        )
        filter_matching_keys = make_membership_filter_udf(
            pages.sparkSession, cascade.contains
        )
        result = result.withColumn(
            matches_col, F.concat(matches_col, filter_matching_keys(candidate_keys))
        )
    delete_materialized(rule_keys)

    best_match = F.array_max(F.transform(matches_col, _precedence))
    verdict = F.coalesce(best_match["verdict"], F.lit(otherwise))
    return result.withColumns({"rule": best_match["rule"], "verdict": verdict}).drop(
        matches_col
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    """Build an unambiguous rule key: verdicts have no space, hosts have no slash, and paths start with one."""
    return F.concat(verdict, F.lit(" "), host, path)


def _count_host_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _candidate_keys(shapes: list[Row]) -> Column:
    """Build a candidate key for each rule shape that the URL's ``host`` and ``path`` are long enough for."""
    host, path = F.col("host"), F.col("path")

    def can_match(shape: Column) -> Column:
        return (shape.path_length <= F.length(path)) & (
            shape.n_labels <= _count_host_labels(host)
        )

    def build_key(shape: Column) -> Column:
        domain = F.call_function("substring_index", host, F.lit("."), -shape.n_labels)
        return _rule_key(shape.verdict, domain, F.left(path, shape.path_length))

    shapes_array = F.from_json(
        F.lit(json.dumps([shape.asDict() for shape in shapes])), _RULE_SHAPES_SCHEMA
    )
    return F.transform(F.filter(shapes_array, can_match), build_key)


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    key = _rule_key(verdict, host, path)
    is_valid = (
        verdict.isin(ALLOW, BLOCK)
        & ~host.contains("/")
        & ((path == "") | path.startswith("/"))
    )
    valid_key = F.when(is_valid, key).otherwise(
        F.raise_error(F.concat(F.lit("Malformed URL rule: "), key))
    )
    shape_cols = [
        verdict,
        _count_host_labels(host).alias("n_labels"),
        F.length(path).alias("path_length"),
    ]
    return (
        rules.filter((host != "") & verdict.isNotNull())
        .select(valid_key.alias("key"), *shape_cols)
        .distinct()
    )


def _precedence(key: Column) -> Column:
    verdict, rule = (F.split(key, " ", 2)[i] for i in (0, 1))
    lengths = [
        F.length(rule).alias("length"),
        F.length(F.substring_index(rule, "/", 1)).alias("host_length"),
    ]
    return F.struct(*lengths, verdict.alias("verdict"), rule.alias("rule"))
