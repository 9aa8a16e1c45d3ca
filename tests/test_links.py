"""Test spelling groups, typo clusters and request chains against brute-force reference implementations."""

import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from searchtide import workspace
from searchtide.operators import chains, components, spelling
from searchtide.plans import audits, scales
from searchtide.plans.common import ANCHOR_KEYWORD, YEAR_RANGE
from searchtide.sources.inputs import Inputs
from tests.support import (
    make_responses,
    assert_rows,
    make_df,
    read_input_rows,
    collect_tuples,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("many_tasks")
    return request.getfixturevalue(request.param)


def collect_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def is_one_edit_apart(a, b):
    shorter, longer = sorted([a, b], key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def weights_by_response(data_dir):
    filters = {
        "status": "ok",
        "geo": "VN",
        "cat": 0,
        "gprop": "",
        "timeframe": YEAR_RANGE.timeframe,
    }
    response_weights = {}
    for row in read_input_rows(data_dir, "interest_responses"):
        if all(row[name] == value for name, value in filters.items()):
            weights = Counter()
            for point in filter(None, row["timeline"] or []):
                for position, (keyword, score) in enumerate(
                    zip(row["keywords"], point["scores"] or [])
                ):
                    if (
                        keyword is not None
                        and row["keywords"].index(keyword) == position
                    ):
                        weights[keyword] += score or 0
            response_weights[row["response_id"]] = +weights
    return response_weights


def test_spelling_groups(spark, data_dir):
    groups = defaultdict(list)
    for row in read_input_rows(data_dir, "trend_facts"):
        decomposed = unicodedata.normalize("NFD", row["keyword"].lower())
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )
        groups[" ".join(unaccented.replace("đ", "d").split())].append(row)

    expected = []
    for normalized_keyword, rows in groups.items():
        counts = Counter(row["keyword"] for row in rows)
        values = [row["value"] for row in rows if row["value"] is not None]
        canonical_spelling = min(
            counts, key=lambda keyword: (-counts[keyword], keyword)
        )
        expected.append(
            (
                normalized_keyword,
                len(counts),
                canonical_spelling,
                sum(values) if values else None,
            )
        )
    assert_rows(audits.keyword_spelling_groups(spark, data_dir), expected)


def test_typo_clusters(spark, data_dir):
    counts = Counter(row["keyword"] for row in read_input_rows(data_dir, "trend_facts"))
    clusters = collect_components(
        pair for pair in combinations(counts, 2) if is_one_edit_apart(*pair)
    )
    expected = [
        (
            keyword,
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for keyword, cluster in clusters.items()
    ]
    assert expected
    assert_rows(audits.keyword_typo_clusters(spark, data_dir), expected)


def test_typo_clusters_clean_up_intermediate_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _spark: str(tmp_path))
    assert audits.keyword_typo_clusters(spark, awkward_dir).count() > 0
    assert len(list((tmp_path / "searchtide").iterdir())) == 1


@settings(max_examples=15, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.sets(st.text("ab🎵 ", max_size=5), min_size=10, max_size=40))
def test_one_edit_edges_are_valid_and_preserve_connectivity(spark, words):
    edges = collect_tuples(
        spelling.build_one_edit_edges(
            make_df(spark, "keyword string", [(word,) for word in words])
        )
    )
    assert all(is_one_edit_apart(*edge) for edge in edges)
    assert collect_components(edges) == collect_components(
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    )


def test_substitution_variants_produce_linear_edge_count(spark):
    variants_df = make_df(
        spark, "keyword string", [(f"tập {chr(0x4E00 + n)}",) for n in range(2000)]
    )
    assert spelling.build_one_edit_edges(variants_df).count() == 1999


def test_connected_components_converges_quickly_on_path_and_star_graphs(
    spark, monkeypatch
):
    nodes = Random(0).sample(range(3000), 3000)
    edges = [
        *pairwise(nodes[:500]),
        *((nodes[500], leaf) for leaf in nodes[501:2000]),
        (-1, -1),
    ]
    edges += [(nodes[i], nodes[i + 1]) for i in range(2000, 3000, 2)] * 2

    write_calls = []
    original_write_step = workspace._write_step
    monkeypatch.setattr(
        workspace,
        "_write_step",
        lambda *args: write_calls.append(1) or original_write_step(*args),
    )
    components_df = components.connected_components(
        make_df(spark, "a int, b int", edges)
    )
    assert_rows(
        components_df,
        [
            (node, min(component))
            for node, component in collect_components(edges).items()
            if node >= 0
        ],
    )
    assert len(write_calls) <= 11


def test_comparable_groups(spark, data_dir):
    response_weights = weights_by_response(data_dir).values()
    groups = collect_components(
        (a, b) for weights in response_weights for a in weights for b in weights
    )
    expected = [(keyword, min(group), len(group)) for keyword, group in groups.items()]
    assert_rows(scales.comparable_keyword_groups(spark, data_dir), expected)


def test_calibration(spark, data_dir):
    weights_latest_first = [
        weights
        for _, weights in sorted(weights_by_response(data_dir).items(), reverse=True)
    ]
    visited = {}
    next_frontier = {ANCHOR_KEYWORD: (0, None, 1.0)}
    while next_frontier:
        visited.update(next_frontier)
        frontier, next_frontier = next_frontier, {}
        for weights in weights_latest_first:
            parent = min(weights.keys() & frontier, default=None)
            for keyword in weights.keys() - visited if parent is not None else ():
                hops, _, popularity = frontier[parent]
                next_frontier.setdefault(
                    keyword,
                    (hops + 1, parent, popularity * weights[keyword] / weights[parent]),
                )
    expected = [(keyword, *calibration) for keyword, calibration in visited.items()]
    weights_df = chains.compute_response_weights(
        Inputs(spark, data_dir).responses(), YEAR_RANGE
    )
    assert_rows(chains.calibrate_through_chains(weights_df, ANCHOR_KEYWORD), expected)


def test_calibration_multiplies_ratios_along_chain_and_stops_at_zero_weight(spark):
    keywords = [f"k{number}" for number in range(50)]
    responses = [
        (
            list(pair),
            YEAR_RANGE.timeframe,
            {"2020-01-05": [100, 0 if pair[1] == "k36" else 99]},
        )
        for pair in pairwise(keywords)
    ]
    weights_df = chains.compute_response_weights(
        make_responses(spark, responses), YEAR_RANGE
    )
    calibrated_df = chains.calibrate_through_chains(weights_df, "k0").drop(
        "via_keyword"
    )
    assert_rows(
        calibrated_df,
        [(keyword, hops, 0.99**hops) for hops, keyword in enumerate(keywords[:36])],
    )
