"""Tests for URL rules and their Bloom filter cascade. All hosts are synthetic."""

from random import Random

import pyarrow as pa
import pytest

from searchtide.llm import queries
from searchtide.llm.bloom import build_cascade
from searchtide.llm.url_filter import apply_url_rules
from tests.llm.support import collect_ordered_by_id, with_clashing_columns
from tests.support import assert_matches_sql, get_executed_plan, make_df

RULES_SCHEMA = "verdict string, host string, path string"


def make_pages(spark, urls):
    return make_df(spark, "page_id bigint, url string", enumerate(urls))


def test_cascade_corrects_all_first_level_false_positives(spark):
    keys = [f"key {i}" for i in range(20_000)]
    members_df = make_df(spark, "key string", [(key,) for key in keys[:2000]])
    cascade = build_cascade(
        members_df,
        make_df(spark, "keys array<string>", [([key, key],) for key in keys]),
        2,
    )
    assert len(cascade.levels) > 3
    assert cascade.contains(pa.array(keys)).tolist() == [True] * 2000 + [False] * 18_000


@pytest.mark.parametrize("max_rules", [1000, 40], ids=["one cascade", "in parts"])
def test_verdicts_match_brute_force_evaluation(spark, max_rules):
    rng = Random(0)

    def generate_address():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("xy/é", k=rng.randrange(4)))]
        )

    rules = [(rng.choice(["allow", "block"]), *generate_address()) for _ in range(70)]
    addresses = [generate_address() for _ in range(2000)]
    expected = []
    for host, path in addresses:
        matching_rules = [
            (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
            for verdict, rule_host, prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        expected.append(max(matching_rules, default=(0, 0, "allow", None))[2:])
    pages_df = make_pages(
        spark, [f"http://{host}{path}?q=/x" for host, path in addresses]
    )
    verdicts_df = apply_url_rules(
        pages_df, make_df(spark, RULES_SCHEMA, rules), max_rules_per_cascade=max_rules
    )
    assert collect_ordered_by_id(verdicts_df, "verdict", "rule") == expected
    assert "Join" not in get_executed_plan(verdicts_df)


def test_handles_edge_case_rows(spark):
    cases = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "example.org/es/": ("", "", None, "block"),
        "x://WWW.Example.ORG/es/A#b?c": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://a.com/fr/": ("example.org", "", None, "block"),
        "http://É.org:80/\n": ("É.org:80", "/\n", None, "block"),
        "http://a.com/fr/"
        + "z" * 100_000: ("a.com", "/fr/" + "z" * 100_000, "com/fr/", "allow"),
    }
    rules_df = make_df(
        spark,
        RULES_SCHEMA,
        [*queries.URL_RULES * 2, (None, "org", ""), ("allow", None, "")],
    )
    pages_df = with_clashing_columns(
        make_pages(spark, cases), "host", "keys", "verdict"
    )
    verdicts_df = apply_url_rules(pages_df.union(pages_df), rules_df, otherwise="block")
    expected = [(*case, "mine") for case in cases.values() for _ in range(2)]
    assert (
        collect_ordered_by_id(verdicts_df, "host", "path", "rule", "verdict", "fits")
        == expected
    )


def test_handles_empty_tables_and_rejects_malformed_rules(spark):
    pages_df = make_pages(spark, ["http://example.org/"])
    assert collect_ordered_by_id(
        apply_url_rules(pages_df, make_df(spark, RULES_SCHEMA, [])), "rule", "verdict"
    ) == [(None, "allow")]
    assert (
        apply_url_rules(
            make_pages(spark, []), make_df(spark, RULES_SCHEMA, queries.URL_RULES)
        ).collect()
        == []
    )
    with pytest.raises(Exception, match="Malformed URL rule"):
        apply_url_rules(
            pages_df,
            make_df(spark, RULES_SCHEMA, [("block", "example.org", "no-slash")]),
        )


def test_url_verdicts_match_reference_sql(spark, medium_dir):
    assert assert_matches_sql(
        queries.url_verdicts(spark, medium_dir), queries.URL_VERDICTS_SQL, medium_dir
    )
