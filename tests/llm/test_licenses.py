import math
import re
from random import Random

import pytest

from searchtide.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_docs,
    generate_words,
    with_clashing_columns,
)


def make_shingles(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def best_containment(text, template):
    shingles = make_shingles(text)
    template_shingles = make_shingles(template)
    window_size = math.ceil(1.25 * len(template_shingles))
    overlaps = (
        len(set(template_shingles) & set(shingles[i : i + window_size]))
        for i in range(len(shingles))
    )
    return max(overlaps, default=0) / len(set(template_shingles))


def test_fuzzy_template_matching_agrees_with_brute_force_sliding_window():
    rng = Random(0)
    templates = {
        f"length {n}": [" ".join(generate_words(rng, n))]
        for n in (3, 5, 8, 14, 27, 28, 60, 150)
    }
    texts = []
    for (template,) in list(templates.values()) * 40:
        words = template.split()
        for _ in range(rng.randrange(1 + len(words) // 8)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(3))
        prefix = generate_words(rng, rng.randrange(300))
        suffix = generate_words(rng, rng.randrange(9))
        texts.append(" ".join(prefix + words + suffix))

    matches_per_text = LicenseScanner(templates).scan(
        [text.encode() for text in texts]
    )[1]
    for text, matches in zip(texts, matches_per_text):
        best_scores = {
            name: best_containment(text, template)
            for name, (template,) in templates.items()
        }
        expected = {
            name: containment
            for name, containment in best_scores.items()
            if containment >= 0.8
        }
        assert {match.license: match.containment for match in matches} == expected
    assert any(
        match.containment < 1 for matches in matches_per_text for match in matches
    ) and not all(matches_per_text)


def test_distinguishes_similar_license_notices(spark):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "Licensed under the GNU General Public License, version": [
            "GPL-2.0",
            "GPL-3.0",
        ],
        "licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "# Released under the\n# MIT license. ALL RIGHTS RESERVED": [
            "All-Rights-Reserved",
            "MIT",
        ],
        "word " * 300_000
        + "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "All rights": [],
        "reserved seats under the bridge": [],
    }
    assert collect_ordered_by_id(
        scan_licenses(make_docs(spark, notices).coalesce(1)), "licenses"
    ) == list(notices.values())


def test_match_reports_word_offsets():
    scanner = LicenseScanner({"short": ["Copyleft"], "long": ["free for all to use"]})
    (matches,) = scanner.scan([b"It is free for all to use: copyleft"])[1]
    assert matches == [("long", 1.0, 2, 7), ("short", 1.0, 7, 8)]
    with pytest.raises(ValueError, match="no word"):
        LicenseScanner({"blank": ["--"]})


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(make_docs(spark, EDGE_CASE_TEXTS), "licenses")
    scanned_df = scan_licenses(docs.union(docs))
    assert collect_ordered_by_id(scanned_df, "licenses", "matches", "measured") == [
        ([], [], "mine")
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert scan_licenses(make_docs(spark, [])).collect() == []
