"""Overlapping license matches against a comparison of all matches, and very long texts."""

import random
import time

from staylens.llm.license_scan import build_rules, detect, scan_licenses

RULES = build_rules()
KEYWORDS = {k for rule in RULES for k in rule.keywords}


def test_overlaps_match_a_comparison_of_all_matches():
    rng = random.Random(1)
    parts = ["released under the mit license", "mit", "license", "gnu general public license version 3",
             "apache license version 2 0", "all rights reserved", "copyright 2020", "cc by sa 4 0",
             "under", "the", "licensed under", "bsd"]
    for _ in range(150):
        words = f" {' '.join(rng.choices(parts, k=12))} ".encode()
        found = [(m.start(), m.end(), r) for r in RULES if any(k in words for k in r.keywords)
                 for m in r.pattern.finditer(words)]
        expected = {r.label for a, b, r in found if not any(
            c <= a and b <= d and ((c, d) != (a, b) or q.priority > r.priority or q.label < r.label)
            and q.priority >= r.priority for c, d, q in found)}
        assert {r.label for r in detect(words, RULES, KEYWORDS)} == expected


def test_many_notices_take_time_in_proportion(spark):
    notice = "Copyright 2020 Example Authors, all rights reserved. CC BY 4.0. "
    rows = spark.createDataFrame([(1, notice * 50_000)], "doc_id bigint, text string")
    begin = time.monotonic()
    row = scan_licenses(rows).first()
    assert row["n_base"] == 100_000 and row["first_word"] == 4
    assert time.monotonic() - begin < 60
