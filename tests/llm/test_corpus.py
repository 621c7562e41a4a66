"""Corpus operators on small made-up rows, against plain Python versions."""

import base64
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from staylens.llm import near_duplicates as similar
from staylens.llm import text as tx
from staylens.llm.compression_rules import compression_rules, in_band
from staylens.llm.license_scan import build_rules, detect, scan_licenses
from staylens.llm.mixture import mix_sources
from staylens.llm.near_duplicates import Similarity, near_duplicates
from staylens.llm.sharding import shard_documents
from staylens.llm.subwords import decode, encode, make_vocabulary
from staylens.llm.url_rules import DEFAULT_RULES, judge_urls

BODY = " ".join(f"word{k}" for k in range(100))
ROWS = [(1, BODY, "a"), (2, BODY.upper(), "a"), (3, BODY + " more", "b"), (4, None, None),
        (5, "", "b"), (6, "one two", "b"), (6, "one two", "b"), (None, "x " * 60, "a"),
        (7, "Released under the MIT License. CC-BY 4.0, all rights\nreserved", "c")]


def documents(spark, rows=ROWS):
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def test_components_match_all_pairs(spark):
    like = Similarity(words=3, percent=90)
    got = near_duplicates(documents(spark), like).select("doc_id", "component_id").collect()
    assert sorted((r[0] or 0, r[1] or 0) for r in got) == [
        (0, 0), (1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (6, 6), (7, 7)]
    assert near_duplicates(documents(spark, []), like).count() == 0


@pytest.mark.parametrize("block", [4, 256])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK_SETS", block)
    rng = random.Random(4)
    texts = ["alone in the world", None, "", "pair of texts", "Pair of texts"]
    for start in range(3):  # chains: each text is a little further from the first
        words = [f"w{start}-{k}" for k in range(150)]
        for step in range(25):
            words[rng.randrange(len(words))] = f"new{start}-{step}"
            words += [f"more{start}-{step}-{k}" for k in range(rng.randrange(6))]
            texts += [" ".join(words)] * rng.choice([1, 1, 1, 3])
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    expected = [sum(100 * len(a & b) >= 90 * len(a | b) for b in sets) - 1 if a else 0 for a in sets]
    rows = [(k, text, "a") for k, text in enumerate(texts)]
    got = near_duplicates(documents(spark, rows), Similarity(words=3, percent=90), count_links=True)
    assert [r["n_links"] for r in got.orderBy("doc_id").collect()] == expected
    assert max(expected) < 40 and min(expected[5:]) > 0


def test_pieces_restore_every_text():
    pieces = [(bytes([b]), 0.0) for b in range(256)] + [(b" ab", -1.0), (b"a", -2.0), (b" ", -2.0)]
    vocabulary = make_vocabulary(pieces, np.arange(256))
    texts = tx.texts_of(pa.array([" ab  ab", None, "", "é▁\n", "ab" * 500]))
    ids, offsets = encode(texts, vocabulary)
    back = decode(ids, offsets, vocabulary)
    assert back.data.tobytes() == texts.data.tobytes()
    assert back.offsets.tolist() == texts.offsets.tolist()


def test_url_rules_match_a_scan_of_all_rules(spark):
    urls = ["http://a.Example.org/es/1?x", "http://example.org/en/12", "x://fr.com/fr/", None,
            "nothing", "http://org", "http://notexample.org/es/", "http://b.com/de/#t"]
    pages = spark.createDataFrame(list(enumerate(urls)) * 2, "page_id bigint, url string")
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    got = judge_urls(pages, rules, slices=3).collect()
    assert len(got) == 2 * len(urls)
    for row in got:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row["page_id"]] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [r for r in DEFAULT_RULES
                if ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        assert row["rule"] == (best and best[0] + best[1])
        assert row["verdict"] == (best[2] if best else "allow")


def test_mixture_and_shards(spark):
    mixed = mix_sources(documents(spark)).collect()
    assert len(mixed) == len(ROWS) and all(r["taken"] <= 2 * r["size"] for r in mixed)
    assert abs(sum(r["taken"] for r in mixed) - 1.5 * sum(r["size"] for r in mixed)) <= 4
    slots = {}
    for r in shard_documents(documents(spark), shards=3).collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(map(len, slots.values())) == len(ROWS)


def test_licenses_and_quality_rules(spark):
    found = {r["doc_id"]: r for r in scan_licenses(documents(spark)).collect()}
    assert found[7]["base_labels"] == "cc-by,reserved" and found[7]["labels"] == "cc-by,mit,reserved"
    assert (found[7]["first_word"], found[7]["last_word"]) == (5, 9)
    judged = {r["doc_id"]: r for r in compression_rules(documents(spark)).collect()}
    assert judged[1]["n_words"] == 100 and not judged[1]["base_failed"]
    assert not judged[4]["kept"]
    prose = ("The old harbour was quiet when our boat came in, and nobody on the pier seemed to "
             "notice how much water we had taken during last night's storm.")
    assert compression_rules(documents(spark, [(1, prose, "a")])).first()["kept"]
    assert judged[None]["n_repeat_words"] == 60 and judged[None]["base_failed"]


COMMON = """the harbour was quiet when our boat came in and nobody on pier seemed to notice how much
water we had taken during last night storm then captain asked for bread coffee some dry clothes while
children ran along shore looking at broken mast with great interest before evening their mother called
them home because supper stood ready upon old kitchen table near window""".split()


def made_up_text(size, encoded):
    """Random base64 in words of 12 characters, or clean sentences of common words."""
    rng = random.Random(size)
    if encoded:
        code = base64.b64encode(rng.randbytes(size)).decode()
        words = [code[k:k + 12] for k in range(0, size, 12)]
    else:
        words = [rng.choice(COMMON) + "." * (k % 12 == 11) for k in range(size)]
    return " ".join(words)[:size]


@pytest.mark.parametrize("size", [150, 190, 250, 350, 450, 600, 790, 1200, 1600, 2400, 3100, 4000])
def test_compression_tells_encoded_from_clean_text(size):
    compressor = zstandard.ZstdCompressor(level=3)
    assert not in_band(made_up_text(size, encoded=True).encode(), compressor)[1]
    assert in_band(made_up_text(size, encoded=False).encode(), compressor)[1]


def test_encoded_end_of_a_long_text_is_seen():
    compressor = zstandard.ZstdCompressor(level=3)
    clean, encoded = made_up_text(8191, encoded=False), made_up_text(4095, encoded=True)
    assert in_band(clean.encode(), compressor)[1]
    assert not in_band((clean[:4096] + encoded).encode(), compressor)[1]


def matching_texts(parsed):
    """One text for each way through the alternatives of a parsed pattern."""
    parts = []
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            parts.append([chr(value)])
        elif kind == "NOT_LITERAL":
            parts.append(["a"])
        elif kind == "SUBPATTERN":
            parts.append(matching_texts(value[3]))
        elif kind == "BRANCH":
            parts.append([t for way in value[1] for t in matching_texts(way)])
        elif kind.endswith("REPEAT"):
            parts.append([""] * (not value[0]) + [t * max(1, value[0]) for t in matching_texts(value[2])])
        elif kind == "IN":
            parts.append([chr(v) if str(k) == "LITERAL" else "1" if "DIGIT" in str(v) else "a"
                          for k, v in value if str(k) != "NEGATE"][:4])
    return ["".join(way) for way in itertools.product(*parts)]


def test_every_alternative_of_a_license_rule_is_found():
    rules = build_rules()
    keywords = {k for rule in rules for k in rule.keywords}
    for rule in rules:
        for text in matching_texts(re._parser.parse(rule.pattern.pattern.decode())):
            words = text.encode().rstrip() + b" "
            assert rule.pattern.search(words) and detect(words, [rule], keywords), text


def test_notices_without_a_common_license_word(spark):
    texts = {"These pages may not be copied.": "no-copying", "Under the Expat license": "mit",
             "Has a PSF license": "python-2.0", "Historical Permission Notice and Disclaimer": "hpnd"}
    found = scan_licenses(documents(spark, [(k, t, "") for k, t in enumerate(texts)]))
    assert [r["labels"] for r in found.orderBy("doc_id").collect()] == list(texts.values())


@pytest.mark.parametrize("text, labels", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", {"mit"}),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a "
     "copy of the software", {"bsl-1.0"}),
    ("Redistribution and use in source and binary forms, with or without modification", {"bsd"}),
    ("""Redistribution and use in source and binary forms, with or without modification, are
     permitted provided that the following conditions are met: 1. Redistributions of source code must
     retain the above copyright notice, this list of conditions and the following disclaimer. 2.
     Redistributions in binary form must reproduce the above copyright notice, this list of conditions
     and the following disclaimer in the documentation and/or other materials provided with the
     distribution. 3. Neither the name of the holder""", {"bsd-3-clause"}),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted, provided that", {"isc"}),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software "
     "Foundation; either version 2.1 of the License", {"lgpl-2.1"}),
    ("released under GPLv3", {"gpl-3.0"}), ("Licensed under the MIT", {"mit"}),
    ("License: Apache-2.0", {"apache-2.0"}), ("He studied at MIT under a professor", set())])
def test_license_wording_and_short_names(text, labels):
    rules = build_rules()
    words = b" " + b" ".join(re.findall(rb"[a-z0-9]+", text.lower().encode())) + b" "
    found = detect(words, rules, {k for rule in rules for k in rule.keywords})
    assert {rule.label for rule in found if rule.label != "copyright"} == labels
