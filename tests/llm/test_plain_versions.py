"""Corpus operators against plain Python versions on random made-up texts."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from staylens.llm.compression_rules import compression_rules
from staylens.llm.license_scan import scan_licenses
from staylens.llm.mixture import mix_sources
from staylens.llm.sharding import shard_documents

SPACE = "\x20\x09-\x0D"
# Made up for the tests: few words, so that windows, lines and phrases repeat.
WORDS = ["cc", "by", "CC-BY", "general", "public", "license", "all", "Rights", "reserved", "é#x",
         "a|b", "<p>", "　wide", "100%", "x\x00y"]
GAPS = [" ", " ", " ", "\n", "\t", "  ", "\n\n", "\r\n", " \x0b", "."]


def _text(rng, words):
    return "".join(rng.choice(WORDS) + rng.choice(GAPS) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    line = _text(rng, 9)
    texts = [None, "", " \n ", "word", *(_text(rng, rng.randrange(60)) for _ in range(150)),
             *(line * k + _text(rng, 20) for k in range(1, 15)), _text(rng, 5000)]
    texts += texts[20:50] + [texts[60]] * 20
    return [(k, text, rng.choice(["a", "b", "é", None])) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)


def _word_statistics(text):
    words = re.findall(f"[^{SPACE}]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {k + j for k, window in enumerate(windows) if times[window] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(f"[^{SPACE}]", line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_word_statistics(rows, documents):
    got = {r.doc_id: r for r in compression_rules(documents).collect()}
    assert len(got) == len(rows)
    for number, text, _ in rows:
        row = got[number]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words,
                row.base_failed) == _word_statistics(text or ""), repr(text)
        assert not (row.base_failed and row.kept)


def test_license_phrases(rows, documents):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl",
               ("all", "rights", "reserved"): "reserved"}
    got = {r.doc_id: r for r in scan_licenses(documents).collect()}
    assert len(got) == len(rows)
    for number, text, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words))
                  if tuple(words[k:k + len(phrase)]) == phrase]
        starts = [k for k, _ in places]
        labels = sorted({label for _, label in places})
        row = got[number]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(labels)), repr(text)
        assert set(labels) <= set(row.labels.split(","))


def test_shards_are_near_equal_and_keep_copies_together(rows, documents):
    got = {r.doc_id: r for r in shard_documents(documents, 4).collect()}
    assert len(got) == len(rows)
    shard_of, slots, filled, copies = {}, defaultdict(list), Counter(), Counter()
    for number, text, _ in rows:
        row, raw = got[number], (text or "").encode()
        assert (row.size, row.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        assert shard_of.setdefault(raw, row.shard) == row.shard
        slots[row.shard].append(row.slot)
        filled[row.shard] += row.size
        copies[raw] += row.size
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    # The one text that is larger than a shard fills its own; the others share the rest.
    largest = max(copies.values())
    assert max(filled.values()) <= max(largest, sum(filled.values()) / 4) + largest


def _targets(sizes):
    """Each source's words: 150 % of all, shared 3, 1, 2 by code point, twice its size at most."""
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (3, 1, 2)[k % 3] for k, name in enumerate(order)}
    open_, left, targets = set(order), 1.5 * sum(sizes.values()), {}
    while open_:
        total = sum(weights[name] for name in open_)
        full = {name for name in open_ if left * weights[name] / total > 2 * sizes[name]}
        for name in full or open_:
            targets[name] = 2 * sizes[name] if full else left * weights[name] / total
        left -= sum(targets[name] for name in full)
        open_ -= full or set(open_)
    return targets


def test_mixture_reaches_its_targets(rows, documents):
    words = {number: len(re.findall(f"[^{SPACE}]+", text or "")) for number, text, _ in rows}
    sizes = Counter()
    for number, _, source in rows:
        sizes[source] += words[number]
    targets, taken = _targets(sizes), Counter()
    got = {r.doc_id: r for r in mix_sources(documents).collect()}
    assert len(got) == len(rows)
    for number, _, source in rows:
        row = got[number]
        assert (row.size, row.source_size) == (words[number], sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 2 * row.size
        taken[source] += row.taken
    assert all(abs(taken[name] - targets[name]) <= 1 for name in sizes)
