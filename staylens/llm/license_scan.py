"""License scan with ordered signature rules.

A text is reduced to lower-case words joined by single spaces, so one pattern
matches a notice however it is wrapped, punctuated or capitalised.  Each rule is a
regular expression with keywords, of which every match holds at least one: the
pattern runs only on texts that hold a keyword, which most texts do not.  Rules have
a priority.  Of two overlapping detections, one that lies inside another of equal or
higher priority is dropped, so "Apache License, Version 2.0" is not also reported as
an unversioned Apache notice.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staylens.llm import text as tx
from staylens.sources.tables import load

# Phrases that always give their label, wherever their words stand in a row.
BASE_PHRASES = {b"cc by": "cc-by", b"general public license": "gpl",
                b"all rights reserved": "reserved"}

# label: (keywords with "|" between them, name pattern over normalised words); every match of
# the pattern holds one of the keywords.  Versions are words of their own.
LICENSES = {
    "0bsd": ("bsd", r"(?:0bsd|bsd zero clause(?: license)?|zero clause bsd(?: license)?)"),
    "afl-3.0": ("academic free", r"academic free license(?: v| version)? ?3(?: 0)?"),
    "agpl-3.0": ("affero general",
                 r"(?:gnu )?affero general public license(?: v| version)? ?3(?: 0)?"),
    "agpl": ("affero general", r"(?:gnu )?affero general public license"),
    "apache-1.1": ("apache", r"apache(?: software)? license(?: v| version)? ?1 1"),
    "apache-2.0": ("apache", r"apache(?: software)? license(?: v| version)? ?2(?: 0)?"),
    "apache": ("apache", r"apache(?: software)? license"),
    "artistic-1.0": ("artistic", r"artistic license(?: v| version)? ?1(?: 0)?"),
    "artistic-2.0": ("artistic", r"artistic license(?: v| version)? ?2(?: 0)?"),
    "blueoak-1.0.0": ("blue oak", r"blue oak model license(?: 1 0 0)?"),
    "bsd-2-clause": ("bsd", r"(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)"
                            r"(?: license)?"),
    "bsd-3-clause": ("bsd", r"(?:(?:new|revised|modified) bsd|bsd 3 clause|3 clause bsd|"
                            r"three clause bsd)(?: license)?"),
    "bsd-4-clause": ("bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?"),
    "bsd": ("bsd", r"bsd(?: style)? license"),
    "bsl-1.0": ("boost software", r"boost software license"),
    "busl-1.1": ("business source", r"business source license"),
    "cc0-1.0": ("cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    "cc-by-nc-nd": ("cc by nc nd|creative commons",
                    r"(?:cc by nc nd|creative commons attribution non ?commercial "
                          r"no ?deriv\w*)(?: \d \d)?"),
    "cc-by-nc-sa": ("cc by nc sa", r"cc by nc sa(?: \d \d)?"),
    "cc-by-nc-sa-text": ("creative commons",
                         r"creative commons attribution non ?commercial share ?alike"
                                  r"(?: \d \d)?"),
    "cc-by-nc": ("cc by nc", r"cc by nc(?: \d \d)?"),
    "cc-by-nc-text": ("creative commons",
                      r"creative commons attribution non ?commercial(?: \d \d)?"),
    "cc-by-nd": ("cc by nd", r"cc by nd(?: \d \d)?"),
    "cc-by-sa": ("cc by sa", r"cc by sa(?: \d \d)?"),
    "cc-by-sa-text": ("creative commons", r"creative commons attribution share ?alike(?: \d \d)?"),
    "cc-by-text": ("creative commons", r"creative commons attribution(?: \d \d)?"),
    "cddl-1.0": ("common development", r"common development and distribution license"),
    "cecill": ("cecill", r"cecill(?: [abc])?(?: license)?"),
    "cpl-1.0": ("common public", r"common public license"),
    "ecl-2.0": ("educational community", r"educational community license"),
    "epl-1.0": ("eclipse public", r"eclipse public license(?: v| version)? ?1(?: 0)?"),
    "epl-2.0": ("eclipse public", r"eclipse public license(?: v| version)? ?2(?: 0)?"),
    "eupl-1.2": ("european union public", r"european union public licen[cs]e"),
    "fdl": ("free documentation", r"(?:gnu )?free documentation license"),
    "gpl-1.0": ("general public", r"(?:gnu )?general public license(?: v| version)? ?1(?: 0)?"),
    "gpl-2.0": ("general public", r"(?:gnu )?general public license(?: v| version)? ?2(?: 0)?"),
    "gpl-3.0": ("general public", r"(?:gnu )?general public license(?: v| version)? ?3(?: 0)?"),
    "hpnd": ("historical permission", r"historical permission notice and disclaimer"),
    "isc": ("isc license", r"isc license"),
    "lgpl-2.1": ("general public", r"(?:gnu )?lesser general public license(?: v| version)? ?2 1"),
    "lgpl-3.0": ("general public",
                 r"(?:gnu )?lesser general public license(?: v| version)? ?3(?: 0)?"),
    "lgpl": ("general public", r"(?:gnu )?(?:lesser|library) general public license"),
    "mit-0": ("mit no attribution", r"mit no attribution(?: license)?"),
    "mit": ("mit license|mit x11|expat", r"(?:mit|expat)(?: x11)? license"),
    "mpl-1.1": ("mozilla", r"mozilla public license(?: v| version)? ?1 1"),
    "mpl-2.0": ("mozilla", r"mozilla public license(?: v| version)? ?2(?: 0)?"),
    "ms-pl": ("microsoft public", r"microsoft public license"),
    "ms-rl": ("microsoft reciprocal", r"microsoft reciprocal license"),
    "ncsa": ("illinois ncsa", r"university of illinois ncsa(?: open source)? license"),
    "odbl": ("database license", r"open (?:data commons open )?database license"),
    "ofl-1.1": ("open font", r"(?:sil )?open font license"),
    "osl-3.0": ("open software", r"open software license(?: v| version)? ?3(?: 0)?"),
    "postgresql": ("postgresql", r"postgresql license"),
    "python-2.0": ("python software|python license|psf license",
                   r"(?:python software foundation|psf|python) license"),
    "public-domain": ("public domain", r"(?:in|into|to) the public domain"),
    "sspl-1.0": ("server side public", r"server side public license"),
    "unlicense": ("unlicense", r"(?:the )?unlicense"),
    "upl-1.0": ("universal permissive", r"universal permissive license"),
    "wtfpl": ("do what the fuck", r"do what the fuck you want to public license"),
    "x11": ("x11 license", r"x11 license"),
    "zlib": ("zlib", r"zlib(?: libpng)? license"),
}

# Short names, written like LICENSES; those in WORDS are common words and count only in a phrase
# such as "released under".
SHORT_NAMES = {
    "agpl-3.0": (" agpl| gnu agpl", r"(?:gnu )?agpl ?v? ?3(?: 0)?"),
    "apache-2.0": (" apache 2| apache2| apache v2| apachev2| asl 2",
                   r"(?:apache ?v?2|asl 2)(?: 0)?"),
    "epl-2.0": (" epl", r"epl ?v? ?2(?: 0)?"),
    "gpl-2.0": (" gpl| gnu gpl", r"(?:gnu )?gpl ?v? ?2(?: 0)?"),
    "gpl-3.0": (" gpl| gnu gpl", r"(?:gnu )?gpl ?v? ?3(?: 0)?"),
    "lgpl-2.1": (" lgpl| gnu lgpl", r"(?:gnu )?lgpl ?v? ?2 1"),
    "lgpl-3.0": (" lgpl| gnu lgpl", r"(?:gnu )?lgpl ?v? ?3(?: 0)?"),
    "mpl-2.0": (" mpl", r"mpl ?v? ?2(?: 0)?"),
}
WORDS = {"apache": "apache", "bsd": "bsd", "gpl": "gpl", "isc": "isc", "lgpl": "lgpl",
         "mit": "mit", "zlib": "zlib"}

# (label, keyword, pattern): wording of license texts and of the headers in source files.
# A longer match hides the shorter ones inside it, so a variant spans what it shares with others.
_GRANT = "permission is hereby granted free of charge"
_BSD = "redistribution and use in source and binary forms"
_ISC = r"permission to use copy modify (?:and|or|and or) distribute this software"
_FSF = r"general public license as published by the free software foundation(?: either)? version"
SIGNATURES = [
    ("mit", _GRANT, _GRANT + "(?: to any person obtaining a copy)?"),
    ("mit-0", _GRANT, _GRANT + r"(?: [^ ]+){20,80}? furnished to do so the software is provided"),
    ("ncsa", _GRANT, _GRANT + r"(?: [^ ]+){5,30}? to deal with the software"),
    ("bsl-1.0", _GRANT, _GRANT + " to any person or organization obtaining a copy"),
    ("bsd", _BSD, _BSD),
    ("bsd-2-clause", _BSD, _BSD + r"(?: [^ ]+){20,100}? provided with the distribution "
                                  r"this software is provided"),
    ("bsd-3-clause", _BSD, _BSD + r"(?: [^ ]+){20,120}? provided with the distribution"
                                  r"(?: 3)? neither the names?"),
    ("bsd-4-clause", _BSD, _BSD + r"(?: [^ ]+){20,120}? all advertising materials mentioning"
                                  r"(?: [^ ]+){5,60}? neither the names?"),
    ("isc", "permission to use copy", _ISC + " for any purpose with or without fee is hereby "
                                             "granted provided"),
    ("0bsd", "permission to use copy", _ISC + " for any purpose with or without fee is hereby "
                                              "granted the software"),
    ("hpnd", "permission to use copy", _ISC + " and its documentation for any purpose"),
    ("postgresql", "permission to use copy", _ISC + " and its documentation for any purpose "
                                                    "without fee and without a written agreement"),
    ("zlib", "in no event will the authors", "without any express or implied warranty in no event "
                                             "will the authors be held liable"),
    ("apache-2.0", "each contributor hereby grants", "subject to the terms and conditions of "
                                                     "this license each contributor hereby grants"),
    ("gpl-2.0", "general public", "(?:gnu )?" + _FSF + " 2"),
    ("gpl-3.0", "general public", "(?:gnu )?" + _FSF + " 3"),
    ("lgpl-2.0", "general public", "(?:gnu )?(?:lesser|library) " + _FSF + " 2"),
    ("lgpl-2.1", "general public", "(?:gnu )?(?:lesser|library) " + _FSF + " 2 1"),
    ("lgpl-3.0", "general public", "(?:gnu )?lesser " + _FSF + " 3"),
    ("agpl-3.0", "general public", "(?:gnu )?affero " + _FSF + " 3"),
    ("artistic-1.0", "the intent of this document", "the intent of this document is to state "
                                                    "the conditions under which a package may be"),
    ("python-2.0", "license agreement is between", "this license agreement is between the python "
                                                   "software foundation"),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into "
                                           "the public domain"),
    ("wtfpl", "do what the fuck", "you just do what the fuck you want to"),
]

# (priority, score, pattern around a license's name): the more explicit, the higher.
FORMS = [
    (4, 1.0, r"spdx license identifier {name}"),
    (3, 0.95, r"(?:licensed|released|distributed|available|published|provided) under(?: the)?"
              r"(?: terms of(?: the)?)? {name}"),
    (2, 0.8, r"{name}"),
]
NOTICES = [
    (1, 0.4, "copyright", "copyright", r"copyright (?:c )?(?:\d{4} )+\w+"),
    (1, 0.4, "copyright", "copyright", r"copyright (?:c|by|holders?)\b"),
    (1, 0.5, "proprietary", "proprietary", r"proprietary and confidential"),
    (1, 0.5, "no-copying", "may not be", r"may not be (?:copied|reproduced)"),
]
BASE_SCORE = 0.7


class Rule(NamedTuple):
    priority: int
    score: float
    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]


def build_rules() -> list[Rule]:
    """All rules, highest priority first."""
    rules = [(priority, score, label, keywords, form.format(name=name))
             for priority, score, form in FORMS for label, (keywords, name) in LICENSES.items()]
    # An identifier after the SPDX tag: its punctuation became spaces.
    rules += [(4, 1.0, label, "spdx", "spdx license identifier " + re.sub(r"[-.]", " ", label))
              for label in LICENSES]
    rules += [(priority, score, label, keywords, form.format(name=name))
              for priority, score, form in FORMS for label, (keywords, name) in SHORT_NAMES.items()]
    rules += [(3, 0.95, label, " under", FORMS[1][2].format(name=name))
              for label, name in WORDS.items()]
    rules += [(3, 0.9, *signature) for signature in SIGNATURES]
    rules += NOTICES
    return sorted((Rule(p, s, label.removesuffix("-text"), tuple(keywords.encode().split(b"|")),
                        re.compile(b" (?:" + pattern.encode() + b")(?= )"))
                   for p, s, label, keywords, pattern in rules), key=lambda r: -r.priority)


_TO_WORDS = bytes(tx.LOWER[b] if tx.LETTERS_AND_DIGITS[b] else 32 for b in range(256))


def base_places(words: bytes) -> list[tuple[int, str]]:
    """Start (in bytes) and label of every base phrase in the spaced words."""
    found = []
    for phrase, label in BASE_PHRASES.items():
        at = words.find(b" " + phrase + b" ")
        while at >= 0:
            found.append((at, label))
            at = words.find(b" " + phrase + b" ", at + 1)
    return found


def detect(words: bytes, rules: list[Rule], keywords: set[bytes]) -> list[Rule]:
    """Rules that match, without those contained in a match of equal or higher priority.

    ``keywords`` are those of all rules; most texts hold none, so no pattern runs on them.
    """
    present = {k for k in keywords if k in words}
    if not present:
        return []
    rules = [r for r in rules if not present.isdisjoint(r.keywords)]
    kept: list[tuple[int, int, Rule]] = []
    starts, reach = [], []  # kept matches by start, and the furthest end up to each
    for priority in sorted({r.priority for r in rules}, reverse=True):
        found = [(m.start(), m.end(), r) for r in rules
                 if r.priority == priority
                 for m in r.pattern.finditer(words)]
        furthest = 0  # of this priority
        for begin, end, rule in sorted(found, key=lambda f: (f[0], -f[1], f[2].label)):
            earlier = bisect_right(starts, begin)
            if end > max(furthest, reach[earlier - 1] if earlier else 0):
                kept.append((begin, end, rule))
                furthest = end
        kept.sort(key=itemgetter(0))
        starts = [begin for begin, _, _ in kept]
        reach = list(accumulate((end for _, end, _ in kept), max))
    return [rule for _, _, rule in kept]


def scan_licenses(documents: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Scan every whole text; one output row for each input row.

    Returns the id, ``n_words``, ``n_base`` (places of a base phrase), ``first_word`` and
    ``last_word`` (the first and last such place in words, null without any),
    ``base_labels`` and ``labels`` (distinct, sorted, comma-joined; empty without any)
    and ``score`` (0 without a detection).  A null or empty text has no words.  Rows with
    equal ids are scanned one by one; columns other than the two named are ignored.
    """
    source = documents.select(id_column, text_column)
    names = [id_column, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
             "score"]

    def scan_text(raw: bytes, rules: list[Rule], keywords: set[bytes]) -> tuple:
        split = raw.translate(_TO_WORDS).split()
        words = b" " + b" ".join(split) + b" "
        base, rest = base_places(words), detect(words, rules, keywords)
        ends = (min(base)[0], max(base)[0]) if base else ()
        first, last = [words.count(b" ", 0, at) for at in ends] or (None, None)
        labels = {label for _, label in base}
        score = max([BASE_SCORE] * bool(base) + [r.score for r in rest], default=0.0)
        return (len(split), len(base), first, last,
                ",".join(sorted(labels)), ",".join(sorted(labels | {r.label for r in rest})),
                score)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = build_rules()
        keywords = {k for rule in rules for k in rule.keywords}
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in tx.slices(batches, text_column):
            texts = tx.texts_of(batch.column(1))
            raw = memoryview(texts.data)
            rows = [scan_text(bytes(raw[a:b]), rules, keywords)
                    for a, b in zip(texts.offsets[:-1], texts.offsets[1:])]
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in
                                                      zip(zip(*rows), types))], names=names)

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(scan, f"`{id_column}` {kind}, n_words bigint, n_base bigint, "
                                   "first_word bigint, last_word bigint, base_labels string, "
                                   "labels string, score double")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of every stored document."""
    return scan_licenses(load(spark, base_dir, "documents"))
