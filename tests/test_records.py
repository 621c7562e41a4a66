"""Distributed record assembly against a brute-force sequential reader."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.sources.raw_export import RawExport
from staylens.sources.records import (accepted, assemble_records, classify_records,
                                      quarantined, record_fields, typed_rows)
from staylens.sources.tables import LISTING_LINES, load
from tests.brute_records import parse_export
from tests.conftest import sf_dir

HEADER = "a\tb\tc"

# Made-up export lines for the test: quoted fields with tabs and line breaks,
# stray quotes, a truncated line, a repeated header and an unclosed quote at
# the end of a file.
FILE_ONE = [
    HEADER,
    "1\tplain\tx",
    '2\t"tab\tinside"\ty',
    '3\t"multi',
    'line\tstill"\tz',
    '4\tsay "hi"\t"ends"',
    HEADER,
    "5\tshort",
    '6\t"a"b"\tc',
    '7\t"open',
    "",
    'more"\t"\tlast"',
    '8\t"\t"',
    '9\t""\t',
    "10\t\t",
    '11\t"never closes\tx',
    "12\tswallowed",
]
FILE_TWO = [
    HEADER,
    '"q1"\t"q2"\t"q3"',
    '"x\t"\ty\tz',
    "p\tq\tr",
]


def _lines(spark, files):
    rows = []
    line_id = 0
    for name, lines in files.items():
        for i, value in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, i, value))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 100])
def test_records_match_sequential_reader(spark, chunk_lines):
    files = {"one.tsv": FILE_ONE, "two.tsv": FILE_TWO}
    lines = _lines(spark, files)
    expected = parse_export([(r.file_name, r.line_no, r.value) for r in lines.collect()])
    records = assemble_records(lines, chunk_lines=chunk_lines)
    got = {(r.file_name, r.line_no): (r.text, r.fields, r.parsed)
           for r in records.withColumn("parsed", record_fields(records["text"])).collect()}
    assert set(got) == set(expected)
    for key, (text, fields) in expected.items():
        assert got[key][0] == text, key
        assert got[key][1] == len(fields), key
        assert got[key][2] == fields, key


def test_classification_and_typing(spark):
    lines = _lines(spark, {"one.tsv": FILE_ONE})
    export = RawExport(lines)
    classified = classify_records(assemble_records(lines, chunk_lines=2), export)
    reasons = {(r.line_no, r.reason) for r in quarantined(classified).collect()}
    assert (7, "header") in reasons
    assert (8, "field_count") in reasons
    rows = typed_rows(accepted(classified), export, [("a", "bigint")]).collect()
    by_a = {r.a: r for r in rows}
    assert by_a[2].b == "tab\tinside"
    assert by_a[3].b == "multi\nline\tstill"
    assert by_a[4].b == 'say "hi"' and by_a[4].c == "ends"
    assert by_a[10].b is None and by_a[10].c is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_records_match_sequential_reader(spark, folder):
    lines = load(spark, sf_dir(folder), LISTING_LINES)
    expected = parse_export([(r.file_name, r.line_no, r.value)
                             for r in lines.select("file_name", "line_no", "value").collect()])
    records = assemble_records(lines, chunk_lines=7)
    got = {(r.file_name, r.line_no): (r.fields, r.parsed)
           for r in records.withColumn("parsed", record_fields(records["text"])).collect()}
    assert set(got) == set(expected)
    for key, (text, fields) in expected.items():
        assert got[key] == (len(fields), fields), key


def _typed_value(text, kind):
    import datetime as dt
    import re
    if text is None or text == "":
        return None
    if kind in ("bigint", "int"):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None
        value = int(text)
        bits = 63 if kind == "bigint" else 31
        return value if -(1 << bits) <= value < (1 << bits) else None
    if kind == "double":
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            return None
        return float(text)
    if kind == "date":
        try:
            return dt.date.fromisoformat(text) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) else None
        except ValueError:
            return None
    return text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_load_and_quarantine_match_sequential_reader(spark, folder):
    from staylens.plans.exports import load_listings_typed, quarantine_malformed_lines
    from staylens.sources.tables import LISTING_COLUMNS
    from tests.compare import assert_same_rows

    base = sf_dir(folder)
    lines = load(spark, base, LISTING_LINES).collect()
    header = {r.file_name: r.value for r in lines if r.line_no == 1}
    records = parse_export([(r.file_name, r.line_no, r.value) for r in lines])
    width = len(next(iter(header.values())).split("\t"))
    rows, rejects = [], []
    for (file_name, line_no), (text, fields) in records.items():
        if text == header[file_name]:
            rejects.append((file_name, line_no, "header", len(fields)))
        elif len(fields) != width:
            rejects.append((file_name, line_no, "field_count", len(fields)))
        else:
            rows.append(tuple(_typed_value(f, kind) for f, (_, kind) in zip(fields, LISTING_COLUMNS)))
    assert_same_rows(load_listings_typed(spark, base).collect(), rows)
    assert_same_rows(quarantine_malformed_lines(spark, base).collect(), rejects)


def test_unclosed_quote_is_counted_not_collected(spark):
    # Made-up export: an unclosed quote on line 3 runs to the end of the file.
    lines = [HEADER, "1\tok\tx", '2\t"never closed'] + [f"filler {i}\tmore" for i in range(50)]
    df = _lines(spark, {"f.tsv": lines})
    records = assemble_records(df, chunk_lines=8, width=3).collect()
    by_line = {r.line_no: r for r in records}
    assert by_line[3].text is None and by_line[3].fields == 2
    assert by_line[2].text == "1\tok\tx"
    assert set(by_line) == {2, 3}


# Made-up lines built from tokens that stress the quoting rules.
TOKENS = ['"', '"\t', '\t"', "\t", "a", "b c", '""', 'x"y', "{TV,\"Cable TV\"}", ""]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TOKENS), min_size=0, max_size=8), min_size=1, max_size=25),
       st.integers(min_value=1, max_value=5))
def test_random_lines_match_sequential_reader(spark, token_lines, chunk_lines):
    lines = [HEADER] + ["".join(tokens) for tokens in token_lines]
    df = _lines(spark, {"r.tsv": lines})
    expected = parse_export([("r.tsv", i, v) for i, v in enumerate(lines, start=1)])
    records = assemble_records(df, chunk_lines=chunk_lines)
    got = {(r.file_name, r.line_no): (r.text, r.fields, r.parsed)
           for r in records.withColumn("parsed", record_fields(records["text"])).collect()}
    assert set(got) == set(expected)
    for key, (text, fields) in expected.items():
        assert got[key] == (text, len(fields), fields), key
