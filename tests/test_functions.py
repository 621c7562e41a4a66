"""Column functions: parsing laws, formatting, keyed sampling and the Python cleaner."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.functions.cleaners import float_price_cleaner, value_cleaner
from staylens.functions.money import parse_currency, parse_digits, two_decimals, zero_filled
from staylens.functions.sampling import keyed_sample_predicate
from staylens.functions.text import field_at, split_fields
from staylens.operators.calendar import sample_calendar
from staylens.sources.records import typed_value
from staylens.sources.tables import CALENDAR, load
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

CASES = [
    ("$1,250.00", 1250.0, 1250.0), ("", None, None), ("abc", None, None),
    ("1.2.3", None, None), ("2^3", None, None), (None, None, None),
    ("-$5.50", -5.5, 5.5), ("1e3", 1000.0, 13.0), ("3 beds", None, 3.0),
    ("5d", None, 5.0), ("NaN", None, None), ("inf", None, None),
    (" $85.00", 85.0, 85.0), ("$85.00 USD", None, 85.0), ("$0.00", 0.0, 0.0),
    ("+7", 7.0, 7.0), (".5", 0.5, 0.5), ("5.", 5.0, 5.0), ("1e999", None, 1999.0),
    ("\t$12\n", 12.0, 12.0),
]


def _eval(spark, expr_fn, values, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.out for r in df.orderBy("i").select(expr_fn(F.col("v")).alias("out")).collect()]


def test_parsers_on_edge_cases(spark):
    texts = [c[0] for c in CASES]
    assert _eval(spark, parse_currency, texts) == [c[1] for c in CASES]
    assert _eval(spark, parse_digits, texts) == [c[2] for c in CASES]
    assert _eval(spark, lambda c: zero_filled(parse_currency(c)), ["x", "$3"]) == [0.0, 3.0]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=-10**9, max_value=10**9),
                          st.integers(min_value=0, max_value=99)), min_size=1, max_size=200))
def test_formatted_money_parses_back(spark, amounts):
    values = [w + (c / 100 if w >= 0 else -c / 100) for w, c in amounts]
    texts = [("-" if v < 0 else "") + "${:,.2f}".format(abs(v)) for v in values]
    parsed = _eval(spark, parse_currency, texts)
    assert parsed == [pytest.approx(v, rel=1e-12, abs=1e-9) for v in values]


def test_two_decimals_rounds_the_exact_value(spark):
    values = [0.125, 0.375, -0.125, 2.5, 1.005, -5.0, 1234567.891, None]
    got = _eval(spark, two_decimals, values, "double")
    assert got == ["0.12", "0.38", "-0.12", "2.50", "1.00", "-5.00", "1234567.89", None]
    assert _eval(spark, lambda c: two_decimals(c, "$"), [-5.0], "double") == ["$-5.00"]


def test_split_keeps_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a\t\tb\t",)], "v string")
    row = df.select(split_fields("v").alias("f"), field_at(split_fields("v"), 7).alias("g")).first()
    assert row.f == ["a", "", "b", ""] and row.g == ""


def test_keyed_sample_ignores_partitioning(spark):
    calendar = load(spark, sf_dir("sf0.01"), CALENDAR)
    one = sample_calendar(calendar.coalesce(1)).collect()
    many = sample_calendar(calendar.repartition(7, "date")).collect()
    assert_same_rows(one, many)
    total = calendar.count()
    assert 0.005 * total < len(one) < 0.015 * total


def test_keyed_sample_rule(spark):
    import hashlib
    df = spark.createDataFrame([(k, f"2026-01-{d:02d}") for k in range(50) for d in range(1, 29)],
                               "k bigint, d string")
    got = {(r.k, r.d) for r in df.where(keyed_sample_predicate([F.col("k"), F.col("d")], 7, 0.05)).collect()}
    want = {(k, d) for k, d in [(r.k, r.d) for r in df.collect()]
            if int(hashlib.md5(f"7:{k}:{d}".encode()).hexdigest()[:8], 16) % 10000 < 500}
    assert got == want


def test_python_cleaner_agrees_with_native_parser(spark):
    texts = [c[0] for c in CASES]
    clean = value_cleaner(float_price_cleaner)
    python = _eval(spark, clean, texts)
    native = _eval(spark, parse_currency, texts)
    for text, p, n in zip(texts, python, native):
        if n is not None:
            assert p == pytest.approx(n), text


def test_value_cleaner_keeps_whole_numbers_beside_nulls(spark):
    large = 2 ** 53 + 1
    df = spark.createDataFrame([(large,), (None,)], "v bigint").coalesce(1)
    got = df.select(value_cleaner(lambda v: v, "bigint")(F.col("v")).alias("v")).collect()
    assert {r.v for r in got} == {large, None}
    texts = df.select(value_cleaner(lambda v: None, "string")(F.col("v")).alias("v")).collect()
    assert [r.v for r in texts] == [None, None]


def test_numbers_followed_by_a_line_break_do_not_convert(spark):
    df = spark.createDataFrame([("5\n",), ("5",), ("1e999",)], "t string")
    got = df.select(typed_value(F.col("t"), "int"), typed_value(F.col("t"), "double")).collect()
    assert [tuple(r) for r in got] == [(None, None), (5, 5.0), (None, None)]
