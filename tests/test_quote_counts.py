"""Quotes in the blocks of text files are counted without sorting the lines."""

from staylens.sources.quoted_text import _count_quotes, _lines


def test_counting_quotes_sorts_no_lines(spark, tmp_path):
    (tmp_path / "a.tsv").write_text('id\tname\n1\t"é ""x"""\n2\ty\n', encoding="utf-8")
    counted = _count_quotes(_lines(spark, str(tmp_path)))
    assert [r["quotes"] for r in counted.collect()] == [6]
    assert "Sort" not in counted._jdf.queryExecution().executedPlan().toString()
