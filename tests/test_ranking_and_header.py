"""Global positions over many partitions, top-k ties, and header guards."""

import random

import pytest
from pyspark.sql import functions as F

from staylens.operators import profile
from staylens.operators.ranking import top_k_per_group, with_global_position
from staylens.sources.raw_export import ExportHeaderError, RawExport


def test_global_position_matches_a_sort(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None, "c"]), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(13)
    order = [F.col("g").asc_nulls_first(), F.col("v").desc(), F.col("id").asc()]
    got = with_global_position(df, order).collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", -r[1], r[2]))
    assert sorted(r.position for r in got) == list(range(1, len(rows) + 1))
    by_position = {r.position: (r.g, r.v, r.id) for r in got}
    assert [by_position[i + 1] for i in range(len(rows))] == expected


def test_top_k_ties_never_add_rows(spark):
    df = spark.createDataFrame([("x", i, 10.0) for i in (4, 2, 3, 1)], "city string, id int, score double")
    ranked = top_k_per_group(df, ["city"], [F.col("score").desc(), F.col("id").asc()], 3)
    assert [(r.id, r.rank) for r in ranked.orderBy("rank").collect()] == [(1, 1), (2, 2), (3, 3)]


def _lines(spark, files):
    """Made-up export lines: {file name: [line, ...]}."""
    rows = [(i, name, n + 1, value) for i, (name, lines) in enumerate(files.items())
            for n, value in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")


def test_repeated_header_name_is_rejected(spark):
    lines = _lines(spark, {"a.tsv": ["id\tcity\tid", "1\tx\t2"]})
    export = RawExport(lines)
    with pytest.raises(ExportHeaderError, match="more than once"):
        profile.column_catalog(export)
    # Reports that use no names still work.
    assert profile.scan_lines(export).count() == 2
    assert profile.row_count(export).first().data_lines == 1
    assert profile.first_row(export).first().fields == ["1", "x", "2"]


def test_names_need_a_shared_header(spark):
    lines = _lines(spark, {"a.tsv": ["id\tcity", "1\tx", "id\tcity", "id\ttown"],
                           "b.tsv": ["id\ttown", "2\ty"]})
    export = RawExport(lines)
    with pytest.raises(ExportHeaderError, match="disagree"):
        profile.column_catalog(export)
    # A header line equals line 1 of its own file.
    assert sorted(r.value for r in profile.drop_header_rows(export).collect()) == \
        ["1\tx", "2\ty", "id\ttown"]
    assert profile.row_count(export).first().data_lines == 3


def test_empty_export_gives_empty_reports(spark):
    empty = _lines(spark, {})
    export = RawExport(empty)
    assert export.empty and export.width == 0
    assert profile.row_count(export).first().data_lines == 0
    assert profile.raw_mean_price(export).first().mean_price is None
    assert profile.distinct_counts(export).count() == 0
    assert {(r.metric, r.value) for r in profile.listing_profile(export).collect()} == \
        {("data_lines", 0.0), ("columns", 0.0)}


def test_lines_without_header_are_rejected(spark):
    lines = spark.createDataFrame([(1, "a.tsv", 2, "1\tx")],
                                  "line_id bigint, file_name string, line_no int, value string")
    with pytest.raises(ExportHeaderError, match="no header"):
        profile.row_count(RawExport(lines))
