"""Text files read back line for line, numbered within each file."""

import os
import random

import pytest

from staylens.sources.quoted_text import read_records
from staylens.sources.tables import LISTING_LINES, load
from staylens.sources.text_files import CALENDAR_SCHEMA, read_export_lines, read_tsv_table
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def _write_files(lines_by_file, folder):
    os.makedirs(folder, exist_ok=True)
    for name, lines in lines_by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(lines) + "\n")


@pytest.mark.parametrize("max_bytes", ["128m", "4k"])
def test_export_lines_round_trip(spark, scratch, max_bytes):
    rows = load(spark, sf_dir("sf0.1"), LISTING_LINES).collect()
    by_file = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        by_file.setdefault(r.file_name, []).append(r.value)
    # Two more files made from the same lines, so numbering restarts per file.
    by_file["copy_a.tsv"] = by_file[min(by_file)][:300]
    by_file["copy_b.tsv"] = by_file[min(by_file)][:7]
    folder = os.path.join(scratch, f"export-text-{max_bytes}")
    _write_files(by_file, folder)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)  # small blocks: many per file
    try:
        read = read_export_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len({r.line_id for r in read}) == len(read)
    got = [(r.file_name, r.line_no, r.value) for r in read]
    expected = [(name, i + 1, v) for name, lines in by_file.items() for i, v in enumerate(lines)]
    assert_same_rows(got, expected)


def test_tsv_table(spark, scratch):
    calendar = load(spark, sf_dir("odd"), "calendar")
    folder = os.path.join(scratch, "calendar-text")
    calendar.write.options(sep="\t", header="true").csv(folder)
    back = read_tsv_table(spark, folder, "listing_id bigint, date date, available string, price string")
    assert_same_rows(back.rows.collect(), calendar.collect())
    assert back.rejected.isEmpty()


def test_import_then_report(spark, scratch):
    """Text files imported by the command line give the same report as the tables."""
    import json

    from staylens.__main__ import main
    from staylens.plans.neighbourhoods import neighbourhood_price_summary

    base = sf_dir("sf0.01")
    folder = os.path.join(scratch, "import-src")
    lines = load(spark, base, LISTING_LINES).collect()
    by_file = {}
    for r in sorted(lines, key=lambda r: (r.file_name, r.line_no)):
        by_file.setdefault(r.file_name, []).append(r.value)
    _write_files(by_file, os.path.join(folder, "listings"))
    shapes = load(spark, base, "neighbourhood_shapes").collect()
    collection = {"type": "FeatureCollection", "features": [
        {"type": "Feature",
         "properties": {"neighbourhood": s.neighbourhood, "neighbourhood_group": s.neighbourhood_group},
         "geometry": json.loads(s.geometry)} for s in shapes]}
    with open(os.path.join(folder, "shapes.geojson"), "w") as handle:
        json.dump(collection, handle, indent=2)
    out = os.path.join(scratch, "imported")
    assert main(["import", "--out", out, "--listings", os.path.join(folder, "listings"),
                 "--shapes", os.path.join(folder, "shapes.geojson")]) == 0
    # The imported folder has lines and shapes; typed listings come from the lines.
    from staylens.operators.neighbourhoods import neighbourhood_price_summary as summary
    from staylens.plans.exports import load_listings_typed
    from staylens.sources.geojson import parse_shapes
    imported = summary(load_listings_typed(spark, out),
                       parse_shapes(load(spark, out, "neighbourhood_shapes")))
    assert_same_rows(imported.collect(), neighbourhood_price_summary(spark, base).collect())


def test_tsv_reviews_with_line_breaks(spark, scratch):
    # Made-up review comments with tabs, quotes and line breaks.
    rows = [(1, 10, "2024-01-02", 7, "Ana", "great\nstay"), (2, 10, "2024-01-03", 8, "Bo", 'said "hi"\tthen left'),
            (3, 11, "2024-02-01", 7, None, None)]
    df = spark.createDataFrame(rows, "id bigint, listing_id bigint, d string, reviewer_id bigint, "
                                     "reviewer_name string, comments string") \
        .selectExpr("id", "listing_id", "cast(d as date) as date", "reviewer_id", "reviewer_name", "comments")
    folder = os.path.join(scratch, "reviews-text")
    df.write.options(sep="\t", header="true", quote='"', escape='"').csv(folder)
    from staylens.sources.text_files import REVIEWS_SCHEMA
    back = read_tsv_table(spark, folder, REVIEWS_SCHEMA)
    assert_same_rows(back.rows.collect(), df.collect())
    assert back.rejected.isEmpty()


def test_tsv_columns_by_name_and_rejected_records(spark, scratch):
    # Made-up lines: columns in another order, one column too many, and damaged records.
    folder = os.path.join(scratch, "reordered")
    _write_files({"a.tsv": ["date\tlisting_id\textra\tprice\tavailable", "2026-01-02\t7\tx\t\"\"\tt",
                            "2026-01-03\t8\tx\t\tf", "soon\t9\tx\t$5\tt", "2026-01-04\t10\tx\t$5\tt\tmore",
                            "2026-01-05\t11"]}, folder)
    table = read_tsv_table(spark, folder, CALENDAR_SCHEMA)
    assert sorted((r.listing_id, str(r.date), r.available, r.price) for r in table.rows.collect()) == \
        [(7, "2026-01-02", "t", ""), (8, "2026-01-03", "f", None)]
    assert sorted((r.file_name, r.reason, r.column_name, r.fields[0])
                  for r in table.rejected.collect()) == [
        ("a.tsv", "field_count", None, "2026-01-04"), ("a.tsv", "field_count", None, "2026-01-05"),
        ("a.tsv", "value", "date", "soon")]
    with pytest.raises(ValueError, match="no column reviewer"):
        read_tsv_table(spark, folder, "listing_id bigint, reviewer string")


def test_tsv_files_must_share_their_header(spark, scratch):
    folder = os.path.join(scratch, "mixed-headers")
    _write_files({"a.tsv": ["id\tneighbourhood", "1\tx"], "b.tsv": ["neighbourhood\tid", "x\t1"]}, folder)
    with pytest.raises(Exception, match="header"):
        read_tsv_table(spark, folder, "id bigint, neighbourhood string").rows.collect()


def test_one_file_with_line_breaks_is_read_by_many_tasks(spark, scratch):
    # Made-up comments with quotes, tabs and line breaks, one of them longer than several blocks.
    rng = random.Random(3)
    rows = [(k, rng.choice(["", None, "plain", 'a "quoted"\tword', "two\n\nlines\r\n", '"', "\n" * 9]))
            for k in range(3000)] + [(3000, 'line "x"\n' * 4000), (3001, "last")]

    def field(text):
        if text is None:
            return ""
        return '"' + text.replace('"', '""') + '"' if not text or set(text) & set('\t\n\r"') else text

    folder = os.path.join(scratch, "one-file")
    _write_files({"a.tsv": ["comments\tid", *(f"{field(text)}\t{k}" for k, text in rows)]}, folder)
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        table = read_tsv_table(spark, folder, "id bigint, comments string")
        assert table.rows.rdd.getNumPartitions() > 10
        assert sorted(tuple(r) for r in table.rows.collect()) == sorted(rows)
        assert table.rejected.isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)


def test_text_without_broken_records_is_cut_once(spark, tmp_path, capsys):
    (tmp_path / "a.tsv").write_text('a\tb\n1\t\n\n\t""\n"x ""y"""\tz\n')
    records = read_records(spark, str(tmp_path), ["a", "b"])
    assert sorted(map(str, (r["fields"] for r in records.collect()))) == sorted(map(str, (
        ["1", None], [None], [None, ""], ['x "y"', "z"])))
    records.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
