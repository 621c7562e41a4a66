"""Reading the rental data from tab-separated text files.

``read_export_lines`` turns export files into the ``listing_lines`` shape
(line_id, file_name, line_no, value): one row per physical line, numbered
within its file.  Spark's text source splits large files into blocks read by
different tasks, so line numbers are built without sending a file to one
task: every row knows its file and the byte offset of its block (Spark's
hidden ``_metadata`` columns) and its index within the task; a small table
with one row per (file, block) holds the running line count of the earlier
blocks of the same file.  The lines are pinned with a reliable checkpoint
first, so both passes see the same rows.  Line ids combine the file's number
(by name) with the line number, so they are unique.

``read_tsv_table`` reads a headered tab-separated table (calendar, reviews,
neighbourhood labels) with a declared schema, quote-aware, without an
inference pass.  ``import_tables`` writes the Parquet layout the reports read,
including neighbourhood shapes from a GeoJSON FeatureCollection.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.session import shared_root
from staylens.sources.geojson import read_feature_collection
from staylens.sources.quoted_text import read_records, split_records
from staylens.sources.records import typed_value
from staylens.sources.tables import LISTING_LINES, NEIGHBOURHOOD_SHAPES, table_path

CALENDAR_SCHEMA = "listing_id bigint, date date, available string, price string"
REVIEWS_SCHEMA = ("id bigint, listing_id bigint, date date, reviewer_id bigint, "
                  "reviewer_name string, comments string")
NEIGHBOURHOODS_SCHEMA = "id bigint, neighbourhood string"

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of the text files under ``path``, numbered from 1 within each file."""
    shared_root(spark)
    pid = F.spark_partition_id()
    raw = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        pid.alias("_partition"),
        (F.monotonically_increasing_id()
         - F.shiftleft(pid.cast("bigint"), _PARTITION_BITS)).alias("_index"),
    ).checkpoint(eager=True)
    blocks = raw.groupBy("file_name", "block_start", "_partition").agg(
        F.min("_index").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("block_start") \
        .rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    # Files numbered 0.. by name (one row per file), so line ids are unique:
    # file number in the high bits, line number (an int) in the low 31.
    files = blocks.select("file_name").distinct().withColumn(
        "_file", F.dense_rank().over(Window.orderBy("file_name")).cast("bigint") - 1)
    blocks = blocks.join(files, "file_name")
    numbered = raw.join(F.broadcast(blocks), ["file_name", "block_start", "_partition"])
    line_no = (F.col("_before") + F.col("_index") - F.col("_first") + 1).cast("int")
    line_id = F.shiftleft(F.col("_file"), 31) + line_no.cast("bigint")
    return numbered.select(line_id.alias("line_id"), "file_name", line_no.alias("line_no"), "value")


class TextTable(NamedTuple):
    """``rows`` with the declared types, and the records that are none of them.

    ``rejected`` has file_name, reason ('field_count' or 'value'), column_name (the first column
    whose text does not convert) and all fields of the record as texts.
    """

    rows: DataFrame
    rejected: DataFrame


def read_tsv_table(spark: SparkSession, path: str, schema: str) -> TextTable:
    """A headered tab-separated table; ``schema`` declares the columns wanted and their types.

    Columns are found by their names in the header, in any order; other columns are left
    out.  A missing column is an error, and so is a file whose header differs from the
    others'.  An empty field is NULL, a quoted empty field an empty text.  Quoted fields may hold
    line breaks; a file is still read by many tasks (see ``quoted_text``).
    """
    first = spark.read.text(path, lineSep="\n").first()
    names = split_records([first["value"]])[0] if first else []
    wanted = StructType.fromDDL(schema)
    if missing := [c.name for c in wanted if c.name not in names]:
        raise ValueError(f"{path} has no column {', '.join(missing)}; its header names {names}")
    records = read_records(spark, path, names)

    reason = F.when(F.size("fields") != len(names), F.lit(""))
    columns = []
    for column in wanted:
        text, kind = F.get("fields", F.lit(names.index(column.name))), column.dataType.simpleString()
        value = text if kind == "string" else typed_value(text, kind)
        columns.append(value.alias(column.name))
        reason = reason.when((text != "") & value.isNull(), F.lit(column.name))
    judged = records.withColumn("misfit", reason)
    return TextTable(
        judged.where("misfit IS NULL").select(*columns),
        judged.where("misfit IS NOT NULL").select(
            "file_name", F.when(F.col("misfit") == "", "field_count").otherwise("value").alias("reason"),
            F.nullif("misfit", F.lit("")).alias("column_name"), "fields"))


def load_tsv_table(spark: SparkSession, path: str, schema: str, quarantine: str) -> DataFrame:
    """The rows of a text table; its rejected records are written to a Parquet folder."""
    table = read_tsv_table(spark, path, schema)
    table.rejected.write.parquet(quarantine)
    return table.rows


def import_tables(spark: SparkSession, out_dir: str, listings: str | None = None,
                  calendar: str | None = None, reviews: str | None = None,
                  neighbourhoods: str | None = None, shapes: str | None = None,
                  mode: str = "errorifexists") -> list[str]:
    """Write the given text tables as ``<out_dir>/<table>.parquet``; returns the tables written.

    The listing export is stored as raw lines (``listing_lines``); the typed
    listings table is then ``plans.exports.load_listings_typed`` of that folder.
    Records of the other tables that do not fit their columns go to ``<table>_rejected``.
    """
    written = []
    if listings:
        read_export_lines(spark, listings).write.mode(mode).parquet(table_path(out_dir, LISTING_LINES))
        written.append(LISTING_LINES)
    for name, source, schema in (("calendar", calendar, CALENDAR_SCHEMA),
                                 ("reviews", reviews, REVIEWS_SCHEMA),
                                 ("neighbourhoods", neighbourhoods, NEIGHBOURHOODS_SCHEMA)):
        if source:
            table = read_tsv_table(spark, source, schema)
            table.rows.write.mode(mode).parquet(table_path(out_dir, name))
            table.rejected.write.mode(mode).parquet(table_path(out_dir, f"{name}_rejected"))
            written += [name, f"{name}_rejected"]
    if shapes:
        read_feature_collection(spark, shapes).write.mode(mode).parquet(
            table_path(out_dir, NEIGHBOURHOOD_SHAPES))
        written.append(NEIGHBOURHOOD_SHAPES)
    return written
