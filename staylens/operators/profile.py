"""Profiling of the raw listing export.

The rules are those of the raw path: a field missing from a short line is '',
an empty field is a value of its own, and a number that does not parse counts
as 0.  Several reports share one scan: counts and min/max/mean come from a
single aggregate with no shuffle of rows, and exact distinct counts unpivot
each line into (position, value) pairs so the work stays narrow rather than
expanding one wide row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.money import (parse_currency, parse_digits, strip_space, two_decimals,
                                      zero_filled)
from staylens.functions.text import split_fields
from staylens.sources.raw_export import RawExport

SUMMARY_COLUMNS = ["beds", "price", "minimum_nights", "maximum_nights"]


def _f1(text: Column) -> Column:
    return zero_filled(parse_currency(text))


def _f2(text: Column) -> Column:
    return zero_filled(parse_digits(text))


def scan_lines(export: RawExport) -> DataFrame:
    """Every line, headers included, split on every tab."""
    return export.lines.select("line_id", split_fields("value").alias("fields"))


def drop_header_rows(export: RawExport) -> DataFrame:
    return export.data_lines().select("line_id", "file_name", "line_no", "value")


def column_catalog(export: RawExport) -> DataFrame:
    return export.catalog().select(F.col("position").cast("int"), "column_name")


def row_count(export: RawExport) -> DataFrame:
    return export.data_lines().agg(F.count(F.lit(1)).alias("data_lines"))


def column_count(export: RawExport) -> DataFrame:
    return export.catalog().agg(F.count(F.lit(1)).cast("int").alias("columns"))


def _split_to_width(width: int) -> Column:
    """The line split once, cut or padded with '' to exactly ``width`` fields."""
    fields = split_fields("value")
    missing = F.greatest(F.lit(width) - F.size(fields), F.lit(0))
    return F.slice(F.concat(fields, F.array_repeat(F.lit(""), missing)), 1, width)


def _pairs(lines: DataFrame, width: int) -> DataFrame:
    """(position, value) for positions 0..width-1 of every line; the line is split once."""
    return lines.select(F.posexplode(_split_to_width(width)).alias("position", "value"))


def _exact_distinct(lines: DataFrame, width: int) -> DataFrame:
    """(position, distinct_values) for positions that occur; partial dedup before the shuffle."""
    return (_pairs(lines, width).distinct()
            .groupBy("position").agg(F.count(F.lit(1)).alias("distinct_values")))


def distinct_counts(export: RawExport) -> DataFrame:
    """Exact distinct field texts per header column over data lines (0 with no data)."""
    counts = _exact_distinct(export.data_lines(), export.width)
    return (export.catalog().join(counts, "position", "left")
            .select(F.col("position").cast("int"), "column_name",
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def approx_distinct_counts(export: RawExport, log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimates per column, exact or nearly so for small counts.

    The sketch passes over empty texts, so each text gets a character in front.

    Lines are unpivoted to (position, value) and grouped by position, so each
    map task sends one sketch per column to the shuffle.  (One aggregate with a
    sketch per column keeps every sketch in a single wide buffer, which is far
    slower at this precision.)
    """
    pairs = _pairs(export.data_lines(), export.width)
    estimates = pairs.groupBy("position").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "value"), log2_buckets))
        .alias("distinct_values"))
    return (export.catalog().join(estimates, "position", "left")
            .select(F.col("position").cast("int"), "column_name",
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def header_kept_cardinalities(export: RawExport, columns: int = 11) -> DataFrame:
    """Line count and distinct values of the first ``columns`` positions, headers kept."""
    width = min(columns, export.width)
    per_value = _pairs(export.lines, width).groupBy("position", "value").agg(
        F.count(F.lit(1)).alias("n"))
    counts = per_value.groupBy("position").agg(F.sum("n").alias("lines"),
                                               F.count(F.lit(1)).alias("distinct_values"))
    catalog = export.catalog().where(F.col("position") < width)
    return (catalog.join(counts, "position", "left")
            .select(F.col("position").cast("int"), "column_name",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def _field_values(export: RawExport, name: str, fold: bool = False) -> DataFrame:
    value = export.field(name)
    value = F.lower(value) if fold else value
    distinct = export.data_lines().select(value.alias("value")).distinct()
    return distinct.select("value", strip_space("value").alias("label"))


def field_values(export: RawExport, name: str) -> DataFrame:
    """Distinct raw texts of one field with their trimmed display labels."""
    return _field_values(export, name)


def city_values_folded(export: RawExport) -> DataFrame:
    return _field_values(export, "city", fold=True)


def city_count(export: RawExport, fold: bool = False) -> DataFrame:
    """Distinct city texts among data lines, optionally after lower-casing."""
    value = export.field("city")
    value = F.lower(value) if fold else value
    return export.data_lines().agg(F.countDistinct(value).alias("cities"))


def lines_per_value(export: RawExport, name: str, alias: str) -> DataFrame:
    """Data lines per distinct raw text of one field."""
    return (export.data_lines().groupBy(export.field(name).alias(alias))
            .agg(F.count(F.lit(1)).alias("lines")))


def _with_fields(export: RawExport) -> DataFrame:
    """Data lines with the line split once into ``_fields``."""
    return export.data_lines().select("file_name", "line_no",
                                      split_fields("value").alias("_fields"))


def _field(export: RawExport, name: str) -> Column:
    return export.field(name, F.col("_fields"))


def value_range(export: RawExport, name: str, with_mean: bool = False) -> DataFrame:
    """min_value, max_value (and mean_value) of the zero-filled parse of one field."""
    values = _with_fields(export).select(_f1(_field(export, name)).alias("v"))
    stats = [F.min("v").alias("min_value"), F.max("v").alias("max_value")]
    if with_mean:
        stats.append(F.avg("v").alias("mean_value"))
    return values.agg(*stats)


def mean_price_zero_filled(export: RawExport) -> DataFrame:
    prices = _with_fields(export).select(_field(export, "price").alias("p"))
    return prices.agg(F.avg(_f1(F.col("p"))).alias("mean_f1"),
                      F.avg(_f2(F.col("p"))).alias("mean_f2"))


def raw_mean_price(export: RawExport) -> DataFrame:
    return export.data_lines().agg(F.avg(_f2(export.field("price"))).alias("mean_price"))


def beds_arg_extremes(export: RawExport) -> DataFrame:
    """Beds text of the line with most beds (ties: first file and line) and the fewest beds."""
    beds = (_with_fields(export)
            .select("file_name", "line_no", _field(export, "beds").alias("text"))
            .withColumn("beds", _f2(F.col("text"))))
    first_of_largest = F.struct((-F.col("beds")).alias("neg"), F.col("file_name"), F.col("line_no"))
    return beds.agg(F.min_by("text", first_of_largest).alias("max_beds_text"),
                    F.min("beds").alias("min_beds"))


def first_row(export: RawExport) -> DataFrame:
    """The data line with the smallest (file_name, line_no), split into fields."""
    return (export.data_lines().orderBy("file_name", "line_no").limit(1)
            .select("line_id", split_fields("value").alias("fields")))


def _summary_row(export: RawExport, names: list[str]) -> DataFrame:
    """One row: data line count and min, max, mean of each named field's zero-filled parse."""
    values = _with_fields(export).select(*[_f1(_field(export, n)).alias(n) for n in names])
    stats = []
    for name in names:
        stats += [F.min(name).alias(f"{name}__min"), F.max(name).alias(f"{name}__max"),
                  F.avg(name).alias(f"{name}__mean")]
    return values.agg(F.count(F.lit(1)).alias("__lines"), *stats)


def formatted_summaries(export: RawExport) -> DataFrame:
    """Printable min, max and mean with two decimals; '$' before the price texts."""
    names = ["price", "minimum_nights", "maximum_nights"]
    row = _summary_row(export, names)
    entries = []
    for name in names:
        prefix = "$" if name == "price" else ""
        entries.append(F.struct(
            F.lit(name).alias("column_name"),
            two_decimals(F.col(f"{name}__min"), prefix).alias("min_text"),
            two_decimals(F.col(f"{name}__max"), prefix).alias("max_text"),
            two_decimals(F.col(f"{name}__mean"), prefix).alias("mean_text")))
    return row.select(F.inline(F.array(*entries)))


def listing_profile(export: RawExport) -> DataFrame:
    """The whole profiling job as rows of (metric, column_name, value), in one pass.

    Lines are unpivoted to (position, value) and counted per distinct pair
    (de-duplicated map-side).  From those counts come the distinct values per
    column, the number of data lines, and min, max and mean of the zero-filled
    parse for the summary columns; the parse runs once per distinct text, and
    the mean is the count-weighted sum over distinct texts.
    """
    if export.empty:
        counts = export.lines.agg(F.count(F.lit(1)).cast("double").alias("value"))
        return counts.select(F.inline(F.array(*[
            F.struct(F.lit(metric).alias("metric"), F.lit(None).cast("string").alias("column_name"),
                     F.col("value").alias("value")) for metric in ("data_lines", "columns")])))
    summary_positions = [export.position(name) for name in SUMMARY_COLUMNS]
    per_value = (_pairs(export.data_lines(), export.width)
                 .groupBy("position", "value").agg(F.count(F.lit(1)).alias("n")))
    parsed = F.when(F.col("position").isin(summary_positions), _f1(F.col("value")))
    per_column = (per_value.withColumn("parsed", parsed).groupBy("position").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum("n").alias("lines"),
        F.min("parsed").alias("min"),
        F.max("parsed").alias("max"),
        (F.sum(F.col("parsed") * F.col("n")) / F.sum("n")).alias("mean")))
    columns = export.catalog().join(per_column, "position", "left")
    entries = [F.struct(F.lit("distinct").alias("metric"), F.col("column_name"),
                        F.coalesce("distinct_values", F.lit(0)).cast("double").alias("value"))]
    for stat in ("min", "max", "mean"):
        entries.append(F.when(
            F.col("position").isin(summary_positions),
            F.struct(F.lit(stat).alias("metric"), F.col("column_name"),
                     F.col(stat).cast("double").alias("value"))))
    # Counts over the whole export, read from the first column's row.
    entries.append(F.when(F.col("position") == 0, F.struct(
        F.lit("data_lines").alias("metric"), F.lit(None).cast("string").alias("column_name"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("value"))))
    entries.append(F.when(F.col("position") == 0, F.struct(
        F.lit("columns").alias("metric"), F.lit(None).cast("string").alias("column_name"),
        F.lit(float(export.width)).alias("value"))))
    return columns.select(F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
