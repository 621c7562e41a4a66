"""Profiling queries over the raw listing export (``listing_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import audit, profile
from staylens.sources.raw_export import RawExport
from staylens.sources.tables import CALENDAR, LISTING_LINES, LISTINGS, NEIGHBOURHOODS, REVIEWS, load


def _export(spark: SparkSession, base_dir: str) -> RawExport:
    return RawExport(load(spark, base_dir, LISTING_LINES))


def scan_listing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export line split on every tab."""
    return profile.scan_lines(_export(spark, base_dir))


def drop_header_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export lines without any header line."""
    return profile.drop_header_rows(_export(spark, base_dir))


def column_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position and name of each header column; a repeated name is an error."""
    return profile.column_catalog(_export(spark, base_dir))


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of data lines in the raw export."""
    return profile.row_count(_export(spark, base_dir))


def column_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of header columns."""
    return profile.column_count(_export(spark, base_dir))


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.distinct_counts(_export(spark, base_dir))


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.approx_distinct_counts(_export(spark, base_dir))


def header_kept_cardinalities(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.header_kept_cardinalities(_export(spark, base_dir), columns=11)


def city_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.city_count(_export(spark, base_dir))


def city_count_folded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw city texts after lower-casing."""
    return profile.city_count(_export(spark, base_dir), fold=True)


def city_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw city texts with trimmed display labels."""
    return profile.field_values(_export(spark, base_dir), "city")


def city_values_folded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lower-cased raw city texts with trimmed labels."""
    return profile.city_values_folded(_export(spark, base_dir))


def beds_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw beds texts with trimmed display labels."""
    return profile.field_values(_export(spark, base_dir), "beds")


def price_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw price texts with trimmed display labels."""
    return profile.field_values(_export(spark, base_dir), "price")


def country_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw country texts with trimmed display labels."""
    return profile.field_values(_export(spark, base_dir), "country")


def listings_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines per raw country text."""
    return profile.lines_per_value(_export(spark, base_dir), "country", "country")


def beds_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min and max of the raw beds field, bad values counting as 0."""
    return profile.value_range(_export(spark, base_dir), "beds")


def price_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min and max of the raw price field, bad values counting as 0."""
    return profile.value_range(_export(spark, base_dir), "price")


def price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, max and mean of the raw price field, bad values counting as 0."""
    return profile.value_range(_export(spark, base_dir), "price", with_mean=True)


def minimum_nights_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, max and mean of the raw minimum_nights field, bad values counting as 0."""
    return profile.value_range(_export(spark, base_dir), "minimum_nights", with_mean=True)


def maximum_nights_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, max and mean of the raw maximum_nights field, bad values counting as 0."""
    return profile.value_range(_export(spark, base_dir), "maximum_nights", with_mean=True)


def mean_price_zero_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean raw price under the currency and the digit-keeping parsers."""
    return profile.mean_price_zero_filled(_export(spark, base_dir))


def raw_mean_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean raw price with the digit-keeping parser, bad values counting as 0."""
    return profile.raw_mean_price(_export(spark, base_dir))


def beds_arg_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.beds_arg_extremes(_export(spark, base_dir))


def first_row(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.first_row(_export(spark, base_dir))


def formatted_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.formatted_summaries(_export(spark, base_dir))


def listing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.listing_profile(_export(spark, base_dir))


def join_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many calendar, review and label rows find a listing, and how often."""
    return audit.join_key_audit(load(spark, base_dir, LISTINGS, ["id"]), {
        "calendar": load(spark, base_dir, CALENDAR, ["listing_id"]),
        "reviews": load(spark, base_dir, REVIEWS, ["listing_id"]),
        "neighbourhoods": load(spark, base_dir, NEIGHBOURHOODS, ["id"])})
