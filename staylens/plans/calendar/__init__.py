"""Calendar queries: booked nights, keyed sample and monthly occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import calendar
from staylens.sources.tables import CALENDAR, LISTINGS, load


def _calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, CALENDAR)


def booked_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.booked_nights(_calendar(spark, base_dir))


def booked_nights_per_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.booked_nights_per_listing(_calendar(spark, base_dir))


def sample_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.sample_calendar(_calendar(spark, base_dir), seed=7, fraction=0.01)


def distinct_booked_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.distinct_booked_nights(_calendar(spark, base_dir))


def monthly_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.monthly_occupancy(_calendar(spark, base_dir))


def occupancy_by_city_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.occupancy_by_city_month(_calendar(spark, base_dir),
                                            load(spark, base_dir, LISTINGS))


def booked_stretches(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.booked_stretches(_calendar(spark, base_dir))


def calendar_price_gap_by_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.calendar_price_gap_by_listing(load(spark, base_dir, LISTINGS),
                                                  _calendar(spark, base_dir))
