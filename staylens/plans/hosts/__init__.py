"""Host queries over listings and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import calendar, hosts
from staylens.sources.tables import CALENDAR, LISTINGS, REVIEWS, load


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, base_dir, LISTINGS), load(spark, base_dir, CALENDAR)


def avg_listings_per_host(spark: SparkSession, base_dir: str) -> DataFrame:
    return hosts.avg_listings_per_host(load(spark, base_dir, LISTINGS))


def multi_listing_host_pct(spark: SparkSession, base_dir: str) -> DataFrame:
    return hosts.multi_listing_host_pct(load(spark, base_dir, LISTINGS))


def multi_listing_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return hosts.multi_listing_hosts(load(spark, base_dir, LISTINGS))


def listing_income(spark: SparkSession, base_dir: str) -> DataFrame:
    return hosts.listing_income(*_tables(spark, base_dir))


def host_income_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return hosts.host_income_by_city(*_tables(spark, base_dir))


def top_hosts_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return hosts.top_hosts_by_city(*_tables(spark, base_dir), k=3)


def top_hosts_by_city_sampled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three hosts per city from a 1 % keyed calendar sample, incomes left
    unscaled: a cheap preview of ``top_hosts_by_city`` that any engine with MD5
    reproduces exactly."""
    listings, cal = _tables(spark, base_dir)
    # Booked rows first: the two filters commute, and the cheap one then spares
    # the MD5 of every free night.
    sampled = calendar.sample_calendar(calendar.booked_nights(cal), seed=7, fraction=0.01)
    return hosts.top_hosts_by_city(listings, sampled, k=3)


def hosts_by_income(spark: SparkSession, base_dir: str) -> DataFrame:
    return hosts.hosts_by_income(*_tables(spark, base_dir))


def reviews_per_host_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return hosts.reviews_per_host_by_year(load(spark, base_dir, REVIEWS),
                                          load(spark, base_dir, LISTINGS))


def host_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    return hosts.host_portfolio(*_tables(spark, base_dir))


def top_hosts_by_city_scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top hosts by a scaled 1 % calendar sample, with their real income and rank."""
    return hosts.top_hosts_by_city_scaled(*_tables(spark, base_dir))
