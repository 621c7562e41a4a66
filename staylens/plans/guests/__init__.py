"""Guest queries over reviews joined to listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import guests
from staylens.sources.tables import LISTINGS, REVIEWS, load


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, base_dir, REVIEWS), load(spark, base_dir, LISTINGS)


def reviews_with_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return guests.reviews_with_listing(*_tables(spark, base_dir))


def review_counts_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return guests.review_counts_by_city(*_tables(spark, base_dir))


def top_reviewers_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return guests.top_reviewers_by_city(*_tables(spark, base_dir), k=3)


def reviewers_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return guests.reviewers_by_city(*_tables(spark, base_dir))


def guest_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return guests.guest_spend(*_tables(spark, base_dir))


def top_guest(spark: SparkSession, base_dir: str) -> DataFrame:
    return guests.top_guest(*_tables(spark, base_dir))


def approx_distinct_reviewers_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return guests.approx_distinct_reviewers_by_city(*_tables(spark, base_dir))


def daily_reviews_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return guests.daily_reviews_by_city(*_tables(spark, base_dir))


def guest_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return guests.guest_cohorts(load(spark, base_dir, REVIEWS))
