"""Market queries over listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import alternatives, market, neighbourhoods
from staylens.sources.tables import CALENDAR, LISTINGS, load


def _listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, LISTINGS)


def avg_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.avg_price(_listings(spark, base_dir))


def avg_price_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.avg_price_by_city(_listings(spark, base_dir))


def avg_price_by_city_room(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.avg_price_by_city_room(_listings(spark, base_dir))


def review_rate_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.review_rate_by_city(_listings(spark, base_dir))


def nights_booked_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.nights_booked_by_city(_listings(spark, base_dir))


def nights_booked_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.nights_booked_sql(_listings(spark, base_dir))


def spend_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.spend_by_city(_listings(spark, base_dir))


def listing_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.listing_estimates(_listings(spark, base_dir))


def clean_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.clean_prices(_listings(spark, base_dir))


def city_market_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.city_market_summary(_listings(spark, base_dir))


def price_quantiles_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.price_quantiles_by_city(_listings(spark, base_dir))


def cast_review_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.cast_review_rate(_listings(spark, base_dir))


def normalize_city_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.normalize_city_labels(_listings(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.preview_rows(_listings(spark, base_dir))


def dedup_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.dedup_listings(_listings(spark, base_dir))


def parse_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.parsed_money_texts(_listings(spark, base_dir), load(spark, base_dir, CALENDAR))


def parse_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.parsed_money_texts(_listings(spark, base_dir), load(spark, base_dir, CALENDAR),
                                     digits_only=True)


def booking_estimate_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.booking_estimate_check(_listings(spark, base_dir), load(spark, base_dir, CALENDAR))


def nearby_alternatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three nearest listings that could replace each listing."""
    return alternatives.nearby_alternatives(_listings(spark, base_dir))


def price_by_amenity(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbourhoods.price_by_amenity(_listings(spark, base_dir))
