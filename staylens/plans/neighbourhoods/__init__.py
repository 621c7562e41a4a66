"""Neighbourhood queries: labels, amenity variety and polygon placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import neighbourhoods
from staylens.sources.geojson import parse_shapes
from staylens.sources.tables import LISTINGS, NEIGHBOURHOOD_SHAPES, NEIGHBOURHOODS, load


def _shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_shapes(load(spark, base_dir, NEIGHBOURHOOD_SHAPES))


def listings_with_neighbourhood(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbourhoods.listings_with_neighbourhood(load(spark, base_dir, LISTINGS),
                                                      load(spark, base_dir, NEIGHBOURHOODS))


def amenity_sets_by_neighbourhood(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbourhoods.amenity_sets_by_neighbourhood(load(spark, base_dir, LISTINGS),
                                                        load(spark, base_dir, NEIGHBOURHOODS))


def load_neighbourhood_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per neighbourhood polygon with its rings, from GeoJSON text."""
    return _shapes(spark, base_dir)


def neighbourhood_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every neighbourhood polygon containing each listing's position (NULL when none)."""
    return neighbourhoods.neighbourhood_match(load(spark, base_dir, LISTINGS),
                                              _shapes(spark, base_dir))


def neighbourhood_price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbourhoods.neighbourhood_price_summary(
        load(spark, base_dir, LISTINGS), _shapes(spark, base_dir),
        names=load(spark, base_dir, NEIGHBOURHOOD_SHAPES))


def neighbourhood_label_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbourhoods.neighbourhood_label_check(load(spark, base_dir, LISTINGS),
                                                    load(spark, base_dir, NEIGHBOURHOODS),
                                                    _shapes(spark, base_dir))


def amenity_variety_by_neighbourhood(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbourhoods.amenity_variety_by_neighbourhood(load(spark, base_dir, LISTINGS),
                                                           load(spark, base_dir, NEIGHBOURHOODS))
