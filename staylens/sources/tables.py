"""The rental tables as stored: one Parquet dataset per table under a base folder.

``load`` selects the needed columns right away so that the Parquet scan reads
only those (``ReadSchema`` in the plan) and later filters are pushed into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "listings"
LISTING_LINES = "listing_lines"
CALENDAR = "calendar"
REVIEWS = "reviews"
NEIGHBOURHOODS = "neighbourhoods"
NEIGHBOURHOOD_SHAPES = "neighbourhood_shapes"

# Declared types of a listings row, in export order.
LISTING_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"), ("name", "string"), ("description", "string"),
    ("host_id", "bigint"), ("host_name", "string"), ("host_since", "date"),
    ("city", "string"), ("state", "string"), ("zipcode", "string"),
    ("country", "string"), ("latitude", "double"), ("longitude", "double"),
    ("property_type", "string"), ("room_type", "string"), ("accommodates", "int"),
    ("bedrooms", "int"), ("beds", "int"), ("amenities", "string"),
    ("price", "string"), ("weekly_price", "string"), ("cleaning_fee", "string"),
    ("minimum_nights", "int"), ("maximum_nights", "int"),
    ("number_of_reviews", "int"), ("reviews_per_month", "double"),
    ("last_scraped", "date"),
]

LISTING_SCHEMA_DDL = ", ".join(f"{name} {kind}" for name, kind in LISTING_COLUMNS)


def table_path(base_dir: str, name: str) -> str:
    """Path of a table: ``<base_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return os.path.join(base_dir, f"{name}.parquet")


def load(spark: SparkSession, base_dir: str, name: str,
         columns: list[str] | None = None) -> DataFrame:
    """Read one table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df
