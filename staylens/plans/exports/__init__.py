"""Export queries: file round trips, checked appends, the typed load of the raw
export with its quarantine, and caller-supplied price cleaning.

Folders are written under a fresh path in the shared work folder
(``spark.checkpoint.dir``) for each run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.cleaners import float_price_cleaner
from staylens.operators import exports
from staylens.operators.market import avg_price_by_city
from staylens.session import new_work_dir, shared_root
from staylens.sources.tables import LISTING_LINES, LISTINGS, load


def csv_export_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings written as comma- and tab-separated folders and read back unchanged."""
    listings = load(spark, base_dir, LISTINGS)
    comma, _tab = exports.csv_roundtrip(listings, new_work_dir(spark, "csv-export"))
    return comma


def parquet_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings written to a Parquet folder and read back."""
    listings = load(spark, base_dir, LISTINGS)
    return exports.parquet_roundtrip(listings, new_work_dir(spark, "parquet-export"))


def append_result_checked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price per city appended twice to a CSV folder and read back; other columns are refused."""
    result = avg_price_by_city(load(spark, base_dir, LISTINGS))
    return exports.append_twice(result, new_work_dir(spark, "appended-result"))


def market_price_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.market_price_export(load(spark, base_dir, LISTINGS),
                                       new_work_dir(spark, "market-prices"))


def custom_price_cleaner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices cleaned by a per-value Python function, run in Arrow batches."""
    return exports.cleaned_prices(load(spark, base_dir, LISTINGS), float_price_cleaner)


def load_listings_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed listing rows from the quoted raw export; malformed records go to a quarantine table."""
    shared_root(spark)
    export, classified = exports.load_export(load(spark, base_dir, LISTING_LINES))
    folder = new_work_dir(spark, "listing-load")
    exports.write_quarantine(classified, os.path.join(folder, "quarantine"))
    return exports.typed_listings(export, classified)


def quarantine_malformed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the raw export that cannot become listing rows, with the reason."""
    shared_root(spark)
    _export, classified = exports.load_export(load(spark, base_dir, LISTING_LINES))
    return exports.write_quarantine(classified, new_work_dir(spark, "quarantine"))
