"""Export jobs: round trips through delimited and Parquet folders, checked
appends of results, the typed load of the raw export and its quarantine."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.cleaners import value_cleaner
from staylens.operators.market import avg_price, avg_price_by_city
from staylens.sources.files import (append_csv_checked, read_delimited, read_parquet,
                                    write_delimited, write_parquet)
from staylens.sources.raw_export import RawExport
from staylens.sources.records import (DEFAULT_CHUNK_LINES, accepted, assemble_records,
                                      classify_records, quarantined, typed_rows)

RESULT_SCHEMA = "scope string, city string, priced_listings bigint, avg_price double"


def csv_roundtrip(df: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` as comma-separated with a header and tab-separated without,
    and read both back with ``df``'s schema."""
    spark = df.sparkSession
    comma, tab = os.path.join(folder, "comma"), os.path.join(folder, "tab")
    write_delimited(df, comma, sep=",", header=True)
    write_delimited(df, tab, sep="\t", header=False)
    return (read_delimited(spark, comma, df.schema, sep=",", header=True),
            read_delimited(spark, tab, df.schema, sep="\t", header=False))


def parquet_roundtrip(df: DataFrame, folder: str) -> DataFrame:
    write_parquet(df, folder)
    return read_parquet(df.sparkSession, folder)


def append_twice(result: DataFrame, folder: str) -> DataFrame:
    """Append ``result`` to a CSV folder twice and read the folder back."""
    append_csv_checked(result, folder)
    append_csv_checked(result, folder)
    return read_delimited(result.sparkSession, folder, result.schema, header=True)


def market_price_export(listings: DataFrame, folder: str) -> DataFrame:
    """Overall and per-city mean prices, each written to its own CSV folder and read back."""
    spark = listings.sparkSession
    overall = avg_price(listings).select(F.lit("all").alias("scope"),
                                         F.lit(None).cast("string").alias("city"),
                                         "priced_listings", "avg_price")
    by_city = avg_price_by_city(listings).select(F.lit("city").alias("scope"), "city",
                                                 "priced_listings", "avg_price")
    all_dir, city_dir = os.path.join(folder, "all"), os.path.join(folder, "city")
    append_csv_checked(overall, all_dir)
    append_csv_checked(by_city, city_dir)
    return (read_delimited(spark, all_dir, RESULT_SCHEMA)
            .unionByName(read_delimited(spark, city_dir, RESULT_SCHEMA)))


def cleaned_prices(listings: DataFrame, fn: Callable[[object], object],
                   return_type: str = "double") -> DataFrame:
    """id, the price text and ``fn`` applied to it in Arrow batches."""
    clean = value_cleaner(fn, return_type)
    return listings.select("id", F.col("price").alias("price_text"),
                           clean(F.col("price")).alias("price"))


def load_export(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES
                ) -> tuple[RawExport, DataFrame]:
    """The export with its header, and its records classified (reason NULL = accepted).

    The classified records are checkpointed to the shared folder, so the typed
    rows and the quarantine are both read from one assembly.
    """
    export = RawExport(lines)
    records = assemble_records(lines, chunk_lines, width=export.width)
    classified = classify_records(records, export)
    return export, classified.checkpoint(eager=True)


def typed_listings(export: RawExport, classified: DataFrame) -> DataFrame:
    return typed_rows(accepted(classified), export)


def write_quarantine(classified: DataFrame, folder: str) -> DataFrame:
    """Write rejected records as a Parquet table and return it read back."""
    write_parquet(quarantined(classified), folder)
    return read_parquet(classified.sparkSession, folder)
