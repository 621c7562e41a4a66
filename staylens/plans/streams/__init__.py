"""Streaming queries: run the stream over the whole table until it has caught
up, then return the result table.  A run uses a fresh checkpoint and result
folder under the shared work folder; calling ``run_*`` again with the same
folders resumes from the checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staylens.session import new_work_dir
from staylens.sources.tables import CALENDAR, LISTINGS, REVIEWS, load, table_path
from staylens.streaming import counts


def run_booked_nights(spark: SparkSession, source: str, folder: str,
                      max_files_per_trigger: int | None = None,
                      state_partitions: int | None = None,
                      snapshot_every: int = counts.SNAPSHOT_EVERY) -> DataFrame:
    """Count booked nights of the calendar files under ``source`` until caught up."""
    stream = counts.parquet_stream(spark, source, max_files_per_trigger)
    query = counts.start_counts(counts.booked_night_counts(stream),
                                os.path.join(folder, "checkpoint"), os.path.join(folder, "result"),
                                state_partitions=state_partitions, value="booked_nights",
                                snapshot_every=snapshot_every)
    query.awaitTermination()
    return counts.latest_counts(spark, os.path.join(folder, "result"), ["listing_id"],
                                "booked_nights")


def run_review_counts(spark: SparkSession, source: str, listings: DataFrame, folder: str,
                      max_files_per_trigger: int | None = None,
                      state_partitions: int | None = None,
                      snapshot_every: int = counts.SNAPSHOT_EVERY) -> DataFrame:
    """Count reviews per city and guest of the review files under ``source`` until caught up."""
    stream = counts.parquet_stream(spark, source, max_files_per_trigger)
    query = counts.start_counts(counts.review_counts(stream, listings),
                                os.path.join(folder, "checkpoint"), os.path.join(folder, "result"),
                                state_partitions=state_partitions, value="num_reviews",
                                snapshot_every=snapshot_every)
    query.awaitTermination()
    return counts.latest_counts(spark, os.path.join(folder, "result"),
                                ["city", "reviewer_id", "reviewer_name"], "num_reviews")


def streaming_booked_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked-night counts per listing kept by a restartable stream over the calendar."""
    return run_booked_nights(spark, table_path(base_dir, CALENDAR),
                             new_work_dir(spark, "booked-nights-stream"))


def streaming_review_counts_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review counts per city and guest kept by a restartable stream over reviews."""
    return run_review_counts(spark, table_path(base_dir, REVIEWS), load(spark, base_dir, LISTINGS),
                             new_work_dir(spark, "review-counts-stream"))
