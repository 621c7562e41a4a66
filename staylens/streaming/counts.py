"""Running counts maintained while rows arrive as a stream.

The counts are a stateful streaming aggregation; its state and the source
progress live in the checkpoint folder, so a stopped job resumes where it
left off.  Each micro-batch appends the keys it updated, with their new
counts, under ``<result>/batch_id=<n>``.  If a batch runs again after a
failure it recomputes the same counts from the same input and state, so a
repeated row carries the same value; ``latest_counts`` keeps each key's value
from its newest batch, so nothing is lost or counted twice, and nothing is
ever deleted.

So that reading does not slow down with every batch, a job can write a
snapshot of all counts once in a number of batches.  A snapshot is taken before a
batch is written, when all earlier ones are committed and can't run again, and
readers take the newest complete snapshot and the batches after it.

No watermark is set: the counts are not windowed in time, nothing is dropped
as late, and the state holds one row per key (listing, or city and guest).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.calendar import is_booked


SNAPSHOT_EVERY = 50  # batches
SNAPSHOTS = "_snapshots"  # readers of the result folder skip names with an underscore


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[tuple[int, str]]:
    """(number, path) of the folders named ``<prefix><number>`` or ``<prefix><number>-<suffix>``."""
    if not _is_directory(spark, folder):
        return []
    fs, hadoop_path = _file_system(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return [(int(name[len(prefix):].split("-")[0]), os.path.join(folder, name))
            for name in names if name.startswith(prefix)]


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Stream the Parquet files of ``path``: a folder that receives new files, or one file.

    A new file is taken however old its modification time is; by default Spark would skip
    those a week older than the newest file seen.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def booked_night_counts(calendar_stream: DataFrame) -> DataFrame:
    return (calendar_stream.where(is_booked()).groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("booked_nights")))


def review_counts(reviews_stream: DataFrame, listings: DataFrame) -> DataFrame:
    """Stream-static inner join of reviews to listings, counted per city and guest."""
    right = listings.select(F.col("id").alias("_listing"), "city")
    joined = reviews_stream.join(right, reviews_stream["listing_id"] == right["_listing"], "inner")
    return (joined.groupBy("city", "reviewer_id", "reviewer_name")
            .agg(F.count(F.lit(1)).alias("num_reviews")))


def start_counts(counts: DataFrame, checkpoint: str, result: str,
                 available_now: bool = True, name: str | None = None,
                 state_partitions: int | None = None, value: str | None = None,
                 snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Start writing updated counts; with ``available_now`` the query stops when caught up.

    If ``value`` names the column with the counts, every ``snapshot_every`` batches a snapshot
    is written for ``latest_counts``; all other columns are the key.

    ``state_partitions`` sets how many partitions hold the counting state.  It
    is fixed in the checkpoint at the first start (later starts reuse it), so
    size it for the number of keys; by default the session's
    ``spark.sql.shuffle.partitions`` applies.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if value and batch_id and batch_id % snapshot_every == 0:
            keys = [name for name in batch.columns if name != value]
            write_snapshot(batch.sparkSession, result, keys, value, batch_id - 1)
        batch.write.mode("append").parquet(os.path.join(result, f"batch_id={batch_id}"))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if state_partitions is None:
        return writer.start()
    conf = counts.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def _newest_snapshot(spark: SparkSession, result: str) -> tuple[int, str | None]:
    """The last batch that the newest complete snapshot covers, and its path; else -1 and None."""
    found = _numbered(spark, os.path.join(result, SNAPSHOTS), "through=")
    for last, path in sorted(found, reverse=True):
        fs, marker = _file_system(spark, os.path.join(path, "_SUCCESS"))
        if fs.exists(marker):
            return last, path
    return -1, None


def write_snapshot(spark: SparkSession, result: str, keys: list[str], value: str,
                   last_batch: int) -> None:
    """Store each key's count as of ``last_batch``, which must be committed, as all before it.

    A snapshot cut off half-way is never read; the next attempt gets a folder of its own.
    """
    if _newest_snapshot(spark, result)[0] >= last_batch:
        return
    name = f"through={last_batch}-{uuid.uuid4().hex}"
    latest_counts(spark, result, keys, value, last_batch).write.parquet(
        os.path.join(result, SNAPSHOTS, name))


def latest_counts(spark: SparkSession, result: str, keys: list[str], value: str,
                  last_batch: int | None = None) -> DataFrame:
    """Each key's count from the newest batch that updated it, up to ``last_batch`` if given.

    Reads the newest snapshot and the batches after it.
    """
    covered, snapshot = _newest_snapshot(spark, result)
    later = [path for number, path in _numbered(spark, result, "batch_id=")
             if number > covered and (last_batch is None or number <= last_batch)]
    if snapshot and not later:
        return spark.read.parquet(snapshot)
    table = spark.read.option("basePath", result).parquet(*later).select(*keys, value, "batch_id")
    if snapshot:
        table = table.unionByName(
            spark.read.parquet(snapshot).withColumn("batch_id", F.lit(covered)))
    return table.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))
