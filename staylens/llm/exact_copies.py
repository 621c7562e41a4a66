"""Exact deduplication with a stateful stream.

Documents arrive as a stream of Parquet files.  The stream keeps one state row for
each distinct text, without expiry and on the executors' disks (RocksDB): the
SHA-256 digest, the largest document id seen with it, and where that row is
stored.  New files added to the folder continue from the same state.

A digest seen more than once is a hit.  For hits, and only for them, the whole
texts are fetched and compared byte by byte with the text of the row that stays.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import text as tx
from staylens.llm.sieve import build_sieve, passes
from staylens.session import new_work_dir
from staylens.sources.tables import table_path
from staylens.streaming.counts import parquet_stream, start_counts

# State on disk; without preallocated logs, as each state partition is small.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = bytes(tx.LOWER)
_KEY_DIGITS = 15  # hex digits of a digest that make its bigint key


def _digest() -> Column:
    return F.sha2(F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER), 256)


def _located(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return rows.select(F.col(id_column).alias("id"), F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.row_index").alias("row"), F.col(text_column).alias("text"))


def track_texts(spark: SparkSession, path: str, state: str, updates: str,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take the files of ``path`` that the state has not seen, and return all known texts.

    ``state`` and ``updates`` are folders on shared storage; use the same ones again to go
    on after new files or a failure.  Returns one row for each distinct text:
    ``text_sha256``, ``keep`` (id, file and row of the row that stays) and ``group_size``.
    """
    arrivals = _located(parquet_stream(spark, path), id_column, text_column)
    texts = arrivals.groupBy(_digest().alias("text_sha256")).agg(
        F.max(F.struct("id", "file", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = start_counts(texts, state, updates)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    # Both values only grow, so the largest is the newest, also if a batch was written twice.
    return (spark.read.schema("text_sha256 string, keep struct<id:" +
                              arrivals.schema["id"].dataType.simpleString() +
                              ",file:string,row:bigint>, group_size bigint").parquet(updates)
            .groupBy("text_sha256").agg(F.max("keep").alias("keep"),
                                        F.max("group_size").alias("group_size")))


def _with_hit_texts(rows: DataFrame, sieve: np.ndarray) -> DataFrame:
    """Replace each text by its digest; keep the text only where the digest may be a hit."""
    bits = rows.sparkSession.sparkContext.broadcast(sieve)
    names = ["id", "file", "row", "text_sha256", "text"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            texts = tx.texts_of(batch.column(3))
            raw = memoryview(texts.data)
            lower = [bytes(raw[a:b]).translate(_TO_LOWER)
                     for a, b in zip(texts.offsets[:-1], texts.offsets[1:])]
            digests = [hashlib.sha256(t).hexdigest() for t in lower]
            hits = passes(bits.value, np.array([int(d[:_KEY_DIGITS], 16) for d in digests]))
            yield pa.record_batch(
                [*batch.columns[:3], pa.array(digests),
                 pa.array([t if hit else None for t, hit in zip(lower, hits)], pa.binary())],
                names=names)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        digest, f"id {kind}, file string, row bigint, text_sha256 string, text binary")


def find_copies(spark: SparkSession, path: str, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Find the rows of a stored Parquet table whose texts are equal but for the case of A-Z.

    Returns one row for each stored row: the id, ``keep_id`` (of the row that stays: the
    largest id; among repeated ids the last stored), ``group_size``, ``kept``, ``text_sha256``,
    ``file`` and ``row``.  A null text equals an empty one; a null id is smaller than any
    other.  Fails if two different texts ever share a digest, rather than drop one.
    """
    work = new_work_dir(spark, "exact-copies")
    groups = track_texts(spark, path, os.path.join(work, "state"), os.path.join(work, "updates"),
                         id_column, text_column).where("group_size > 1")
    key = F.conv(F.substring("text_sha256", 1, _KEY_DIGITS), 16, 10).cast("bigint")
    sieve = build_sieve(groups.select(key.alias("key")), "key")
    rows = _with_hit_texts(_located(spark.read.parquet(path), id_column, text_column), sieve)
    rows.write.parquet(os.path.join(work, "rows"))
    rows = spark.read.schema(rows.schema).parquet(os.path.join(work, "rows"))

    stays = (F.col("file") == F.col("keep.file")) & (F.col("row") == F.col("keep.row"))
    hits = rows.where("text is not null").join(groups, "text_sha256")
    kept_texts = hits.where(stays).select("text_sha256", F.col("text").alias("kept_text"))
    if not hits.join(kept_texts, "text_sha256").where("text != kept_text").isEmpty():
        raise ValueError("two different texts have the same SHA-256 digest")
    return (rows.drop("text").join(groups, "text_sha256", "left")
            .select(F.col("id").alias(id_column),
                    F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id"))
                    .alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                    F.coalesce(stays, F.lit(True)).alias("kept"), "text_sha256", "file", "row"))


def drop_copies(documents: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One document of each group of equal texts, with all columns; see ``find_copies``."""
    spark = documents.sparkSession
    path = os.path.join(new_work_dir(spark, "arrivals"), "documents")
    documents.write.parquet(path)
    file, row = tx.unused_names(documents.columns, "file", "row")
    dropped = (find_copies(spark, path, id_column, text_column).where("not kept")
               .select(F.col("file").alias(file), F.col("row").alias(row)))
    stored = spark.read.schema(documents.schema).parquet(path)
    here = ((F.col("_metadata.file_path") == F.col(file))
            & (F.col("_metadata.row_index") == F.col(row)))
    return stored.join(dropped, here, "left_anti")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal texts among the stored documents."""
    return find_copies(spark, table_path(base_dir, "documents")).drop("file", "row")
