"""Shards of near equal bytes by k-d tree partitioning.

Documents are points in a space of text properties.  A part is split at the
weighted median (by bytes) of its widest dimension until there are as many parts
as shards, so documents of similar length and script share a shard.  Equal texts
are equal points and always stay together.

A median is found without sorting: positions are 48-bit integers, and four
grouped sums, each over the next 12 bits, narrow it down to one position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.running import running_total
from staylens.session import shared_root
from staylens.sources.tables import load

DIGIT_BITS, DIGITS = 12, 4
SLOT_BUCKETS = 512
# Text properties and the range over which each is laid out; values beyond are cut off.
DIMENSIONS = {
    "log2 of the bytes": ("log2(size)", 0.0, 40.0),
    "characters for each byte": ("characters / size", 0.25, 1.0),
    "words for each byte": ("words / size", 0.0, 0.5),
}


def _points(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Ids, sizes and one 48-bit position for each dimension: 24 bits of value, 24 of checksum."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    measured = documents.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
        (F.length(text) + 1).alias("characters"),
        F.regexp_count(text, F.lit(r"\s+")).alias("words"))
    scale = (1 << 24) - 1
    positions = [
        (F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.expr(value) - low) / (high - low))) * scale)
        .cast("bigint") * (1 << 24) + F.shiftright("crc", 8)
        for value, low, high in DIMENSIONS.values()]
    return measured.select("id", "size", "crc", F.array(*positions).alias("at"))


def _medians(rows: DataFrame, parts: dict[int, tuple[int, float]]) -> dict[int, int]:
    """For each part, the first position not below which the wanted share of bytes lies.

    ``parts`` maps a part to its dimension and the bytes that belong to its left side.
    """
    spark = rows.sparkSession
    found = {part: (0, left) for part, (_, left) in parts.items()}
    for digit in range(DIGITS):
        shift = DIGIT_BITS * (DIGITS - 1 - digit)
        # One row for each part, at most as many as there are shards.
        state = F.broadcast(spark.createDataFrame(
            [(part, parts[part][0], prefix, float(left)) for part, (prefix, left) in found.items()],
            "part int, dimension int, prefix bigint, left double"))
        position = F.shiftright(F.get("at", F.col("dimension")), shift)
        sums = (rows.join(state, "part").withColumn("position", position)
                .where(F.shiftright("position", DIGIT_BITS) == F.col("prefix"))
                .groupBy("part", "position", "left").agg(F.sum("size").alias("bytes")))
        up_to = F.sum("bytes").over(Window.partitionBy("part").orderBy("position"))
        # The digit where the sum crosses the goal; the last digit takes the nearer side.
        reach = F.col("bytes") / 2 if digit == DIGITS - 1 else F.lit(0)
        crossing = (sums.withColumn("up_to", up_to)
                    .groupBy("part").agg(
                        F.min_by(F.struct("position", (F.col("left") - F.col("up_to") + F.col("bytes"))
                                          .alias("left")),
                                 F.when(F.col("up_to") - reach >= F.col("left"), F.col("position")))
                        .alias("here"), F.max("position").alias("last")))
        found = {r["part"]: (r["here"]["position"], r["here"]["left"]) if r["here"]
                 else (r["last"] + 1 if digit == DIGITS - 1 else r["last"], float("inf"))
                 for r in crossing.collect()}
    return {part: prefix for part, (prefix, _) in found.items()}


def shard_documents(documents: DataFrame, shards: int = 8, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Put each row into one of ``shards`` shards of near equal bytes.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard`` and
    ``slot`` (its place in the shard, without gaps from 0).  A null text counts as empty.
    Equal texts share a shard; a group of copies larger than a shard makes that shard
    larger.  Rows with equal ids are placed one by one.  A few thousand shards at most: one
    row for each is held by the Spark driver.
    """
    shared_root(documents.sparkSession)
    points = _points(documents, id_column, text_column).checkpoint()
    rows = points.withColumn("part", F.lit(0))
    leaves = {0: shards}  # part: shards it still has to be split into
    first = {0: 0}  # part: its first shard
    extent = [F.shiftright(F.get("at", F.lit(k)), 24) for k in range(len(DIMENSIONS))]
    while open_parts := [p for p, n in leaves.items() if n > 1]:
        bounds = (rows.where(F.col("part").isin(open_parts)).groupBy("part")
                  .agg(F.sum("size").alias("bytes"),
                       *((F.max(e) - F.min(e)).alias(f"width{k}") for k, e in enumerate(extent))))
        parts = {}
        for r in bounds.collect():
            widths = [r[f"width{k}"] for k in range(len(DIMENSIONS))]
            n = leaves[r["part"]]
            parts[r["part"]] = (widths.index(max(widths)), r["bytes"] * (n // 2) / n)
        if not parts:
            break
        medians = _medians(rows, parts)
        splits = documents.sparkSession.createDataFrame(
            [(p, parts[p][0], medians[p], 2 * p + 1) for p in parts],
            "part int, dimension int, median bigint, child int")
        right = (F.get("at", F.col("dimension")) >= F.col("median")).cast("int")
        rows = (rows.join(F.broadcast(splits), "part", "left")
                .select("id", "size", "crc", "at",
                        F.coalesce(F.col("child") + right, "part").alias("part")))
        for p in parts:
            n, start = leaves.pop(p), first.pop(p)
            leaves |= {2 * p + 1: n // 2, 2 * p + 2: n - n // 2}
            first |= {2 * p + 1: start, 2 * p + 2: start + n // 2}
    names = documents.sparkSession.createDataFrame(sorted(first.items()), "part int, shard int")
    bucket = F.pmod(F.xxhash64("id", "crc"), F.lit(SLOT_BUCKETS)).cast("int")
    placed = (rows.join(F.broadcast(names), "part")
              .select("id", "size", "crc", "shard", bucket.alias("bucket"), F.lit(1).alias("one")))
    order = [F.col("id"), F.col("crc"), F.col("size")]
    return running_total(placed, "shard", "bucket", order, "one", "slot").select(
        F.col("id").alias(id_column), "size", F.col("crc").alias("text_crc32"), "shard",
        "slot")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of near equal bytes over every stored document."""
    return (shard_documents(load(spark, base_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
