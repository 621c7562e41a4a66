"""Top-k per group and global positions.

``top_k_per_group`` compares ``row_number`` with a literal, which Spark plans
as a partial ``WindowGroupLimit`` before the shuffle and a final one after it:
a group that holds a third of all rows sends at most k rows per map task.

``with_global_position`` numbers rows 1..n in a total order without moving
them into a single partition: it sorts with range partitioning, pins the
sorted partitions with a reliable checkpoint, counts the rows of each
partition, and adds the running count of the earlier partitions to each row's
index inside its partition.  Only one row per partition reaches the small
offsets table, which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import shared_root

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                    k: int = 3, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_cols`` order, numbered 1..k."""
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def with_global_position(df: DataFrame, order_cols: list[Column],
                         name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n following ``order_cols``, which should be a total order."""
    shared_root(df.sparkSession)  # makes sure a reliable checkpoint folder is set
    pinned = df.orderBy(*order_cols).checkpoint(eager=True)
    pid = F.spark_partition_id()
    indexed = pinned.select(
        "*",
        pid.alias("_partition"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _PARTITION_BITS))
        .alias("_index"),
    )
    offsets = (
        pinned.groupBy(pid.alias("_partition")).agg(F.count(F.lit(1)).alias("_rows"))
        .select("_partition",
                F.coalesce(
                    F.sum("_rows").over(Window.orderBy("_partition")
                                        .rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0)).alias("_offset"))
    )
    # One row per partition of the pinned frame: bounded by its partition count.
    positioned = indexed.join(F.broadcast(offsets), "_partition")
    return positioned.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_index") + 1).cast("bigint").alias(name),
    )
