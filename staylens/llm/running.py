"""Running totals inside large groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: str, bucket: str, order: list[Column], value: str,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same group.

    Rows are ordered by ``bucket`` and inside it by ``order``.  A window runs over each
    bucket alone and is shifted by the total of the buckets before it, so a group is
    spread over as many tasks as it has buckets.  ``group`` may be null; ``bucket`` not.
    """
    earlier = (Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(F.col(group).alias("_group"), F.col(bucket).alias("_bucket"))
               .agg(F.sum(value).alias("_total"))
               .select("_group", "_bucket", F.sum("_total").over(
                   Window.partitionBy("_group").orderBy("_bucket").rowsBetween(*earlier))
                   .alias("_offset")))
    inside = F.sum(value).over(
        Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(*earlier))
    return (rows.withColumn("_inside", inside)
            .join(offsets, rows[group].eqNullSafe(offsets["_group"])
                  & (rows[bucket] == offsets["_bucket"]), "left")
            .select(*rows.columns, (F.coalesce("_offset", F.lit(0)) + F.coalesce("_inside", F.lit(0)))
                    .alias(name)))
