"""What a join with the listings would lose or multiply, without running the join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_key_audit(listings: DataFrame, links: dict[str, DataFrame]) -> DataFrame:
    """One row for each table of ``links``, whose first column refers to ``listings.id``.

    Rows are counted per key on both sides, and the counts of a key multiply to its joined
    rows.  A listing with millions of rows is one row after the map side has counted it.
    """
    keys = listings.groupBy(F.col("id").alias("key")).agg(F.count(F.lit(1)).alias("listed"))
    names = F.array(*(F.lit(name) for name in links))
    sides = [keys.select(F.explode(names).alias("table_name"), "key", F.lit(0).alias("rows"), "listed")]
    for name, table in links.items():
        sides.append(table.groupBy(F.col(table.columns[0]).alias("key"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "key", "rows", F.lit(0).alias("listed")))
    per_key = reduce(DataFrame.unionByName, sides).groupBy("table_name", "key").agg(
        F.sum("rows").alias("rows"), F.sum("listed").alias("listed"))
    orphan = F.col("listed") == 0
    counts = per_key.groupBy("table_name").agg(
        F.sum("rows").alias("total_rows"), F.count_if(F.col("rows") > 0).alias("listing_ids"),
        F.sum(F.when(orphan, F.col("rows")).otherwise(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_ids"),
        F.sum(F.col("rows") * F.col("listed")).alias("joined_rows"),
        F.count_if(F.col("rows") == 0).alias("unused_listings"))
    # An empty table has a row too.
    every = listings.sparkSession.range(1).select(F.explode(names).alias("table_name"))
    return every.join(counts, "table_name", "left").na.fill(0)
