"""Allow and block rules for URLs, matched with a sorted sweep.

A rule names a host and the start of a path, and fits the host and all its
subdomains.  With the host's labels reversed (``blog.example.org`` becomes
``org.example.blog``), host and path form one key, and the keys a rule fits are
the interval of all keys that start with the rule's.  These intervals are
nested or disjoint.

Sorted by key, interval starts, interval ends and URLs are swept once.  The
number of open intervals is the height of the stack of active rules; the rule on
top is the last start seen at that height.  Both are window functions, so the
join needs neither a comparison of every URL with every rule nor Python.

A URL enters the sweep once for its host and each parent domain.  URLs are
dealt into slices by hash and each slice sweeps all rules, so neither a frequent
host nor a frequent URL gathers in one task.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.sources.tables import load

# (host, path, verdict)
DEFAULT_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]
_START, _URL, _END = 0, 1, 2


def _reversed_labels(host):
    return F.reverse(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id",
               url_column: str = "url", default: str = "allow",
               slices: int | None = None) -> DataFrame:
    """Judge each row's URL by the longest fitting rule; one output row for each input row.

    ``rules`` has the columns host, path and verdict; a rule listed as both allow and
    block blocks, and rules with a null host or path fit nothing.  Returns the id,
    ``host`` (A-Z lower-cased), ``path``, ``rule`` (host and path of the rule, or null)
    and ``verdict`` (``default`` without a rule).  A null URL or one without ``://`` has an
    empty host and path.  Equal rows all stay; columns not named are ignored.
    ``slices`` sets how many parts the URLs are dealt into, each with a copy of the rules;
    by default eight for each shuffle partition.
    """
    spark = pages.sparkSession
    slices = slices or 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_column), F.lit(""))
    # Equal rows are judged once; the count brings them back.
    distinct = (pages.select(
        F.col(id_column).alias("id"),
        F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase,
                    string.ascii_lowercase).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"))
        .groupBy("id", "host", "path").agg(F.count(F.lit(1)).alias("copies")))

    labels = _reversed_labels("host")
    key = F.concat(F.array_join(F.slice(labels, 1, F.col("level")), "."), F.lit("/"), "path")
    urls = (distinct.withColumn("level", F.explode(F.sequence(F.lit(1), F.size(labels))))
            .select(F.pmod(F.xxhash64("id", "host", "path"), F.lit(slices)).alias("slice"),
                    key.cast("binary").alias("key"), F.lit(_URL).alias("kind"), F.lit(0).alias("step"),
                    F.lit(None).cast("struct<length:int,host:string,path:string,verdict:string>")
                    .alias("rule"), F.struct("id", "host", "path", "copies").alias("page")))

    # 0xFF sorts after every byte of UTF-8 text, so it closes the interval of a prefix.
    start = F.concat(F.array_join(_reversed_labels("host"), "."), F.lit("/"), "path").cast("binary")
    edges = (rules.where("host is not null and path is not null")
             .select(F.lower("host").alias("host"), "path", "verdict")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
             .withColumn("edge", F.explode(F.array(F.lit(_START), F.lit(_END))))
             .select(F.col("slice").cast("bigint").alias("slice"),
                     F.when(F.col("edge") == _END, F.concat(start, F.unhex(F.lit("FF"))))
                     .otherwise(start).alias("key"),
                     F.col("edge").alias("kind"),
                     F.when(F.col("edge") == _END, -1).otherwise(1).alias("step"),
                     F.when(F.col("edge") == _START, F.struct(
                         (F.length("host") + F.length("path")).alias("length"), "host", "path",
                         "verdict")).alias("rule"),
                     F.lit(None).cast(urls.schema["page"].dataType).alias("page")))

    swept = [Window.unboundedPreceding, Window.currentRow]
    order = ["key", "kind"]
    height = F.sum("step").over(Window.partitionBy("slice").orderBy(*order).rowsBetween(*swept))
    top = F.last("rule", ignorenulls=True).over(
        Window.partitionBy("slice", "height").orderBy(*order).rowsBetween(*swept))
    matched = (urls.unionByName(edges).withColumn("height", height)
               .withColumn("top", F.when(F.col("height") > 0, top))
               .where(F.col("kind") == _URL)
               .groupBy("slice", "page").agg(F.max("top").alias("top")))
    return (matched
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "page.copies")))
            .select(F.col("page.id").alias(id_column), "page.host", "page.path",
                    F.concat("top.host", "top.path").alias("rule"),
                    F.coalesce("top.verdict", F.lit(default)).alias("verdict")))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of the default rules for every stored page."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(load(spark, base_dir, "pages"), rules)
