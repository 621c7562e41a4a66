"""Mixing sources of documents to target weights.

Every source gets a token budget: its share, by weight, of the whole mix, but at
most ``max_epochs`` times what it has; what it cannot use goes to the others.
Complete epochs take every document.  The rest of a budget is filled by weighted
sampling without replacement (Efraimidis and Spirakis): a document gets an
exponential random key divided by its quality weight, and the smallest keys are
taken until the running total of words reaches the budget.

The random number of a document is a hash of its id, so a rerun takes the same
words.  Running totals are built per bucket of keys, so a source holding most of
the corpus is still sorted by many tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm import text as tx
from staylens.llm.running import running_total
from staylens.session import shared_root
from staylens.sources.tables import load

KEY_BUCKETS = 1024
LEAST_QUALITY = 0.05
BROADCAST_SOURCES = 100_000  # a name and three numbers each: a few MB


class Mix(NamedTuple):
    """``weights`` go to the sources in code point order, null last, repeating."""

    size: float = 1.5  # words of the mix for each word of the corpus
    max_epochs: int = 2
    weights: tuple[int, ...] = (3, 1, 2)
    seed: int = 17


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def quality_weight(text: str) -> Column:
    """1 for plain prose, less the more markup symbols there are for each word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>{}\\^~=]")), F.lit(0))
    words = word_count(text)
    return F.greatest(F.lit(LEAST_QUALITY), (words + 1) / (words + symbols + 1))


def sampling_key(id_column: str, size: Column, quality: Column, seed: int) -> Column:
    """Exponential variable with rate ``quality``, drawn from a hash of the id."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), id_column, size), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return -F.log(uniform) / quality


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    With a common level L, a source gets min(cap, weight * L).  Sources sorted by
    cap / weight reach their caps in that order, and the level is the largest of
    (what is left) / (weight that is left) along this order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*(F.lit(w) for w in mix.weights))
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(mix.weights)))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = (Window.unboundedPreceding, -1), (Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = (mix.size * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(*before)), F.lit(0)))
    return (sizes.withColumn("weight", F.get(weights, place))
            .withColumn("cap", mix.max_epochs * F.col("source_size"))
            .withColumn("level", left / F.sum("weight").over(by_ratio.rowsBetween(*onward)))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("cap"), F.col("weight") * F.col("level")).alias("target")))


def _keyed(documents: DataFrame, id_column: str, source_column: str, text_column: str,
           mix: Mix) -> DataFrame:
    return (documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                             word_count(text_column).alias("size"),
                             quality_weight(text_column).alias("quality"))
            .withColumn("key", sampling_key("id", F.col("size"), F.col("quality"), mix.seed))
            .drop("quality"))


def mix_sources(documents: DataFrame, mix: Mix = Mix(), id_column: str = "doc_id",
                source_column: str = "source", text_column: str = "text") -> DataFrame:
    """How many words the mix takes from each document; one output row for each input row.

    Returns the id, ``source``, ``size`` (words), ``source_size``, ``target`` (the budget of the
    source), ``taken`` and ``key``.  The document at which a budget ends gives only the words
    that are left.  Documents without words give none; null is a source like any other.
    Rows with equal ids are taken one by one.
    """
    shared_root(documents.sparkSession)
    # Only ids and numbers are kept; the texts are read once.
    rows = _keyed(documents, id_column, source_column, text_column, mix).checkpoint()
    targets = source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")), mix)
    bucket = F.floor(KEY_BUCKETS * (1 - F.exp(-F.col("key")))).cast("int")
    placed = running_total(rows.withColumn("bucket", bucket), "source", "bucket",
                           [F.col("key"), F.col("id"), F.col("size")], "size", "earlier")
    targets = targets.withColumnRenamed("source", "of")
    epochs = F.least(F.lit(mix.max_epochs), F.floor(F.try_divide("target", "source_size")))
    rest = F.round("target").cast("bigint") - F.col("epochs") * F.col("source_size")
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("epochs", F.coalesce(epochs, F.lit(0)))
            .select(F.col("id").alias(id_column), "source", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least(
                        F.col("size"), rest - F.col("earlier")))).cast("bigint").alias("taken"),
                    "key"))


def mixed_documents(documents: DataFrame, mix: Mix = Mix(), id_column: str = "doc_id",
                    source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The documents of the mix with all their columns, a row for each epoch they are in.

    Documents stay whole: the one at which a budget ends is in if half of it or more fits.
    Only the epochs and the last key of each source are joined to the documents.
    """
    planned = mix_sources(documents, mix, id_column, source_column, text_column)
    of, full, end, times, copy = tx.unused_names(
        documents.columns, "source", "epochs", "end", "times", "copy")
    epochs = F.when(F.col("source_size") > 0, F.least(
        F.lit(mix.max_epochs), F.floor(F.try_divide("target", "source_size")))).otherwise(0)
    partly = F.col("taken") - F.col("epochs") * F.col("size")
    ends = (planned.withColumn("epochs", epochs.cast("int"))
            .groupBy(F.col("source").alias(of))
            .agg(F.max("epochs").alias(full),
                 F.max(F.when((F.col("size") > 0) & (2 * partly >= F.col("size")), F.col("key")))
                 .alias(end)).checkpoint())
    if ends.count() <= BROADCAST_SOURCES:
        ends = F.broadcast(ends)
    key = sampling_key(id_column, word_count(text_column), quality_weight(text_column), mix.seed)
    taken = F.col(full) + F.coalesce((key <= F.col(end)).cast("int"), F.lit(0))
    return (documents.join(ends, F.col(source_column).eqNullSafe(F.col(of)))
            .withColumn(times, taken).where(F.col(times) > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times))))
            .select(*(documents[c] for c in documents.columns)))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the default mix takes from every stored document."""
    return mix_sources(load(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
