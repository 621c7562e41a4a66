"""Near duplicates by a grouped prefix join on word shingles.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  A set whose similar partners may miss at most m of its
shingles must share one of its m + 1 rarest with each of them, so only these
prefixes are joined:

1. Documents with the same set are one node.
2. Most documents have no partner.  If more than m of a set's shingles occur nowhere
   else, it has none.  A part of all shingles, chosen by hash, is enough to see that.
3. The remaining nodes get prefixes, rarest shingles first.  Nodes with the same size
   and the same shared prefix form a group, and groups are joined instead of nodes.
   Pairs are dropped when sizes or places in the prefixes rule the threshold out.
4. For each shingle, two groups (the one with the fewest shingles of its own, and one
   chosen by hash) are compared with all others, and members with the first member of their
   group.  In a cluster of copies this links nearly everything with few comparisons.
5. Many copies of one text may each be changed a little too much to be similar to most others.
   Where a shingle still joins many components, the middle of the largest one (the node with the
   fewest shingles of its own) is compared with all nodes that the shingle leads to.
   That merges those that are similar to it, and tells how far the others are from it.
6. Pairs of groups that are still in different components are expanded to pairs of
   members and compared, so no link between components is lost.  Bitmaps of the sets and the
   distances from the same middle first drop nearly all pairs that differ in too many shingles.
   Here a node with shingles of its own is a group by itself, as its prefix equals no other.
7. If links are to be counted, all sets of a component are compared with each other, as no
   link leaves a component.  Sets are dealt into blocks of similar size, and two blocks are
   compared at once, so a large component is spread over many tasks and only counts leave them.

Every comparison uses the whole sets.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staylens.llm import text as tx
from staylens.llm.components import connected_components
from staylens.llm.sieve import build_sieve, passes
from staylens.session import new_work_dir
from staylens.sources.tables import load


MARK_WORDS = 16  # 64-bit words in the bitmap of a set
CROWD = 8  # components that a shingle joins before they are compared with a middle
BLOCK_SETS = 256  # sets in a block, about
BLOCK_SHINGLES = 500_000  # shingles in a block of large sets, about


class Similarity(NamedTuple):
    """Shingles of ``words`` words, and the least Jaccard similarity in percent."""

    words: int = 5
    percent: int = 80

    def missing(self, size):
        """The most shingles of a set that a similar set can lack; for numbers and columns."""
        return size - (size * self.percent + 99 - (size * self.percent + 99) % 100) / 100


def shingle_sets(texts: tx.Texts, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    found = tx.find_words(texts)
    hashes = tx.hash_words(texts, found, tx.LOWER)
    runs = tx.hash_runs(hashes, words)
    return [np.unique(runs[a:b - words + 1]) if b - a >= words
            else tx.hash_runs(hashes[a:b], b - a) if b > a else runs[:0]
            for a, b in zip(found.first, found.first[1:])]


def _node(shingles: np.ndarray) -> int | None:
    """One number for a set: equal for equal sets only (but for 64-bit collisions)."""
    if not len(shingles):
        return None
    total = tx.mix(shingles ^ np.uint64(len(shingles))).sum(keepdims=True)
    return int(tx.mix(total).view(np.int64)[0])


def _marks(shingles: np.ndarray) -> np.ndarray:
    """Bitmap of a set: each shingle marks one place, chosen by its hash."""
    places = np.zeros(64 * MARK_WORDS, bool)
    places[shingles % np.uint64(len(places))] = True
    return np.packbits(places).view(np.int64)


def _looked_at(shingles: np.ndarray, like: Similarity) -> np.ndarray:
    """The part of a set with small hashes: 2.5 times as many as may be missing."""
    share = min(1.0, 2.5 * (100 - like.percent) / 100)
    return shingles[shingles <= np.uint64(int(share * (2 ** 64 - 1025)))].view(np.int64)


def _seen_elsewhere(source: DataFrame, like: Similarity) -> np.ndarray:
    """Sieve of the looked-at shingles that occur in two or more sets.

    Equal sets count once in a slice of texts but again in others, which lets a few more
    sets pass than need to and keeps the rows that are shuffled small.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            sets = {_node(s): _looked_at(s, like)
                    for s in shingle_sets(tx.texts_of(batch.column(1)), like.words)}
            sets.pop(None, None)
            if sets:
                yield pa.record_batch([np.concatenate(list(sets.values()))], names=["shingle"])

    shared = (source.mapInArrow(emit, "shingle bigint").groupBy("shingle")
              .agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"))
    return build_sieve(shared, "shingle")


def _rows(source: DataFrame, like: Similarity, sieve: np.ndarray) -> DataFrame:
    """Node and set size of each document; the set itself, once a slice, if it may have partners."""
    bits = source.sparkSession.sparkContext.broadcast(sieve)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            sets = shingle_sets(tx.texts_of(batch.column(1)), like.words)
            nodes, known, shingles, marks = [_node(s) for s in sets], {None}, [], []
            for node, found in zip(nodes, sets):
                part = _looked_at(found, like)
                own = len(part) - int(passes(bits.value, part).sum())
                open_ = node not in known and own <= like.missing(len(found))
                shingles.append(found.view(np.int64) if open_ else None)
                marks.append(_marks(found) if open_ else None)
                known.add(node)
            yield pa.record_batch([
                batch.column(0), pa.array(nodes, pa.int64()), pa.array([len(s) for s in sets]),
                pa.array(shingles, pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int64()))],
                names=["id", "node", "size", "shingles", "marks"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(emit, f"id {kind}, node bigint, size bigint, "
                                   "shingles array<bigint>, marks array<bigint>")


def _prefixes(sets: DataFrame, like: Similarity) -> DataFrame:
    """For each node the shared shingles of its prefix, rarest first, and ``own``, how many
    shingles of its own come before them.  Nodes with an unshared prefix have no partner."""
    each = sets.select("node", F.explode("shingles").alias("shingle"))
    nodes = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    room = (like.missing(F.col("size")) + 1 - F.col("own")).cast("int")
    return (each.withColumn("nodes", nodes).where("nodes > 1").groupBy("node")
            .agg(F.sort_array(F.collect_list(F.struct("nodes", "shingle"))).alias("shared"))
            .join(sets.select("node", "size", "marks"), "node")
            .withColumn("own", F.col("size") - F.size("shared"))
            .where(room > 0)
            .select("node", "size", "own", "marks",
                    F.slice("shared", 1, room)["shingle"].alias("prefix"))
            .withColumn("group", F.xxhash64("size", "own", "prefix")))


def _may_link(like: Similarity) -> Column:
    """Size and position filter of two postings, (size, place) and (size2, place2)."""
    small, large = F.least("size", "size2"), F.greatest("size", "size2")
    reach = F.least(F.col("size") - F.col("place"), F.col("size2") - F.col("place2"))
    both = F.col("size") + F.col("size2")
    return (small * 100 >= large * like.percent) & (
        reach * (100 + like.percent) >= both * like.percent)


def _prefixes_allow(like: Similarity) -> Column:
    """Prefix filter of two groups: what both prefixes share, and all that comes after the
    prefix ending first, must be enough for the threshold."""
    after = F.greatest(F.col("size") - F.col("own") - F.size("prefix"),
                       F.col("size2") - F.col("own2") - F.size("prefix2"))
    most = F.size(F.array_intersect("prefix", "prefix2")) + after
    return most * (100 + like.percent) >= (F.col("size") + F.col("size2")) * like.percent


def _marks_allow(like: Similarity) -> Column:
    """Bitmap filter of two groups: a place that all sets of one group mark and none of the
    other stands for at least one shingle that only the first has."""
    apart = sum((F.bit_count(F.col(a)[k].bitwiseAND(F.bitwise_not(F.col(b)[k])))
                 for a, b in (("all", "any2"), ("all2", "any")) for k in range(MARK_WORDS)), F.lit(0))
    return apart * (100 + like.percent) <= (F.col("size") + F.col("size2")) * (100 - like.percent)


def _distances_allow(like: Similarity) -> Column:
    """Triangle filter of two groups that are ``near`` to ``far`` shingles from the same set.

    Shingles of their own set both apart, and so does a difference between the other shingles
    in which they differ from that set.  Without a known distance everything passes.
    """
    limit = (F.col("size") + F.col("size2")) * (100 - like.percent)
    bounds = [(F.col(f"near{a}") - F.col(f"far{b}") + 2 * F.least(f"own{b}", f"near{b}"))
              * (100 + like.percent) <= limit for a, b in (("", "2"), ("2", ""))]
    return F.coalesce(bounds[0] & bounds[1], F.lit(True))


def _postings(groups: DataFrame, *columns: str) -> DataFrame:
    return groups.select(*columns, "size", "own", F.posexplode("prefix").alias("at", "shingle")
                         ).withColumn("place", F.col("own") + F.col("at")).drop("at")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of nodes (a, b) with the sizes of what both have (``common``) and either has."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", common.alias("common"), (F.size("left") + F.size("right") - common).alias("union"))


def _similar(like: Similarity) -> Column:
    return F.col("common") * 100 >= F.col("union") * like.percent


def _linked(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """The pairs of nodes (a, b) whose whole sets reach the threshold."""
    pairs = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return _compared(pairs.distinct(), sets).where(_similar(like)).select("a", "b")


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Give ``label`` of each node its new value after links (a, b) between labels."""
    merged = connected_components(links).toDF("label", "merged")
    return labels.join(merged, "label", "left").withColumn(
        "label", F.coalesce("merged", "label")).drop("merged")


def _largest(postings: DataFrame, labels: int) -> DataFrame:
    """For each shingle with more than ``labels`` components, ``main``, the largest."""
    return (postings.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("shingle").agg(F.max(F.struct("n", "label")).alias("top"),
                                    F.count(F.lit(1)).alias("labels"))
            .where(F.col("labels") > labels).select("shingle", F.col("top.label").alias("main")))


def _components(sets: DataFrame, like: Similarity) -> DataFrame:
    """Component of every node that has a link."""
    nodes = _prefixes(sets, like).checkpoint()
    groups = nodes.groupBy("group").agg(
        F.min("node").alias("first"), *(F.first(c).alias(c) for c in ("size", "own", "prefix")))
    postings = _postings(groups, "first")
    hub = F.struct("first", "size", "place")
    hubs = (postings.groupBy("shingle")
            .agg(F.min(F.struct("own", hub.alias("hub")))["hub"].alias("fewest"),
                 F.min(F.struct(F.xxhash64("first", "shingle"), hub.alias("hub")))["hub"].alias("any"))
            .select("shingle", F.explode(F.array_distinct(F.array("fewest", "any"))).alias("hub"))
            .select("shingle", F.col("hub.first").alias("b"), F.col("hub.size").alias("size2"),
                    F.col("hub.place").alias("place2")))
    stars = (postings.join(hubs, "shingle").where(_may_link(like))
             .select(F.col("first").alias("a"), "b"))
    members = nodes.join(groups.select("group", "first"), "group").select(
        F.col("node").alias("a"), F.col("first").alias("b"))
    labels = connected_components(_linked(stars.unionByName(members), sets, like))

    placed = (nodes.join(labels, "node", "left")
              .withColumn("label", F.coalesce("label", "node"))
              .withColumn("group", F.when(F.col("own") > 0, F.xxhash64("node"))
                          .otherwise(F.col("group"))).checkpoint())
    postings = _postings(placed, "node", "label")
    middles = placed.groupBy(F.col("label").alias("main")).agg(
        F.min(F.struct("own", "node"))["node"].alias("middle"))
    crowds = _largest(postings, CROWD).join(middles, "main").select("shingle", "middle").checkpoint()
    pairs = postings.join(crowds, "shingle").select(F.col("node").alias("a"), F.col("middle").alias("b"))
    seen = _compared(pairs.distinct(), sets).checkpoint()
    by_node = placed.select("node", "label")
    joined = (seen.where(_similar(like)).join(by_node.toDF("a", "la"), "a")
              .join(by_node.toDF("b", "lb"), "b").select(F.col("la").alias("a"), F.col("lb").alias("b")))
    placed = _merge(placed, joined).checkpoint()

    parts = placed.groupBy("group", "label").agg(
        *(F.first(c).alias(c) for c in ("size", "own", "prefix")),
        *(F.array(*(combine(F.col("marks")[k]) for k in range(MARK_WORDS))).alias(name)
          for name, combine in (("all", F.bit_and), ("any", F.bit_or)))).checkpoint()
    apart = F.col("union") - F.col("common")
    distances = (seen.join(placed.select(F.col("node").alias("a"), "group", "label"), "a")
                 .groupBy("group", "label", F.col("b").alias("middle"))
                 .agg(F.min(apart).alias("near"), F.max(apart).alias("far")))
    postings = _postings(parts, "group", "label")
    # Of each shingle's components, all but the largest are compared with every other.
    postings = (postings.join(_largest(postings, 1), "shingle").join(crowds, "shingle", "left")
                .join(parts.select("group", "label", "all", "any"), ["group", "label"])
                .join(distances, ["group", "label", "middle"], "left"))
    others = postings.select("shingle", *(F.col(c).alias(f"{c}2") for c in (
        "group", "label", "size", "own", "place", "all", "any", "near", "far")))
    pairs = (postings.where("label != main").join(others, "shingle")
             .where((F.col("label") != F.col("label2"))
                    & ((F.col("label2") == F.col("main")) | (F.col("label") < F.col("label2")))
                    & _may_link(like) & _distances_allow(like) & _marks_allow(like))
             .select("group", "label", "group2", "label2").distinct())
    parts2 = parts.toDF(*(f"{c}2" for c in parts.columns))
    pairs = (pairs.join(parts, ["group", "label"]).join(parts2, ["group2", "label2"])
             .where(_prefixes_allow(like)).select("group", "label", "group2", "label2"))
    member = placed.select("group", "label", F.col("node").alias("a"))
    member2 = placed.select(F.col("group").alias("group2"), F.col("label").alias("label2"),
                            F.col("node").alias("b"))
    late = _linked(pairs.join(member, ["group", "label"]).join(member2, ["group2", "label2"])
                   .select("a", "b"), sets, like)
    by_node = placed.select("node", "label")
    joined = (late.join(by_node.toDF("a", "la"), "a").join(by_node.toDF("b", "lb"), "b")
              .select(F.col("la").alias("a"), F.col("lb").alias("b")))
    return _merge(by_node, joined).select("node", F.col("label").alias("component"))


def _common(row: np.ndarray, shingle: np.ndarray, rows: int, left: np.ndarray,
            right: np.ndarray, width: int = 4096) -> np.ndarray:
    """How many shingles each set of ``left`` has in common with each of ``right``."""
    _, column, sets = np.unique(shingle, return_inverse=True, return_counts=True)
    shared = sets > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, int(shared.sum()), width):
        begin, end = np.searchsorted(column, [start, start + width])
        has = np.zeros((rows, width), np.float32)
        has[row[begin:end], column[begin:end] - start] = 1
        common += (has[left] @ has[right].T).astype(np.int64)
    return common


def _linked_documents(nodes: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """For each of ``nodes`` (node, component, copies), ``linked``: the documents whose sets
    are similar to its own without being equal.  Nodes without any are left out."""
    # Sizes of similar sets differ by less than a step, so their classes by one at most.
    step = math.log(101 / like.percent)
    nodes = nodes.join(sets, "node").withColumn("class", F.floor(F.log("size") / step))
    counts = nodes.groupBy("component", "class").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS + F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    blocks = counts.select("component", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("blocks")), lambda k: F.struct("class", k.alias("part"))))
        .alias("a"))
    pairs = (blocks.join(blocks.withColumnRenamed("a", "b"), "component")
             .where((F.col("a") <= F.col("b")) & (F.col("b.class") - F.col("a.class") <= 1))
             .withColumn("block", F.explode(F.array_distinct(F.array("a", "b")))))
    placed = nodes.join(counts, ["component", "class"]).select(
        "component", "node", "copies", "shingles", F.struct(
            "class", (F.pmod(F.xxhash64("node"), "blocks") + 1).alias("part")).alias("block"))

    def compare(rows: pa.Table) -> pa.Table:
        copies, lists = rows["copies"].to_numpy(), rows["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        a, b = (np.flatnonzero(rows[name].to_numpy()) for name in ("in_a", "in_b"))
        common = _common(np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy(),
                         len(sizes), a, b)
        union = sizes[a][:, None] + sizes[b] - common
        similar = (common * 100 >= union * like.percent) & (a[:, None] != b)
        linked = np.zeros(len(sizes), np.int64)
        linked[a] = similar @ copies[b]
        linked[b] = copies[a] @ similar  # the same again if both are one block
        return pa.table({"node": rows["node"], "linked": linked})

    return (placed.join(pairs, ["component", "block"])
            .select("component", "a", "b", "node", "copies", "shingles",
                    (F.col("block") == F.col("a")).alias("in_a"),
                    (F.col("block") == F.col("b")).alias("in_b"))
            .groupBy("component", "a", "b").applyInArrow(compare, "node bigint, linked bigint")
            .groupBy("node").agg(F.sum("linked").alias("linked")))


def near_duplicates(documents: DataFrame, like: Similarity = Similarity(),
                    id_column: str = "doc_id", text_column: str = "text",
                    count_links: bool = False) -> DataFrame:
    """Group documents that are linked, directly or through others; one row for each input row.

    Words are separated by white space and A-Z is folded.  A text with fewer words than a
    shingle is one shingle.  Returns the id, ``n_shingles``, ``component_id`` (the smallest id in
    the group) and ``node`` (equal for equal sets).  A null or empty text has no shingles, is
    linked with nothing and has a null node.  Repeated ids are fine; null ids are never
    the smallest.  With ``count_links`` there is also ``n_links``, the number of other
    documents (rows) that this one is linked with directly.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = _rows(source, like, _seen_elsewhere(source, like))
    rows.write.parquet(os.path.join(work, "rows"))
    rows = spark.read.schema(rows.schema).parquet(os.path.join(work, "rows"))
    sets = rows.where("shingles is not null").groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("size", "shingles", "marks")))
    sets.write.parquet(os.path.join(work, "sets"))
    sets = spark.read.schema(sets.schema).parquet(os.path.join(work, "sets"))

    smallest = (rows.where("node is not null").groupBy("node")
                .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                .join(_components(sets, like), "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    groups = smallest.groupBy("component").agg(
        F.min("id").alias("component_id"), F.count(F.lit(1)).alias("nodes"),
        F.sum("copies").alias("documents"))
    by_node = smallest.join(groups, "component").drop("id").checkpoint()
    columns = [F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
               F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
               .alias("component_id"), F.col("node")]
    if count_links:
        # One or two sets in a component are all linked; more need not be.
        linked = _linked_documents(by_node.where("nodes > 2").select("node", "component", "copies"),
                                   sets.select("node", "size", "shingles"), like)
        by_node = by_node.join(linked, "node", "left").withColumn(
            "links", F.when(F.col("nodes") <= 2, F.col("documents"))
            .otherwise(F.col("copies") + F.col("linked")) - 1).checkpoint()
        columns.append(F.coalesce("links", F.lit(0)).alias("n_links"))
    return rows.join(by_node, "node", "left").select(*columns)


def drop_near_duplicates(documents: DataFrame, like: Similarity = Similarity(),
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group, with all columns.

    Documents without words all stay.  Of repeated rows with the same id and the same
    shingles one stays.
    """
    own_set, node, number = tx.unused_names(documents.columns, "set", "node", "id")
    found = near_duplicates(documents, like, id_column, text_column).where("node is not null")
    found = (found.groupBy("node", F.col(id_column).alias("id"), "component_id")
             .agg(F.count(F.lit(1)).alias("copies")))
    # The smallest id may belong to two different texts; then the smaller node stays.
    smallest = F.col("id").eqNullSafe(F.col("component_id"))
    keep = (found.where(smallest).groupBy(F.col("component_id").alias("component"))
            .agg(F.min("node").alias("kept")))
    judged = (found.join(keep, F.col("component_id").eqNullSafe(F.col("component")), "left")
              .select(F.col("node").alias(node), F.col("id").alias(number), "copies",
                      (smallest & (F.col("node") == F.col("kept"))).alias("stays")).checkpoint())

    def add_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, text_column):
            column = batch.column(batch.schema.get_field_index(text_column))
            nodes = [_node(s) for s in shingle_sets(tx.texts_of(column), like.words)]
            yield batch.append_column(own_set, pa.array(nodes, pa.int64()))

    marked = documents.mapInArrow(
        add_node, StructType([*documents.schema, StructField(own_set, LongType())]))
    same = (F.col(own_set) == F.col(node)) & F.col(id_column).eqNullSafe(F.col(number))
    kept = marked.join(judged.where("not stays"), same, "left_anti")
    repeated = judged.where("stays and copies > 1")
    if not repeated.isEmpty():
        single = kept.join(repeated, same, "left_anti")
        kept = single.unionByName(kept.join(repeated, same, "left_semi").dropDuplicates([own_set]))
    return kept.drop(own_set)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of stored documents whose three-word shingles are at least 90 % alike, and how
    many others each document is alike with."""
    return near_duplicates(load(spark, base_dir, "documents"), Similarity(words=3, percent=90),
                           count_links=True).drop("node")
