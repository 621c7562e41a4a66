"""Language-model scores from a log-frequency Bloom filter.

A model of word sequences needs the counts of all word pairs and triples, which no
worker can hold.  A Bloom filter keeps them in a few bits each, at the price of rare
errors:

1. A count is rounded to a level: 1, 2, 3, ... for once, twice, four times the least count
   in the filter.  A sequence is put into the filter once for each level up to its own, so that
   a reader probes level after level until one is missing.
2. Sequences that make up a fixed share of all words are frequent.  Their levels add up to at
   most one over that share, for any corpus, so their filters are small and are broadcast.
3. All other sequences, down to those seen once, are in a filter that grows with the corpus.  It is
   cut into parts by key.  No worker reads it whole: texts are scored in slices, and each slice
   sends its keys to the parts and gets their levels back.
4. Probabilities of a word after two, one and no words are mixed by how often its context
   was seen (Dirichlet smoothing): an unseen context leaves all to the shorter one.

Beside it, a plain score uses the exact count of every single word.  Words that make up a
fixed share of the corpus are again few enough to broadcast; the others are joined.
"""

from __future__ import annotations

import math
import os
import secrets
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import text as tx
from staylens.llm.training import fold
from staylens.session import new_work_dir, without_old_shuffles
from staylens.sources.tables import load

WORDS = 3  # length of the longest sequences
LEAST_SHARE = 1e-5  # least count of a frequent sequence, as a share of all words
COMMON_SHARE = 1e-6  # least count of a word whose exact count is broadcast
PROBES = 6  # bits of each level; one in 2**6 unseen sequences looks seen once
PART_LEVELS = 1 << 20  # levels in a part of a filter, about; a part is built by one task
PART_TOKENS = 1 << 22  # places in the corpus whose sequences are counted by one task, about
CONTEXT_WEIGHT = 4.0  # how often a context must be seen to weigh as much as the shorter one
SLICE_BYTES = 1 << 22
SLICES_COUNTED = 4  # slices whose words are counted together; common words are then sent less often

_MASKS = np.left_shift(1, np.arange(8)).astype(np.uint8)
START, END = (tx.mix(np.array([n], np.uint64))[0] for n in (101, 102))


class Sequences(NamedTuple):
    """Tokens of several texts, each text after WORDS start marks and before one end mark.

    ``ends`` are the places where counted sequences end: all tokens, and the last start mark
    of each text, which is the context of its first word.
    """

    hashes: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # text of each end
    is_token: np.ndarray  # whether each end is a token

    def keys(self, length: int) -> np.ndarray:
        """Key of the ``length`` tokens that end at each end."""
        return tx.hash_runs(self.hashes, length)[self.ends - (length - 1)]


def token_sequences(texts: tx.Texts) -> Sequences:
    words = tx.find_words(texts)
    count = len(texts.offsets) - 1
    places = np.stack([words.first[:-1]] * WORDS + [words.first[1:]], axis=1).ravel()
    hashes = np.insert(tx.hash_words(texts, words, tx.LOWER), places,
                       np.tile(np.append(np.full(WORDS, START), END), count))
    sizes = words.per_text + 2  # ends of each text
    text = np.repeat(np.arange(count), sizes)
    ends = np.arange(len(text)) + (text + 1) * (WORDS - 1)
    is_token = np.ones(len(text), bool)
    is_token[np.cumsum(sizes) - sizes] = False
    return Sequences(hashes, ends, text, is_token)


class Filter(NamedTuple):
    """Levels of sequences; a key's bits are all in one of several parts of equal size."""

    bits: np.ndarray  # one row for each part, packed
    least: int  # count that level 1 stands for
    probes: int  # bits of each level

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Highest level of each key that is there with all levels below it; 0 if none."""
        found = np.zeros(len(keys), np.int64)
        left, level = self._holding(keys, 1), 1
        while len(left):
            found[left] = level
            level += 1
            left = left[self._holding(keys[left], level)]
        return found

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is there at all."""
        found = np.zeros(len(keys), bool)
        found[self._holding(keys, 1)] = True
        return found

    def _holding(self, keys: np.ndarray, level: int) -> np.ndarray:
        """Numbers of the keys that have all bits of a level."""
        parts, size = self.bits.shape
        left = np.arange(len(keys) if parts else 0)
        if not len(left):
            return left
        bits, start = self.bits.reshape(-1), _part(keys, parts) * size
        place, step = _places(keys, level)
        for _ in range(self.probes):
            bit = _part(place, size * 8)
            there = np.flatnonzero(bits[start + (bit >> 3)] & _MASKS[bit & 7])
            left, start, step = left[there], start[there], step[there]
            place = place[there] + step
        return left

    def counts(self, keys: np.ndarray) -> np.ndarray:
        return _middle(self.levels(keys), self.least)


def _middle(level: np.ndarray, least: int) -> np.ndarray:
    """Middle of the counts that a level stands for."""
    return np.where(level > 0, least * 1.5 * 2.0 ** (level - 1.0) - 0.5, 0.0)


def _places(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of the first bit for a level, as a 64-bit fraction of its part, and the step to each next one.

    The step is made of the lower half of the same hash, so all probes need only one.
    """
    place = tx.mix(keys + np.uint64(256 * level))
    return place, place << np.uint64(32)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Number of a key's range, of ``parts`` equal ranges."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _fill(keys: np.ndarray, levels: np.ndarray, size: int, probes: int) -> bytes:
    """A part of a filter with all levels up to each key's own."""
    bits = np.zeros(size * 8, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys, levels = keys[levels >= level], levels[levels >= level]
        place, step = _places(keys, level)
        for _ in range(probes):
            bits[_part(place, size * 8)] = True
            place += step
    return np.packbits(bits, bitorder="little").tobytes()


def _part_size(levels: float, probes: int) -> int:
    """Bytes of a part, so that about half of its bits are set."""
    return int(levels * probes / math.log(2) * 1.02) // 8 + 8


class Model(NamedTuple):
    filters: list[Filter]  # for frequent sequences of 1, 2, ... WORDS tokens
    rest: str  # folder with the parts of the filter for all others
    parts: int  # parts for each length
    probes: int
    tokens: int
    distinct: int
    common: np.ndarray  # keys of common words, sorted
    common_counts: np.ndarray


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as steps, first bytes first, so that the many zero bytes compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(rows: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(
        np.cumsum(np.frombuffer(row, np.uint8).reshape(8, -1).T.copy().view(np.uint64),
                  dtype=np.uint64) for row in rows.to_pylist())])


def _short(keys: np.ndarray, parts: int) -> np.ndarray:
    """32 bits that tell apart the keys of a part, in the same order.

    About one key in a thousand shares them with another, far fewer than a filter mistakes.
    """
    low, half, parts = np.uint64(2 ** 32 - 1), np.uint64(32), np.uint64(parts)
    return ((keys >> half) * parts + ((keys & low) * parts >> half)) & low


def _reduced(keys: np.ndarray, parts: int) -> np.ndarray:
    """Scrambled part and ``_short`` of each key, by which frequent sequences are known."""
    return tx.mix(_part(keys, parts).view(np.uint64) << np.uint64(32) | _short(keys, parts))


def _ranges(keys: np.ndarray, parts: int) -> list[tuple[int, slice]]:
    """Each part that sorted keys fall into, and where its keys are."""
    part = _part(keys, parts)
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
    return [(int(part[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:])]


def _packed(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
        (pa.int64(), pa.binary(), pa.binary()))], names=["part", "steps", "counts"])


def _merge(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of packed rows, and their total counts."""
    keys = _unpack(rows["steps"])
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int32)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(counts[order], first, dtype=np.int64)


def _count_words(texts: DataFrame) -> DataFrame:
    """``key`` and ``n`` of every single token, and of the start mark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(tx.slices(batches, "text", SLICE_BYTES), SLICES_COUNTED):
            keys, counts = np.unique(np.concatenate([
                token_sequences(tx.texts_of(batch.column(0))).keys(1) for batch in some]), return_counts=True)
            yield pa.record_batch([keys.view(np.int64), counts], names=["key", "n"])

    return (texts.mapInArrow(run, "key bigint, n bigint").groupBy("key")
            .agg(F.sum("n").alias("n")))


def _count_sequences(texts: DataFrame, least: int, parts: int, probes: int) -> DataFrame:
    """Counts of the sequences of every length, by ``part``.

    Sequences seen at least ``least`` times are listed in ``keys`` (as ``_reduced`` gives them) and
    ``counts``; ``bits`` is a filter for all others.  Each slice of texts sends its sorted keys and
    counts in packed form, one row for each of ``parts`` key ranges.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text", SLICE_BYTES):
            found = token_sequences(tx.texts_of(batch.column(0)))
            for number in range(WORDS):
                keys, counts = np.unique(found.keys(number + 1), return_counts=True)
                yield _packed([(number * parts + part, _pack(_short(keys[at], parts)),
                                counts[at].astype(np.int32).tobytes())
                               for part, at in _ranges(keys, parts)])

    def build(rows: pa.Table) -> pa.Table:
        keys, n = _merge(rows)
        frequent, part = n >= least, rows["part"][0].as_py()
        levels = np.frexp(n[~frequent])[1]  # bits of each count
        bits = _fill(keys[~frequent] << np.uint64(32), levels, _part_size(levels.sum(), probes), probes)
        listed = tx.mix(keys[frequent] | np.uint64(part % parts << 32)).view(np.int64)
        return pa.table({"part": [part], "bits": [bits], "keys": [listed], "counts": [n[frequent]]})

    return (texts.mapInArrow(run, "part bigint, steps binary, counts binary").groupBy("part")
            .applyInArrow(build, "part bigint, bits binary, keys array<bigint>, counts array<bigint>"))


def build_filter(counts: DataFrame, least: int, probes: int = PROBES) -> Filter:
    """Put the level of every ``key`` whose count ``n`` is at least ``least`` into a filter.

    The parts are built by Spark tasks.  Their size makes half of all bits set.
    """
    level = (F.floor(F.log2(F.col("n") / least) + 1e-9) + 1).cast("int")
    counts = counts.where(F.col("n") >= least).select("key", level.alias("level"))
    total = counts.agg(F.sum("level")).first()[0] or 0
    if not total:
        return Filter(np.zeros((0, 1), np.uint8), least, probes)
    parts = total // PART_LEVELS + 1
    size = _part_size(total / parts, probes)

    def build(group: pa.Table) -> pa.Table:
        bits = _fill(group["key"].to_numpy().view(np.uint64), group["level"].to_numpy(), size, probes)
        return pa.table({"part": group["part"][:1], "bits": pa.array([bits])})

    part = F.shiftright(F.shiftrightunsigned("key", 32) * parts, 32)
    built = (counts.withColumn("part", part).groupBy("part")
             .applyInArrow(build, "part bigint, bits binary").toArrow())
    bits = np.zeros((parts, size), np.uint8)
    for number, row in zip(built["part"].to_pylist(), built["bits"]):
        bits[number] = np.frombuffer(row.as_buffer(), np.uint8)
    return Filter(bits, least, probes)


@without_old_shuffles
def train(texts: DataFrame, text_column: str = "text", least_share: float = LEAST_SHARE,
          common_share: float = COMMON_SHARE, probes: int = PROBES) -> tuple[Model, DataFrame]:
    """Count the sequences of all texts; returns the model and the exact counts of single words.

    All sequences are counted.  The frequent ones, at least ``least_share`` of all words, are at
    most ``WORDS / least_share`` levels, and the common words are at most ``1 / common_share``; only
    these are broadcast.  Another level takes ``probes / ln 2`` bits in the work folder.
    A null text is an empty one; without any texts, every word is unseen.
    """
    spark, work = texts.sparkSession, new_work_dir(texts.sparkSession, "language-model")
    texts = texts.select(F.col(text_column).alias("text"))

    _count_words(texts).write.parquet(os.path.join(work, "words"))
    singles = spark.read.schema("key bigint, n bigint").parquet(os.path.join(work, "words"))
    start = F.lit(int(tx.mix(np.array([START]))[:1].view(np.int64)[0]))
    words = singles.where(F.col("key") != start)
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
                     F.count(F.lit(1)).alias("distinct")).first()
    # A power of two, so that levels stand for the same counts in all filters.
    least = 1 << (max(1, math.ceil(size["tokens"] * least_share)) - 1).bit_length()
    parts = size["tokens"] // PART_TOKENS + 1
    rest = os.path.join(work, "sequences")
    _count_sequences(texts, least, parts, probes).write.parquet(rest)
    frequent = (spark.read.schema("part bigint, keys array<bigint>, counts array<bigint>").parquet(rest)
                .select(F.floor(F.col("part") / parts).alias("number"),
                        F.explode(F.arrays_zip("keys", "counts")).alias("one"))
                .select("number", F.col("one.keys").alias("key"), F.col("one.counts").alias("n")))
    # A sequence that wrongly looks frequent costs more than one that wrongly looks seen.
    filters = [build_filter(frequent.where(F.col("number") == number), least, 2 * probes)
               for number in range(WORDS)]

    common = words.where(F.col("n") >= size["tokens"] * common_share).toArrow().sort_by("key")
    return Model(filters, rest, parts, probes, size["tokens"], size["distinct"],
                 common["key"].to_numpy(), common["n"].to_numpy()), words


def _share(counts, model: Model):
    """Probability of a word by its count alone, for numbers and columns."""
    return (counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1))


def log_probabilities(found: Sequences, words: np.ndarray, word: np.ndarray, model: Model,
                      levels: np.ndarray) -> np.ndarray:
    """log10 of the probability of each token after the ones before it.

    ``words`` are the distinct keys of single tokens, ``word`` the number of each end's.
    ``levels`` are those of the distinct sequences that aren't frequent, by length and key.
    Ends that are no tokens have a value without meaning.
    """
    seen = chance = np.zeros(0)
    for length, frequent in enumerate(model.filters, 1):
        keys, key = (words, word) if length == 1 else np.unique(found.keys(length), return_inverse=True)
        counts = frequent.counts(_reduced(keys, model.parts))
        rest = np.flatnonzero(counts == 0)
        counts[rest], levels = _middle(levels[:len(rest)], 1), levels[len(rest):]
        if length == 1:
            seen = counts[key]
            chance = _share(seen, model)
            continue
        context = np.append(0.0, seen[:-1])
        seen = np.where((seen > 0) & ((context > 0) | ~found.is_token), counts[key], 0.0)
        chance = (np.minimum(seen, context) + CONTEXT_WEIGHT * chance) / (context + CONTEXT_WEIGHT)
    return np.log10(chance)


def _look_up(texts: DataFrame, model: Model) -> DataFrame:
    """Levels of the sequences that aren't frequent, one byte each, by ``part`` of the filter.

    A run of rows of a ``slice`` that one task reads is looked up at once; ``first`` is its first row.
    """
    filters = texts.sparkSession.sparkContext.broadcast(model.filters)
    parts, probes = model.parts, model.probes

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, row = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((np.diff(number) != 0) | (np.diff(row) != 1)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(row)]):
                found = token_sequences(tx.texts_of(batch.column(2).slice(begin, end - begin)))
                packed = [(0, b"")]  # tells of the run if all its sequences are frequent
                for length, frequent in enumerate(filters.value):
                    keys = np.sort(found.keys(length + 1))
                    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
                    keys = keys[~frequent.holds(_reduced(keys, parts))]
                    packed += [(length * parts + part, _pack(_short(keys[at], parts)))
                               for part, at in _ranges(keys, parts)]
                yield pa.record_batch([
                    np.full(len(packed), number[begin]), np.full(len(packed), row[begin]),
                    pa.array([part for part, _ in packed], pa.int64()),
                    pa.array([steps for _, steps in packed], pa.binary())],
                    names=["slice", "first", "part", "steps"])

    def answer(rows: pa.Table, built: pa.Table) -> pa.Table:
        found = np.zeros(0, np.uint8)
        if rows.num_rows and built.num_rows:
            bits = np.frombuffer(built["bits"][0].as_py(), np.uint8)
            built, keys = Filter(bits[None], 1, probes), _unpack(rows["steps"]) << np.uint64(32)
            # Short runs of keys stay in the processor's cache.
            found = np.concatenate([built.levels(keys[at:at + 2 ** 15])
                                    for at in range(0, len(keys) + 1, 2 ** 15)])
        elif rows.num_rows:
            found = np.zeros(len(_unpack(rows["steps"])))
        ends = np.cumsum([len(steps) // 8 for steps in rows["steps"].to_pylist()], dtype=np.int64)
        return rows.drop_columns("steps").append_column("levels", pa.array(
            [part.tobytes() for part in np.split(found.astype(np.uint8), ends)[:-1]], pa.binary()))

    rest = texts.sparkSession.read.schema("part bigint, bits binary").parquet(model.rest)
    return (texts.select("slice", "row", "text")
            .mapInArrow(send, "slice bigint, first bigint, part bigint, steps binary").groupBy("part")
            .cogroup(rest.groupBy("part"))
            .applyInArrow(answer, "slice bigint, first bigint, part bigint, levels binary"))


@without_old_shuffles
def score_documents(documents: DataFrame, model: Model, words: DataFrame,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text with the results of ``train``; one output row for each input row.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in the
    training texts), ``train_tokens``, ``base_score`` (sum of log10 probabilities by exact counts
    of single words) and ``score`` (log10 probability of the text by the model).  A null or
    empty text has only its end.  Rows with equal ids are scored one by one, null ids are kept,
    and other columns are ignored.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    shared, work = spark.sparkContext.broadcast(model), new_work_dir(spark, "language-scores")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(os.path.join(work, name))
        return spark.read.schema(rows.schema).parquet(os.path.join(work, name))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text", SLICE_BYTES):
            rows = batch.num_rows
            yield pa.record_batch([np.full(rows, secrets.randbits(63)), np.arange(rows), *batch.columns],
                                  names=["slice", "row", "id", "text"])

    def score(texts: pa.Table, levels: pa.Table) -> pa.Table:
        texts, levels = texts.sort_by("row").combine_chunks(), levels.sort_by([
            ("first", "ascending"), ("part", "ascending")])
        firsts, starts = np.unique(levels["first"].to_numpy(), return_index=True)
        return pa.concat_tables(
            score_run(texts.slice(row, end - row), np.frombuffer(
                b"".join(levels["levels"].slice(a, b - a).to_pylist()), np.uint8))
            for row, end, a, b in zip(firsts, [*firsts[1:], texts.num_rows],
                                      starts, [*starts[1:], levels.num_rows]))

    def score_run(texts: pa.Table, levels: np.ndarray) -> pa.Table:
        model, rows = shared.value, texts.num_rows
        found = token_sequences(tx.texts_of(texts["text"].combine_chunks()))
        words, word = np.unique(found.keys(1), return_inverse=True)
        scores = log_probabilities(found, words, word, model, levels)[found.is_token]
        text, word, words = found.text[found.is_token], word[found.is_token], words.view(np.int64)

        at = np.searchsorted(model.common, words)
        common = np.append(model.common, 0)[at] == words
        base = np.log10(_share(np.append(model.common_counts, 0)[at], model))
        listed = common[word]
        # The other words of each text, to be looked up by a join.
        pairs, times = np.unique(text[~listed] * len(words) + word[~listed], return_counts=True)
        ends = np.searchsorted(pairs, np.arange(rows + 1) * len(words)).astype(np.int32)
        return pa.table({
            "id": texts["id"], "slice": texts["slice"], "row": texts["row"],
            "n_tokens": np.bincount(text, minlength=rows),
            "n_known": np.bincount(text[listed], minlength=rows),
            "base": np.bincount(text, np.where(listed, base[word], 0), minlength=rows),
            "score": np.bincount(text, scores, minlength=rows),
            "rare": pa.ListArray.from_arrays(ends, words[pairs % len(words)]),
            "times": pa.ListArray.from_arrays(ends, times)})

    texts = stored(source.mapInArrow(cut, f"slice bigint, row bigint, id {kind}, text string"), "texts")
    levels = stored(_look_up(texts, model), "levels")
    rows = stored(texts.groupBy("slice").cogroup(levels.groupBy("slice")).applyInArrow(score, (
        f"id {kind}, slice bigint, row bigint, n_tokens bigint, n_known bigint, base double, "
        "score double, rare array<bigint>, times array<bigint>")), "rows")

    count = F.coalesce("n", F.lit(0))
    looked_up = (rows.select("slice", "row", F.explode(F.arrays_zip("rare", "times")).alias("word"))
                 .select("slice", "row", F.col("word.rare").alias("key"), "word.times")
                 .join(words, "key", "left").groupBy("slice", "row")
                 .agg(F.sum(F.when(count > 0, F.col("times"))).alias("more_known"),
                      F.sum(F.log10(_share(count, model)) * F.col("times")).alias("more_base")))
    return rows.join(looked_up, ["slice", "row"], "left").select(
        F.col("id").alias(id_column), "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), "score")


def document_language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every stored document; a fifth of the documents is held out of training."""
    documents = load(spark, base_dir, "documents")
    held_out: Column = fold("doc_id", 5) == 1
    scored = score_documents(documents, *train(documents.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
