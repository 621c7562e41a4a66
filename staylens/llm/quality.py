"""Text quality with a factorisation machine.

A document is a sparse vector of hashed words (as shares of all its words) and of
properties of its structure and size, each cut into ranges.  Besides a weight, every
feature has a short vector; the product of two features' vectors is the weight of
seeing both together, so "many symbols" can mean one thing next to code words and
another next to prose.  All pairs are summed in linear time: for each component,
half of (the squared sum minus the sum of squares).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from staylens.llm import text as tx
from staylens.llm.training import adam, fold, labelled_sample, sigmoid
from staylens.sources.tables import load

WORD_BUCKETS = 1 << 12
PER_CLASS = 1500  # labelled documents of each class to learn from
COMPONENTS = 4
STEPS = 80
ACCEPTED = 0.7

_UPPER = (tx.BYTES >= 65) & (tx.BYTES <= 90)
_DIGIT = (tx.BYTES >= 48) & (tx.BYTES <= 57)
_SYMBOL = np.isin(tx.BYTES, list(b"#*$%&|<>{}[]\\^~=_@/+"))
_STOP = np.isin(tx.BYTES, list(b".,;:!?"))
# Upper ends of the ranges of each property.
RANGES = {
    "words": [5, 20, 50, 200, 1000, 5000],
    "characters in a word": [2.5, 3.5, 4.5, 6, 8, 12],
    "share of distinct words": [0.05, 0.15, 0.3, 0.45, 0.6, 0.8],
    "share of words equal to the one before": [0.005, 0.02, 0.1, 0.3, 0.6],
    "share of three-word runs seen before": [0.02, 0.05, 0.1, 0.2, 0.4, 0.7],
    "upper case among characters": [0.005, 0.05, 0.1, 0.2, 0.4],
    "digits among characters": [0.01, 0.03, 0.1, 0.3],
    "symbols for each word": [0.02, 0.1, 0.3, 1, 2],
    "stops for each word": [0.02, 0.1, 0.2, 0.4, 0.8],
    "words in a line": [3, 8, 20, 60, 200],
}
_WIDTH = 8  # features set aside for each property
FEATURES = WORD_BUCKETS + _WIDTH * len(RANGES)


class Sparse(NamedTuple):
    """Entries of a matrix with a row for each text."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    rows: int


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray  # COMPONENTS x FEATURES


def features(texts: tx.Texts) -> Sparse:
    """Hashed words and structure of each text; a text without words has structure only."""
    words = tx.find_words(texts)
    hashes = tx.hash_words(texts, words, tx.LOWER)
    rows = len(texts.offsets) - 1
    n_words = np.maximum(words.per_text, 1)

    def distinct(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
        unique = np.unique(keys ^ tx.mix(owner.astype(np.uint64)), return_index=True)[1]
        return np.bincount(owner[unique], minlength=rows)

    same = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    runs = tx.hash_runs(hashes, 3)
    whole = words.text[:len(runs)] == words.text[2:]
    owner = words.text[:len(runs)][whole]
    characters = np.maximum(texts.count((tx.CHARACTER_STARTS & tx.NOT_SPACE)[texts.data]), 1)
    measured = [
        words.per_text, characters / n_words, distinct(hashes, words.text) / n_words,
        np.bincount(words.text[1:][same], minlength=rows) / n_words,
        1 - distinct(runs[whole], owner) / np.maximum(np.bincount(owner, minlength=rows), 1),
        texts.count(_UPPER[texts.data]) / characters, texts.count(_DIGIT[texts.data]) / characters,
        texts.count(_SYMBOL[texts.data]) / n_words, texts.count(_STOP[texts.data]) / n_words,
        n_words / (texts.count(texts.data == 10) + 1)]
    structure = [WORD_BUCKETS + _WIDTH * k + np.searchsorted(limits, values)
                 for k, (limits, values) in enumerate(zip(RANGES.values(), measured))]
    pairs, counts = np.unique(
        words.text * WORD_BUCKETS + (hashes % WORD_BUCKETS).astype(np.int64), return_counts=True)
    row = pairs // WORD_BUCKETS
    return Sparse(np.concatenate([row, np.tile(np.arange(rows), len(structure))]),
                  np.concatenate([pairs % WORD_BUCKETS, *structure]),
                  np.concatenate([counts / n_words[row], np.ones(rows * len(structure))]), rows)


def predict(model: Model, x: Sparse) -> np.ndarray:
    total = model.bias + np.bincount(x.row, model.weights[x.feature] * x.value, minlength=x.rows)
    for vector in model.vectors:
        parts = vector[x.feature] * x.value
        total += 0.5 * (np.bincount(x.row, parts, minlength=x.rows) ** 2
                        - np.bincount(x.row, parts * parts, minlength=x.rows))
    return sigmoid(total)


def fit(x: Sparse, y: np.ndarray, importance: np.ndarray) -> Model:
    """Minimise the weighted logistic loss with a small penalty on all weights."""
    start = np.concatenate([[0.0], np.zeros(FEATURES),
                            np.random.default_rng(7).normal(0, 0.05, COMPONENTS * FEATURES)])

    def unpack(values: np.ndarray) -> Model:
        return Model(values[0], values[1:FEATURES + 1],
                     values[FEATURES + 1:].reshape(COMPONENTS, FEATURES))

    def gradient(values: np.ndarray) -> np.ndarray:
        model = unpack(values)
        error = importance * (predict(model, x) - y) / importance.sum()
        pull = error[x.row] * x.value
        parts = [[error.sum()], np.bincount(x.feature, pull, minlength=FEATURES)]
        for vector in model.vectors:
            product = vector[x.feature] * x.value
            others = np.bincount(x.row, product, minlength=x.rows)[x.row] - product
            parts.append(np.bincount(x.feature, pull * others, minlength=FEATURES))
        return np.concatenate(parts) + 1e-5 * values

    return unpack(adam(start, gradient, STEPS, rate=0.2))


def train(documents: DataFrame, labels: DataFrame, usable: Column, per_class: int = PER_CLASS,
          label: str = "quality") -> Model:
    """Learn from at most ``per_class`` labelled documents of each class.

    Without labelled documents of both classes, every document scores 1.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            x = features(tx.texts_of(batch.column(0)))
            order = np.argsort(x.row, kind="stable")
            offsets = np.searchsorted(x.row[order], np.arange(x.rows + 1)).astype(np.int32)
            yield pa.record_batch([
                pa.ListArray.from_arrays(offsets, x.feature[order].astype(np.int32)),
                pa.ListArray.from_arrays(offsets, x.value[order].astype(np.float32)),
                *batch.columns[1:]], names=["feature", "value", "label", "weight"])

    sample = labelled_sample(documents, labels, label, usable, per_class)
    rows = sample.select("text", F.col("label").cast("double"), "weight").mapInArrow(
        extract, "feature array<int>, value array<float>, label double, weight double").toArrow()
    y = rows["label"].to_numpy()
    if not 0 < y.sum() < len(y):
        return Model(40.0, np.zeros(FEATURES), np.zeros((COMPONENTS, FEATURES)))
    lists = rows["feature"].combine_chunks()
    x = Sparse(np.repeat(np.arange(len(y)), lists.value_lengths().to_numpy(zero_copy_only=False)),
               lists.flatten().to_numpy(),
               rows["value"].combine_chunks().flatten().to_numpy().astype(float), len(y))
    return fit(x, y, rows["weight"].to_numpy())


def score_documents(documents: DataFrame, model: Model, text_column: str = "text",
                    name: str = "score") -> DataFrame:
    """Add ``name``, the quality from 0 to 1 of every whole text; all rows and columns stay.

    A null text scores as an empty one.  ``name`` must not be a column yet.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, text_column):
            texts = tx.texts_of(batch.column(batch.schema.get_field_index(text_column)))
            yield batch.append_column(name, pa.array(predict(shared.value, features(texts))))

    schema = StructType([*documents.schema, StructField(name, DoubleType())])
    return documents.mapInArrow(run, schema)


def drop_poor_documents(documents: DataFrame, model: Model, least: float = 0.5,
                        text_column: str = "text") -> DataFrame:
    """The documents scoring ``least`` or more, with their own columns."""
    [score] = tx.unused_names(documents.columns, "quality")
    scored = score_documents(documents, model, text_column, score)
    return scored.where(F.col(score) >= least).drop(score)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every stored document; a quarter of the labels is held out of training."""
    documents = load(spark, base_dir, "documents", ["doc_id", "text"])
    model = train(documents, load(spark, base_dir, "labels"), fold("doc_id", 4) != 2)
    return score_documents(documents, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
