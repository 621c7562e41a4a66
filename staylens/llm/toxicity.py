"""Toxicity of documents and of their sentences, by multiple-instance learning.

Labels exist for documents, not sentences.  A sentence is toxic with a probability
p given by its words; a document is toxic if any of its sentences is, so its score is
the noisy-or 1 - (1 - p1)(1 - p2)...  Training this score on document labels teaches
the sentence scores, which then locate the offending sentences.

A word is seen as a whole and by its first four, five and six bytes, so that an insult
is known in all its inflected forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import text as tx
from staylens.llm.training import adam, fold, labelled_sample, sigmoid
from staylens.sources.tables import load

BUCKETS = 1 << 18
PER_CLASS = 1500  # labelled documents of each class to learn from
LEAST_DOCUMENTS = 4  # in which a word must occur to count
LEAST_Z = 3.0  # how many standard errors its toxic share must exceed the average by
OFFENDING = 0.5
STEM_BYTES = (4, 5, 6)
PENALTY = 0.02
SENTENCE_ENDS = np.isin(tx.BYTES, list(b".!?\n"))


class Model(NamedTuple):
    """``weights`` by word bucket, zero for words that do not count."""

    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    words: tx.Words
    buckets: np.ndarray  # of each word and, in further rows, of its stems
    sentence: np.ndarray  # of each word
    starts: np.ndarray  # index of each sentence's first word
    text: np.ndarray  # of each sentence


def split_sentences(texts: tx.Texts) -> Sentences:
    words = tx.find_words(texts, tx.LETTERS_AND_DIGITS)
    stems = [words._replace(ends=np.minimum(words.starts + n, words.ends)) for n in STEM_BYTES]
    buckets = np.stack([tx.hash_words(texts, w, tx.LOWER) % BUCKETS for w in (words, *stems)])
    ended = np.concatenate([[0], np.cumsum(SENTENCE_ENDS[texts.data])])[words.starts]
    new = np.ones(len(ended), bool)
    new[1:] = (np.diff(ended) > 0) | (np.diff(words.text) > 0)
    starts = np.flatnonzero(new)
    return Sentences(words, buckets.astype(np.int64), np.cumsum(new) - 1, starts, words.text[starts])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct (sentence, bucket) pairs of labelled texts, packed as sentence * BUCKETS + bucket."""
    for batch in tx.slices(batches, "text"):
        found = split_sentences(tx.texts_of(batch.column(0)))
        first = np.searchsorted(found.text, np.arange(batch.num_rows + 1))
        local = found.sentence - first[found.words.text]
        pairs = [np.unique(local[a:b] * BUCKETS + found.buckets[:, a:b])
                 for a, b in zip(found.words.first, found.words.first[1:])]
        yield pa.record_batch([pa.array(pairs, pa.list_(pa.int64())), batch.column(1),
                               batch.column(2), pa.array(np.diff(first))],
                              names=["pairs", "label", "weight", "sentences"])


def train(documents: DataFrame, labels: DataFrame, usable: Column, per_class: int = PER_CLASS,
          label: str = "toxic") -> Model:
    """Learn from at most ``per_class`` labelled documents of each class.

    Without labelled documents of both classes, every document scores 0.
    """
    sample = labelled_sample(documents, labels, label, usable, per_class)
    rows = sample.select("text", F.col("label").cast("double"), "weight").mapInArrow(
        _features, "pairs array<bigint>, label double, weight double, sentences bigint").toArrow()
    weights = np.zeros(BUCKETS)
    y, importance = rows["label"].to_numpy(), rows["weight"].to_numpy()
    if not 0 < y.sum() < len(y):
        return Model(weights, -40.0)
    pairs = rows["pairs"].combine_chunks()
    document = np.repeat(np.arange(len(y)), pairs.value_lengths().to_numpy(zero_copy_only=False))
    pairs = pairs.flatten().to_numpy()
    bucket, sentence = pairs % BUCKETS, pairs // BUCKETS

    # Only words found in clearly more toxic documents than others can make a sentence toxic.
    once = np.unique(document * BUCKETS + bucket)
    seen = np.bincount(once % BUCKETS, minlength=BUCKETS)
    toxic = np.bincount(once % BUCKETS, y[once // BUCKETS], minlength=BUCKETS)
    share = y.mean()
    z = (toxic - seen * share) / np.sqrt(np.maximum(seen, 1) * share * (1 - share))
    telling = np.flatnonzero((seen >= LEAST_DOCUMENTS) & (z >= LEAST_Z))
    column = np.full(BUCKETS, -1)
    column[telling] = np.arange(len(telling))
    used = column[bucket] >= 0
    keys, instance = np.unique(document[used] * (1 << 32) + sentence[used], return_inverse=True)
    owner, feature = keys >> 32, column[bucket[used]]
    silent = rows["sentences"].to_numpy() - np.bincount(owner, minlength=len(y))

    def gradient(values: np.ndarray) -> np.ndarray:
        theta, bias = values[:-1], values[-1]
        scores = bias + np.bincount(instance, theta[feature], minlength=len(keys))
        clean = (np.bincount(owner, np.logaddexp(0, scores), minlength=len(y))
                 + silent * np.logaddexp(0, bias))  # -log of the chance that no sentence is toxic
        pull = importance * np.where(y > 0, -1 / np.maximum(np.expm1(np.minimum(clean, 50)), 1e-9), 1)
        by_instance = pull[owner] * sigmoid(scores)
        return np.append(
            np.bincount(feature, by_instance[instance], minlength=len(telling)) + PENALTY * theta,
            by_instance.sum() + (pull * silent).sum() * sigmoid(bias)) / importance.sum()

    fitted = adam(np.append(np.ones(len(telling)), -5.0), gradient, steps=400, rate=0.2)
    weights[telling] = fitted[:-1]
    return Model(weights, float(fitted[-1]))


def score_documents(documents: DataFrame, model: Model, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Score every whole text and locate its toxic sentences; one output row for each input row.

    Returns the id, ``score`` (0 to 1) and ``offending``: first and last character position
    (from 0, end excluded) and score of each sentence scoring 0.5 or more.  A null or empty
    text has no sentences and scores 0.  Rows with equal ids are scored one by one.
    """
    source = documents.select(id_column, text_column)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in tx.slices(batches, text_column):
            texts = tx.texts_of(batch.column(1))
            found = split_sentences(texts)
            # A word counts once in a sentence.
            telling = weights[found.buckets] != 0
            pairs = np.unique((found.sentence * BUCKETS + found.buckets)[telling])
            scores = bias + np.bincount(pairs // BUCKETS, weights[pairs % BUCKETS],
                                        minlength=len(found.starts))
            clean = np.bincount(found.text, np.logaddexp(0, scores), minlength=batch.num_rows)
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            characters = np.concatenate([[0], np.cumsum(tx.CHARACTER_STARTS[texts.data])])
            last = np.append(found.starts[1:], len(found.sentence)) - 1
            for k in np.flatnonzero(sigmoid(scores) >= OFFENDING):
                begin, end = found.words.starts[found.starts[k]], found.words.ends[last[k]]
                before = characters[texts.offsets[found.text[k]]]
                spans[found.text[k]].append({
                    "begin": characters[begin] - before, "end": characters[end] - before,
                    "score": float(sigmoid(scores[k]))})
            yield pa.record_batch([batch.column(0), pa.array(-np.expm1(-clean)),
                                   pa.array(spans, span)], names=[id_column, "score", "offending"])

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_column}` {kind}, score double, "
                                  "offending array<struct<begin:bigint,end:bigint,score:double>>")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every stored document; a fifth of the labels is held out of training."""
    documents = load(spark, base_dir, "documents")
    model = train(documents, load(spark, base_dir, "labels"), fold("doc_id", 5) != 0)
    return score_documents(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
