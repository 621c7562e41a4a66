"""Labelled samples and a small optimiser for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``; null ids are in fold 0."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")),
                  F.lit(folds)).cast("int")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                    per_class: int, id_column: str = "doc_id") -> DataFrame:
    """``text``, 0/1 ``label`` and ``weight`` of at most ``per_class`` documents of each class.

    The sample is the same in every run (smallest hash of the id), so training repeats.
    Weights make the classes count as they do among all labelled rows.  At most
    ``2 * per_class`` ids are broadcast to find the texts.
    """
    known = (labels.where(usable & F.col(label).isin(0, 1) & F.col(id_column).isNotNull())
             .groupBy(F.col(id_column).alias("_id")).agg(F.max(label).alias("label")))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    for value, total in sorted(totals.items()):
        part = (known.where(F.col("label") == value).orderBy(F.xxhash64("_id"), "_id")
                .limit(per_class).withColumn("weight", F.lit(total / min(total, per_class))))
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        chosen = known.withColumn("weight", F.lit(1.0)).limit(0)
    texts = documents.select(F.col(id_column).alias("_document"), "text")
    return (texts.join(F.broadcast(chosen), F.col("_document") == F.col("_id"))
            .select("text", "label", "weight"))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def adam(start: np.ndarray, gradient: Callable[[np.ndarray], np.ndarray], steps: int,
         rate: float) -> np.ndarray:
    """Minimise with the Adam rule; the rate falls to a tenth over the steps."""
    values, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(values)
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        values -= (rate * 0.1 ** (step / steps) * (mean / (1 - 0.9 ** step))
                   / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9))
    return values
