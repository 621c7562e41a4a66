"""Whitening of embeddings by spectral divide and conquer.

Whitened vectors have uncorrelated components of variance 1.  The components are the
eigenvectors of the covariance, which are found by splitting the space in two again and again:

1. Spark takes each distinct vector once and sums their covariance.  Its size depends on
   the number of dimensions only, so the remaining algebra is small.
2. The polar factor of the covariance minus a shift has the eigenvalues 1 and -1, for the
   components with more and with less variance than the shift.  It is found by the
   dynamically weighted Halley iteration on QR factors (QDWH), which needs six steps or so
   and no inverse.
3. Half of that factor plus the identity projects onto the components above the shift.  Both parts are
   invariant, so each is split again by itself until it is one component.
4. The components, divided by their standard deviations, are broadcast and applied to every row.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import new_work_dir
from staylens.sources.tables import load

STEPS_PER_UNIT = 64  # entries are compared and summed as whole multiples of 1/64
ZERO_AT = 1_000_000  # the whole number that stands for 0
LARGEST = 2.0 ** 52  # entries beyond this many steps count as this many
EPSILON = float(np.finfo(float).eps)


class Whitening(NamedTuple):
    """``directions`` has one column for each component, scaled to give variance 1."""

    vectors: int  # distinct vectors fitted on
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray  # share of the whole variance


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal matrix nearest to a square matrix that isn't singular."""
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lowest = EPSILON  # at most the smallest singular value, as far as doubles can tell
    for _ in range(60):
        square = lowest * lowest
        root = np.cbrt(4 * (1 - square) / square ** 2)
        a = np.sqrt(1 + root) + np.sqrt(
            8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        following = b / c * factor + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        change = np.linalg.norm(following - factor)
        factor = following
        lowest = min(1.0, lowest * (a + b * square) / (1 + c * square))
        if lowest > 1 - 1e-8 and change < 1e-12 * size:
            break
    return factor


def _split(matrix: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthonormal basis whose first columns span the components of larger variance."""
    size, rng = len(matrix), np.random.default_rng(len(matrix))
    middle = np.trace(matrix) / size  # never above or below all eigenvalues
    spread = np.linalg.norm(matrix - middle * np.eye(size)) / np.sqrt(size)
    best = None
    for nudge in (0, 0.03, -0.05, 0.11, -0.17, 0.29):  # a shift may hit an eigenvalue
        factor = polar_factor(matrix - (middle + nudge * spread) * np.eye(size))
        projector = (factor + factor.T) / 4 + np.eye(size) / 2
        above = int(round(np.trace(projector)))
        if not 0 < above < size:
            continue
        basis = projector @ rng.standard_normal((size, above))
        basis, _ = np.linalg.qr(projector @ np.linalg.qr(basis)[0], mode="complete")
        mixed = np.linalg.norm(basis[:, above:].T @ matrix @ basis[:, :above])
        if best is None or mixed < best[0]:
            best = mixed, basis, above
        if mixed <= 20 * EPSILON * size * np.linalg.norm(matrix):
            break
    if best is None:
        raise ArithmeticError("the covariance cannot be split")
    return best[1], best[2]


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors."""
    values, vectors = [], []
    noise = EPSILON * len(covariance) * np.linalg.norm(covariance)
    parts = [np.eye(len(covariance))]  # bases of invariant parts, the largest variance last
    while parts and len(values) < count:
        basis = parts.pop()
        inner = basis.T @ covariance @ basis
        inner = (inner + inner.T) / 2
        level = np.trace(inner) / len(inner)
        if np.linalg.norm(inner - level * np.eye(len(inner))) <= noise:  # one eigenvalue
            values += np.diag(inner).tolist()
            vectors += list(basis.T)
            continue
        turned, above = _split(inner)
        turned, _ = np.linalg.qr(basis @ turned)
        parts += [turned[:, above:], turned[:, :above]]
    values = np.array(values)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order], np.array(vectors).reshape(len(values), -1)[order].T


def _whole_numbers(column: pa.Array) -> pa.Array:
    """Vectors as packed 64-bit whole numbers; null if there is a missing or non-finite entry."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
    steps = np.clip(np.floor(np.nan_to_num(entries) * STEPS_PER_UNIT), -LARGEST, LARGEST)
    data = (steps.astype(np.int64) + ZERO_AT).tobytes()
    return pa.array([data[8 * a:8 * b] if b > a and bad[a] == bad[b] else None
                     for a, b in zip(ends, ends[1:])], pa.binary())


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, dimensions)


def _summed(fit: DataFrame, dimensions: int, partial: Callable[[np.ndarray], np.ndarray],
            kind: str) -> np.ndarray:
    """Sum of ``partial(vectors)`` over all vectors; each task sends one array of that size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = partial(_matrix(batch.column(0), dimensions)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([np.arange(len(total)), total], names=["cell", "value"])

    cells = (fit.select("x").mapInArrow(run, f"cell bigint, value {kind}")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow())
    return cells["value"].to_numpy()[np.argsort(cells["cell"].to_numpy())]


def _centred(vectors: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Distance from the mean; exact before it is divided, if 64 bits can hold it."""
    if np.abs(vectors).max(initial=0) * float(count) < 2.0 ** 62:
        return (vectors * count - sums) / count
    return vectors - sums / count


def _fit(fit: DataFrame, components: int) -> tuple[Whitening, float] | None:
    size = fit.agg(F.count(F.lit(1)).alias("n"), F.min(F.length("x")).alias("least"),
                   F.max(F.length("x")).alias("most")).first()
    if not size["n"]:
        return None
    if size["least"] != size["most"]:
        raise ValueError(f"vectors have {size['least'] // 8} to {size['most'] // 8} entries")
    n, dimensions = size["n"], size["most"] // 8
    sums = _summed(fit, dimensions, lambda x: x.sum(axis=0), "bigint")

    def products(x: np.ndarray) -> np.ndarray:
        centred = _centred(x, n, sums)
        return centred.T @ centred

    covariance = _summed(fit, dimensions, products, "double").reshape(dimensions, dimensions) / n
    values, vectors = principal_components(covariance, min(components, dimensions))
    varied = values > EPSILON * dimensions * max(values.max(), 0)
    directions = vectors[:, varied] / np.sqrt(values[varied])
    model = Whitening(n, sums, directions, values[varied] / np.trace(covariance) if varied.any()
                      else values[varied])
    if not varied.any():
        return model, 0.0

    def whitened_products(x: np.ndarray) -> np.ndarray:
        whitened = _centred(x, n, sums) @ directions
        return whitened.T @ whitened

    achieved = _summed(fit, dimensions, whitened_products, "double") / n
    return model, float(np.abs(achieved - np.eye(directions.shape[1]).ravel()).max())


def whiten(embeddings: DataFrame, components: int = 16, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Whitened components of every vector; one row for each input row and component.

    Entries are first rounded down to multiples of 1/64, and the covariance is that of the
    distinct vectors.  Returns the id, ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation`` (sum over dimensions of the squared distance from the mean,
    times n squared and in whole steps; null if it exceeds 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened vectors is from the identity).

    Rows whose vector is null, empty or has a null, infinite or NaN entry are left out.
    Repeated rows and null ids are kept.  Components without variance can't be scaled and
    are left out, so fewer than two distinct vectors give no rows.  Vectors of different
    lengths are an error.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    source = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    kind = source.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = _whole_numbers(batch.column(1))
            yield pa.record_batch([batch.column(0), packed], names=["id", "x"]).filter(
                packed.is_valid())

    packed = source.mapInArrow(pack, f"id {kind}, x binary")
    path = os.path.join(new_work_dir(spark, "whitening"), "distinct")
    packed.select("x").distinct().write.parquet(path)
    fitted = _fit(spark.read.schema("x binary").parquet(path), components)
    names = [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = (f"`{id_column}` {kind}, component int, n bigint, deviation bigint, whitened double, "
              "explained double, identity_error double")
    if fitted is None:
        return spark.createDataFrame([], schema)
    shared = spark.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, error = shared.value
        kept = model.directions.shape[1]
        for batch in batches:
            x = _matrix(batch.column(1), len(model.sums))
            centred = _centred(x, model.vectors, model.sums)
            fits = ((centred * model.vectors) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            apart = x * model.vectors - model.sums  # exact where ``fits``
            row = np.repeat(np.arange(len(x)), kept)
            yield pa.record_batch([
                batch.column(0).take(pa.array(row)),
                np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x)),
                np.full(len(row), model.vectors),
                pa.array((apart * apart).sum(axis=1)[row], mask=~fits[row]),
                (centred @ model.directions).ravel(),
                np.tile(model.explained, len(x)), np.full(len(row), error)], names=names)

    return packed.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sixteen strongest whitened components of every stored embedding."""
    return whiten(load(spark, base_dir, "embeddings"))
