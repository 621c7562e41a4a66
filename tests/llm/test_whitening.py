"""Whitening against a plain eigendecomposition of all vectors."""

import numpy as np
import pytest

from staylens.llm.whitening import polar_factor, principal_components, whiten

SCHEMA = "vec_id bigint, embedding array<float>, component string"


def test_components_match_a_plain_eigendecomposition():
    rng = np.random.default_rng(1)
    for spectrum in ([9, 4, 1, 0.5, 1e-6], np.arange(40) + 1.0, [2, 2, 2, 1], [3], [5, 0, 0],
                     [2, 0, -2, 1, -1], 2.0 ** -np.arange(30)):
        turn, _ = np.linalg.qr(rng.standard_normal((len(spectrum), len(spectrum))))
        matrix = turn @ np.diag(spectrum) @ turn.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = principal_components(matrix, len(spectrum))
        assert np.allclose(values, np.sort(spectrum)[::-1], atol=1e-13 * max(spectrum) * 40)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * max(spectrum) * 40)
        assert np.allclose(vectors.T @ vectors, np.eye(len(spectrum)), atol=1e-13)
        few, _ = principal_components(matrix, 2)
        assert np.allclose(few, values[:2])


def test_polar_factor_is_orthogonal():
    matrix = np.diag([1.0, -1e-9, 3]) + 1e-12
    factor = polar_factor(matrix)
    assert np.allclose(factor @ factor.T, np.eye(3), atol=1e-13)
    assert np.allclose(np.diag(factor), [1, -1, 1], atol=1e-3)


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(2)
    rows = (rng.standard_normal((200, 6)) * [3, 2, 1, 0.5, 0.4, 0]).round(3).tolist()
    rows += rows[:50] + [rows[3]] * 100 + [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0],
                                           [float("nan")] * 6, [float("inf")] * 6]
    got = whiten(spark.createDataFrame([(k if k else None, r, "x") for k, r in enumerate(rows)],
                                       SCHEMA), components=16).collect()
    x = np.array([np.floor(64 * np.float32(r).astype(float)) for r in rows[:350]]) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    assert len(got) == 350 * 5  # the last dimension never varies
    exact = [[int(v) for v in row] for row in x]
    sums = [sum(int(v) for v in column) for column in fit.T]
    for row in got:
        k, component = row["vec_id"] or 0, row["component"]
        whole = (x[k] - fit.mean(axis=0)) @ vectors[:, -component] / np.sqrt(values[-component])
        assert abs(abs(row["whitened"]) - abs(whole)) < 1e-9
        assert row["n"] == len(fit) and row["identity_error"] < 1e-9
        assert row["deviation"] == sum((len(fit) * v - s) ** 2 for v, s in zip(exact[k], sums))
        assert row["explained"] == pytest.approx(values[-component] / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, None, "a")], [(1, [0.5, 2.0], "a")] * 3])
def test_too_few_vectors_give_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_long_distances_have_no_deviation(spark):
    rows = [(1, [3e30], "a"), (2, [0.0], "a")]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r["deviation"] for r in got] == [None, None]
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whiten(spark.createDataFrame([*rows, (3, [1.0, 2.0], "a")], SCHEMA))
