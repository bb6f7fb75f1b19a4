"""Whitening against numpy's own solver, on made-up vectors."""

import numpy as np
import pytest

from shopstream.llm import whitening

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("values", [[3.0], [5, 4, 3, 2, 1], [2, 2, 2, 1, 1, 0, 0], [7, 7 - 1e-9, 1, 0], [0, 0], [1e9, 1, 1e-3]])
def test_eigenpairs(values):
    d = len(values)
    basis, _ = np.linalg.qr(np.random.default_rng(d).standard_normal((d, d)))
    matrix = (basis * np.array(values, float)) @ basis.T
    matrix = (matrix + matrix.T) / 2
    got, vectors = whitening.leading_eigenpairs(matrix, 4)
    want = [v for v in sorted(values, reverse=True) if v > 0][:4]
    scale = max(max(values), 1)
    assert got == pytest.approx(want, abs=1e-13 * scale)
    assert np.abs(vectors.T @ vectors - np.eye(len(want))).max(initial=0) < 1e-13
    assert np.abs(matrix @ vectors - vectors * got).max(initial=0) < 1e-13 * scale


def test_counts_with_zero_diagonal():
    swap = np.array([[0.0, 1.0], [1.0, 0.0]])
    assert [whitening.count_above(swap, s) for s in (-2, 0, 2)] == [2, 1, 0]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((200, 6)) * [9, 5, 3, 2, 1, 0.5]).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [NAN] * 6, [INF, 0.0, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [*enumerate(vectors), *((0, vectors[0]) for _ in range(50)), (None, vectors[1]), *((900 + i, v) for i, v in enumerate(odd))]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, n int").repartition(5)
    got = whitening.whiten(df, 4).toPandas()

    x = np.floor(np.array(vectors) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, centred = len(fit), fit - fit.mean(0)
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    want = (x - fit.mean(0)) @ basis[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert len(got) == 4 * 251 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-10
    for k in range(4):
        own = got[got["component"] == k + 1]
        by_id = own.dropna().drop_duplicates("vec_id").set_index("vec_id")["whitened"].sort_index().to_numpy()
        assert np.abs(np.abs(by_id) - np.abs(want[:, k])).max() < 1e-8
        assert abs(by_id @ want[:, k]) == pytest.approx(by_id @ by_id)
        assert own["explained"].to_numpy() == pytest.approx(values[-1 - k] / values.sum())
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(0), strict=True)) for i, row in enumerate(x)}
    assert {int(i): int(d) for i, d in got[["vec_id", "deviation"]].dropna().itertuples(index=False)} == exact


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_varies(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whitening.whiten(df).count() == 0
