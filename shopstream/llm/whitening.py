"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are first rounded to whole numbers, so sums over any number of vectors are
exact and do not depend on how Spark deals them out. Tasks add up their share of
the covariance; only that matrix, whose size follows from the vectors' length,
comes to the driver.

Its largest eigenvalues are found one by one. The signs of the pivots of
V - sI = LDLt tell how many eigenvalues lie above s. Such counts close in on an
eigenvalue until it stands alone, Rayleigh quotient iteration makes it and its
vector precise, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import written

#: Entries become floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Pivots of one row are taken where they are this large against the rest of the matrix.
_PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``.

    By Sylvester's law of inertia these are as many as the positive pivots of the
    shifted matrix. Pivots of one or two rows are chosen over the whole rest.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        size = np.abs(a)
        i = int(np.argmax(np.diag(size)))
        r, s = divmod(int(np.argmax(size)), len(a))
        if size[r, s] == 0:
            break
        if size[i, i] >= _PIVOT * size[r, s]:
            above += int(a[i, i] > 0)
            block = [i]
        else:
            # The determinant of these two rows is negative: one eigenvalue on each side.
            above += 1
            block = [r, s]
        rest = np.delete(np.arange(len(a)), block)
        side = a[np.ix_(rest, block)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(block, block)], side.T)
        a = (a + a.T) / 2
    return above


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit vectors as columns.

    The matrix is symmetric without negative eigenvalues. Those that are zero but
    for rounding are left out. Of equal eigenvalues any orthogonal vectors are taken.
    """
    d = len(matrix)
    top = float(np.abs(matrix).sum(1).max(initial=0.0))
    close = top * d * 1e-14
    values: list[float] = []
    vectors = np.empty((d, 0))
    while len(values) < min(most, d):
        k = len(values) + 1
        low, high = close, (values[-1] if values else top) + close
        if count_above(matrix, low) < k:
            break
        # Slice the spectrum until number k is alone between low and high, or they meet.
        n_low, n_high = None, None
        while high - low > close and (n_low, n_high) != (k, k - 1):
            middle = (low + high) / 2
            n = count_above(matrix, middle)
            if n >= k:
                low, n_low = middle, n
            else:
                high, n_high = middle, n
        while True:
            value, vector = _refined(matrix, (low + high) / 2, vectors)
            if high - low <= close or (count_above(matrix, value - close) >= k and count_above(matrix, value + close) < k):
                break
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= k else (low, middle)
        values.append(value)
        vectors = np.column_stack((vectors, vector))
    return np.array(values), vectors


def _refined(matrix: np.ndarray, value: float, known: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``value``, orthogonal to the ``known`` vectors."""
    eye = np.eye(len(matrix))
    tiny = np.abs(matrix).max() * 1e-17

    def step(shift: float, vector: np.ndarray) -> np.ndarray:
        try:
            vector = np.linalg.solve(matrix - shift * eye, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + tiny + abs(shift) * 1e-15) * eye, vector)
        for _ in range(2):
            vector = vector - known @ (known.T @ vector)
            vector = vector / np.linalg.norm(vector)
        return vector

    vector = np.random.default_rng(len(known.T)).standard_normal(len(matrix))
    for _ in range(2):
        vector = step(value, vector)
    for _ in range(20):
        before, value = value, float(vector @ matrix @ vector)
        if abs(value - before) <= 4e-16 * abs(value):
            break
        vector = step(value, vector)
    return value, vector


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` different vectors with the sums ``sums``."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exact."""
        return x * self.n - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ self.vectors / np.sqrt(self.values)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _summed(fit: DataFrame, parts: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of what ``parts`` makes of those of a batch; kind: its SQL type."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = parts(_matrix(batch["x"]))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"at": np.arange(total.size), "part": total.ravel()})

    # One row for each entry, whatever the number of tasks.
    got = fit.mapInPandas(rows, f"at long, part {kind}").groupBy("at").agg(F.sum("part").alias("part")).orderBy("at").collect()
    return np.array([r.part for r in got])


def rounded(embeddings: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """The id and the whole-number vector ``x`` of all rows whose vector can be used."""
    vector = F.col(vector_column)
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    rows = embeddings.where(vector.isNotNull() & (F.size(vector) > 0) & ~bad).select(F.col(id_column).alias("id"), whole.alias("x"))
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    return rows.where(F.size("x") == (sizes[0]["size"] if sizes else 0))


def learn(rows: DataFrame, most: int) -> tuple[Whitening | None, float]:
    """Whitening from each distinct ``x`` of ``rows`` once, and how far its result is from white.

    The second value is the largest absolute entry of the whitened vectors'
    covariance less the identity.
    """
    fit = written(rows.select("x").distinct())
    n = fit.count()
    if not n:
        return None, 0.0
    sums = _summed(fit, lambda x: x.sum(0), "long")
    d = len(sums)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x * n - sums) / n
        return centred.T @ centred

    covariance = _summed(fit, products, "double").reshape(d, d) / n
    covariance = (covariance + covariance.T) / 2
    made = Whitening(n, sums, *leading_eigenpairs(covariance, most), float(np.trace(covariance)))
    k = len(made.values)
    if not k:
        return made, 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        white = made.whiten(x)
        return np.vstack((white.sum(0), white.T @ white))

    mean, *square = _summed(fit, moments, "double").reshape(k + 1, k) / n
    return made, float(np.abs(np.array(square) - np.outer(mean, mean) - np.eye(k)).max())


def whiten(embeddings: DataFrame, most: int = 16, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row for each usable vector and each of its leading components.

    The id, component (from 1, by falling variance), n (different vectors learned
    from), deviation (sum over the entries of (n*x - sum)^2, exact), whitened (the
    component's value), explained (its share of the variance), identity_error (see
    ``learn``).

    Vectors that are null or empty, hold null or non-finite entries or differ in
    length from most others have no rows. Rows may repeat and ids be null; each row
    gets its own result, but repeated vectors are learned once. Components without
    variance are left out, so equal vectors only, like no rows at all, give none.
    """
    rows = rounded(embeddings, id_column, vector_column)
    made, error = learn(rows, most)
    schema = f"id {dict(rows.dtypes)['id']}, deviation string, white array<double>"

    def results(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if made and len(made.values) and len(batch):
                x = _matrix(batch["x"])
                off = made.centred(x)
                if float(np.abs(off).max()) ** 2 * off.shape[1] >= 2**62:
                    off = off.astype(object)
                yield pd.DataFrame({"id": batch["id"], "deviation": [str(v) for v in (off * off).sum(1)], "white": list(made.whiten(x))})

    explained = F.lit((made.values / made.trace).tolist() if made and len(made.values) else [0.0])
    return rows.mapInPandas(results, schema).select(
        F.col("id").alias(id_column), F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("white").alias("at", "whitened")
    ).select(
        id_column, (F.col("at") + 1).alias("component"), F.lit(made.n if made else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
