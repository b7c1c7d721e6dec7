"""Whitening of embeddings: their leading principal components, scaled to unit variance.

The components come from subspace iteration with a Chebyshev filter. Each pass
over the rows multiplies a thin matrix by the covariance, XᵀXQ with centred X,
and returns one small row per dimension. A recurrence of such passes applies a
polynomial that stays small over the unwanted part of the spectrum and grows
beyond it. QR and a Rayleigh-Ritz step then turn the matrix into estimates of
eigenvectors. It ends when each estimate v with value e is certified: the length
of Vv - ev is down to rounding error.

Vectors are whole numbers (see `vectors.fixed_point`), which makes counts, sums and
centring exact and the same on every cluster. Equal vectors count once in the
fit, so that copies do not tilt the components.

Vectors that are null, empty, or hold null or non-finite components are left out,
and so are those of another length than most. Rows that repeat an id are separate
vectors. A table without vectors gives no rows, and directions without variance
are no components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from meterline.llm.components import settle
from meterline.llm.vectors import usable

CERTIFIED = 1e-14  # length of Vv - ev over the largest eigenvalue
_TIRED = 6  # steps without progress before rounding error is taken to be the limit
_GROWTH = 18.0  # natural logarithm of how far one filter may pull columns apart


@dataclass
class Whitening:
    """What was fitted: n distinct vectors, their sums, and the components in columns."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / self.total_variance

    def centred(self, column: pa.Array) -> np.ndarray:
        whole = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(self.sums))
        if len(whole) and self.n * int(np.abs(whole).max()) >= 1 << 62:
            raise OverflowError("the vectors' components are too large to be centred exactly")
        return (whole * self.n - self.sums) / self.n

    def project(self, column: pa.Array) -> np.ndarray:
        return self.centred(column) @ (self.axes / np.sqrt(self.variances))


def _summed(vectors: DataFrame, fitted: Whitening, part: Callable[[pa.Array], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of what `part` makes of each batch of vectors, a matrix of the given shape."""
    names = [f"c{j}" for j in range(shape[1])]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += part(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(range(shape[0]), pa.int32()), *map(pa.array, total.T.copy())], names=["i", *names])

    rows = vectors.mapInArrow(run, "i int, " + ", ".join(f"{c} double" for c in names))
    result = np.zeros(shape)
    for row in rows.groupBy("i").agg(*[F.sum(c) for c in names]).collect():
        result[row[0]] = row[1:]
    return result / fitted.n


def filtered(apply: Callable[[np.ndarray], np.ndarray], q: np.ndarray, vq: np.ndarray, low: float, high: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of V times q: at most 1 in size for eigenvalues from low to high, and steep above."""
    half, middle = (high - low) / 2, (high + low) / 2
    before, now = q, (vq - middle * q) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (apply(now) - middle * now) / half - before
    return now


def leading_eigenvectors(apply: Callable[[np.ndarray], np.ndarray], size: int, trace: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a covariance matrix V, and their unit eigenvectors; `apply` multiplies V by a thin matrix.

    The iteration carries three times k columns; the further they reach into the
    spectrum, the fewer passes it takes.
    """
    width = min(size, 3 * k)
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(size, width)))[0]
    best, tired, floor = np.inf, 0, np.inf
    while True:
        vq = apply(q)
        values, turn = np.linalg.eigh(q.T @ vq)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        error = np.linalg.norm(vq[:, :k] - q[:, :k] * values[:k], axis=0).max()
        tired = 0 if error < best / 2 else tired + 1
        best = min(best, error)
        if width == size or error <= CERTIFIED * values[0] or tired == _TIRED and error <= 1e-10 * values[0]:
            return values[:k], q[:, :k]
        # The unwanted eigenvalues lie below the smallest estimate, around the mean of what the trace leaves for them.
        high, rest = values[-1], (trace - values.sum()) / (size - width)
        floor = min(floor, high)
        high = max(high, 1e-6 * values[0])
        low = min(max(0.0, min(floor, 2 * rest - high)), high * (1 - 1e-6))
        steep = np.arccosh((2 * values[0] - high - low) / (high - low))
        degree = int(np.clip(_GROWTH / steep, 1, 20)) if steep else 1
        q = np.linalg.qr(filtered(apply, q, vq, low, high, degree))[0]


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 16) -> Whitening:
    """Fit on the distinct vectors; `vector` names a column of whole numbers, all of one length."""
    distinct = settle(vectors.select(F.col(vector).cast("array<long>").alias("v")).distinct())
    sums = (distinct.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x"), F.count("*")).orderBy("i").collect())
    if not sums:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    size = len(sums)
    fitted = Whitening(sums[0][2], np.array([row[1] for row in sums], np.int64), np.zeros((size, 0)), np.zeros(0), 0.0)
    centred = fitted.centred
    trace = float(_summed(distinct, fitted, lambda column: (centred(column) ** 2).sum(axis=0)[:, None], (size, 1)).sum())
    if not trace:
        return fitted

    def apply(q: np.ndarray) -> np.ndarray:
        def part(column: pa.Array) -> np.ndarray:
            x = centred(column)
            return x.T @ (x @ q)

        return _summed(distinct, fitted, part, q.shape)

    values, axes = leading_eigenvectors(apply, size, trace, min(components, size))
    real = values > 1e-12 * values[0]
    fitted = Whitening(fitted.n, fitted.sums, axes[:, real], values[real], trace)

    def products(column: pa.Array) -> np.ndarray:
        w = fitted.project(column)
        return w.T @ w

    k = int(real.sum())
    fitted.identity_error = float(np.abs(_summed(distinct, fitted, products, (k, k)) - np.eye(k)).max())
    return fitted


def whiten(rows: DataFrame, fitted: Whitening, vector: str = "embedding") -> DataFrame:
    """The rows with a column `whitened`: one number for each component, the largest variance first.

    Every vector must be as `usable` leaves them, of the length that was fitted.
    """
    rows = rows.drop("whitened")
    column = [name.lower() for name in rows.columns].index(vector.lower())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = fitted.project(batch.column(column))
            offsets = pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32())
            yield batch.append_column("whitened", pa.ListArray.from_arrays(offsets, pa.array(flat.ravel())))

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("whitened", ArrayType(DoubleType()))]))


def whitened_components(vectors: DataFrame, components: int = 16, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Fit on the table and whiten it: a row per vector and component.

    vec_id; component, from 1; n: distinct vectors; deviation: the exact squared
    distance from the mean, times n squared; whitened; explained: the component's
    share of all variance; identity_error: the largest entry by which the
    covariance of the whitened vectors differs from the identity.
    """
    rows = settle(usable(vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("embedding")), "embedding"))
    fitted = fit_whitening(rows, "embedding", components)
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums]).cast("array<long>")
    gaps = F.zip_with("embedding", sums, lambda x, s: x * F.lit(fitted.n).cast("long") - s)
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    return (whiten(rows, fitted).withColumn("deviation", F.aggregate(gaps, F.lit(0).cast("long"), lambda total, g: total + g * g))
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(explained, F.col("at") + 1).alias("explained"), F.lit(fitted.identity_error).alias("identity_error")))
