"""Whitening of vectors: their main components, scaled to unit variance.

The covariance is summed over all executors, from vectors centred beforehand.
Its eigenvectors are first found in single precision, which is cheap, and then
corrected in double precision by Ogita and Aishima's iteration, which consists
of matrix products and doubles the correct digits each time.  Eigenvalues too
close for that are told apart by solving the small problem that their own
vectors span.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.llm.stored import stored

LARGEST = 2**31  # of an entry of a quantised vector, before its shift
EXACT = 2.0**62


def quantised(vector: Column, scale: int, shift: int = 0) -> Column:
    """Each entry c as the whole number floor(scale * c) + shift.

    Null for vectors that are null or hold null or non-finite entries.  Entries
    beyond ``LARGEST`` either way are cut to it.
    """
    entries = F.transform(vector, lambda c: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), c.cast("double") * scale))) + shift)
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, entries)


def symmetric_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as columns, in double precision."""
    size = np.abs(matrix).max(initial=0.0) or 1.0
    a, one = matrix / size, np.eye(len(matrix))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(12):
        x = x[:, np.argsort(np.einsum("ij,ij->j", x, a @ x))]
        values, products, skew, near = _state(a, x, one)
        edges = np.flatnonzero(np.diff(values) > near) + 1
        clusters = [(i, j) for i, j in zip([0, *edges], [*edges, len(x)], strict=True) if j - i > 1]
        for i, j in clusters:
            basis = np.linalg.qr(x[:, i:j])[0]
            x[:, i:j] = basis @ np.linalg.eigh(basis.T @ a @ basis)[1]
        if clusters:
            values, products, skew, near = _state(a, x, one)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        change = np.where(apart, (products + values[None, :] * skew) / np.where(apart, gaps, 1.0), skew / 2)
        # Both halves must add up to the skew; taking one from the other keeps the columns orthogonal at narrow gaps.
        change = np.triu(change) + np.triu(skew - change, 1).T
        x = x + x @ change
        if np.abs(change).max(initial=0.0) < 1e-15 * len(x):
            break
    x = x / np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x) * size
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _state(a: np.ndarray, x: np.ndarray, one: np.ndarray):
    """Eigenvalues of the columns of x, xᵀax, how far x is from orthogonal, and the least gap that this can tell apart."""
    skew, products = one - x.T @ x, x.T @ a @ x
    values = np.diag(products) / (1 - np.diag(skew))
    near = 2 * (np.linalg.norm(products - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(skew))
    return values, products, skew, near


@dataclass
class Whitening:
    """A fitted whitening; vectors are whole numbers."""

    count: int  # vectors fitted on
    sums: np.ndarray  # of each dimension, less count * origin
    origin: np.ndarray
    axes: np.ndarray  # a column for each component, scaled to unit variance
    explained: np.ndarray  # share of the variance by component
    identity_error: float = 0.0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin - self.sums / self.count) @ self.axes

    def deviation(self, vectors: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (count * x - sum)², exactly; None if it doesn't fit in 64 bits."""
        apart = self.count * (vectors - self.origin) - self.sums
        size = (apart.astype(np.float64) ** 2).sum(axis=1)
        exact = np.where(size < EXACT, (apart * apart).sum(axis=1), 0).tolist()
        for row in np.flatnonzero(size >= EXACT):
            total = sum(int(c) ** 2 for c in apart[row])
            exact[row] = total if total < 2**63 else None
        return exact

    def column(self, vector: Column) -> Column:
        """struct(deviation, whitened) of each vector, whitened being an array by component."""

        @F.arrow_udf("deviation long, whitened array<double>")
        def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                vectors = _matrix(batch, len(self.origin))
                borders = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * self.axes.shape[1])
                values = pa.ListArray.from_arrays(borders, pa.array(self.project(vectors).ravel()))
                yield pa.StructArray.from_arrays([pa.array(self.deviation(vectors), pa.int64()), values], ["deviation", "whitened"])

        return whiten(vector)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def total(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of the flat arrays that ``part`` gives for blocks of rows; ``kind`` is their SQL type.

    Every task sends one array; they are added up by Spark.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(part(_matrix(batch.column(0), size)) for batch in batches if batch.num_rows)
        if isinstance(found, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["i", "value"])

    rows = vectors.mapInArrow(sums, f"i long, value {kind}").groupBy("i").agg(F.sum("value").alias("value")).toPandas()
    return rows.sort_values("i")["value"].to_numpy()


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn the whitening of a frame's only column, arrays of whole numbers of one length.

    Each distinct vector counts once.  None without any vector.  A component
    without variance is whitened to 0 and left out of ``identity_error``.  The
    driver holds a few matrices as wide as the vectors.
    """
    vectors = stored(vectors.distinct(), "whitening")
    first = vectors.first()
    if first is None:
        return None
    size, count = len(first[0]), vectors.count()
    origin = np.array(first[0], dtype=np.int64)
    sums = total(vectors, size, lambda x: (x - origin).sum(axis=0), "long")
    middle = np.floor_divide(sums, count)  # a whole number near the mean keeps differences small
    model = Whitening(count, sums - count * middle, origin + middle, np.eye(size), np.zeros(size))

    def products(x: np.ndarray) -> np.ndarray:
        centred = model.project(x)
        return (centred.T @ centred).ravel()

    covariance = total(vectors, size, products, "double").reshape(size, size) / count
    values, axes = symmetric_eigen((covariance + covariance.T) / 2)
    variance = float(np.trace(covariance))
    real = values > variance * size * np.finfo(np.float64).eps
    scales = np.where(real, 1 / np.sqrt(np.where(real, values, 1.0)), 0.0)
    model.axes, model.explained = (axes * scales)[:, :components], np.where(real, values / (variance or 1.0), 0.0)[:components]
    if size and real.any():
        width = model.axes.shape[1]
        whitened = total(vectors, size, products, "double").reshape(width, width) / count
        model.identity_error = float(np.abs(whitened - np.diag(real[:width].astype(float))).max())
    return model


def whiten(rows: DataFrame, vector: str, components: int = 16) -> DataFrame:
    """The rows without their vectors, once for each component, numbered from 1 by falling variance.

    Adds component, n (distinct vectors), deviation (the exact sum of (n*x - sum)²
    over dimensions, null beyond 64 bits), whitened, explained (share of the
    variance) and identity_error (largest difference between the covariance of
    the result and the identity), in place of columns of these names.  Rows take
    part if their vector isn't null and has the commonest length (the greater
    one, if two are as common), which must not be 0.
    """
    added = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    others = [c for c in rows.columns if c not in (vector, *added)]
    sizes = rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    used = rows.where(F.size(vector) == (common["size"] if common else -1))
    model = fit(used.select(vector), components)
    if model is None:
        model = Whitening(0, np.zeros(1), np.zeros(1), np.zeros((1, 0)), np.zeros(0))
    found = used.select(*others, model.column(F.col(vector)).alias("_found"))
    spread = found.select(*others, "_found.deviation", F.posexplode("_found.whitened").alias("_place", "whitened"))
    return spread.select(
        *others,
        (F.col("_place") + 1).cast("int").alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist() or [0.0]), F.col("_place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
