"""Whitening of embeddings by block Golub-Kahan-Lanczos bidiagonalisation.

With the distinct, centred vectors as the rows of X, each step multiplies a block of directions V by X
and the result U by the transpose of X. Both products run as passes over the rows in Spark. Every new
block is made orthogonal to all before it, so the projection of X is a small block bidiagonal matrix on
Spark's driver, whose singular vectors and values give the components and their deviations.

A column of U is as long as the table, so it is never stored: as X times a short column W, each task
computes its part anew. A block has as many columns as components are wanted, which takes few passes over
the rows and finds components of equal deviation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.vectors import finite_vector
from fieldops.session import new_run_dir

COMPONENTS = 16
# Entries become whole steps of 1/SCALE above the level -LEVEL/SCALE, so that means and deviations are exact.
SCALE, LEVEL = 64, 1_000_000
# Singular directions count as found when what they leave unexplained is below this share of the largest.
TOLERANCE = 1e-13
_LARGEST = 2.0**52


@dataclass
class Whitening:
    """A fitted whitening: ``components`` are columns, ``deviations`` the standard deviations along them."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float


def _grid(vector: pa.Scalar) -> np.ndarray | None:
    x = finite_vector(vector)
    x = None if x is None else np.floor(SCALE * x)
    return None if x is None or np.abs(x).max() > _LARGEST else x.astype("i8") + LEVEL


def on_grid(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of the usable rows of ``vectors`` (vec_id, embedding): x has 64-bit integers as bytes."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, x.tobytes()) for k, v in enumerate(batch["embedding"]) if (x := _grid(v)) is not None]
            yield pa.record_batch({"vec_id": batch["vec_id"].take(pa.array([k for k, _ in rows], "i4")),
                                   "x": pa.array([x for _, x in rows], "binary")})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(convert, f"vec_id {kind}, x binary")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["x"].to_pylist()), "i8").reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of an array that ``of`` gives for a matrix of some of them."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"place": np.arange(total.size, dtype="i4"), "value": total.ravel()})

    found = rows.mapInArrow(parts, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(found)])


def _orthonormal(columns: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """A matrix M for which ``columns @ M`` is orthonormal, given their inner products; dependent ones go."""
    size, turn = np.linalg.eigh((gram + gram.T) / 2)
    kept = size > max(size.max(initial=0), 0) * columns.shape[0] * 1e-15
    return turn[:, kept] / np.sqrt(size[kept])


def _new_directions(found: np.ndarray, wanted: np.ndarray, scale: float) -> np.ndarray:
    """The directions of ``wanted`` that are orthogonal to all columns of ``found``, as an orthonormal block."""
    for _ in range(2):
        wanted = wanted - found @ (found.T @ wanted)
    left, size, _ = np.linalg.svd(wanted, full_matrices=False)
    left = left[:, size > scale * 1e-14][:, :found.shape[0] - found.shape[1]]
    return np.linalg.qr(left - found @ (found.T @ left))[0]


def fit_whitening(x: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from the rows of ``x``, each vector (column ``x``, of one length) counting once.

    Components without any deviation are left out; an empty table gives None.
    """
    spark, path = x.sparkSession, new_run_dir(x.sparkSession, "whitening")
    x.select("x").distinct().write.parquet(f"{path}/distinct")
    rows = spark.read.parquet(f"{path}/distinct")
    head = _summed(rows, lambda m: np.append(m.sum(0), len(m)), "long")
    if not head.size:
        return None
    n, sums = int(head[-1]), head[:-1]
    d = sums.size

    def centred(m: np.ndarray) -> np.ndarray:
        return (n * m - sums) / n

    def forward(v: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The inner products of X v with X w and with itself."""
        def of(m: np.ndarray) -> np.ndarray:
            c = centred(m)
            y = c @ v
            return np.vstack([(c @ w).T @ y, y.T @ y])
        out = _summed(rows, of, "double").reshape(-1, v.shape[1])
        return out[:w.shape[1]], out[w.shape[1]:]

    def backward(u: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The transpose of X times X u, and the inner products of X u with X w and with itself."""
        def of(m: np.ndarray) -> np.ndarray:
            c = centred(m)
            y = c @ u
            return np.vstack([c.T @ y, (c @ w).T @ y, y.T @ y])
        out = _summed(rows, of, "double").reshape(-1, u.shape[1])
        return out[:d], out[d:-u.shape[1]], out[-u.shape[1]:]

    start = np.random.default_rng(1)
    v = np.linalg.qr(start.normal(size=(d, min(components, d))))[0]
    right, w, back = np.empty((d, 0)), np.empty((d, 0)), np.empty((d, 0))
    values, turn, scale = np.empty(0), np.empty((0, 0)), 0.0
    while v.shape[1]:
        along, own = forward(v, w)
        right = np.hstack([right, v])
        scale = max(scale, float(np.sqrt(own.trace())))
        u = (v - w @ along) @ _orthonormal(v, own - along.T @ along) if own.trace() > (scale * 1e-14) ** 2 else v[:, :0]
        if u.shape[1]:
            product, along, own = backward(u, w)
            fix = _orthonormal(u, own - along.T @ along)
            w, back = np.hstack([w, (u - w @ along) @ fix]), np.hstack([back, (product - back @ along) @ fix])
        left, values, turned = np.linalg.svd(back.T @ right, full_matrices=False)
        turn = turned.T
        rest = back - right @ (right.T @ back)
        missing = np.linalg.norm(rest @ left[:, :components], axis=0)
        if right.shape[1] >= d or (values.size >= components and missing.max() <= TOLERANCE * values[0]):
            break
        v = _new_directions(right, rest[:, -u.shape[1]:] if u.shape[1] else rest[:, :0], scale)
        if not v.shape[1]:
            v = _new_directions(right, start.normal(size=(d, min(components, d))), 1.0)
    kept = np.flatnonzero(values[:components] > scale * 1e-12)
    found = right @ turn[:, kept]
    deviations = values[kept] / np.sqrt(n)
    check = _summed(rows, lambda m: np.append(((y := centred(m) @ found / deviations).T @ y).ravel(), np.square(centred(m)).sum()), "double")
    error = np.abs(check[:-1].reshape(kept.size, kept.size) / n - np.eye(kept.size)).max(initial=0.0)
    return Whitening(n, sums, found, deviations, deviations**2 * n / check[-1] if kept.size else deviations, float(error))


def _exact_deviations(m: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    apart = n * m - sums
    if apart.size and float(np.abs(apart).max()) ** 2 * apart.shape[1] >= 2.0**63:
        apart = apart.astype(object)
    return [int(total) for total in (apart * apart).sum(1)]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """(vec_id, deviation, whitened) of each usable row of ``vectors`` (vec_id, embedding), and the whitening.

    ``whitened`` has one number for each component, in falling order of deviation; their covariance over the
    distinct vectors is the identity. ``deviation`` is the exact sum of (n * x - sum of x) squared over the
    dimensions. Vectors that are null or empty, hold null, non-finite or huge entries, or have another length
    than most (of equally frequent lengths, the shortest counts) have no row. Repeated rows count once for the
    fit and each get a result. If all vectors are equal, ``whitened`` is empty. Other columns are left out.
    """
    x = on_grid(vectors)
    lengths = x.groupBy(F.length("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    x = x.where(F.length("x") == (lengths.length if lengths else 0))
    model = fit_whitening(x, components)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and model:
                m = _matrix(batch)
                out = (model.n * m - model.sums) / model.n @ model.components / model.deviations
                yield pa.record_batch({"vec_id": batch["vec_id"], "whitened": pa.array(list(out), pa.list_(pa.float64())),
                                       "deviation": pa.array(_exact_deviations(m, model.n, model.sums), pa.decimal128(38, 0))})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return x.mapInArrow(apply, f"vec_id {kind}, whitened array<double>, deviation decimal(38,0)"), model
