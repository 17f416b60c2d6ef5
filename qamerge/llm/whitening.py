"""Embedding whitening from an accurate singular value decomposition of the centred rows.

Tasks reduce their centred rows to small triangles by blockwise QR, and the
triangles merge in rounds until one R is left.  Its size is that of one vector
squared, whatever the number of rows.  R is brought to bidiagonal form, whose
singular values the differential qd algorithm finds to high relative accuracy;
twisted factorisations give their directions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.session import shared_dir, table_path

SCALE, OFFSET = 64, 1_000_000
FAN_IN = 32  # triangles merged by one task
EPS = float(np.finfo(float).eps)


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction of a square matrix: (diagonal, superdiagonal, v) with r = u @ bidiagonal @ v.T."""
    a, n = np.array(r, float), len(r)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += math.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(w)
        return w / size if size else w

    for k in range(n):
        w = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < n - 2:
            w = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform with a shift: the new q and e, and the values d on the way."""
    new_q, new_e, d, seen = [], [], q[0] - shift, []
    for ek, following in zip(e, q[1:], strict=True):
        seen.append(d)
        pivot = d + ek
        ratio = following / pivot if pivot else 0.0
        new_q.append(pivot)
        new_e.append(ek * ratio)
        d = d * ratio - shift if pivot else following - shift
    return [*new_q, d], new_e, [*seen, d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first, by the dqds algorithm.

    A transform without shift gives the diagonal of the inverse, whose trace
    bounds the least value from below; the next transform takes that bound as
    its shift, which converges quadratically and never goes too far.
    """
    found, open_blocks = [], [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while open_blocks:
        q, e, shifted = open_blocks.pop()
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS**2 * (shifted + min(q[k], q[k + 1]))
                        or e[k] < 1e-300), None)
            if cut is not None:
                open_blocks.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            q, e, d = _qd_step(q, e, 0.0)
            shift = (1 - 8 * EPS * len(d)) / sum(1 / x for x in d) if min(d) > 0 else 0.0
            moved = _qd_step(q, e, shift)
            if shift > 0 and min(moved[2]) >= 0:
                (q, e, _), shifted = moved, shifted + shift
        found.append(q[0] + shifted)
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The unit eigenvector of B'B for an eigenvalue, B being upper bidiagonal with a non-zero diagonal.

    B'B - value is factorised from the top and from the bottom; the vector is
    read off where the two meet with the smallest pivot.
    """
    n, tiny = len(diagonal), EPS * EPS * value
    pivots, lower = diagonal**2, above / diagonal[:-1]
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.full(n, -value), np.full(n, pivots[-1] - value)
    for i in range(n - 1):
        down[i] = pivots[i] * lower[i] / (s[i] + pivots[i] or tiny)
        s[i + 1] = down[i] * lower[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        ratio = pivots[i] / (pivots[i] * lower[i] ** 2 + p[i + 1] or tiny)
        up[i] = lower[i] * ratio
        p[i] = p[i + 1] * ratio - value
    z = np.zeros(n)
    twist = int(np.argmin(np.abs(s + p + value)))
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def principal_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix above rounding error, and up to ``most`` right singular vectors.

    Values that nearly agree get orthogonal vectors by inverse iteration, as
    twisted factorisations may return nearly the same one for each.
    """
    diagonal, above, v = bidiagonalise(r)
    values = squared_singular_values(diagonal, above)
    values = values[values > (len(r) * EPS) ** 2 * values[0]]
    wanted = min(most, len(values))
    if not wanted:
        return values, np.zeros((len(r), 0))
    least = EPS * math.sqrt(values[0])
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)
    b = np.diag(diagonal) + np.diag(above, 1)
    vectors, rng = np.zeros((len(r), wanted)), np.random.default_rng(1)
    start = 0
    for j in range(wanted):
        if values[start] - values[j] > 1e-3 * (j - start) * values[j]:
            start = j
        z = twisted_vector(diagonal, above, values[j]) if start == j else rng.normal(size=len(r))
        near = vectors[:, start:j]
        for _ in range(4 if start < j else 0):
            z = np.linalg.solve(b.T @ b - (values[j] + 8 * EPS * values[0]) * np.eye(len(r)), z - near @ (near.T @ z))
            z /= np.linalg.norm(z)
        for _ in range(2):
            z = z - near @ (near.T @ z)
        vectors[:, j] = z / np.linalg.norm(z)
    directions = v @ vectors
    return values, directions * np.sign(directions[np.argmax(np.abs(directions), axis=0), np.arange(wanted)])


def _matrix(batch: pa.RecordBatch, d: int) -> Iterator[np.ndarray]:
    """The integer vectors of a batch, some million entries at a time."""
    rows = max(2 * d, (1 << 22) // d)
    for start in range(0, batch.num_rows, rows):
        yield batch["x"].slice(start, rows).flatten().to_numpy().reshape(-1, d)


def _triangle(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R of the QR decomposition of all centred rows."""
    d = len(sums)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, d))
        for batch in batches:
            for x in _matrix(batch, d):
                r = np.linalg.qr(np.vstack([r, (n * x - sums) / n]), "r")
        yield pa.RecordBatch.from_pydict({"r": [r.tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, d))
        for batch in batches:
            for other in batch["r"]:
                r = np.linalg.qr(np.vstack([r, np.frombuffer(other.as_py()).reshape(-1, d)]), "r")
        yield pa.RecordBatch.from_pydict({"r": [r.tobytes()]})

    left = fit.rdd.getNumPartitions()
    triangles = fit.mapInArrow(reduce_rows, "r binary").checkpoint()
    while left > 1:
        left = math.ceil(left / FAN_IN)
        triangles = triangles.repartition(left).mapInArrow(merge, "r binary").checkpoint()
    r = np.zeros((d, d))
    found = np.frombuffer(triangles.first()["r"]).reshape(-1, d)
    r[:len(found)] = found
    return r


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Principal components with unit variance: one row per vector and component.

    ``vectors`` has (vec_id, embedding); more columns are ignored.  Entries are
    rounded down to 1/64.  The components are those of the distinct rounded
    vectors, so copies don't weigh more.  Left out are vectors that are null or
    hold null or non-finite entries, those of another length than most (of
    equally common lengths the longest counts), and components without
    variance; an empty result is possible.  ``n`` counts the distinct vectors,
    ``deviation`` is n² times the squared distance from their mean in units of
    1/64 (null beyond 64 bits), ``explained`` the component's share of the
    variance, and ``identity_error`` how far the whitened covariance, measured
    on the data, is from the identity.
    """
    shared_dir(vectors.sparkSession)
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = (vectors.select("vec_id", "embedding").where(usable & (F.size("embedding") > 0))
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + OFFSET).alias("x")))
    length = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    result = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if length is None:
        return vectors.sparkSession.createDataFrame([], result)
    d = length["d"]
    rows = rows.where(F.size("x") == d)
    fit = rows.select("x").distinct().checkpoint()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(d, np.int64)
        for batch in batches:
            for x in _matrix(batch, d):
                total += x.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"at": np.arange(d), "total": total})

    n = fit.count()
    sums = np.array([r["total"] for r in fit.mapInArrow(add_up, "at long, total long").groupBy("at")
                     .agg(F.sum("total").alias("total")).orderBy("at").collect()])
    values, directions = principal_directions(_triangle(fit, n, sums), components)
    k = directions.shape[1]
    weights = directions / np.sqrt(values[:k] / n)
    explained = values[:k] / values.sum() if k else values

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            for x in _matrix(batch, d):
                z = (n * x - sums) / n @ weights
                total += z.T @ z
        yield pa.RecordBatch.from_pydict({"at": np.arange(k * k), "total": total.ravel()})

    covariance = np.array([r["total"] for r in fit.mapInArrow(products, "at long, total double").groupBy("at")
                           .agg(F.sum("total").alias("total")).orderBy("at").collect()]).reshape(k, k) / n
    error = float(np.abs(covariance - np.eye(k)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for x in _matrix(batch, d):
                away = n * x - sums
                size = (away * away).sum(axis=1)
                fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63
                ids = batch["vec_id"].slice(start, len(x)).take(pa.array(np.repeat(np.arange(len(x)), k)))
                start += len(x)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids, "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(x) * k, n), "deviation": pa.array(np.repeat(size, k), mask=~np.repeat(fits, k)),
                    "whitened": (away / n @ weights).ravel(), "explained": np.tile(explained, len(x)),
                    "identity_error": np.full(len(x) * k, error)})

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(project, result)


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings to their first 16 components."""
    return whiten(spark.read.parquet(table_path(folder, "embeddings")))
