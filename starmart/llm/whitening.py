"""Whitened embeddings: principal components by Jacobi-Davidson iteration, each scaled to unit variance.

The covariance matrix is never built. Spark centres the vectors and multiplies
them with a few directions at a time; what comes back is as large as those
directions. Around that product, corrections to all components that aren't exact
yet are found together, by a few steps of MINRES each, and join the search space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

#: Vector components in one stored file, read by one task.
FILE_VALUES = 1 << 24
_INNER_STEPS = 4
_MOST_ROUNDS = 200
_EPS = float(np.finfo(np.float64).eps)


def _outside(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the columns of ``basis``."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        size = np.linalg.norm(block, axis=0)
        block = block[:, size > _EPS * 1000] / size[size > _EPS * 1000]
    if not block.shape[1] or basis.shape[0] == basis.shape[1]:
        return block[:, :0]
    left, size, _ = np.linalg.svd(block, full_matrices=False)
    left = left[:, size > 1e-8][:, : basis.shape[0] - basis.shape[1]]
    left = left - basis @ (basis.T @ left)
    return np.linalg.qr(left)[0]


def _minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system for each column, by the same few steps."""
    tiny = np.finfo(np.float64).tiny
    beta = np.linalg.norm(right, axis=0)
    v, v_old = right / np.maximum(beta, tiny), np.zeros_like(right)
    w, w_old, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    eta, cos, cos_old, sin, sin_old = beta.copy(), np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for step in range(steps):
        u = apply(v)
        alpha = (v * u).sum(axis=0)
        u = u - alpha * v - (beta if step else 0) * v_old
        onward = np.linalg.norm(u, axis=0)
        delta = cos * alpha - (cos_old * sin * beta if step else 0)
        turn = np.maximum(np.hypot(delta, onward), tiny)
        second = sin * alpha + (cos_old * cos * beta if step else 0)
        third = sin_old * beta if step else 0
        w, w_old = (v - third * w_old - second * w) / turn, w
        cos_old, sin_old = cos, sin
        cos, sin = delta / turn, onward / turn
        x += cos * eta * w
        eta = -sin * eta
        v, v_old, beta = u / np.maximum(onward, tiny), v, onward
    return x


def top_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix with a block of columns. A pair is locked
    once its residual is at the rounding error of the matrix; the search goes on
    until all are.
    """
    count = min(count, size)
    room = min(size, 3 * count + 8)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(size, count + 8))))[0]
    images = product(basis)
    for _ in range(_MOST_ROUNDS):
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        found, known = basis[:, :count], values[:count]
        residual = images[:, :count] - found * known
        open_ = np.linalg.norm(residual, axis=0) > 8 * size * _EPS * max(abs(values[0]), np.finfo(np.float64).tiny)
        if not open_.any():
            return known, found / np.linalg.norm(found, axis=0)

        def corrected(block: np.ndarray, found=found, shift=known[open_]) -> np.ndarray:
            out = product(block) - shift * block
            return out - found @ (found.T @ out)

        start = residual[:, open_] - found @ (found.T @ residual[:, open_])
        more = _minres(corrected, -start, _INNER_STEPS)
        if basis.shape[1] + more.shape[1] > room < size:
            basis, images = basis[:, : count + 8], images[:, : count + 8]
        new = _outside(more, basis)
        if not new.shape[1]:
            new = _outside(np.random.default_rng(seed + basis.shape[1]).standard_normal((size, count)), basis)
        if not new.shape[1]:  # nothing is left outside: the pairs are as exact as the products
            return known, found / np.linalg.norm(found, axis=0)
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    raise ArithmeticError(f"no exact components after {_MOST_ROUNDS} rounds")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class CentredVectors:
    """Whole-number vectors ``x`` (of ``size`` components) with their count and exact sums; all products run in Spark."""

    def __init__(self, rows: DataFrame, size: int):
        self.rows, self.size = rows, size
        sums = rows.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast("decimal(28,0)")).alias("total")).collect()
        self.sums = [int(total) for _, total in sorted((r["at"], r["total"]) for r in sums)]
        self.count = rows.count()

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows minus the mean; what is subtracted are whole numbers, so nothing is lost to their common size."""
        whole = [s // self.count for s in self.sums]
        part = [(s - w * self.count) / self.count for s, w in zip(self.sums, whole, strict=True)]
        return (x - np.array(whole, np.int64)).astype(np.float64) - np.array(part)

    def added(self, of_rows: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
        """The sum over all batches of rows (centred) of what ``of_rows`` makes of each."""
        centred = self.centred

        def part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                if batch.num_rows:
                    total += of_rows(centred(_matrix(batch.column("x"))))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

        sums = self.rows.select("x").mapInArrow(part, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
        out = np.zeros(shape).ravel()
        for r in sums.collect():  # as many rows as the block of directions has numbers
            out[r["at"]] = r["value"]
        return out.reshape(shape)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "rows"}


def whiten(vectors: DataFrame, count: int = 32) -> DataFrame:
    """Each vector's first ``count`` principal components, scaled so that over all rows they have the identity as covariance.

    ``vectors`` has ``vec_id, x``: arrays of whole numbers. Returns, for each
    row and ``component`` (from 1, by falling variance), ``vec_id, n,
    deviation, whitened, explained, identity_error``: the number of rows, the
    exact squared distance of ``n * x`` from the sum of all rows, the scaled
    component, the share of all variance that it explains, and the largest
    entry by which the covariance of the scaled components misses the identity.

    Rows with a NULL vector or entry take no part, nor do those of another
    length than most rows (of equally frequent lengths the larger counts).
    Repeated rows count each. Directions without variance can't be scaled and
    are left out, so equal rows give no result, and neither does an empty table.
    """
    usable = vectors.select("vec_id", F.col("x").cast("array<long>").alias("x")).where(F.forall("x", lambda c: c.isNotNull()) & (F.size("x") > 0))
    values = usable.agg(F.coalesce(F.sum(F.size("x")), F.lit(0))).first()[0]
    # every product reads all rows again: few files of equal size keep that cheap
    files = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-values // FILE_VALUES))
    rows = materialize(usable.repartition(files), "vectors")
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    name_type = rows.schema["vec_id"].dataType.simpleString()
    returned = f"vec_id {name_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], returned)
    rows = rows.where(F.size("x") == sizes["size"])
    data = CentredVectors(rows, sizes["size"])
    n, size = data.count, data.size

    values, directions = top_eigenpairs(lambda block: data.added(lambda c: c.T @ (c @ block), block.shape) / n, size, count)
    trace = float(data.added(lambda c: (c**2).sum(keepdims=True).reshape(1, 1), (1, 1))[0, 0]) / n
    real = values > size * _EPS * 8 * max(trace, 0)
    values, scaled = values[real], directions[:, real] / np.sqrt(values[real])
    k = len(values)
    if not k:
        return vectors.sparkSession.createDataFrame([], returned)

    def moments(c: np.ndarray) -> np.ndarray:
        y = c @ scaled
        return np.vstack([y.T @ y, y.sum(axis=0)])

    total = data.added(moments, (k + 1, k)) / n
    error = float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())
    explained, sums = values / trace, data.sums

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                x = _matrix(batch.column("x"))
                m = len(x)
                each = pa.array(np.repeat(np.arange(m), k))
                columns = [
                    batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, n)),
                    _deviations(x, n, sums).take(each), pa.array((data.centred(x) @ scaled).ravel()), pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, returned)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Sum over components of ``(n * x - sum)**2``, exact at any size."""
    reach = max(max(abs(n * int(a) - s), abs(n * int(b) - s)) for a, b, s in zip(x.min(axis=0), x.max(axis=0), sums, strict=True))
    kind = np.int64 if reach**2 * len(sums) < 1 << 62 and max(map(abs, sums)) < 1 << 62 else object
    apart = x.astype(kind) * n - np.array(sums, kind)
    total = (apart * apart).sum(axis=1)
    return pa.array(total).cast(pa.decimal128(38, 0)) if kind is np.int64 else pa.array([Decimal(t) for t in total], pa.decimal128(38, 0))
