"""Nearest neighbours by inner product, from one bit per dimension and an error bound.

Vectors are turned by one random rotation and kept as the signs of their
components with two numbers for correction. That estimates any inner product,
with a bound on the error that holds for nearly all pairs; only vectors which may
still be among the nearest by that bound are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

#: Standard deviations that an estimate may be off before a near vector is missed.
CERTAINTY = 3.0
_LEVELS = 6  # bits of a query's components
_ROWS = 64  # queries compared at a time


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random rotation (or reflection) of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signs of the rotated vectors in 64-bit words, their norms, and how far the signs point their way."""
    n, size = vectors.shape
    norm = np.linalg.norm(vectors, axis=1)
    turned = (vectors / norm[:, None]) @ rotation(size)
    bits = np.packbits(turned > 0, axis=1, bitorder="little")
    words = np.zeros((n, -(-size // 64) * 8), np.uint8)
    words[:, : bits.shape[1]] = bits
    return words.view(np.uint64), norm, np.abs(turned).sum(axis=1) / np.sqrt(size)


def estimate(queries: np.ndarray, turn: np.ndarray, codes: np.ndarray, norms: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of queries and vectors coded under the rotation ``turn``, and the error to allow for."""
    size = queries.shape[1]
    length = np.linalg.norm(queries, axis=1)
    turned = (queries / length[:, None]) @ turn
    low = turned.min(axis=1)
    step = np.maximum((turned.max(axis=1) - low) / (2**_LEVELS - 1), 1e-12)
    levels = np.rint((turned - low[:, None]) / step[:, None]).astype(np.uint8)
    hits = np.zeros((len(queries), len(codes)), np.uint32)
    for level in range(_LEVELS):  # the sum of a query's levels where a vector's bit is set
        plane = np.zeros((len(queries), codes.shape[1] * 8), np.uint8)
        packed = np.packbits(levels >> level & 1, axis=1, bitorder="little")
        plane[:, : packed.shape[1]] = packed
        for w, word in enumerate(plane.view(np.uint64).T):
            hits += np.bitwise_count(word[:, None] & codes[None, :, w]) * np.uint32(1 << level)
    ones = np.bitwise_count(codes).sum(axis=1)
    total = levels.sum(axis=1) * step + low * size
    along = (2 * (hits * step[:, None] + low[:, None] * ones) - total[:, None]) / np.sqrt(size)
    scale = length[:, None] * norms / fit
    error = CERTAINTY * (np.sqrt(np.maximum(1 - fit**2, 0) / max(size - 1, 1)) + step[:, None] / np.sqrt(12))
    return along * scale, error * scale


def _largest(scores: np.ndarray, count: int) -> np.ndarray | float:
    """The ``count``-th largest score of each row; minus infinity where rows aren't longer than that."""
    return np.partition(scores, -count, axis=1)[:, -count, None] if scores.shape[1] > count else -np.inf


def _candidates(guess: np.ndarray, error: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
    """Which pairs with an ``other`` vector may be among a query's ``count`` nearest by their estimates."""
    sure = _largest(np.where(other, guess - error, -np.inf), count)
    return other & (guess + error >= sure)


def finalists(queries: np.ndarray, vectors: np.ndarray, norms: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
    """Which of the ``near`` pairs may have one of a query's ``count`` largest inner products.

    The order of additions in a matrix product isn't fixed, so pairs within its
    rounding error of the last place stay in.
    """
    score = np.where(near, queries @ vectors.T, -np.inf)
    rounding = 2 * queries.shape[1] * np.finfo(float).eps * norms.max(initial=0) * np.linalg.norm(queries, axis=1)
    return near & ~(score < _largest(score, count) - rounding[:, None])


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64, copy=False)


def _nearest_in(count: int):
    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """The ``count`` nearest of one block of vectors to each query of a block."""
        found: list[tuple] = []
        if queries.num_rows and vectors.num_rows:
            known, ids, rows = _numbers(vectors["embedding"]), vectors["vec_id"].to_numpy(), vectors["row"].to_numpy()
            codes = np.frombuffer(b"".join(vectors["code"].to_pylist()), np.uint64).reshape(len(ids), -1)
            norms, fit = vectors["norm"].to_numpy(), vectors["fit"].to_numpy()
            asked, names, own = _numbers(queries["embedding"]), queries["vec_id"].to_numpy(), queries["row"].to_numpy()
            turn = rotation(known.shape[1])
            for at in range(0, len(asked), _ROWS):
                some = asked[at : at + _ROWS]
                near = _candidates(*estimate(some, turn, codes, norms, fit), rows != own[at : at + _ROWS, None], count)
                used = np.flatnonzero(near.any(axis=0))
                for i, last in enumerate(finalists(some, known[used], norms[used], near[:, used], count), at):
                    left = used[last]
                    score = (known[left] * asked[i]).sum(axis=1)
                    best = np.lexsort((ids[left], -score))[:count]
                    found += [(own[i], names[i], ids[left[b]], score[b]) for b in best]
        cols = list(zip(*found, strict=True)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(cols, (pa.int64(), pa.int64(), pa.int64(), pa.float64()), strict=True)], ["row", "query_id", "vec_id", "score"])

    return compare


def index_vectors(vectors: DataFrame) -> DataFrame:
    """The index: every usable vector of ``vec_id, embedding`` with its ``code``, ``norm``, ``fit`` and a ``row`` number.

    NULL and zero vectors and those with a NULL or non-finite component are left out.
    """

    def number(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    )

    def add_codes(batches):
        for batch in batches:
            size = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            for dims in np.unique(size):
                part = batch.filter(pa.array(size == dims))
                codes, norm, fit = encode(_numbers(pa.chunked_array([part.column("embedding")])))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(norm), pa.array(fit)], ["vec_id", "embedding", "code", "norm", "fit"])

    coded = usable.mapInArrow(add_codes, "vec_id long, embedding array<double>, code binary, norm double, fit double")
    return materialize(coded.withColumn("row", F.monotonically_increasing_id()).withColumn("dims", F.size("embedding")), "vector-codes")


def nearest_neighbours(vectors: DataFrame, asked: Column, count: int = 20, block: int = 16_384) -> DataFrame:
    """For each row where ``asked`` holds, the ``count`` other rows with the largest inner product.

    Returns ``query_id, rank, vec_id, score``; equal scores go by ``vec_id``.
    The queries meet all vectors (of as many dimensions) block by block, each
    pair of blocks in a task of its own. Rows that repeat a vector or an id are
    candidates each, and queries each. Unusable vectors take no part (see
    ``index_vectors``); an empty table gives no rows.
    """
    index = index_vectors(vectors)
    queries = index.where(asked)
    blocks = [max(1, -(-x.count() // block)) for x in (queries, index)]
    own = [F.pmod(F.xxhash64("row"), F.lit(n)).cast("int") for n in blocks]
    each = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    left = queries.select("dims", own[0].alias("q"), each[1].alias("v"), "row", "vec_id", "embedding")
    right = index.select("dims", each[0].alias("q"), own[1].alias("v"), "row", "vec_id", "embedding", "code", "norm", "fit")
    keys = ["dims", "q", "v"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_nearest_in(count), "row long, query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
