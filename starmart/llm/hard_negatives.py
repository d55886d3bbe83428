"""Hard negatives: rows of another label that score nearly as high as an anchor's nearest rows of its own.

Vectors are whole numbers, stored dimension by dimension in blocks of rows. An
anchor reads a block's dimensions from its own largest component down. What the
dimensions still unread can add to a score lies between bounds known from each
one's least and greatest value, so most rows drop out early; those left at the
end have exact scores.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

#: Components in one block of rows (8 bytes each while a task compares them).
BLOCK_VALUES = 1 << 22
#: Dimensions read between two looks at the bounds.
_STEP = 8
_NEAREST = "row long, vec_id long, score long"
_NEGATIVE = "row long, place int, vec_id long, score long"


class VerticalBlock:
    """Rows of one block: ids, labels and the components of each dimension, with its least and greatest."""

    def __init__(self, table: pa.Table):
        self.row, self.vec_id, self.label = (np.frombuffer(table[c][0].as_py(), np.int64) for c in ("rows", "ids", "labels"))
        packed = table["columns"][0].as_buffer()
        dims = table["dims"][0].as_py()
        self.columns = np.frombuffer(packed, f"<i{packed.size // max(1, dims * len(self.row))}").reshape(dims, -1)
        self.low, self.high = (f(axis=1).astype(np.int64) for f in (self.columns.min, self.columns.max))
        self.reach = int(np.maximum(np.abs(self.low), np.abs(self.high)).max(initial=0))
        self._exact: np.ndarray | None = None

    def for_scores_of(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The query and the columns as doubles while these hold every sum exactly, else as 64-bit integers."""
        kind = np.float64 if int(np.abs(query).sum()) * self.reach < 1 << 52 else np.int64
        if self._exact is None or self._exact.dtype != kind:
            self._exact = self.columns.astype(kind)
        return query.astype(kind), self._exact


def narrowed(query: np.ndarray, block: VerticalBlock, rows: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that stay wanted down to the last dimension, and their exact scores.

    ``wanted`` gets the least and the greatest score that each row can still have.
    """
    query, columns = block.for_scores_of(query)
    order = np.argsort(-np.abs(query), kind="stable")
    ends = np.sort([query * block.low, query * block.high], axis=0)[:, order]
    unread = np.zeros((2, len(query) + 1), query.dtype)
    unread[:, :-1] = np.cumsum(ends[:, ::-1], axis=1)[:, ::-1]
    score = np.zeros(len(rows), query.dtype)
    for at in range(0, len(query), _STEP):
        dims = order[at : at + _STEP]
        score += query[dims] @ columns[np.ix_(dims, rows)]
        low, high = unread[:, at + len(dims)]
        keep = wanted(score + low, score + high)
        rows, score = rows[keep], score[keep]
        if not len(rows):
            break
    return rows, score.astype(np.int64)


def _at_least(values: np.ndarray, count: int, least: float) -> float:
    """The ``count``-th largest value, or ``least`` if that is larger or there are fewer."""
    return max(least, np.partition(values, -count)[-count]) if len(values) >= count else least


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def _table(found: list[tuple], names: tuple[str, ...]) -> pa.Table:
    kinds = {"place": pa.int32()}
    columns = list(zip(*found, strict=True)) or [[]] * len(names)
    return pa.table([pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, columns, strict=True)], names)


def _positives_in(count: int):
    def compare(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if anchors.num_rows and vectors.num_rows:
            block = VerticalBlock(vectors)
            for anchor in anchors.select(["row", "label", "values"]).to_pylist():
                own = np.flatnonzero((block.label == anchor["label"]) & (block.row != anchor["row"]))
                at, score = narrowed(np.array(anchor["values"], np.int64), block, own, lambda low, high: high >= _at_least(low, count, -np.inf))
                found += [(anchor["row"], int(block.vec_id[at[i]]), int(score[i])) for i in _best(block.vec_id[at], score, count)]
        return _table(found, ("row", "vec_id", "score"))

    return compare


def _negatives_in(count: int, lower: int, upper: int):
    def compare(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if anchors.num_rows and vectors.num_rows:
            block = VerticalBlock(vectors)
            for anchor in anchors.select(["row", "label", "values", "positives"]).to_pylist():
                windows = {p["place"]: (-(-lower * p["score"] // 100), upper * p["score"] // 100) for p in anchor["positives"]}

                def wanted(low: np.ndarray, high: np.ndarray, windows=set(windows.values())) -> np.ndarray:
                    keep = np.zeros(len(low), bool)
                    for least, most in windows:
                        sure = low[(low >= least) & (high <= most)]
                        keep |= (high >= _at_least(sure, count, least)) & (low <= most)
                    return keep

                at, score = narrowed(np.array(anchor["values"], np.int64), block, np.flatnonzero(block.label != anchor["label"]), wanted)
                for place, (least, most) in windows.items():
                    inside = np.flatnonzero((score >= least) & (score <= most))
                    chosen = inside[_best(block.vec_id[at[inside]], score[inside], count)]
                    found += [(anchor["row"], place, int(block.vec_id[at[i]]), int(score[i])) for i in chosen]
        return _table(found, ("row", "place", "vec_id", "score"))

    return compare


def _packed(table: pa.Table) -> pa.Table:
    """The rows of one block, turned into one row of columns in the narrowest integers that hold them."""
    values = table["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
    width = next(w for w in (1, 2, 4, 8) if w == 8 or not values.size or max(-int(values.min()), int(values.max()) + 1) <= 1 << (8 * w - 1))
    parts = [table[c].to_numpy().astype(np.int64).tobytes() for c in ("row", "vec_id", "label")]
    return pa.table({"dims": table["dims"][:1], "v": table["v"][:1], **{n: pa.array([p], pa.binary()) for n, p in zip(("rows", "ids", "labels"), parts, strict=True)}, "columns": pa.array([values.T.astype(f"<i{width}").tobytes()], pa.binary())})


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows of ``vec_id, label, embedding`` with ``values``: each component times ``scale``, rounded down."""

    def number(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

    usable = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", number)
    )
    values = F.transform("embedding", lambda x: F.floor(x * scale).cast("long"))
    return usable.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "label", F.size("embedding").alias("dims"), values.alias("values"))


def _first(rows: DataFrame, group: list[str], count: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", place).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, asked: Column, positives: int = 5, negatives: int = 5, lower: int = 80, upper: int = 100, scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels just below it.

    ``vectors`` has ``vec_id, label, embedding``; anchors are the rows where
    ``asked`` (a condition on ``vec_id`` or ``label``) holds. Scores are inner
    products of the components times ``scale``, rounded down, in 64 bits. An
    anchor's positives are the ``positives`` other rows of its label with the
    highest scores. Its negatives for one of them score between ``lower`` and
    ``upper`` percent of that positive; the ``negatives`` highest are returned
    as ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Equal scores go by ``vec_id``.

    Rows without an id, a label or a vector, and those with a NULL or
    non-finite component take no part. Vectors meet those of their own length
    only. Repeated rows and ids count each. Without rows, or where no score
    lies in the range, nothing is returned; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = materialize(whole_vectors(vectors, scale), "whole-vectors")
    anchors = rows.where(asked)
    sizes = [x.agg(F.coalesce(F.sum("dims"), F.lit(0))).first()[0] for x in (anchors, rows)]
    parts = [-(-sizes[0] // BLOCK_VALUES) or 1, max(spark.sparkContext.defaultParallelism, -(-sizes[1] // BLOCK_VALUES))]
    own = [F.pmod(F.xxhash64("row"), F.lit(n)).cast("int") for n in parts]
    each = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in parts]
    keys = ["dims", "a", "v"]

    blocks = rows.withColumn("v", own[1]).groupBy("dims", "v").applyInArrow(_packed, "dims int, v int, rows binary, ids binary, labels binary, columns binary")
    blocks = materialize(blocks, "vector-blocks").withColumn("a", each[0]).groupBy(*keys)
    sent = anchors.withColumn("a", own[0]).withColumn("v", each[1])
    near = sent.groupBy(*keys).cogroup(blocks).applyInArrow(_positives_in(positives), _NEAREST)
    near = materialize(_first(near, ["row"], positives).withColumnRenamed("rank", "place"), "positives")

    windows = near.groupBy("row").agg(F.collect_list(F.struct("place", "score")).alias("positives"))
    below = sent.join(windows, "row").groupBy(*keys).cogroup(blocks).applyInArrow(_negatives_in(negatives, lower, upper), _NEGATIVE)
    chosen = _first(below, ["row", "place"], negatives).select("row", "place", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = near.select("row", "place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    out = chosen.join(named, ["row", "place"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
    return out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
