"""Token counts of a collection for every context limit, from one exact histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tokens import chunk_ids


def token_lengths(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``length`` of each text in tokens; NULL and empty texts have 0."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = chunk_ids(vocabulary)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(ids.encode(t.as_py())) // 4 for t in batch.column("text")], pa.int64())], ["length"])

    return documents.select("text").mapInArrow(count, "length long")


def length_histogram(documents: DataFrame, vocabulary: str) -> DataFrame:
    """What each context limit means for the collection, one row per length that occurs.

    ``length``, ``documents`` of it and ``tokens`` in them; then, with that
    length as the limit: ``longer_documents`` that would be cut,
    ``truncated_tokens`` left of the whole collection, ``lost_tokens``, and
    ``quantile``, the share of documents that fit. Any other limit between two
    lengths follows from the row below it: ``truncated_tokens`` grows by
    ``longer_documents`` with each token. An empty table gives no rows.

    The histogram has at most as many rows as the longest text has tokens, so
    its running sums are small whatever the collection.
    """
    counts = token_lengths(documents, vocabulary).groupBy("length").agg(F.count("*").alias("documents"))
    counts = counts.withColumn("tokens", F.col("length") * F.col("documents"))
    after = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    beyond, beyond_tokens = (F.coalesce(F.sum(c).over(after), F.lit(0)) for c in ("documents", "tokens"))
    return counts.select(
        "*",
        beyond.alias("longer_documents"),
        (F.sum("tokens").over(total) - beyond_tokens + beyond * F.col("length")).alias("truncated_tokens"),
        (beyond_tokens - beyond * F.col("length")).alias("lost_tokens"),
        (1 - beyond / F.sum("documents").over(total)).alias("quantile"),
    )
