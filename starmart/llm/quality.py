"""Quality scores from compression: good text packs tighter with a dictionary of good text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.words import rows_where

#: Bytes compressed at a time: a long text would otherwise become its own dictionary.
BLOCK = 1024


def _blocks(text: str | None) -> list[bytes]:
    raw = (text or "").encode()
    return [raw[i : i + BLOCK] for i in range(0, len(raw), BLOCK)]


def _dictionary(texts: Sequence[str], size: int) -> bytes:
    """A trained dictionary; of few texts, their content itself."""
    samples = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(size, samples, level=1).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


class CompressionScore:
    """Chance that a text is good, from its compressed sizes with two dictionaries.

    Half of the labelled texts make the dictionaries, the others calibrate: a
    logistic curve over the normalised size difference and the packed share,
    which tells repetitive text from dense text.
    """

    def __init__(self, texts: Sequence[str], good: Sequence[int], dictionary_bytes: int = 112_640):
        labels = np.asarray(good, float)
        self.rate = float(labels.mean()) if len(labels) else 0.5
        self.weights = None
        sides = [[t for t, y in zip(texts[::2], labels[::2], strict=True) if y == side] for side in (1, 0)]
        rest, known = texts[1::2], labels[1::2]
        if not all(any(side) for side in sides) or len(set(known)) < 2:
            return  # one kind only: nothing to tell apart, the share of good texts is the score
        self.dictionaries = [_dictionary(side, dictionary_bytes) for side in sides]
        x = np.array([self.features(t) for t in rest])
        self.scale = np.maximum(np.abs(x).max(axis=0), 1e-9)
        x /= self.scale
        weights = np.zeros(x.shape[1])
        for _ in range(50):  # Newton's steps for logistic loss with a small ridge
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (p - known) + 1e-2 * weights
            weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights)), slope)
        self.weights = weights

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_packers"}

    def features(self, text: str | None) -> list[float]:
        if "_packers" not in self.__dict__:
            self._packers = []
            for content in self.dictionaries:
                known = zstandard.ZstdCompressionDict(content)
                known.precompute_compress(level=1)
                self._packers.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False))
        blocks = _blocks(text)
        size = max(1, sum(map(len, blocks)))
        good, bad = (sum(len(p.compress(b)) for b in blocks) for p in self._packers)
        lead, share, short = (bad - good) / max(bad, good, 1), good / size, min(size, BLOCK) / BLOCK
        return [lead, lead * lead, share, share * share, lead * share, 1 / (share + 0.02), short, short * share, 1.0]

    def score(self, text: str | None) -> float:
        if self.weights is None:
            return self.rate
        return float(1 / (1 + np.exp(-np.clip(np.array(self.features(text)) / self.scale @ self.weights, -30, 30))))


def fit_quality(documents: DataFrame, labels: DataFrame, learn_from: Column, most: int = 8_000) -> CompressionScore:
    """A score learnt from at most ``most`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are
    ignored). Only rows for which ``learn_from`` holds are read. The sample is
    the same whenever the labels are: those with the smallest hashes.
    """
    known = labels.where(learn_from & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    return CompressionScore([r["text"] or "" for r in rows], [r["quality"] for r in rows])


def score_quality(documents: DataFrame, model: CompressionScore) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: better), whatever columns it has but that one.

    The whole text counts. NULL scores as empty text.
    """

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    kept = documents.drop("score")
    return kept.mapInArrow(rate, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))


def keep_good(documents: DataFrame, model: CompressionScore, least: float) -> DataFrame:
    """``documents`` that score ``least`` or more; all columns keep their values, whatever their names."""
    return rows_where(documents, lambda d: score_quality(d, model), f"score >= {least}")
