"""Whole texts as flat arrays of word codes, and row keys that hold for any input row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that are split into words at a time (one longer text is taken alone).
SLICE_BYTES = 4 << 20


class WordCodes(dict):
    """A 64-bit code for each word; emptied when it holds ``most`` words."""

    def __init__(self, most: int = 250_000):
        self._most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self._most:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


def row_key(*columns: str) -> list[Column]:
    """Two 64-bit hashes of a row's columns, as ``k1`` and ``k2``.

    Unlike an id they tell rows apart when ids repeat or are NULL; rows equal
    in all ``columns`` share a key, and so do their results.
    """
    return [F.xxhash64(*columns).alias("k1"), F.xxhash64(F.lit(1), *reversed(columns)).alias("k2")]


def rows_where(documents: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """``documents`` for which ``condition`` holds on the columns that ``operator`` adds to a text.

    The documents' own columns travel in one struct, so none is lost to a name that the operator uses.
    """
    others = [c for c in documents.columns if c != "text"]
    judged = operator(documents.select("text", F.struct(*others).alias("row"))).where(condition)
    return judged.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``SLICE_BYTES`` of text, or one long text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = size.astype("int64").cumsum() // SLICE_BYTES
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(starts, starts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def word_lists(column: pa.Array, fold: Callable[[bytes], bytes] | None = None) -> list[list[bytes]]:
    """Words of each text as UTF-8 bytes, cut at ASCII white space; NULL has none."""
    texts = column.cast(pa.binary()).to_pylist()
    return [(fold(t) if fold else t).split() if t else [] for t in texts]


def coded(words: list[list[bytes]], codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """All words' codes in one array, and where each text's words end."""
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    flat = np.fromiter(map(codes.__getitem__, chain.from_iterable(words)), np.uint64, int(ends[-1]) if len(ends) else 0)
    return flat, ends


def mixed(values: np.ndarray) -> np.ndarray:
    """Bits of 64-bit values spread over the whole word."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def ngram_codes(flat: np.ndarray, n: int) -> np.ndarray:
    """Code of the ``n`` words from each position on (of any text)."""
    count = max(0, len(flat) - n + 1)
    out = np.zeros(count, np.uint64)
    for j in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + flat[j : j + count]
    return mixed(out)
