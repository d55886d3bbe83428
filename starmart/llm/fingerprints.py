"""Fingerprints of documents that add up over their paragraphs.

Each paragraph gives one wide vector of 16-bit numbers; a document's fingerprint
is their sum, each lane modulo 2**16. So the order of paragraphs doesn't matter,
and one that comes or goes is added or taken away without the rest of the text.
The first lanes come from a hash of the paragraph as it stands and tell any two
texts apart. The others count its word sequences under random signs: the less
two texts differ, the smaller is the difference of their sums.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping
from hashlib import shake_128

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.words import WordCodes, coded, mixed, ngram_codes, slices

#: Lanes that tell texts apart, and lanes that measure how alike they are.
SAME, LIKE = 64, 448
#: Words in a sequence.
GRAM = 3
_LANE = np.dtype("<u2")


def paragraph_vectors(paragraphs: list[bytes], codes: WordCodes) -> np.ndarray:
    """One row of ``SAME + LIKE`` lanes for each paragraph (UTF-8)."""
    out = np.zeros((len(paragraphs), SAME + LIKE), _LANE)
    if not paragraphs:
        return out
    out[:, :SAME] = np.frombuffer(b"".join(shake_128(p).digest(2 * SAME) for p in paragraphs), _LANE).reshape(-1, SAME)
    flat, ends = coded([p.split() for p in paragraphs], codes)
    sizes = np.diff(ends, prepend=0)
    grams, owner = ngram_codes(flat, GRAM), np.repeat(np.arange(len(paragraphs)), sizes)
    whole = owner[: len(grams)] == owner[GRAM - 1 :] if len(grams) else np.zeros(0, bool)
    short = np.flatnonzero((sizes > 0) & (sizes < GRAM))  # a shorter paragraph is one sequence
    last, first = flat[ends[short] - 1], flat[ends[short] - sizes[short]]
    grams = np.concatenate([grams[whole], mixed(first * np.uint64(3) + last)])
    owner = np.concatenate([owner[: len(whole)][whole], short])
    lane = owner * LIKE + ((grams >> np.uint64(32)) % np.uint64(LIKE)).astype(np.int64)
    signs = np.where(grams & np.uint64(1), 1.0, -1.0)
    out[:, SAME:] = np.bincount(lane, signs, len(paragraphs) * LIKE).reshape(-1, LIKE).astype(np.int64).astype(_LANE)
    return out


def _summed(texts: list[bytes], codes: WordCodes) -> np.ndarray:
    """One fingerprint for each text."""
    out = np.zeros((len(texts), SAME + LIKE), _LANE)
    split = [t.split(b"\n") for t in texts]
    at = 0
    while at < len(texts):  # about as many paragraphs at a time, or one long text in parts
        stop, count = at, 0
        while stop < len(texts) and (stop == at or count + len(split[stop]) <= _AT_ONCE):
            count += len(split[stop])
            stop += 1
        if stop == at + 1:
            for i in range(0, count, _AT_ONCE):
                out[at] += paragraph_vectors(split[at][i : i + _AT_ONCE], codes).sum(axis=0, dtype=_LANE)
        else:
            starts = np.cumsum([0, *(len(s) for s in split[at : stop - 1])])
            out[at:stop] = np.add.reduceat(paragraph_vectors([p for s in split[at:stop] for p in s], codes), starts, axis=0, dtype=_LANE)
        at = stop
    return out


_AT_ONCE = 4096


def _written(vectors: np.ndarray) -> pa.Array:
    return pa.array([base64.b64encode(v.tobytes()).decode() for v in vectors], pa.string())


def _read(written: Iterable[str]) -> np.ndarray:
    return np.frombuffer(b"".join(map(base64.b64decode, written)), _LANE).reshape(-1, SAME + LIKE)


def fingerprint_texts(documents: DataFrame, texts: Mapping[str, str] | None = None, compared: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """``documents`` with a fingerprint (text, base64) for each column of ``texts``: new name -> text column.

    By default ``fingerprint`` is that of ``text``. ``compared`` adds the
    likeness of two text columns' fingerprints under each new name (see
    ``likeness``). Columns of the new names are replaced, all others stay. Paragraphs are lines. Texts with the same
    lines in any order, each as often, have equal fingerprints; NULL counts as
    empty, which is one empty line. A line that occurs in one text more often
    than another counts as that many.
    """
    texts, compared = dict(texts or {"fingerprint": "text"}), dict(compared or {})
    read = list(dict.fromkeys([*texts.values(), *(c for pair in compared.values() for c in pair)]))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for whole in batches:
            for batch in slices([whole], read[0]):
                sums = {c: _summed([t or b"" for t in batch.column(c).cast(pa.binary()).to_pylist()], codes) for c in read}
                new = {name: _written(sums[c]) for name, c in texts.items()} | {name: pa.array(alike(sums[a], sums[b])) for name, (a, b) in compared.items()}
                columns = {**dict(zip(batch.schema.names, batch.columns, strict=True)), **new}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    added = {n: T.StructField(n, T.StringType()) for n in texts} | {n: T.StructField(n, T.DoubleType()) for n in compared}
    fields = {f.name: f for f in documents.schema.fields} | added
    return documents.mapInArrow(add, T.StructType(list(fields.values())))


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of word sequences that the texts of two rows of fingerprints have in common, estimated: 0 to 1."""
    x, y = (v[:, SAME:].view("<i2").astype(np.float64) for v in (a, b))
    apart = (a[:, SAME:] - b[:, SAME:]).view("<i2").astype(np.float64)
    total = (x**2).sum(axis=1) + (y**2).sum(axis=1)
    share = 1 - (apart**2).sum(axis=1) / np.where(total > 0, total, 1)
    return np.where((a == b).all(axis=1), 1.0, np.where(total > 0, np.clip(share, 0, 1), 0.0))


@F.pandas_udf(T.DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns, from 0 to 1; 1 for equal ones, NULL if either is NULL."""
    known = (one.notna() & other.notna()).to_numpy()
    out = np.full(len(one), np.nan)
    if known.any():
        out[known] = alike(_read(one[known]), _read(other[known]))
    return pd.Series(out).astype(object).where(known, None)


def change_fingerprints(fingerprints: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored ``doc_id, fingerprint`` after paragraphs came or went, without reading the texts again.

    ``changes`` has ``doc_id, paragraph, times``: how often the paragraph was
    added, or taken away if negative; NULL paragraphs and times change nothing.
    A document without a stored fingerprint starts from nothing, one that has
    no change stays as it is. Stored rows that share a ``doc_id`` are added up.
    """

    def change(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            rows = batch.to_pandas().dropna(subset=["paragraph", "times"])
            if len(rows):
                vectors = paragraph_vectors([p.encode() for p in rows["paragraph"]], codes) * rows["times"].to_numpy().astype(np.int64).astype(_LANE)[:, None]
                yield from _by_document(rows["doc_id"], vectors)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            if len(rows):
                yield from _by_document(rows["doc_id"], _read(rows["fingerprint"]))

    def add_up(part: pa.Table) -> pa.Table:
        total = np.frombuffer(b"".join(part["vector"].to_pylist()), _LANE).reshape(-1, SAME + LIKE).sum(axis=0, dtype=_LANE)
        return pa.table({"doc_id": part["doc_id"][:1], "fingerprint": _written(total[None])})

    stored = fingerprints.select(F.col("doc_id").cast("long").alias("doc_id"), "fingerprint").where("doc_id is not null and fingerprint is not null")
    changed = changes.select(F.col("doc_id").cast("long").alias("doc_id"), "paragraph", F.col("times").cast("long").alias("times")).where("doc_id is not null")
    vectors = stored.mapInArrow(read, "doc_id long, vector binary").unionByName(changed.mapInArrow(change, "doc_id long, vector binary"))
    return vectors.groupBy("doc_id").applyInArrow(add_up, "doc_id long, fingerprint string")


def _by_document(ids: pd.Series, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One sum for each document of a batch, so a document with very many changes sends few rows on."""
    names, at = np.unique(ids.to_numpy().astype(np.int64), return_inverse=True)
    total = np.zeros((len(names), vectors.shape[1]), _LANE)
    np.add.at(total, at, vectors)
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array([v.tobytes() for v in total], pa.binary())], ["doc_id", "vector"])
