"""Removal of word sequences that occur more than once in a collection.

Every window of ``window`` consecutive words has a minimiser: the smallest code
among its short word n-grams. Equal windows have equal minimisers, so only
windows under one minimiser need comparing, and neighbouring windows that share
theirs form one run of text. The work goes in three steps:

1. Each run is announced by its minimiser and a digest. A minimiser met once in
   the whole collection settles its windows without moving any text.
2. Where runs under one minimiser differ, one copy of each different run
   travels as a packed string to the minimiser's bucket. Its windows are
   unpacked, sorted and counted there. Copies have been merged into one string
   with a count before, and a crowded bucket is split; partial counts add up.
3. Repeated windows go back to the runs' places, and each text drops the words
   that any of them covers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import WordCodes, coded, mixed, ngram_codes, row_key, slices, word_lists
from starmart.session import materialize

_STEP = 0xD1342543DE82EF95
#: Different runs under one minimiser that one task unpacks.
BUCKET_RUNS = 20_000
#: Shares into which the runs of every minimiser are dealt when they look up whether it is repeated.
SHARES = 4


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    span = 1
    out = values
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[: len(out) - (width - span)], out[width - span :]) if width > span else out


def _range_digests(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int = _STEP) -> np.ndarray:
    """Codes of the word ranges, equal for equal word sequences wherever they stand."""
    power = np.full(len(flat) + 1, step, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    inverse = np.full(len(flat) + 1, pow(step, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(flat * power[:-1], dtype=np.uint64)])
    return mixed((sums[starts + lengths] - sums[starts]) * inverse[starts] + lengths.astype(np.uint64))


def _runs(flat: np.ndarray, ends: np.ndarray, window: int, ngram: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one minimiser: text, first word, windows, minimiser, digest."""
    if len(flat) < window:
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "windows", "minimiser", "digest")}
    grams = ngram_codes(flat, ngram)
    least = _sliding_min(grams, window - ngram + 1)
    at = np.arange(len(least))
    text = np.searchsorted(ends, at, side="right")
    whole = at + window <= ends[text]
    new = np.ones(len(least), bool)
    # a window that starts with its minimiser is the last one at that place, so no run repeats within itself
    new[1:] = (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & whole)
    stop = np.append(np.flatnonzero(new | ~whole), len(least))
    count = stop[np.searchsorted(stop, first, side="right")] - first
    begin = np.concatenate([[0], ends[:-1]])[text[first]]
    digest = _range_digests(flat, first, count + window - 1)
    return {"text": text[first], "start": first - begin, "windows": count, "minimiser": least[first].view(np.int64), "digest": digest.view(np.int64)}


def repeated_ranges(documents: DataFrame, window: int, ngram: int) -> DataFrame:
    """Word ranges (``k1, k2, start, windows``) whose windows all occur more than once.

    ``documents`` has ``k1, k2, doc_id, text``.
    """

    def announce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in slices(batches):
            found = _runs(*coded(word_lists(batch.column("text")), codes), window, ngram)
            rows = pa.array(found.pop("text"))
            yield pa.RecordBatch.from_pydict(
                {"k1": batch.column("k1").take(rows), "k2": batch.column("k2").take(rows), "start": pa.array(found["start"], pa.int32()), "windows": pa.array(found["windows"], pa.int32()), "minimiser": found["minimiser"], "digest": found["digest"]}
            )

    runs = documents.mapInArrow(announce, "k1 long, k2 long, start int, windows int, minimiser long, digest long")
    twice = (
        runs.groupBy(F.col("minimiser").alias("m"))
        .agg(F.count("*").alias("runs"), F.min("digest").alias("low"), F.max("digest").alias("high"))
        .where("runs > 1 or low != high")
        .select("m", (F.col("low") != F.col("high")).alias("differ"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("s"))
    )
    # a key of its own makes the join shuffle both sides, so that Spark can also split the shares of a very frequent minimiser
    dealt = runs.withColumn("share", F.pmod(F.xxhash64("k1", "start"), F.lit(SHARES)).cast("int"))
    # few runs are left here: text that stands once in the collection has gone
    places = materialize(dealt.join(twice, (F.col("minimiser") == F.col("m")) & (F.col("share") == F.col("s"))).drop("m", "s", "share"), "repeated-runs")

    strings = places.groupBy("minimiser", "digest", "differ").agg(
        F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("k1", "k2", "start", "windows")]
    )
    crowd = strings.where("differ").groupBy(F.col("minimiser").alias("m")).agg(F.ceil(F.count("*") / BUCKET_RUNS).cast("long").alias("parts"))
    asked = (
        strings.where("differ")
        .join(crowd, F.col("minimiser") == F.col("m"))
        .withColumn("part", F.pmod("digest", "parts"))
        .groupBy("k1", "k2")
        .agg(F.collect_set(F.struct("start", "windows", "minimiser", "digest", "part", "copies")).alias("asked"))
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for words, asks in zip(word_lists(batch.column("text")), batch.column("asked").to_pylist(), strict=True):
                for a in asks:
                    rows.append((a["minimiser"], a["digest"], a["part"], a["copies"], b" ".join(words[a["start"] : a["start"] + a["windows"] + window - 1])))
            cols = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, (*[pa.int64()] * 4, pa.binary()), strict=True)], ["minimiser", "digest", "part", "copies", "packed"])

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in slices(batches, "packed"):
            flat, ends = coded(word_lists(batch.column("packed")), codes)
            count = np.diff(np.concatenate([[0], ends])) - window + 1
            row = np.repeat(np.arange(len(ends)), count)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = np.concatenate([[0], ends[:-1]])[row] + offset
            lengths = np.full(len(row), window, np.int64)
            both = [_range_digests(flat, start, lengths, s).view(np.int64) for s in (_STEP, 0xAF251AF3B0F025B5)]
            take = pa.array(row)
            yield pa.RecordBatch.from_pydict({"minimiser": batch.column("minimiser").take(take), "digest": batch.column("digest").take(take), "copies": batch.column("copies").take(take), "offset": pa.array(offset, pa.int32()), "w1": both[0], "w2": both[1]})

    packed = documents.join(asked, ["k1", "k2"]).mapInArrow(pack, "minimiser long, digest long, part long, copies long, packed binary")
    # rows equal in id and text each send their string, which changes nothing: its windows have copies anyway
    windows = packed.repartition("minimiser", "part").mapInArrow(unpack, "minimiser long, digest long, copies long, offset int, w1 long, w2 long")
    counted = windows.groupBy("minimiser", "w1", "w2").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    within = windows.join(counted, ["minimiser", "w1", "w2"], "left_semi").select("minimiser", "digest", "offset")

    alike = places.where("not differ").select("k1", "k2", "start", "windows")
    partly = places.where("differ").drop("windows").join(within, ["minimiser", "digest"])
    return alike.unionByName(partly.select("k1", "k2", (F.col("start") + F.col("offset")).alias("start"), F.lit(1).alias("windows")))


def remove_repeated_spans(documents: DataFrame, window: int = 35, ngram: int = 10) -> DataFrame:
    """Texts without the words that repeated windows cover.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A
    word is white-space delimited. A window counts as repeated when its word
    sequence starts at any other place, in the same text too, and all its
    places go. Returns one row per input row: ``doc_id, kept`` (the words left,
    joined by one space), ``n_words, n_removed, kept_sha256``. NULL and empty
    texts have no words; repeated rows are repeated text; an empty table gives
    an empty result.
    """
    keyed = documents.select(*row_key("doc_id", "text"), "doc_id", "text")
    spans = repeated_ranges(keyed, window, ngram).groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, n, gone = [], [], []
            for words, spans in zip(word_lists(batch.column("text")), batch.column("spans").to_pylist(), strict=True):
                n.append(len(words))
                if spans:
                    edge = np.zeros(len(words) + 1, np.int64)
                    at, windows = np.array([(s["start"], s["windows"]) for s in spans]).T
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + windows + window - 1, -1)
                    left = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
                    gone.append(len(words) - len(left))
                    words = [words[i] for i in left]
                else:
                    gone.append(0)
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept])],
                ["doc_id", "kept", "n_words", "n_removed", "kept_sha256"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return keyed.join(spans, ["k1", "k2"], "left").mapInArrow(cut, f"doc_id {kind}, kept string, n_words long, n_removed long, kept_sha256 string")
