"""Benchmark passages in training text, found with suffix automata of the items.

An automaton holds every word sequence of its items. Streaming a text through
it gives, at each word, the longest sequence ending there that some item also
has; where that reaches the window length, the words belong to a known passage.

A benchmark of any size is dealt over automata that tasks build. One pass over
the texts finds the stretches worth streaming: those whose every few words also
stand in an item, by a bitmap of fixed size. Only these travel to the automata.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starmart.llm.words import WordCodes, coded, mixed, ngram_codes, row_key, rows_where, slices, word_lists
from starmart.session import materialize

#: ASCII capitals become small letters; other ASCII than letters and digits parts words.
_FOLD = bytes(ord(chr(i).lower()) if i >= 128 or chr(i) in string.ascii_letters + string.digits else 32 for i in range(128)) + bytes(range(128, 256))
#: Words of benchmark items in one automaton.
BLOCK_WORDS = 100_000
#: Words of text that one task streams through an automaton.
SHARE_WORDS = 500_000
_GRAM = 4  # words looked up together in the bitmap
_BITS = 27  # the bitmap has 2**_BITS bits: 16 MB
_BUCKET = 1 << 15  # bits in a row of Spark's bitmap aggregate


def folded(text: bytes) -> bytes:
    """Lower-case text with a space for all that parts words."""
    return text.translate(_FOLD)


class ItemAutomaton:
    """Suffix automaton over the words of several items, told apart by number."""

    def __init__(self, items: list[list[bytes]], window: int):
        self.window = window
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        for words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self._owners(items)

    def _state(self, length: int, link: int, onward: dict) -> int:
        self.next.append(onward)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the sequence at ``last`` with one more word."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._state(self.length[last] + 1, 0, {})
        at = last
        while new is not None and at != -1 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at == -1:
            return new
        other = self.next[at][word]
        if self.length[other] > self.length[at] + 1:
            longer, other = other, self._state(self.length[at] + 1, self.link[other], dict(self.next[other]))
            self.link[longer] = other
            while at != -1 and self.next[at].get(word) == longer:
                self.next[at][word] = other
                at = self.link[at]
        if new is None:
            return other
        self.link[new] = other
        return new

    def _owners(self, items: list[list[bytes]]) -> None:
        """For each state: the shorter states that end a whole window, and whose items those are."""
        self.owner: dict[int, tuple[int, set[int]]] = {}
        for number, words in enumerate(items):
            size, at, have = min(len(words), self.window), 0, 0
            for w in words:
                at, have = self.next[at][w], have + 1
                if have >= size:
                    state = at
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.owner.setdefault((state, size), set()).add(number)
        self.sizes = sorted({size for _, size in self.owner}, reverse=True)

    def scan(self, words: list[bytes], begin: int, mark: np.ndarray, found: set[int]) -> None:
        """Count up ``mark`` over the words of every window, and add the items met to ``found``."""
        at = have = 0
        for i, w in enumerate(words, begin + 1):
            while at and w not in self.next[at]:
                at = self.link[at]
                have = self.length[at]
            if w in self.next[at]:
                at, have = self.next[at][w], have + 1
            for size in self.sizes:
                if size <= have:
                    state = at
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    if (state, size) in self.owner:
                        mark[i - size] += 1
                        mark[i] -= 1
                        found |= self.owner[state, size]


def _slots(flat: np.ndarray, size: int) -> np.ndarray:
    """For the few words from each position on: their bit among those of windows of ``size`` words."""
    return (mixed(ngram_codes(flat, min(size, _GRAM)) + np.uint64(size)) >> np.uint64(64 - _BITS)).astype(np.int64)


def _items(benchmark: DataFrame, window: int, block_words: int) -> DataFrame:
    """Items with words, long ones in pieces that share all but one word of a window, and the bits of their words."""
    item = benchmark.schema["item_id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in slices(batches):
            rows, pieces = [], []
            for i, words in enumerate(word_lists(batch.column("text"), folded)):
                for at in range(0, max(1, len(words) - window + 1) if words else 0, block_words):
                    rows.append(i)
                    pieces.append(words[at : at + block_words + window - 1])
            sizes = [min(len(p), window) for p in pieces]
            bits = [_slots(coded([p], codes)[0], size) for p, size in zip(pieces, sizes, strict=True)]
            columns = [batch.column("item_id").take(pa.array(rows, pa.int64())), pa.array([b" ".join(p) for p in pieces], pa.binary()), pa.array([len(p) for p in pieces], pa.int64()), pa.array(sizes, pa.int32()), pa.array(bits, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "words", "n_words", "size", "bits"])

    return benchmark.select("item_id", "text").mapInArrow(cut, f"item_id {item}, words binary, n_words long, size int, bits array<long>")


def _bitmap(items: DataFrame) -> np.ndarray:
    """All bits of the items, in bytes; never more than 2**_BITS bits reach the driver."""
    bit = F.col("bit") + 1
    rows = items.select(F.explode("bits").alias("bit")).groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(((1 << _BITS) // _BUCKET, _BUCKET // 8), np.uint8)
    for row in rows.toLocalIterator():
        out[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def _covered(flat: np.ndarray, ends: np.ndarray, sizes: list[int], bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of the stretches, each in one text, that windows may cover."""
    change = np.zeros(len(flat) + 1, np.int32)
    for size in sizes:
        slots = _slots(flat, size)
        known = np.concatenate([[0], np.cumsum(bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1, dtype=np.int64)])
        need = size - min(size, _GRAM) + 1
        at = np.flatnonzero(known[need:] - known[:-need] == need)
        at = at[np.searchsorted(ends, at, side="right") == np.searchsorted(ends, at + size - 1, side="right")]
        change[at] += 1
        change[at + size] -= 1
    hit = np.cumsum(change[:-1]) > 0
    joined = np.zeros(len(flat) + 1, bool)
    joined[1:-1] = hit[1:] & hit[:-1]
    joined[ends] = joined[0] = False
    return np.flatnonzero(hit & ~joined[:-1]), np.flatnonzero(hit & ~joined[1:]) + 1


def _stretches_with(shared):
    def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, sizes = shared.value
        codes = WordCodes()
        for batch in slices(batches):
            texts = word_lists(batch.column("text"), folded)
            flat, ends = coded(texts, codes)
            if not len(flat):
                continue
            starts, stops = _covered(flat, ends, sizes, bitmap)
            rows = np.searchsorted(ends, starts, side="right")
            begin = starts - (ends[rows] - [len(texts[r]) for r in rows])
            words = [b" ".join(texts[r][a : a + n]) for r, a, n in zip(rows, begin, stops - starts, strict=True)]
            keys = [batch.column(k).take(pa.array(rows, pa.int64())) for k in ("k1", "k2")]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(begin, pa.int32()), pa.array(stops - starts, pa.int64()), pa.array(words, pa.binary())], ["k1", "k2", "begin", "n_words", "words"])

    return stretches


def _edges(mark: np.ndarray) -> np.ndarray:
    """Start and end of each run of words that ``mark`` counts above zero."""
    hit = np.concatenate([[False], np.cumsum(mark[:-1]) > 0, [False]])
    return np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2)


def _scan_with(window: int, item_type: pa.DataType):
    def scan(items: pa.Table, stretches: pa.Table) -> pa.Table:
        """Passages and items in each stretch that has any."""
        rows, spans, owners = [], [], []
        if items.num_rows and stretches.num_rows:
            automaton = ItemAutomaton([w.split() for w in items["words"].to_pylist()], window)
            for i, (begin, text) in enumerate(zip(stretches["begin"].to_pylist(), stretches["words"].to_pylist(), strict=True)):
                words, found = text.split(), set()
                mark = np.zeros(len(words) + 1, np.int32)
                automaton.scan(words, 0, mark, found)
                if found:
                    rows.append(i)
                    spans.append([{"start": int(a) + begin, "stop": int(b) + begin} for a, b in _edges(mark)])
                    owners.append(sorted(found))
        ends = pa.array(np.cumsum([0, *map(len, owners)]), pa.int32())
        ids = items["item_id"].combine_chunks().cast(item_type) if items.num_rows else pa.array([], item_type)
        own = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([ids.take(pa.array([o for f in owners for o in f], pa.int64()))], ["id"]))
        keys = [stretches[k].combine_chunks().take(pa.array(rows, pa.int64())) if rows else pa.array([], pa.int64()) for k in ("k1", "k2")]
        return pa.table([*keys, pa.array(spans, _SPANS), own], ["k1", "k2", "passages", "items"])

    return scan


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def _join_touching(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of each row in order, as one where they overlap or touch."""
    for batch in batches:
        out = []
        for spans in batch.column("passages").to_pylist():
            start, stop = np.array(sorted((s["start"], s["stop"]) for s in spans)).T
            reach = np.maximum.accumulate(stop)
            first = np.concatenate([[True], start[1:] > reach[:-1]])
            out.append([{"start": int(a), "stop": int(b)} for a, b in zip(start[first], reach[np.append(np.flatnonzero(first)[1:], len(first)) - 1], strict=True)])
        yield batch.set_column(batch.schema.get_field_index("passages"), "passages", pa.array(out, _SPANS))


@F.arrow_udf(LongType())
def _word_count(text: pa.Array) -> pa.Array:
    """Words of each text, counted over the bytes of all texts at once."""
    data = pc.fill_null(text.cast(pa.large_binary()), b"")
    _, offsets, content = data.buffers()
    ends = np.frombuffer(offsets, np.int64)[data.offset : data.offset + len(data) + 1]
    inside = np.frombuffer(folded(content.slice(int(ends[0]), int(ends[-1] - ends[0])).to_pybytes() if content else b"") + b" ", np.uint8) != 32
    ends = ends - ends[0]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[ends[:-1]] = inside[ends[:-1]]
    return pa.array(np.where(np.diff(ends) > 0, np.add.reduceat(first, ends[:-1], dtype=np.int64), 0) if len(data) else [], pa.int64())


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13, block_words: int = BLOCK_WORDS, share_words: int = SHARE_WORDS) -> DataFrame:
    """``documents`` with the benchmark passages in each text.

    A window is ``window`` consecutive words of an item of ``benchmark``
    (``item_id, text``), or all of a shorter one. Adds ``n_words``, ``passages``
    (ranges of words that windows cover, end exclusive, joined where they
    touch) and ``items`` (ids of the items whose windows occur); columns of
    these names are replaced. NULL and empty texts have no words, items without
    words never occur, and items with one id count as one. Equal texts are
    looked at once.

    Items are dealt over automata of about ``block_words`` words, and the
    stretches that meet an automaton over tasks of about ``share_words``.
    """
    item = benchmark.schema["item_id"].dataType.simpleString()
    items = materialize(_items(benchmark, window, block_words), "benchmark-items")
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())  # at most ``window`` numbers
    shared = documents.sparkSession.sparkContext.broadcast((_bitmap(items), sizes))
    possible = documents.select(*row_key("text"), "text").mapInArrow(_stretches_with(shared), "k1 long, k2 long, begin int, n_words long, words binary")
    stretches = materialize(possible.distinct(), "benchmark-stretches")

    blocks, shares = (max(1, -(-(t.agg(F.sum("n_words")).first()[0] or 0) // most)) for t, most in ((items, block_words), (stretches, share_words)))
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, shares)]
    left = items.select(F.pmod(F.xxhash64("words"), F.lit(blocks)).cast("int").alias("block"), every[1].alias("share"), "item_id", "words")
    right = stretches.select(every[0].alias("block"), F.pmod(F.xxhash64("k1", "begin"), F.lit(shares)).cast("int").alias("share"), "k1", "k2", "begin", "words")
    scan = _scan_with(window, items.select("item_id").limit(0).toArrow().schema.field(0).type)
    met = left.groupBy("block", "share").cogroup(right.groupBy("block", "share")).applyInArrow(scan, f"k1 long, k2 long, passages array<struct<start:int,stop:int>>, items array<struct<id:{item}>>")
    of_text = met.groupBy("k1", "k2").agg(F.flatten(F.collect_list("passages")).alias("passages"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    found = materialize(of_text.mapInArrow(_join_touching, of_text.schema), "benchmark-passages")

    kept = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("n_words", "passages", "items")]
    none = [F.expr("cast(array() as array<struct<start:int,stop:int>>)"), F.expr(f"cast(array() as array<{item}>)")]
    keyed = documents.select(F.struct(*documents.columns).alias("row"), _word_count("text").alias("n_words"), *row_key("text"))
    return keyed.join(found, ["k1", "k2"], "left").select(
        *kept, "n_words", F.coalesce("passages", none[0]).alias("passages"), F.coalesce(F.transform("items", lambda i: i["id"]), none[1]).alias("items")
    )


def with_contamination(found: DataFrame, one_in: int = 20) -> DataFrame:
    """``n_hit`` (words in passages) and ``contaminated`` (one word in ``one_in`` or more), beside what ``find_passages`` gives."""
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["stop"] - p["start"])
    return found.withColumn("n_hit", hit).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def kept_text(text: str, passages: list[tuple[int, int]], one_in: int, longest: int) -> str | None:
    """``text`` without passages of more than ``longest`` words; None if all passages make up one word in ``one_in`` or more."""
    data = text.encode()
    inside = np.concatenate([[False], np.frombuffer(folded(data), np.uint8) != 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    if sum(stop - start for start, stop in passages) * one_in >= len(edges):
        return None
    out, at = [], 0
    for start, stop in passages:
        if stop - start > longest:
            out.append(data[at : edges[start][0]])
            at = edges[stop - 1][1]
    return b"".join([*out, data[at:]]).decode()


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, longest: int = 50) -> DataFrame:
    """``documents`` without the benchmark passages that exceed a limit.

    A document goes where passages make up one word in ``one_in`` or more. In
    the others, passages of more than ``longest`` words are cut from the text,
    and shorter ones are left alone. All other columns keep their values,
    whatever their names.
    """

    def kept(text, passages):
        return None if text is None else kept_text(text, [(p["start"], p["stop"]) for p in passages], one_in, longest)

    # taken as nondeterministic, so that the filter doesn't run it a second time
    cut = F.udf(kept, "string", useArrow=True).asNondeterministic()

    def judged(texts: DataFrame) -> DataFrame:
        found = find_passages(texts, benchmark, window).withColumn("hit", F.size("passages") > 0)
        found = found.withColumn("kept", cut(F.when(F.col("hit"), F.col("text")), "passages"))  # only texts with passages go to Python
        return found.withColumn("text", F.when(F.col("hit"), F.col("kept")).otherwise(F.col("text")))

    return rows_where(documents, judged, "not hit or kept is not null")
