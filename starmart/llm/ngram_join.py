"""Near-duplicate documents: a similarity join on word n-grams.

Two texts are linked when their sets of ``ngram``-word sequences have a Jaccard
similarity of ``threshold`` or more. MinHash signatures are cut into bands;
linked texts agree in some band with the recall that the number of bands and
rows is chosen for. Texts that meet in a band, directly or through others, form
a candidate family. Within a family the full n-gram sets are compared, block
against block, so a link costs no row of its own however many copies there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.graph import components
from starmart.llm.words import WordCodes, coded, mixed, ngram_codes, row_key, slices, word_lists
from starmart.session import materialize

#: n-grams of the texts in one block of a family; a task compares two blocks.
BLOCK_NGRAMS = 1_000_000
_SIDE = 256  # texts of which the n-grams stand in one matrix
_WIDE = 16_384  # n-grams in one matrix


def bands_for(threshold: float, recall: float, hashes: int = 256) -> tuple[int, int]:
    """Bands and rows that find a pair at ``threshold`` with ``recall``: the most rows that ``hashes`` allow."""
    best = (hashes, 1)
    for rows in range(1, 17):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= hashes:
            best = (bands, rows)
    return best


def text_ngrams(flat: np.ndarray, ends: np.ndarray, ngram: int) -> list[np.ndarray]:
    """n-gram codes of each text in order; all words together if there are fewer, none without words."""
    codes, out, start = ngram_codes(flat, ngram), [], 0
    for end in ends:
        if end - start >= ngram:
            out.append(codes[start : end - ngram + 1])
        else:
            out.append(ngram_codes(flat[start:end], end - start) if end > start else codes[:0])
        start = end
    return out


def _signatures(documents: DataFrame, ngram: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, k1, k2, node, ngrams, length, bands`` of each document.

    ``node`` stands for its n-grams in order, ``ngrams`` counts the different
    ones, ``length`` all of them.
    """
    factors = np.random.default_rng(11).integers(1, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in slices(batches):
            grams = text_ngrams(*coded(word_lists(batch.column("text")), codes), ngram)
            has = [i for i, g in enumerate(grams) if len(g)]
            node = [xxhash.xxh3_64_intdigest(g.tobytes()) - (1 << 63) if len(g) else None for g in grams]
            keys: list = [None] * len(grams)
            if has:
                flat, starts = np.concatenate([grams[i] for i in has]), np.cumsum([0, *(len(grams[i]) for i in has[:-1])])
                least = np.stack([np.minimum.reduceat(flat * f, starts) for f in factors]).reshape(bands, rows, -1)
                key = np.zeros((bands, len(has)), np.uint64) + np.arange(bands, dtype=np.uint64)[:, None]
                for r in range(rows):
                    key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + least[:, r])
                for i, k in zip(has, key.T.view(np.int64) if key.T.flags.c_contiguous else np.ascontiguousarray(key.T).view(np.int64), strict=True):
                    keys[i] = k
            counts = [pa.array([len(g) for g in of], pa.int32()) for of in (map(np.unique, grams), grams)]
            new = [pa.array(node, pa.int64()), *counts, pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "k1", "k2")), *new], ["doc_id", "k1", "k2", "node", "ngrams", "length", "bands"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(sign, f"doc_id {kind}, k1 long, k2 long, node long, ngrams int, length int, bands array<long>")


def _incidence(sets: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    """Which of the ``known`` n-grams (sorted) each sorted set has."""
    out = np.zeros((len(sets), len(known)), np.float32)
    for row, s in zip(out, sets, strict=True):
        s = s[np.searchsorted(s, known[0]) : np.searchsorted(s, known[-1], side="right")]
        at = np.searchsorted(known, s)
        row[at[known[at] == s]] = 1
    return out


def _common(a: list[np.ndarray], b: list[np.ndarray], shared: np.ndarray) -> np.ndarray:
    """How many of the ``shared`` n-grams each text of ``a`` has in common with each of ``b``, ``_WIDE`` n-grams at a time."""
    both = np.zeros((len(a), len(b)), np.float32)
    for i in range(0, len(shared), _WIDE):
        known = shared[i : i + _WIDE]
        left = _incidence(a, known)
        both += left @ (left if a is b else _incidence(b, known)).T
    return both


def linked(sets: list[np.ndarray], copies: np.ndarray, half: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text (copies of the other count each) and the first text it hangs together with.

    ``half`` tells the two blocks apart: texts of one block are compared with
    those of the other, or, if there is one block only, with each other.
    """
    n, links, label = len(sets), np.zeros(len(sets), np.int64), np.arange(len(sets))
    size = np.array([len(s) for s in sets])
    sides = [np.flatnonzero(half == h) for h in (0, 1)]
    alone = not len(sides[1])
    cut = [[side[i : i + _SIDE] for i in range(0, len(side), _SIDE)] for side in sides]
    cut = [cut[0], cut[0] if alone else cut[1]]
    grams = {id(part): np.unique(np.concatenate([sets[i] for i in part]), return_counts=True) for side in cut for part in side}
    for x, a in enumerate(cut[0]):
        for y, b in enumerate(cut[1]):
            if alone and y < x or size[a].max() < threshold * size[b].min() or size[b].max() < threshold * size[a].min():
                continue
            (known, texts), (others, _) = grams[id(a)], grams[id(b)]
            shared = known[texts > 1] if a is b else np.intersect1d(known, others, assume_unique=True)
            if not len(shared):
                continue
            of_a = [sets[i] for i in a]
            both = _common(of_a, of_a if a is b else [sets[i] for i in b], shared)
            near = both >= threshold * (size[a][:, None] + size[b] - both) - 1e-6
            if a is b:
                near &= ~np.eye(len(a), dtype=bool)
            links[a] += near @ copies[b]
            if a is not b:
                links[b] += near.T @ copies[a]
            for i, row in zip(a, near, strict=True):
                if row.any():
                    other = np.unique(np.append(label[b[row]], label[i]))
                    if len(other) > 1:
                        label[np.isin(label, other)] = other[0]
    return links, label[:n]


def _compare(ngram: int, threshold: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by tile; a tile's texts become n-gram sets as they arrive."""
        codes = WordCodes()

        def rows() -> Iterator[tuple]:
            for batch in slices(batches):
                grams = text_ngrams(*coded(word_lists(batch.column("text")), codes), ngram)
                yield from zip(*(batch.column(c).to_pylist() for c in ("root", "i", "j", "block", "node", "copies")), grams, strict=True)

        done: list[tuple] = []
        for (_, i, _), tile in groupby(rows(), key=lambda r: r[:3]):
            texts = {r[4]: (r[3] != i, r[5], np.unique(r[6])) for r in tile}
            half, copies, sets = zip(*texts.values(), strict=True)
            links, label = linked(list(sets), np.array(copies), np.array(half, int), threshold)
            nodes = list(texts)
            done += [(node, nodes[at], int(n)) for node, at, n in zip(nodes, label, links, strict=True) if n]
            if len(done) > 10_000:
                yield _triples(done)
                done = []
        yield _triples(done)

    return run


def _triples(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (list(zip(*rows, strict=True)) or [[]] * 3)], ["node", "other", "links"])


def _in_blocks(members: DataFrame) -> DataFrame:
    """``members`` with their ``block`` in the family: texts by size, about ``BLOCK_NGRAMS`` n-grams in each.

    The size is that of the n-gram set, which similarity depends on; a block is
    filled by all n-grams, which a task has to read. Only the total of each size is summed up in order; texts of one size are
    spread over its stretch by their hash, so no task sees a whole family.
    """
    sizes = members.groupBy(F.col("root").alias("r"), F.col("ngrams").alias("n")).agg(F.sum("length").alias("total"))
    sizes = sizes.withColumn("upto", F.sum("total").over(Window.partitionBy("r").orderBy("n")))
    share = F.pmod(F.xxhash64("node"), F.lit(1 << 20)) / (1 << 20)
    placed = members.join(sizes, (F.col("root") == F.col("r")) & (F.col("ngrams") == F.col("n")))
    return placed.withColumn("block", ((F.col("upto") - F.col("total") * share) / BLOCK_NGRAMS).cast("int")).drop("r", "n", "total", "upto")


def near_duplicates(documents: DataFrame, ngram: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Which documents are near copies: ``doc_id, class_id, n_links, k1, k2, first``, one row per input row.

    ``n_links`` counts the other documents at ``threshold`` or more, copies
    included. Documents linked directly or through others share ``class_id``,
    the least ``doc_id`` among them; ``first`` marks one document of each
    class. ``k1, k2`` are the row's key (see ``words.row_key``). A text of
    fewer than ``ngram`` words counts as one n-gram; without words (NULL, empty)
    it is linked to nothing. An empty table gives no rows.
    """
    keyed = documents.select(*row_key("doc_id", "text"), "doc_id", "text")
    signed = materialize(_signatures(keyed, ngram, *bands_for(threshold, recall)), "signatures")
    texts = signed.where("node is not null")

    # Copies are one node from here on; those that share a band hang on its least node.
    buckets = texts.select("node", "bands").dropDuplicates(["node"]).select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy(F.col("bucket").alias("b")).agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    met = buckets.join(shared, F.col("bucket") == F.col("b")).where("node != low").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct()
    families = components(met)

    nodes = texts.groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("least"), *[F.first(c).alias(c) for c in ("k1", "k2", "ngrams", "length")])
    members = materialize(_in_blocks(materialize(families.join(nodes, "node"), "families")), "blocks")
    sizes = members.groupBy("root", "block").agg(F.min("ngrams").alias("low"), F.max("ngrams").alias("high"))
    left, right = (sizes.select("root", *[F.col(c).alias(f"{c}_{s}") for c in ("block", "low", "high")]) for s in ("i", "j"))
    # blocks go by size, so distant ones have no text in common that could be similar enough
    tiles = left.join(right, "root").where((F.col("block_i") <= F.col("block_j")) & (F.col("high_i") >= F.col("low_j") * threshold))
    tiles = tiles.select("root", F.col("block_i").alias("i"), F.col("block_j").alias("j"), F.explode(F.array_distinct(F.array("block_i", "block_j"))).alias("block"))
    asked = members.join(tiles, ["root", "block"]).select("k1", "k2", "root", "i", "j", "block", "node", "copies")
    compared = keyed.select("k1", "k2", "text").join(asked, ["k1", "k2"]).drop("k1", "k2").repartition("root", "i", "j").sortWithinPartitions("root", "i", "j")
    links = materialize(compared.mapInArrow(_compare(ngram, threshold), "node long, other long, links long"), "links")

    classes = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("node", "copies", "least").join(counted, "node", "left").join(classes, "node", "left")
    named = named.withColumn("root", F.coalesce("root", "node"))
    chosen = named.groupBy("root").agg(F.min("least").alias("class_id"))
    named = named.join(chosen, "root").select("node", "root", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = signed.select("doc_id", "k1", "k2", "node").join(named, "node", "left")
    heads = found.where("node is not null").groupBy(F.col("root").alias("r")).agg(F.min(F.struct("doc_id", "k1", "k2")).alias("head"))
    found = found.join(heads, F.col("root") == F.col("r"), "left")
    return found.select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        "k1",
        "k2",
        (F.col("node").isNull() | ((F.col("head.k1") == F.col("k1")) & (F.col("head.k2") == F.col("k2")))).alias("first"),
    )


def drop_near_duplicates(documents: DataFrame, ngram: int = 5, threshold: float = 0.8) -> DataFrame:
    """``documents`` with one document of each class of near copies; those without words all stay, but for repeated rows."""
    kept = near_duplicates(documents, ngram, threshold).where("first").select("k1", "k2").distinct()
    keyed = documents.select(*row_key("doc_id", "text"), F.struct("*").alias("row"))
    return keyed.join(kept, ["k1", "k2"]).dropDuplicates(["k1", "k2"]).select("row.*")
