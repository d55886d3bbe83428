"""Token sequences written in training order, as shards in which every sequence has a fixed place.

The order is a keyed permutation of the sequence numbers, so it needs no sort
key to be stored and is the same in every run. Sequence ``slot`` lies in shard
``slot // shard_sequences`` at a multiple of the sequence's size, so a reader
can go on from any slot after a stop.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tokens import chunk_ids
from starmart.llm.words import mixed
from starmart.session import materialize

#: Ids of the vocabulary fit in two bytes.
TOKEN = np.dtype("<u2")


def permuted(numbers: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """Each number below ``size`` at its place in the keyed order, which is one to one.

    A Feistel network permutes the next even number of bits; a result that is
    too large is permuted again until it falls below ``size``.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out, todo = numbers.astype(np.uint64), np.ones(len(numbers), bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & low
        for i in range(rounds):
            left, right = right, left ^ (mixed(right + np.uint64((key * 0x9E3779B9 + i * 0x85EBCA6B) % (1 << 63))) & low)
        out[todo] = left << half | right
        todo = out >= size
    return out.astype(np.int64)


def token_sequences(documents: DataFrame, vocabulary: str, length: int, end_id: int = 0) -> DataFrame:
    """Texts one after the other, ``end_id`` behind each, cut every ``length`` tokens.

    Returns ``part, number`` (in the part) and the packed ``tokens``. The last
    sequence of a part is filled up with ``end_id``.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, part, packer = chunk_ids(vocabulary), TaskContext.get().partitionId(), zstandard.ZstdCompressor(3)
        rest, number, size = b"", 0, 4 * length

        def row_batch(tokens: bytes) -> pa.RecordBatch:
            nonlocal number
            rows = [packer.compress(np.frombuffer(tokens[i : i + size], "<u4").astype(TOKEN).tobytes()) for i in range(0, len(tokens), size)]
            number += len(rows)
            return pa.RecordBatch.from_pydict({"part": pa.array([part] * len(rows), pa.int32()), "number": pa.array(range(number - len(rows), number), pa.int64()), "tokens": pa.array(rows, pa.binary())})

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rest += b"".join(ids.encode(t.as_py()) + end_id.to_bytes(4, "little") for t in batch.column("text").slice(at, 500))
                whole = len(rest) // size * size
                if whole:
                    yield row_batch(rest[:whole])
                    rest = rest[whole:]
        if rest:
            yield row_batch(rest + end_id.to_bytes(4, "little") * ((size - len(rest)) // 4))

    return documents.select("text").mapInArrow(cut, "part int, number long, tokens binary")


def _shard(folder: str, shard: int) -> tuple[pafs.FileSystem, str]:
    store, path = pafs.FileSystem.from_uri(folder)
    return store, f"{path}/tokens-{shard:06d}.bin"


def write_token_shards(documents: DataFrame, folder: str, vocabulary: str, length: int = 2048, key: int = 1, shard_sequences: int = 8192) -> DataFrame:
    """Write all texts' tokens to ``folder`` in permuted order and return where each sequence lies.

    ``folder`` is a new one on storage that all executors reach. Returns
    ``slot, shard, position`` (bytes), ``crc32``. Repeated rows are written
    each, NULL and empty texts are one end token; an empty table writes nothing.
    """
    spark = documents.sparkSession
    stored = materialize(token_sequences(documents, vocabulary, length), "token-sequences")
    parts = sorted((r["part"], r["count"]) for r in stored.groupBy("part").count().collect())  # one row per task
    ends = np.cumsum([n for _, n in parts], dtype=np.int64)
    total = int(ends[-1]) if parts else 0
    first = spark.sparkContext.broadcast({p: int(e) - n for (p, n), e in zip(parts, ends, strict=True)})

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("number").to_numpy() + np.array([first.value[p] for p in batch.column("part").to_pylist()], np.int64)
            slot = permuted(numbers, total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(slot // shard_sequences, pa.int32()), batch.column("tokens")], ["slot", "shard", "tokens"])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, attempt = zstandard.ZstdDecompressor().decompress, TaskContext.get().taskAttemptId()
        shard, file, started = None, None, None

        def finish() -> None:
            if file:
                file.close()
                started[0].move(f"{started[1]}.{attempt}", started[1])  # a shard is there whole or not at all

        for batch in batches:
            at, sums = [], []
            for slot, own, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != shard:
                    finish()
                    shard, started = own, _shard(folder, own)
                    started[0].create_dir(os.path.dirname(started[1]))
                    file = started[0].open_output_stream(f"{started[1]}.{attempt}")
                tokens = unpack(packed)
                file.write(tokens)
                at.append(slot % shard_sequences * len(tokens))
                sums.append(zlib.crc32(tokens))
            yield pa.RecordBatch.from_arrays([batch.column("slot"), batch.column("shard"), pa.array(at, pa.int64()), pa.array(sums, pa.int64())], ["slot", "shard", "position", "crc32"])
        finish()

    shards = max(1, -(-total // shard_sequences))
    placed = stored.mapInArrow(place, "slot long, shard int, tokens binary").repartitionById(shards, F.col("shard"))
    written = placed.sortWithinPartitions("slot").mapInArrow(write, "slot long, shard int, position long, crc32 long")
    return materialize(written, "token-shards")


def read_sequences(folder: str, slot: int, count: int, length: int = 2048, shard_sequences: int = 8192) -> Iterator[np.ndarray]:
    """``count`` sequences in training order from ``slot`` on (fewer at the end)."""
    size = length * TOKEN.itemsize
    while count > 0:
        store, path = _shard(folder, slot // shard_sequences)
        if store.get_file_info(path).type == pafs.FileType.NotFound:
            return
        with store.open_input_file(path) as file:
            file.seek(slot % shard_sequences * size)
            for _ in range(min(count, shard_sequences - slot % shard_sequences)):
                if not (tokens := file.read(size)):
                    return
                yield np.frombuffer(tokens, TOKEN)
                slot, count = slot + 1, count - 1
