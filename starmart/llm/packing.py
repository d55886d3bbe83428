"""Documents packed whole into as few fixed-length sequences as possible.

Only lengths matter for which pieces share a sequence, and there are at most as
many lengths as a sequence has tokens. So the plan is made for the histogram of
lengths, which stays this small for any collection: each entry is a filling (the
lengths in one sequence) and how often it is used. Pieces then find their place
by their number among the pieces of their length.
"""

from __future__ import annotations

import random
import sys
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tokens import chunk_ids
from starmart.session import materialize

Plan = list[tuple[int, list[int]]]
_OPEN = 3  # fillings that may be left with room while pieces are exchanged
_PIECE = ("doc_id", "piece", "start", "length", "ids_crc32")


def _fits(counts: dict[int, int], sizes: list[int], room: int, most: int, depth: int = 4, every: bool = False) -> list[list[int]]:
    """Fillings for ``room`` that no other one dominates, least waste first.

    A filling is dominated if one of its pieces could be swapped for a larger
    one that is left, so the last piece is always the largest that fits.
    ``sizes`` has the lengths left, largest first. Unless ``every`` one is asked
    for, the first without waste ends the search.
    """
    found: list[tuple[int, list[int]]] = []
    tries = 0

    def go(room: int, first: int, chosen: list[int]) -> bool:
        nonlocal tries
        tries += 1
        low, high = first, len(sizes)
        while low < high:  # the largest piece that fits
            mid = (low + high) // 2
            low, high = (low, mid) if sizes[mid] <= room else (mid + 1, high)
        at = low
        while at < len(sizes) and counts[sizes[at]] - chosen.count(sizes[at]) <= 0:
            at += 1
        if at == len(sizes):
            found.append((room, chosen))
            return (room == 0 and not every) or tries > most
        if len(chosen) >= depth:  # the rest greedily
            rest = list(chosen)
            while at < len(sizes):
                if sizes[at] <= room and counts[sizes[at]] > rest.count(sizes[at]):
                    rest.append(sizes[at])
                    room -= sizes[at]
                else:
                    at += 1
            found.append((room, rest))
            return (room == 0 and not every) or tries > most
        for i in range(at, len(sizes)):
            if counts[sizes[i]] > chosen.count(sizes[i]) and go(room - sizes[i], i, [*chosen, sizes[i]]):
                return True
            if tries > most:
                return True
        return False

    go(room, 0, [])
    return [c for _, c in sorted(found, key=lambda f: (f[0], len(f[1])))]


def _best_fit(counts: dict[int, int], capacity: int, effort: int) -> Plan:
    """Fill around the largest piece with the least waste, as often as that filling is possible."""
    counts, plan = {s: n for s, n in counts.items() if n}, []
    sizes = sorted(counts, reverse=True)
    while sizes:
        largest = sizes[0]
        counts[largest] -= 1
        filling = [largest, *_fits(counts, sizes, capacity - largest, effort)[0]]
        counts[largest] += 1
        times = min(counts[s] // filling.count(s) for s in set(filling))
        plan.append((times, filling))
        for s in filling:
            counts[s] -= times
        sizes = [s for s in sizes if counts[s]]
    return plan


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no plan can go below.

    Pieces over half a sequence need one each. Of the others, those of a length
    or more have to fit beside them or in further ones; the bound is the largest
    over all such lengths. Large pieces beside which none of these fits give no room.
    """
    number, total = [0], [0]  # of the pieces up to each length
    for size in range(1, capacity + 1):
        number.append(number[-1] + counts.get(size, 0))
        total.append(total[-1] + size * counts.get(size, 0))
    half, best = capacity // 2, 0
    for size in range(1, half + 2):
        room = (number[capacity - size] - number[half]) * capacity - (total[capacity - size] - total[half]) if capacity - size > half else 0
        best = max(best, number[-1] - number[half] + max(0, -(-(total[half] - total[size - 1] - room) // capacity)))
    return best


def _fullest(pieces: list[int], capacity: int) -> list[int]:
    """Pieces that fill a sequence as far as any of ``pieces`` can; their order decides between equal ones."""
    mask, sums = (1 << capacity + 1) - 1, [1]  # bit n: some of the pieces so far have n tokens
    for size in pieces:
        sums.append((sums[-1] | sums[-1] << size) & mask)
    left, chosen = sums[-1].bit_length() - 1, []
    for at in range(len(pieces) - 1, -1, -1):
        if not sums[at] >> left & 1:
            chosen.append(pieces.pop(at))
            left -= chosen[-1]
    return chosen


def _exchanged(plan: Plan, capacity: int, least: int, rounds: int) -> Plan:
    """``plan`` with fewer sequences where exchanges of pieces between fillings save some.

    Each round takes the emptiest fillings and a few others as often as all of
    them are used, and fills their pieces in anew. What is left over changes
    from round to round until it fits into fewer sequences.
    """
    chance = random.Random(5)
    entries = [(capacity - sum(f), n, f) for n, f in plan]
    used = sum(n for n, _ in plan)
    work = 700 * rounds  # many pieces or fillings take more of it
    while used > least and work > 0:
        entries.sort(key=lambda e: -e[0] * e[1])
        picked = {*range(min(len(entries), chance.randint(2, 5)))}
        often = min(entries[i][1] for i in picked)
        others = [chance.randrange(len(entries)) for _ in range(12)]
        picked |= {*[i for i in others if entries[i][1] >= often][: chance.randint(1, 4)]}
        times = min(entries[i][1] for i in picked)
        pieces = [s for i in picked for s in entries[i][2]]
        work -= 50 + len(pieces) * len(picked) + len(entries) // 8
        chance.shuffle(pieces)
        new = []
        while pieces and len(new) <= len(picked):
            new.append(_fullest(pieces, capacity))
        before, after = (sum(sorted(capacity - sum(f) for f in fillings)[:-_OPEN]) for fillings in ([entries[i][2] for i in picked], new + [[]] * (len(picked) - len(new))))
        if pieces or len(new) > len(picked) or after > before:
            continue
        used -= times * (len(picked) - len(new))
        for i in picked:
            waste, n, filling = entries[i]
            entries[i] = (waste, n - times, filling)
        entries = [e for e in entries if e[1]] + [(capacity - sum(f), times, f) for f in new]
    merged: dict[tuple[int, ...], int] = {}
    for _, n, filling in entries:
        key = tuple(sorted(filling, reverse=True))
        merged[key] = merged.get(key, 0) + n
    return [(n, list(f)) for f, n in merged.items()]


def _halved(counts: dict[int, int], capacity: int, effort: int, rounds: int) -> Plan:
    """A plan for half of ``counts`` used twice, with the odd pieces; exchanges save sequences at each step.

    So the waste doesn't grow with the number of pieces.
    """
    plan = _best_fit(counts, capacity, effort)
    least = least_sequences(counts, capacity)
    if sum(n for n, _ in plan) > least and max(counts.values()) > 7:
        half = _halved({s: n // 2 for s, n in counts.items() if n > 1}, capacity, effort, rounds)
        twice = [(2 * n, f) for n, f in half] + _best_fit({s: n % 2 for s, n in counts.items()}, capacity, effort)
        plan = min(twice, plan, key=lambda p: sum(n for n, _ in p))
    return _exchanged(plan, capacity, least, rounds)


def plan_fillings(counts: dict[int, int], capacity: int, effort: int = 400, branches: int = 3_000) -> Plan:
    """How often to use which filling, so that all pieces of ``counts`` (length: number) are placed.

    Best fit, then exchanges between fillings, give the first plan. If it needs
    more sequences than the lower bound, fillings around each largest piece are
    tried, each with how often it is used, as long as their waste leaves room
    for a better plan. ``effort`` bounds the fillings looked at for a piece,
    ``branches`` the exchanges and the fillings tried in all; the plan is
    complete whatever they are.
    """
    best = _halved(counts, capacity, effort, branches)
    total = sum(s * n for s, n in counts.items())
    least = least_sequences(counts, capacity)
    used = sum(n for n, _ in best)
    if used == least:
        return best
    tries, left = 0, dict(counts)

    def use(filling: list[int], times: int) -> None:
        for s in filling:
            left[s] -= times

    def go(plan: Plan, bins: int, waste: int) -> bool:
        """Whether the lower bound was reached, or the tries are used up."""
        nonlocal best, used, tries
        sizes = sorted((s for s, n in left.items() if n), reverse=True)
        if not sizes:
            if bins < used:
                best, used = list(plan), bins
            return used == least
        left[sizes[0]] -= 1
        fits = _fits(left, sizes, capacity - sizes[0], effort, every=True)
        left[sizes[0]] += 1
        for fit in fits:
            filling = [sizes[0], *fit]
            lost = capacity - sum(filling)
            spare = (used - 1) * capacity - total - waste
            if lost > spare:
                break  # the fillings come by waste: none of the others can save a sequence
            most = min(left[s] // filling.count(s) for s in set(filling))
            for times in range(min(most, spare // lost) if lost else most, 0, -1):
                tries += 1
                if tries > branches:
                    return True
                use(filling, times)
                done = go([*plan, (times, filling)], bins + times, waste + lost * times)
                use(filling, -times)
                if done:
                    return True
        return False

    depth = sys.getrecursionlimit()
    sys.setrecursionlimit(max(depth, 10_000))
    try:
        go([], 0, 0)
    finally:
        sys.setrecursionlimit(depth)
    return best


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut every ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32``."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = chunk_ids(vocabulary), end_id.to_bytes(4, "little")
        for batch in batches:
            rows, cols = [], ([], [], [], [])
            for row, text in enumerate(batch.column("text")):
                packed = ids.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(packed), 4 * capacity)):
                    part = packed[at : at + 4 * capacity]
                    rows.append(row)
                    for col, value in zip(cols, (piece, at // 4, len(part) // 4, zlib.crc32(part)), strict=True):
                        col.append(value)
            arrays = [pa.array(c, t) for c, t in zip(cols, (pa.int32(), *[pa.int64()] * 3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), *arrays], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Where each document's tokens go: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its ids and ``end_id``. It stays whole in one sequence of
    ``capacity`` tokens unless it is longer; then it is cut into full pieces and
    a rest. ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's. NULL and empty texts are one ``end_id``; repeated rows are
    packed each; an empty table gives no rows.
    """
    spark = documents.sparkSession
    spread = 64  # a length that many pieces have is numbered in so many parts
    stored = materialize(token_pieces(documents, vocabulary, capacity, end_id).withColumn("own", F.monotonically_increasing_id()), "pieces")
    full = stored.where(F.col("length") == capacity).select(*_PIECE, (-1 - F.col("own")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pieces = stored.where(F.col("length") < capacity).withColumn("part", F.pmod("own", F.lit(spread)))
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).collect()  # at most capacity x spread small rows
    counts: dict[int, int] = {}
    before = []
    for r in sorted(parts, key=lambda r: (r["length"], r["part"])):
        before.append((r["length"], r["part"], counts.get(r["length"], 0)))
        counts[r["length"]] = counts.get(r["length"], 0) + r["n"]

    # A full piece is a sequence of its own. Others of one length, by number, take the fillings' places for it one after the other.
    places, used, first = [], dict.fromkeys(counts, 0), 0
    for times, filling in plan_fillings(counts, capacity):
        offset = 0
        for size in filling:
            places.append((size, used[size], used[size] + times, first - used[size], offset))
            used[size] += times
            offset += size
        first += times

    numbered = pieces.join(F.broadcast(spark.createDataFrame(before, "length long, part long, before long")), ["length", "part"])
    order = Window.partitionBy("length", "part").orderBy("own")
    numbered = numbered.withColumn("number", F.col("before") + F.row_number().over(order) - 1)
    # a few thousand places at most: each filling uses up one length
    by_size: dict[int, list] = {}
    for size, *place in places:
        by_size.setdefault(size, []).append(tuple(place))
    table = spark.createDataFrame([(s, p) for s, p in by_size.items()], "length long, places array<struct<low:long,high:long,shift:long,offset:long>>")
    placed = numbered.join(F.broadcast(table), "length").withColumn("place", F.filter("places", lambda p: (p["low"] <= F.col("number")) & (F.col("number") < p["high"]))[0])
    return full.unionByName(placed.select(*_PIECE, (F.col("number") + F.col("place.shift")).alias("sequence_id"), F.col("place.offset").alias("offset")))
