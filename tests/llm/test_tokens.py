"""Token ids, counts, packing and shards: exact round trips against the tokenizer itself."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starmart.llm.packing import pack_documents, plan_fillings
from starmart.llm.token_counts import length_histogram
from starmart.llm.token_shards import permuted, read_sequences, write_token_shards
from starmart.llm.tokens import chunk_ids, word_vocabulary
from tests.llm.made import documents, odd_texts


def ids_of(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(word_vocabulary()).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a\x1c.b  c", "Ünï, \"don't.\" x́ H̱ ΑΣ. İx ½. ’s", "it's.'s a≮ b!?x 12,5", "<|endoftext|> hi", "\t\xa0x\x85 y\r\nz", *(t for _, t in odd_texts() if t)])
def test_chunks_give_the_ids_of_the_whole_text(text):
    assert np.frombuffer(chunk_ids(word_vocabulary()).encode(text), "<u4").tolist() == ids_of(text)


def test_random_texts_give_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    known, chunks, chance = Tokenizer.from_file(word_vocabulary()), chunk_ids(word_vocabulary()), random.Random(8)
    parts = ["VALİSİ", "İ", ".", "!?", "'s", "'S", "ﬁ", "ß", "Σ", "\u0307", "e\u0301", "\u0338", "=", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|", "|>", " ", "  ", "\n", "\t", "\xa0", "a", "Word", "12", "_", "漢字", "\u200b", "🙂"]
    for _ in range(20_000):
        text = "".join(chance.choice(parts) for _ in range(chance.randint(1, 7)))
        assert np.frombuffer(chunks.encode(text), "<u4").tolist() == known.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_limit_of_the_histogram(spark):
    sizes = [len(ids_of(t)) for _, t in odd_texts()]
    rows = length_histogram(documents(spark, odd_texts()), word_vocabulary()).collect()
    assert sum(r.documents for r in rows) == len(sizes)
    for r in rows:
        assert r.truncated_tokens == sum(min(s, r.length) for s in sizes)
        assert r.lost_tokens == sum(max(0, s - r.length) for s in sizes)
        assert r.longer_documents == sum(s > r.length for s in sizes)
        assert r["quantile"] == pytest.approx(sum(s <= r.length for s in sizes) / len(sizes))
    assert length_histogram(documents(spark, []), word_vocabulary()).count() == 0


def test_plans_place_every_piece():
    chance = random.Random(1)
    for _ in range(100):
        counts = dict(Counter(chance.randint(1, 20) for _ in range(chance.randint(0, 14))))
        plan = plan_fillings(counts, 20)
        used = Counter()
        for times, filling in plan:
            assert sum(filling) <= 20
            used.update({s: times * filling.count(s) for s in set(filling)})
        assert used == Counter(counts)


def test_a_plan_better_than_best_fit_is_found():
    assert sum(n for n, _ in plan_fillings({6: 2, 5: 1, 4: 1, 3: 1, 7: 1, 9: 1}, 10)) == 5
    assert sum(n for n, _ in plan_fillings({7: 1, 5: 2, 4: 1, 3: 2, 2: 1, 1: 1}, 10)) == 3


def test_thousands_of_pieces_reach_the_lower_bound():
    chance, counts = random.Random(1), Counter()
    while counts.total() < 3_000:
        a, b = chance.randint(513, 1000), chance.randint(513, 1000)
        if 513 <= 2048 - a - b <= 1000:
            counts.update((a, b, 2048 - a - b))
    plan, used = plan_fillings(dict(counts), 2048), Counter()
    for times, filling in plan:
        assert sum(filling) <= 2048
        used.update({s: times * filling.count(s) for s in set(filling)})
    assert used == counts and sum(n for n, _ in plan) == 1_000


def test_packed_sequences_have_no_gap_or_overlap(spark):
    texts = odd_texts()
    rows = pack_documents(documents(spark, texts), word_vocabulary(), capacity=512).collect()
    want = Counter()
    for doc, text in texts:
        ids = np.array([*ids_of(text), 0], "<u4")
        want.update((doc, i, at, len(ids[at : at + 512]), zlib.crc32(ids[at : at + 512].tobytes())) for i, at in enumerate(range(0, len(ids), 512)))
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert pack_documents(documents(spark, []), word_vocabulary()).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 1000, 12_345])
def test_permutation_is_one_to_one(size):
    assert sorted(permuted(np.arange(size), size, 5)) == list(range(size))


def test_shards_hold_all_tokens_and_can_be_read_from_any_slot(spark, scratch):
    docs, texts = documents(spark, odd_texts()).repartition(3).cache(), odd_texts()
    where = write_token_shards(docs, f"file:{scratch}/shards", word_vocabulary(), length=64, shard_sequences=100).orderBy("slot").collect()
    every = list(read_sequences(f"file:{scratch}/shards", 0, 10**6, length=64, shard_sequences=100))
    assert [r.slot for r in where] == list(range(len(every)))
    assert [r.crc32 for r in where] == [zlib.crc32(s.tobytes()) for s in every]
    some = list(read_sequences(f"file:{scratch}/shards", 150, 120, length=64, shard_sequences=100))
    assert len(some) == 120 and all((a == b).all() for a, b in zip(some, every[150:], strict=False))
    found = Counter(t for s in every for t in s.tolist() if t)
    assert found == Counter(t for _, text in texts for t in ids_of(text) if t)
    assert write_token_shards(documents(spark, []), f"file:{scratch}/none", word_vocabulary()).count() == 0
