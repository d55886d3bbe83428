"""Secrets, personal data, benchmark passages, quality and neighbours against plain versions.

All credentials, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_passages, kept_text, remove_contaminated, with_contamination
from starmart.llm.nearest import finalists, nearest_neighbours
from starmart.llm.personal_data import KINDS, _score, find_personal_data, find_spans, luhn, mod97, redact
from starmart.llm.quality import fit_quality, keep_good, score_quality
from starmart.llm.secret_scan import Rule, find_secrets, trigram_query
from tests.llm.made import documents, odd_texts, prose


def scrambled(parts, count, seed, most=25):
    chance = random.Random(seed)
    return ["".join(chance.choice(parts) for _ in range(chance.randint(0, most))) for _ in range(count)]


SECRETS = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def test_secrets(spark):
    parts = ["secret", "Token", "passwd", "api_key", " ", "=", ":", '"', "abc", "é", "AKIA", "0123456789abcdef", "ABCDEFGH01234567", "\n", "."]
    texts = [*odd_texts(), *enumerate(scrambled(parts, 1500, 5))]
    got = find_secrets(documents(spark, texts)).collect()

    def by_hand(text):
        found = [(m.start(), i, k, m.end()) for i, (k, (p, keep)) in enumerate(SECRETS.items()) for m in re.finditer(p, text or "") if keep(m)]
        return tuple((k, a, b) for a, _, k, b in sorted(found))

    assert Counter((r.doc_id, r.text, tuple(tuple(s) for s in r.secrets if s.kind in SECRETS)) for r in got) == Counter((i, t, by_hand(t)) for i, t in texts)


def test_a_hundred_rules(spark):
    rules = tuple(Rule(f"k{i}", f"key{i:03d}x=[a-z]+") for i in range(100))
    texts = [(i, f"{'a ' * i}key{i:03d}x=abc; key{(i * 7) % 100:03d}x=d") for i in range(100)] + [(None, None)]
    got = find_secrets(documents(spark, texts), rules).collect()
    want = {i: sorted({(f"k{int(m[1])}", m.start(), m.end()) for m in re.finditer(r"key(\d+)x=[a-z]+", t)}) for i, t in texts if t}
    assert {r.doc_id: sorted(map(tuple, r.secrets)) for r in got if r.doc_id is not None} == want and len(got) == 101


def test_many_matches_in_one_text(spark):
    seconds = {}
    for count in (1_000, 10_000, 100_000):
        began = time.monotonic()
        spans = find_secrets(documents(spark, [(1, "é token=abcdef " * count)])).first().secrets
        seconds[count] = time.monotonic() - began
        assert [s.start for s in spans] == list(range(2, 15 * count, 15)) and {s.stop - s.start for s in spans} == {12}
    assert seconds[100_000] < 30 * max(seconds[10_000], 0.3)


def test_trigrams_that_a_rule_needs():
    assert trigram_query("(?:key|tok)en=[a-z]+") == [[frozenset({"key", "eye", "yen", "en="}), frozenset({"tok", "oke", "ken", "en="})]]
    assert trigram_query("[0-9a-f]{24,}") == []


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 12 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15),
}


def test_personal_data_spans():
    for text in scrambled(["a", "@", ".", "1", "25", "+", "-", " ", "(", "_", "%", "é", "4111111111111111", ".1.2.3", "a@b.c"], 20_000, 3):
        want = [(k, *m.span()) for k, (p, keep) in PERSONAL.items() for m in re.finditer(p, text) if keep(m[0], re.sub("[^0-9]", "", m[0]))]
        assert [s for s in find_spans(text) if s[0] != "iban"] == sorted(want, key=lambda s: (s[1], KINDS.index(s[0])))


def test_personal_data_in_rows(spark):
    rows = find_personal_data(documents(spark, [*odd_texts(), (20, "mail me: x.y@mail.example"), (21, "account GB82 WEST 1234 5698 7654 32")])).collect()
    found = {r.doc_id: [(s.kind, s.score) for s in r.personal] for r in rows if r.personal}
    assert len(rows) == len(odd_texts()) + 2 and found == {20: [("email", 1.0)], 21: [("iban", 1.0)]}
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")
    assert redact("to x@y.example, +44 20 7946 0018") == "to [email], [phone]" and redact(None) is None


def test_context_is_whole_words():
    # made-up numbers
    for text, sure in (("tel +44 20 7946 0018", 0.7), ("hotel +44 20 7946 0018", 0.6), ("+44 20 7946 0018 mobile", 0.7), ("+44 20 7946 0018 mobiles", 0.6)):
        span = next(s for s in find_spans(text) if s[0] == "phone")
        assert _score(text, *span) == sure
        assert redact(text, 0.7) == (text if sure < 0.7 else redact(text))


def test_account_numbers_beside_capitals():
    # made-up texts around the usual specimen numbers
    first, second = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text in (f"{first} BIC COBADEFFXXX", f"{first} {second}", f"AB12 {first} 7 EUR", f"{second} DE00 1"):
        assert [text[a:b] for kind, a, b in find_spans(text) if kind == "iban"] == [n for n in (first, second) if n in text]
    assert redact(f"{first} BIC COBADEFFXXX") == "[iban] BIC COBADEFFXXX"


def test_long_rows_of_digits_take_no_time():
    assert find_spans("1" * 300_000) == []


def test_benchmark_passages(spark):
    item, short = prose(20, 50), "Tiny Item"
    bench = spark.createDataFrame([(1, item), (1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    inside = f"{prose(10, 51)} {item.upper()}! {prose(5, 52)}"
    texts = [*odd_texts(), (20, inside), (21, "a tiny, item"), (22, f"{prose(700, 53)} {item}"), (23, " ".join(item.split()[:12]))]
    judged = with_contamination(find_passages(documents(spark, texts), bench))
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in judged.where("n_hit > 0").collect()}
    assert got == {20: (35, 20, [1], True), 21: (3, 2, [2], True), 22: (720, 20, [1], False)}
    kept = remove_contaminated(documents(spark, texts), bench)
    assert kept.count() == len(texts) - 2
    assert remove_contaminated(documents(spark, texts), bench.limit(0)).count() == len(texts)


def hits_by_hand(text, items, window):
    """Words of a text, which of them stand in windows of the items, and those items, by comparing all windows."""
    words, *listed = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in (text, *(t for _, t in items))]
    hit, found = set(), set()
    for (name, _), item in zip(items, listed, strict=True):
        size = min(window, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(name)
    return len(words), sorted(hit), found


@pytest.mark.parametrize("limits", [{}, {"block_words": 40, "share_words": 300}])
def test_benchmark_passages_against_all_windows(spark, limits):
    parts = ["a ", "B ", "c-", "É, ", "d", " ", "漢 ", "\n", "7 "]
    items = [*enumerate(scrambled(parts, 30, 8, 30)), (None, "É 7 É"), (3, "a a a a a a a"), (40, ""), (41, None), (42, " ".join(prose(200, 9).split()))]
    texts = [*odd_texts(), *enumerate(scrambled(parts, 300, 9, 60), 100), (500, f"x {prose(200, 9)} y"), (501, f"x {prose(200, 9)} y"), (502, None)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = find_passages(documents(spark, texts), bench, 6, **limits).collect()
    want = Counter((i, n, tuple(hit), frozenset(found)) for i, t in texts for n, hit, found in [hits_by_hand(t, items, 6)])
    assert Counter((r.doc_id, r.n_words, tuple(w for p in r.passages for w in range(p.start, p.stop)), frozenset(r["items"])) for r in got) == want
    assert all(len(set(r["items"])) == len(r["items"]) and all(a.stop < b.start for a, b in zip(r.passages, r.passages[1:], strict=False)) for r in got)


def test_long_passages_are_cut_from_texts_that_stay(spark):
    leak, short, text = prose(60, 60), prose(20, 61), prose(3000, 62)
    bench = spark.createDataFrame([("a", leak), ("b", short)], "item_id string, text string")
    texts = [(1, f"É, {text}: {leak.upper()}! {text} ({short})"), (2, f"{text} {short}"), (3, leak), (4, None)]
    kept = {r.doc_id: r.text for r in remove_contaminated(documents(spark, texts), bench).collect()}
    assert kept == {1: f"É, {text}: ! {text} ({short})", 2: texts[1][1], 4: None}
    assert kept_text(" one, two;three  four.", [(0, 1), (2, 4)], 1, 0) == " , two;."
    assert kept_text(" one, two;three  four.", [(0, 1), (2, 4)], 1, 1) == " one, two;."
    assert kept_text("one two three four", [(0, 1)], 4, 0) is None


def test_quality_on_held_out_texts(spark):
    texts = [(i, prose(60, i) if i % 3 else "BUY!! NOW!! " + prose(50, i).upper().replace(" ", "!! ")) for i in range(600)]
    docs = documents(spark, [*texts, (None, None), (1000, "")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(None, 1), (7, None)], "doc_id long, quality int")
    rows = score_quality(docs, fit_quality(docs, labels, F.col("doc_id") % 5 != 0)).collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 5 == 0]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held]) > 0.95
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0), F.lit(True))).collect()} == {0.5}


def test_filters_leave_own_columns_alone(spark):
    names = ["score", "items", "n_words", "n_hit", "passages", "contaminated", "row"]
    docs = documents(spark, odd_texts()).select("doc_id", "text", *[F.lit(f"own {n}").alias(n) for n in names])
    bench = spark.createDataFrame([(1, prose(60, 2))], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1), (11, 0)], "doc_id long, quality int")
    for kept in (remove_contaminated(docs, bench), keep_good(docs, fit_quality(docs, labels, F.lit(True)), 0.0)):
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert len(rows) > 10 and {tuple(r[2:]) for r in rows} == {tuple(f"own {n}" for n in names)}


@pytest.mark.parametrize("size", [3, 40, 64, 100])
def test_neighbours(spark, size):
    chance = np.random.default_rng(size)
    known = chance.standard_normal((400, size)).tolist()
    known[10] = known[11] = known[30]
    bad = [None, [0.0] * size, [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] * size, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*known, *bad])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, count=5, block=150).collect()
    found = {(r.query_id, r["rank"]): r.vec_id for r in got}
    vectors, same = np.array(known), 0
    for q in range(0, 400, 20):
        score = (vectors * vectors[q]).sum(axis=1)
        score[q] = -np.inf
        same += sum(found[q, i + 1] == v for i, v in enumerate(np.lexsort((np.arange(400), -score))[:5]))
    assert len(got) == 100 and same >= 98


def test_few_neighbours_are_scored_one_by_one():
    chance = np.random.default_rng(1)
    queries, known = chance.standard_normal((5, 48)), chance.standard_normal((600, 48))
    near = chance.random((5, 600)) < 0.8
    near[4] = np.arange(600) < 3
    score = np.where(near, [(known * q).sum(axis=1) for q in queries], -np.inf)
    left = finalists(queries, known, np.linalg.norm(known, axis=1), near, 20)
    assert left.sum(axis=1).tolist() == [20, 20, 20, 20, 3]
    assert all(set(np.flatnonzero(x)) == set(np.argsort(-s)[: x.sum()]) for x, s in zip(left, score, strict=True))


def test_equally_near_neighbours_go_by_id(spark):
    known = np.random.default_rng(2).standard_normal((60, 24)).tolist()
    rows = [(100 * copy + i, v) for copy in (3, 0, 2, 1) for i, v in enumerate(known)] + [(0, known[0]), (None, known[0]), (20, None)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, count=4).collect()
    assert sorted((r["rank"], r.vec_id) for r in got) == [(k, v) for k, v in enumerate((0, 100, 200, 300), 1) for _ in range(2)]
    assert {r.score for r in got} == {float((np.array(known[0]) ** 2).sum())}
