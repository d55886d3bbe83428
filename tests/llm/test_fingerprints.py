"""Fingerprints: equality, changes by paragraph and likeness."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starmart.llm.fingerprints import change_fingerprints, fingerprint_texts, likeness
from tests.llm.made import documents, odd_texts, prose


def test_equal_lines_give_equal_fingerprints(spark):
    texts = [*odd_texts(), (20, "b c d e\na"), (21, "a\nb c d e"), (22, "a\nb c d e\n"), (23, "a\na\nb c d e"), (24, "a b\nc d e"), (25, "\n" * 10_000)]
    got = fingerprint_texts(documents(spark, texts)).collect()
    assert len(got) == len(texts) and {r.score for r in got} == {"own"}
    lines = {tuple(sorted((r.text or "").split("\n"))): r.fingerprint for r in got}
    assert all(lines[tuple(sorted((r.text or "").split("\n")))] == r.fingerprint for r in got)
    assert len(set(lines.values())) == len(lines)
    assert fingerprint_texts(documents(spark, [])).count() == 0


def test_changes_equal_a_new_fingerprint(spark):
    chance = random.Random(4)
    before = {i: [prose(chance.randint(0, 30), 100 * i + k) for k in range(chance.randint(1, 8))] for i in range(30)}
    after, changes = {}, [(None, "x", 1), (3, None, 1), (3, "x", None)]
    for i, lines in before.items():
        gone = chance.sample(lines, chance.randint(0, len(lines) - 1))
        new = [prose(9, 7000 + i)] * chance.randint(0, 3)
        after[i] = [x for x in lines if x not in gone] + new
        changes += [(i, x, -lines.count(x)) for x in set(gone)] + [(i, x, 1) for x in new]
    after[99] = ["only", "added"]
    changes += [(99, "added", 1), (99, "only", 3), (99, "only", -2)]
    stored = fingerprint_texts(documents(spark, [(i, "\n".join(x)) for i, x in before.items()])).select("doc_id", "fingerprint")
    changed = change_fingerprints(stored, spark.createDataFrame(changes, "doc_id long, paragraph string, times int"))
    expected = fingerprint_texts(documents(spark, [(i, "\n".join(x)) for i, x in after.items()]))
    assert {r.doc_id: r.fingerprint for r in changed.collect()} == {r.doc_id: r.fingerprint for r in expected.collect()}


def test_likeness_follows_the_shared_part(spark):
    base, other = prose(800, 1).split(), prose(800, 2).split()
    shares = [0, 0.25, 0.5, 0.75, 0.9, 1]
    texts = [(int(100 * s), " ".join(base[: int(800 * s)] + other[int(800 * s) :])) for s in shares]
    marked = fingerprint_texts(documents(spark, texts).withColumn("base", F.lit(" ".join(base))), {"fingerprint": "text", "other": "base"})
    got = {r.doc_id: r.near for r in marked.select("doc_id", likeness("fingerprint", "other").alias("near")).collect()}
    assert got[100] == 1
    assert all(abs(got[int(100 * s)] - s) < 0.15 for s in shares)
    at_once = fingerprint_texts(documents(spark, texts).withColumn("base", F.lit(" ".join(base))), compared={"near": ("text", "base")})
    assert {r.doc_id: r.near for r in at_once.collect()} == got
    none = marked.select(likeness("fingerprint", F.lit(None).cast("string")).alias("near")).distinct().collect()
    assert [r.near for r in none] == [None]
