"""Merge properties, sequence ids and first/last picks on small made-up tables."""

from __future__ import annotations

from collections import Counter
from pyspark.sql import functions as F

from starmart.operators.dedup import first_last_per_key, first_per_key
from starmart.operators.merge import insert_ignore, upsert_columns, upsert_rows

SCHEMA = "k long, v string, o long"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_insert_ignore_replay_and_batch_split(spark):
    empty = spark.createDataFrame([], "k long, v string")
    b1 = spark.createDataFrame([(1, "a", 2), (1, "b", 1), (2, "c", 5)], SCHEMA)
    b2 = spark.createDataFrame([(2, "d", 0), (3, "e", 0)], SCHEMA)
    once = insert_ignore(empty, b1, ["k"], ["o"])
    assert _rows(once) == Counter({(1, "b"): 1, (2, "c"): 1})
    assert _rows(insert_ignore(once, b1, ["k"], ["o"])) == _rows(once)
    two = insert_ignore(once, b2, ["k"], ["o"])
    both = b1.withColumn("_b", F.lit(0)).unionByName(b2.withColumn("_b", F.lit(1)))
    assert _rows(two) == _rows(insert_ignore(empty, both, ["k"], ["_b", "o"]))
    assert _rows(two) == Counter({(1, "b"): 1, (2, "c"): 1, (3, "e"): 1})


def test_upserts(spark):
    stored = spark.createDataFrame([(1, "Ada", "free")], "k long, name string, level string")
    new = spark.createDataFrame([(1, "Ana", "paid", 2), (1, "Ann", "free", 1), (2, "Bo", "free", 1)],
                                "k long, name string, level string, o long")
    cols = _rows(upsert_columns(stored, new, ["k"], ["level"], ["o"]))
    assert cols == Counter({(1, "Ada", "paid"): 1, (2, "Bo", "free"): 1})
    rows = _rows(upsert_rows(stored, new, ["k"], ["o"]))
    assert rows == Counter({(1, "Ana", "paid"): 1, (2, "Bo", "free"): 1})


def test_first_per_key_nulls_sort_first(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, 5, "y"), (2, 3, None), (2, 3, "a")], "k long, o long, v string")
    got = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["o", "v"], ["v"]).collect()}
    assert got == {1: "x", 2: None}
    both = {r["k"]: (r["v"], r["o"]) for r in first_last_per_key(df, ["k"], ["o", "v"], first=["v"], last=["o"]).collect()}
    assert both == {1: ("x", 5), 2: (None, 3)}
