"""Versioned tables: what readers see during changes, conflicts and removal."""

from __future__ import annotations

import os

import pytest

from starmart.sinks.files import write_observed


def rows(spark, first, last):
    return spark.range(first, last)


def ids(df):
    return sorted(r.id for r in df.collect())


def test_counts_are_taken_while_writing(spark, scratch):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a int, b string")
    assert write_observed(df, f"{scratch}/t", ["a", "b"]) == {"rows": 3, "nulls": {"a": 1, "b": 2}}
    assert write_observed(df.limit(0), f"{scratch}/none", ["a"]) == {"rows": 0, "nulls": {"a": 0}}
    assert write_observed(spark.createDataFrame([], "a int"), f"{scratch}/empty", ["a"]) == {"rows": 0, "nulls": {"a": 0}}
