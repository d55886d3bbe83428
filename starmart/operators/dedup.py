"""One row per key, chosen by an ordering, as a partially aggregated group-by.

A window with ``row_number`` would send every row of a key to one task; a hot
key (one listener writing a tenth of all lines) would then be sorted by a
single task. ``min``/``max`` over a struct that starts with the ordering
columns is an ordinary aggregate, so each task reduces its rows to one per key
before the shuffle and no key ever holds more than one row per map task.
Struct comparison is lexicographic with NULL smallest, which is the ascending,
nulls-first order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _packed(order: Sequence, cols: Sequence[str]) -> Column:
    return F.struct(
        *[_c(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(f"_v{j}") for j, c in enumerate(cols)],
    )


def first_last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    first: Sequence[str] = (),
    last: Sequence[str] = (),
) -> DataFrame:
    """Per key, ``first`` columns from the first row and ``last`` columns from the last row."""
    aggs = []
    if first:
        aggs.append(F.min(_packed(order, first)).alias("_first"))
    if last:
        aggs.append(F.max(_packed(order, last)).alias("_last"))
    grouped = df.groupBy(*keys).agg(*aggs)
    return grouped.select(
        *keys,
        *[F.col(f"_first._v{j}").alias(c) for j, c in enumerate(first)],
        *[F.col(f"_last._v{j}").alias(c) for j, c in enumerate(last)],
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, payload: Sequence[str] | None = None) -> DataFrame:
    """The payload of the first row of each key in ascending ``order``."""
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    return first_last_per_key(df, keys, order, first=payload)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, payload: Sequence[str] | None = None) -> DataFrame:
    """The payload of the last row of each key in ascending ``order``."""
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    return first_last_per_key(df, keys, order, last=payload)
