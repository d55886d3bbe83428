"""Key-conflict rules of keyed tables as pure functions on DataFrames.

Each returns the merged table; callers write it to a new location and switch
to it, since a Parquet table cannot be overwritten while it is being read.
All three are partially aggregated group-bys (see ``dedup``), so a hot key
costs one row per map task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dedup import first_last_per_key, first_per_key, last_per_key


def _tagged(target: DataFrame, new: DataFrame, order: Sequence[str]) -> tuple[DataFrame, list]:
    cols = target.columns
    stored = target.select(*cols, F.lit(0).alias("_batch"), *[F.lit(None).cast(new.schema[c].dataType).alias(f"_ord_{c}") for c in order])
    incoming = new.select(*cols, F.lit(1).alias("_batch"), *[F.col(c).alias(f"_ord_{c}") for c in order])
    return stored.unionByName(incoming), ["_batch", *[f"_ord_{c}" for c in order]]


def insert_ignore(target: DataFrame, new: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Insert new rows whose key is not stored; the first new row per key wins.

    Stored rows always beat new ones, so replaying a batch changes nothing.
    ``order`` names columns of ``new`` that rank rows within the batch.
    """
    both, ordering = _tagged(target, new, order)
    return first_per_key(both, list(key), ordering, [c for c in target.columns if c not in key]).select(*target.columns)


def upsert_columns(target: DataFrame, new: DataFrame, key: Sequence[str], update: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Insert new keys; on conflict take ``update`` columns from the last new row.

    Columns not listed in ``update`` come from the first row of the key (the
    stored one if any), listed columns from the last row (the batch's latest
    if the key is in the batch).
    """
    both, ordering = _tagged(target, new, order)
    keep = [c for c in target.columns if c not in key and c not in update]
    return first_last_per_key(both, list(key), ordering, first=keep, last=list(update)).select(*target.columns)


def upsert_rows(target: DataFrame, new: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """An insert on an existing key replaces the whole row; the last new row wins."""
    both, ordering = _tagged(target, new, order)
    return last_per_key(both, list(key), ordering, [c for c in target.columns if c not in key]).select(*target.columns)
