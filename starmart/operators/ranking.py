"""Top-k over a whole table or within groups.

A global top-k is ``orderBy(...).limit(k)``, which Spark runs as a per-task
top-k followed by a merge of k rows per task. A per-group top-k filters a
``row_number``; Spark then inserts a partial group limit before the shuffle,
so at most k rows per group leave each map task however large the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; give a total order for a repeatable answer."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)
