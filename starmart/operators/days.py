"""Levels that change on some days, told for every day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_levels(steps: DataFrame, group: str, running: Sequence[str], held: str, on_day: Sequence[str] = (), last: DataFrame | None = None) -> DataFrame:
    """One row per ``group`` and day while the running sum of ``held`` is above zero.

    ``steps`` has ``group``, a date ``at`` and changes: columns of ``running``
    are summed up to each day, those of ``on_day`` count on their own day only.
    Rows end the day before the next step, or on the one date in ``last``. Each
    task sums its steps per day first, so a hot group sends one row per day.
    """
    changes = steps.groupBy(group, "at").agg(*[F.sum(c).alias(c) for c in (*running, *on_day)])
    by_day = Window.partitionBy(group).orderBy("at")
    levels = changes.select(group, "at", F.date_sub(F.lead("at").over(by_day), 1).alias("until"), *[F.sum(c).over(by_day).cast("long").alias(c) for c in running], *on_day)
    levels = levels.where(F.col(held) > 0)
    if last is not None:
        levels = levels.crossJoin(F.broadcast(last.toDF("last"))).where("at <= last").withColumn("until", F.least("until", "last"))
    days = levels.select("*", F.posexplode(F.sequence("at", "until")).alias("later", "day"))
    return days.select(group, "day", *running, *[F.when(F.col("later") == 0, F.col(c)).otherwise(0).cast("long").alias(c) for c in on_day])
