"""Distinct listeners over any range of days, from a daily summary instead of the event log.

Listeners get numbers, those of one location next to each other, and the summary
has one bit for each listener, day and location. Bitmaps of several days are
merged by OR, so a listener of many days counts once and all counts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators.days import daily_levels
from starmart.operators.ids import sequence_id
from starmart.plans import music


def daily_listeners(events: DataFrame) -> DataFrame:
    """One row per UTC day, location and signed-in listener with a play there."""
    day = F.to_date(epoch_ms_to_timestamp("ts"))
    return music.plays(events, signed_in=True).where("ts is not null").select(day.alias("day"), "location", "userId").distinct()


def daily_bitmaps(daily: DataFrame) -> DataFrame:
    """The summary: ``day, location, bucket, listeners``, a bitmap of the bucket's listener numbers."""
    home = daily.groupBy("userId").agg(F.min("location").alias("home"))
    numbers = sequence_id(home, "number", order=["home", "userId"], keep=["userId"])
    numbered = daily.join(numbers, "userId")
    bucket = F.bitmap_bucket_number("number").alias("bucket")
    return numbered.groupBy("day", "location", bucket).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("listeners"))


def listeners_between(bitmaps: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Distinct listeners per location from ``first_day`` to ``last_day``, both included."""
    merged = bitmaps.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    merged = merged.groupBy("location", "bucket").agg(F.bitmap_or_agg("listeners").alias("listeners"))
    return merged.groupBy("location").agg(F.sum(F.bitmap_count("listeners")).alias("listeners"))


def rolling_listeners(daily: DataFrame, days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """For every day and location, the distinct listeners of the last ``days`` days, for each number of days.

    A listener's day counts for the days after it until the window ends or the
    listener's next day takes over, whichever comes first. So each row of
    ``daily`` gives one step up and one down, however long the window is, and
    counts are running sums of these steps. A row appears while the longest
    window has a listener.
    """
    upcoming = F.lead("day").over(Window.partitionBy("location", "userId").orderBy("day"))
    ends = [F.least(F.date_add("day", n), F.coalesce(upcoming, F.date_add("day", n))) for n in days]
    counts = [f"listeners_{n}" for n in days]
    steps = daily.select("location", F.array(
        F.struct(F.col("day").alias("at"), *[F.lit(1).alias(c) for c in counts]),
        *[F.struct(e.alias("at"), *[F.lit(-1 if c == own else 0).alias(c) for c in counts]) for own, e in zip(counts, ends, strict=True)],
    ).alias("steps")).select("location", F.inline("steps"))
    rows = daily_levels(steps, "location", counts, f"listeners_{max(days)}", last=daily.agg(F.max("day")))
    return rows.select("day", "location", *counts)


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

ROLLING_ACTIVE_LISTENERS_SQL = """
WITH p AS (
  SELECT DISTINCT CAST(make_timestamp(ts * 1000) AS DATE) AS d, location, userId
  FROM play_log WHERE page = 'NextSong' AND userId <> ''
), days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM p)
SELECT day, location, count(DISTINCT userId) FILTER (d = day) AS listeners_1,
       count(DISTINCT userId) FILTER (d > day - 7) AS listeners_7, count(DISTINCT userId) AS listeners_30
FROM days JOIN p ON d BETWEEN day - 29 AND day GROUP BY ALL
"""
