"""Time conversions and calendar parts (session time zone must be UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 0 of the statistical-package date numbering used by the arrival extracts.
SAS_EPOCH = "1960-01-01"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(c))


def epoch_ms_to_second(c) -> Column:
    """Epoch milliseconds to a timestamp truncated to the whole second."""
    return F.date_trunc("second", F.timestamp_millis(_col(c)))


def weekday_number(ts, convention: str) -> Column:
    """Day of week under one of three numberings.

    ``monday0``: Monday 0 .. Sunday 6; ``sunday0``: Sunday 0 .. Saturday 6;
    ``sunday1``: Sunday 1 .. Saturday 7.
    """
    ts = _col(ts)
    if convention == "monday0":
        return F.weekday(ts)
    if convention == "sunday0":
        return F.dayofweek(ts) - F.lit(1)
    if convention == "sunday1":
        return F.dayofweek(ts)
    raise ValueError(f"unknown weekday convention {convention!r}")


def calendar_parts(ts, weekday: str, with_hour: bool = True) -> list[Column]:
    """hour, day, week (ISO-8601), month, year and weekday of a timestamp."""
    ts = _col(ts)
    parts = []
    if with_hour:
        parts.append(F.hour(ts).alias("hour"))
    parts += [
        F.dayofmonth(ts).alias("day"),
        F.weekofyear(ts).alias("week"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        weekday_number(ts, weekday).alias("weekday"),
    ]
    return parts


def sas_date(c) -> Column:
    """Days since 1960-01-01 (a double) to a date, flooring the fraction."""
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), F.floor(_col(c)).try_cast("int"))


def sas_date_or_null(c) -> Column:
    """As ``sas_date`` but at midnight as a timestamp; day 0 and NULL give NULL."""
    c = _col(c)
    return F.when(c != F.lit(0), sas_date(c).cast("timestamp"))
