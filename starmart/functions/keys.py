"""Hashed keys and whole-number decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(session, start_time) -> Column:
    """Lower-case hex MD5 of the session number followed by the second-precision time text."""
    s = F.col(session) if isinstance(session, str) else session
    t = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.md5(F.concat(s.cast("string"), F.date_format(t, "yyyy-MM-dd HH:mm:ss")))


def to_whole_decimal(c, precision: int = 18) -> Column:
    """A decimal of scale 0, rounding half away from zero (218.5 gives 219); NULL if out of range."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(f"decimal({precision},0)")
