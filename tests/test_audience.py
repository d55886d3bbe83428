"""Listener bitmaps of any period against direct counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans import audience
from starmart.sources.tables import read_raw
from tests.compare import assert_same, duck


def test_periods_from_the_daily_summary(spark, table_set):
    daily = audience.daily_listeners(read_raw(spark, table_set, "play_log")).cache()
    bitmaps = audience.daily_bitmaps(daily).cache()
    for first, last in (("2018-11-01", "2019-01-31"), ("2018-11-20", "2018-12-02"), ("2018-12-31", "2018-12-31"), ("2020-01-01", "2020-02-01")):
        direct = daily.where(F.col("day").between(first, last)).groupBy("location").agg(F.count_distinct("userId").alias("listeners"))
        assert sorted(map(str, audience.listeners_between(bitmaps, first, last).collect())) == sorted(map(str, direct.collect()))


def test_rolling_counts(spark, table_set):
    daily = audience.daily_listeners(read_raw(spark, table_set, "play_log"))
    assert_same(audience.rolling_listeners(daily), duck(table_set), audience.ROLLING_ACTIVE_LISTENERS_SQL)
    assert audience.rolling_listeners(daily.limit(0)).count() == 0
