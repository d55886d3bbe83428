"""Steps of the loads that only show when something goes wrong or one key is hot (all rows made up)."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from starmart.plans import activity, loads
from starmart.schemas import PLAY_LOG, SONG_RECORD
from starmart.sinks.files import write_clustered
from starmart.sinks.tables import load_from_sql
from starmart.streaming.hourly_counts import current_counts, run_hourly_counts
from tests.fixtures import EVENTS, SONGS
from tests.test_streaming import EVENT_NAMES, _land_json


def test_hourly_counts_start_with_a_file_without_plays(spark, scratch):
    page = EVENT_NAMES.index("page")
    _land_json(f"{scratch}/logs", "a.json", [e[:page] + ("Home",) + e[page + 1 : 18] for e in EVENTS[:2]], EVENT_NAMES)
    run_hourly_counts(spark, f"{scratch}/logs", f"{scratch}/state")
    assert current_counts(spark, f"{scratch}/state").count() == 0
    _land_json(f"{scratch}/logs", "b.json", [e[:18] for e in EVENTS], EVENT_NAMES)
    run_hourly_counts(spark, f"{scratch}/logs", f"{scratch}/state")
    assert current_counts(spark, f"{scratch}/state").count() > 0


def test_a_hot_key_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(4000).select(F.when(F.col("id") < 3000, "hit").otherwise(F.col("id").cast("string")).alias("song"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_clustered(rows, f"{scratch}/songs", ["song"], ["id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [spark.read.parquet(p).count() for p in glob.glob(f"{scratch}/songs/*.parquet")]
    assert sum(sizes) == 4000 and max(sizes) < 1500


def test_a_dimension_is_reloaded_by_sql(spark, scratch):
    lines = spark.createDataFrame([("1", "Here"), ("1", "Here"), ("2", "Here"), ("", "There"), ("3", None)], "userId string, location string")
    sql, table = "SELECT location, COUNT(DISTINCT userId) AS listeners FROM lines WHERE userId <> '' AND location IS NOT NULL GROUP BY location", f"places_{os.path.basename(scratch).replace('-', '_')}"
    for _ in range(2):
        loaded = load_from_sql(spark, sql, table, "insert-delete", {"lines": lines}, path=f"{scratch}/places")
        assert [tuple(r) for r in loaded.collect()] == [("Here", 2)]


def test_the_lake_load_without_a_match_has_an_empty_fact(spark, scratch):
    events, records = spark.createDataFrame(EVENTS, PLAY_LOG), spark.createDataFrame(SONGS, SONG_RECORD)
    assert loads.lake_star_load(events.withColumn("song", F.lit("unknown")), records, f"{scratch}/lake").count() == 0


def test_retention_of_the_last_week_is_unknown(spark):
    day = 86_400_000
    monday = 1_541_376_000_000  # 2018-11-05
    base = dict.fromkeys(PLAY_LOG.fieldNames())
    rows = [{**base, "page": "NextSong", "level": "free", "userId": u, "ts": monday + d * day, "sessionId": 1, "itemInSession": d} for u, d in (("1", 0), ("2", 1), ("1", 8))]
    got = activity.weekly_listener_retention(spark.createDataFrame(rows, PLAY_LOG)).orderBy("week_start").collect()
    assert [(r.listeners, r.retained, r.retention) for r in got] == [(2, 1, 0.5), (1, None, None)]
