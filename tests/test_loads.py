"""Load jobs: written tables read back equal the pure builders; layouts and refusals."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from starmart.jobs import loads as jobs
from starmart.plans import loads, lookup, music, travel
from starmart.schemas import CONSOLIDATED_COLUMNS
from starmart.sources.tables import read_raw
from tests.compare import assert_same, duck, rows_of_spark
from collections import Counter


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    spark.conf.set("starmart.work.dir", str(tmp_path_factory.mktemp("work")))
    yield
    spark.conf.unset("starmart.work.dir")


def test_keyed_star_load_equals_keyed_fact_and_rerun_is_stable(spark, sf001, scratch):
    events, records = read_raw(spark, sf001, "play_log"), read_raw(spark, sf001, "song_records")
    first = loads.keyed_star_load(events, records, os.path.join(scratch, "a"))
    assert_same(first, duck(sf001), music.SONGPLAYS_KEYED_SQL)
    assert os.path.isdir(os.path.join(scratch, "a", "_loaded"))
    loads.keyed_star_load(events, records, os.path.join(scratch, "b"), previous=os.path.join(scratch, "a"))
    for t in ("songs", "artists", "users", "time", "songplays"):
        a = Counter(rows_of_spark(spark.read.parquet(os.path.join(scratch, "a", t))))
        b = Counter(rows_of_spark(spark.read.parquet(os.path.join(scratch, "b", t))))
        assert a == b, t


def test_lake_star_load_layout_and_refusal(spark, sf0001, scratch):
    events, records = read_raw(spark, sf0001, "play_log"), read_raw(spark, sf0001, "song_records")
    out = os.path.join(scratch, "lake")
    fact = loads.lake_star_load(events, records, out)
    expected = music.songplays_lake(events, records)
    assert Counter(rows_of_spark(fact, drop=("songplay_id",))) == Counter(rows_of_spark(expected, drop=("songplay_id",)))
    assert glob.glob(os.path.join(out, "songplays", "year=*", "month=*"))
    assert glob.glob(os.path.join(out, "songs", "year=*", "artist_id=*"))
    assert glob.glob(os.path.join(out, "time", "year=*", "month=*"))
    with pytest.raises(Exception):
        loads.lake_star_load(events, records, out)


def test_warehouse_star_load_equals_fact_and_buckets(spark, sf001, scratch):
    events, records = read_raw(spark, sf001, "play_log"), read_raw(spark, sf001, "song_records")
    fact = loads.warehouse_star_load(events, records, os.path.join(scratch, "wh"))
    expected = music.warehouse_plays(events, records)
    got = Counter(rows_of_spark(fact, drop=("songplay_id",)))
    assert got == Counter(rows_of_spark(expected))
    ids = sorted(r[0] for r in fact.select("songplay_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    assert os.path.isdir(os.path.join(scratch, "wh", "staging_songs_rejected"))


def test_travel_star_load_shares_passid(spark, sf001, scratch):
    tables = [read_raw(spark, sf001, t) for t in ("arrivals", "port_codes", "state_codes", "country_codes", "airport_codes")]
    out = os.path.join(scratch, "travel")
    fact = loads.travel_star_load(*tables, out)
    assert_same(fact, duck(sf001), travel.ARRIVALS_FACT_SQL, drop=("passid",))
    dates = spark.read.parquet(os.path.join(out, "dates"))
    joined = fact.join(dates.select("passid", F.col("arrivaldate").alias("d")), "passid")
    assert joined.count() == fact.count() == dates.count()
    assert joined.filter(F.col("d") != F.col("arrivaldate")).count() == 0
    assert glob.glob(os.path.join(out, "airports", "iso_country=US"))


def test_lookup_tables_load_round_trips_text(spark, sf001, scratch):
    log = read_raw(spark, sf001, "session_log")
    out = os.path.join(scratch, "lookup")
    rows = loads.lookup_tables_load(log, out)
    assert_same(rows, duck(sf001), lookup.CONSOLIDATE_EVENTS_SQL)
    csvs = glob.glob(os.path.join(out, "consolidated", "*.csv"))
    assert csvs
    for part in csvs:
        with open(part, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == ",".join(f'"{c}"' for c in CONSOLIDATED_COLUMNS)
    assert_same(spark.read.parquet(os.path.join(out, "plays_by_session")), duck(sf001), lookup.PLAYS_BY_SESSION_SQL)
    assert_same(spark.read.parquet(os.path.join(out, "listeners_by_song")), duck(sf001), lookup.LISTENERS_BY_SONG_SQL)


def test_job_wrappers_return_stored_tables(spark, sf001, work):
    con = duck(sf001)
    assert_same(jobs.consolidate_events(spark, sf001), con, lookup.CONSOLIDATE_EVENTS_SQL)
    assert_same(jobs.plays_by_user_session(spark, sf001), con, lookup.PLAYS_BY_USER_SESSION_SQL)
    assert_same(jobs.song_artist_catalog(spark, sf001), con, music.SONG_ARTIST_CATALOG_SQL)
    assert_same(jobs.songs_insert_ignore_merge(spark, sf001), con, music.SONGS_KEYED_SQL)
    assert_same(jobs.us_airports(spark, sf001), con, travel.US_AIRPORTS_SQL)
    assert_same(jobs.arrival_dates(spark, sf001), con, travel.ARRIVAL_DATES_SQL, drop=("passid",))
    assert_same(jobs.staging_songs_typed(spark, sf001), con, music.STAGING_SONGS_TYPED_SQL)
    assert_same(jobs.session_log_quarantine(spark, sf001), con, lookup.SESSION_LOG_QUARANTINE_SQL)


def test_song_catalog_join_has_no_shuffle(spark, sf001, work):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.song_artist_catalog(spark, sf001)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning" not in plan
