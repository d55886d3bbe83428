"""The invented fixture separates the keyed, warehouse, lake and incremental profiles."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import lookup, music, reports, travel
from tests.fixtures import frames


@pytest.fixture(scope="module")
def raw(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return frames(spark)


def _n(df):
    return df.count()


def test_row_counts_per_profile(raw):
    ev, rec = raw["play_log"], raw["song_records"]
    keyed = music.songplays_keyed(ev, rec)
    wh = music.songplays_warehouse(ev, rec)
    lake = music.songplays_lake(ev, rec)
    inc = music.songplays_incremental(ev, rec)
    assert [_n(music.songs_keyed(rec)), _n(music.songs_whole_seconds(rec)), _n(music.songs_distinct(rec))] == [3, 3, 3]
    assert [_n(music.artists_keyed(rec)), _n(music.artists_staged(rec)), _n(music.artists_distinct(rec))] == [2, 3, 3]
    assert [_n(music.users_keyed(ev)), _n(music.users_distinct(ev))] == [2, 3]
    assert [_n(keyed), _n(wh), _n(lake), _n(inc)] == [6, 4, 5, 8]
    with_song = [_n(df.filter(F.col("song_id").isNotNull())) for df in (keyed, wh, lake, inc)]
    assert with_song == [3, 4, 5, 5]
    assert [_n(music.time_keyed(ev)), _n(music.time_from_fact(wh)), _n(music.time_lake(ev)), _n(music.time_from_fact(inc))] == [4, 4, 6, 8]


def test_keyed_ids_follow_event_order(raw):
    rows = music.songplays_keyed(raw["play_log"], raw["song_records"]).orderBy("songplay_id").collect()
    assert [r["songplay_id"] for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r["session_id"] for r in rows] == [182, 400, 182, 182, 338, 400]
    assert rows[0]["start_time"] == dt.datetime(2018, 11, 4, 10, 0, 0, 796000)


def test_keyed_users_take_first_names_and_latest_level(raw):
    rows = {r["user_id"]: tuple(r) for r in music.users_keyed(raw["play_log"]).collect()}
    assert rows[10] == (10, "Ada", "Kim", "F", "paid")
    assert rows[20] == (20, "Ben", "Ode", "M", "free")


def test_time_weekday_numberings(raw):
    keyed = {r["start_time"]: r for r in music.time_keyed(raw["play_log"]).collect()}
    sunday = keyed[dt.datetime(2018, 11, 4, 10, 0, 0, 796000)]
    assert (sunday["week"], sunday["weekday"]) == (44, 6)
    monday = keyed[dt.datetime(2018, 12, 31, 23, 0, 0)]
    assert (monday["week"], monday["year"], monday["weekday"]) == (1, 2018, 0)
    lake = music.time_lake(raw["play_log"]).filter(F.col("start_time") == F.lit("2018-11-04 10:00:00").cast("timestamp"))
    assert {r["weekday"] for r in lake.collect()} == {1}
    inc = music.time_from_fact(music.songplays_incremental(raw["play_log"], raw["song_records"]))
    assert {r["weekday"] for r in inc.filter(F.col("day") == 4).collect()} == {0}


def test_reports_on_keyed_star(raw):
    ev, rec = raw["play_log"], raw["song_records"]
    free = {r["user_id"]: r["hour_sum"] for r in reports.top_users(ev, rec, "free", 2018).collect()}
    paid = {r["user_id"]: r["hour_sum"] for r in reports.top_users(ev, rec, "paid", 2018).collect()}
    assert free == {10: 30, 20: 10} and paid == {10: 23}
    assert {r["location"]: r["usercount"] for r in reports.users_by_location(ev, rec, "free").collect()} == {"Austin, TX": 1, "Reno, NV": 1}
    details = sorted(tuple(r) for r in reports.play_details(ev, rec).collect())
    assert details == [("Ada Kim", "Alpha", "Ann Lee"), ("Ada Kim", "Gamma", "Bo"), ("Ada Kim", "Gamma", "Bo")]


def test_warehouse_reports_fan_out(raw):
    ev, rec = raw["play_log"], raw["song_records"]
    free = sorted((r["username"], r["hour_sum"]) for r in reports.warehouse_top_users(ev, rec, "free", 2018).collect())
    assert free == [("Ada Kim", 30), ("Ada Ray", 30), ("Ben Ode", 20)]
    paid = {r["location"]: r["hour_sum"] for r in reports.warehouse_top_locations(ev, rec, "paid", 2018).collect()}
    free_loc = {r["location"]: r["hour_sum"] for r in reports.warehouse_top_locations(ev, rec, "free", 2018, with_year=False).collect()}
    assert paid == {"Austin, TX": 23} and free_loc == {"Austin, TX": 30, "Reno, NV": 20}


def test_hashed_ids(raw):
    ids = [r["songplay_id"] for r in music.songplays_incremental(raw["play_log"], raw["song_records"]).collect()]
    assert len(set(ids)) == 4
    assert ids.count("f2b23d69b2bb99f9b33515abe2bbe204") == 5


def test_lookup_tables(raw):
    log = raw["session_log"]
    assert _n(lookup.consolidate_events(log)) == 6
    by_session = lookup.plays_by_session(log)
    by_user = lookup.plays_by_user_session(log)
    by_song = lookup.listeners_by_song(log)
    assert [_n(by_session), _n(by_user), _n(by_song)] == [5, 5, 4]
    assert [tuple(r) for r in lookup.song_at_session_item(by_session, 338, 4).collect()] == [("Cover Band", "Gamma", 240.5)]
    playlist = sorted(lookup.session_playlist(by_user, 10, 182).collect(), key=lambda r: r["position"])
    assert [(r["artist"], r["song"], r["user"]) for r in playlist] == [("Bo", "Gamma", "Ada Kim"), ("Ann Lee", "Alpha", "Ada Kim")]
    listeners = sorted(lookup.song_listeners(by_song, "Alpha").collect(), key=lambda r: r["position"])
    assert [r["user"] for r in listeners] == ["Ada Kim", "Ben Ode"]


def test_travel_dates_and_codes(spark, raw):
    staging = travel.arrivals_staging(raw["arrivals"])
    fact = {r["cic_id"]: r for r in travel.arrivals_fact(staging).collect()}
    assert set(fact) == {1, 2, 3}
    assert (fact[1]["arrivaldate"], fact[1]["departuredate"], fact[1]["mode"], fact[1]["visa"]) == (
        dt.date(2016, 7, 1), dt.datetime(2016, 7, 15), "Air", "Pleasure")
    assert (fact[2]["departuredate"], fact[2]["mode"], fact[2]["visa"]) == (None, "Notreported", "Business")
    assert (fact[3]["arrivaldate"], fact[3]["departuredate"], fact[3]["mode"], fact[3]["visa"]) == (dt.date(2016, 8, 7), None, None, None)
    dates = {r["arrivaldate"]: (r["week"], r["dayofweek"]) for r in travel.arrival_dates(staging).collect()}
    assert dates == {dt.date(2016, 7, 1): (26, 6), dt.date(2016, 8, 1): (31, 2), dt.date(2016, 8, 7): (31, 1)}

    ports = spark.createDataFrame([("AAA", "ALTON, TX"), ("BBB", "UNKNOWN"), ("CCC", "PIER 1, BAYTON, CA")], "value string, i94prtl string")
    split = {r["port_code"]: (r["city"], r["state"]) for r in travel.port_codes_split(ports).collect()}
    assert split == {"AAA": ("ALTON", " TX"), "BBB": ("UNKNOWN", None), "CCC": ("PIER 1", " BAYTON")}
    states = spark.createDataFrame([("TX", "TEXAS")], "value string, i94addrl string")
    assert [tuple(r) for r in travel.address_codes(states).collect()] == [("TX", "TEXAS")]
    countries = spark.createDataFrame([(" 582 ", "FREEDONIA"), ("x", "BAD")], "value string, i94cntyl string")
    assert sorted(travel.country_codes_int(countries).collect(), key=lambda r: r["res_country"]) == [("BAD", None), ("FREEDONIA", 582)]
    airports = spark.createDataFrame(
        [("a", "US", "US-TX"), ("b", "US", "US"), ("c", "CA", "CA-ON"), ("d", "US", "US-U-A")],
        "name string, iso_country string, iso_region string",
    ).withColumn("municipality", F.lit(None).cast("string"))
    us = {r["name"]: r["state"] for r in travel.us_airports(airports).collect()}
    assert us == {"a": "TX", "b": None, "d": "U"}
