"""Files in, tables out: the file-based runs equal the table-based builders (all content made up)."""

from __future__ import annotations

import csv
import json
import os
from collections import Counter

from starmart.jobs import from_files
from starmart.plans import lookup, music, travel
from starmart.schemas import ARRIVALS, PLAY_LOG, SESSION_LOG, SONG_RECORD
from tests.compare import rows_of_spark
from tests.fixtures import CSV_EVENTS, EVENTS, SONGS, arrivals_rows

SONG_NAMES = [f.name for f in SONG_RECORD.fields][2:]
EVENT_NAMES = [f.name for f in PLAY_LOG.fields][:-1]


def _json_file(path, rows, names):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        for r in rows:
            fh.write(json.dumps({n: v for n, v in zip(names, r) if v is not None}) + "\n")


def _land_music(root):
    for song in SONGS:
        _json_file(os.path.join(root, "song_data", song[0]), [song[2:]], SONG_NAMES)
    _json_file(os.path.join(root, "log_data", "2018", "11", "2018-11-04-events.json"), [e[:18] for e in EVENTS], EVENT_NAMES)


def test_music_stars_from_files(spark, scratch):
    _land_music(scratch)
    songs, logs = os.path.join(scratch, "song_data"), os.path.join(scratch, "log_data")
    events = spark.createDataFrame(EVENTS, PLAY_LOG)
    records = spark.createDataFrame(SONGS, SONG_RECORD)
    keyed = from_files.keyed_star(spark, songs, logs, os.path.join(scratch, "keyed"))
    assert Counter(rows_of_spark(keyed)) == Counter(rows_of_spark(music.songplays_keyed(events, records)))
    lake = from_files.lake_star(spark, songs, logs, os.path.join(scratch, "lake"))
    assert Counter(rows_of_spark(lake, drop=("songplay_id",))) == Counter(
        rows_of_spark(music.songplays_lake(events, records), drop=("songplay_id",))
    )
    wh = from_files.warehouse_star(spark, songs, logs, os.path.join(scratch, "warehouse"))
    assert Counter(rows_of_spark(wh, drop=("songplay_id",))) == Counter(rows_of_spark(music.warehouse_plays(events, records)))


def test_lookup_tables_from_files(spark, scratch):
    root = os.path.join(scratch, "event_data")
    os.makedirs(os.path.join(root, "nested"))
    header = [f.name for f in SESSION_LOG.fields][:-1]
    with open(os.path.join(root, "nested", "2018-11-04-events.csv"), "w", encoding="utf-8", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in CSV_EVENTS:
            w.writerow(r[:-1])
    rows = from_files.lookup_tables(spark, root, os.path.join(scratch, "out"), session=338, item=4)
    log = spark.createDataFrame([r[:-1] + ("nested/2018-11-04-events.csv",) for r in CSV_EVENTS], SESSION_LOG)
    assert Counter(rows_of_spark(rows)) == Counter(rows_of_spark(lookup.consolidate_events(log)))
    answer = spark.read.parquet(os.path.join(scratch, "out", "answer_song_at_session_item")).collect()
    assert [tuple(r) for r in answer] == [("Cover Band", "Gamma", 240.5)]


def test_travel_star_from_files(spark, scratch):
    extracts = os.path.join(scratch, "extracts")
    spark.createDataFrame(arrivals_rows(), ARRIVALS).repartition("source_file").write.partitionBy("source_file").parquet(extracts)

    def code_file(name, header, lines):
        path = os.path.join(scratch, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join([header, *lines]) + "\n")
        return path

    ports = code_file("ports.txt", "value=i94prtl", ["AAA=ALTON, TX"])
    states = code_file("states.txt", "value=i94addrl", ["TX=TEXAS"])
    countries = code_file("countries.txt", "value=i94cntyl", [" 101 =FREEDONIA"])
    airports = code_file(
        "airports.csv",
        "ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,gps_code,iata_code,local_code,coordinates",
        ['A1,small_airport,Alpha Field,10,NA,US,US-TX,Alton,,,,"1.0, 2.0"', 'B1,heliport,Beta Pad,5,NA,CA,CA-ON,Bay,,,,"3.0, 4.0"'],
    )
    out = os.path.join(scratch, "travel")
    fact = from_files.travel_star(spark, extracts, ports, states, countries, airports, out, extract_pattern="*.parquet")
    expected = travel.arrivals_fact(travel.arrivals_staging(spark.createDataFrame(arrivals_rows(), ARRIVALS)))
    assert Counter(rows_of_spark(fact, drop=("passid",))) == Counter(rows_of_spark(expected, drop=("passid",)))
    airports_out = spark.read.parquet(os.path.join(out, "airports")).collect()
    assert [(r["name"], r["state"]) for r in airports_out] == [("Alpha Field", "TX")]
    assert [tuple(r) for r in spark.read.parquet(os.path.join(out, "countries")).collect()] == [("FREEDONIA", 101)]
