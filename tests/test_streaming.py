"""Incremental jobs over small landing folders written by the tests (all rows made up)."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from starmart.plans import lookup, music
from starmart.schemas import EVENT_FIELDS, PLAY_LOG, SESSION_LOG, SONG_RECORD
from starmart.streaming.hourly_counts import current_counts, run_hourly_counts
from starmart.streaming.lookup_stream import current_table, run_lookup_stream
from starmart.streaming.users_stream import current_users, run_users_stream
from tests.compare import rows_of_spark
from tests.fixtures import CSV_EVENTS, EVENTS


def _land_json(folder, name, rows, fields):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        for r in rows:
            fh.write(json.dumps({f: v for f, v in zip(fields, r) if v is not None}) + "\n")


EVENT_NAMES = EVENT_FIELDS.fieldNames()
SONG_NAMES = [f.name for f in SONG_RECORD.fields][2:]


def test_users_stream_late_line_replaces_names(spark, scratch):
    landing, state = os.path.join(scratch, "logs"), os.path.join(scratch, "state")
    later = [e[:18] for e in EVENTS[3:6]]
    _land_json(landing, "f2.json", later, EVENT_NAMES)
    run_users_stream(spark, landing, state)
    _land_json(landing, "f1.json", [e[:18] for e in EVENTS[:3]], EVENT_NAMES)
    run_users_stream(spark, landing, state)
    run_users_stream(spark, landing, state)
    events = spark.createDataFrame(EVENTS, PLAY_LOG)
    assert Counter(rows_of_spark(current_users(spark, state))) == Counter(rows_of_spark(music.users_keyed(events)))


def _land_csv(folder, name, rows):
    import csv

    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow([f.name for f in SESSION_LOG.fields][:-1])
        for r in rows:
            w.writerow(r[:-1])


def test_lookup_stream_is_order_independent(spark, scratch):
    landing, state = os.path.join(scratch, "exports"), os.path.join(scratch, "state")
    second = [r[:-1] + ("exports/2018-11-05-events.csv",) for r in CSV_EVENTS[3:]]
    first = CSV_EVENTS[:3]
    _land_csv(landing, "2018-11-05-events.csv", second)
    run_lookup_stream(spark, landing, state, max_files=1)
    _land_csv(landing, "2018-11-04-events.csv", first)
    run_lookup_stream(spark, landing, state, max_files=1)
    rows = [r[:-1] + ("2018-11-04-events.csv",) for r in first] + [r[:-1] + ("2018-11-05-events.csv",) for r in second]
    log = spark.createDataFrame(rows, SESSION_LOG)
    for name, build in (("plays_by_session", lookup.plays_by_session), ("plays_by_user_session", lookup.plays_by_user_session),
                        ("listeners_by_song", lookup.listeners_by_song)):
        assert Counter(rows_of_spark(current_table(spark, state, name))) == Counter(rows_of_spark(build(log))), name


def test_hourly_counts_count_redelivered_lines_once(spark, scratch):
    landing, state = os.path.join(scratch, "logs"), os.path.join(scratch, "state")
    _land_json(landing, "d1.json", [e[:18] for e in EVENTS[:4]], EVENT_NAMES)
    run_hourly_counts(spark, landing, state)
    # The next file re-delivers line 2 and brings the rest.
    _land_json(landing, "d2.json", [e[:18] for e in EVENTS[1:]], EVENT_NAMES)
    run_hourly_counts(spark, landing, state)
    got = {r["hour_start"].isoformat(): (r["plays"], r["listeners"]) for r in current_counts(spark, state).collect()}
    assert got == {"2018-11-04T10:00:00": (3, 2), "2018-12-31T23:00:00": (1, 1), "2019-01-01T01:00:00": (1, 1)}


def test_current_tables_are_empty_before_the_first_play(spark, scratch):
    landing, state = os.path.join(scratch, "logs"), os.path.join(scratch, "state")
    assert current_table(spark, state, "plays_by_session").count() == 0
    assert current_counts(spark, state).count() == 0
    _land_json(landing, "f1.json", [EVENTS[6][:18]], EVENT_NAMES)  # a line that is no play
    run_users_stream(spark, landing, state)
    got = current_users(spark, state)
    assert got.count() == 0
    assert got.columns == ["user_id", "first_name", "last_name", "gender", "level"]


def test_hourly_counts_resume_after_a_stop_inside_a_batch(spark, scratch, monkeypatch):
    from starmart.streaming import hourly_counts

    landing, state = os.path.join(scratch, "logs"), os.path.join(scratch, "state")
    _land_json(landing, "d1.json", [e[:18] for e in EVENTS[:2]], EVENT_NAMES)
    run_hourly_counts(spark, landing, state)
    before = rows_of_spark(current_counts(spark, state))

    def stop(events):
        raise RuntimeError("stopped between the events and their counts")

    _land_json(landing, "d2.json", [e[:18] for e in EVENTS[2:]], EVENT_NAMES)
    with monkeypatch.context() as m:
        m.setattr(hourly_counts, "hourly_counts", stop)
        with pytest.raises(Exception, match="stopped between"):
            run_hourly_counts(spark, landing, state)
    assert rows_of_spark(current_counts(spark, state)) == before
    run_hourly_counts(spark, landing, state)
    got = {r["hour_start"].isoformat(): (r["plays"], r["listeners"]) for r in current_counts(spark, state).collect()}
    assert got == {"2018-11-04T10:00:00": (3, 2), "2018-12-31T23:00:00": (1, 1), "2019-01-01T01:00:00": (1, 1)}


def test_users_stream_keeps_stored_rows_when_a_write_stops(spark, scratch, monkeypatch):
    from starmart.streaming import keyed_tables

    landing, state = os.path.join(scratch, "logs"), os.path.join(scratch, "state")
    _land_json(landing, "f1.json", [e[:18] for e in EVENTS[:4]], EVENT_NAMES)
    run_users_stream(spark, landing, state)
    before = Counter(rows_of_spark(current_users(spark, state)))

    def half_written(rows, path, part_col, parts, version):
        rows.limit(1).write.partitionBy(part_col).parquet(f"{path}/rows/version={version}")
        raise RuntimeError("stopped while writing")

    _land_json(landing, "f2.json", [e[:18] for e in EVENTS[4:]], EVENT_NAMES)
    with monkeypatch.context() as m:
        m.setattr(keyed_tables, "write_version", half_written)
        with pytest.raises(Exception, match="stopped while writing"):
            run_users_stream(spark, landing, state)
    assert Counter(rows_of_spark(current_users(spark, state))) == before
    run_users_stream(spark, landing, state)
    events = spark.createDataFrame(EVENTS, PLAY_LOG)
    assert Counter(rows_of_spark(current_users(spark, state))) == Counter(rows_of_spark(music.users_keyed(events)))


def test_a_merge_deals_rows_out_once(spark, scratch, monkeypatch):
    from starmart.streaming import keyed_tables

    plans, write = [], keyed_tables.write_version
    monkeypatch.setattr(keyed_tables, "write_version", lambda rows, *a: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or write(rows, *a))
    _land_csv(f"{scratch}/exports", "a.csv", CSV_EVENTS)
    run_lookup_stream(spark, f"{scratch}/exports", f"{scratch}/state")
    assert len(plans) == 3 and all(p.count("hashpartitioning(") == p.count("hashpartitioning(_bucket#") == 1 for p in plans)


def test_compressed_log_files_are_taken(spark, scratch):
    import gzip

    _land_json(f"{scratch}/plain", "a.json", [e[:18] for e in EVENTS], EVENT_NAMES)
    os.makedirs(f"{scratch}/logs")
    with open(f"{scratch}/plain/a.json", "rb") as lines, gzip.open(f"{scratch}/logs/a.json.gz", "wb") as out:
        out.write(lines.read())
    run_hourly_counts(spark, f"{scratch}/logs", f"{scratch}/hours")
    run_users_stream(spark, f"{scratch}/logs", f"{scratch}/users")
    assert current_counts(spark, f"{scratch}/hours").count() == 3
    assert current_users(spark, f"{scratch}/users").count() == music.users_keyed(spark.createDataFrame(EVENTS, PLAY_LOG)).count()


def test_hourly_counts_deal_events_out_once(spark, scratch, monkeypatch):
    from starmart.streaming import hourly_counts

    plans, write = {}, hourly_counts.write_version

    def noted(rows, path, part_col, parts, version):
        plans[os.path.basename(path), version] = rows._jdf.queryExecution().executedPlan().toString()
        write(rows, path, part_col, parts, version)

    monkeypatch.setattr(hourly_counts, "write_version", noted)
    for name, lines in (("d1.json", EVENTS[:4]), ("d2.json", EVENTS[1:])):
        _land_json(f"{scratch}/logs", name, [e[:18] for e in lines], EVENT_NAMES)
        run_hourly_counts(spark, f"{scratch}/logs", f"{scratch}/state")
    assert [plans["events", version].count("Exchange ") for version in (0, 1)] == [1, 1]
    assert spark.read.parquet(f"{scratch}/state/events/rows/version=1").count() == 5
