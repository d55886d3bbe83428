"""Lookup tables against DuckDB reference SQL at sf0.01, plus parameterised lookups."""

from __future__ import annotations

import pytest

from starmart.jobs import lookup as jobs
from starmart.plans import lookup
from starmart.sources.tables import read_raw
from tests.compare import assert_same, duck, rows_of_spark

CASES = [
    (jobs.consolidate_events, lookup.CONSOLIDATE_EVENTS_SQL),
    (jobs.plays_by_session, lookup.PLAYS_BY_SESSION_SQL),
    (jobs.plays_by_user_session, lookup.PLAYS_BY_USER_SESSION_SQL),
    (jobs.listeners_by_song, lookup.LISTENERS_BY_SONG_SQL),
    (jobs.song_at_session_item, lookup.SONG_AT_SESSION_ITEM_SQL),
    (jobs.session_playlist, lookup.SESSION_PLAYLIST_SQL),
    (jobs.song_listeners, lookup.SONG_LISTENERS_SQL),
    (jobs.session_log_quarantine, lookup.SESSION_LOG_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, table_set, job, sql):
    assert_same(job(spark, table_set), duck(table_set), sql)


def test_lookups_with_keys_present_in_the_data(spark, sf001):
    con = duck(sf001)
    sid, item, uid, song = con.execute(
        "SELECT sessionId, itemInSession, userId, song FROM session_log WHERE artist <> '' "
        "AND regexp_full_match(sessionId, '[0-9]+') AND regexp_full_match(itemInSession, '[0-9]+') "
        "AND regexp_full_match(userId, '[0-9]+') ORDER BY csv_file, ts LIMIT 1"
    ).fetchall()[0]
    log = read_raw(spark, sf001, "session_log")
    one = rows_of_spark(lookup.song_at_session_item(lookup.plays_by_session(log), int(sid), int(item)))
    assert len(one) == 1
    playlist = lookup.session_playlist(lookup.plays_by_user_session(log), int(uid), int(sid)).collect()
    items = [r["itemInSession"] for r in sorted(playlist, key=lambda r: r["position"])]
    assert items == sorted(items, reverse=True) and len(items) >= 1
    assert [r["position"] for r in sorted(playlist, key=lambda r: r["position"])] == list(range(1, len(items) + 1))
    listeners = lookup.song_listeners(lookup.listeners_by_song(log), song).collect()
    ids = [r["userid"] for r in sorted(listeners, key=lambda r: r["position"])]
    assert ids == sorted(ids) and int(uid) in ids
