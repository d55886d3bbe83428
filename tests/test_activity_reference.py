"""Activity reports against DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from starmart.jobs import activity as jobs
from starmart.plans import activity
from tests.compare import assert_same, duck

CASES = [
    (jobs.plays_by_hour_weekday, activity.PLAYS_BY_HOUR_WEEKDAY_SQL),
    (jobs.session_summary, activity.SESSION_SUMMARY_SQL),
    (jobs.user_level_history, activity.USER_LEVEL_HISTORY_SQL),
    (jobs.level_changes_by_month, activity.LEVEL_CHANGES_BY_MONTH_SQL),
    (jobs.derived_sessions, activity.DERIVED_SESSIONS_SQL),
    (jobs.weekly_listener_retention, activity.WEEKLY_LISTENER_RETENTION_SQL),
    (jobs.unmatched_plays, activity.UNMATCHED_PLAYS_SQL),
    (jobs.late_arriving_events, activity.LATE_ARRIVING_EVENTS_SQL),
    (jobs.duplicate_event_report, activity.DUPLICATE_EVENT_REPORT_SQL),
    (jobs.ingest_file_audit, activity.INGEST_FILE_AUDIT_SQL),
    (jobs.top_songs_by_month, activity.TOP_SONGS_BY_MONTH_SQL),
    (jobs.top_artists_by_plays, activity.TOP_ARTISTS_BY_PLAYS_SQL),
    (jobs.song_play_share_by_level, activity.SONG_PLAY_SHARE_BY_LEVEL_SQL),
    (jobs.daily_active_users, activity.DAILY_ACTIVE_USERS_SQL),
    (jobs.listening_time_by_user_month, activity.LISTENING_TIME_BY_USER_MONTH_SQL),
    (jobs.dimension_key_conflicts, activity.DIMENSION_KEY_CONFLICTS_SQL),
    (jobs.songplay_id_collisions, activity.SONGPLAY_ID_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, table_set, job, sql):
    assert_same(job(spark, table_set), duck(table_set), sql)


def test_user_level_history_does_not_depend_on_bucket_width(spark, sf001):
    from starmart.sources.tables import read_raw
    from tests.compare import rows_of_spark
    from collections import Counter

    events = read_raw(spark, sf001, "play_log")
    hourly = Counter(rows_of_spark(activity.user_level_history(events, bucket_ms=3_600_000)))
    tiny = Counter(rows_of_spark(activity.user_level_history(events, bucket_ms=60_000)))
    daily = Counter(rows_of_spark(activity.user_level_history(events, bucket_ms=86_400_000 * 40)))
    assert hourly == tiny == daily


def test_approx_listeners_within_five_percent(spark, sf001):
    con = duck(sf001)
    exact = {
        (r[0], r[1]): r[2]
        for r in con.execute(
            "SELECT location, level, count(DISTINCT userId) FROM play_log WHERE page='NextSong' AND userId <> '' GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r["location"], r["level"]): r["listeners"] for r in jobs.approx_listeners_by_location(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_derived_sessions_do_not_depend_on_bucket_width(spark, sf001):
    from collections import Counter

    from starmart.sources.tables import read_raw
    from tests.compare import rows_of_spark

    events = read_raw(spark, sf001, "play_log")
    hourly = Counter(rows_of_spark(activity.derived_sessions(events, bucket_ms=3_600_000)))
    minute = Counter(rows_of_spark(activity.derived_sessions(events, bucket_ms=60_000)))
    one = Counter(rows_of_spark(activity.derived_sessions(events, bucket_ms=10**13)))
    assert hourly == minute == one
