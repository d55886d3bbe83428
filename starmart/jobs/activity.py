"""Listening-activity and audit jobs over a folder of raw tables."""

from __future__ import annotations

from starmart.plans import activity, audience, related
from starmart.session import materialize, use_utc, work_dir
from starmart.sinks.files import write_partitioned
from starmart.sources.tables import read_raw


def _events(spark, folder):
    use_utc(spark)
    return read_raw(spark, folder, "play_log")


def _records(spark, folder):
    use_utc(spark)
    return read_raw(spark, folder, "song_records")


def plays_by_hour_weekday(spark, folder):
    """Plays and listeners per weekday (Monday=0) and UTC hour."""
    return activity.plays_by_hour_weekday(_events(spark, folder))


def session_summary(spark, folder):
    """Span, events, plays and distinct songs of each signed-in listening session."""
    return activity.session_summary(_events(spark, folder))


def user_level_history(spark, folder):
    """Periods at one subscription level per listener, with start and end times."""
    return activity.user_level_history(_events(spark, folder))


def derived_sessions(spark, folder):
    """Sessions re-derived from 30-minute gaps per listener, with the logged session numbers they span."""
    return activity.derived_sessions(_events(spark, folder))


def weekly_listener_retention(spark, folder):
    """Listeners per week and level, and how many of them play again the following week."""
    return activity.weekly_listener_retention(_events(spark, folder))


def level_changes_by_month(spark, folder):
    """Upgrades and downgrades of subscription level per month."""
    return activity.level_changes_by_month(_events(spark, folder))


def unmatched_plays(spark, folder):
    """Played (song, artist) pairs that match no catalog record, with plays and listeners."""
    return activity.unmatched_plays(_events(spark, folder), _records(spark, folder))


def catalog_match_repairs(spark, folder):
    """Catalog songs meant by played songs that differ in letter case, spacing or a little in length."""
    return activity.catalog_match_repairs(_events(spark, folder), _records(spark, folder))


def related_artists(spark, folder):
    """For each artist, the ten others whose listeners overlap most."""
    return related.related_artists(_events(spark, folder))


def late_arriving_events(spark, folder):
    """Per daily log file: lines, lines from earlier days and the largest lateness."""
    return activity.late_arriving_events(_events(spark, folder))


def duplicate_event_report(spark, folder):
    """Events recorded on several lines: copies, files, and whether copies differ."""
    return activity.duplicate_event_report(_events(spark, folder))


def ingest_file_audit(spark, folder):
    """Records per input file of every raw source."""
    use_utc(spark)
    return activity.ingest_file_audit(
        {
            "song_records": (read_raw(spark, folder, "song_records"), "file_path"),
            "play_log": (read_raw(spark, folder, "play_log"), "log_file"),
            "session_log": (read_raw(spark, folder, "session_log"), "csv_file"),
            "arrivals": (read_raw(spark, folder, "arrivals"), "source_file"),
        }
    )


def top_songs_by_month(spark, folder):
    """Ten most played (song, artist) pairs per month, each event counted once."""
    return activity.top_songs_by_month(_events(spark, folder))


def song_play_share_by_level(spark, folder):
    """Per song: play events and listeners overall and at the paid level, and the paid share."""
    return activity.song_play_share_by_level(_events(spark, folder))


def top_artists_by_plays(spark, folder):
    """Twenty artists with the most play events, with distinct listeners."""
    return activity.top_artists_by_plays(_events(spark, folder))


def daily_active_users(spark, folder):
    """Distinct active listeners and play events per day and level."""
    return activity.daily_active_users(_events(spark, folder))


def rolling_active_listeners(spark, folder):
    """Distinct listeners per location over the last 1, 7 and 30 days, for every day; writes the daily summary too."""
    daily = materialize(audience.daily_listeners(_events(spark, folder)), "daily-listeners")
    write_partitioned(audience.daily_bitmaps(daily), work_dir(spark, "listener-summary"), ["day"])
    return audience.rolling_listeners(daily)


def listening_time_by_user_month(spark, folder):
    """Plays, paid plays and summed song length per listener and month."""
    return activity.listening_time_by_user_month(_events(spark, folder))


def approx_listeners_by_location(spark, folder):
    """Estimated distinct listeners per location and level (within 5%)."""
    return activity.approx_listeners_by_location(_events(spark, folder))


def dimension_key_conflicts(spark, folder):
    """Artist, song and user ids whose raw rows carry more than one variant."""
    return activity.dimension_key_conflicts(_events(spark, folder), _records(spark, folder))


def songplay_id_collisions(spark, folder):
    """Hashed songplay ids shared by more than one listening event."""
    return activity.songplay_id_collisions(_events(spark, folder), _records(spark, folder))
