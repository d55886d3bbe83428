"""Lookup-table jobs over the CSV event exports in a folder of raw tables."""

from __future__ import annotations

from starmart.plans import lookup
from starmart.session import use_utc
from starmart.sources.tables import read_raw


def _log(spark, folder):
    use_utc(spark)
    return read_raw(spark, folder, "session_log")


def consolidate_events(spark, folder):
    """Export lines that name an artist, as the eleven consolidated text columns."""
    return lookup.consolidate_events(_log(spark, folder))


def plays_by_session(spark, folder):
    """Song at each (session, item) position; the last export line per key wins."""
    return lookup.plays_by_session(_log(spark, folder))


def plays_by_user_session(spark, folder):
    """Playlist rows per (user, session, item); the last export line per key wins."""
    return lookup.plays_by_user_session(_log(spark, folder))


def listeners_by_song(spark, folder):
    """Listeners per (song, user); repeat listens collapse to the last line."""
    return lookup.listeners_by_song(_log(spark, folder))


def song_at_session_item(spark, folder, session: int = lookup.DEFAULT_SESSION, item: int = lookup.DEFAULT_ITEM):
    """Artist, song and length at one item of one session."""
    return lookup.song_at_session_item(lookup.plays_by_session(_log(spark, folder)), session, item)


def session_playlist(spark, folder, user: int = lookup.DEFAULT_USER, session: int = lookup.DEFAULT_USER_SESSION):
    """A user's songs in one session, last item first, with the user's name."""
    return lookup.session_playlist(lookup.plays_by_user_session(_log(spark, folder)), user, session)


def song_listeners(spark, folder, song: str = lookup.DEFAULT_SONG):
    """Names of every listener of one title, in user id order."""
    return lookup.song_listeners(lookup.listeners_by_song(_log(spark, folder)), song)


def session_log_quarantine(spark, folder):
    """Export lines whose numeric fields do not parse, with the first failing column."""
    return lookup.session_log_quarantine(_log(spark, folder))
