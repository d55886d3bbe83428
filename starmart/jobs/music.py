"""Music-star jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import music, reports
from starmart.session import use_utc
from starmart.sources.tables import read_raw


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_raw(spark, folder, "song_records")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_raw(spark, folder, "play_log")


def song_files_first_record(spark, folder):
    """Each catalog file's first record, all song fields copied."""
    return music.song_files_first_record(_records(spark, folder))


def songs_keyed(spark, folder):
    """Songs dimension, one row per song_id; the earliest catalog file holding it wins."""
    return music.songs_keyed(_records(spark, folder))


def songs_distinct(spark, folder):
    """Songs dimension as distinct catalog rows; a song_id with variants repeats."""
    return music.songs_distinct(_records(spark, folder))


def songs_whole_seconds(spark, folder):
    """Warehouse songs dimension: distinct staged rows with whole-second durations."""
    return music.songs_whole_seconds(_records(spark, folder))


def artists_keyed(spark, folder):
    """Artists dimension, one row per artist_id; the earliest catalog file holding it wins."""
    return music.artists_keyed(_records(spark, folder))


def artists_distinct(spark, folder):
    """Artists dimension as distinct attribute rows; varying attributes keep several rows."""
    return music.artists_distinct(_records(spark, folder))


def users_keyed(spark, folder):
    """Users dimension: names and gender from each listener's first play, level from the latest."""
    return music.users_keyed(_events(spark, folder))


def users_distinct(spark, folder):
    """Users dimension as distinct listener rows; level or name changes add rows."""
    return music.users_distinct(_events(spark, folder))


def time_keyed(spark, folder):
    """Time dimension, one row per distinct millisecond play time (weekday Monday=0)."""
    return music.time_keyed(_events(spark, folder))


def time_lake(spark, folder):
    """Lake time dimension, one row per signed-in play at whole seconds (weekday Sunday=1)."""
    return music.time_lake(_events(spark, folder))


def time_from_fact(spark, folder):
    """Time dimension with one row per incremental fact row (weekday Sunday=0)."""
    return music.time_from_fact(music.songplays_incremental(_events(spark, folder), _records(spark, folder)))


def songplays_keyed(spark, folder):
    """Keyed fact: every play, numbered 1..N in event order, matched to at most one song."""
    return music.songplays_keyed(_events(spark, folder), _records(spark, folder))


def songplays_warehouse(spark, folder):
    """Warehouse fact: distinct plays matched on title and whole-second duration, numbered."""
    return music.songplays_warehouse(_events(spark, folder), _records(spark, folder))


def songplays_lake(spark, folder):
    """Lake fact: signed-in plays with a unique id, matched with fan-out kept."""
    return music.songplays_lake(_events(spark, folder), _records(spark, folder))


def songplays_incremental(spark, folder):
    """Incremental fact: every play left-joined to raw records, keyed by an MD5 of session and second."""
    return music.songplays_incremental(_events(spark, folder), _records(spark, folder))


def staging_events_typed(spark, folder):
    """Every event line with staging types (lazy; the load job also appends it to a table)."""
    return music.staging_events_typed(_events(spark, folder))


def staging_songs_typed(spark, folder):
    """Song records with staging types, without those lacking num_songs (lazy)."""
    return music.staging_songs_typed(_records(spark, folder))


def play_details(spark, folder):
    """User name, song title and artist name of every matched keyed play."""
    return reports.play_details(_events(spark, folder), _records(spark, folder))


def play_details_sample(spark, folder):
    """Five distinct (user, song, artist) rows of the warehouse star."""
    return reports.play_details_sample(_events(spark, folder), _records(spark, folder))


def top_free_users(spark, folder, year: int = reports.DEFAULT_YEAR):
    """Ten free listeners with the largest summed play hour-of-day in a year (keyed star)."""
    return reports.top_users(_events(spark, folder), _records(spark, folder), "free", year)


def top_paid_users(spark, folder, year: int = reports.DEFAULT_YEAR):
    """Ten paid listeners with the largest summed play hour-of-day in a year (keyed star)."""
    return reports.top_users(_events(spark, folder), _records(spark, folder), "paid", year)


def top_paid_locations(spark, folder, year: int = reports.DEFAULT_YEAR):
    """Ten locations with the largest summed paid play hour-of-day in a year."""
    return reports.top_locations(_events(spark, folder), _records(spark, folder), "paid", year)


def top_free_locations(spark, folder, year: int = reports.DEFAULT_YEAR):
    """Ten locations with the largest summed free play hour-of-day in a year, no year column."""
    return reports.top_locations(_events(spark, folder), _records(spark, folder), "free", year, with_year=False)


def free_users_by_location(spark, folder):
    """Five locations with the most distinct free listeners."""
    return reports.users_by_location(_events(spark, folder), _records(spark, folder), "free")


def paid_users_by_location(spark, folder):
    """Five locations with the most distinct paid listeners."""
    return reports.users_by_location(_events(spark, folder), _records(spark, folder), "paid")


def top_free_users_warehouse(spark, folder, year: int = reports.DEFAULT_YEAR):
    """Ten free listener variants by summed hour-of-day on the warehouse star (fan-out kept)."""
    return reports.warehouse_top_users(_events(spark, folder), _records(spark, folder), "free", year)


def top_paid_users_warehouse(spark, folder, year: int = reports.DEFAULT_YEAR):
    """Ten paid listener variants by summed hour-of-day on the warehouse star (fan-out kept)."""
    return reports.warehouse_top_users(_events(spark, folder), _records(spark, folder), "paid", year)


def top_paid_locations_warehouse(spark, folder, year: int = reports.DEFAULT_YEAR):
    """Ten locations by summed paid hour-of-day on the warehouse star."""
    return reports.warehouse_top_locations(_events(spark, folder), _records(spark, folder), "paid", year)


def top_free_locations_warehouse(spark, folder, year: int = reports.DEFAULT_YEAR):
    """Ten locations by summed free hour-of-day on the warehouse star, no year column."""
    return reports.warehouse_top_locations(_events(spark, folder), _records(spark, folder), "free", year, with_year=False)


def free_users_by_location_warehouse(spark, folder):
    """Five locations with the most distinct free listeners in the warehouse fact."""
    return reports.warehouse_users_by_location(_events(spark, folder), _records(spark, folder), "free")


def paid_users_by_location_warehouse(spark, folder):
    """Five locations with the most distinct paid listeners in the warehouse fact."""
    return reports.warehouse_users_by_location(_events(spark, folder), _records(spark, folder), "paid")
