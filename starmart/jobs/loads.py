"""Load jobs over a folder of raw tables: each writes to a new work folder and returns what it stored.

The work folder comes from ``session.work_dir``: under ``starmart.work.dir``
when set, else beside the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans import daily_loads, loads, lookup, merges, music, travel
from starmart.schemas import EVENT_FIELDS
from starmart.session import use_utc, work_dir
from starmart.sinks.files import read_stored, write_bucketed, write_clustered, write_csv_quoted, write_parquet, write_partitioned
from starmart.sinks.versions import TableVersions
from starmart.sources.files import read_csv, read_json_paths
from starmart.sources.tables import read_raw


def _t(spark, folder, name):
    use_utc(spark)
    return read_raw(spark, folder, name)


def keyed_star_load(spark, folder, strict=False):
    """Write the keyed star (five tables, checked keys) and return its fact as stored; ``strict`` stops on any NULL in a required column."""
    events, records = _t(spark, folder, "play_log"), _t(spark, folder, "song_records")
    return loads.keyed_star_load(events, records, work_dir(spark, "keyed-star"), enforce_required=strict)


def keyed_star_daily_load(spark, folder):
    """Load the event logs into a new keyed star in the order of their files, and return its numbered fact."""
    star = TableVersions(spark, work_dir(spark, "keyed-star-daily"))
    daily_loads.load_keyed_files(star, _t(spark, folder, "play_log"), _t(spark, folder, "song_records"))
    return _stored(star, "songplays", f"songplay_id long, {music.SONGPLAY_COLUMNS_SCHEMA.split(', ', 1)[1]}")


def load_ledger(spark, folder):
    """Load the event logs into a new hourly star, and return what each file brought."""
    star = TableVersions(spark, work_dir(spark, "hourly-star"))
    return daily_loads.load_hourly_files(star, _t(spark, folder, "play_log"), _t(spark, folder, "song_records"))


def listener_erasure(spark, folder, user_ids=(77,)):
    """Load a new hourly star, remove listeners from all its tables, and return how many rows each lost."""
    star = TableVersions(spark, work_dir(spark, "hourly-star"))
    daily_loads.load_hourly_files(star, _t(spark, folder, "play_log"), _t(spark, folder, "song_records"))
    return daily_loads.erase_listeners(star, user_ids)


def _stored(star, table, schema):
    rows = star.read(table)
    return star.spark.createDataFrame([], schema) if rows is None else rows


def warehouse_star_load(spark, folder, buckets=8, strict=False):
    """Stage, build and write the warehouse star and return its fact as stored.

    ``buckets`` is the number of tasks that join songs and artists: raise it
    with the catalog. ``strict`` stops the load on an empty table, a NULL or
    repeated key, or a NULL in a required column.
    """
    events, records = _t(spark, folder, "play_log"), _t(spark, folder, "song_records")
    return loads.warehouse_star_load(events, records, work_dir(spark, "warehouse-star"), buckets, strict)


def lake_star_load(spark, folder, song_tasks=64):
    """Write the lake star as partitioned Parquet and return its fact as stored; ``song_tasks`` create the many song folders."""
    events, records = _t(spark, folder, "play_log"), _t(spark, folder, "song_records")
    return loads.lake_star_load(events, records, work_dir(spark, "lake-star"), song_tasks=song_tasks)


def travel_star_load(spark, folder):
    """Write the arrivals fact and five dimensions and return the fact as stored."""
    return loads.travel_star_load(
        _t(spark, folder, "arrivals"), _t(spark, folder, "port_codes"), _t(spark, folder, "state_codes"),
        _t(spark, folder, "country_codes"), _t(spark, folder, "airport_codes"), work_dir(spark, "travel-star"),
    )


def travel_monthly_load(spark, folder):
    """Load all monthly extracts into a new travel star as they arrive, and return its fact."""
    star = TableVersions(spark, work_dir(spark, "travel-monthly"))
    travel.load_extracts(star, _t(spark, folder, "arrivals"))
    return star.read("immigration").select(*travel.FACT_COLUMNS)


def lookup_tables_load(spark, folder):
    """Consolidate exports, load and query the three lookup tables; return the consolidated rows."""
    return loads.lookup_tables_load(_t(spark, folder, "session_log"), work_dir(spark, "lookup-tables"))


def required_columns_report(spark, folder):
    """NULL counts of every required column of the keyed star."""
    events, records = _t(spark, folder, "play_log"), _t(spark, folder, "song_records")
    return loads.required_columns_report(loads.keyed_star_tables(events, records))


def star_quality_gate(spark, folder):
    """Rows, NULL keys and repeated keys per warehouse-star table, and whether each passes."""
    events, records = _t(spark, folder, "play_log"), _t(spark, folder, "song_records")
    staged_events = music.staging_events_typed(events)
    staged_songs = music.staging_songs_typed(records)
    tables = loads.warehouse_star_tables(staged_events, staged_songs)
    tables["time"] = music.time_from_fact(tables["songplays"])
    return loads.star_quality_gate(tables)


def staging_events_typed(spark, folder):
    """Append typed event lines to a staging table and return the table."""
    out = work_dir(spark, "staging-events")
    write_parquet(music.staging_events_typed(_t(spark, folder, "play_log")), out, mode="append")
    return spark.read.parquet(out)


def stage_events_by_paths(spark, root, table_folder, paths=None):
    """Append the JSON event lines under ``root`` to the typed staging table in ``table_folder``, and return the table.

    ``paths`` names where each column's value lies in a line, in column order;
    by default under the column's own name.
    """
    use_utc(spark)
    events = read_json_paths(spark, root, list(paths or [f"$.{c}" for c in EVENT_FIELDS.fieldNames()]), EVENT_FIELDS)
    write_parquet(music.staging_events_typed(events), table_folder, mode="append")
    return spark.read.parquet(table_folder)


def staging_songs_typed(spark, folder):
    """Stage typed song records; records without num_songs go to a reject folder."""
    records = _t(spark, folder, "song_records")
    out = work_dir(spark, "staging-songs")
    write_parquet(music.rejected_song_records(records), f"{out}/rejected")
    write_parquet(music.staging_songs_typed(records), f"{out}/staged", mode="append")
    return spark.read.parquet(f"{out}/staged")


def song_artist_catalog(spark, folder, buckets=8):
    """Songs and artists stored in ``buckets`` by artist_id and sorted, joined without a shuffle by as many tasks."""
    records = _t(spark, folder, "song_records")
    out = work_dir(spark, "catalog")
    suffix = out.rsplit("-", 1)[-1]
    songs_t, artists_t = f"catalog_songs_{suffix}", f"catalog_artists_{suffix}"
    write_bucketed(music.songs_keyed(records), songs_t, ["artist_id"], buckets, path=f"{out}/songs")
    write_bucketed(music.artists_keyed(records), artists_t, ["artist_id"], buckets, path=f"{out}/artists")
    return music.song_artist_catalog(spark.table(songs_t), spark.table(artists_t))


def songs_insert_ignore_merge(spark, folder):
    """Merge catalog batches into an empty songs table, replay the first batch, return the final table."""
    records = _t(spark, folder, "song_records")
    out = work_dir(spark, "songs-merge")
    batches = merges.catalog_batches(records)
    v1 = merges.merge_songs(merges.empty(spark, merges.SONGS_SCHEMA), batches)
    write_parquet(v1, f"{out}/v1")
    stored = spark.read.parquet(f"{out}/v1")
    first = batches.agg(F.min("batch")).first()[0]
    v2 = merges.merge_songs(stored, batches.filter(F.col("batch") == F.lit(first)))
    write_parquet(v2, f"{out}/v2")
    return spark.read.parquet(f"{out}/v2")


def users_level_upsert_batches(spark, folder):
    """Upsert users log file by log file (in name order), replay the last file, return the final table."""
    events = _t(spark, folder, "play_log")
    out = work_dir(spark, "users-upsert")
    batches = merges.play_batches(events)
    v1 = merges.merge_users(merges.empty(spark, merges.USERS_SCHEMA), batches)
    write_parquet(v1, f"{out}/v1")
    stored = spark.read.parquet(f"{out}/v1")
    last = batches.agg(F.max("batch")).first()[0]
    v2 = merges.merge_users(stored, batches.filter(F.col("batch") == F.lit(last)))
    write_parquet(v2, f"{out}/v2")
    return spark.read.parquet(f"{out}/v2")


def consolidate_events(spark, folder):
    """Write the consolidated export rows as fully quoted CSV with headers; return them as stored."""
    rows = lookup.consolidate_events(_t(spark, folder, "session_log"))
    out = work_dir(spark, "consolidated")
    write_csv_quoted(rows, out)
    return read_csv(spark, out, rows.columns).na.fill("")


def _clustered(spark, df, name, key, order=()):
    out = work_dir(spark, name)
    write_clustered(df, out, key, order)
    return spark.read.parquet(out)


def plays_by_session(spark, folder):
    """Song at each (session, item) position; the last export line per key wins."""
    t = lookup.plays_by_session(_t(spark, folder, "session_log"))
    return _clustered(spark, t, "plays-by-session", ["sessionId"], ["itemInSession"])


def plays_by_user_session(spark, folder):
    """Playlist rows per (user, session, item); the last export line per key wins."""
    t = lookup.plays_by_user_session(_t(spark, folder, "session_log"))
    return _clustered(spark, t, "plays-by-user-session", ["userid", "sessionId"], [F.desc("itemInSession")])


def listeners_by_song(spark, folder):
    """Listeners per (song, user); repeat listens collapse to the last line."""
    t = lookup.listeners_by_song(_t(spark, folder, "session_log"))
    return _clustered(spark, t, "listeners-by-song", ["song"], ["userid"])


def session_log_quarantine(spark, folder):
    """Export lines whose numeric fields do not parse, with the first failing column."""
    return loads.session_log_quarantine_load(_t(spark, folder, "session_log"), work_dir(spark, "session-log-check"))


def arrival_dates(spark, folder):
    """Calendar parts of each staged arrival (one row per passenger record)."""
    out = work_dir(spark, "arrival-dates")
    dates = travel.arrival_dates(travel.arrivals_staging(_t(spark, folder, "arrivals")))
    write_partitioned(dates, out, ["year", "month"])
    return read_stored(spark, out, dates.schema).select(*travel.DATE_COLUMNS)


def arrivals_fact(spark, folder):
    """Arrivals fact with typed codes and decoded travel mode and visa purpose."""
    out = work_dir(spark, "arrivals-fact")
    fact = travel.arrivals_fact(travel.arrivals_staging(_t(spark, folder, "arrivals")))
    write_partitioned(fact, out, ["year", "month"])
    return read_stored(spark, out, fact.schema).select(*travel.FACT_COLUMNS)


def us_airports(spark, folder):
    """US airports with the state taken from the region code."""
    out = work_dir(spark, "us-airports")
    write_partitioned(travel.us_airports(_t(spark, folder, "airport_codes")), out, ["iso_country"])
    back = spark.read.option("basePath", out).schema(
        "name string, iso_region string, municipality string, state string, iso_country string"
    ).parquet(out)
    return back.select("name", "iso_country", "iso_region", "municipality", "state")


# Where signed-in listeners are: one row per location, emptied and filled again by each load.
LOCATIONS_SQL = """
SELECT location, COUNT(DISTINCT userId) AS listeners, MIN(timestamp_millis(ts)) AS first_seen, MAX(timestamp_millis(ts)) AS last_seen
FROM staging_events
WHERE userId <> '' AND location IS NOT NULL
GROUP BY location
"""


def custom_sql_load(spark, folder, query: str = LOCATIONS_SQL, mode: str = "insert-delete", table: str | None = None):
    """Run caller SQL over staging_events and staging_songs and load the result into ``table`` (default: a new one)."""
    from starmart.sinks.tables import load_from_sql

    out = work_dir(spark, "custom-sql")
    views = {"staging_events": _t(spark, folder, "play_log"), "staging_songs": _t(spark, folder, "song_records")}
    return load_from_sql(spark, query, table or "loaded_" + out.rsplit("-", 1)[-1], mode, views, path=out)
