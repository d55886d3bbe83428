"""End-to-end loads: build a mart's tables, check them, write them, return the fact.

Each load writes to an output folder that must not exist yet (an existing
folder is refused rather than overwritten) and returns its main table as
read back from storage, so callers see exactly what was stored. Shared
inputs that several outputs derive from are written once to the checkpoint
folder (for example the arrival staging with its passenger ids), so each
input is scanned once and every output sees the same ids.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.ids import sequence_id
from starmart.operators.merge import insert_ignore, upsert_columns
from starmart.operators.quality import enforce, key_report, null_count_report
from starmart.plans import lookup, music, travel
from starmart.schemas import CONSOLIDATED_COLUMNS
from starmart.session import materialize
from starmart.sinks.files import (
    read_stored,
    write_bucketed,
    write_clustered,
    write_csv_quoted,
    write_observed,
    write_parquet,
    write_partitioned,
)
from starmart.sources.files import read_csv

# Columns the keyed star declares NOT NULL, and its primary keys.
KEYED_REQUIRED = {
    "songplays": ["songplay_id", "start_time", "user_id", "level"],
    "users": ["user_id", "first_name", "last_name"],
    "songs": ["song_id"],
    "artists": ["artist_id", "name"],
    "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
}
KEYED_KEYS = {
    "songplays": ["songplay_id"],
    "users": ["user_id"],
    "songs": ["song_id"],
    "artists": ["artist_id"],
    "time": ["start_time"],
}
# Columns the warehouse star declares NOT NULL.
WAREHOUSE_REQUIRED = {
    "staging_songs": ["num_songs"],
    "songplays": ["songplay_id", "start_time", "user_id", "level"],
    "users": ["user_id", "first_name", "last_name"],
    "songs": ["song_id"],
    "artists": ["artist_id", "name"],
    "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
}
WAREHOUSE_KEYS = {
    "songs": ["song_id"],
    "artists": ["artist_id"],
    "users": ["user_id"],
    "time": ["start_time"],
    "songplays": ["songplay_id"],
}


#: Distinct keys that the Bloom filter of one row group of a lookup table is made for.
LOOKUP_VALUES = 100_000


def _path(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


# ---------------------------------------------------------------- keyed star

def keyed_star_tables(events: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
    """The five keyed-star tables, built but not written."""
    return {
        "songs": music.songs_keyed(records),
        "artists": music.artists_keyed(records),
        "users": music.users_keyed(events),
        "time": music.time_keyed(events),
        "songplays": music.songplays_keyed(events, records),
    }


def required_columns_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of every required and key column of the keyed star."""
    return null_count_report(tables, KEYED_REQUIRED)


def keyed_star_load(
    events: DataFrame, records: DataFrame, out: str, previous: str | None = None, enforce_required: bool = False
) -> DataFrame:
    """Build, write and check the keyed star; return songplays as stored.

    With ``previous`` (the folder of an earlier, accepted load) the
    dimensions merge with the stored rows by the keyed conflict rules: stored
    songs, artists and times win, stored users keep their names and take the
    latest level. The fact is rebuilt from all input lines, so rerunning on
    the same files leaves every table unchanged.

    A NULL or repeated primary key in a stored table raises
    ``QualityGateError`` and the load is not accepted. NULLs in the other
    required columns are counted while the tables are written, into
    ``_required_nulls``; with ``enforce_required`` they stop the load too. An accepted load is marked
    by a ``_loaded`` folder; only marked folders should be read or passed as
    ``previous``.
    """
    spark = events.sparkSession
    tables = keyed_star_tables(events, records)
    if previous:
        stored = {t: spark.read.parquet(_path(previous, t)) for t in ("songs", "artists", "users", "time")}
        tables["songs"] = insert_ignore(stored["songs"], tables["songs"].withColumn("_o", F.lit(0)), ["song_id"], ["_o"])
        tables["artists"] = insert_ignore(stored["artists"], tables["artists"].withColumn("_o", F.lit(0)), ["artist_id"], ["_o"])
        tables["time"] = insert_ignore(stored["time"], tables["time"].withColumn("_o", F.lit(0)), ["start_time"], ["_o"])
        tables["users"] = upsert_columns(stored["users"], tables["users"].withColumn("_o", F.lit(0)), ["user_id"], ["level"], ["_o"])
    seen = {name: write_observed(df, _path(out, name), KEYED_REQUIRED[name]) for name, df in tables.items()}
    written = {name: spark.read.parquet(_path(out, name)) for name in tables}
    write_parquet(_null_rows(spark, seen), _path(out, "_required_nulls"))
    if enforce_required:
        enforce(spark.read.parquet(_path(out, "_required_nulls")), "required columns")
    enforce(key_report(written, KEYED_KEYS, require_rows=False), "primary keys")
    mark_loaded(spark, out)
    return written["songplays"].select(*music.SONGPLAY_COLUMNS)


def _null_rows(spark: SparkSession, seen: Mapping[str, Mapping]) -> DataFrame:
    """What ``write_observed`` counted, as one row per table and required column."""
    rows = [(table, column, n) for table, counts in seen.items() for column, n in counts["nulls"].items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, null_rows long").coalesce(1)


def mark_loaded(spark, out: str) -> None:
    """Mark an output folder as an accepted load."""
    spark.createDataFrame([(out,)], "folder string").write.mode("overwrite").json(_path(out, "_loaded"))


# ---------------------------------------------------------------- warehouse star

def warehouse_star_tables(staged_events: DataFrame, staged_songs: DataFrame) -> dict[str, DataFrame]:
    """Users, songs, artists, songplays and time by whole-row distinct selections over staging."""
    plays = staged_events.filter(F.col("page") == F.lit("NextSong"))
    users = plays.filter(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    ).distinct()
    songs = staged_songs.select(*music.SONG_COLUMNS).distinct()
    artists = staged_songs.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    ).distinct()
    cond = (plays["song"] == songs["title"]) & (plays["length"] == songs["duration"])
    matched = plays.join(songs.select("song_id", "title", "artist_id", "duration"), cond).join(
        artists.select("artist_id").distinct(), "artist_id", "left_semi"
    )
    distinct_plays = matched.select(
        F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
    ).distinct()
    songplays = sequence_id(distinct_plays, "songplay_id", order=["start_time"]).select(*music.SONGPLAY_COLUMNS)
    return {"users": users, "songs": songs, "artists": artists, "songplays": songplays}


def warehouse_star_load(events: DataFrame, records: DataFrame, out: str, buckets: int = 8, strict: bool = False) -> DataFrame:
    """Stage, build and write the warehouse star; return songplays as stored.

    Staging tables are appended to; rejected song records (no num_songs) go
    to their own folder. Songs and artists are bucketed and sorted by
    artist_id so their join needs no shuffle; the other tables are stored in
    sort-key order. A report of NULLs in required columns is written beside
    the tables. With ``strict`` the load stops on such a NULL, and on an
    empty table or a NULL or repeated key, and names what failed.

    An output folder that holds a load already is refused before anything is staged.
    """
    spark = events.sparkSession
    write_parquet(music.rejected_song_records(records), _path(out, "staging_songs_rejected"))
    write_parquet(music.staging_events_typed(events), _path(out, "staging_events"), mode="append")
    seen = {"staging_songs": write_observed(music.staging_songs_typed(records), _path(out, "staging_songs"), WAREHOUSE_REQUIRED["staging_songs"], mode="append")}
    staged_events = spark.read.parquet(_path(out, "staging_events"))
    staged_songs = spark.read.parquet(_path(out, "staging_songs"))
    tables = warehouse_star_tables(staged_events, staged_songs)

    def write(name: str, rows: DataFrame) -> None:
        seen[name] = write_observed(rows, _path(out, name), WAREHOUSE_REQUIRED[name])

    # plays are numbered in start_time order, so sorting each task's rows is enough
    write("songplays", tables["songplays"].sortWithinPartitions("start_time"))
    fact = spark.read.parquet(_path(out, "songplays"))
    tables["time"] = music.time_from_fact(fact)
    write("time", tables["time"].sortWithinPartitions("start_time"))
    write("users", tables["users"].repartitionByRange("user_id").sortWithinPartitions("user_id"))
    suffix = out.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    write_bucketed(tables["songs"], f"songs_{suffix}", ["artist_id"], buckets, path=_path(out, "songs"), sort=["song_id"])
    write_bucketed(tables["artists"], f"artists_{suffix}", ["artist_id"], buckets, path=_path(out, "artists"))
    stored = {name: spark.read.parquet(_path(out, name)) for name in tables}
    catalog = null_count_report(stored, {t: WAREHOUSE_REQUIRED[t] for t in ("songs", "artists")})
    write_parquet(_null_rows(spark, seen).unionByName(catalog), _path(out, "_required_nulls"))
    if strict:
        enforce(star_quality_gate(stored), "warehouse star")
        enforce(spark.read.parquet(_path(out, "_required_nulls")), "required columns")
    return fact.select(*music.SONGPLAY_COLUMNS)


def star_quality_gate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per warehouse table: rows, NULL keys, repeated keys and whether it passed."""
    return key_report(tables, WAREHOUSE_KEYS)


# ---------------------------------------------------------------- lake star

def lake_star_load(events: DataFrame, records: DataFrame, out: str, song_partitions=("year", "artist_id"), song_tasks: int = 64) -> DataFrame:
    """Write the lake star as partitioned Parquet folders; return songplays as stored.

    Songs are partitioned by ``song_partitions`` (year and artist by default;
    pass fewer columns to avoid a folder per artist), artists and users are
    unpartitioned, time and songplays are partitioned by year and month.
    Every folder must be new.
    """
    spark = events.sparkSession
    write_partitioned(music.songs_distinct(records), _path(out, "songs"), list(song_partitions), tasks=song_tasks)
    write_parquet(music.artists_distinct(records), _path(out, "artists"))
    write_parquet(music.users_distinct(events), _path(out, "users"))
    write_partitioned(music.time_lake(events), _path(out, "time"), ["year", "month"])
    plays = music.songplays_lake(events, records)
    write_partitioned(plays, _path(out, "songplays"), ["year", "month"])
    back = read_stored(spark, _path(out, "songplays"), plays.schema)
    return back.select(
        "songplay_id", "start_time", F.col("year").cast("int"), F.col("month").cast("int"), "user_id", "level",
        "song_id", "artist_id", "session_id", "location", "user_agent",
    )


# ---------------------------------------------------------------- travel star

def travel_star_load(
    arrivals: DataFrame, port_codes: DataFrame, state_codes: DataFrame, country_codes: DataFrame,
    airport_codes: DataFrame, out: str,
) -> DataFrame:
    """Write the arrivals fact and its five dimensions; return the fact as stored.

    The staging (with passid) is written once to the checkpoint folder, so
    the extracts are read once and the fact and date tables share passid
    values.
    """
    spark = arrivals.sparkSession
    staging = materialize(travel.arrivals_staging(arrivals), "arrivals-staging")
    fact = travel.arrivals_fact(staging)
    write_partitioned(fact, _path(out, "immigration"), ["year", "month"])
    write_partitioned(travel.arrival_dates(staging), _path(out, "dates"), ["year", "month"])
    write_parquet(travel.port_codes_split(port_codes), _path(out, "ports"))
    write_parquet(travel.address_codes(state_codes), _path(out, "addresses"))
    write_parquet(travel.country_codes_int(country_codes), _path(out, "countries"))
    write_partitioned(travel.us_airports(airport_codes), _path(out, "airports"), ["iso_country"])
    back = read_stored(spark, _path(out, "immigration"), fact.schema)
    return back.select(
        "passid", "cic_id", F.col("year").cast("int"), F.col("month").cast("int"), "res_code", "port_code",
        "mode_code", "addr_code", "age", "visa_code", "gender", "arrivaldate", "departuredate", "mode", "visa",
    )


# ---------------------------------------------------------------- lookup tables

def lookup_tables_load(
    session_log: DataFrame, out: str,
    session: int = lookup.DEFAULT_SESSION, item: int = lookup.DEFAULT_ITEM,
    user: int = lookup.DEFAULT_USER, user_session: int = lookup.DEFAULT_USER_SESSION,
    song: str = lookup.DEFAULT_SONG,
) -> DataFrame:
    """Consolidate exports to quoted CSV, load the three lookup tables, answer the lookups.

    The consolidated data set has the eleven listening columns; the tables are
    built from the same rows with their order in the exports. Rows
    whose numbers do not parse are written to a quarantine folder; each
    table is stored clustered by its key; the three answers are written
    beside the tables. Returns the consolidated rows as stored.
    """
    spark = session_log.sparkSession
    ordered = lookup.consolidated_with_order(session_log)
    write_csv_quoted(ordered.select(*CONSOLIDATED_COLUMNS), _path(out, "consolidated"))
    stored = materialize(ordered.select(*lookup.ROW_ORDER).na.fill(""), "consolidated")
    _, failing = lookup.split_quarantine(stored)
    write_parquet(failing, _path(out, "quarantine"))
    by_session = lookup.plays_by_session(stored)
    by_user = lookup.plays_by_user_session(stored)
    by_song = lookup.listeners_by_song(stored)
    write_clustered(by_session, _path(out, "plays_by_session"), ["sessionId"], ["itemInSession"])
    write_clustered(by_user, _path(out, "plays_by_user_session"), ["userid", "sessionId"], [F.desc("itemInSession")], lookup={"sessionId": LOOKUP_VALUES})
    write_clustered(by_song, _path(out, "listeners_by_song"), ["song"], ["userid"], lookup={"song": LOOKUP_VALUES, "userid": LOOKUP_VALUES})
    t1 = spark.read.parquet(_path(out, "plays_by_session"))
    t2 = spark.read.parquet(_path(out, "plays_by_user_session"))
    t3 = spark.read.parquet(_path(out, "listeners_by_song"))
    write_parquet(lookup.song_at_session_item(t1, session, item), _path(out, "answer_song_at_session_item"))
    write_parquet(lookup.session_playlist(t2, user, user_session), _path(out, "answer_session_playlist"))
    write_parquet(lookup.song_listeners(t3, song), _path(out, "answer_song_listeners"))
    return read_csv(spark, _path(out, "consolidated"), CONSOLIDATED_COLUMNS).na.fill("")


def session_log_quarantine_load(session_log: DataFrame, out: str) -> DataFrame:
    """Write passing lines, typed, to a clean table and failing lines to a quarantine folder."""
    spark = session_log.sparkSession
    typed, failing = lookup.split_quarantine(session_log)
    write_parquet(typed, _path(out, "clean"))
    write_parquet(failing.select("csv_file", "sessionId", "itemInSession", "reason"), _path(out, "quarantine"))
    return spark.read.parquet(_path(out, "quarantine"))


__all__ = [
    "keyed_star_load",
    "warehouse_star_load",
    "lake_star_load",
    "travel_star_load",
    "lookup_tables_load",
    "session_log_quarantine_load",
    "star_quality_gate",
    "required_columns_report",
    "keyed_star_tables",
    "warehouse_star_tables",
]
