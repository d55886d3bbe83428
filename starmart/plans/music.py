"""Music star: songs, artists, users, time and songplays, under four load profiles.

Every profile builds the same five tables from catalog records and event
lines but keeps different rows:

- keyed: one row per key; first catalog file wins a song or artist, a
  listener keeps the names of the first play and the level of the latest;
  every play becomes one numbered fact row matched to at most one song.
- warehouse: whole-row distinct dimensions from typed staging; plays match
  songs on title and whole-second duration (artist name ignored); unmatched
  plays are dropped; the fact is distinct, then numbered.
- lake: whole-row distinct dimensions; plays of signed-in users get a unique
  id before matching on title and exact duration; fan-out is kept.
- incremental: every play, left-joined to the raw catalog records on title,
  artist name and duration, with an MD5 key of session and second.

Inputs are DataFrames shaped like ``schemas.SONG_RECORD`` (catalog records
with file_path and line_no) and ``schemas.PLAY_LOG`` (event lines with
log_file). Joins of plays to the catalog are equi-joins; Spark broadcasts
the catalog side only when its measured size is under the broadcast
threshold and otherwise sort-merge joins with AQE splitting hot songs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import hash_key, to_whole_decimal
from starmart.functions.text import SIGNED_INT
from starmart.functions.time import calendar_parts, epoch_ms_to_second, epoch_ms_to_timestamp
from starmart.operators.dedup import first_last_per_key, first_per_key
from starmart.operators.ids import sequence_id
from starmart.schemas import EVENT_ORDER

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
SONGPLAY_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
]
SONGPLAY_COLUMNS_SCHEMA = (
    "songplay_id string, start_time timestamp, user_id long, level string, song_id string, "
    "artist_id string, session_id long, location string, user_agent string"
)


# ---------------------------------------------------------------- inputs

def plays(events: DataFrame, signed_in: bool = False) -> DataFrame:
    """Event lines that are song plays (page exactly ``NextSong``)."""
    p = events.filter(F.col("page") == F.lit("NextSong"))
    if signed_in:
        p = p.filter(F.col("userId") != F.lit(""))
    return p


def user_id_long(c="userId"):
    """userId text as a long; NULL when empty or not an integer."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(SIGNED_INT), c.try_cast("long"))


def first_records(records: DataFrame) -> DataFrame:
    """The first record (line 1) of each catalog file."""
    return records.filter(F.col("line_no") == F.lit(1))


def song_files_first_record(records: DataFrame) -> DataFrame:
    """One row per catalog file: its first record, all song fields copied."""
    return first_records(records).select(
        "file_path", "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
        "artist_name", "song_id", "title", "duration", "year",
    )


# ---------------------------------------------------------------- songs and artists

def songs_keyed(records: DataFrame) -> DataFrame:
    """One row per song_id from the first record of the earliest file (text order) holding it."""
    first = first_records(records).filter(F.col("song_id").isNotNull())
    return first_per_key(first, ["song_id"], ["file_path"], ["title", "artist_id", "year", "duration"])


def artists_keyed(records: DataFrame) -> DataFrame:
    """One row per artist_id from the first record of the earliest file holding it."""
    first = first_records(records).filter(F.col("artist_id").isNotNull()).select(
        "artist_id", "file_path",
        F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    )
    return first_per_key(first, ["artist_id"], ["file_path"], ["name", "location", "latitude", "longitude"])


def songs_distinct(records: DataFrame) -> DataFrame:
    """Distinct song rows over all records with a song_id; a song_id may repeat."""
    return records.filter(F.col("song_id").isNotNull()).select(*SONG_COLUMNS).distinct()


def artists_distinct(records: DataFrame) -> DataFrame:
    """Distinct artist rows over all records with an artist_id; variants each keep a row."""
    return (
        records.filter(F.col("artist_id").isNotNull())
        .select(
            "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def staging_songs_typed(records: DataFrame) -> DataFrame:
    """Song records with the staging types; records without num_songs are rejected."""
    return records.filter(F.col("num_songs").isNotNull()).select(
        F.col("num_songs").try_cast("int").alias("num_songs"),
        "artist_id",
        to_whole_decimal("artist_latitude").alias("artist_latitude"),
        to_whole_decimal("artist_longitude").alias("artist_longitude"),
        "artist_location", "artist_name", "song_id", "title",
        to_whole_decimal("duration").alias("duration"),
        F.col("year").try_cast("int").alias("year"),
    )


def rejected_song_records(records: DataFrame) -> DataFrame:
    """Song records the staging step rejects (no num_songs)."""
    return records.filter(F.col("num_songs").isNull())


def songs_whole_seconds(records: DataFrame) -> DataFrame:
    """Warehouse songs: distinct staged song rows, durations as whole numbers."""
    return staging_songs_typed(records).select(*SONG_COLUMNS).distinct()


def artists_staged(records: DataFrame) -> DataFrame:
    """Warehouse artists: distinct staged artist rows (coordinates as whole numbers)."""
    return (
        staging_songs_typed(records)
        .select(
            "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def song_artist_catalog(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs with their artist's attributes (inner join on artist_id)."""
    return songs.join(artists, "artist_id").select(
        "song_id", "title", "year", "duration", "artist_id", "name", "location", "latitude", "longitude"
    )


# ---------------------------------------------------------------- users and time

def users_keyed(events: DataFrame) -> DataFrame:
    """One row per listener: names and gender of the earliest play, level of the latest."""
    p = plays(events, signed_in=True).withColumn("user_id", user_id_long()).filter(F.col("user_id").isNotNull())
    picked = first_last_per_key(
        p, ["user_id"], EVENT_ORDER, first=["firstName", "lastName", "gender"], last=["level"]
    )
    return picked.select(
        "user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level"
    )


def users_distinct(events: DataFrame) -> DataFrame:
    """Distinct listener rows over plays; a change of level or name adds a row."""
    return (
        plays(events, signed_in=True)
        .select(
            user_id_long().alias("user_id"), F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"), "gender", "level",
        )
        .filter(F.col("user_id").isNotNull())
        .distinct()
    )


def time_keyed(events: DataFrame) -> DataFrame:
    """One calendar row per distinct millisecond play time; weekday Monday=0."""
    ts = plays(events).select("ts").distinct()
    start = epoch_ms_to_timestamp("ts")
    return ts.select(start.alias("start_time"), *calendar_parts(start, "monday0"))


def time_lake(events: DataFrame) -> DataFrame:
    """One calendar row per signed-in play at whole seconds; weekday Sunday=1."""
    start = epoch_ms_to_second("ts")
    return plays(events, signed_in=True).select(start.alias("start_time"), *calendar_parts(start, "sunday1"))


def time_from_fact(songplays: DataFrame) -> DataFrame:
    """One calendar row per fact row, duplicates kept; weekday Sunday=0."""
    return songplays.select("start_time", *calendar_parts("start_time", "sunday0"))


# ---------------------------------------------------------------- facts

def match_catalog(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, artist name, duration) -> the lowest song_id and its artist_id, one row per match key."""
    joined = songs.join(artists.select("artist_id", "name"), "artist_id").select("title", "name", "duration", "song_id", "artist_id")
    return first_per_key(joined, ["title", "name", "duration"], ["song_id"], ["song_id", "artist_id"])


def keyed_catalog(records: DataFrame) -> DataFrame:
    """The match catalog of the keyed songs and artists."""
    return match_catalog(songs_keyed(records), artists_keyed(records))


def keyed_plays(events: DataFrame, records: DataFrame) -> DataFrame:
    """Every play matched to at most one catalog song; all play columns kept, no id yet."""
    p = plays(events)
    cat = keyed_catalog(records)
    cond = (p["song"] == cat["title"]) & (p["artist"] == cat["name"]) & (p["length"] == cat["duration"])
    return p.join(cat, cond, "left").select(
        *[p[c] for c in p.columns],
        cat["song_id"], cat["artist_id"],
        epoch_ms_to_timestamp(p["ts"]).alias("start_time"),
        user_id_long(p["userId"]).alias("user_id"),
        p["sessionId"].alias("session_id"),
        p["userAgent"].alias("user_agent"),
    )


def numbered_plays(events: DataFrame, catalog: DataFrame, order: Sequence[str] = EVENT_ORDER, start: int = 1) -> DataFrame:
    """Every play, numbered from ``start`` in ``order`` and matched to at most one song of ``catalog``.

    Plays are numbered before the join, so the sort sees only event lines and
    the catalog is matched once.
    """
    keep = ["song", "artist", "length", "ts", "userId", "level", "sessionId", "location", "userAgent"]
    p = sequence_id(plays(events), "songplay_id", order=order, start=start, keep=keep)
    cond = (p["song"] == catalog["title"]) & (p["artist"] == catalog["name"]) & (p["length"] == catalog["duration"])
    return p.join(catalog, cond, "left").select(
        "songplay_id", epoch_ms_to_timestamp(p["ts"]).alias("start_time"), user_id_long(p["userId"]).alias("user_id"),
        p["level"], catalog["song_id"], catalog["artist_id"], p["sessionId"].alias("session_id"), p["location"],
        p["userAgent"].alias("user_agent"),
    )


def songplays_keyed(events: DataFrame, records: DataFrame) -> DataFrame:
    """The keyed fact: one row per play, numbered 1..N in event order."""
    return numbered_plays(events, keyed_catalog(records))


def staging_events_typed(events: DataFrame) -> DataFrame:
    """Every event line with staging types: whole-number length, timestamp, numeric user id."""
    return events.select(
        "artist", "auth", "firstName", "gender", "itemInSession", "lastName",
        to_whole_decimal("length").alias("length"),
        "level", "location", "method", "page", "registration", "sessionId", "song", "status",
        epoch_ms_to_timestamp("ts").alias("ts"),
        "userAgent",
        user_id_long().alias("userId"),
    )


def warehouse_plays(events: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct matched plays of the warehouse profile, without ids."""
    staged = staging_events_typed(plays(events))
    songs = songs_whole_seconds(records).select("song_id", "title", "artist_id", "duration")
    artist_ids = artists_staged(records).select("artist_id").distinct()
    cond = (staged["song"] == songs["title"]) & (staged["length"] == songs["duration"])
    matched = staged.join(songs, cond).join(artist_ids, "artist_id", "left_semi")
    return matched.select(
        F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
    ).distinct()


def songplays_warehouse(events: DataFrame, records: DataFrame) -> DataFrame:
    """The warehouse fact: distinct matched plays numbered 1..N in no particular order."""
    return sequence_id(warehouse_plays(events, records), "songplay_id").select(*SONGPLAY_COLUMNS)


def songplays_lake(events: DataFrame, records: DataFrame) -> DataFrame:
    """The lake fact: signed-in plays with a unique id, matched with fan-out kept."""
    p = plays(events, signed_in=True).select(
        F.monotonically_increasing_id().alias("songplay_id"),
        "song", "length", "ts", "userId", "level", "sessionId", "location", "userAgent",
    )
    songs = songs_distinct(records).select("song_id", "title", "artist_id", "duration")
    artists = artists_distinct(records).select("artist_id")
    cond = (p["song"] == songs["title"]) & (p["length"] == songs["duration"])
    joined = p.join(songs, cond).join(artists, "artist_id")
    start = epoch_ms_to_second("ts")
    return joined.select(
        "songplay_id", start.alias("start_time"), F.year(start).alias("year"), F.month(start).alias("month"),
        user_id_long().alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
    )


def incremental_plays(events: DataFrame, records: DataFrame) -> DataFrame:
    """Every play left-joined to every raw record with equal title, artist name and duration."""
    p = plays(events)
    r = records.select("song_id", "artist_id", "title", "artist_name", "duration", F.lit(True).alias("matched"))
    cond = (p["song"] == r["title"]) & (p["artist"] == r["artist_name"]) & (p["length"] == r["duration"])
    joined = p.join(r, cond, "left")
    start = epoch_ms_to_second(p["ts"])
    return joined.select(
        hash_key(p["sessionId"], start).alias("songplay_id"), start.alias("start_time"),
        user_id_long(p["userId"]).alias("user_id"), p["level"], r["song_id"], r["artist_id"],
        p["sessionId"].alias("session_id"), p["location"], p["userAgent"].alias("user_agent"),
        p["userId"], p["sessionId"], p["itemInSession"], p["ts"], p["log_file"], r["matched"].isNotNull().alias("matched"),
    )


def incremental_facts(events: DataFrame, records: DataFrame) -> DataFrame:
    """The incremental fact with the file that brought each play, whether a record matched it, and whether it has no user."""
    rows = incremental_plays(events, records)
    return rows.select(*SONGPLAY_COLUMNS, "log_file", "matched", (F.col("userId") == F.lit("")).alias("no_user"))


def songplays_incremental(events: DataFrame, records: DataFrame) -> DataFrame:
    """The incremental fact: every play, hashed key, unmatched plays kept with NULL ids."""
    return incremental_plays(events, records).select(*SONGPLAY_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

def play_order_sql(prefix: str = "", desc: bool = False) -> str:
    """Event order of play_log lines as a SQL ORDER BY list (ascending, NULLs first)."""
    direction = "DESC NULLS LAST" if desc else "ASC NULLS FIRST"
    return ", ".join(f"{prefix}{c} {direction}" for c in EVENT_ORDER)


SONG_FILES_FIRST_RECORD_SQL = """
SELECT file_path, num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
       artist_name, song_id, title, duration, year
FROM song_records WHERE line_no = 1
"""

SONGS_KEYED_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn
  FROM song_records WHERE line_no = 1 AND song_id IS NOT NULL) WHERE rn = 1
"""

ARTISTS_KEYED_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn
  FROM song_records WHERE line_no = 1 AND artist_id IS NOT NULL) WHERE rn = 1
"""

SONGS_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records WHERE song_id IS NOT NULL
"""

ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL
"""

STAGING_SONGS_TYPED_SQL = """
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id,
       CAST(artist_latitude AS DECIMAL(18,0)) AS artist_latitude,
       CAST(artist_longitude AS DECIMAL(18,0)) AS artist_longitude,
       artist_location, artist_name, song_id, title,
       CAST(duration AS DECIMAL(18,0)) AS duration, CAST(year AS INTEGER) AS year
FROM song_records WHERE num_songs IS NOT NULL
"""

SONGS_WHOLE_SECONDS_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
       CAST(duration AS DECIMAL(18,0)) AS duration
FROM song_records WHERE num_songs IS NOT NULL
"""

USERS_KEYED_SQL = f"""
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong' AND userId <> ''
           AND regexp_full_match(userId, '-?[0-9]+')),
f AS (SELECT CAST(userId AS BIGINT) AS user_id, firstName, lastName, gender,
             row_number() OVER (PARTITION BY CAST(userId AS BIGINT) ORDER BY {play_order_sql()}) AS rn FROM p),
l AS (SELECT CAST(userId AS BIGINT) AS user_id, level,
             row_number() OVER (PARTITION BY CAST(userId AS BIGINT) ORDER BY {play_order_sql(desc=True)}) AS rn FROM p)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM f JOIN l ON f.user_id = l.user_id AND l.rn = 1 WHERE f.rn = 1
"""

USERS_DISTINCT_SQL = """
SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM play_log WHERE page = 'NextSong' AND userId <> '' AND regexp_full_match(userId, '-?[0-9]+')
"""

TIME_KEYED_SQL = """
SELECT st AS start_time, CAST(hour(st) AS INTEGER) AS hour, CAST(day(st) AS INTEGER) AS day,
       CAST(weekofyear(st) AS INTEGER) AS week, CAST(month(st) AS INTEGER) AS month,
       CAST(year(st) AS INTEGER) AS year, CAST(isodow(st) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp(ts * 1000) AS st FROM play_log WHERE page = 'NextSong')
"""

TIME_LAKE_SQL = """
SELECT st AS start_time, CAST(hour(st) AS INTEGER) AS hour, CAST(day(st) AS INTEGER) AS day,
       CAST(weekofyear(st) AS INTEGER) AS week, CAST(month(st) AS INTEGER) AS month,
       CAST(year(st) AS INTEGER) AS year, CAST(dayofweek(st) + 1 AS INTEGER) AS weekday
FROM (SELECT make_timestamp((ts // 1000) * 1000000) AS st FROM play_log
      WHERE page = 'NextSong' AND userId <> '')
"""

_INCREMENTAL_SQL = """
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong'),
j AS (SELECT p.*, r.song_id, r.artist_id, make_timestamp((p.ts // 1000) * 1000000) AS st
      FROM p LEFT JOIN song_records r
        ON p.song = r.title AND p.artist = r.artist_name AND p.length = r.duration)
"""

SONGPLAYS_INCREMENTAL_SQL = _INCREMENTAL_SQL + """
SELECT md5(CAST(sessionId AS VARCHAR) || strftime(st, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       st AS start_time, TRY_CAST(userId AS BIGINT) AS user_id, level, song_id, artist_id,
       sessionId AS session_id, location, userAgent AS user_agent
FROM j
"""

TIME_FROM_FACT_SQL = _INCREMENTAL_SQL + """
SELECT st AS start_time, CAST(hour(st) AS INTEGER) AS hour, CAST(day(st) AS INTEGER) AS day,
       CAST(weekofyear(st) AS INTEGER) AS week, CAST(month(st) AS INTEGER) AS month,
       CAST(year(st) AS INTEGER) AS year, CAST(dayofweek(st) AS INTEGER) AS weekday
FROM j
"""

KEYED_PLAYS_SQL = f"""
WITH s AS ({SONGS_KEYED_SQL}),
a AS ({ARTISTS_KEYED_SQL}),
c AS (SELECT title, name, duration, min(song_id) AS song_id FROM s JOIN a USING (artist_id)
      GROUP BY title, name, duration),
c2 AS (SELECT c.title, c.name, c.duration, c.song_id, s.artist_id FROM c JOIN s USING (song_id)),
p AS (SELECT * FROM play_log WHERE page = 'NextSong'),
kp AS (SELECT row_number() OVER (ORDER BY {play_order_sql("p.")}) AS songplay_id,
              make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level,
              c2.song_id, c2.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
       FROM p LEFT JOIN c2 ON p.song = c2.title AND p.artist = c2.name AND p.length = c2.duration)
"""

SONGPLAYS_KEYED_SQL = KEYED_PLAYS_SQL + "SELECT * FROM kp"

SONG_ARTIST_CATALOG_SQL = f"""
WITH s AS ({SONGS_KEYED_SQL}), a AS ({ARTISTS_KEYED_SQL})
SELECT s.song_id, s.title, s.year, s.duration, s.artist_id, a.name, a.location, a.latitude, a.longitude
FROM s JOIN a USING (artist_id)
"""

STAGING_EVENTS_TYPED_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, CAST(length AS DECIMAL(18,0)) AS length,
       level, location, method, page, registration, sessionId, song, status,
       make_timestamp(ts * 1000) AS ts, userAgent,
       CASE WHEN regexp_full_match(userId, '-?[0-9]+') THEN CAST(userId AS BIGINT) END AS userId
FROM play_log
"""

USERS_LEVEL_UPSERT_BATCHES_SQL = f"""
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong' AND userId <> ''
           AND regexp_full_match(userId, '-?[0-9]+')),
f AS (SELECT CAST(userId AS BIGINT) AS user_id, firstName, lastName, gender,
             row_number() OVER (PARTITION BY CAST(userId AS BIGINT) ORDER BY log_file, {play_order_sql()}) AS rn FROM p),
l AS (SELECT CAST(userId AS BIGINT) AS user_id, level,
             row_number() OVER (PARTITION BY CAST(userId AS BIGINT) ORDER BY log_file DESC, {play_order_sql(desc=True)}) AS rn FROM p)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM f JOIN l ON f.user_id = l.user_id AND l.rn = 1 WHERE f.rn = 1
"""

REQUIRED_COLUMNS_REPORT_SQL = KEYED_PLAYS_SQL + f""",
u AS ({USERS_KEYED_SQL}),
t AS ({TIME_KEYED_SQL})
SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, count(*) FILTER (WHERE songplay_id IS NULL) AS null_rows FROM kp
UNION ALL SELECT 'songplays', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM kp
UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM kp
UNION ALL SELECT 'songplays', 'level', count(*) FILTER (WHERE level IS NULL) FROM kp
UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM u
UNION ALL SELECT 'users', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM u
UNION ALL SELECT 'users', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM u
UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM s
UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM a
UNION ALL SELECT 'artists', 'name', count(*) FILTER (WHERE name IS NULL) FROM a
UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM t
UNION ALL SELECT 'time', 'hour', count(*) FILTER (WHERE hour IS NULL) FROM t
UNION ALL SELECT 'time', 'day', count(*) FILTER (WHERE day IS NULL) FROM t
UNION ALL SELECT 'time', 'week', count(*) FILTER (WHERE week IS NULL) FROM t
UNION ALL SELECT 'time', 'month', count(*) FILTER (WHERE month IS NULL) FROM t
UNION ALL SELECT 'time', 'year', count(*) FILTER (WHERE year IS NULL) FROM t
UNION ALL SELECT 'time', 'weekday', count(*) FILTER (WHERE weekday IS NULL) FROM t
"""

_WAREHOUSE_PLAYS_SQL = """
WITH ss AS (SELECT * FROM song_records WHERE num_songs IS NOT NULL),
songs AS (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
                 CAST(duration AS DECIMAL(18,0)) AS duration FROM ss),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
                   CAST(artist_latitude AS DECIMAL(18,0)) AS latitude,
                   CAST(artist_longitude AS DECIMAL(18,0)) AS longitude FROM ss),
users AS (SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
          FROM play_log WHERE page = 'NextSong' AND regexp_full_match(userId, '-?[0-9]+')),
fact AS (SELECT DISTINCT make_timestamp(p.ts * 1000) AS start_time,
                CASE WHEN regexp_full_match(p.userId, '-?[0-9]+') THEN CAST(p.userId AS BIGINT) END AS user_id,
                p.level, s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
         FROM play_log p JOIN songs s ON p.song = s.title AND CAST(p.length AS DECIMAL(18,0)) = s.duration
         WHERE p.page = 'NextSong' AND s.artist_id IN (SELECT artist_id FROM artists))
"""

STAR_QUALITY_GATE_SQL = _WAREHOUSE_PLAYS_SQL + """,
k AS (
  SELECT 'songs' AS table_name, song_id AS k, count(*) AS n FROM songs GROUP BY song_id
  UNION ALL SELECT 'artists', artist_id, count(*) FROM artists GROUP BY artist_id
  UNION ALL SELECT 'users', CAST(user_id AS VARCHAR), count(*) FROM users GROUP BY user_id
  UNION ALL SELECT 'time', CAST(start_time AS VARCHAR), count(*) FROM fact GROUP BY start_time
  UNION ALL SELECT 'songplays', CAST(row_number() OVER () AS VARCHAR), 1 FROM fact)
SELECT table_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_keys,
       sum(n) > 0 AND coalesce(sum(n) FILTER (WHERE k IS NULL), 0) = 0
           AND count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS passed
FROM k GROUP BY table_name
"""

SONGPLAYS_WAREHOUSE_ROWS_SQL = _WAREHOUSE_PLAYS_SQL + """
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM fact
"""

SONGPLAYS_LAKE_ROWS_SQL = """
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong' AND userId <> ''),
s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records WHERE song_id IS NOT NULL),
a AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
      FROM song_records WHERE artist_id IS NOT NULL)
SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time,
       CAST(year(make_timestamp((p.ts // 1000) * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp((p.ts // 1000) * 1000000)) AS INTEGER) AS month,
       CASE WHEN regexp_full_match(p.userId, '-?[0-9]+') THEN CAST(p.userId AS BIGINT) END AS user_id,
       p.level, s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p JOIN s ON p.song = s.title AND p.length = s.duration JOIN a ON s.artist_id = a.artist_id
"""
