"""Reports over the music star: play details, top listeners and top locations.

"Listening hours" in these reports is the sum of the UTC hour of day of each
play (0-23), as the star's time table defines it; it is not a duration.
Top-k results are ordered totally (measure, then a tie-breaker) so repeated
runs return the same rows; Spark runs them as per-task top-k plus a merge.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import concat_skip_null, concat_strict
from starmart.operators.ranking import top_k
from starmart.plans import music

# Default report year of the example questions; callers pass their own.
DEFAULT_YEAR = 2018


def play_details(events: DataFrame, records: DataFrame) -> DataFrame:
    """(username, songtitle, artistname) for every keyed play matched to the catalog."""
    matched = music.keyed_plays(events, records).filter(F.col("song_id").isNotNull())
    users = music.users_keyed(events).select("user_id", "first_name", "last_name")
    # A match means that the play names the song's title and artist, so the catalog isn't joined again.
    return matched.select("user_id", "song", "artist").join(users, "user_id").select(
        concat_skip_null("first_name", "last_name").alias("username"),
        F.col("song").alias("songtitle"),
        F.col("artist").alias("artistname"),
    )


def play_details_sample(events: DataFrame, records: DataFrame, k: int = 5) -> DataFrame:
    """Five distinct (username, songtitle, artistname) rows of the warehouse star."""
    fact = music.warehouse_plays(events, records).select("user_id", "song_id", "artist_id").distinct()
    songs = music.songs_whole_seconds(records).select("song_id", "title")
    users = music.users_distinct(events).select("user_id", "first_name", "last_name")
    artists = music.artists_staged(records).select("artist_id", "name")
    joined = fact.join(songs, "song_id").join(users, "user_id").join(artists, "artist_id")
    rows = joined.select(
        concat_strict("first_name", "last_name").alias("username"),
        F.col("title").alias("songtitle"),
        F.col("name").alias("artistname"),
    ).distinct()
    return top_k(rows, [F.asc_nulls_last("username"), F.asc_nulls_last("songtitle"), F.asc_nulls_last("artistname")], k)


def _keyed_plays_in(events: DataFrame, records: DataFrame, level: str, year: int | None) -> DataFrame:
    if year is not None:  # as a range of the stored milliseconds, which reaches the scan
        first, after = (int(datetime(y, 1, 1, tzinfo=UTC).timestamp() * 1000) for y in (year, year + 1))
        events = events.filter((F.col("ts") >= first) & (F.col("ts") < after))
    return music.keyed_plays(events, records).filter(F.col("level") == F.lit(level))


def top_users(events: DataFrame, records: DataFrame, level: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The k users with the largest sum of play hours-of-day at ``level`` in ``year``.

    Names are looked up only for the k winners: their ids (at most k rows,
    so safe to broadcast) filter the plays before the per-user name
    aggregation, which then shuffles k users' partial rows instead of every
    listener's.
    """
    fact = _keyed_plays_in(events, records, level, year)
    sums = fact.groupBy("user_id").agg(F.sum(F.hour("start_time")).cast("long").alias("hour_sum"))
    best = top_k(sums, [F.desc("hour_sum"), F.asc_nulls_last("user_id")], k)
    winners = F.broadcast(best.select(F.col("user_id").alias("_winner")))
    their_plays = events.join(winners, music.user_id_long(events["userId"]) == F.col("_winner"), "left_semi")
    users = music.users_keyed(their_plays).select(
        "user_id", concat_skip_null("first_name", "last_name").alias("username")
    )
    return best.join(users, "user_id", "left").select(
        "user_id", "username", F.lit(year).cast("int").alias("year"), "hour_sum"
    )


def top_locations(events: DataFrame, records: DataFrame, level: str, year: int = DEFAULT_YEAR, k: int = 10, with_year: bool = True) -> DataFrame:
    """The k listener locations with the largest sum of play hours-of-day at ``level`` in ``year``."""
    fact = _keyed_plays_in(events, records, level, year)
    sums = fact.groupBy("location").agg(F.sum(F.hour("start_time")).cast("long").alias("hour_sum"))
    best = top_k(sums, [F.desc("hour_sum"), F.asc_nulls_last("location")], k)
    if with_year:
        return best.select("location", F.lit(year).cast("int").alias("year"), "hour_sum")
    return best.select("location", "hour_sum")


def users_by_location(events: DataFrame, records: DataFrame, level: str, k: int = 5) -> DataFrame:
    """The k locations with the most distinct listeners at ``level``, over all time."""
    fact = _keyed_plays_in(events, records, level, None)
    counts = fact.groupBy("location").agg(F.count_distinct("user_id").cast("long").alias("usercount"))
    return top_k(counts, [F.desc("usercount"), F.asc_nulls_last("location")], k)


# ---------------------------------------------------------------- warehouse star forms
#
# On the warehouse star the same questions join the fact to a time table
# holding one row per fact row and to a users table holding one row per
# listener variant, so sums fan out: a fact row counts once per time row of
# its start_time, and a listener's rows repeat once per variant row (level,
# name or gender), grouped by the name. The functions below give those
# results without materialising the fan-out: each fact row is weighted by the
# number of fact rows sharing its start_time, and the per-user sum by the
# number of variant rows carrying each name.


def _warehouse_weighted(events: DataFrame, records: DataFrame, level: str, year: int) -> DataFrame:
    fact = music.warehouse_plays(events, records)
    per_time = fact.groupBy("start_time").agg(F.count(F.lit(1)).alias("_times"))
    chosen = fact.filter((F.col("level") == F.lit(level)) & (F.year("start_time") == F.lit(year)))
    return chosen.join(per_time, "start_time").withColumn("_hours", F.hour("start_time") * F.col("_times"))


def warehouse_top_users(events: DataFrame, records: DataFrame, level: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """Top k (user, name variant) rows by summed play hour-of-day on the warehouse star."""
    sums = _warehouse_weighted(events, records, level, year).groupBy("user_id").agg(
        F.sum("_hours").cast("long").alias("hour_sum")
    )
    variants = music.users_distinct(events).groupBy(
        "user_id", concat_strict("first_name", "last_name").alias("username")
    ).agg(F.count(F.lit(1)).alias("_variants"))
    rows = sums.join(variants, "user_id").select(
        "user_id", "username", F.lit(year).cast("int").alias("year"),
        (F.col("hour_sum") * F.col("_variants")).cast("long").alias("hour_sum"),
    )
    return top_k(rows, [F.desc("hour_sum"), F.asc("user_id"), F.asc_nulls_last("username")], k)


def warehouse_top_locations(
    events: DataFrame, records: DataFrame, level: str, year: int = DEFAULT_YEAR, k: int = 10, with_year: bool = True
) -> DataFrame:
    """Top k locations by summed play hour-of-day on the warehouse star."""
    sums = _warehouse_weighted(events, records, level, year).groupBy("location").agg(
        F.sum("_hours").cast("long").alias("hour_sum")
    )
    best = top_k(sums, [F.desc("hour_sum"), F.asc_nulls_last("location")], k)
    if with_year:
        return best.select("location", F.lit(year).cast("int").alias("year"), "hour_sum")
    return best.select("location", "hour_sum")


def warehouse_users_by_location(events: DataFrame, records: DataFrame, level: str, k: int = 5) -> DataFrame:
    """Top k locations by distinct listeners at ``level`` in the warehouse fact."""
    fact = music.warehouse_plays(events, records).filter(F.col("level") == F.lit(level))
    counts = fact.groupBy("location").agg(F.count_distinct("user_id").cast("long").alias("usercount"))
    return top_k(counts, [F.desc("usercount"), F.asc_nulls_last("location")], k)


# ---------------------------------------------------------------- reference SQL (DuckDB)

PLAY_DETAILS_SQL = music.KEYED_PLAYS_SQL + f""",
u AS ({music.USERS_KEYED_SQL})
SELECT coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') AS username,
       s.title AS songtitle, a.name AS artistname
FROM kp JOIN s ON kp.song_id = s.song_id JOIN u ON kp.user_id = u.user_id JOIN a ON kp.artist_id = a.artist_id
"""


def _top_users_sql(level: str, year: int = DEFAULT_YEAR) -> str:
    return music.KEYED_PLAYS_SQL + f""",
u AS ({music.USERS_KEYED_SQL}),
g AS (SELECT user_id, CAST(sum(hour(start_time)) AS BIGINT) AS hour_sum FROM kp
      WHERE level = '{level}' AND year(start_time) = {year} GROUP BY user_id)
SELECT g.user_id, coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') AS username,
       CAST({year} AS INTEGER) AS year, g.hour_sum
FROM g LEFT JOIN u ON g.user_id = u.user_id
ORDER BY g.hour_sum DESC, g.user_id ASC NULLS LAST LIMIT 10
"""


def _top_locations_sql(level: str, year: int = DEFAULT_YEAR, with_year: bool = True) -> str:
    year_col = f"CAST({year} AS INTEGER) AS year, " if with_year else ""
    return music.KEYED_PLAYS_SQL + f"""
SELECT location, {year_col}CAST(sum(hour(start_time)) AS BIGINT) AS hour_sum FROM kp
WHERE level = '{level}' AND year(start_time) = {year}
GROUP BY location ORDER BY hour_sum DESC, location ASC NULLS LAST LIMIT 10
"""


def _users_by_location_sql(level: str) -> str:
    return music.KEYED_PLAYS_SQL + f"""
SELECT location, count(DISTINCT user_id) AS usercount FROM kp WHERE level = '{level}'
GROUP BY location ORDER BY usercount DESC, location ASC NULLS LAST LIMIT 5
"""


TOP_FREE_USERS_SQL = _top_users_sql("free")
TOP_PAID_USERS_SQL = _top_users_sql("paid")
TOP_PAID_LOCATIONS_SQL = _top_locations_sql("paid")
TOP_FREE_LOCATIONS_SQL = _top_locations_sql("free", with_year=False)
FREE_USERS_BY_LOCATION_SQL = _users_by_location_sql("free")
PAID_USERS_BY_LOCATION_SQL = _users_by_location_sql("paid")


_WAREHOUSE_STAR_SQL = """
WITH ss AS (SELECT * FROM song_records WHERE num_songs IS NOT NULL),
songs AS (SELECT DISTINCT song_id, title, artist_id, CAST(duration AS DECIMAL(18,0)) AS duration FROM ss),
artist_ids AS (SELECT DISTINCT artist_id FROM ss),
sp AS (SELECT DISTINCT make_timestamp(p.ts * 1000) AS start_time,
              CASE WHEN regexp_full_match(p.userId, '-?[0-9]+') THEN CAST(p.userId AS BIGINT) END AS user_id,
              p.level, s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
       FROM play_log p JOIN songs s ON p.song = s.title AND CAST(p.length AS DECIMAL(18,0)) = s.duration
       WHERE p.page = 'NextSong' AND s.artist_id IN (SELECT artist_id FROM artist_ids)),
u AS (SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
      FROM play_log WHERE page = 'NextSong' AND regexp_full_match(userId, '-?[0-9]+'))
"""


# A play's hour counts once for every fact row of the same start_time, as the time table repeats it so often.
_WAREHOUSE_HOURS_SQL = _WAREHOUSE_STAR_SQL.rstrip() + f""",
hours AS (SELECT user_id, location, level, hour(start_time) * count(*) OVER (PARTITION BY start_time) AS hours
          FROM sp QUALIFY year(start_time) = {DEFAULT_YEAR})
"""


def _warehouse_top_users_sql(level: str) -> str:
    """Every variant of a listener in the users table counts the listener's hours again."""
    return _WAREHOUSE_HOURS_SQL + f""",
names AS (SELECT user_id, first_name || ' ' || last_name AS username, count(*) AS variants FROM u GROUP BY ALL),
listened AS (SELECT user_id, sum(hours) AS hours FROM hours WHERE level = '{level}' GROUP BY user_id)
SELECT user_id, username, {DEFAULT_YEAR} AS year, CAST(hours * variants AS BIGINT) AS hour_sum
FROM listened JOIN names USING (user_id) ORDER BY hour_sum DESC, user_id, username NULLS LAST LIMIT 10
"""


def _warehouse_top_locations_sql(level: str, year_column: str = f"{DEFAULT_YEAR} AS year, ") -> str:
    return _WAREHOUSE_HOURS_SQL + f"""
SELECT location, {year_column}CAST(sum(hours) AS BIGINT) AS hour_sum FROM hours WHERE level = '{level}'
GROUP BY location ORDER BY hour_sum DESC, location NULLS LAST LIMIT 10
"""


def _warehouse_users_by_location_sql(level: str) -> str:
    return _WAREHOUSE_STAR_SQL + f"""
SELECT location, count(DISTINCT user_id) AS usercount FROM sp WHERE level = '{level}'
GROUP BY location ORDER BY usercount DESC, location ASC NULLS LAST LIMIT 5
"""


TOP_FREE_USERS_WAREHOUSE_SQL = _warehouse_top_users_sql("free")
TOP_PAID_USERS_WAREHOUSE_SQL = _warehouse_top_users_sql("paid")
TOP_PAID_LOCATIONS_WAREHOUSE_SQL = _warehouse_top_locations_sql("paid")
TOP_FREE_LOCATIONS_WAREHOUSE_SQL = _warehouse_top_locations_sql("free", "")
FREE_USERS_BY_LOCATION_WAREHOUSE_SQL = _warehouse_users_by_location_sql("free")
PAID_USERS_BY_LOCATION_WAREHOUSE_SQL = _warehouse_users_by_location_sql("paid")
