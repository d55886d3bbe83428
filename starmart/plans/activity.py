"""Listening-activity reports and audits over the raw event lines.

A listening *event* is identified by (userId, sessionId, itemInSession, ts):
lines repeated in one file or delivered again in the next day's file are the
same event, so counts of plays are counts of distinct events. Each report
first reduces lines to events with a group-by on the full event key (which
spreads even the hottest listener over many shuffle partitions), then
aggregates the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators.dedup import first_last_per_key
from starmart.operators.ranking import top_k, top_k_per_group
from starmart.plans import music
from starmart.schemas import EVENT_ORDER

EVENT_KEY = ["userId", "sessionId", "itemInSession", "ts"]


def _signed_in(userid_col="userId"):
    return F.when(F.col(userid_col) != F.lit(""), F.col(userid_col))


def play_events(events: DataFrame, signed_in: bool = False, extra=()) -> DataFrame:
    """Distinct play events (page ``NextSong``) with optional extra key columns."""
    return music.plays(events, signed_in).select(*EVENT_KEY, *extra).distinct()


def plays_by_hour_weekday(events: DataFrame) -> DataFrame:
    """Plays and listeners per (weekday Monday=0, UTC hour)."""
    ev = play_events(events)
    ts = epoch_ms_to_timestamp("ts")
    return ev.groupBy(F.weekday(ts).alias("weekday"), F.hour(ts).alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_signed_in()).alias("listeners")
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (user, session) of signed-in lines: span, events, plays and distinct songs."""
    lines = events.filter(F.col("userId") != F.lit(""))
    is_play = F.col("page") == F.lit("NextSong")
    ev = F.struct("itemInSession", "ts")
    return lines.groupBy("userId", "sessionId").agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("started"),
        epoch_ms_to_timestamp(F.max("ts")).alias("ended"),
        F.count_distinct(ev).alias("events"),
        F.count_distinct(F.when(is_play, ev)).alias("plays"),
        F.count_distinct(F.when(is_play, F.col("song"))).alias("songs"),
    ).select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        "started", "ended", "events", "plays", "songs",
    )


_LEVEL_ORDER = ["ts", "sessionId", "itemInSession", "_rank", "level"]


def _level_starts(events: DataFrame, bucket_ms: int) -> DataFrame:
    """First line of each user's periods at one level, with the level before (``_prev``, NULL at the first).

    Gaps-and-islands without a per-user window over all lines: lines are
    ordered within (user, time bucket) windows, so a listener who writes a
    third of all lines is still split into many tasks. Level changes inside a
    bucket come from ``lag``; changes at a bucket's first line are found by
    comparing it with the previous bucket's last level, on a summary table
    of one row per (user, bucket).
    """
    lines = (
        events.filter(F.col("userId") != F.lit(""))
        .select("userId", "ts", "sessionId", "itemInSession", "level")
        .distinct()
        .withColumn("_rank", F.when(F.col("level") == "free", 0).when(F.col("level") == "paid", 1).otherwise(2))
        .withColumn("_b", F.floor(F.col("ts") / F.lit(bucket_ms)))
    )
    w = Window.partitionBy("userId", "_b").orderBy(*_LEVEL_ORDER)
    marked = lines.withColumn("_prev", F.lag("level").over(w)).withColumn("_next", F.lag("level", -1).over(w))
    inner = marked.filter(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("level")))
    firsts = marked.filter(F.col("_prev").isNull()).select("userId", "_b", *_LEVEL_ORDER)
    lasts = marked.filter(F.col("_next").isNull()).select("userId", "_b", F.col("level").alias("_last"))
    chain = firsts.join(lasts, ["userId", "_b"])
    prev_last = F.lag("_last").over(Window.partitionBy("userId").orderBy("_b"))
    starts = chain.withColumn("_prev", prev_last).filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("level")))
    return inner.select("userId", "_prev", *_LEVEL_ORDER).unionByName(starts.select("userId", "_prev", *_LEVEL_ORDER))


def user_level_history(events: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Periods at one subscription level per user, with valid_from and valid_to.

    Periods are few per user, and ``lead`` over their starts gives each one's end.
    """
    w = Window.partitionBy("userId").orderBy(*_LEVEL_ORDER)
    return _level_starts(events, bucket_ms).select(
        F.col("userId").alias("user_id"),
        "level",
        epoch_ms_to_timestamp("ts").alias("valid_from"),
        epoch_ms_to_timestamp(F.lead("ts").over(w)).alias("valid_to"),
    )


def derived_sessions(events: DataFrame, gap_ms: int = 1_800_000, bucket_ms: int = 3_600_000) -> DataFrame:
    """Listening sessions re-derived from time gaps, to compare with the logged session numbers.

    A signed-in user's events (distinct ts, sessionId, itemInSession) start a
    new session when more than ``gap_ms`` passed since the previous event.
    Sessions are numbered 1.. per user in time order. The numbering is a
    running count, computed without a per-user window over all events:
    events are ordered within (user, time bucket) windows, each bucket is
    summarised in one row (first and last time, gaps inside it), and a
    window over those summary rows carries the count across buckets.
    """
    ev = (
        events.filter(F.col("userId") != F.lit(""))
        .select("userId", "ts", "sessionId", "itemInSession")
        .distinct()
        .withColumn("_b", F.floor(F.col("ts") / F.lit(bucket_ms)))
    )
    w = Window.partitionBy("userId", "_b").orderBy("ts", "sessionId", "itemInSession")
    gap = F.col("ts") - F.lag("ts").over(w)
    marked = ev.withColumn("_inner", F.coalesce((gap > F.lit(gap_ms)).cast("int"), F.lit(0)))
    marked = marked.withColumn("_inner_run", F.sum("_inner").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    buckets = marked.groupBy("userId", "_b").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.sum("_inner").alias("_inner_all")
    )
    wb = Window.partitionBy("userId").orderBy("_b")
    prev_last = F.lag("_last").over(wb)
    buckets = buckets.withColumn(
        "_boundary", F.when(prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap_ms)), 1).otherwise(0)
    )
    buckets = buckets.withColumn(
        "_before",
        F.coalesce(F.sum(F.col("_boundary") + F.col("_inner_all")).over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    numbered = marked.join(buckets.select("userId", "_b", "_boundary", "_before"), ["userId", "_b"]).withColumn(
        "session_no", (F.col("_before") + F.col("_boundary") + F.col("_inner_run")).cast("long")
    )
    return numbered.groupBy(F.col("userId").alias("user_id"), "session_no").agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("started"),
        epoch_ms_to_timestamp(F.max("ts")).alias("ended"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("sessionId").alias("logged_sessions"),
    )


def weekly_listener_retention(events: DataFrame) -> DataFrame:
    """Per week (Monday start, UTC) and level: signed-in listeners and how many play again the next week.

    A listener counts under each level they played at that week; "again"
    means any play in the following week, at any level. The check is a
    semi-join of (user, week) pairs to (user, week - 7 days), so no
    listener's history is ever gathered in one place. The last week of the
    data has no following one: its ``retained`` and ``retention`` are NULL.
    """
    plays = music.plays(events, signed_in=True)
    week = F.to_date(F.date_trunc("week", epoch_ms_to_timestamp("ts")))
    active = plays.select("userId", "level", week.alias("week_start")).distinct()
    weeks = plays.select(F.col("userId").alias("_u"), F.date_sub(week, 7).alias("_prev_week")).distinct()
    came_back = active.join(
        weeks, (active["userId"] == weeks["_u"]) & (active["week_start"] == weeks["_prev_week"]), "left_semi"
    )
    totals = active.groupBy("week_start", "level").agg(F.count(F.lit(1)).alias("listeners"))
    kept = came_back.groupBy("week_start", "level").agg(F.count(F.lit(1)).alias("retained"))
    out = totals.join(kept, ["week_start", "level"], "left").select(
        "week_start", "level", "listeners", F.coalesce(F.col("retained"), F.lit(0)).alias("retained")
    )
    # nobody can have come back yet after the last week of the data
    known = F.col("week_start") < weeks.agg(F.date_add(F.max("_prev_week"), 7)).scalar()
    return out.withColumn("retained", F.when(known, F.col("retained"))).withColumn("retention", F.col("retained") / F.col("listeners"))


def level_changes_by_month(events: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Upgrades (free to paid) and downgrades (paid to free) per UTC month of the change.

    Each period of ``user_level_history`` after a user's first starts with a
    change from the level before, also where several fall on one millisecond.
    """
    changes = _level_starts(events, bucket_ms).filter(F.col("_prev").isNotNull())
    changed = epoch_ms_to_timestamp("ts")
    return changes.groupBy(F.year(changed).alias("year"), F.month(changed).alias("month")).agg(
        F.count_if((F.col("_prev") == "free") & (F.col("level") == "paid")).alias("upgrades"),
        F.count_if((F.col("_prev") == "paid") & (F.col("level") == "free")).alias("downgrades"),
    )


def unmatched_plays(events: DataFrame, records: DataFrame) -> DataFrame:
    """(song, artist) pairs of play events no catalog record matches exactly."""
    ev = play_events(events, extra=["song", "artist", "length"])
    catalog = records.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")
    ).distinct()
    missing = ev.join(catalog, ["song", "artist", "length"], "left_anti")
    return missing.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_signed_in()).alias("listeners")
    )


def catalog_match_repairs(events: DataFrame, records: DataFrame, seconds: float = 1.0) -> DataFrame:
    """The catalog song that a played song without an exact match must have meant: same words, nearly the same length.

    Title and artist are compared in lower case with single spaces. Plays are
    counted before any join, so a hit song is one row there.
    """
    p = music.plays(events).where("song is not null and artist is not null and length is not null")
    played = p.select("song", "artist", "length", "userId", "sessionId", "itemInSession", "ts").distinct()
    played = played.groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    catalog = records.select("song_id", F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"))
    open_ = played.join(catalog.drop("song_id").distinct(), ["song", "artist", "length"], "left_anti")

    def words(c: str) -> Column:
        return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))

    known = catalog.where("song_id is not null").select("song_id", F.col("length").alias("duration"), words("song").alias("_song"), words("artist").alias("_artist")).distinct()
    off = F.round(F.abs(F.col("length") - F.col("duration")), 5)
    near = open_.withColumns({"_song": words("song"), "_artist": words("artist")}).join(known, ["_song", "_artist"]).withColumn("off", off).where(F.col("off") <= seconds)
    best = near.groupBy("song", "artist", "length").agg(F.min(F.struct("off", "song_id")).alias("best"), F.first("plays").alias("plays"))
    return best.select("song", "artist", "length", "best.song_id", F.col("best.off").alias("seconds_off"), "plays")


def late_arriving_events(events: DataFrame) -> DataFrame:
    """Per daily log file: lines, lines from an earlier day, and the largest lateness in days."""
    file_day = F.to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})", 1))
    line_day = F.to_date(epoch_ms_to_timestamp("ts"))
    lag_days = F.datediff(file_day, line_day)
    return events.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag_days > 0).alias("late_lines"),
        F.coalesce(F.max(F.when(lag_days > 0, lag_days)), F.lit(0)).cast("int").alias("max_days_late"),
    )


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Events with several lines: copies, distinct files, and whether the copies differ.

    Copies are compared by two 64-bit hashes of their other columns, so only
    those travel to the event's task. A hash skips NULLs; the flags beside the
    columns tell where they stood.
    """
    others = [c for c in events.columns if c not in EVENT_KEY and c != "log_file"]
    content = [*others, *[F.isnull(c) for c in others]]
    hashed = events.select(*EVENT_KEY, "log_file", F.xxhash64(*content).alias("_h1"), F.xxhash64(F.lit(1), *content).alias("_h2"))
    grouped = hashed.groupBy(*EVENT_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("log_file").alias("files"),
        ((F.min("_h1") != F.max("_h1")) | (F.min("_h2") != F.max("_h2"))).alias("differing"),
    )
    return grouped.filter(F.col("copies") > 1)


def ingest_file_audit(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per (source, file): the number of records the file holds."""
    parts = [
        df.groupBy(F.col(col).alias("file")).agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(name).alias("source"), "file", "records"
        )
        for name, (df, col) in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_songs_by_month(events: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC month, the k (song, artist) pairs with the most play events."""
    ev = play_events(events, extra=["song", "artist"])
    ts = epoch_ms_to_timestamp("ts")
    counts = ev.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "song", "artist").agg(
        F.count(F.lit(1)).alias("plays")
    )
    ranked = top_k_per_group(counts, ["year", "month"], [F.desc("plays"), F.asc("song"), F.asc("artist")], k)
    return ranked.select("year", "month", F.col("rank").cast("int"), "song", "artist", "plays")


def song_play_share_by_level(events: DataFrame) -> DataFrame:
    """Per (song, artist): play events and listeners overall and at the paid level, and the paid share.

    Events are distinct (userId, sessionId, itemInSession, ts, song, artist,
    level) among plays; an event logged under both levels counts at each.
    """
    ev = play_events(events, extra=["song", "artist", "level"])
    paid = F.col("level") == F.lit("paid")
    key = F.struct(*EVENT_KEY)
    counts = ev.groupBy("song", "artist").agg(
        F.count_distinct(key).alias("plays"),
        F.count_distinct(F.when(paid, key)).alias("paid_plays"),
        F.count_distinct(_signed_in()).alias("listeners"),
        F.count_distinct(F.when(paid, _signed_in())).alias("paid_listeners"),
    )
    return counts.withColumn("paid_share", F.col("paid_plays") / F.col("plays"))


def top_artists_by_plays(events: DataFrame, k: int = 20) -> DataFrame:
    """The k artists with the most play events, with their distinct listeners."""
    ev = play_events(events, extra=["artist"]).filter(F.col("artist").isNotNull())
    counts = ev.groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_signed_in()).alias("listeners")
    )
    return top_k(counts, [F.desc("plays"), F.asc("artist")], k)


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day and level: distinct signed-in users and distinct play events."""
    lines = events.filter(F.col("userId") != F.lit(""))
    day = F.to_date(epoch_ms_to_timestamp("ts"))
    is_play = F.col("page") == F.lit("NextSong")
    return lines.groupBy(day.alias("day"), "level").agg(
        F.count_distinct("userId").alias("users"),
        F.count_distinct(F.when(is_play, F.struct(*EVENT_KEY))).alias("plays"),
    )


def listening_time_by_user_month(events: DataFrame) -> DataFrame:
    """Per user and UTC month: play events, paid play events and summed song length."""
    p = music.plays(events, signed_in=True)
    rest = [c for c in EVENT_ORDER if c not in EVENT_KEY]
    ev = first_last_per_key(p, EVENT_KEY, rest, first=["length", "level"])
    ts = epoch_ms_to_timestamp("ts")
    return ev.groupBy(F.col("userId").alias("user_id"), F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("level") == F.lit("paid")).alias("paid_plays"),
        F.sum(F.coalesce(F.col("length"), F.lit(0.0))).alias("seconds"),
    )


def approx_listeners_by_location(events: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct listeners per (location, level).

    One HyperLogLog sketch of ``2 ** precision`` buckets per group, merged across
    tasks, so no group's listener set is ever gathered. The sketch is exact
    for small groups and within about one percent for large ones.
    """
    listeners = F.hll_sketch_estimate(F.hll_sketch_agg("userId", precision)).cast("double")
    return music.plays(events, signed_in=True).groupBy("location", "level").agg(listeners.alias("listeners"))


def dimension_key_conflicts(events: DataFrame, records: DataFrame) -> DataFrame:
    """Artist, song and user ids whose raw rows carry more than one attribute variant."""
    artists = records.filter(F.col("artist_id").isNotNull()).groupBy(F.col("artist_id").alias("id")).agg(
        F.count_distinct(F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")).alias("variants")
    ).select(F.lit("artist").alias("entity"), "id", "variants")
    songs = records.filter(F.col("song_id").isNotNull()).groupBy(F.col("song_id").alias("id")).agg(
        F.count_distinct(F.struct("title", "artist_id", "year", "duration")).alias("variants")
    ).select(F.lit("song").alias("entity"), "id", "variants")
    users = music.plays(events, signed_in=True).groupBy(F.col("userId").alias("id")).agg(
        F.count_distinct(F.struct("firstName", "lastName", "gender", "level")).alias("variants")
    ).select(F.lit("user").alias("entity"), "id", "variants")
    return artists.unionByName(songs).unionByName(users).filter(F.col("variants") > 1)


def songplay_id_collisions(events: DataFrame, records: DataFrame) -> DataFrame:
    """Hashed songplay ids shared by more than one distinct listening event."""
    fact = music.incremental_plays(events, records)
    return fact.groupBy("songplay_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*EVENT_KEY)).alias("events")
    ).filter(F.col("events") > 1)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EVENTS_SQL = "SELECT DISTINCT userId, sessionId, itemInSession, ts{extra} FROM play_log WHERE page = 'NextSong'"

PLAYS_BY_HOUR_WEEKDAY_SQL = f"""
SELECT CAST(isodow(make_timestamp(ts * 1000)) - 1 AS INTEGER) AS weekday,
       CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM ({_EVENTS_SQL.format(extra='')}) GROUP BY 1, 2
"""

SESSION_SUMMARY_SQL = """
SELECT userId AS user_id, sessionId AS session_id, make_timestamp(min(ts) * 1000) AS started,
       make_timestamp(max(ts) * 1000) AS ended,
       count(DISTINCT (itemInSession, ts)) AS events,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN (itemInSession, ts) END) AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN song END) AS songs
FROM play_log WHERE userId <> '' GROUP BY userId, sessionId
"""

USER_LEVEL_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT userId, ts, sessionId, itemInSession, level FROM play_log WHERE userId <> ''),
o AS (SELECT *, lag(level) OVER w AS prev FROM l
      WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession,
                   CASE level WHEN 'free' THEN 0 WHEN 'paid' THEN 1 ELSE 2 END, level)),
c AS (SELECT * FROM o WHERE prev IS NULL OR prev <> level)
SELECT userId AS user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession,
                   CASE level WHEN 'free' THEN 0 WHEN 'paid' THEN 1 ELSE 2 END, level) * 1000) AS valid_to
FROM c
"""

DERIVED_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT userId, ts, sessionId, itemInSession FROM play_log WHERE userId <> ''),
o AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession)),
n AS (SELECT *, sum(s) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM o)
SELECT userId AS user_id, CAST(session_no AS BIGINT) AS session_no, make_timestamp(min(ts) * 1000) AS started,
       make_timestamp(max(ts) * 1000) AS ended, count(*) AS events, count(DISTINCT sessionId) AS logged_sessions
FROM n GROUP BY 1, 2
"""

WEEKLY_LISTENER_RETENTION_SQL = """
WITH p AS (SELECT userId, level, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start
           FROM play_log WHERE page = 'NextSong' AND userId <> ''),
a AS (SELECT DISTINCT userId, level, week_start FROM p),
w AS (SELECT DISTINCT userId, week_start FROM p),
r AS (SELECT a.week_start, a.level, count(*) AS listeners,
             CASE WHEN a.week_start < (SELECT max(week_start) FROM w)
                  THEN count(*) FILTER (WHERE EXISTS (SELECT 1 FROM w WHERE w.userId = a.userId AND w.week_start = a.week_start + 7)) END AS retained
      FROM a GROUP BY a.week_start, a.level)
SELECT week_start, level, listeners, retained, retained / listeners AS retention FROM r
"""

LEVEL_CHANGES_BY_MONTH_SQL = """
WITH l AS (SELECT DISTINCT userId, ts, sessionId, itemInSession, level FROM play_log WHERE userId <> ''),
o AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession,
                  CASE level WHEN 'free' THEN 0 WHEN 'paid' THEN 1 ELSE 2 END, level) AS prev FROM l)
SELECT CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year, CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month,
       count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS upgrades,
       count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS downgrades
FROM o WHERE prev IS NOT NULL AND prev <> level GROUP BY 1, 2
"""

UNMATCHED_PLAYS_SQL = f"""
WITH e AS ({_EVENTS_SQL.format(extra=', song, artist, length')})
SELECT song, artist, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM e WHERE NOT EXISTS (SELECT 1 FROM song_records r
                         WHERE r.title = e.song AND r.artist_name = e.artist AND r.duration = e.length)
GROUP BY song, artist
"""

LATE_ARRIVING_EVENTS_SQL = """
WITH x AS (SELECT log_file, CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)
                  - CAST(make_timestamp(ts * 1000) AS DATE) AS d FROM play_log)
SELECT log_file, count(*) AS lines, count(*) FILTER (WHERE d > 0) AS late_lines,
       CAST(coalesce(max(d) FILTER (WHERE d > 0), 0) AS INTEGER) AS max_days_late
FROM x GROUP BY log_file
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT userId, sessionId, itemInSession, ts, count(*) AS copies, count(DISTINCT log_file) AS files,
       count(DISTINCT (artist, auth, firstName, gender, lastName, length, level, location, method, page,
                       registration, song, status, userAgent)) > 1 AS differing
FROM play_log GROUP BY userId, sessionId, itemInSession, ts HAVING count(*) > 1
"""

INGEST_FILE_AUDIT_SQL = """
SELECT 'song_records' AS source, file_path AS file, count(*) AS records FROM song_records GROUP BY 2
UNION ALL SELECT 'play_log', log_file, count(*) FROM play_log GROUP BY 2
UNION ALL SELECT 'session_log', csv_file, count(*) FROM session_log GROUP BY 2
UNION ALL SELECT 'arrivals', source_file, count(*) FROM arrivals GROUP BY 2
"""

TOP_SONGS_BY_MONTH_SQL = f"""
WITH c AS (SELECT CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
                  CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month, song, artist, count(*) AS plays
           FROM ({_EVENTS_SQL.format(extra=', song, artist')}) GROUP BY 1, 2, 3, 4),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month
                     ORDER BY plays DESC, song ASC NULLS FIRST, artist ASC NULLS FIRST) AS INTEGER) AS rank FROM c)
SELECT year, month, rank, song, artist, plays FROM r WHERE rank <= 10
"""

SONG_PLAY_SHARE_BY_LEVEL_SQL = f"""
WITH e AS ({_EVENTS_SQL.format(extra=', song, artist, level')})
SELECT song, artist, count(DISTINCT (userId, sessionId, itemInSession, ts)) AS plays,
       count(DISTINCT CASE WHEN level = 'paid' THEN (userId, sessionId, itemInSession, ts) END) AS paid_plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
       count(DISTINCT CASE WHEN level = 'paid' AND userId <> '' THEN userId END) AS paid_listeners,
       count(DISTINCT CASE WHEN level = 'paid' THEN (userId, sessionId, itemInSession, ts) END)
         / count(DISTINCT (userId, sessionId, itemInSession, ts)) AS paid_share
FROM e GROUP BY song, artist
"""

TOP_ARTISTS_BY_PLAYS_SQL = f"""
SELECT artist, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM ({_EVENTS_SQL.format(extra=', artist')}) WHERE artist IS NOT NULL
GROUP BY artist ORDER BY plays DESC, artist ASC LIMIT 20
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, level, count(DISTINCT userId) AS users,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN (userId, sessionId, itemInSession, ts) END) AS plays
FROM play_log WHERE userId <> '' GROUP BY 1, 2
"""

LISTENING_TIME_BY_USER_MONTH_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession, ts
             ORDER BY artist NULLS FIRST, auth NULLS FIRST, firstName NULLS FIRST, gender NULLS FIRST,
                      lastName NULLS FIRST, length NULLS FIRST, level NULLS FIRST, location NULLS FIRST,
                      method NULLS FIRST, page NULLS FIRST, registration NULLS FIRST, song NULLS FIRST,
                      status NULLS FIRST, userAgent NULLS FIRST, log_file NULLS FIRST) AS rn
           FROM play_log WHERE page = 'NextSong' AND userId <> '')
SELECT userId AS user_id, CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month, count(*) AS plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays, sum(coalesce(length, 0)) AS seconds
FROM p WHERE rn = 1 GROUP BY 1, 2, 3
"""

DIMENSION_KEY_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT 'artist' AS entity, artist_id AS id,
         count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) AS variants
  FROM song_records WHERE artist_id IS NOT NULL GROUP BY artist_id
  UNION ALL
  SELECT 'song', song_id, count(DISTINCT (title, artist_id, year, duration))
  FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id
  UNION ALL
  SELECT 'user', userId, count(DISTINCT (firstName, lastName, gender, level))
  FROM play_log WHERE page = 'NextSong' AND userId <> '' GROUP BY userId
) WHERE variants > 1
"""

SONGPLAY_ID_COLLISIONS_SQL = """
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong'),
j AS (SELECT p.userId, p.sessionId, p.itemInSession, p.ts,
             md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id
      FROM p LEFT JOIN song_records r ON p.song = r.title AND p.artist = r.artist_name AND p.length = r.duration)
SELECT songplay_id, count(*) AS rows, count(DISTINCT (userId, sessionId, itemInSession, ts)) AS events
FROM j GROUP BY songplay_id HAVING count(DISTINCT (userId, sessionId, itemInSession, ts)) > 1
"""

CATALOG_MATCH_REPAIRS_SQL = r"""
WITH p AS (
  SELECT song, artist, length, count(DISTINCT (userId, sessionId, itemInSession, ts)) AS plays
  FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL GROUP BY 1, 2, 3
), open AS (
  SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM song_records s WHERE s.title = song AND s.artist_name = artist AND s.duration = length)
), near AS (
  SELECT song, artist, length, plays, song_id, round(abs(length - duration), 5) AS off
  FROM open JOIN song_records ON trim(regexp_replace(lower(title), '\s+', ' ', 'g')) = trim(regexp_replace(lower(song), '\s+', ' ', 'g'))
    AND trim(regexp_replace(lower(artist_name), '\s+', ' ', 'g')) = trim(regexp_replace(lower(artist), '\s+', ' ', 'g'))
  WHERE song_id IS NOT NULL
)
SELECT song, artist, length, song_id, off AS seconds_off, plays FROM near WHERE off <= 1
QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY off, song_id) = 1
"""
