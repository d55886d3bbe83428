"""Query-shaped lookup tables from the CSV event exports.

The exports are consolidated into one eleven-column set of rows that name an
artist, then loaded into three tables, each keyed for one question:

- plays_by_session: (sessionId, itemInSession) -> artist, song, length
- plays_by_user_session: (userid, sessionId, itemInSession) -> playlist rows
- listeners_by_song: (song, userid) -> listener names

A later row for an existing key replaces the earlier one. "Later" is the
order of (csv_file, ts, then every other column as text), so the result does
not depend on file listing order. Each table is a partially aggregated
group-by on its key, so a hot session or listener never lands whole in one
task; numbers are validated as text before casting so malformed values are
left out rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import concat_strict, is_decimal_text, is_plain_int, is_signed_int
from starmart.operators.dedup import last_per_key
from starmart.operators.ids import sequence_id
from starmart.schemas import CONSOLIDATED_COLUMNS, CSV_EVENT_COLUMNS

# Row order for "last row per key": file, time, then the other columns as text.
ROW_ORDER = ["csv_file", "ts"] + [c for c in CSV_EVENT_COLUMNS if c != "ts"]

# Default lookup parameters: the three example questions the lookup tables
# were designed for (song at session 338, item 4; user 10's session 182;
# listeners of one title). Callers pass their own.
DEFAULT_SESSION, DEFAULT_ITEM = 338, 4
DEFAULT_USER, DEFAULT_USER_SESSION = 10, 182
DEFAULT_SONG = "All Hands Against His Own"


def consolidated_with_order(session_log: DataFrame) -> DataFrame:
    """Export lines that name an artist (any page), with the ordering columns kept."""
    return session_log.filter(F.col("artist") != F.lit(""))


def consolidate_events(session_log: DataFrame) -> DataFrame:
    """The eleven consolidated columns, text unchanged, repeated lines kept."""
    return consolidated_with_order(session_log).select(*CONSOLIDATED_COLUMNS)


def plays_by_session(session_log: DataFrame) -> DataFrame:
    """One row per (sessionId, itemInSession) of rows with integer keys and a numeric length; the last row wins."""
    rows = consolidated_with_order(session_log).filter(
        is_plain_int("sessionId") & is_plain_int("itemInSession") & is_decimal_text("length")
    )
    keyed = rows.select(
        *[F.col(c) for c in ROW_ORDER],
        F.col("sessionId").try_cast("int").alias("_sid"),
        F.col("itemInSession").try_cast("int").alias("_item"),
    ).filter(F.col("_sid").isNotNull() & F.col("_item").isNotNull())
    last = last_per_key(keyed, ["_sid", "_item"], ROW_ORDER, ["artist", "song", "length"])
    return last.select(
        F.col("_sid").alias("sessionId"), F.col("_item").alias("itemInSession"),
        "artist", "song", F.col("length").try_cast("double").alias("length"),
    )


def plays_by_user_session(session_log: DataFrame) -> DataFrame:
    """One row per (userid, sessionId, itemInSession) of rows with integer keys; the last row wins."""
    rows = consolidated_with_order(session_log).filter(
        is_plain_int("userId") & is_plain_int("sessionId") & is_plain_int("itemInSession")
    )
    keyed = rows.select(
        *[F.col(c) for c in ROW_ORDER],
        F.col("userId").try_cast("int").alias("_uid"),
        F.col("sessionId").try_cast("int").alias("_sid"),
        F.col("itemInSession").try_cast("int").alias("_item"),
    ).filter(F.col("_uid").isNotNull() & F.col("_sid").isNotNull() & F.col("_item").isNotNull())
    last = last_per_key(keyed, ["_uid", "_sid", "_item"], ROW_ORDER, ["artist", "song", "firstName", "lastName"])
    return last.select(
        F.col("_uid").alias("userid"), F.col("_sid").alias("sessionId"), F.col("_item").alias("itemInSession"),
        "artist", "song", F.col("firstName").alias("firstname"), F.col("lastName").alias("lastname"),
    )


def listeners_by_song(session_log: DataFrame) -> DataFrame:
    """One row per (song, userid) of rows with an integer user id; the last row wins."""
    rows = consolidated_with_order(session_log).filter(is_plain_int("userId"))
    keyed = rows.select(
        *[F.col(c) for c in ROW_ORDER], F.col("userId").try_cast("int").alias("_uid")
    ).filter(F.col("_uid").isNotNull())
    last = last_per_key(keyed, ["song", "_uid"], ROW_ORDER, ["firstName", "lastName"])
    return last.select(
        "song", F.col("_uid").alias("userid"), F.col("firstName").alias("firstname"), F.col("lastName").alias("lastname")
    )


def song_at_session_item(table: DataFrame, session: int = DEFAULT_SESSION, item: int = DEFAULT_ITEM) -> DataFrame:
    """artist, song and length at one item of one session (at most one row)."""
    return table.filter((F.col("sessionId") == F.lit(session)) & (F.col("itemInSession") == F.lit(item))).select(
        "artist", "song", "length"
    )


def session_playlist(table: DataFrame, user: int = DEFAULT_USER, session: int = DEFAULT_USER_SESSION) -> DataFrame:
    """A user's songs in one session, last item first, numbered by position.

    Positions come from ``sequence_id`` (range-partitioned numbering), not a
    window over one partition, so even a very long session is numbered by
    many tasks.
    """
    rows = table.filter((F.col("userid") == F.lit(user)) & (F.col("sessionId") == F.lit(session))).select(
        "itemInSession", "artist", "song", concat_strict("firstname", "lastname").alias("user")
    )
    numbered = sequence_id(rows, "position", order=[F.desc("itemInSession")])
    return numbered.select(F.col("position").cast("int"), "itemInSession", "artist", "song", "user")


def song_listeners(table: DataFrame, song: str = DEFAULT_SONG) -> DataFrame:
    """Listeners of one title by ascending user id, with their full names.

    A hit song can have millions of listeners, so positions are assigned by
    ``sequence_id`` rather than a single-partition window.
    """
    rows = table.filter(F.col("song") == F.lit(song)).select(
        "userid", concat_strict("firstname", "lastname").alias("user")
    )
    numbered = sequence_id(rows, "position", order=["userid"])
    return numbered.select(F.col("position").cast("int"), "userid", "user")


QUARANTINE_CHECKS = [
    ("itemInSession", is_signed_int),
    ("sessionId", is_signed_int),
    ("userId", is_signed_int),
    ("ts", is_signed_int),
    ("length", is_decimal_text),
    ("registration", is_decimal_text),
]


def _failure_reason():
    reason = None
    for col, ok in QUARANTINE_CHECKS:
        bad = (F.col(col) != F.lit("")) & ~ok(col)
        reason = F.when(bad, F.lit(col)) if reason is None else reason.when(bad, F.lit(col))
    return reason


def split_quarantine(session_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed passing lines, failing lines with the first failing column as reason)."""
    marked = session_log.withColumn("reason", _failure_reason())
    failing = marked.filter(F.col("reason").isNotNull())
    passing = marked.filter(F.col("reason").isNull()).drop("reason")

    def num(c, t):
        return F.when(F.col(c) != F.lit(""), F.col(c).try_cast(t))

    typed = passing.select(
        *[F.when(F.col(c) != F.lit(""), F.col(c)).alias(c) for c in ("artist", "auth", "firstName", "gender")],
        num("itemInSession", "long").alias("itemInSession"),
        F.when(F.col("lastName") != "", F.col("lastName")).alias("lastName"),
        num("length", "double").alias("length"),
        *[F.when(F.col(c) != F.lit(""), F.col(c)).alias(c) for c in ("level", "location", "method", "page")],
        num("registration", "double").alias("registration"),
        num("sessionId", "long").alias("sessionId"),
        *[F.when(F.col(c) != F.lit(""), F.col(c)).alias(c) for c in ("song", "status")],
        num("ts", "long").alias("ts"),
        num("userId", "long").alias("userId"),
        "csv_file",
    )
    return typed, failing


def session_log_quarantine(session_log: DataFrame) -> DataFrame:
    """Failing export lines: file, session and item text, and the first failing column."""
    _, failing = split_quarantine(session_log)
    return failing.select("csv_file", "sessionId", "itemInSession", "reason")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in ROW_ORDER)

CONSOLIDATE_EVENTS_SQL = (
    "SELECT " + ", ".join(CONSOLIDATED_COLUMNS) + " FROM session_log WHERE artist <> ''"
)

PLAYS_BY_SESSION_SQL = f"""
SELECT sessionId, itemInSession, artist, song, length FROM (
  SELECT CAST(sessionId AS INTEGER) AS sessionId, CAST(itemInSession AS INTEGER) AS itemInSession,
         artist, song, CAST(length AS DOUBLE) AS length,
         row_number() OVER (PARTITION BY CAST(sessionId AS INTEGER), CAST(itemInSession AS INTEGER)
                            ORDER BY {_ORDER_SQL.replace('NULLS FIRST', 'DESC NULLS LAST')}) AS rn
  FROM session_log WHERE artist <> '' AND regexp_full_match(sessionId, '[0-9]+')
    AND regexp_full_match(itemInSession, '[0-9]+')
    AND regexp_full_match(length, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?')
) WHERE rn = 1
"""

PLAYS_BY_USER_SESSION_SQL = f"""
SELECT userid, sessionId, itemInSession, artist, song, firstname, lastname FROM (
  SELECT CAST(userId AS INTEGER) AS userid, CAST(sessionId AS INTEGER) AS sessionId,
         CAST(itemInSession AS INTEGER) AS itemInSession, artist, song,
         firstName AS firstname, lastName AS lastname,
         row_number() OVER (PARTITION BY CAST(userId AS INTEGER), CAST(sessionId AS INTEGER),
                            CAST(itemInSession AS INTEGER)
                            ORDER BY {_ORDER_SQL.replace('NULLS FIRST', 'DESC NULLS LAST')}) AS rn
  FROM session_log WHERE artist <> '' AND regexp_full_match(userId, '[0-9]+')
    AND regexp_full_match(sessionId, '[0-9]+') AND regexp_full_match(itemInSession, '[0-9]+')
) WHERE rn = 1
"""

LISTENERS_BY_SONG_SQL = f"""
SELECT song, userid, firstname, lastname FROM (
  SELECT song, CAST(userId AS INTEGER) AS userid, firstName AS firstname, lastName AS lastname,
         row_number() OVER (PARTITION BY song, CAST(userId AS INTEGER)
                            ORDER BY {_ORDER_SQL.replace('NULLS FIRST', 'DESC NULLS LAST')}) AS rn
  FROM session_log WHERE artist <> '' AND regexp_full_match(userId, '[0-9]+')
) WHERE rn = 1
"""

SONG_AT_SESSION_ITEM_SQL = (
    f"SELECT artist, song, length FROM ({PLAYS_BY_SESSION_SQL}) "
    f"WHERE sessionId = {DEFAULT_SESSION} AND itemInSession = {DEFAULT_ITEM}"
)

SESSION_PLAYLIST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY itemInSession DESC) AS INTEGER) AS position, itemInSession,
       artist, song, firstname || ' ' || lastname AS user
FROM ({PLAYS_BY_USER_SESSION_SQL}) WHERE userid = {DEFAULT_USER} AND sessionId = {DEFAULT_USER_SESSION}
"""

SONG_LISTENERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY userid) AS INTEGER) AS position, userid,
       firstname || ' ' || lastname AS user
FROM ({LISTENERS_BY_SONG_SQL}) WHERE song = '{DEFAULT_SONG}'
"""

SESSION_LOG_QUARANTINE_SQL = """
WITH m AS (SELECT *, CASE
    WHEN itemInSession <> '' AND NOT regexp_full_match(itemInSession, '-?[0-9]+') THEN 'itemInSession'
    WHEN sessionId <> '' AND NOT regexp_full_match(sessionId, '-?[0-9]+') THEN 'sessionId'
    WHEN userId <> '' AND NOT regexp_full_match(userId, '-?[0-9]+') THEN 'userId'
    WHEN ts <> '' AND NOT regexp_full_match(ts, '-?[0-9]+') THEN 'ts'
    WHEN length <> '' AND NOT regexp_full_match(length, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?') THEN 'length'
    WHEN registration <> '' AND NOT regexp_full_match(registration, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?') THEN 'registration'
  END AS reason FROM session_log)
SELECT csv_file, sessionId, itemInSession, reason FROM m WHERE reason IS NOT NULL
"""
