"""Stars that grow log file by log file, each file loaded once, in versioned tables.

A load takes the files that aren't in its ledger yet and publishes all its
tables together with their ledger rows. If it stops before that, the next load
takes the same files again and finds every table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dedup import first_last_per_key
from starmart.operators.merge import insert_ignore, upsert_columns
from starmart.operators.quality import QualityGateError
from starmart.plans import music
from starmart.schemas import EVENT_ORDER
from starmart.session import materialize
from starmart.sinks.versions import TableVersions

LEDGER = ["log_file", "lines", "plays", "facts", "unmatched", "no_user", "no_location"]


def new_files(events: DataFrame, ledger: DataFrame | None) -> list[str]:
    """Names of log files that no load has taken yet, ascending: one for each day or hour, so the list is short."""
    names = events.select("log_file").distinct()
    if ledger is not None:
        names = names.join(ledger.select("log_file"), "log_file", "left_anti")
    return sorted(r["log_file"] for r in names.collect())


def _groups(files: Sequence[str], size: int) -> list[Sequence[str]]:
    return [files[i : i + size] for i in range(0, len(files), size)]


def _between(events: DataFrame, files: Sequence[str]) -> DataFrame:
    """Lines of consecutive new files: the range reaches the scan, the list doesn't let others in."""
    return events.where(F.col("log_file").between(files[0], files[-1]) & F.col("log_file").isin(list(files)))


# ---------------------------------------------------------------- keyed star

def load_keyed_files(star: TableVersions, events: DataFrame, records: DataFrame | None = None, files_at_once: int = 31) -> None:
    """Add the log files that the keyed star doesn't hold yet, in the order of their names.

    Plays are numbered on from the highest stored id; the numbers a load used
    are noted with its rows, so neither a scan nor a counter is needed. Stored
    plays, songs, artists and times never change, and neither do the names of
    known users, who take the level of the newly loaded plays. ``records``
    adds catalog songs and artists first; plays loaded earlier aren't matched again.
    A backlog is loaded ``files_at_once`` files at a time, with the same result
    as file by file.
    """
    if records is not None:
        version, tables = star.newest()
        changed = {}
        for name, key, rows in (("songs", "song_id", music.songs_keyed(records)), ("artists", "artist_id", music.artists_keyed(records))):
            stored = star.rows_of(tables.get(name, []))
            merged = rows if stored is None else insert_ignore(stored, rows.withColumn("_o", F.lit(0)), [key], ["_o"])
            changed[name] = [star.write(name, merged, [key])]
        star.publish(changed, version)
    new = new_files(events, star.read("loaded_files"))
    several = len(new) > files_at_once  # what all groups use is stored for them
    plays, catalog, catalog_of = None, None, None
    if new:
        plays = _between(events, new).groupBy("log_file").agg(F.count_if(F.col("page") == "NextSong").alias("plays"))
        plays = materialize(plays, "file-plays") if several else plays
    for files in _groups(new, files_at_once):
        version, tables = star.newest()
        stored = {name: star.rows_of(parts) for name, parts in tables.items()}
        if catalog_of != (tables["songs"], tables["artists"]):
            catalog_of = tables["songs"], tables["artists"]
            catalog = music.match_catalog(stored["songs"], stored["artists"])
            catalog = materialize(catalog, "match-catalog") if several else catalog
        lines = _between(events, files)
        first_id = 1 + max((p["last_id"] for p in tables.get("songplays", [])), default=0)
        fact = star.write("songplays", music.numbered_plays(lines, catalog, ["log_file", *EVENT_ORDER], first_id), ["songplay_id", "start_time", "user_id", "level"])
        fact["last_id"] = first_id + fact["rows"] - 1
        times = music.time_keyed(lines)
        if "time" in stored:
            times = times.join(stored["time"].select("start_time"), "start_time", "left_anti")
        loaded = plays.where(F.col("log_file").isin(list(files)))
        star.publish({
            "songplays": [*tables.get("songplays", []), fact],
            "time": [*tables.get("time", []), star.write("time", times)],
            "users": [star.write("users", _users_after(stored.get("users"), lines), ["user_id", "first_name", "last_name"])],
            "loaded_files": [*tables.get("loaded_files", []), star.write("loaded_files", loaded.coalesce(1))],
        }, version)
        star.remove_replaced()


def _users_after(stored: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Users once ``lines`` are loaded: names of the first play ever loaded, level of the last."""
    signed_in = music.plays(lines, signed_in=True).withColumn("user_id", music.user_id_long()).where("user_id is not null")
    names = {"firstName": "first_name", "lastName": "last_name", "gender": "gender"}
    new = first_last_per_key(signed_in, ["user_id"], ["log_file", *EVENT_ORDER], first=list(names), last=["level"]).withColumnsRenamed(names).select(*music.USER_COLUMNS)
    return new if stored is None else upsert_columns(stored, new.withColumn("_o", F.lit(0)), ["user_id"], ["level"], ["_o"])


# ---------------------------------------------------------------- hourly star with a ledger

def load_hourly_files(star: TableVersions, events: DataFrame, records: DataFrame, files_at_once: int = 744) -> DataFrame:
    """Add the log files that the hourly star doesn't hold yet, and return its ledger: what each file brought.

    ``staging_events`` takes every line, ``songplays`` one row per matching
    song record or one without. ``users`` and ``time`` follow from them,
    ``songs`` and ``artists`` from ``records``. The load fails, and publishes
    nothing, if songplays, users, songs or artists would be empty, or if the
    ledger doesn't add up to the rows written.
    """
    catalog = None
    for files in _groups(new_files(events, star.read("ledger")), files_at_once):
        version, tables = star.newest()
        if catalog is None:
            catalog = {"songs": [star.write("songs", music.songs_distinct(records))], "artists": [star.write("artists", music.artists_distinct(records))]}
        load = version + 1
        staged = star.write("staging_events", _between(events, files), load=load)
        lines = star.rows_of([staged])
        facts = star.write("songplays", music.incremental_facts(lines, records), load=load)
        stored = star.rows_of([facts])
        ledger = star.write("ledger", _ledger(lines, stored).coalesce(1))
        added = star.rows_of([ledger]).agg(F.sum("lines").alias("lines"), F.sum("facts").alias("facts")).first()
        if (added["lines"], added["facts"] or 0) != (staged["rows"], facts["rows"]):
            raise QualityGateError(f"the ledger has {added['lines']} lines and {added['facts']} facts, the tables {staged['rows']} and {facts['rows']}")
        listeners = listener_rows(star.rows_of([*tables.get("staging_events", []), staged]))
        changed = {
            "staging_events": [*tables.get("staging_events", []), staged],
            "songplays": [*tables.get("songplays", []), facts],
            "time": [*tables.get("time", []), star.write("time", music.time_from_fact(stored), load=load)],
            "users": [star.write("users", listeners)],
            "ledger": [*tables.get("ledger", []), ledger],
            **catalog,
        }
        empty = [t for t in ("songplays", "users", "songs", "artists") if not sum(p["rows"] for p in changed[t])]
        if empty:
            raise QualityGateError(f"non-empty tables failed for: {', '.join(empty)}")
        star.publish(changed, version)
        star.remove_replaced()
    stored = star.read("ledger")
    if stored is None:
        raise QualityGateError("non-empty tables failed for: songplays, users")
    return stored.select(*LEDGER)


def listener_rows(events: DataFrame) -> DataFrame:
    """Distinct listener attributes over all plays, guests included."""
    return music.plays(events).select("userId", "firstName", "lastName", "gender", "level").distinct()


def _ledger(lines: DataFrame, facts: DataFrame) -> DataFrame:
    per_file = lines.groupBy("log_file").agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("page") == "NextSong").alias("plays"))
    brought = facts.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("facts"), F.count_if(~F.col("matched")).alias("unmatched"),
        F.count_if(F.col("no_user")).alias("no_user"), F.count_if(F.col("location").isNull()).alias("no_location"),
    )
    return per_file.join(brought, "log_file", "left").na.fill(0, LEDGER[3:]).select(*LEDGER)


# ---------------------------------------------------------------- erasure

def erase_listeners(star: TableVersions, user_ids: Sequence[int]) -> DataFrame:
    """Remove listeners from every table of the hourly star; return rows before, removed and after for each.

    Only folders that hold one of ``user_ids`` are written anew. Readers see
    all four tables before the erasure or all after it. One that stops halfway
    leaves the old version in place and can be run again. Folders with the
    removed rows go once nobody reads them; those of an earlier process are the
    owner's to delete (see ``TableVersions.remove_replaced``).
    """
    version, tables = star.newest()
    chosen = [int(i) for i in user_ids]
    ids = {"staging_events": music.user_id_long(), "songplays": F.col("user_id"), "users": music.user_id_long()}
    after = {t: list(tables.get(t, [])) for t in ("staging_events", "songplays", "users", "time")}
    for table, user in ids.items():
        hit = F.coalesce(user.isin(chosen), F.lit(False))
        rows = star.rows_of(after[table])
        if rows is None or not chosen:
            continue
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        held = {r[0] for r in rows.where(hit).select(folder).distinct().collect()}
        for i, part in enumerate(after[table]):
            if part["folder"].rsplit("/", 1)[-1] not in held:
                continue
            notes = {k: v for k, v in part.items() if k not in ("folder", "rows", "nulls")}
            after[table][i] = star.write(table, star.rows_of([part]).where(~hit), list(part["nulls"]), **notes)
            if table == "songplays":  # a time row goes with its play
                times = music.time_from_fact(star.rows_of([after[table][i]]))
                after["time"] = [star.write("time", times, load=p["load"]) if p["load"] == part["load"] else p for p in after["time"]]
    if after != {t: list(tables.get(t, [])) for t in after}:
        star.publish(after, version)
        star.remove_replaced()
    sizes = [(t, sum(p["rows"] for p in tables.get(t, [])), sum(p["rows"] for p in after[t])) for t in after]
    return star.spark.createDataFrame([(t, a, a - b, b) for t, a, b in sizes], "table_name string, rows_before long, rows_removed long, rows_after long")


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

KEYED_STAR_DAILY_LOAD_SQL = music.KEYED_PLAYS_SQL.replace("row_number() OVER (ORDER BY", "row_number() OVER (ORDER BY log_file,") + "SELECT * FROM kp"

LOAD_LEDGER_SQL = """
WITH facts AS (
  SELECT p.log_file, p.userId, p.location, s.title IS NULL AS unmatched
  FROM play_log p LEFT JOIN song_records s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
  WHERE p.page = 'NextSong'
)
SELECT l.log_file, l.lines, l.plays, coalesce(f.facts, 0) AS facts, coalesce(f.unmatched, 0) AS unmatched,
       coalesce(f.no_user, 0) AS no_user, coalesce(f.no_location, 0) AS no_location
FROM (SELECT log_file, count(*) AS lines, count(*) FILTER (page = 'NextSong') AS plays FROM play_log GROUP BY 1) l
LEFT JOIN (
  SELECT log_file, count(*) AS facts, count(*) FILTER (unmatched) AS unmatched, count(*) FILTER (userId = '') AS no_user,
         count(*) FILTER (location IS NULL) AS no_location FROM facts GROUP BY 1
) f USING (log_file)
"""

LISTENER_ERASURE_SQL = """
WITH facts AS (
  SELECT p.userId FROM play_log p
  LEFT JOIN song_records s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration WHERE p.page = 'NextSong'
), held AS (
  SELECT 'staging_events' AS table_name, userId FROM play_log
  UNION ALL SELECT 'songplays', userId FROM facts
  UNION ALL SELECT 'time', userId FROM facts
  UNION ALL SELECT 'users', userId FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM play_log WHERE page = 'NextSong')
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (gone) AS rows_removed, count(*) FILTER (NOT gone) AS rows_after
FROM (SELECT table_name, coalesce(try_cast(userId AS BIGINT) = 77, false) AS gone FROM held) GROUP BY 1
"""
