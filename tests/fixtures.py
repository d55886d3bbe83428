"""Small invented inputs that tell the four music profiles apart, and travel rows.

All names, ids and values here are made up for the tests.
"""

from __future__ import annotations

from starmart.schemas import ARRIVALS, PLAY_LOG, SESSION_LOG, SONG_RECORD

# Four catalog files of one record each; the last two carry the same song.
SONGS = [
    ("catalog/A/a1.json", 1, 1, "A1", 30.27, -97.74, "Austin, TX", "Ann Lee", "S1", "Alpha", 200.4, 2001),
    ("catalog/A/a2.json", 1, 1, "A1", None, None, "", "Ann Lee", "S2", "Beta", 180.0, 0),
    ("catalog/B/b1.json", 1, 1, "A2", 59.91, 10.75, "Oslo", "Bo", "S3", "Gamma", 240.5, 1999),
    ("catalog/B/b2.json", 1, 1, "A2", 59.91, 10.75, "Oslo", "Bo", "S3", "Gamma", 240.5, 1999),
]


def _event(user, first, last, gender, level, session, item, song, artist, length, ts, location, page="NextSong"):
    return (
        artist, "Logged In", first, gender, item, last, length, level, location, "PUT", page, "1.5E12",
        session, song, "200", ts, "agent", user, "logs/2018/11/2018-11-04-events.json",
    )


# Seven event lines: an exact match, two copies in one second, a near match,
# a level and name change with another artist, a miss in 2019, a guest page.
EVENTS = [
    _event("10", "Ada", "Kim", "F", "free", 182, 0, "Alpha", "Ann Lee", 200.4, 1541325600796, "Austin, TX"),
    _event("10", "Ada", "Kim", "F", "free", 182, 1, "Gamma", "Bo", 240.5, 1541325600900, "Austin, TX"),
    _event("10", "Ada", "Kim", "F", "free", 182, 1, "Gamma", "Bo", 240.5, 1541325600900, "Austin, TX"),
    _event("20", "Ben", "Ode", "M", "free", 400, 0, "Alpha", "Ann Lee", 200.1, 1541325600796, "Reno, NV"),
    _event("10", "Ada", "Ray", "F", "paid", 338, 4, "Gamma", "Cover Band", 240.5, 1546297200000, "Austin, TX"),
    _event("20", "Ben", "Ode", "M", "free", 400, 1, "Nope", "Nobody", 99.0, 1546304400000, "Reno, NV"),
    _event("", None, None, None, "free", 500, 0, None, None, None, 1546304460000, None, page="Home"),
]


def _csv(row):
    (artist, auth, first, gender, item, last, length, level, location, method, page, reg,
     session, song, status, ts, _agent, user, _file) = row

    def text(v):
        return "" if v is None else str(v)

    return tuple(text(v) for v in (artist, auth, first, gender, item, last, length, level, location, method,
                                   page, reg, session, song, status, ts, user)) + ("exports/2018-11-04-events.csv",)


CSV_EVENTS = [_csv(r) for r in EVENTS]


def arrivals_rows():
    def rec(cicid, arr, dep, mode, visa):
        return (float(cicid), 2016.0, 7.0, 101.0, 101.0, "AAA", arr, mode, "TX", dep, 30.0, visa, 1.0,
                "20160701", None, 1986.0, "D/S", "F", "XX", 1.0, "1", "B2", "arrivals/2016-07.sas7bdat")

    return [rec(1, 20636.0, 20650.0, 1.0, 2.0), rec(2, 20667.0, None, 9.0, 1.0),
            rec(3, 20673.0, 0.0, 4.0, 7.0), rec(4, None, 20650.0, 2.0, 3.0)]


def frames(spark):
    return {
        "song_records": spark.createDataFrame(SONGS, SONG_RECORD),
        "play_log": spark.createDataFrame(EVENTS, PLAY_LOG),
        "session_log": spark.createDataFrame(CSV_EVENTS, SESSION_LOG),
        "arrivals": spark.createDataFrame(arrivals_rows(), ARRIVALS),
    }
