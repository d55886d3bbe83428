"""Schemas of the raw inputs, declared once so no reader has to infer them."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One JSON song record, in catalog key order.
SONG_FIELDS = _struct(
    ("num_songs", L),
    ("artist_id", S),
    ("artist_latitude", D),
    ("artist_longitude", D),
    ("artist_location", S),
    ("artist_name", S),
    ("song_id", S),
    ("title", S),
    ("duration", D),
    ("year", L),
)

# A song record located in its catalog file.
SONG_RECORD = _struct(("file_path", S), ("line_no", I), *[(f.name, f.dataType) for f in SONG_FIELDS.fields])

# One JSON event line, in the log's own key order.
EVENT_FIELDS = _struct(
    ("artist", S),
    ("auth", S),
    ("firstName", S),
    ("gender", S),
    ("itemInSession", L),
    ("lastName", S),
    ("length", D),
    ("level", S),
    ("location", S),
    ("method", S),
    ("page", S),
    ("registration", S),
    ("sessionId", L),
    ("song", S),
    ("status", S),
    ("ts", L),
    ("userAgent", S),
    ("userId", S),
)

# An event line with the daily log file that delivered it.
PLAY_LOG = _struct(*[(f.name, f.dataType) for f in EVENT_FIELDS.fields], ("log_file", S))

# Columns of the CSV event exports, all text, in file order.
CSV_EVENT_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
]
SESSION_LOG = _struct(*[(c, S) for c in CSV_EVENT_COLUMNS], ("csv_file", S))

# The eleven columns of the consolidated event file.
CONSOLIDATED_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId",
]

# The thirteen arrival fields the travel mart reads.
ARRIVAL_FIELDS = [
    "cicid", "i94yr", "i94mon", "i94cit", "i94port", "arrdate", "i94mode",
    "i94addr", "depdate", "i94bir", "i94visa", "gender", "visatype",
]
ARRIVALS = _struct(
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D), ("i94port", S),
    ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D), ("i94bir", D), ("i94visa", D),
    ("count", D), ("dtadfile", S), ("visapost", S), ("biryear", D), ("dtaddto", S), ("gender", S),
    ("airline", S), ("admnum", D), ("fltno", S), ("visatype", S), ("source_file", S),
)
ARRIVAL_RECORD = _struct(*[(n, ARRIVALS[n].dataType) for n in ARRIVAL_FIELDS])

PORT_CODES = _struct(("value", S), ("i94prtl", S))
STATE_CODES = _struct(("value", S), ("i94addrl", S))
COUNTRY_CODES = _struct(("value", S), ("i94cntyl", S))
AIRPORT_COLUMNS = [
    "ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region",
    "municipality", "gps_code", "iata_code", "local_code", "coordinates",
]
AIRPORT_CODES = _struct(*[(c, S) for c in AIRPORT_COLUMNS])

RAW_TABLES = {
    "song_records": SONG_RECORD,
    "play_log": PLAY_LOG,
    "session_log": SESSION_LOG,
    "arrivals": ARRIVALS,
    "port_codes": PORT_CODES,
    "state_codes": STATE_CODES,
    "country_codes": COUNTRY_CODES,
    "airport_codes": AIRPORT_CODES,
}

# Event order of a play_log line: time, session, item, then every other column.
EVENT_ORDER = ["ts", "sessionId", "itemInSession"] + [
    f.name for f in PLAY_LOG.fields if f.name not in ("ts", "sessionId", "itemInSession")
]
