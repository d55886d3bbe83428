"""Lookup tables kept current as CSV export files arrive.

Each table row carries the ordering of the line it came from (``_order``:
csv_file, ts, then the other columns as text). Merging keeps the row with
the largest ``_order`` per key, so the final tables equal a one-shot load of
all files whatever order or grouping the files arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dedup import last_per_key
from starmart.plans import lookup
from starmart.schemas import CSV_EVENT_COLUMNS, SESSION_LOG
from starmart.session import materialize
from starmart.sources.files import _relative
from starmart.streaming.files import landing_or_none, landing_stream, run_available
from starmart.streaming.keyed_tables import BUCKET, merge_batch, read_table

TABLES = {
    "plays_by_session": (["sessionId", "itemInSession"], ["artist", "song", "length"]),
    "plays_by_user_session": (["userid", "sessionId", "itemInSession"], ["artist", "song", "firstname", "lastname"]),
    "listeners_by_song": (["song", "userid"], ["firstname", "lastname"]),
}


def _ordered(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_order", F.struct(*[F.col(c) for c in lookup.ROW_ORDER]))


def table_rows(session_log: DataFrame) -> dict[str, DataFrame]:
    """Batch rows of each lookup table with their ``_order``, before the per-key merge."""
    base = _ordered(lookup.consolidated_with_order(session_log))
    ints = lookup.is_plain_int
    by_session = base.filter(ints("sessionId") & ints("itemInSession") & lookup.is_decimal_text("length")).select(
        F.col("sessionId").try_cast("int").alias("sessionId"), F.col("itemInSession").try_cast("int").alias("itemInSession"),
        "artist", "song", F.col("length").try_cast("double").alias("length"), "_order",
    )
    by_user = base.filter(ints("userId") & ints("sessionId") & ints("itemInSession")).select(
        F.col("userId").try_cast("int").alias("userid"), F.col("sessionId").try_cast("int").alias("sessionId"),
        F.col("itemInSession").try_cast("int").alias("itemInSession"), "artist", "song",
        F.col("firstName").alias("firstname"), F.col("lastName").alias("lastname"), "_order",
    )
    by_song = base.filter(ints("userId")).select(
        "song", F.col("userId").try_cast("int").alias("userid"),
        F.col("firstName").alias("firstname"), F.col("lastName").alias("lastname"), "_order",
    )
    out = {"plays_by_session": by_session, "plays_by_user_session": by_user, "listeners_by_song": by_song}
    return {name: df.dropna(subset=TABLES[name][0]) for name, df in out.items()}


def _merge(key, payload):
    def merge(df: DataFrame) -> DataFrame:
        return last_per_key(df, [*key, BUCKET], ["_order"], [*payload, "_order"])

    return merge


def run_lookup_stream(spark: SparkSession, landing: str, state: str, max_files: int | None = None, buckets: int = 64) -> None:
    """Take every export file that arrived since the last run and merge it into the three tables."""
    stream = landing_or_none(lambda: landing_stream(
        spark, landing, "csv", lookup_csv_schema(),
        options={"header": "true", "escape": '"', "multiLine": "true", "pathGlobFilter": "*.{csv,csv.gz}",
                 "nullValue": "\u0000", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false"},
        max_files=max_files,
    ))
    if stream is None:
        return
    # An unquoted empty field is read as NULL; in the exports it means the empty string.
    stream = stream.na.fill("").withColumn("csv_file", _relative(F.col("_file"), landing)).drop("_file")

    def process(batch: DataFrame, batch_id: int) -> None:
        for name, rows in table_rows(materialize(batch, "lines")).items():
            key, payload = TABLES[name]
            merge_batch(rows, f"{state}/{name}", key, _merge(key, payload), batch_id, buckets)

    run_available(stream, f"{state}/_checkpoint", process)


def lookup_csv_schema():
    """All export columns as text."""
    from pyspark.sql import types as T

    return T.StructType([T.StructField(c, T.StringType(), True) for c in CSV_EVENT_COLUMNS])


def current_table(spark: SparkSession, state: str, name: str) -> DataFrame:
    """One lookup table as stored now, without its ordering column; without rows before the first valid line."""
    key, payload = TABLES[name]
    t = read_table(spark, f"{state}/{name}")
    if t is None:
        t = table_rows(spark.createDataFrame([], SESSION_LOG))[name]
    return t.select(*key, *payload)
