"""Hourly play and listener counts kept current as event log files arrive, late lines included.

Distinct play events are kept as state in a table partitioned by UTC day.
Each batch adds its new events to the days it touches (dropping events
already stored, so re-delivered lines count once), then recomputes the hours
of those days and writes a new version of only those days. Events are dealt
out by day and share of the listeners once, which serves both the dropping of
repeated events and the files. No watermark
drops late lines: a line three days late updates its own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.time import epoch_ms_to_timestamp
from starmart.plans import music
from starmart.schemas import EVENT_FIELDS
from starmart.session import materialize
from starmart.streaming.files import JSON_FILES, landing_or_none, landing_stream, partition_values, read_versions, run_available, write_version

DAY = "_day"
#: Shares of a day's listeners, so that no task gets a whole day.
SHARES = 4


def play_events(events: DataFrame) -> DataFrame:
    """Play events of a batch with their UTC hour and day; a line without a time has neither and is left out."""
    ev = music.plays(events).where("ts is not null").select("userId", "sessionId", "itemInSession", "ts")
    hour = F.date_trunc("hour", epoch_ms_to_timestamp("ts"))
    return ev.withColumn("hour_start", hour).withColumn(DAY, F.to_date("hour_start"))


def distinct_events(events: DataFrame) -> DataFrame:
    """Each event once, with the rows of a day in few tasks."""
    shared = events.withColumn("_share", F.pmod(F.xxhash64("userId"), F.lit(SHARES)))
    return shared.repartition(DAY, "_share").distinct().drop("_share")


def hourly_counts(events_state: DataFrame) -> DataFrame:
    """Plays and distinct signed-in listeners per hour of the stored events."""
    return events_state.groupBy("hour_start", DAY).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != F.lit(""), F.col("userId"))).alias("listeners"),
    )


def run_hourly_counts(spark: SparkSession, landing: str, state: str, max_files: int | None = None) -> None:
    """Take every log file that arrived since the last run and update the hours it touches."""
    stream = landing_or_none(lambda: landing_stream(spark, landing, "json", EVENT_FIELDS, {"pathGlobFilter": JSON_FILES}, max_files))
    if stream is None:
        return

    def process(batch: DataFrame, batch_id: int) -> None:
        new = materialize(play_events(batch), "plays")
        days = partition_values(new, DAY)
        if not days:
            return
        stored = read_versions(spark, f"{state}/events", DAY, days, before=batch_id)
        merged = new if stored is None else stored.select(*new.columns).unionByName(new)
        write_version(distinct_events(merged), f"{state}/events", DAY, days, batch_id)
        current = read_versions(spark, f"{state}/events", DAY, days, before=batch_id + 1)
        write_version(hourly_counts(current).hint("rebalance", DAY), f"{state}/hourly", DAY, days, batch_id)

    run_available(stream, f"{state}/_checkpoint", process)


def current_counts(spark: SparkSession, state: str) -> DataFrame:
    """The hourly counts as stored now; without rows before the first play."""
    t = read_versions(spark, f"{state}/hourly", DAY)
    return spark.createDataFrame([], "hour_start timestamp, plays long, listeners long") if t is None else t.drop(DAY)
