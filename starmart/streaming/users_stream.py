"""The keyed users dimension kept current as event log files arrive.

Each stored row keeps the event order of the play its names came from
(``_first``) and of the play its level came from (``_last``). A batch is
reduced to the same shape and merged by taking the smaller ``_first`` and
the larger ``_last`` per user, so a late line earlier than anything seen so
far replaces the names, and the result equals a one-shot build over all
lines in any arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import music
from starmart.schemas import EVENT_FIELDS, EVENT_ORDER, PLAY_LOG
from starmart.session import materialize
from starmart.sources.files import _relative
from starmart.streaming.files import JSON_FILES, landing_or_none, landing_stream, run_available
from starmart.streaming.keyed_tables import BUCKET, merge_batch, read_table


def user_rows(events: DataFrame) -> DataFrame:
    """One row per user of a batch with ``_first`` (order, names) and ``_last`` (order, level)."""
    p = music.plays(events, signed_in=True).withColumn("user_id", music.user_id_long()).filter(F.col("user_id").isNotNull())
    order = F.struct(*[F.col(c) for c in EVENT_ORDER])
    return p.groupBy("user_id").agg(
        F.min(F.struct(order.alias("o"), "firstName", "lastName", "gender")).alias("_first"),
        F.max(F.struct(order.alias("o"), "level")).alias("_last"),
    )


def _merge(df: DataFrame) -> DataFrame:
    return df.groupBy("user_id", BUCKET).agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))


def run_users_stream(spark: SparkSession, landing: str, state: str, max_files: int | None = None, buckets: int = 64) -> None:
    """Take every log file that arrived since the last run and merge its plays into the users table."""
    stream = landing_or_none(lambda: landing_stream(spark, landing, "json", EVENT_FIELDS, {"pathGlobFilter": JSON_FILES}, max_files))
    if stream is None:
        return
    stream = stream.withColumn("log_file", _relative(F.col("_file"), landing)).drop("_file")

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_batch(materialize(user_rows(batch), "users"), f"{state}/users", ["user_id"], _merge, batch_id, buckets)

    run_available(stream, f"{state}/_checkpoint", process)


def current_users(spark: SparkSession, state: str) -> DataFrame:
    """The users dimension as stored now; without rows before the first play."""
    t = read_table(spark, f"{state}/users")
    if t is None:
        t = user_rows(spark.createDataFrame([], PLAY_LOG))
    return t.select(
        "user_id", F.col("_first.firstName").alias("first_name"), F.col("_first.lastName").alias("last_name"),
        F.col("_first.gender").alias("gender"), F.col("_last.level").alias("level"),
    )
