"""Batch merges into keyed tables: songs by insert-ignore, users by level upsert.

Applying batches one after another to a keyed table is equivalent to one
merge of all batches in which rows are ordered by (batch, order within the
batch): insert-ignore keeps the first row of a key in that order, and the
level upsert keeps names from the first row and level from the last. The
merges below therefore take many batches in one partially aggregated
group-by instead of one Spark job per batch, and a replayed batch changes
nothing because stored rows rank before every new row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import split_item
from starmart.operators.merge import insert_ignore, upsert_columns
from starmart.plans import music
from starmart.schemas import EVENT_ORDER

SONGS_SCHEMA = "song_id string, title string, artist_id string, year long, duration double"
USERS_SCHEMA = "user_id long, first_name string, last_name string, gender string, level string"


def empty(spark, schema: str) -> DataFrame:
    """An empty table with the given schema, the starting point of a merge."""
    return spark.createDataFrame([], schema)


def catalog_batches(records: DataFrame) -> DataFrame:
    """First records of catalog files with their batch: the top folder under the catalog root."""
    return music.first_records(records).filter(F.col("song_id").isNotNull()).withColumn(
        "batch", split_item("file_path", "/", 1)
    )


def merge_songs(target: DataFrame, batches: DataFrame) -> DataFrame:
    """Insert-ignore song rows of ``batches`` (ordered by batch, then file_path) into ``target``."""
    return insert_ignore(target, batches, ["song_id"], ["batch", "file_path"])


def play_batches(events: DataFrame) -> DataFrame:
    """Signed-in plays with the user id as a long and their batch: the log file that delivered them."""
    return (
        music.plays(events, signed_in=True)
        .withColumn("user_id", music.user_id_long())
        .filter(F.col("user_id").isNotNull())
        .select(
            "user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
            F.col("log_file").alias("batch"), *EVENT_ORDER,
        )
    )


def merge_users(target: DataFrame, batches: DataFrame) -> DataFrame:
    """New users insert names, gender and level; stored users keep names and take the latest level."""
    order = ["batch", *EVENT_ORDER]
    return upsert_columns(target, batches, ["user_id"], ["level"], order)


__all__ = ["catalog_batches", "empty", "merge_songs", "merge_users", "play_batches"]
