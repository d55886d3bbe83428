"""Readers and writers round-trip small files the tests write (all content is made up)."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from starmart.jobs.loads import stage_events_by_paths
from starmart.schemas import EVENT_FIELDS
from starmart.sinks.files import write_clustered, write_partitioned
from starmart.sources.extracts import list_files, read_extracts


def _song(song_id, title, duration):
    return {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
            "artist_location": "", "artist_name": "Zed", "song_id": song_id, "title": title,
            "duration": duration, "year": 0}


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_partitioned_and_clustered_layouts(spark, scratch):
    df = spark.range(0, 300).select(
        (F.col("id") % 3).cast("int").alias("year"), (F.col("id") % 50).cast("string").alias("artist_id"), "id"
    )
    many = os.path.join(scratch, "many")
    write_partitioned(df, many, ["year", "artist_id"], tasks=8)
    assert len(glob.glob(os.path.join(many, "year=*", "artist_id=*"))) == 150
    few = os.path.join(scratch, "few")
    write_partitioned(df, few, ["year"])
    assert len(glob.glob(os.path.join(few, "year=*"))) == 3
    assert spark.read.parquet(few).count() == 300
    clustered = os.path.join(scratch, "clustered")
    write_clustered(df, clustered, ["artist_id"], [F.desc("id")])
    back = spark.read.parquet(clustered)
    for part in glob.glob(os.path.join(clustered, "*.parquet")):
        rows = [tuple(r) for r in spark.read.parquet(part).select("artist_id", "id").collect()]
        assert rows == sorted(rows, key=lambda r: (r[0], -r[1]))
    assert back.count() == 300


def test_extracts_read_in_parallel_by_file(spark, scratch):
    root = os.path.join(scratch, "extracts")
    rows = [(float(i), 2016.0, float(m), 101.0, 101.0, "AAA", 20600.0 + i, 1.0, "TX", None, 30.0, 2.0, 1.0,
             "x", None, 1986.0, "D/S", "F", None, 1.0, "1", "B2", f"arrivals/2016-0{m}.sas7bdat")
            for m in (1, 2, 3) for i in range(5)]
    from starmart.schemas import ARRIVALS

    spark.createDataFrame(rows, ARRIVALS).repartition("source_file").write.partitionBy("source_file").parquet(root)
    df = read_extracts(spark, list_files(spark, root, "*.parquet"))
    got = df.collect()
    assert len(got) == 15
    assert len({r["source_file"] for r in got}) == 3
    assert df.columns[:13] == ["cicid", "i94yr", "i94mon", "i94cit", "i94port", "arrdate", "i94mode", "i94addr",
                               "depdate", "i94bir", "i94visa", "gender", "visatype"]


def test_renamed_and_nested_keys_stage_the_same_rows(spark, scratch):
    lines = [
        {"who": {"id": "7", "name": {"first": "Ana"}}, "song.title": "É 'x' ", "secs": 218.5, "when": 1541105830796, "page": "NextSong"},
        {"who": {"id": "", "Id": "9"}, "secs": None, "when": "1541105830796"},
        {"who": {"id": "seven"}, "when": "soon", "secs": "long"},
    ]
    os.makedirs(f"{scratch}/logs/a")
    with open(f"{scratch}/logs/a/x.json", "w", encoding="utf-8") as out:
        out.write("\n".join([*map(json.dumps, lines), "", "no json"]) + "\n")
    paths = {"userId": "$.who.id", "firstName": "$.who.name.first", "song": "$['song.title']", "length": "$.secs", "ts": "$.when"}
    staged = stage_events_by_paths(spark, f"{scratch}/logs", f"{scratch}/staged", [paths.get(c, f"$.{c}") for c in EVENT_FIELDS.fieldNames()])
    again = stage_events_by_paths(spark, f"{scratch}/logs", f"{scratch}/staged")
    got = sorted((r.userId, r.firstName, r.song, r.length, r.ts and r.ts.microsecond, r.page) for r in staged.where("userId is not null").collect())
    assert got == [(7, "Ana", "É 'x' ", 219, 796000, "NextSong")]
    assert staged.count() == 4 and again.count() == 8


def test_many_folders_are_created_without_a_command_for_each(spark, scratch):
    """Made-up rows: the folders equal those of Spark's own writer, for odd values too."""
    values = ["a", "A b", "x/y=z", "50%", "", None, "é ☂", "[q]", "tab\there", "c:d"]
    rows = [(i, values[i % 10], i % 3 if i % 7 else None, f"text {i}") for i in range(200)]
    df = spark.createDataFrame(rows, "n int, artist_id string, year long, title string")
    ours, sparks = f"{scratch}/a/ours", f"{scratch}/sparks"
    write_partitioned(df, ours, ["year", "artist_id"], tasks=4)
    df.write.partitionBy("year", "artist_id").parquet(sparks)
    folders = lambda top: {os.path.relpath(d, top) for d, _, files in os.walk(top) if any(f.endswith(".parquet") for f in files)}
    assert folders(ours) == folders(sparks)
    assert not [f for _, _, files in os.walk(ours) for f in files if f.endswith(".crc")]  # Spark's writer leaves one beside each file
    read = lambda top: sorted(map(repr, spark.read.parquet(top).select(*df.columns).collect()))
    assert read(ours) == read(sparks)
    with pytest.raises(Exception, match="already exists"):
        write_partitioned(df, ours, ["year", "artist_id"], tasks=4)
    write_partitioned(df.limit(0), f"{scratch}/none", ["year", "artist_id"], tasks=4)
    assert spark.read.parquet(f"{scratch}/none").count() == 0
