"""Properties over the sf0.01 tables: one keyed fact row per play; results independent of partitioning."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starmart.jobs import activity, lookup, music
from starmart.plans import music as plans
from starmart.sources.tables import read_raw
from tests.compare import rows_of_spark


def test_keyed_fact_has_one_row_per_play(spark, sf001):
    events = read_raw(spark, sf001, "play_log")
    fact = music.songplays_keyed(spark, sf001)
    assert fact.count() == plans.plays(events).count()
    assert fact.agg(F.min("songplay_id"), F.max("songplay_id"), F.count_distinct("songplay_id")).first() == (1, fact.count(), fact.count())


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    jobs = [music.users_keyed, music.songs_keyed, activity.user_level_history, lookup.plays_by_session, activity.top_songs_by_month]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = [Counter(rows_of_spark(job(spark, sf001))) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["1"] == results["13"]
