"""Music-star jobs against DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from starmart.jobs import music as jobs
from starmart.plans import music, reports
from tests.compare import assert_same, duck

CASES = [
    (jobs.song_files_first_record, music.SONG_FILES_FIRST_RECORD_SQL),
    (jobs.songs_keyed, music.SONGS_KEYED_SQL),
    (jobs.artists_keyed, music.ARTISTS_KEYED_SQL),
    (jobs.songs_distinct, music.SONGS_DISTINCT_SQL),
    (jobs.artists_distinct, music.ARTISTS_DISTINCT_SQL),
    (jobs.songs_whole_seconds, music.SONGS_WHOLE_SECONDS_SQL),
    (jobs.staging_songs_typed, music.STAGING_SONGS_TYPED_SQL),
    (jobs.staging_events_typed, music.STAGING_EVENTS_TYPED_SQL),
    (jobs.users_keyed, music.USERS_KEYED_SQL),
    (jobs.users_distinct, music.USERS_DISTINCT_SQL),
    (jobs.time_keyed, music.TIME_KEYED_SQL),
    (jobs.time_lake, music.TIME_LAKE_SQL),
    (jobs.time_from_fact, music.TIME_FROM_FACT_SQL),
    (jobs.songplays_incremental, music.SONGPLAYS_INCREMENTAL_SQL),
    (jobs.songplays_keyed, music.SONGPLAYS_KEYED_SQL),
    (jobs.play_details, reports.PLAY_DETAILS_SQL),
    (jobs.top_free_users, reports.TOP_FREE_USERS_SQL),
    (jobs.top_paid_users, reports.TOP_PAID_USERS_SQL),
    (jobs.top_paid_locations, reports.TOP_PAID_LOCATIONS_SQL),
    (jobs.top_free_locations, reports.TOP_FREE_LOCATIONS_SQL),
    (jobs.free_users_by_location, reports.FREE_USERS_BY_LOCATION_SQL),
    (jobs.paid_users_by_location, reports.PAID_USERS_BY_LOCATION_SQL),
    (jobs.top_free_users_warehouse, reports.TOP_FREE_USERS_WAREHOUSE_SQL),
    (jobs.top_paid_users_warehouse, reports.TOP_PAID_USERS_WAREHOUSE_SQL),
    (jobs.top_paid_locations_warehouse, reports.TOP_PAID_LOCATIONS_WAREHOUSE_SQL),
    (jobs.top_free_locations_warehouse, reports.TOP_FREE_LOCATIONS_WAREHOUSE_SQL),
    (jobs.free_users_by_location_warehouse, reports.FREE_USERS_BY_LOCATION_WAREHOUSE_SQL),
    (jobs.paid_users_by_location_warehouse, reports.PAID_USERS_BY_LOCATION_WAREHOUSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, table_set, job, sql):
    assert_same(job(spark, table_set), duck(table_set), sql)


def test_warehouse_fact_rows_and_ids(spark, table_set):
    fact = jobs.songplays_warehouse(spark, table_set)
    assert_same(fact, duck(table_set), music.SONGPLAYS_WAREHOUSE_ROWS_SQL, drop=("songplay_id",))
    ids = sorted(r[0] for r in fact.select("songplay_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_lake_fact_rows_and_ids(spark, table_set):
    from pyspark.sql import functions as F

    fact = jobs.songplays_lake(spark, table_set)
    assert_same(fact, duck(table_set), music.SONGPLAYS_LAKE_ROWS_SQL, drop=("songplay_id",))
    # One id per play: rows sharing an id come from one play line (fan-out), so they agree on the play columns.
    per_id = fact.groupBy("songplay_id").agg(F.count_distinct("start_time", "user_id", "session_id").alias("n"))
    assert per_id.filter(F.col("n") > 1).count() == 0
