"""Physical plans: filters reach the scan, no Python UDFs, no single-partition window over a fact."""

from __future__ import annotations

from starmart.jobs import activity, music, travel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(music.top_paid_locations(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
    assert "EqualTo(page,NextSong)" in plan and "EqualTo(level,paid)" in plan
    assert "ReadSchema: struct<level:string,location:string,page:string,ts:bigint>" in plan


def test_no_python_evaluation_in_sql_jobs(spark, sf001):
    for df in (music.songplays_keyed(spark, sf001), activity.user_level_history(spark, sf001), travel.arrivals_fact(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_keyed_fact_numbering_has_no_single_partition_window(spark, sf001):
    lines = _plan(music.songplays_keyed(spark, sf001)).splitlines()
    singles = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    # The only single-partition step is the offset table: one row per partition.
    assert singles and all("output=[_pid" in lines[i + 1] for i in singles)


def test_group_limit_before_shuffle(spark, sf001):
    df = activity.top_songs_by_month(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_catalog_join_removed_when_unused(spark, sf001):
    plan = _plan(music.top_free_users(spark, sf001))
    assert "song_records" not in plan
