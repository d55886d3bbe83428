"""Checkpoint and work folders come from the session's settings."""

from __future__ import annotations

from starmart.session import checkpoint_dir, local_path, work_dir


def test_work_folders_are_new_and_under_the_setting(spark, scratch):
    spark.conf.set("starmart.work.dir", scratch)
    try:
        a, b = work_dir(spark, "job"), work_dir(spark, "job")
    finally:
        spark.conf.unset("starmart.work.dir")
    assert a != b and a.startswith(scratch) and b.startswith(scratch)


def test_checkpoint_folder_is_registered(spark):
    path = checkpoint_dir(spark)
    assert path == spark.sparkContext.getCheckpointDir()
    assert local_path("file:///tmp/x") == "/tmp/x"


def test_large_data_settings_scale_with_input():
    from starmart.session import large_data_settings

    small = large_data_settings(10 * 1024**3)
    big = large_data_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (200 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
