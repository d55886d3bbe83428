"""Activity reports on a few made-up lines, with the expected rows written out."""

from __future__ import annotations

from datetime import date

from starmart.plans import activity
from starmart.schemas import PLAY_LOG
from tests.fixtures import EVENTS, _event


def _plays(spark, *lines):
    rows = [_event(user, "A", "B", "F", level, 1, item, "S", "R", 60.0, ts, "X") for user, level, item, ts in lines]
    return spark.createDataFrame(rows, PLAY_LOG)


def test_level_changes_within_one_millisecond_all_count(spark):
    at = 1541325600000  # 2018-11-04
    events = _plays(spark, ("1", "paid", 0, at), ("1", "free", 1, at), ("1", "paid", 2, at), ("2", "free", 0, at))
    assert [tuple(r) for r in activity.level_changes_by_month(events).collect()] == [(2018, 11, 1, 1)]


def test_retention_of_the_last_week_is_unknown(spark):
    week, first = 7 * 86_400_000, 1541325600000  # a Sunday; its week starts on 2018-10-29
    events = _plays(spark, ("1", "free", 0, first), ("2", "free", 0, first), ("1", "free", 1, first + week))
    got = sorted(tuple(r) for r in activity.weekly_listener_retention(events).collect())
    assert got == [(date(2018, 10, 29), "free", 2, 1, 0.5), (date(2018, 11, 5), "free", 1, None, None)]


def test_repeated_lines_are_one_play(spark):
    events = spark.createDataFrame(EVENTS, PLAY_LOG)
    days = sorted((r["day"].isoformat(), r["level"], r["users"], r["plays"]) for r in activity.daily_active_users(events).collect())
    assert days == [("2018-11-04", "free", 2, 3), ("2018-12-31", "paid", 1, 1), ("2019-01-01", "free", 1, 1)]
    repeats = activity.duplicate_event_report(events).select("userId", "itemInSession", "copies", "files", "differing")
    assert [tuple(r) for r in repeats.collect()] == [("10", 1, 2, 1, False)]


def test_listening_time_sums_each_play_once(spark):
    events = spark.createDataFrame(EVENTS, PLAY_LOG)
    got = {tuple(r)[:5]: round(r["seconds"], 1) for r in activity.listening_time_by_user_month(events).collect()}
    assert got == {("10", 2018, 11, 2, 0): 440.9, ("20", 2018, 11, 1, 0): 200.1, ("10", 2018, 12, 1, 1): 240.5, ("20", 2019, 1, 1, 0): 99.0}
