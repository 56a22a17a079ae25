"""Distinct viewers counted apart from the other daily figures."""

import datetime as dt

from reelflow.plans import videos

DAY = dt.date(2025, 5, 1)


def test_creator_days_do_not_copy_each_action_per_distinct_count(spark):
    rows = [(1, DAY, 7, 5, "play", 10), (1, DAY, 7, 5, "play", None), (1, DAY, 8, None, "play", 3), (1, DAY, 8, 6, "like", None),
            (None, DAY, 9, 5, "play", 1), (2, DAY, 9, 5, "share", None)]
    actions = spark.createDataFrame(rows, "author_uid long, event_date date, aweme_id long, uid long, action string, watch_ms long")
    found = videos.creator_daily_metrics_of(actions)
    assert "Expand" not in found._jdf.queryExecution().toString()
    assert {tuple(r) for r in found.collect()} == {
        (1, DAY, 2, 3, 1, 0, 0, 0, 1, 13), (None, DAY, 1, 1, 0, 0, 0, 0, 1, 1), (2, DAY, 1, 0, 0, 0, 0, 1, 0, 0),
    }


def test_tag_days_do_not_copy_each_play_per_distinct_count(spark, sf0001):
    assert "Expand" not in videos.tag_daily_plays(spark, sf0001)._jdf.queryExecution().toString()
