"""Live-room jobs on rows made up for the tests: lost leaves, repeated enters, copies and gifts after midnight."""

import datetime as dt
import os
import random

import pytest

from reelflow.operators.intervals import latest_before, peak_overlap
from reelflow.plans import live
from reelflow.sources.schemas import SCHEMAS

T0 = dt.datetime(2025, 5, 1, 15, 50)  # ten minutes before midnight in Shanghai


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture()
def root(spark, tmp_path):
    views = [
        (1, 7, 1, at(0), " Enter"), (1, 7, 1, at(0), " Enter"), (2, 7, 1, at(5), "leave"), (3, 7, 1, at(6), "leave"),
        (4, 7, 2, at(1), "enter"), (5, 7, 2, at(2), "enter"), (6, 7, 2, at(5), "LEAVE"), (7, 7, 3, at(5), "enter"),
        (8, 7, None, at(1), "enter"), (9, 7, 3, at(6), "wave"), (10, 8, 3, at(9), "enter"), (11, 8, 3, at(9), "leave"),
    ]
    gifts = [
        (1, 7, 50, 3, "rose", 5, 2, at(15), "paid"), (1, 7, 50, 3, "rose", 5, 2, at(15), "paid"), (2, 7, 50, 1, "rose", 5, 1, at(1), "refunded"),
        (3, 7, 50, 9, "rose", 5, 1, at(2), "paid"), (4, 7, 50, 2, "rose", 5, 1, at(0), "paid"), (5, 9, 50, 2, "rose", 5, 0, at(0), "paid"),
        (6, 9, 50, 2, "rose", 5, 1, at(0), "refunded"),
    ]
    for name, rows in (("live_views", views), ("live_gifts", gifts)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(str(tmp_path), f"{name}.parquet"))
    return str(tmp_path)


def test_visits(spark, root, tmp_path):
    out = str(tmp_path / "out")
    for _ in range(2):
        found = {r.visit_id: (r.uid, r.left_at, r.watch_ms) for r in live.live_room_visits(spark, root, out).collect()}
        assert found == {1: (1, at(5), 300_000), 4: (2, None, None), 5: (2, at(5), 180_000), 7: (3, None, None), 10: (3, at(9), 0)}
    bad = spark.read.parquet(os.path.join(out, "invalid_events")).collect()
    assert [(r.event_id, r.op, r.reason) for r in bad] == [(9, "wave", "unknown_op")]


def test_broadcast_report(spark, root):
    found = {r.room_id: tuple(r)[1:] for r in live.live_broadcast_report(spark, root).collect()}
    assert found == {
        7: (4, 3, 2, at(2), 240.0, 20, 3, 2 / 3), 8: (1, 1, 0, None, 0.0, 0, 0, 0.0), 9: (0, 0, 0, None, None, 0, 0, None),
    }


def test_gifts_after_midnight_count_for_the_evening(spark, root):
    found = [tuple(r) for r in live.gift_daily_funnel(spark, root).collect()]
    assert found == [(dt.date(2025, 5, 1), 3, 2, 1)]


def test_peak_overlap_equals_counting(spark):
    draw = random.Random(6)
    spans = [(k, at(a), None if draw.random() < 0.1 else at(a + draw.randint(0, 90))) for k in range(6) for a in [draw.randint(0, 300) for _ in range(40)]]
    found = {r.k: (r.peak, r.peak_at) for r in peak_overlap(spark.createDataFrame(spans, "k int, a timestamp, b timestamp"), "k", "a", "b", 3_600_000_000).collect()}
    for k in range(6):
        own = [(a, b) for key, a, b in spans if key == k and b]
        n, minute = max((sum(a <= at(m) < b for a, b in own), -m) for m in range(400))
        assert found[k] == (n, at(-minute))


def test_latest_before_equals_search(spark):
    draw = random.Random(7)
    rows = [(i, draw.randint(0, 3), draw.randint(0, 1), at(draw.randint(0, 40))) for i in range(200)]
    events = [(draw.randint(0, 3), draw.randint(0, 1), at(draw.randint(5, 40)), v) for v in range(60)]
    found = latest_before(spark.createDataFrame(rows, "i int, a int, b int, t timestamp"), spark.createDataFrame(events, "a int, b int, t timestamp, v int"), ["a", "b"], "t", ["v"])
    want = {i: max(((u, v) for x, y, u, v in events if (x, y) == (a, b) and u <= t), default=(None, None))[1] for i, a, b, t in rows}
    assert {r.i: r.v for r in found.collect()} == want
