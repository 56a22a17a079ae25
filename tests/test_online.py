"""Viewers online per room and minute against a plain count, with lost leaves, copies, delays and restarts.

All rows here are made up for the tests.
"""

import datetime as dt
import os
import random

from reelflow.sources.schemas import SCHEMAS
from reelflow.streaming.online import stream_live_online

T0 = dt.datetime(2025, 5, 1)


def expected(events):
    last = max(e[3] for e in events)
    valid = sorted((e[3], e[0], e[1], e[2], e[4].strip().lower()) for e in {e[0]: e for e in events}.values() if e[2] and e[4].strip().lower() in ("enter", "leave"))
    found = {}
    for room, start in {(e[2], e[0].replace(second=0, microsecond=0)) for e in valid}:
        end = start + dt.timedelta(minutes=1)
        if end > last - dt.timedelta(minutes=5):
            continue
        latest = {uid: (t, op) for t, _, r, uid, op in valid if r == room and t < end}
        online = sum(op == "enter" and t >= end - dt.timedelta(hours=12) for t, op in latest.values())
        found[room, start] = (sum(r == room and start <= t < end and op == "enter" for t, _, r, _, op in valid), online)
    return found


def test_online_equals_counting_in_any_steps(spark, tmp_path):
    draw = random.Random(11)
    events = []
    for i in range(1200):
        at = T0 + dt.timedelta(seconds=draw.choice([draw.randint(0, 3 * 86400), 60 * draw.randint(0, 4000), draw.randint(0, 7200)]), microseconds=draw.randint(0, 1) * 500)
        events.append((i, draw.choice([1, 1, 2]), draw.choice([None, *range(1, 25)]), at, draw.choice(["enter", " Enter", "enter", "leave", "wave"])))
    events.sort(key=lambda e: e[3])
    events += [(2000, 1, None, events[-1][3] + dt.timedelta(minutes=30), "enter")]
    want = expected(events)
    for steps in (1, 7):
        landing, sink, ckpt = (os.path.join(str(tmp_path), f"{p}-{steps}") for p in ("landing", "sink", "ckpt"))
        size = -(-len(events) // steps)
        for i in range(0, len(events), size):
            rows = events[i : i + size] + events[max(0, i - 3) : i + 5]  # some events are delivered twice, also in the next file
            draw.shuffle(rows)
            spark.createDataFrame(rows, SCHEMAS["live_views"]).coalesce(1).write.mode("append").parquet(landing)
            if i % 2:
                stream_live_online(spark, landing, sink, ckpt)  # stop here and go on later
        for _ in range(2):
            found = {(r.room_id, r.minute_start): (r.enters, r.online) for r in stream_live_online(spark, landing, sink, ckpt).collect()}
            assert found == want
