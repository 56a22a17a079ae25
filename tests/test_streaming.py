"""Stream jobs on small landing folders: late rows, resends in later files and restarts.

All rows here are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from reelflow.sources.schemas import SCHEMAS
from reelflow.streaming import jobs

T0 = dt.datetime(2025, 5, 1, 0, 0, 0)


def minutes(m):
    return T0 + dt.timedelta(minutes=m)


def action(aid, ts, recv, act="play", uid=1, video=7):
    return (aid, uid, video, act, ts, recv, 1000, "ios", "1.0", "{}")


def add_file(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMAS["actions"]).coalesce(1).write.mode("append").parquet(landing)


def test_window_counts_late_rows_resends_and_restart(spark, tmp_path):
    landing, sink, ckpt = (os.path.join(str(tmp_path), p) for p in ("landing", "sink", "ckpt"))
    add_file(spark, landing, [
        action(1, minutes(1), minutes(1)), action(2, minutes(2), minutes(3), " PLAY"),
        action(3, minutes(5), minutes(5), "like"), action(4, minutes(12), minutes(12)),
        action(5, minutes(3), minutes(3), "dance"),
    ])
    jobs.stream_window_counts(spark, landing, sink, ckpt)
    add_file(spark, landing, [
        action(1, minutes(1), minutes(40)),  # resend of an action already counted
        action(6, minutes(4), minutes(4 + 61)),  # arrives more than an hour late: never counted
        action(7, minutes(300), minutes(300)),  # moves the watermark far ahead
    ])
    out = jobs.stream_window_counts(spark, landing, sink, ckpt)  # restart on the same checkpoint
    got = {(r.window_start, r.action): r.events for r in out.collect()}
    assert got == {(minutes(0), "play"): 2, (minutes(0), "like"): 1, (minutes(10), "play"): 1}
    # A third run with no new files adds nothing.
    again = jobs.stream_window_counts(spark, landing, sink, ckpt)
    assert again.count() == 3


def test_stream_ingest_keeps_earliest_copy_once(spark, tmp_path):
    landing, table, quarantine, ckpt = (os.path.join(str(tmp_path), p) for p in ("landing", "t", "q", "ckpt"))
    add_file(spark, landing, [action(1, minutes(1), minutes(2)), action(2, minutes(1), minutes(2), "??")])
    add_file(spark, landing, [action(1, minutes(1), minutes(90)), action(3, minutes(5), minutes(6), "Like ")])
    out = jobs.stream_ingest_actions(spark, landing, table, quarantine, ckpt)
    rows = {r.action_id: (r.action, r.received_at) for r in out.collect()}
    assert rows == {1: ("play", minutes(2)), 3: ("like", minutes(6))}
    bad = spark.read.parquet(quarantine).select("action_id", "reason").collect()
    assert [(r.action_id, r.reason) for r in bad] == [(2, "unknown_action")]
    out = jobs.stream_ingest_actions(spark, landing, table, quarantine, ckpt)
    assert out.count() == 2


def test_stream_ingest_parses_each_new_row_once(spark, tmp_path, monkeypatch):
    landing, table, quarantine, ckpt = (os.path.join(str(tmp_path), p) for p in ("landing", "t", "q", "ckpt"))
    parsed = spark.sparkContext.accumulator(0)

    def counted(value):
        parsed.add(1)
        return value

    normalize = jobs.normalize
    monkeypatch.setattr(jobs, "normalize", lambda rows: normalize(rows).withColumn("enter_from", F.udf(counted, "string")("enter_from")))
    add_file(spark, landing, [action(1, minutes(1), minutes(2)), action(2, minutes(1), minutes(2), "??")])
    add_file(spark, landing, [action(1, minutes(1), minutes(90)), action(2, minutes(1), minutes(90)), action(3, minutes(5), minutes(91)), action(4, minutes(5), minutes(91), "??")])
    out = jobs.stream_ingest_actions(spark, landing, table, quarantine, ckpt)
    assert sorted(r.action_id for r in out.collect()) == [1, 3]
    assert parsed.value == 2


def test_stream_sessions_close_after_gap(spark, tmp_path):
    landing, sink, ckpt = (os.path.join(str(tmp_path), p) for p in ("landing", "sink", "ckpt"))
    add_file(spark, landing, [
        action(1, minutes(0), minutes(0)), action(2, minutes(30), minutes(30)),
        action(3, minutes(60) + dt.timedelta(microseconds=1), minutes(61)),
        action(4, minutes(600), minutes(600), uid=2),
    ])
    out = jobs.stream_sessions(spark, landing, sink, ckpt)
    got = sorted((r.uid, r.session_start, r.events) for r in out.collect())
    assert got == [(1, minutes(0), 2), (1, minutes(60) + dt.timedelta(microseconds=1), 1)]


def test_a_client_clock_ahead_drops_no_plays_of_others(spark, tmp_path):
    landing = os.path.join(str(tmp_path), "landing")
    add_file(spark, landing, [action(1, minutes(1), minutes(1)), action(2, minutes(500), minutes(2), uid=2)])
    add_file(spark, landing, [action(3, minutes(3), minutes(12)), action(4, minutes(4), minutes(12), uid=3)])
    add_file(spark, landing, [action(5, minutes(5), minutes(13)), action(2, minutes(500), minutes(400), uid=2)])
    add_file(spark, landing, [action(6, minutes(900), minutes(900))])

    def run(job, **options):
        sink, ckpt = (os.path.join(str(tmp_path), f"{job.__name__}-{p}") for p in ("sink", "ckpt"))
        return job(spark, landing, sink, ckpt, **options).collect()

    counts = {(r.window_start, r.events) for r in run(jobs.stream_window_counts)}
    assert counts == {(minutes(0), 4), (minutes(500), 1)}
    trending = {(r.window_start, r.plays) for r in run(jobs.stream_trending_videos)}
    assert trending == {(minutes(10 * k), 4) for k in range(-5, 1)} | {(minutes(10 * k), 1) for k in range(45, 51)}
    alerts = {(r.window_start, r.plays, r.first_alert) for r in run(jobs.stream_hot_video_alert, min_plays=4)}
    assert alerts == {(minutes(0), 4, True)}
    sessions = {(r.uid, r.session_start, r.events) for r in run(jobs.stream_sessions)}
    assert sessions == {(1, minutes(1), 3), (2, minutes(500), 1), (3, minutes(4), 1)}


def test_the_first_copy_decides(spark, tmp_path):
    landing, sink, table, quarantine = (os.path.join(str(tmp_path), p) for p in ("landing", "sink", "table", "quarantine"))

    def run():
        counts = jobs.stream_window_counts(spark, landing, sink, os.path.join(str(tmp_path), "ckpt-counts"))
        stored = jobs.stream_ingest_actions(spark, landing, table, quarantine, os.path.join(str(tmp_path), "ckpt-ingest"))
        return {(r.window_start, r.action): r.events for r in counts.collect()}, sorted((r.action_id, r.action) for r in stored.collect())

    add_file(spark, landing, [
        action(1, minutes(0), minutes(70)), action(1, minutes(69), minutes(75)),  # late at first, dated anew when sent again
        action(2, minutes(71), minutes(71), "dance"), action(3, minutes(72), minutes(72)), action(4, minutes(74), minutes(74)),
    ])
    run()
    add_file(spark, landing, [
        action(1, minutes(76), minutes(80)), action(2, minutes(71), minutes(81)), action(3, minutes(90), minutes(90), "like"),
        action(5, minutes(900), minutes(900)),
    ])
    for _ in range(2):
        counts, stored = run()
        assert counts == {(minutes(70), "play"): 2}
        assert stored == [(1, "play"), (3, "play"), (4, "play"), (5, "play")]


def test_trending_hours_continue_after_a_restart_with_one_state_row_per_play_count(spark, tmp_path):
    landing, sink, ckpt = (os.path.join(str(tmp_path), p) for p in ("landing", "sink", "ckpt"))
    run = lambda: sorted((r.window_start, r.rank, r.aweme_id, r.plays) for r in jobs.stream_trending_videos(spark, landing, sink, ckpt).collect())
    add_file(spark, landing, [action(1, minutes(5), minutes(5)), action(2, minutes(25), minutes(25), video=8), action(3, minutes(62), minutes(62))])
    early = [(minutes(10 * k), 1, 7, 1) for k in range(-5, -1)] + [(minutes(10 * k), 2, 8, 1) for k in range(-3, -1)]
    assert run() == sorted(early)  # closed until minute 42
    add_file(spark, landing, [action(4, minutes(66), minutes(66), video=8), action(5, minutes(400), minutes(400))])
    want = [(minutes(10 * k), 1, 7, 1) for k in range(-5, 1)] + [(minutes(10 * k), 2, 8, 1) for k in range(-3, 1)]
    want += [(minutes(10), 1, 8, 2), (minutes(10), 2, 7, 1), (minutes(20), 1, 8, 2), (minutes(20), 2, 7, 1)]
    want += [(minutes(10 * k), rank, video, 1) for k in range(3, 7) for rank, video in ((1, 7), (2, 8))]
    assert run() == run() == sorted(want)
    assert spark.read.format("statestore").load(os.path.join(ckpt, "progress")).count() == 1  # the play at minute 400
