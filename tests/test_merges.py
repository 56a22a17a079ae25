"""Stored tables kept up to date by merges equal a full rebuild, in whatever order the batches come."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from reelflow.plans import actions, incremental, videos
from reelflow.sources.schemas import SCHEMAS
from reelflow.sources.tables import read_table


def _rows(df):
    cols = sorted(df.columns)
    return sorted(map(repr, df.select(cols).collect()))


def _shuffled_batches(df, key, n=3):
    """``df`` in ``n`` parts that each hold crawls of all times, the first one twice."""
    parts = [df.filter(F.pmod(F.xxhash64(key, "crawled_at"), F.lit(n)) == i) for i in range(n)]
    return [parts[-1], parts[0], parts[-1], *parts[1:-1]]


@pytest.fixture(params=["sf0001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_video_table_by_merges(spark, tables, tmp_path):
    raw = read_table(spark, tables, "video_snapshots")
    for batch in _shuffled_batches(raw, "aweme_id"):
        merged = videos.merge_video_stats(spark, str(tmp_path / "videos"), batch)
    assert _rows(merged) == _rows(videos.current_videos(raw))


def test_late_crawl_fills_a_hidden_count(spark, tmp_path):
    def crawl(hour, plays):
        at = dt.datetime(2025, 6, 1, hour)
        row = dict.fromkeys(SCHEMAS["video_snapshots"].names) | {"aweme_id": 1, "crawled_at": at, "play_count": plays}
        return spark.createDataFrame([row], SCHEMAS["video_snapshots"])

    for hour, plays in ((1, 10), (5, None), (3, 20)):
        merged = videos.merge_video_stats(spark, str(tmp_path / "videos"), crawl(hour, plays))
    row = merged.first()
    assert (row.play_count, row.crawls, row.last_crawled_at.hour) == (20, 3, 5)


def _plays(spark, *rows):
    """Plays (action_id, ts, received_at, ext) of one video by one user."""
    schema = SCHEMAS["actions"]
    full = [dict.fromkeys(schema.names) | {"action_id": i, "uid": 1, "aweme_id": 1, "action": "play", "ts": ts,
                                           "received_at": at, "ext": ext} for i, ts, at, ext in rows]
    return spark.createDataFrame(full, schema)


def test_resend_dated_to_another_day_counts_once(spark, tmp_path):
    state = str(tmp_path / "state")
    for batch, day in enumerate((1, 3)):
        at = dt.datetime(2025, 6, day, 12)
        incremental.apply_batch(spark, state, batch, _plays(spark, (7, at, at, None)))
    rows = incremental.stored_metrics(spark, state).filter("plays > 0").collect()
    assert [(r.event_date.day, r.plays) for r in rows] == [(1, 1)]


def test_a_rejected_first_copy_still_decides_and_other_days_stay(spark, tmp_path):
    state, noon = str(tmp_path / "state"), dt.datetime(2025, 6, 1, 12)
    unknown = _plays(spark, (7, noon, noon, None)).withColumn("action", F.lit("dance"))
    incremental.apply_batch(spark, state, 0, unknown.unionByName(_plays(spark, (8, noon, noon, None))))
    before = incremental.stored_metrics(spark, state).inputFiles()
    later = noon + dt.timedelta(days=2)
    incremental.apply_batch(spark, state, 1, _plays(spark, (7, noon, later, None), (9, later, later, None)))
    found = incremental.stored_metrics(spark, state)
    assert sorted((r.event_date.day, r.plays, r.viewers) for r in found.collect()) == [(1, 1, 1), (3, 1, 1)]
    assert set(before) < set(found.inputFiles())


def test_metrics_parse_no_ext_and_keep_few_columns(spark, tmp_path, monkeypatch):
    state, noon, kept = str(tmp_path / "state"), dt.datetime(2025, 6, 1, 12), []
    persist = DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: kept.append(df) or persist(df, *level))
    for batch in range(2):
        rows = _plays(spark, (7, noon, noon, "{}"), (8 + batch, noon, noon, None))
        incremental.apply_batch(spark, state, batch, rows)
    assert [(r.plays, r.viewers) for r in incremental.stored_metrics(spark, state).collect()] == [(3, 1)]
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in kept]
    assert len(plans) == 4 and not any("parse_json" in plan for plan in plans)


def test_ext_is_valid_only_as_one_whole_object(spark):
    at = dt.datetime(2025, 6, 1)
    texts = {
        '{"enter_from":"a","pos":3}': (True, "a", 3), " {} ": (True, None, None), '{"a":1,"a":2}': (True, None, None),
        '{"enter_from":"a"} x': (False, None, None), '{"pos":3}}': (False, None, None), '{"pos":3}]': (False, None, None),
        '{"pos":3},{"pos":4}': (False, None, None), "[1]": (False, None, None), "null": (False, None, None), "": (False, None, None),
        None: (False, None, None),
    }
    raw = _plays(spark, *[(i, at, at, text) for i, text in enumerate(texts)])
    got = {r.action_id: (r.ext_valid, r.enter_from, r.pos) for r in actions.clean_actions(raw).collect()}
    assert got == dict(enumerate(texts.values()))


def test_stored_clean_actions_are_read(spark, sf0001, tmp_path):
    root = str(tmp_path)
    read_table(spark, sf0001, "actions").write.parquet(f"{root}/actions.parquet")
    want = _rows(actions.ingest_actions(spark, root))
    actions.store_clean_actions(spark, root)
    stored = actions.load_clean_actions(spark, root)
    assert "clean_actions" in stored.inputFiles()[0]
    assert _rows(stored) == want
