"""Hand-built cases for the operators and the jobs' edge rules.

All rows here are made up for the tests.
"""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.functions.text import hashtags, ip_region, nfkc, parse_count, squash_space
from reelflow.functions.time import local_date
from reelflow.operators.sequence import sessionize, with_previous
from reelflow.operators.topn import rank_all, top_n
from reelflow.plans import follows
from reelflow.plans.approx import stratified_sample
from reelflow.sources.schemas import SCHEMAS

T0 = dt.datetime(2025, 5, 1, 0, 0, 0)


def write_table(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def test_session_gap_equal_to_timeout_stays_in_session(spark):
    rows = [(1, 1, T0), (1, 2, T0 + dt.timedelta(minutes=30)), (1, 3, T0 + dt.timedelta(hours=1, microseconds=1))]
    df = spark.createDataFrame(rows, "uid bigint, action_id bigint, ts timestamp")
    out = sessionize(df, "uid", "ts", "action_id", 1800).groupBy("session_start").count().orderBy("session_start").collect()
    assert [r["count"] for r in out] == [2, 1]


def test_session_spans_many_buckets(spark):
    # One event every 20 minutes for a day: one session crossing every hourly bucket.
    rows = [(7, i, T0 + dt.timedelta(minutes=20 * i)) for i in range(72)]
    df = spark.createDataFrame(rows, "uid bigint, action_id bigint, ts timestamp")
    out = sessionize(df, "uid", "ts", "action_id", 1800)
    assert out.select("session_start").distinct().count() == 1


def test_previous_row_across_buckets(spark):
    rows = [(1, 1, T0, 10), (1, 2, T0 + dt.timedelta(days=3), 20), (1, 3, T0 + dt.timedelta(days=3, hours=1), 30)]
    df = spark.createDataFrame(rows, "k bigint, id bigint, ts timestamp, v int")
    got = {r.id: (r.prev_v, r.has_prev) for r in with_previous(df, "k", "ts", "id", ["v"]).collect()}
    assert got == {1: (None, False), 2: (10, True), 3: (20, True)}


def test_top_n_ties_go_to_smaller_key(spark):
    df = spark.createDataFrame([("d", 1, 5), ("d", 2, 5), ("d", 3, 9)], "g string, k int, m int")
    out = top_n(df, "g", [F.col("m").desc(), F.col("k").asc()], 2).orderBy("rank").collect()
    assert [r.k for r in out] == [3, 1]


def test_rank_all_is_consecutive(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("v"))
    ranks = sorted(r["rank"] for r in rank_all(df, [F.col("v").asc()]).collect())
    assert ranks == list(range(1, 501))


def test_parse_count_forms(spark):
    texts = ["8321", "8,321", "1.2万", "1.2w", "1.2W", "3.4亿", "-", None, "８，３２１", " 15 ", "1,23", "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(parse_count("t").alias("n")).collect()]
    assert got == [8321, 8321, 12000, 12000, 12000, 340000000, None, None, 8321, 15, None, None]


def test_hashtags_normalised_and_ordered(spark):
    df = spark.createDataFrame([("去玩 #Vlog #vlog#旅行 ＃美食 @友人",)], "c string")
    got = df.select(hashtags(nfkc("c")).alias("h")).first().h
    assert got == ["vlog", "旅行", "美食"]


def test_text_and_region_cleaning(spark):
    df = spark.createDataFrame([("  ｈｅｌｌｏ \n  world ", "IP属地：广东"), ("x", "IP属地:四川 "), ("y", "未知"), ("z", None)],
                               "t string, ip string")
    got = [(r.t, r.r) for r in df.select(squash_space(nfkc("t")).alias("t"), ip_region("ip").alias("r")).collect()]
    assert got == [("hello world", "广东"), ("x", "四川"), ("y", "未知"), ("z", None)]


def test_local_day_boundary(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 5, 1, 15, 59, 59),), (dt.datetime(2025, 5, 1, 16, 0, 0),)], "ts timestamp")
    days = [r.d for r in df.select(local_date("ts", "Asia/Shanghai").alias("d")).collect()]
    assert days == [dt.date(2025, 5, 1), dt.date(2025, 5, 2)]


def test_follow_edges_since_and_refollow(spark, tmp_path):
    t = lambda m: T0 + dt.timedelta(minutes=m)
    rows = [
        (1, 10, 20, "follow", t(0), None), (2, 10, 20, " Follow ", t(1), None), (3, 10, 20, "unfollow", t(2), None),
        (4, 10, 20, "follow", t(3), None), (5, 10, 20, "follow", t(4), None),
        (6, 20, 10, "follow", t(5), None), (7, 30, 30, "follow", t(6), None), (8, 40, 20, "unfollow", t(7), None),
        (9, 40, 20, "poke", t(8), None),
    ]
    root = str(tmp_path)
    write_table(spark, root, "follows", rows)
    edges = {(r.follower_uid, r.followee_uid): r.since for r in follows.current_follow_graph(spark, root).collect()}
    assert edges == {(10, 20): t(3), (20, 10): t(5)}
    mutual = follows.mutual_follows(spark, root).collect()
    assert [(r.uid_a, r.uid_b, r.since) for r in mutual] == [(10, 20, t(5))]
    growth = {r.followee_uid: (r.gained, r.lost, r.followers) for r in follows.creator_follower_growth(spark, root).collect()}
    assert growth == {20: (2, 1, 1), 10: (1, 0, 1)}


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 4), (4, 6)]
    nodes = spark.createDataFrame([(i,) for i in range(1, 8)], "uid bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.uid: r.rank for r in follows.pagerank(nodes, e, tol=1e-14).collect()}
    n = 7
    out = np.zeros(n + 1)
    for a, _ in edges:
        out[a] += 1
    r = np.full(n + 1, 1.0 / n)
    r[0] = 0
    for _ in range(2000):
        new = np.full(n + 1, 0.15 / n)
        new[0] = 0
        new[1:] += 0.85 * sum(r[i] for i in range(1, n + 1) if out[i] == 0) / n
        for a, b in edges:
            new[b] += 0.85 * r[a] / out[a]
        r = new
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-12)
    for u in range(1, n + 1):
        assert math.isclose(got[u], r[u], abs_tol=1e-10)


def test_connected_components(spark):
    links = spark.createDataFrame([(5, 3), (3, 9), (9, 12), (20, 21), (40, 41), (41, 40)], "a bigint, b bigint")
    got = {r.id: r.component for r in follows.connected_components(links).collect()}
    assert got == {3: 3, 5: 3, 9: 3, 12: 3, 20: 20, 21: 20, 40: 40, 41: 40}


def test_stratified_sample_bounds_and_reproducible(spark):
    df = spark.range(0, 30_000).select(
        F.col("id").alias("key"), (F.col("id") % 3).alias("s"), F.when(F.col("id") < 20, F.lit(1)).otherwise(F.lit(0)).alias("tiny")
    ).withColumn("s", F.when(F.col("tiny") == 1, F.lit(99)).otherwise(F.col("s")))
    a = stratified_sample(df, ["s"], "key", 0.01, 7)
    b = stratified_sample(df, ["s"], "key", 0.01, 7)
    sizes = {r.s: r["count"] for r in df.groupBy("s").count().collect()}
    taken = {r.s: r["count"] for r in a.groupBy("s").count().collect()}
    for s, n in sizes.items():
        assert taken[s] >= 1 and abs(taken[s] - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1
    assert sorted(r.key for r in a.collect()) == sorted(r.key for r in b.collect())
    w = {(r.s, r.weight) for r in a.select("s", "weight").distinct().collect()}
    assert {s: wt for s, wt in w} == {s: sizes[s] / taken[s] for s in sizes}
