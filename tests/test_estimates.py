"""Jobs without a fixed result, checked against brute-force computations at sf0.01."""

import datetime as dt
import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelflow.plans import approx, follows
from reelflow.plans.actions import CLEAN_ACTIONS_SQL
from tests.compare import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_approx_distinct_viewers_within_error(spark, sf001, con):
    got = {(r.aweme_id, r.event_date): r.viewers_est for r in approx.approx_distinct_viewers(spark, sf001).collect()}
    sql = "WITH " + CLEAN_ACTIONS_SQL + """ SELECT aweme_id, event_date,
           count(DISTINCT CASE WHEN action = 'play' THEN uid END) FROM clean GROUP BY 1, 2"""
    want = {(a, d): v for a, d, v in con.sql(sql).fetchall()}
    assert set(got) == set(want)
    assert all(abs(got[k] - v) <= max(2, 0.05 * v) for k, v in want.items())


def test_approx_quantiles_rank_error(spark, sf001, con):
    sql = "WITH " + CLEAN_ACTIONS_SQL + " SELECT aweme_id, watch_ms FROM clean WHERE action = 'play' AND watch_ms IS NOT NULL"
    vals = defaultdict(list)
    for a, w in con.sql(sql).fetchall():
        vals[a].append(w)
    rows = approx.approx_watch_quantiles(spark, sf001).collect()
    assert len(rows) == len(vals)
    for r in rows:
        v = vals[r.aweme_id]
        n = len(v)
        assert r.plays == n
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in v
            assert sum(y <= x for y in v) >= math.floor((q - 0.01) * n)
            assert sum(y >= x for y in v) >= math.floor((1 - q - 0.01) * n)


def test_graph_jobs_match_brute_force(spark, sf001, con):
    edges = con.sql("WITH " + follows.FOLLOW_EDGES_SQL + " SELECT follower_uid, followee_uid FROM edges").fetchall()
    accounts = [r[0] for r in con.sql("SELECT uid FROM accounts").fetchall()]
    nodes = sorted(set(accounts) | {a for a, _ in edges} | {b for _, b in edges})
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for a, b in edges:
            new[idx[b]] += 0.85 * r[idx[a]] / out[idx[a]]
        r = new
    got = {row.uid: row.rank for row in follows.influence_rank(spark, sf001).collect()}
    assert max(abs(got[u] - r[idx[u]]) for u in nodes) < 1e-9

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    root = {u: find(u) for u in parent}
    size = Counter(root.values())
    for row in follows.follow_communities(spark, sf001).collect():
        assert row.component_id == min(u for u in root if root[u] == root[row.uid])
        assert row.component_size == size[root[row.uid]]
