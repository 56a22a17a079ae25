"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "actions", "video_snapshots", "comments", "comment_labels", "accounts",
    "profile_snapshots", "follows", "live_gifts", "live_views", "provinces",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return v.item()
    return v


def _same(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def sql_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same(df, con, sql, key, rel=1e-9, abs_=1e-9, columns=None):
    """Every row of ``df`` equals the SQL row with the same key, and no row is missing."""
    cols, got = spark_rows(df)
    if columns is not None:
        assert cols == list(columns), f"columns {cols} != {list(columns)}"
    want = sql_rows(con, sql, cols)
    ki = [cols.index(k) for k in key]
    g = {tuple(r[i] for i in ki): r for r in got}
    w = {tuple(r[i] for i in ki): r for r in want}
    assert len(g) == len(got), "duplicate keys in Spark result"
    assert len(w) == len(want), "duplicate keys in SQL result"
    missing = set(w) - set(g)
    extra = set(g) - set(w)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]} ({len(missing)}/{len(extra)})"
    bad = []
    for k, row in g.items():
        other = w[k]
        for c, a, b in zip(cols, row, other):
            if not _same(a, b, rel, abs_):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
    return len(got)


def _bag_value(v):
    v = _norm(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_bag_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_bag_value(x) for x in v)
    if type(v).__name__ == "Decimal":
        return float(f"{float(v):.9g}")
    return v


def _close(a, b, rel=1e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not _close(x, y, rel):
                return False
        elif x != y:
            return False
    return True


def _pair_close(extra, lost):
    """Drop pairs of leftover rows that differ only in float rounding."""
    extra, lost = list(extra.elements()), list(lost.elements())
    unmatched = []
    for row in extra:
        for i, other in enumerate(lost):
            if _close(row, other):
                del lost[i]
                break
        else:
            unmatched.append(row)
    return unmatched, lost


def assert_same_rows(df, con, sql):
    """``df`` and the SQL result hold the same rows, as a multiset, over ``df``'s columns."""
    from collections import Counter

    cols = df.columns
    got = Counter(tuple(_bag_value(r[c]) for c in cols) for r in df.collect())
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    want = Counter(tuple(_bag_value(r[i]) for i in idx) for r in rel.fetchall())
    extra, lost = _pair_close(got - want, want - got)
    assert not extra and not lost, (
        f"{sum(got.values())} rows vs {sum(want.values())}; extra {extra[:3]}; missing {lost[:3]}"
    )
    return sum(got.values())
