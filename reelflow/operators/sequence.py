"""Per-key sequence operators (previous row, sessions) that tolerate hot keys.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one
task; a bot account or a hugely popular creator would then hold a large share
of the data in one task. These operators split each key's rows into time
buckets, work within (key, bucket), and carry the one row each bucket needs
from earlier buckets through a small per-(key, bucket) summary. The summary has
one row per (key, bucket), so its per-key window is bounded by the number of
buckets, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def _bucket(ts: str, bucket_us: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_us))


def with_previous(df: DataFrame, key: str, ts: str, tie: str, values: list[str], bucket_us: int = DAY_US,
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each value column: its value on the key's previous row in (ts, tie) order.

    Also adds ``has_prev`` (false on each key's first row). Rows of a key are
    ordered by ``ts`` and then ``tie``, which must make them unique.
    """
    rows = df.withColumn("_b", _bucket(ts, bucket_us))
    w = Window.partitionBy(key, "_b").orderBy(ts, tie)
    rows = rows.withColumn("_rn", F.row_number().over(w))
    for v in values:
        rows = rows.withColumn(f"_lag_{v}", F.lag(v).over(w))
    fields = [F.col(ts).alias("_o1"), F.col(tie).alias("_o2"), *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]]
    last = rows.groupBy(key, "_b").agg(F.max(F.struct(*fields)).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_b")
    carry = last.select(key, "_b", F.lag("_last").over(wb).alias("_carry"))
    joined = rows.join(carry, [key, "_b"])
    first_in_bucket = F.col("_rn") == 1
    out = joined
    for i, v in enumerate(values):
        out = out.withColumn(prefix + v, F.when(first_in_bucket, F.col(f"_carry._v{i}")).otherwise(F.col(f"_lag_{v}")))
    out = out.withColumn("has_prev", ~first_in_bucket | F.col("_carry").isNotNull())
    return out.drop("_b", "_rn", "_carry", *[f"_lag_{v}" for v in values])


def sessionize(df: DataFrame, key: str, ts: str, tie: str, gap_seconds: int, bucket_us: int = HOUR_US) -> DataFrame:
    """Tag each row with ``session_start`` and ``is_start``.

    Per key in (ts, tie) order, a session starts at the first row and at every
    row whose ``ts`` is more than ``gap_seconds`` after the previous row's ``ts``
    (a gap of exactly ``gap_seconds`` stays in the session). ``session_start``
    is the ``ts`` of the row that started the row's session.
    """
    gap_us = gap_seconds * 1_000_000
    prev = with_previous(df, key, ts, tie, [ts], bucket_us, prefix="_prev_")
    is_start = ~F.col("has_prev") | ((F.unix_micros(ts) - F.unix_micros(f"_prev_{ts}")) > F.lit(gap_us))
    rows = prev.withColumn("is_start", is_start).withColumn("_b", _bucket(ts, bucket_us)).drop("has_prev", f"_prev_{ts}")
    start_ts = F.when(F.col("is_start"), F.col(ts))
    w = Window.partitionBy(key, "_b").orderBy(ts, tie).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_in_bucket", F.max(start_ts).over(w))
    per_bucket = rows.groupBy(key, "_b").agg(F.max(start_ts).alias("_bucket_start"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, "_b", F.max("_bucket_start").over(before).alias("_carry_start"))
    return (
        rows.join(carry, [key, "_b"])
        .withColumn("session_start", F.coalesce("_in_bucket", "_carry_start"))
        .drop("_b", "_in_bucket", "_carry_start")
    )
