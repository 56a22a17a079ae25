"""Trailing-window operators that stay safe when one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_over_trailing_days(active: DataFrame, key: str, date: str, windows: dict[str, int]) -> DataFrame:
    """Distinct keys active over trailing calendar windows, for every date of the span.

    ``active`` holds distinct (key, date) rows. For each name -> w in ``windows``
    the result has the number of distinct keys active on that date or the
    w - 1 dates before it, for every date from the first to the last.

    A key counts on date t for window w when one of its dates d has
    t - w < d <= t. Its dates d1 < d2 < ... cover the disjoint stretches
    [max(di, d(i-1) + w), di + w - 1]; each stretch adds +1 at its start and -1
    after its end, and a running sum over dates gives the counts. A key holds at
    most one row per calendar date, so the per-key window is small; the running
    sum is over dates, not rows.
    """
    day = F.unix_date(F.col(date))
    per_key = Window.partitionBy(key).orderBy(day)
    base = active.select(key, day.alias("_d"), F.lag(day).over(per_key).alias("_prev"))
    bounds = base.agg(F.min("_d").alias("lo"), F.max("_d").alias("hi"))
    marks = []
    for name, w in windows.items():
        start = F.when(F.col("_prev").isNull(), F.col("_d")).otherwise(F.greatest(F.col("_d"), F.col("_prev") + w))
        marks.append(base.select(F.lit(name).alias("_w"), start.alias("_t"), F.lit(1).alias("_m")))
        marks.append(base.select(F.lit(name).alias("_w"), (F.col("_d") + w).alias("_t"), F.lit(-1).alias("_m")))
    all_marks = marks[0]
    for m in marks[1:]:
        all_marks = all_marks.unionByName(m)
    per_day = all_marks.groupBy("_t").pivot("_w", list(windows)).agg(F.sum("_m"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("_t"))
    running = Window.orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    joined = days.join(per_day, "_t", "left")
    return joined.select(
        F.date_from_unix_date("_t").alias(date),
        *[F.coalesce(F.sum(F.coalesce(F.col(n), F.lit(0))).over(running), F.lit(0)).cast("bigint").alias(n) for n in windows],
    )


def max_events_in_span(df: DataFrame, key: str, ts: str, seconds: int) -> DataFrame:
    """Per key, the greatest number of rows with ``ts`` in [t, t + seconds) over all t.

    Rows are cut into buckets of ``seconds``; each row is also copied into the
    bucket before its own. A span starting at a row of bucket b ends inside
    bucket b + 1, so counting, within (key, b), the rows in [t, t + span) from
    the row's own time finds every span. Work is split by (key, bucket), so a
    key with very many rows is spread over many tasks.
    """
    span_us = seconds * 1_000_000
    us = F.unix_micros(F.col(ts))
    rows = df.select(key, us.alias("_us"), F.floor(us / span_us).alias("_b"))
    own = rows.select(key, "_us", "_b", F.lit(True).alias("_own"))
    shifted = rows.select(key, "_us", (F.col("_b") - 1).alias("_b"), F.lit(False).alias("_own"))
    w = Window.partitionBy(key, "_b").orderBy("_us").rangeBetween(0, span_us - 1)
    counted = own.unionByName(shifted).withColumn("_n", F.count(F.lit(1)).over(w))
    return counted.filter("_own").groupBy(key).agg(F.max("_n").cast("bigint").alias("max_events"))
