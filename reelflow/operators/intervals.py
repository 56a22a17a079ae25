"""Operators on time spans and on the order of events in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators.sequence import HOUR_US


def peak_overlap(spans: DataFrame, key: str, start: str, end: str, bucket_us: int = HOUR_US) -> DataFrame:
    """Per ``key``, the greatest number of spans covering one instant (``peak``) and the earliest such instant (``peak_at``).

    A span covers the time from ``start`` up to, but without, ``end``. Spans that are
    empty or have no start or end cover nothing; keys with only such spans are left
    out. The starts and ends are added up in order of time. Each key's time is cut
    into buckets that are summed apart and then joined by one total per bucket, so a
    key with very many spans is spread over many tasks.
    """
    marks = F.explode(F.array(
        F.struct(F.unix_micros(start).alias("us"), F.lit(1).alias("change")),
        F.struct(F.unix_micros(end).alias("us"), F.lit(-1).alias("change")),
    ))
    changes = spans.filter(F.col(end) > F.col(start)).select(key, marks.alias("m")).groupBy(key, F.col("m.us").alias("_us")).agg(F.sum("m.change").alias("_change"))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("_us").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("_bucket", F.floor(F.col("_us") / bucket_us)).withColumn("_open", F.sum("_change").over(in_bucket))
    buckets = running.groupBy(key, "_bucket").agg(F.sum("_change").alias("_total"), F.max(F.struct("_open", (-F.col("_us")).alias("minus_us"))).alias("_best"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.sum("_total").over(earlier), F.lit(0))
    peaks = buckets.select(key, F.struct((F.col("_best._open") + open_before).alias("n"), "_best.minus_us").alias("_peak"))
    best = peaks.groupBy(key).agg(F.max("_peak").alias("_peak"))
    return best.select(key, F.col("_peak.n").alias("peak"), F.timestamp_micros(-F.col("_peak.minus_us")).alias("peak_at"))


def latest_before(rows: DataFrame, events: DataFrame, keys: list[str], ts: str, values: list[str]) -> DataFrame:
    """``rows`` with the ``values`` of the last event of the same ``keys`` at or before the row's ``ts``.

    Rows without such an event get nulls. Of events at one instant, the one with the
    greatest values counts. A key's rows and events are ordered in one task, so the
    keys should be as narrow as a person in a room or on a video.
    """
    asked = rows.select(*keys, ts, F.struct(*rows.columns).alias("_row"))
    known = events.select(*keys, ts, F.struct(*values).alias("_event"))
    so_far = Window.partitionBy(*keys).orderBy(F.col(ts), F.col("_row").isNotNull(), F.col("_event")).rowsBetween(Window.unboundedPreceding, 0)
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("_last", F.last("_event", ignorenulls=True).over(so_far))
    return both.filter(F.col("_row").isNotNull()).select("_row.*", *[F.col(f"_last.{v}").alias(v) for v in values])
