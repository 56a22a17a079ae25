"""Streaming count of the viewers online in each live room, minute by minute.

A viewer is online from an enter until the next event in the room, or for twelve
hours if the leave got lost. The counts therefore depend on each viewer's last
event, which may lie many micro-batches back. Every micro-batch reads what the one
before left open, counts the minutes that are now complete, and leaves open what
later minutes need: the last enters younger than twelve hours and the events of
minutes still incomplete. That state is a small table, and all steps are joins,
windows and groups, also for a room that holds much of the audience.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.plans.live import is_known
from reelflow.sources.tables import read_stream
from reelflow.streaming.jobs import _batch_folder, run_batches_until_caught_up

MINUTE_US = 60_000_000
#: Minutes for which events may be delayed, and for which an enter without a leave counts.
DELAY_MIN, ONLINE_MIN = 5, 12 * 60

_OPEN = "event_id bigint, room_id bigint, uid bigint, us bigint, op string"
_COUNTS = "room_id bigint, minute_start timestamp, enters bigint, online bigint"


def _minute(us):
    return F.floor(us / MINUTE_US)


def count_minutes(events: DataFrame, done: int, until: int, online_min: int = ONLINE_MIN) -> tuple[DataFrame, DataFrame]:
    """Counts of the minutes from ``done`` to before ``until``, and the events that later minutes need.

    ``events`` has each event once: those from minute ``done`` on, and before it
    only the enters that were still open then. Minutes are counted from 1970.
    """
    ready = events.filter(F.col("us") < until * MINUTE_US)
    in_room = Window.partitionBy("room_id", "uid").orderBy("us", "event_id")
    ready = ready.withColumn("next", F.lead("us").over(in_room)).withColumn("expires", _minute(F.col("us") + online_min * MINUTE_US))
    enters = ready.filter("op = 'enter'")
    first, last = F.greatest(_minute(F.col("us")), F.lit(done)), F.least(_minute(F.col("next")), "expires")
    marks = F.explode(F.array(F.struct(first.alias("minute"), F.lit(1).alias("change")), F.struct(last.alias("minute"), F.lit(-1).alias("change"))))
    online = enters.filter(last > first).select("room_id", marks.alias("m")).select("room_id", "m.*").filter(F.col("minute") < until)
    happened = ready.filter(F.col("us") >= done * MINUTE_US).select(
        "room_id", _minute(F.col("us")).alias("minute"), F.lit(1).alias("events"), (F.col("op") == "enter").cast("int").alias("enters")
    )
    minutes = online.unionByName(happened, allowMissingColumns=True).groupBy("room_id", "minute").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("change", "events", "enters")]
    )
    so_far = Window.partitionBy("room_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    counts = minutes.withColumn("online", F.sum("change").over(so_far)).filter("events > 0").select(
        "room_id", F.timestamp_micros(F.col("minute") * MINUTE_US).alias("minute_start"), "enters", "online"
    )
    waiting = enters.filter(F.col("next").isNull() & (F.col("expires") > until)).select(*events.columns)
    return counts, waiting.unionByName(events.filter(F.col("us") >= until * MINUTE_US))


def stream_live_online(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Enters and viewers online per room and minute with events, from the landing folder of live-room events.

    A minute is written once, when events ``DELAY_MIN`` minutes younger than its end
    have arrived; older events that come later are left out, and so are copies of
    events already counted. A micro-batch that is run again after a failure reads
    the same open events and replaces its own output.
    """
    slots = [os.path.join(checkpoint, "open", slot) for slot in ("even", "odd")]

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        events = batch.select("event_id", "room_id", "uid", F.unix_micros("ts").alias("us"), F.lower(F.trim("op")).alias("op"))
        newest = events.agg(F.max("us")).first()[0]
        until, done, before = (newest or 0) // MINUTE_US - DELAY_MIN, None, None
        if batch_id:
            before = spark.read.schema(_OPEN).parquet(slots[(batch_id - 1) % 2])
            done = before.filter("event_id is null").first().us // MINUTE_US
            before = before.filter("event_id is not null")
        else:
            oldest = events.agg(F.min("us")).first()[0]
            done = (oldest or 0) // MINUTE_US
        until = max(until, done)
        fresh = events.filter(is_known() & F.col("uid").isNotNull() & F.col("event_id").isNotNull() & (F.col("us") >= done * MINUTE_US))
        whole = (fresh if before is None else before.unionByName(fresh)).dropDuplicates(["event_id"]).persist()
        counts, still_open = count_minutes(whole, done, until)
        counts.write.mode("overwrite").parquet(_batch_folder(sink, batch_id))
        # One more row says up to which minute the counts are written.
        mark = spark.createDataFrame([(None, None, None, until * MINUTE_US, None)], _OPEN)
        still_open.unionByName(mark).write.mode("overwrite").parquet(slots[batch_id % 2])
        whole.unpersist()

    events = read_stream(spark, landing, "live_views", max_files_per_trigger=files_per_trigger)
    run_batches_until_caught_up(events, count_batch, os.path.join(checkpoint, "progress"))
    return spark.read.schema(_COUNTS).parquet(sink).select("room_id", "minute_start", "enters", "online")
