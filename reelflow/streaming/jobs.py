"""Structured Streaming jobs over landing folders of the interaction log and gift orders.

Each job reads a folder of files as a stream with the table's declared schema,
keeps its progress in a checkpoint folder and writes its sink so that a stop
and restart neither loses nor doubles output:

* windowed counts use event-time watermarks and append mode, so each window is
  emitted once, when it can no longer change, and its state is then dropped;
* of an action that was sent more than once, the copy that arrived first decides
  in every respect: a first stream keeps these copies in a table, and the jobs on
  the interaction log read that table as their stream;
* lateness is a rule on each row (arrival minus event time), so which rows count
  does not depend on how files are cut into micro-batches; the watermark follows
  the arrival time, which no client clock can move, and its delay is longer than
  the allowed lateness by a margin for files out of order, so it only bounds state;
* duplicate gift orders are removed with ``dropDuplicatesWithinWatermark``, whose
  state expires with the watermark;
* ``foreachBatch`` sinks write each micro-batch to its own folder keyed by the
  batch id with overwrite, so a batch replayed after a failure replaces its own
  earlier output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelflow.functions.time import seconds_between
from reelflow.operators.topn import top_n
from reelflow.plans.actions import ACTION_TYPES, CLEAN_COLUMNS, first_copies, normalize
from reelflow.plans.gifts import ORDER_FIELDS, _checked
from reelflow.session import path_exists
from reelflow.sources.tables import read_stream


#: Metadata key under which Spark keeps a column's watermark delay.
_DELAY = "spark.watermarkDelayMs"


def _read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def run_until_caught_up(df: DataFrame, sink: str, checkpoint: str, partition_by: str | None = None) -> None:
    """Append ``df`` to the Parquet folder ``sink`` until every available input file is processed."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.trigger(availableNow=True).start(sink).awaitTermination()


def run_batches_until_caught_up(df: DataFrame, handle, checkpoint: str) -> None:
    """Run ``handle(batch_df, batch_id)`` on every micro-batch until the input is caught up."""
    (
        df.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _batch_folder(sink: str, batch_id: int) -> str:
    return os.path.join(sink, f"batch={batch_id:012d}")


# ---------------------------------------------------------------- interaction log


def _without_known_ids(rows: DataFrame, tables: list[str]) -> DataFrame:
    """``rows`` whose action_id is in none of the stored ``tables``; only files within the rows' range of ids are read."""
    spark = rows.sparkSession
    lowest, highest = rows.agg(F.min("action_id"), F.max("action_id")).first()
    for table in tables:
        if path_exists(spark, table):
            known = spark.read.schema("action_id bigint").parquet(table).filter(F.col("action_id").between(lowest, highest))
            rows = rows.join(known, "action_id", "left_anti")
    return rows


def first_copies_stream(spark: SparkSession, landing: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """The interaction log as a stream that has each action once, as it arrived first.

    All files of ``landing`` that are new are first brought into a table below
    ``checkpoint``, which the returned stream reads. Files must arrive in order of
    ``received_at``. A replayed micro-batch finds its rows stored and adds nothing.
    """
    table = os.path.join(checkpoint, "first-copies")

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        rows = first_copies(batch).persist()
        _without_known_ids(rows, [table]).select(*batch.columns).write.mode("append").parquet(table)
        rows.unpersist()

    raw = read_stream(spark, landing, "actions", max_files_per_trigger=files_per_trigger)
    run_batches_until_caught_up(raw, keep_first, os.path.join(checkpoint, "first-copies-progress"))
    return read_stream(spark, table, "actions")


def _on_time(first: DataFrame, max_delay_s: int) -> DataFrame:
    rows = first.withColumn("action", F.lower(F.trim("action"))).filter(F.col("action").isin(*ACTION_TYPES))
    return rows.filter(seconds_between("received_at", "ts") <= max_delay_s)


def on_time_actions(first: DataFrame, max_delay_s: int, watermark: str) -> DataFrame:
    """Known actions among ``first`` copies that arrived at most ``max_delay_s`` after their event time.

    The watermark is measured on ``received_at`` and then applied to ``ts``: Spark
    takes the column that carries the delay in its metadata as the event time.
    """
    rows = _on_time(first, max_delay_s).withWatermark("received_at", watermark)
    delay = {_DELAY: rows.schema["received_at"].metadata[_DELAY]}
    return rows.select("action_id", "uid", "aweme_id", "action", F.col("ts").alias("ts", metadata=delay))


def window_counts(first: DataFrame, width: str = "10 minutes", max_delay_s: int = 3600,
                  watermark: str = "90 minutes") -> DataFrame:
    """Streaming counts of on-time actions per tumbling window of ``ts`` and action type."""
    rows = on_time_actions(first, max_delay_s, watermark)
    agg = rows.groupBy(F.window("ts", width).alias("w"), "action").agg(F.count(F.lit(1)).alias("events"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action", "events")


def stream_window_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Count actions per ten-minute window and type from the log landing folder; returns the sink."""
    stream = window_counts(first_copies_stream(spark, landing, checkpoint, files_per_trigger))
    run_until_caught_up(stream, sink, os.path.join(checkpoint, "progress"))
    return _read_sink(spark, sink, stream.schema)


def stream_sessions(spark: SparkSession, landing: str, sink: str, checkpoint: str, gap_s: int = 1800,
                    max_delay_s: int = 3600, watermark: str = "90 minutes", files_per_trigger: int = 1) -> DataFrame:
    """Sessions per user, emitted once when closed by ``gap_s`` seconds without activity.

    Spark merges a row into a session when its time is at most the session's
    last time plus the gap, so a pause of exactly ``gap_s`` stays inside the
    session, as the batch sessions do.
    """
    first = first_copies_stream(spark, landing, checkpoint, files_per_trigger)
    rows = on_time_actions(first.filter(F.col("uid").isNotNull()), max_delay_s, watermark)
    gap = f"{gap_s} seconds"
    agg = rows.groupBy("uid", F.session_window("ts", gap).alias("s")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events")
    )
    stream = agg.select("uid", "session_start", "session_end", "events")
    run_until_caught_up(stream, sink, os.path.join(checkpoint, "progress"))
    return _read_sink(spark, sink, stream.schema)


def _play_counts(first: DataFrame, window, max_delay_s: int, watermark: str) -> DataFrame:
    rows = on_time_actions(first, max_delay_s, watermark).filter(F.col("action") == "play")
    return rows.groupBy(window.alias("w"), "aweme_id").agg(F.count(F.lit(1)).alias("plays")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "aweme_id", "plays"
    )


def stream_trending_videos(spark: SparkSession, landing: str, sink: str, checkpoint: str, n: int = 10,
                           max_delay_s: int = 600, watermark: str = "20 minutes", files_per_trigger: int = 1) -> DataFrame:
    """Top n videos by plays per one-hour window sliding every ten minutes.

    A play lies in six such windows, so the stream keeps state only for plays per
    ten minutes and stores these counts once the watermark has closed them. The
    hours closed since the run before are then added up from the stored counts,
    ranked, and written to a folder named by the time up to which hours were ranked
    before; a run repeated after a failure replaces its own folder.
    """
    first = first_copies_stream(spark, landing, checkpoint, files_per_trigger)
    counts = _play_counts(first, F.window("ts", "10 minutes"), max_delay_s, watermark)
    first_copies_table, slots, ranked = (os.path.join(checkpoint, name) for name in ("first-copies", "ten-minute-plays", "ranked-until"))
    run_until_caught_up(counts, slots, os.path.join(checkpoint, "progress"))

    arrived = _on_time(spark.read.schema(first.schema).parquet(first_copies_table), max_delay_s)
    closed = arrived.agg(F.unix_millis(F.max("received_at") - F.expr(f"INTERVAL {watermark}"))).first()[0]
    before = spark.read.schema("until bigint").parquet(ranked).agg(F.max("until")).first()[0] if path_exists(spark, ranked) else 0
    if closed is not None and closed > before:
        since, until = (F.timestamp_millis(F.lit(ms)) for ms in (before, closed))
        recent = _read_sink(spark, slots, counts.schema).filter(F.col("window_end") > since - F.expr("INTERVAL 1 hour"))
        hours = recent.groupBy(F.window("window_start", "1 hour", "10 minutes").alias("w"), "aweme_id").agg(F.sum("plays").alias("plays"))
        hours = hours.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "aweme_id", "plays")
        done = hours.filter((F.col("window_end") > since) & (F.col("window_end") <= until))
        top = top_n(done, "window_start", [F.col("plays").desc(), F.col("aweme_id").asc()], n)
        top.select("window_start", "window_end", F.col("rank").cast("int"), "aweme_id", "plays").write.mode("overwrite").parquet(_batch_folder(sink, before))
        spark.range(1).select(F.lit(closed).cast("bigint").alias("until")).write.mode("append").parquet(ranked)
    schema = "window_start timestamp, window_end timestamp, rank int, aweme_id bigint, plays bigint"
    return spark.read.schema(schema).parquet(sink).select("window_start", "window_end", "rank", "aweme_id", "plays")


def stream_hot_video_alert(spark: SparkSession, landing: str, sink: str, checkpoint: str, min_plays: int = 50,
                           max_delay_s: int = 600, watermark: str = "20 minutes", files_per_trigger: int = 1) -> DataFrame:
    """Alerts for videos with at least ``min_plays`` plays in a ten-minute window, each emitted once.

    ``first_alert`` is true for a video's earliest alerting window. Windows
    close in event-time order, so an alert's earlier windows were emitted in an
    earlier batch or in the same one; earlier batches' alerts are read back
    from the sink (alerts are few, and the lookup is by video).
    """
    first = first_copies_stream(spark, landing, checkpoint, files_per_trigger)
    counts = _play_counts(first, F.window("ts", "10 minutes"), max_delay_s, watermark)
    schema = "aweme_id bigint, window_start timestamp, plays bigint, first_alert boolean, batch string"

    def alert_batch(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.filter(F.col("plays") >= min_plays).select("aweme_id", "window_start", "plays")
        earlier = spark.read.schema(schema).parquet(sink) if path_exists(spark, sink) else None
        first_in_batch = Window.partitionBy("aweme_id").orderBy("window_start")
        alerts = alerts.withColumn("_first", F.row_number().over(first_in_batch) == 1)
        if earlier is not None:
            seen = earlier.filter(F.col("batch").cast("bigint") < F.lit(batch_id)).select("aweme_id").distinct()
            alerts = alerts.join(seen.withColumn("_seen", F.lit(True)), "aweme_id", "left")
        else:
            alerts = alerts.withColumn("_seen", F.lit(None).cast("boolean"))
        alerts.select(
            "aweme_id", "window_start", "plays", (F.col("_first") & F.col("_seen").isNull()).alias("first_alert")
        ).write.mode("overwrite").parquet(_batch_folder(sink, batch_id))

    run_batches_until_caught_up(counts, alert_batch, os.path.join(checkpoint, "progress"))
    return spark.read.schema(schema).parquet(sink).select("aweme_id", "window_start", "plays", "first_alert")


def stream_ingest_actions(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Append the clean action table, partitioned by ``event_date``, from the log landing folder.

    Each micro-batch is cleaned as the batch job does (earliest copy per
    action_id within the batch, normalised columns). Rows whose action_id is
    already in the table or in quarantine are left out; since files arrive in
    order of ``received_at``, the stored copy is the earliest. The lookup covers
    the batch's range of ids on every day, since a resend may carry another time.
    A replayed batch finds its own rows already stored and adds nothing, so
    restarts never double rows. Unknown action types go to the quarantine table.
    """
    raw = read_stream(spark, landing, "actions", max_files_per_trigger=files_per_trigger)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        first = first_copies(batch).persist()
        # Not persisted: a write to one of the tables looked up here drops what was computed from it.
        rows = normalize(_without_known_ids(first, [table, quarantine]))
        good = rows.filter(F.col("good")).select(
            *[F.col("act").alias("action") if c == "action" else
              F.col("watch_ms_ok").alias("watch_ms") if c == "watch_ms" else F.col(c) for c in CLEAN_COLUMNS]
        )
        bad = rows.filter(~F.col("good")).select(*batch.columns, "event_date", F.lit("unknown_action").alias("reason"))
        bad.write.mode("append").partitionBy("event_date").parquet(quarantine)
        good.write.mode("append").partitionBy("event_date").parquet(table)
        first.unpersist()

    run_batches_until_caught_up(raw, ingest_batch, checkpoint)
    return spark.read.parquet(table).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- gift orders


def gift_revenue(raw: DataFrame, watermark: str = "5 minutes") -> DataFrame:
    """Streaming diamonds per live room and one-minute window of valid, deduplicated orders."""
    rows = _checked(raw.select("order_id", *ORDER_FIELDS), "UTC").filter(F.col("reason").isNull())
    rows = rows.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["order_id"])
    paid = F.col("_status") == "paid"
    agg = rows.groupBy("room_id", F.window("ts", "1 minute").alias("w")).agg(
        F.min("anchor_uid").alias("anchor_uid"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(0)).cast("bigint").alias("diamonds"),
        F.count(F.when(~paid, 1)).alias("refunds"),
    )
    return agg.select("room_id", F.col("w.start").alias("window_start"), "anchor_uid", "orders", "diamonds", "refunds")


def stream_gift_revenue(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Diamonds per room and minute from the gift-order landing folder; returns the sink."""
    stream = gift_revenue(read_stream(spark, landing, "live_gifts", max_files_per_trigger=files_per_trigger))
    run_until_caught_up(stream, sink, checkpoint)
    return _read_sink(spark, sink, stream.schema)
