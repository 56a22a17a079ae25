"""Incremental daily video metrics: merge new batches of the log into the stored table.

The interaction log arrives as batches cut by arrival time. Each run takes
the batches not yet committed, in order, and folds their effect into the
stored per-(video, local day) metrics, late rows included. After all batches
the table equals the whole-input daily video metrics, whatever the cuts.

State, all under one folder:

* ``seen/batch=<id>``: the action ids that arrived in a batch, also those of
  rows that count nowhere. A later copy of an id is left out by an anti-join over
  the id range of the new batch, whatever the copy says. Ids grow with arrival
  time, so the range skips most files.
* ``viewers/batch=<id>/event_date=<d>``: new distinct (video, day, viewer)
  pairs, so distinct viewers can grow without recounting old rows.
* ``metrics/version=<v>/event_date=<d>``: the metrics of the days that a batch
  changed. The newest version of a day holds all its rows; other days are left
  alone, so a batch costs what its own days hold, however long the history is.
* ``commits``: one row per committed batch with its version and days. A
  batch counts only once its commit row exists. Folders of an interrupted run
  are rewritten by the rerun, and reads consider committed batches only, so
  a rerun of a batch, or a run stopped midway, ends as one clean run would.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import LOCAL_TZ
from reelflow.plans.actions import clean_first_copies, daily_video_metrics_of, first_copies
from reelflow.session import path_exists
from reelflow.sources.tables import read_table

KEY = ["aweme_id", "event_date"]
COUNT_COLUMNS = ["plays", "finishes", "likes", "unlikes", "comments", "shares", "collects", "follows", "viewers",
                 "watch_ms_total"]
METRIC_SCHEMA = (
    "aweme_id bigint, event_date date, plays bigint, finishes bigint, likes bigint, unlikes bigint, comments bigint, "
    "shares bigint, collects bigint, follows bigint, viewers bigint, watch_ms_total bigint"
)
COMMIT_SCHEMA = "batch_id bigint, version string, days array<date>"


def _committed(spark: SparkSession, state: str) -> DataFrame | None:
    path = os.path.join(state, "commits")
    return spark.read.schema(COMMIT_SCHEMA).parquet(path) if path_exists(spark, path) else None


def _committed_log(spark: SparkSession, state: str, name: str, schema: str, batches: list[int],
                   days: list) -> DataFrame | None:
    path = os.path.join(state, name)
    if not batches or not path_exists(spark, path):
        return None
    df = spark.read.schema(schema + ", batch bigint, event_date date").parquet(path)
    return df.filter(F.col("batch").isin(batches) & F.col("event_date").isin(days))


def _seen_ids(spark: SparkSession, state: str, batches: list[int], rows: DataFrame) -> DataFrame | None:
    """Action ids that arrived in ``batches`` within the id range of ``rows``."""
    if not batches:
        return None
    lowest, highest = rows.agg(F.min("action_id"), F.max("action_id")).first()
    ids = spark.read.schema("action_id bigint, batch bigint").parquet(os.path.join(state, "seen"))
    return ids.filter(F.col("batch").isin(batches) & F.col("action_id").between(lowest, highest)).select("action_id")


def _newest_days(commits: DataFrame | None) -> dict:
    """The newest committed version of each day, one entry per day of the history."""
    if commits is None:
        return {}
    newest = commits.select(F.explode("days").alias("day"), F.struct("batch_id", "version").alias("v")).groupBy("day").agg(F.max("v").alias("v"))
    return {r.day: r.v.version for r in newest.collect()}


def _metrics_of_days(spark: SparkSession, state: str, newest: dict) -> DataFrame:
    folder = os.path.join(state, "metrics")
    paths = [os.path.join(folder, f"version={version}", f"event_date={day}") for day, version in newest.items()]
    if not paths:
        return spark.createDataFrame([], METRIC_SCHEMA)
    return spark.read.schema(METRIC_SCHEMA).option("basePath", folder).parquet(*paths).select(*KEY, *COUNT_COLUMNS)


def stored_metrics(spark: SparkSession, state: str) -> DataFrame:
    """The stored metrics table (empty before the first commit)."""
    return _metrics_of_days(spark, state, _newest_days(_committed(spark, state)))


def apply_batch(spark: SparkSession, state: str, batch_id: int, raw: DataFrame, tz: str = LOCAL_TZ) -> None:
    """Fold one batch of raw log rows into the stored metrics and commit it."""
    commits = _committed(spark, state)
    done = [r.batch_id for r in commits.select("batch_id").collect()] if commits is not None else []
    if batch_id in done:
        return
    rows = first_copies(raw).persist()
    seen = _seen_ids(spark, state, done, rows)
    first = rows if seen is None else rows.join(seen, "action_id", "left_anti")
    # Only the columns that the metrics need are kept, so nothing else of a row is parsed.
    fresh = clean_first_copies(first, tz).select(*KEY, "uid", "action", "watch_ms").persist()
    days = [r.event_date for r in fresh.select("event_date").distinct().collect()]

    tag = f"batch={batch_id}"
    rows.select("action_id").write.mode("overwrite").parquet(os.path.join(state, "seen", tag))
    pairs = fresh.filter((F.col("action") == "play") & F.col("uid").isNotNull()).select(*KEY, "uid").distinct()
    known = _committed_log(spark, state, "viewers", "aweme_id bigint, uid bigint", done, days)
    if known is not None:
        pairs = pairs.join(known.select(*KEY, "uid"), [*KEY, "uid"], "left_anti")
    pairs.write.mode("overwrite").partitionBy("event_date").parquet(os.path.join(state, "viewers", tag))
    new_pairs = spark.read.schema("aweme_id bigint, uid bigint, event_date date").parquet(
        os.path.join(state, "viewers", tag))

    delta = daily_video_metrics_of(fresh).drop("viewers").join(
        new_pairs.groupBy(*KEY).agg(F.count(F.lit(1)).alias("viewers")), KEY, "full"
    ).select(*KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    newest = _newest_days(commits)
    before = _metrics_of_days(spark, state, {day: newest[day] for day in days if day in newest})
    merged = before.unionByName(delta).groupBy(*KEY).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    version = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    merged.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(os.path.join(state, "metrics", f"version={version}"))
    spark.createDataFrame([(batch_id, version, days)], COMMIT_SCHEMA).write.mode("append").parquet(
        os.path.join(state, "commits"))
    fresh.unpersist()
    rows.unpersist()


def update_video_metrics(spark: SparkSession, batches: list[tuple[int, str]], state: str,
                         tz: str = LOCAL_TZ) -> DataFrame:
    """Apply every batch ``(batch_id, folder)`` not yet committed, in batch order; return the stored table."""
    from reelflow.sources.schemas import SCHEMAS

    for batch_id, folder in sorted(batches):
        apply_batch(spark, state, batch_id, spark.read.schema(SCHEMAS["actions"]).parquet(folder), tz)
    return stored_metrics(spark, state).select(*KEY, *COUNT_COLUMNS)


def incremental_from_table(spark: SparkSession, root: str, state: str, cuts: list, tz: str = LOCAL_TZ) -> DataFrame:
    """Apply the raw action table as batches cut at the given ``received_at`` instants."""
    raw = read_table(spark, root, "actions")
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = raw
        if lo is not None:
            part = part.filter(F.col("received_at") > F.lit(lo))
        if hi is not None:
            part = part.filter(F.col("received_at") <= F.lit(hi))
        apply_batch(spark, state, i, part, tz)
    return stored_metrics(spark, state).select(*KEY, *COUNT_COLUMNS)
