"""User sessions: activity split where a user is idle for more than thirty minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import LOCAL_TZ
from reelflow.functions.time import local_date
from reelflow.operators.sequence import sessionize, with_previous
from reelflow.operators.topn import running_total
from reelflow.plans.actions import CLEAN_ACTIONS_SQL as _CLEAN, load_clean_actions

SESSION_GAP_S = 30 * 60


def session_rows(clean: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Clean non-guest actions tagged with ``session_start`` and ``is_start``."""
    rows = clean.filter(F.col("uid").isNotNull())
    return sessionize(rows, "uid", "ts", "action_id", gap_s)


def sessions_of(clean: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """One row per session with its span, events, plays, videos and watch time."""
    return session_rows(clean, gap_s).groupBy("uid", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("action") == "play", 1)).alias("plays"),
        F.count_distinct("aweme_id").alias("videos"),
        F.coalesce(F.sum("watch_ms"), F.lit(0)).cast("bigint").alias("watch_ms_total"),
    )


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's sessions, split on more than thirty minutes of inactivity."""
    return sessions_of(load_clean_actions(spark, root))


def session_daily_stats(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Per local day of session start: sessions, users, mean events, mean and median duration.

    The median is exact without gathering a day's sessions in one task: sessions are
    first counted per day and duration, so that equal durations are one row, and a
    running total over these counts tells where half of a day's sessions are reached.
    """
    s = sessions_of(load_clean_actions(spark, root)).select(
        "uid", "events",
        local_date("session_start", tz).alias("session_date"),
        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000.0).alias("duration_s"),
    )
    stats = s.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("uid").alias("users"),
        F.avg("events").alias("avg_events"),
        F.avg("duration_s").alias("avg_duration_s"),
    )
    counts = s.groupBy("session_date", "duration_s").agg(F.count(F.lit(1)).alias("_n"))
    counted = running_total(counts, [F.col("session_date").asc(), F.col("duration_s").asc()], F.col("_n"), "_upto")
    half = counted.groupBy("session_date").agg((F.min(F.col("_upto") - F.col("_n")) + F.sum("_n") / 2).alias("_half"))
    medians = counted.join(half, "session_date").filter(F.col("_upto") >= F.col("_half")).groupBy("session_date").agg(F.min("duration_s").alias("median_duration_s"))
    return stats.join(medians, "session_date").select(
        "session_date", "sessions", "users", "avg_events", "avg_duration_s", "median_duration_s"
    )


def action_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each trigram of consecutive actions inside one session.

    Rows r-2, r-1 and r share a session exactly when neither r-1 nor r starts
    a session; the two previous actions come from two passes of the
    hot-key-safe previous-row operator.
    """
    rows = session_rows(load_clean_actions(spark, root)).select(
        "uid", "ts", "action_id", "action", "is_start", "session_start"
    )
    one = with_previous(rows, "uid", "ts", "action_id", ["action", "is_start"], prefix="p1_")
    two = with_previous(one.drop("has_prev"), "uid", "ts", "action_id", ["p1_action"], prefix="p2_")
    grams = two.filter(
        F.col("p2_p1_action").isNotNull() & ~F.col("is_start") & ~F.col("p1_is_start")
    ).select(
        F.col("p2_p1_action").alias("a1"), F.col("p1_action").alias("a2"), F.col("action").alias("a3"), "uid", "session_start"
    )
    return grams.groupBy("a1", "a2", "a3").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("uid", "session_start").alias("sessions"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

SESSIONS_SQL = _CLEAN + """,
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
      FROM clean WHERE uid IS NOT NULL WINDOW w AS (PARTITION BY uid ORDER BY ts, action_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY uid ORDER BY ts, action_id ROWS UNBOUNDED PRECEDING) AS sn FROM g),
sess AS (SELECT uid, sn, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
                count(*) FILTER (WHERE action = 'play') AS plays, count(DISTINCT aweme_id) AS videos,
                coalesce(sum(watch_ms), 0) AS watch_ms_total
         FROM s GROUP BY uid, sn)"""

USER_SESSIONS_SQL = "WITH " + SESSIONS_SQL + """
SELECT uid, session_start, session_end, events, plays, videos, watch_ms_total FROM sess"""

SESSION_DAILY_STATS_SQL = "WITH " + SESSIONS_SQL + """,
d AS (SELECT uid, events, CAST(timezone('Asia/Shanghai', session_start) AS DATE) AS session_date,
             (epoch_us(session_end) - epoch_us(session_start)) / 1000000.0 AS duration_s FROM sess)
SELECT session_date, count(*) AS sessions, count(DISTINCT uid) AS users, avg(events) AS avg_events,
       avg(duration_s) AS avg_duration_s, quantile_disc(duration_s, 0.5) AS median_duration_s
FROM d GROUP BY session_date"""

ACTION_SEQUENCES_SQL = "WITH " + SESSIONS_SQL + """,
t AS (SELECT uid, sn, lag(action, 2) OVER w AS a1, lag(action, 1) OVER w AS a2, action AS a3,
             lag(sn, 2) OVER w AS sn1
      FROM s WINDOW w AS (PARTITION BY uid ORDER BY ts, action_id))
SELECT a1, a2, a3, count(*) AS occurrences, count(DISTINCT (uid, sn)) AS sessions
FROM t WHERE sn1 = sn GROUP BY 1, 2, 3"""
