"""What brings plays and followers: entry points of the app, and the video watched before a follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.operators.intervals import latest_before
from reelflow.plans.actions import CLEAN_ACTIONS_SQL, INGEST_ACTIONS_SQL, load_clean_actions
from reelflow.plans.follows import PAIR, follow_events
from reelflow.plans.videos import CURRENT_VIDEOS_SQL, joinable_videos
from reelflow.sources.tables import read_table


def traffic_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per video and entry point (null: not reported): plays, viewers and the share of the video's plays."""
    plays = load_clean_actions(spark, root).filter(F.col("action") == "play")
    # One row per viewer first, so that a viral video is counted in many tasks.
    viewers = plays.groupBy("aweme_id", "enter_from", "uid").agg(F.count(F.lit(1)).alias("n"))
    sources = viewers.groupBy("aweme_id", "enter_from").agg(F.sum("n").alias("plays"), F.count("uid").alias("viewers"))
    return sources.withColumn("share", F.col("plays") / F.sum("plays").over(Window.partitionBy("aweme_id")))


def new_follows(follows: DataFrame) -> DataFrame:
    """Follows by someone who did not follow already, and whether they were ``kept``: no unfollow came after."""
    in_order = Window.partitionBy(*PAIR).orderBy("ts", "event_id")
    to_come = in_order.rowsBetween(1, Window.unboundedFollowing)
    unfollow = F.col("op") == "unfollow"
    events = follow_events(follows).select(
        *PAIR, "ts", "op", F.lag("op").over(in_order).alias("_before"), F.coalesce(F.bool_or(unfollow).over(to_come), F.lit(False)).alias("_left")
    )
    new = (F.col("op") == "follow") & ~F.col("_before").eqNullSafe("follow")
    return events.filter(new).select(*PAIR, "ts", (~F.col("_left")).alias("kept"))


def follower_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per video, the new followers it won for its creator and how many of them stayed.

    A new follow is credited to the creator's video that the follower played last, at
    or before the follow. Follows without such a play are credited to none.
    """
    new = new_follows(read_table(spark, root, "follows"))
    plays = load_clean_actions(spark, root).filter((F.col("action") == "play") & F.col("uid").isNotNull())
    # Most viewers never follow, so their plays need not be matched with creators.
    plays = plays.join(new.select(F.col("follower_uid").alias("uid")).distinct(), "uid", "left_semi")
    watched = plays.join(joinable_videos(spark, root, "author_uid"), "aweme_id").select(
        F.col("uid").alias("follower_uid"), F.col("author_uid").alias("followee_uid"), "ts", "action_id", "aweme_id"
    )
    credited = latest_before(new, watched, PAIR, "ts", ["action_id", "aweme_id"]).filter(F.col("aweme_id").isNotNull())
    return credited.groupBy("aweme_id", F.col("followee_uid").alias("author_uid")).agg(
        F.count(F.lit(1)).alias("new_follows"), F.count_if("kept").alias("kept")
    )


# ---------------------------------------------------------------- reference SQL

TRAFFIC_SOURCES_SQL = f"""WITH c AS ({INGEST_ACTIONS_SQL})
SELECT aweme_id, enter_from, count(*) AS plays, count(DISTINCT uid) AS viewers, count(*) / sum(count(*)) OVER (PARTITION BY aweme_id) AS share
FROM c WHERE action = 'play' GROUP BY aweme_id, enter_from"""

FOLLOWER_ATTRIBUTION_SQL = f"""WITH {CLEAN_ACTIONS_SQL}, {CURRENT_VIDEOS_SQL},
e AS (SELECT *, lower(trim(op)) AS o FROM follows WHERE follower_uid <> followee_uid AND lower(trim(op)) IN ('follow', 'unfollow')),
n AS (SELECT *, lag(o) OVER (PARTITION BY follower_uid, followee_uid ORDER BY ts, event_id) AS before FROM e),
k AS (SELECT *, NOT EXISTS (FROM e WHERE e.follower_uid = n.follower_uid AND e.followee_uid = n.followee_uid AND e.o = 'unfollow'
        AND (e.ts, e.event_id) > (n.ts, n.event_id)) AS stays FROM n WHERE o = 'follow' AND before IS DISTINCT FROM 'follow'),
m AS (SELECT k.event_id, any_value(k.stays) AS stays, any_value(author_uid) AS author_uid, arg_max(clean.aweme_id, (clean.ts, action_id)) AS aweme_id
      FROM k JOIN clean ON clean.uid = k.follower_uid AND clean.ts <= k.ts AND action = 'play'
      JOIN cur ON cur.aweme_id = clean.aweme_id AND author_uid = followee_uid GROUP BY k.event_id)
SELECT aweme_id, author_uid, count(*) AS new_follows, count(*) FILTER (WHERE stays) AS kept FROM m GROUP BY aweme_id, author_uid"""
