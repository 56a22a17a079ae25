"""All stored tables built from the raw data in one run and published together.

A run writes a new version folder: first the tables cleaned from raw data, then the
daily tables, which read the stored ones and not the raw log. Readers see the
version once its last table is complete, so they never mix tables of two runs, and
a run that fails leaves the earlier version in place. Each version is built whole,
so rows that the raw data no longer yields are gone. Older versions stay until
someone deletes their folders.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelflow.plans import actions, comments, follows, gifts, live, profiles, videos
from reelflow.session import scratch_path
from reelflow.sources.sinks import write_partitions
from reelflow.sources.tables import read_table
from reelflow.sources.versions import commit_version, committed_versions, new_version

#: Tables built from raw data: their job and, for those that grow by day, the day's column.
BASE_TABLES = {
    "ingest_actions": (actions.ingest_actions, "event_date"),
    "upsert_video_stats": (videos.upsert_video_stats, None),
    "upsert_profiles": (profiles.upsert_profiles, None),
    "profile_history_scd2": (profiles.profile_history_scd2, None),
    "clean_comments": (comments.clean_comments, None),
    "current_follow_graph": (follows.current_follow_graph, None),
    "ingest_live_gifts": (gifts.ingest_live_gifts, "gift_date"),
    "live_room_visits": (lambda spark, root: live.visits_of(read_table(spark, root, "live_views")), "visit_date"),
}


def build_warehouse(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build and publish all tables of ``root`` under ``out``; one row per table with its number of rows.

    Read the tables with :func:`warehouse_table`.
    """
    version, contents = new_version(spark, out), []

    def store(name: str, df: DataFrame, day: str | None) -> DataFrame:
        path = os.path.join(version, name)
        if day:
            write_partitions(df, path, day)
        else:
            df.write.parquet(path)
        stored = spark.read.schema(df.schema).parquet(path)
        contents.append((name, stored.count(), df.schema.json()))
        return stored

    tables = {name: store(name, job(spark, root), day) for name, (job, day) in BASE_TABLES.items()}
    log = tables["ingest_actions"]
    creators = tables["upsert_video_stats"].select("aweme_id", "author_uid")
    store("daily_activity", actions.daily_activity_of(log), "event_date")
    store("daily_video_metrics", actions.daily_video_metrics_of(log), "event_date")
    store("creator_daily_metrics", videos.creator_daily_metrics_of(log.join(creators, "aweme_id")), "event_date")
    report = spark.createDataFrame(contents, "table_name string, rows bigint, columns string")
    commit_version(version, report)
    return report.select("table_name", "rows")


def warehouse_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Table ``name`` as the newest published run under ``out`` holds it."""
    version = committed_versions(spark, out)[-1]
    columns = spark.read.parquet(os.path.join(version, "committed")).filter(f"table_name = '{name}'").first().columns
    schema = StructType.fromJson(json.loads(columns))
    return spark.read.schema(schema).parquet(os.path.join(version, name)).select(*schema.names)


def warehouse_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the warehouse under ``out``, by default a new folder under the shared checkpoint folder."""
    return build_warehouse(spark, root, out or scratch_path(spark, "warehouse"))


def _rows_sql() -> str:
    tables = {
        "ingest_actions": actions.INGEST_ACTIONS_SQL, "upsert_video_stats": videos.UPSERT_VIDEO_STATS_SQL,
        "upsert_profiles": profiles.UPSERT_PROFILES_SQL, "profile_history_scd2": profiles.PROFILE_HISTORY_SCD2_SQL,
        "clean_comments": comments.CLEAN_COMMENTS_SQL, "current_follow_graph": follows.CURRENT_FOLLOW_GRAPH_SQL,
        "ingest_live_gifts": gifts.INGEST_LIVE_GIFTS_SQL, "live_room_visits": live.LIVE_ROOM_VISITS_SQL,
        "daily_activity": actions.DAILY_ACTIVITY_SQL, "daily_video_metrics": actions.DAILY_VIDEO_METRICS_SQL,
        "creator_daily_metrics": videos.CREATOR_DAILY_METRICS_SQL,
    }
    return " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})" for name, sql in tables.items())


WAREHOUSE_BUILD_SQL = _rows_sql()
