"""Daily batch entry point: rebuild one local day of the daily outputs, safe to rerun.

For a run date, the job reads only the raw actions whose event time falls in
that local day (a range filter on ``ts`` pushed into the Parquet scan), plus
any other copies of those action ids, so the earliest copy is the same one
the whole-input jobs choose. It then rebuilds that day's rows of
daily_activity, daily_video_metrics and creator_daily_metrics. Each output is
partitioned by ``event_date``: only the run date's partition is replaced, also
when the day has become empty, and other days stay as they are. Running again
for the same date gives the same tables.

Command line::

    python -m reelflow.plans.batch --root RAW --out OUT --run-date 2025-06-01

It exits with status 1 if the run fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import LOCAL_TZ
from reelflow.plans.actions import clean_actions, daily_activity_of, daily_video_metrics_of, load_clean_actions
from reelflow.plans.videos import creator_daily_metrics_of, joinable_videos
from reelflow.session import path_exists, stored
from reelflow.sources.tables import read_table, table_path

OUTPUTS = ("daily_activity", "daily_video_metrics", "creator_daily_metrics")


def day_bounds_utc(run_date: dt.date, tz: str = LOCAL_TZ) -> tuple[dt.datetime, dt.datetime]:
    """The instants [start, end) of local calendar day ``run_date``, with their time zone.

    A datetime without a zone would be read in the zone of the machine that runs the job.
    """
    zone = ZoneInfo(tz)
    return tuple(dt.datetime.combine(run_date + dt.timedelta(days=n), dt.time(), zone).astimezone(dt.timezone.utc) for n in (0, 1))


def actions_of_day(spark: SparkSession, root: str, run_date: dt.date, tz: str = LOCAL_TZ) -> DataFrame:
    """Clean actions whose local event day is ``run_date``, each from its earliest copy in the whole log."""
    if path_exists(spark, table_path(root, "clean_actions")):
        return load_clean_actions(spark, root, tz).filter(F.col("event_date") == F.lit(run_date))
    raw = read_table(spark, root, "actions")
    start, end = day_bounds_utc(run_date, tz)
    in_day = (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
    ids = raw.filter(in_day).select("action_id").distinct()
    copies = raw.join(ids, "action_id", "left_semi")
    return clean_actions(copies, tz).filter(F.col("event_date") == F.lit(run_date))


def daily_outputs(spark: SparkSession, root: str, run_date: dt.date, tz: str = LOCAL_TZ) -> dict[str, DataFrame]:
    day = stored(actions_of_day(spark, root, run_date, tz), "actions-of-day")
    authors = joinable_videos(spark, root, "author_uid")
    return {
        "daily_activity": daily_activity_of(day),
        "daily_video_metrics": daily_video_metrics_of(day),
        "creator_daily_metrics": creator_daily_metrics_of(day.join(authors, "aweme_id")),
    }


def run_day(spark: SparkSession, root: str, out: str, run_date: dt.date, tz: str = LOCAL_TZ) -> DataFrame:
    """Rebuild the run date's partition of each output under ``out``; one row per output with its row count."""
    counts = []
    for name, df in daily_outputs(spark, root, run_date, tz).items():
        df = df.persist()
        # The day's folder is replaced as a whole, so a day that is now empty leaves no old rows.
        df.drop("event_date").write.mode("overwrite").parquet(os.path.join(out, name, f"event_date={run_date}"))
        counts.append((name, run_date, df.count()))
        df.unpersist()
    return spark.createDataFrame(counts, "table_name string, run_date date, rows bigint")


def last_local_day(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> dt.date:
    """The latest local day with an event in the raw log."""
    from reelflow.functions.time import local_date

    return read_table(spark, root, "actions").agg(F.max(local_date("ts", tz))).first()[0]


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("--root", required=True, help="folder of raw tables")
    parser.add_argument("--out", required=True, help="folder of the daily output tables")
    parser.add_argument("--run-date", required=True, type=dt.date.fromisoformat, help="local day, YYYY-MM-DD")
    parser.add_argument("--tz", default=LOCAL_TZ)
    args = parser.parse_args(argv)
    try:
        from reelflow.session import build_session

        spark = build_session(app="reelflow-daily")
        for row in run_day(spark, args.root, args.out, args.run_date, args.tz).collect():
            print(f"{row.table_name}\t{row.run_date}\t{row.rows}")
        return 0
    except Exception as exc:
        print(f"daily run failed: {exc}", file=sys.stderr)
        return 1


def _rows_on_day(name: str, sql: str) -> str:
    return (f"SELECT '{name}' AS table_name, d.run_date, "
            f"(SELECT count(*) FROM ({sql}) x WHERE x.event_date = d.run_date) AS rows FROM d")


def daily_batch_run_sql() -> str:
    """DuckDB query for the row counts of the last local day in each output."""
    from reelflow.plans.actions import DAILY_ACTIVITY_SQL, DAILY_VIDEO_METRICS_SQL
    from reelflow.plans.videos import CREATOR_DAILY_METRICS_SQL

    head = "WITH d AS (SELECT max(CAST(timezone('Asia/Shanghai', ts) AS DATE)) AS run_date FROM actions) "
    parts = [
        _rows_on_day("daily_activity", DAILY_ACTIVITY_SQL),
        _rows_on_day("daily_video_metrics", DAILY_VIDEO_METRICS_SQL),
        _rows_on_day("creator_daily_metrics", CREATOR_DAILY_METRICS_SQL),
    ]
    return head + " UNION ALL ".join(parts)


if __name__ == "__main__":
    sys.exit(main())


def daily_batch_run(spark: SparkSession, root: str, run_date: dt.date | None = None, out: str | None = None,
                    tz: str = LOCAL_TZ) -> DataFrame:
    """Rebuild one local day of the daily outputs (default: the last day in the log).

    ``out`` defaults to a new folder under the shared checkpoint folder.
    """
    from reelflow.session import scratch_path

    run_date = run_date or last_local_day(spark, root, tz)
    out = out or scratch_path(spark, "daily-outputs")
    return run_day(spark, root, out, run_date, tz)


DAILY_BATCH_RUN_SQL = daily_batch_run_sql()
