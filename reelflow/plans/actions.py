"""Cleaning of the raw interaction log and the per-day activity jobs.

The raw log holds exact copies, resends of the same ``action_id`` arriving
later, action names in mixed case with stray spaces, impossible watch times and
broken ``ext`` JSON. Every job works from the same clean view: one row per
``action_id`` (its earliest copy), ``action`` lower-cased and trimmed, rows with
an unknown action set aside, and the calendar day taken in the platform's
local time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow import LOCAL_TZ
from reelflow.functions.time import local_date
from reelflow.operators.dedup import earliest
from reelflow.operators.topn import top_n
from reelflow.session import path_exists
from reelflow.sources.tables import read_table, table_path

# The eight action types of the interaction log.
ACTION_TYPES = ("play", "finish", "like", "unlike", "comment", "share", "collect", "follow")
# Watch times outside [0, one hour] are client errors and are not counted.
MAX_WATCH_MS = 3_600_000

CLEAN_COLUMNS = [
    "action_id", "uid", "aweme_id", "action", "ts", "received_at", "event_date", "watch_ms",
    "device", "app_version", "ext_valid", "enter_from", "pos",
]


def first_copies(raw: DataFrame) -> DataFrame:
    """One row per ``action_id``: the copy that arrived first (smallest ``received_at``)."""
    return earliest(raw, ["action_id"], "received_at")


def is_json_object(text: str):
    """Whether column ``text`` is one JSON object and nothing else.

    Spark's JSON parsers stop after the first value and ignore what follows it.
    Text after the object cannot close both an array and an object around it,
    so only a lone object parses inside both.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    in_object = F.from_json(F.concat(F.lit('{"x":'), F.col(text), F.lit("}")), "x map<string,string>", strict)
    in_array = F.from_json(F.concat(F.lit("["), F.col(text), F.lit("]")), "array<map<string,string>>", strict)
    return F.coalesce(in_object["x"].isNotNull() & in_array.isNotNull(), F.lit(False))


def normalize(rows: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Add the normalised columns of the clean action table.

    ``act`` is the trimmed lower-case action, ``good`` says whether it is one of
    the eight types, ``event_date`` is the local day of ``ts``, ``watch_ms`` is
    kept only for plays and finishes within [0, one hour], and ``ext`` is parsed
    into ``ext_valid``, ``enter_from`` (a JSON string) and ``pos`` (a JSON
    integer). An object that repeats a key is valid, but its fields are null.
    """
    act = F.lower(F.trim(F.col("action")))
    ext = F.try_parse_json(F.when(is_json_object("ext"), F.col("ext")))
    enter_from = F.variant_get(ext, "$.enter_from", "variant")
    pos = F.variant_get(ext, "$.pos", "variant")
    watch_ok = act.isin("play", "finish") & F.col("watch_ms").between(0, MAX_WATCH_MS)
    return rows.select(
        "*",
        act.alias("act"),
        act.isin(*ACTION_TYPES).alias("good"),
        local_date("ts", tz).alias("event_date"),
        F.when(watch_ok, F.col("watch_ms")).alias("watch_ms_ok"),
        is_json_object("ext").alias("ext_valid"),
        F.when(F.schema_of_variant(enter_from) == "STRING", F.variant_get(enter_from, "$", "string")).alias("enter_from"),
        F.when(F.schema_of_variant(pos) == "BIGINT", F.try_variant_get(pos, "$", "int")).alias("pos"),
    )


def clean_actions(raw: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """The clean action table: first copies with a known action type, normalised."""
    return clean_first_copies(first_copies(raw), tz)


def clean_first_copies(first: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """:func:`clean_actions` of rows that have each action once already."""
    rows = normalize(first, tz).filter(F.col("good"))
    return rows.select(
        "action_id", "uid", "aweme_id", F.col("act").alias("action"), "ts", "received_at", "event_date",
        F.col("watch_ms_ok").alias("watch_ms"), "device", "app_version", "ext_valid", "enter_from", "pos",
    )


def quarantined_actions(raw: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """First copies whose action is not a known type, with the reason."""
    rows = normalize(first_copies(raw), tz).filter(~F.col("good"))
    return rows.select(*raw.columns, "event_date", F.lit("unknown_action").alias("reason"))


def load_clean_actions(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """The clean action table: as stored under ``root`` by :func:`store_clean_actions`, else from the raw log."""
    path = table_path(root, "clean_actions")
    if path_exists(spark, path):
        return spark.read.parquet(path).select(*CLEAN_COLUMNS)
    return clean_actions(read_table(spark, root, "actions"), tz)


def _count_of(act: str):
    return F.count(F.when(F.col("action") == act, 1))


# ---------------------------------------------------------------- jobs


def ingest_actions(spark: SparkSession, root: str) -> DataFrame:
    """Clean action table from the raw log (see :func:`write_action_table` to persist it)."""
    return clean_actions(read_table(spark, root, "actions"))


def write_action_table(spark: SparkSession, root: str, out: str, quarantine: str, tz: str = LOCAL_TZ) -> None:
    """Write the clean action table partitioned by ``event_date``, and the quarantine table.

    Dynamic partition overwrite replaces only the days present in this input,
    so rerunning on the same input gives the same table.
    """
    from reelflow.sources.sinks import write_partitions

    raw = read_table(spark, root, "actions")
    write_partitions(clean_actions(raw, tz), out, "event_date")
    write_partitions(quarantined_actions(raw, tz), quarantine, "event_date")


def store_clean_actions(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> None:
    """Store the clean action table beside the raw tables; later jobs read it and skip the cleaning.

    Run it again after new log has arrived.
    """
    write_action_table(spark, root, table_path(root, "clean_actions"), table_path(root, "quarantined_actions"), tz)


def late_arrival_report(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Per local day: events, late arrivals (over 1 h and 24 h), skewed clocks, largest delay."""
    rows = first_copies(read_table(spark, root, "actions"))
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return (
        rows.select(local_date("ts", tz).alias("event_date"), delay_us.alias("d"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("d") > 3_600_000_000, 1)).alias("late_1h"),
            F.count(F.when(F.col("d") > 86_400_000_000, 1)).alias("late_24h"),
            F.count(F.when(F.col("d") < 0, 1)).alias("skewed"),
            F.floor(F.max("d") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
        )
    )


def daily_activity_of(clean: DataFrame) -> DataFrame:
    return clean.groupBy("event_date", "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("uid").alias("users"),
        F.count(F.when(F.col("uid").isNull(), 1)).alias("guest_events"),
        F.coalesce(F.sum("watch_ms"), F.lit(0)).cast("bigint").alias("watch_ms_total"),
    )


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per local day and action type: events, distinct users, guest events, watch time."""
    return daily_activity_of(load_clean_actions(spark, root))


def daily_video_metrics_of(clean: DataFrame) -> DataFrame:
    return clean.groupBy("aweme_id", "event_date").agg(
        _count_of("play").alias("plays"),
        _count_of("finish").alias("finishes"),
        _count_of("like").alias("likes"),
        _count_of("unlike").alias("unlikes"),
        _count_of("comment").alias("comments"),
        _count_of("share").alias("shares"),
        _count_of("collect").alias("collects"),
        _count_of("follow").alias("follows"),
        F.count_distinct(F.when(F.col("action") == "play", F.col("uid"))).alias("viewers"),
        F.coalesce(F.sum("watch_ms"), F.lit(0)).cast("bigint").alias("watch_ms_total"),
    )


def daily_video_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per video and local day: counts of each action, distinct viewers, watch time."""
    return daily_video_metrics_of(load_clean_actions(spark, root))


def daily_plays(clean: DataFrame) -> DataFrame:
    """Plays per (aweme_id, event_date), days with plays only."""
    return (
        clean.filter(F.col("action") == "play")
        .groupBy("aweme_id", "event_date")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def top_videos_by_day(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n most played videos of each local day (ties: smaller aweme_id)."""
    plays = daily_plays(load_clean_actions(spark, root))
    ranked = top_n(plays, "event_date", [F.col("plays").desc(), F.col("aweme_id").asc()], n)
    return ranked.select("event_date", F.col("rank").cast("int"), "aweme_id", "plays")


def active_users_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Daily, 7-day and 30-day distinct active users for every day of the log.

    Each user's active days are turned into disjoint coverage intervals
    ``[max(d, previous d + w), d + w - 1]``; the number of users covering a day
    is then a running sum of +1/-1 marks over days. No (user, day) pair is
    copied w times and no window spans more than one user's active days.
    """
    from reelflow.operators.rolling import distinct_over_trailing_days

    clean = load_clean_actions(spark, root).filter(F.col("uid").isNotNull())
    active = clean.select("uid", "event_date").distinct()
    days = distinct_over_trailing_days(active, "uid", "event_date", {"dau": 1, "wau": 7, "mau": 30})
    return days.select("event_date", "dau", "wau", "mau")


def rolling_video_plays(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per video and day with plays: plays that day and over the trailing ``days`` calendar days."""
    plays = daily_plays(load_clean_actions(spark, root))
    w = Window.partitionBy("aweme_id").orderBy(F.unix_date("event_date")).rangeBetween(-(days - 1), 0)
    return plays.select("aweme_id", "event_date", "plays", F.sum("plays").over(w).alias("plays_7d"))


def user_first_dates(active: DataFrame) -> DataFrame:
    return active.groupBy("uid").agg(F.min("event_date").alias("first_date"))


def retention_cohorts(spark: SparkSession, root: str, max_day: int = 30) -> DataFrame:
    """Users by first active day, and how many are active again 0..30 days later."""
    clean = load_clean_actions(spark, root).filter(F.col("uid").isNotNull())
    active = clean.select("uid", "event_date").distinct()
    first = user_first_dates(active)
    returns = (
        active.join(first, "uid")
        .select(F.col("first_date").alias("cohort_date"), F.datediff("event_date", "first_date").alias("day_n"))
        .filter(F.col("day_n") <= max_day)
        .groupBy("cohort_date", "day_n")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    last_date = clean.agg(F.max("event_date")).scalar()
    cohorts = first.groupBy(F.col("first_date").alias("cohort_date")).agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = cohorts.select(
        "cohort_date", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.least(F.lit(max_day), F.datediff(last_date, "cohort_date")))).alias("day_n"),
    )
    return grid.join(returns, ["cohort_date", "day_n"], "left").select(
        "cohort_date",
        F.col("day_n").cast("int"),
        "cohort_size",
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        (F.coalesce("users", F.lit(0)) / F.col("cohort_size")).alias("rate"),
    )


def new_vs_returning(spark: SparkSession, root: str) -> DataFrame:
    """Per local day: active users, how many are new (first day) and how many returned."""
    clean = load_clean_actions(spark, root).filter(F.col("uid").isNotNull())
    active = clean.select("uid", "event_date").distinct()
    first = user_first_dates(active)
    return (
        active.join(first, "uid")
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count(F.when(F.col("event_date") == F.col("first_date"), 1)).alias("new_users"),
        )
        .withColumn("returning", F.col("active") - F.col("new_users"))
    )


def net_like_pairs(clean: DataFrame) -> DataFrame:
    """Per (uid, aweme_id) with likes or unlikes: like and unlike rows and whether the last one is a like."""
    rows = clean.filter(F.col("uid").isNotNull() & F.col("action").isin("like", "unlike"))
    return rows.groupBy("uid", "aweme_id").agg(
        _count_of("like").alias("like_events"),
        _count_of("unlike").alias("unlike_events"),
        F.max(F.struct("ts", "action_id", (F.col("action") == "like").alias("liked"))).getField("liked").alias("liked"),
    )


def net_likes(spark: SparkSession, root: str) -> DataFrame:
    """Per video: like and unlike events and users who currently like it."""
    pairs = net_like_pairs(load_clean_actions(spark, root))
    return pairs.groupBy("aweme_id").agg(
        F.sum("like_events").alias("like_events"),
        F.sum("unlike_events").alias("unlike_events"),
        F.count(F.when(F.col("liked"), 1)).alias("likers"),
    )


def watch_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Viewer-video pairs reaching play, then finish, like and share, each strictly later.

    One aggregation per step: the earliest event of the step's type strictly
    after the pair's time of the previous step. Each step joins the step's rows
    to one row per pair, so no pair's events are collected into one place.
    """
    clean = load_clean_actions(spark, root).filter(F.col("uid").isNotNull()).select("uid", "aweme_id", "action", "ts")
    steps = ["play", "finish", "like", "share"]
    reached = (
        clean.filter(F.col("action") == "play").groupBy("uid", "aweme_id").agg(F.min("ts").alias("t"))
    )
    counts = [reached.agg(F.count(F.lit(1)).alias("pairs")).withColumn("step", F.lit(1))]
    for i, act in enumerate(steps[1:], start=2):
        rows = clean.filter(F.col("action") == act).select("uid", "aweme_id", F.col("ts").alias("t_next"))
        reached = (
            rows.join(reached, ["uid", "aweme_id"])
            .filter(F.col("t_next") > F.col("t"))
            .groupBy("uid", "aweme_id")
            .agg(F.min("t_next").alias("t"))
        )
        counts.append(reached.agg(F.count(F.lit(1)).alias("pairs")).withColumn("step", F.lit(i)))
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    names = F.element_at(F.array(*[F.lit(s) for s in steps]), F.col("step"))
    # Four rows only: the first step's count is read over a window of the whole (tiny) result.
    all_steps = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return total.select(
        F.col("step").cast("int"), names.alias("action"), "pairs",
        (F.col("pairs") / F.first("pairs").over(all_steps)).alias("conversion"),
    )


def suspicious_users(spark: SparkSession, root: str, burst: int = 60, daily: int = 2000) -> DataFrame:
    """Users with at least ``burst`` actions within 60 s or ``daily`` actions on one day."""
    from reelflow.operators.rolling import max_events_in_span

    clean = load_clean_actions(spark, root).filter(F.col("uid").isNotNull())
    fast = max_events_in_span(clean, "uid", "ts", 60).withColumnRenamed("max_events", "max_events_60s")
    per_day = (
        clean.groupBy("uid", "event_date").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("uid").agg(F.max("n").alias("max_events_day"))
    )
    return (
        fast.join(per_day, "uid")
        .filter((F.col("max_events_60s") >= burst) | (F.col("max_events_day") >= daily))
        .select("uid", "max_events_60s", "max_events_day")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Clean actions in DuckDB SQL, shared by the reference queries below.
CLEAN_ACTIONS_SQL = """
clean AS (
  SELECT action_id, uid, aweme_id, act AS action, ts, received_at,
         CAST(timezone('Asia/Shanghai', ts) AS DATE) AS event_date,
         CASE WHEN act IN ('play', 'finish') AND watch_ms BETWEEN 0 AND 3600000 THEN watch_ms END AS watch_ms
  FROM (
    SELECT *, lower(trim(action)) AS act,
           row_number() OVER (PARTITION BY action_id ORDER BY received_at) AS rn
    FROM actions
  )
  WHERE rn = 1 AND act IN ('play', 'finish', 'like', 'unlike', 'comment', 'share', 'collect', 'follow')
)"""

DAILY_ACTIVITY_SQL = "WITH " + CLEAN_ACTIONS_SQL + """
SELECT event_date, action, count(*) AS events, count(DISTINCT uid) AS users,
       count(*) FILTER (WHERE uid IS NULL) AS guest_events,
       coalesce(sum(watch_ms), 0) AS watch_ms_total
FROM clean GROUP BY event_date, action"""

DAILY_VIDEO_METRICS_SQL = "WITH " + CLEAN_ACTIONS_SQL + """
SELECT aweme_id, event_date,
       count(*) FILTER (WHERE action = 'play') AS plays,
       count(*) FILTER (WHERE action = 'finish') AS finishes,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'unlike') AS unlikes,
       count(*) FILTER (WHERE action = 'comment') AS comments,
       count(*) FILTER (WHERE action = 'share') AS shares,
       count(*) FILTER (WHERE action = 'collect') AS collects,
       count(*) FILTER (WHERE action = 'follow') AS follows,
       count(DISTINCT uid) FILTER (WHERE action = 'play') AS viewers,
       coalesce(sum(watch_ms), 0) AS watch_ms_total
FROM clean GROUP BY aweme_id, event_date"""

LATE_ARRIVAL_SQL = """
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY received_at) AS rn FROM actions) WHERE rn = 1
), d AS (
  SELECT CAST(timezone('Asia/Shanghai', ts) AS DATE) AS event_date,
         epoch_us(received_at) - epoch_us(ts) AS dus FROM firsts
)
SELECT event_date, count(*) AS events,
       count(*) FILTER (WHERE dus > 3600000000) AS late_1h,
       count(*) FILTER (WHERE dus > 86400000000) AS late_24h,
       count(*) FILTER (WHERE dus < 0) AS skewed,
       CAST(floor(max(dus) / 1000000.0) AS BIGINT) AS max_delay_s
FROM d GROUP BY event_date"""

TOP_VIDEOS_BY_DAY_SQL = "WITH " + CLEAN_ACTIONS_SQL + """,
p AS (SELECT aweme_id, event_date, count(*) AS plays FROM clean WHERE action = 'play' GROUP BY 1, 2)
SELECT event_date, rank, aweme_id, plays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY event_date ORDER BY plays DESC, aweme_id) AS INTEGER) AS rank FROM p
) WHERE rank <= 10"""

ACTIVE_USERS_ROLLING_SQL = "WITH " + CLEAN_ACTIONS_SQL + """,
a AS (SELECT DISTINCT uid, event_date FROM clean WHERE uid IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS event_date FROM range((SELECT min(event_date) FROM a), (SELECT max(event_date) FROM a) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT days.event_date,
       (SELECT count(DISTINCT uid) FROM a WHERE a.event_date = days.event_date) AS dau,
       (SELECT count(DISTINCT uid) FROM a WHERE a.event_date BETWEEN days.event_date - 6 AND days.event_date) AS wau,
       (SELECT count(DISTINCT uid) FROM a WHERE a.event_date BETWEEN days.event_date - 29 AND days.event_date) AS mau
FROM days"""

ROLLING_VIDEO_PLAYS_SQL = "WITH " + CLEAN_ACTIONS_SQL + """,
p AS (SELECT aweme_id, event_date, count(*) AS plays FROM clean WHERE action = 'play' GROUP BY 1, 2)
SELECT x.aweme_id, x.event_date, x.plays, sum(y.plays) AS plays_7d
FROM p x JOIN p y ON x.aweme_id = y.aweme_id AND y.event_date BETWEEN x.event_date - 6 AND x.event_date
GROUP BY 1, 2, 3"""

RETENTION_COHORTS_SQL = "WITH " + CLEAN_ACTIONS_SQL + """,
a AS (SELECT DISTINCT uid, event_date FROM clean WHERE uid IS NOT NULL),
f AS (SELECT uid, min(event_date) AS cohort_date FROM a GROUP BY uid),
c AS (SELECT cohort_date, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT cohort_date, cohort_size, CAST(n AS INTEGER) AS day_n FROM c, range(0, 31) t(n)
      WHERE cohort_date + CAST(n AS INTEGER) <= (SELECT max(event_date) FROM a)),
r AS (SELECT f.cohort_date, CAST(a.event_date - f.cohort_date AS INTEGER) AS day_n, count(*) AS users
      FROM a JOIN f USING (uid) GROUP BY 1, 2)
SELECT g.cohort_date, g.day_n, g.cohort_size, coalesce(r.users, 0) AS users,
       coalesce(r.users, 0) / g.cohort_size AS rate
FROM g LEFT JOIN r USING (cohort_date, day_n)"""

NEW_VS_RETURNING_SQL = "WITH " + CLEAN_ACTIONS_SQL + """,
a AS (SELECT DISTINCT uid, event_date FROM clean WHERE uid IS NOT NULL),
f AS (SELECT uid, min(event_date) AS first_date FROM a GROUP BY uid)
SELECT event_date, count(*) AS active, count(*) FILTER (WHERE event_date = first_date) AS new_users,
       count(*) - count(*) FILTER (WHERE event_date = first_date) AS returning
FROM a JOIN f USING (uid) GROUP BY event_date"""

NET_LIKES_SQL = "WITH " + CLEAN_ACTIONS_SQL + """,
l AS (SELECT * FROM clean WHERE uid IS NOT NULL AND action IN ('like', 'unlike')),
last AS (SELECT uid, aweme_id, action FROM (
  SELECT *, row_number() OVER (PARTITION BY uid, aweme_id ORDER BY ts DESC, action_id DESC) AS rn FROM l) WHERE rn = 1)
SELECT aweme_id, count(*) FILTER (WHERE action = 'like') AS like_events,
       count(*) FILTER (WHERE action = 'unlike') AS unlike_events,
       (SELECT count(*) FROM last WHERE last.aweme_id = l.aweme_id AND last.action = 'like') AS likers
FROM l GROUP BY aweme_id"""

WATCH_FUNNEL_SQL = "WITH " + CLEAN_ACTIONS_SQL + """,
c AS (SELECT * FROM clean WHERE uid IS NOT NULL),
s1 AS (SELECT uid, aweme_id, min(ts) AS t FROM c WHERE action = 'play' GROUP BY 1, 2),
s2 AS (SELECT c.uid, c.aweme_id, min(c.ts) AS t FROM c JOIN s1 USING (uid, aweme_id) WHERE c.action = 'finish' AND c.ts > s1.t GROUP BY 1, 2),
s3 AS (SELECT c.uid, c.aweme_id, min(c.ts) AS t FROM c JOIN s2 USING (uid, aweme_id) WHERE c.action = 'like' AND c.ts > s2.t GROUP BY 1, 2),
s4 AS (SELECT c.uid, c.aweme_id, min(c.ts) AS t FROM c JOIN s3 USING (uid, aweme_id) WHERE c.action = 'share' AND c.ts > s3.t GROUP BY 1, 2),
u AS (SELECT 1 AS step, 'play' AS action, count(*) AS pairs FROM s1
      UNION ALL SELECT 2, 'finish', count(*) FROM s2
      UNION ALL SELECT 3, 'like', count(*) FROM s3
      UNION ALL SELECT 4, 'share', count(*) FROM s4)
SELECT CAST(step AS INTEGER) AS step, action, pairs, pairs / (SELECT pairs FROM u WHERE step = 1) AS conversion FROM u"""

SUSPICIOUS_USERS_SQL = "WITH " + CLEAN_ACTIONS_SQL + """,
c AS (SELECT * FROM clean WHERE uid IS NOT NULL),
f AS (SELECT uid, max(n) AS max_events_60s FROM (
  SELECT uid, count(*) OVER (PARTITION BY uid ORDER BY epoch_us(ts) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n FROM c
) GROUP BY uid),
d AS (SELECT uid, max(n) AS max_events_day FROM (SELECT uid, event_date, count(*) AS n FROM c GROUP BY 1, 2) GROUP BY uid)
SELECT uid, max_events_60s, max_events_day FROM f JOIN d USING (uid)
WHERE max_events_60s >= 60 OR max_events_day >= 2000"""

INGEST_ACTIONS_SQL = """
WITH firsts AS (
  SELECT *, lower(trim(action)) AS act FROM (
    SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY received_at) AS rn FROM actions) WHERE rn = 1
), parsed AS (
  SELECT *, TRY_CAST(ext AS JSON) AS j FROM firsts
  WHERE act IN ('play', 'finish', 'like', 'unlike', 'comment', 'share', 'collect', 'follow')
)
SELECT action_id, uid, aweme_id, act AS action, ts, received_at,
       CAST(timezone('Asia/Shanghai', ts) AS DATE) AS event_date,
       CASE WHEN act IN ('play', 'finish') AND watch_ms BETWEEN 0 AND 3600000 THEN watch_ms END AS watch_ms,
       device, app_version,
       coalesce(json_type(j) = 'OBJECT', false) AS ext_valid,
       CASE WHEN json_type(j, '$.enter_from') = 'VARCHAR' THEN j ->> '$.enter_from' END AS enter_from,
       CASE WHEN json_type(j, '$.pos') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.pos' AS INTEGER) END AS pos
FROM parsed"""

LATE_ARRIVAL_REPORT_SQL = LATE_ARRIVAL_SQL
