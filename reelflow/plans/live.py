"""Live-room jobs: viewers' visits, the review of each broadcast and the daily path from entering to paying.

Viewers' apps report when they enter and leave a room. Events are delivered more
than once, leaves get lost, and a viewer who reconnects enters again without a
leave. A visit therefore has a known end only where the viewer's next event in
the room is a leave.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow import LOCAL_TZ
from reelflow.functions.time import local_date
from reelflow.operators.intervals import latest_before, peak_overlap
from reelflow.plans.gifts import load_orders
from reelflow.session import scratch_path
from reelflow.sources.sinks import write_partitions
from reelflow.sources.tables import read_table

VIEW_FIELDS = ("room_id", "uid", "ts", "op")
VISIT_COLUMNS = ["visit_id", "room_id", "uid", "entered_at", "left_at", "watch_ms", "visit_date"]


def unique_events(views: DataFrame) -> DataFrame:
    """One row per event_id (copies are identical; the greatest struct is taken), with ``op`` trimmed and in lower case."""
    agg = views.groupBy("event_id").agg(F.max(F.struct(*VIEW_FIELDS)).alias("_e"))
    return agg.select("event_id", "_e.room_id", "_e.uid", "_e.ts", F.lower(F.trim("_e.op")).alias("op"))


def is_known(op: str = "op"):
    return F.coalesce(F.col(op).isin("enter", "leave"), F.lit(False))


def viewer_events(views: DataFrame) -> DataFrame:
    """Valid events of known viewers; guests have no uid."""
    return unique_events(views).filter(is_known() & F.col("uid").isNotNull())


def visits_of(views: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """One row per enter; the visit ends at the viewer's next event in the room if that is a leave."""
    in_room = Window.partitionBy("room_id", "uid").orderBy("ts", "event_id")
    events = viewer_events(views).withColumn("_next", F.lead(F.struct("op", "ts")).over(in_room))
    left_at = F.when(F.col("_next.op") == "leave", F.col("_next.ts"))
    watched_us = F.unix_micros(left_at) - F.unix_micros("ts")
    return events.filter(F.col("op") == "enter").select(
        F.col("event_id").alias("visit_id"), "room_id", "uid", F.col("ts").alias("entered_at"), left_at.alias("left_at"),
        F.floor(watched_us / 1000).cast("bigint").alias("watch_ms"), local_date("ts", tz).alias("visit_date"),
    )


def invalid_events_of(views: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Events that are neither an enter nor a leave, with the reason."""
    rows = unique_events(views).filter(~is_known())
    return rows.select("event_id", *VIEW_FIELDS, local_date("ts", tz).alias("event_date"), F.lit("unknown_op").alias("reason"))


def write_visit_tables(spark: SparkSession, root: str, out: str, quarantine: str, tz: str = LOCAL_TZ) -> None:
    """Write the visit table partitioned by ``visit_date`` and the invalid events with their reason.

    Only the days present are replaced, so a rerun on the same input leaves the same tables.
    """
    raw = read_table(spark, root, "live_views")
    write_partitions(visits_of(raw, tz), out, "visit_date")
    write_partitions(invalid_events_of(raw, tz), quarantine, "event_date")


def live_room_visits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the tables ``visits`` and ``invalid_events`` under ``out`` and return the visits.

    ``out`` defaults to a new folder under the shared checkpoint folder.
    """
    out = out or scratch_path(spark, "live-visits")
    visits = os.path.join(out, "visits")
    write_visit_tables(spark, root, visits, os.path.join(out, "invalid_events"))
    schema = visits_of(read_table(spark, root, "live_views")).schema
    return spark.read.schema(schema).parquet(visits).select(*VISIT_COLUMNS)


def live_broadcast_report(spark: SparkSession, root: str) -> DataFrame:
    """Per room: visits, viewers, the peak of viewers at once, mean watch time, income, payers and their share of the viewers."""
    visits = visits_of(read_table(spark, root, "live_views"))
    paid = ~F.col("refunded")
    # Visits and orders are first added up per person and room, so no join is needed to find payers who visited.
    came = visits.select("room_id", "uid", F.lit(1).alias("visits"), (F.unix_micros("left_at") - F.unix_micros("entered_at")).alias("watched_us"))
    gave = load_orders(spark, root).select("room_id", F.col("sender_uid").alias("uid"), F.when(paid, F.col("amount")).alias("diamonds"), paid.cast("int").alias("payer"))
    people = came.unionByName(gave, allowMissingColumns=True).groupBy("room_id", "uid").agg(
        F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"), F.count("watched_us").alias("closed"), F.sum("watched_us").alias("watched_us"),
        F.sum("diamonds").alias("diamonds"), F.coalesce(F.max("payer"), F.lit(0)).alias("payer"),
    )
    rooms = people.groupBy("room_id").agg(
        F.sum("visits").alias("visits"), F.count_if(F.col("visits") > 0).alias("viewers"),
        (F.sum("watched_us") / F.nullif(F.sum("closed"), F.lit(0)) / 1_000_000).alias("avg_watch_s"),
        F.coalesce(F.sum("diamonds"), F.lit(0)).cast("bigint").alias("diamonds"), F.sum("payer").cast("bigint").alias("payers"),
        F.count_if((F.col("visits") > 0) & (F.col("payer") > 0)).alias("_payers_seen"),
    )
    return rooms.join(peak_overlap(visits, "room_id", "entered_at", "left_at"), "room_id", "left").select(
        "room_id", "visits", "viewers", F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak_viewers"), "peak_at", "avg_watch_s",
        "diamonds", "payers", (F.col("_payers_seen") / F.nullif(F.col("viewers"), F.lit(0))).alias("conversion"),
    )


def gift_daily_funnel(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Per local day, viewers who entered a live room, sent any gift and sent a paid gift.

    A gift counts for the day of its sender's last enter into the room, so one sent
    after midnight belongs to the evening before.
    """
    enters = viewer_events(read_table(spark, root, "live_views")).filter(F.col("op") == "enter").select("room_id", "uid", "ts", local_date("ts", tz).alias("day"))
    orders = load_orders(spark, root).select("room_id", F.col("sender_uid").alias("uid"), "ts", (~F.col("refunded")).alias("paid"))
    gifts = latest_before(orders, enters, ["room_id", "uid"], "ts", ["day"]).filter(F.col("day").isNotNull())
    steps = enters.select("day", "uid").unionByName(gifts.select("day", "uid", "paid"), allowMissingColumns=True)
    people = steps.groupBy("day", "uid").agg(F.count("paid").alias("gifts"), F.coalesce(F.bool_or("paid"), F.lit(False)).alias("paid"))
    return people.groupBy("day").agg(
        F.count(F.lit(1)).alias("entered"), F.count_if(F.col("gifts") > 0).alias("gifted"), F.count_if("paid").alias("paid")
    )


# ---------------------------------------------------------------- reference SQL

_EVENTS = """e AS (SELECT * FROM (SELECT *, lower(trim(op)) AS o, row_number() OVER (PARTITION BY event_id) AS rn FROM live_views)
  WHERE rn = 1 AND uid IS NOT NULL AND o IN ('enter', 'leave'))"""
_VISITS = f"""{_EVENTS},
n AS (SELECT *, lead(o) OVER w AS next_o, lead(ts) OVER w AS next_ts FROM e WINDOW w AS (PARTITION BY room_id, uid ORDER BY ts, event_id)),
v AS (SELECT event_id AS visit_id, room_id, uid, ts AS entered_at, CASE WHEN next_o = 'leave' THEN next_ts END AS left_at FROM n WHERE o = 'enter')"""
_ORDERS = """g AS (SELECT *, lower(trim(status)) = 'paid' AS is_paid, CAST(diamond_price AS BIGINT) * quantity AS amount
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS rn FROM live_gifts)
  WHERE rn = 1 AND quantity > 0 AND diamond_price > 0 AND lower(trim(status)) IN ('paid', 'refunded'))"""

LIVE_ROOM_VISITS_SQL = f"""WITH {_VISITS} SELECT *, (epoch_us(left_at) - epoch_us(entered_at)) // 1000 AS watch_ms,
  CAST(timezone('Asia/Shanghai', entered_at) AS DATE) AS visit_date FROM v"""

LIVE_BROADCAST_REPORT_SQL = f"""WITH {_VISITS}, {_ORDERS},
m AS (SELECT room_id, entered_at AS t, 1 AS c FROM v WHERE left_at IS NOT NULL UNION ALL SELECT room_id, left_at, -1 FROM v WHERE left_at IS NOT NULL),
o AS (SELECT room_id, t, sum(sum(c)) OVER (PARTITION BY room_id ORDER BY t) AS n FROM m GROUP BY room_id, t),
p AS (SELECT room_id, max(n) AS peak, arg_min(t, (-n, t)) AS first_t FROM o GROUP BY room_id),
a AS (SELECT room_id, count(*) AS visits, count(DISTINCT uid) AS viewers, avg(epoch_us(left_at) - epoch_us(entered_at)) / 1e6 AS avg_watch_s FROM v GROUP BY room_id),
i AS (SELECT room_id, sum(amount) FILTER (WHERE is_paid) AS diamonds, count(DISTINCT sender_uid) FILTER (WHERE is_paid) AS payers,
  count(DISTINCT sender_uid) FILTER (WHERE is_paid AND (room_id, sender_uid) IN (SELECT (room_id, uid) FROM v)) AS seen FROM g GROUP BY room_id)
SELECT room_id, coalesce(visits, 0) AS visits, coalesce(viewers, 0) AS viewers, coalesce(peak, 0) AS peak_viewers,
  CASE WHEN peak > 0 THEN first_t END AS peak_at, avg_watch_s, CAST(coalesce(diamonds, 0) AS BIGINT) AS diamonds, coalesce(payers, 0) AS payers,
  coalesce(seen, 0) / viewers AS conversion
FROM a FULL JOIN i USING (room_id) LEFT JOIN p USING (room_id)"""

GIFT_DAILY_FUNNEL_SQL = f"""WITH {_EVENTS}, {_ORDERS},
d AS (SELECT room_id, uid, ts, CAST(timezone('Asia/Shanghai', ts) AS DATE) AS day FROM e WHERE o = 'enter'),
s AS (SELECT day, sender_uid, is_paid FROM g ASOF JOIN d ON g.room_id = d.room_id AND g.sender_uid = d.uid AND g.ts >= d.ts)
SELECT day, count(DISTINCT uid) AS entered, (SELECT count(DISTINCT sender_uid) FROM s WHERE s.day = d.day) AS gifted,
  (SELECT count(DISTINCT sender_uid) FROM s WHERE s.day = d.day AND is_paid) AS paid FROM d GROUP BY day"""
