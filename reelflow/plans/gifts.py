"""Live-room gift jobs: the clean order table, room and host revenue, top gifters and whales.

Orders are delivered more than once; copies share ``order_id``. An order is
valid when quantity and unit price are positive and its status is paid or
refunded. Revenue counts paid orders; refunds are reported apart.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow import LOCAL_TZ
from reelflow.functions.time import local_date
from reelflow.operators.topn import rank_all, top_n
from reelflow.sources.tables import read_table

ORDER_FIELDS = ("room_id", "anchor_uid", "sender_uid", "gift_name", "diamond_price", "quantity", "ts", "status")

ORDER_COLUMNS = [
    "order_id", "room_id", "anchor_uid", "sender_uid", "gift_name", "diamond_price", "quantity", "amount", "ts",
    "gift_date", "refunded",
]


def unique_orders(gifts: DataFrame) -> DataFrame:
    """One row per order_id (copies are identical; the greatest struct is taken)."""
    agg = gifts.groupBy("order_id").agg(F.max(F.struct(*ORDER_FIELDS)).alias("_o"))
    return agg.select("order_id", *[F.col(f"_o.{c}").alias(c) for c in ORDER_FIELDS])


def _checked(orders: DataFrame, tz: str) -> DataFrame:
    status = F.lower(F.trim(F.col("status")))
    reason = (
        F.when(F.col("quantity") <= 0, "quantity_not_positive")
        .when(F.col("diamond_price") <= 0, "price_not_positive")
        .when(~status.isin("paid", "refunded"), "unknown_status")
    )
    return orders.select(
        "*",
        status.alias("_status"),
        reason.alias("reason"),
        (F.col("diamond_price").cast("bigint") * F.col("quantity").cast("bigint")).alias("amount"),
        local_date("ts", tz).alias("gift_date"),
    )


def clean_orders_of(gifts: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Valid orders with ``amount``, local ``gift_date`` and ``refunded``."""
    rows = _checked(unique_orders(gifts), tz).filter(F.col("reason").isNull())
    return rows.withColumn("refunded", F.col("_status") == "refunded").select(*ORDER_COLUMNS)


def invalid_orders_of(gifts: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Invalid orders (one row per order_id) with the first failed rule as ``reason``."""
    rows = _checked(unique_orders(gifts), tz).filter(F.col("reason").isNotNull())
    return rows.select("order_id", *ORDER_FIELDS, "gift_date", "reason")


def load_orders(spark: SparkSession, root: str) -> DataFrame:
    return clean_orders_of(read_table(spark, root, "live_gifts"))


def ingest_live_gifts(spark: SparkSession, root: str) -> DataFrame:
    """The clean order table (see :func:`write_gift_tables` to persist it)."""
    return load_orders(spark, root)


def write_gift_tables(spark: SparkSession, root: str, out: str, quarantine: str, tz: str = LOCAL_TZ) -> None:
    """Write the order table partitioned by ``gift_date`` and the invalid orders with their reason.

    Dynamic partition overwrite replaces only the days present, so a rerun on
    the same input leaves the same tables.
    """
    from reelflow.sources.sinks import write_partitions

    raw = read_table(spark, root, "live_gifts")
    write_partitions(clean_orders_of(raw, tz), out, "gift_date")
    write_partitions(invalid_orders_of(raw, tz), quarantine, "gift_date")


def _paid(col: str):
    return F.when(~F.col("refunded"), F.col(col))


def live_room_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per room: host, span, orders, paid and refunded diamonds, paying users and best-earning gift."""
    orders = load_orders(spark, root)
    per_gift = (
        orders.filter(~F.col("refunded"))
        .groupBy("room_id", "gift_name")
        .agg(F.sum("amount").alias("_gift_amount"))
    )
    # Best gift: greatest paid amount, ties by the smaller name (max of (amount, -name) is not
    # expressible for strings, so rank within the room; a room has few distinct gifts).
    best = top_n(per_gift, "room_id", [F.col("_gift_amount").desc(), F.col("gift_name").asc()], 1).select(
        "room_id", F.col("gift_name").alias("top_gift")
    )
    rooms = orders.groupBy("room_id").agg(
        F.min("anchor_uid").alias("anchor_uid"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(_paid("amount")), F.lit(0)).cast("bigint").alias("diamonds"),
        F.coalesce(F.sum(F.when(F.col("refunded"), F.col("amount"))), F.lit(0)).cast("bigint").alias("refunded_diamonds"),
        F.count_distinct(_paid("sender_uid")).alias("payers"),
    )
    return rooms.join(best, "room_id", "left").select(
        "room_id", "anchor_uid", "first_ts", "last_ts", "orders", "diamonds", "refunded_diamonds", "payers", "top_gift"
    )


def anchor_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per host and local day: orders, paid diamonds, paying users, rooms and the host's rank that day."""
    orders = load_orders(spark, root)
    daily = orders.groupBy("anchor_uid", "gift_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(_paid("amount")), F.lit(0)).cast("bigint").alias("diamonds"),
        F.count_distinct(_paid("sender_uid")).alias("payers"),
        F.count_distinct("room_id").alias("rooms"),
    )
    # The ranking window holds one row per host active that day.
    w = Window.partitionBy("gift_date").orderBy(F.col("diamonds").desc(), F.col("anchor_uid").asc())
    return daily.select("anchor_uid", "gift_date", "orders", "diamonds", "payers", "rooms",
                        F.row_number().over(w).cast("int").alias("rank"))


def sender_totals(orders: DataFrame) -> DataFrame:
    """Paid diamonds per (anchor_uid, sender_uid)."""
    return (
        orders.filter(~F.col("refunded"))
        .groupBy("anchor_uid", "sender_uid")
        .agg(F.sum("amount").cast("bigint").alias("diamonds"))
    )


def top_gifters(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Each host's n biggest-spending senders and their share of the host's paid diamonds."""
    per = sender_totals(load_orders(spark, root))
    totals = per.groupBy("anchor_uid").agg(F.sum("diamonds").alias("_total"))
    ranked = top_n(per, "anchor_uid", [F.col("diamonds").desc(), F.col("sender_uid").asc()], n)
    return ranked.join(totals, "anchor_uid").select(
        "anchor_uid", F.col("rank").cast("int"), "sender_uid", "diamonds", (F.col("diamonds") / F.col("_total")).alias("share")
    )


def whale_users(spark: SparkSession, root: str, top_share: float = 0.01) -> DataFrame:
    """Senders whose paid spending is in the top ``top_share`` of all paying senders.

    The threshold is the exact value at position ceil((1 - top_share) * N) of
    the ascending per-sender totals. The totals are ranked with a distributed
    sort (range partitions plus per-partition offsets), never in one task.
    """
    orders = load_orders(spark, root).filter(~F.col("refunded"))
    per = orders.groupBy("sender_uid").agg(
        F.sum("amount").cast("bigint").alias("diamonds"), F.count_distinct("anchor_uid").alias("anchors")
    ).filter(F.col("diamonds") > 0)
    n = per.count()
    if n == 0:
        return per.select("sender_uid", "diamonds", "anchors", F.lit(None).cast("bigint").alias("threshold"))
    position = math.ceil(round((1.0 - top_share) * n, 9))
    ranked = rank_all(per.select("diamonds"), [F.col("diamonds").asc()])
    threshold = ranked.filter(F.col("rank") == position).select(F.col("diamonds").alias("threshold"))
    # One row, so the broadcast is bounded.
    return per.crossJoin(F.broadcast(threshold)).filter(F.col("diamonds") >= F.col("threshold")).select(
        "sender_uid", "diamonds", "anchors", "threshold"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORDERS_SQL = """
o AS (
  SELECT DISTINCT ON (order_id) order_id, room_id, anchor_uid, sender_uid, gift_name, diamond_price, quantity,
         CAST(diamond_price AS BIGINT) * quantity AS amount, ts,
         CAST(timezone('Asia/Shanghai', ts) AS DATE) AS gift_date, lower(trim(status)) = 'refunded' AS refunded
  FROM live_gifts
  WHERE quantity > 0 AND diamond_price > 0 AND lower(trim(status)) IN ('paid', 'refunded')
  ORDER BY order_id
)"""

INGEST_LIVE_GIFTS_SQL = "WITH " + ORDERS_SQL + " SELECT * FROM o"

LIVE_ROOM_REVENUE_SQL = "WITH " + ORDERS_SQL + """,
g AS (SELECT room_id, gift_name, sum(amount) AS a FROM o WHERE NOT refunded GROUP BY 1, 2),
b AS (SELECT room_id, gift_name AS top_gift FROM (
  SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY a DESC, gift_name) AS rn FROM g) WHERE rn = 1)
SELECT room_id, min(anchor_uid) AS anchor_uid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS orders,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT refunded), 0) AS BIGINT) AS diamonds,
       CAST(coalesce(sum(amount) FILTER (WHERE refunded), 0) AS BIGINT) AS refunded_diamonds,
       count(DISTINCT sender_uid) FILTER (WHERE NOT refunded) AS payers, any_value(b.top_gift) AS top_gift
FROM o LEFT JOIN b USING (room_id) GROUP BY room_id"""

ANCHOR_DAILY_REVENUE_SQL = "WITH " + ORDERS_SQL + """,
d AS (
  SELECT anchor_uid, gift_date, count(*) AS orders,
         CAST(coalesce(sum(amount) FILTER (WHERE NOT refunded), 0) AS BIGINT) AS diamonds,
         count(DISTINCT sender_uid) FILTER (WHERE NOT refunded) AS payers, count(DISTINCT room_id) AS rooms
  FROM o GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY gift_date ORDER BY diamonds DESC, anchor_uid) AS INTEGER) AS rank FROM d"""

TOP_GIFTERS_SQL = "WITH " + ORDERS_SQL + """,
s AS (SELECT anchor_uid, sender_uid, CAST(sum(amount) AS BIGINT) AS diamonds FROM o WHERE NOT refunded GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY anchor_uid ORDER BY diamonds DESC, sender_uid) AS INTEGER) AS rank,
             diamonds / sum(diamonds) OVER (PARTITION BY anchor_uid) AS share FROM s)
SELECT anchor_uid, rank, sender_uid, diamonds, share FROM r WHERE rank <= 3"""

WHALE_USERS_SQL = "WITH " + ORDERS_SQL + """,
s AS (SELECT sender_uid, CAST(sum(amount) AS BIGINT) AS diamonds, count(DISTINCT anchor_uid) AS anchors
      FROM o WHERE NOT refunded GROUP BY 1 HAVING sum(amount) > 0),
r AS (SELECT diamonds, row_number() OVER (ORDER BY diamonds) AS pos, count(*) OVER () AS n FROM s),
t AS (SELECT diamonds AS threshold FROM r WHERE pos = CAST(ceil(0.99 * n) AS BIGINT))
SELECT sender_uid, diamonds, anchors, threshold FROM s, t WHERE diamonds >= threshold"""
