"""Follow graph jobs: current edges, mutual pairs, follower growth, recommendations,
influence (PageRank) and communities (connected components).

Every job starts from the follow events of ordered pairs (follower, followee).
A pair's events are few, so per-pair windows are cheap and hash-partition
evenly even when one creator gains a large share of all follows: the pair,
not the creator, is the partition key. Per-creator results are aggregations
with a map-side partial step, so a hugely followed creator is reduced before
the shuffle.

PageRank stores the edge table once, hash-partitioned by source, and joins it in
each round with the current value of every node. Communities are found by
contracting links, in about log(n) rounds for the longest chain of n links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow import LOCAL_TZ
from reelflow.functions.time import local_date
from reelflow.operators.components import connected_components
from reelflow.operators.topn import top_n
from reelflow.session import checkpoint_root, fixed_plans, stored
from reelflow.sources.tables import read_table

PAIR = ["follower_uid", "followee_uid"]


def follow_events(follows: DataFrame) -> DataFrame:
    """Follow and unfollow events with ``op`` trimmed and lower-cased; self-follows and other ops left out."""
    op = F.lower(F.trim(F.col("op")))
    return (
        follows.withColumn("op", op)
        .filter(F.col("op").isin("follow", "unfollow") & (F.col("follower_uid") != F.col("followee_uid")))
    )


def current_edges_of(events: DataFrame) -> DataFrame:
    """Pairs whose last event (by ts, then event_id) is a follow, with ``since``.

    ``since`` is the time of the first follow after the pair's last unfollow
    (or its first follow), so repeated follows do not move it.
    """
    w = Window.partitionBy(*PAIR)
    key = F.struct("ts", "event_id")
    rows = events.select(
        *PAIR, "ts", "op", key.alias("_k"),
        F.max(F.struct("ts", "event_id", "op")).over(w).getField("op").alias("_last_op"),
        F.max(F.when(F.col("op") == "unfollow", key)).over(w).alias("_last_unfollow"),
    )
    after = F.col("_last_unfollow").isNull() | (F.col("_k") > F.col("_last_unfollow"))
    return (
        rows.filter((F.col("_last_op") == "follow") & (F.col("op") == "follow") & after)
        .groupBy(*PAIR)
        .agg(F.min("ts").alias("since"))
    )


def load_current_edges(spark: SparkSession, root: str) -> DataFrame:
    return current_edges_of(follow_events(read_table(spark, root, "follows")))


def current_follow_graph(spark: SparkSession, root: str) -> DataFrame:
    """The current follow edges (see :func:`write_follow_graph` to persist them)."""
    return load_current_edges(spark, root)


def write_follow_graph(spark: SparkSession, root: str, out: str) -> None:
    """Write the current edge table, bucketed by follower through its hash partitioning."""
    edges = load_current_edges(spark, root)
    edges.repartition("follower_uid").write.mode("overwrite").parquet(out)


def mutual_follows(spark: SparkSession, root: str) -> DataFrame:
    """Unordered pairs that follow each other; ``since`` is the later of the two edges' since."""
    edges = load_current_edges(spark, root)
    a = edges.alias("a")
    b = edges.alias("b")
    cond = (
        (F.col("a.follower_uid") == F.col("b.followee_uid"))
        & (F.col("a.followee_uid") == F.col("b.follower_uid"))
        & (F.col("a.follower_uid") < F.col("a.followee_uid"))
    )
    return a.join(b, cond).select(
        F.col("a.follower_uid").alias("uid_a"),
        F.col("a.followee_uid").alias("uid_b"),
        F.greatest("a.since", "b.since").alias("since"),
    )


def creator_follower_growth(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Per creator and local day: followers gained, lost, net and held at the day's end.

    A pair starts not following; a follow while not following is a gain and an
    unfollow while following a loss. The state before an event is whether the
    pair's previous event was a follow.
    """
    events = follow_events(read_table(spark, root, "follows"))
    w = Window.partitionBy(*PAIR).orderBy("ts", "event_id")
    was_following = F.coalesce(F.lag("op").over(w) == "follow", F.lit(False))
    steps = events.select(
        "followee_uid",
        local_date("ts", tz).alias("day"),
        ((F.col("op") == "follow") & ~was_following).cast("int").alias("_gain"),
        ((F.col("op") == "unfollow") & was_following).cast("int").alias("_loss"),
    )
    daily = (
        steps.groupBy("followee_uid", "day")
        .agg(F.sum("_gain").cast("bigint").alias("gained"), F.sum("_loss").cast("bigint").alias("lost"))
        .filter((F.col("gained") > 0) | (F.col("lost") > 0))
    )
    # One row per (creator, day with a change): the running sum is over days, not events.
    upto = Window.partitionBy("followee_uid").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "followee_uid", "day", "gained", "lost",
        (F.col("gained") - F.col("lost")).alias("net"),
        F.sum(F.col("gained") - F.col("lost")).over(upto).cast("bigint").alias("followers"),
    )


def two_hop_counts(edges: DataFrame, least: int) -> DataFrame:
    """Per ``uid`` and ``candidate_uid``: ``via``, how many accounts that ``uid`` follows follow the candidate, where at least ``least``.

    An account that very many follow and that follows many itself would give a path
    for each pair of these. A pair with two accounts between has one besides the
    account that follows most among those ``uid`` follows. So that one is left out of
    the paths, and counted afterwards for the pairs that others found.
    """
    follows = edges.groupBy(F.col("follower_uid").alias("_via")).agg(F.count(F.lit(1)).alias("_n"))
    first = edges.select(F.col("follower_uid").alias("uid"), F.col("followee_uid").alias("_via")).join(follows, "_via")
    most = F.max(F.struct("_n", "_via")).over(Window.partitionBy("uid")).getField("_via")
    apart = most if least > 1 else F.lit(None).cast("long")
    first = first.select("uid", "_via", apart.alias("_apart")).filter(~F.col("_via").eqNullSafe(F.col("_apart")))
    second = edges.select(F.col("follower_uid").alias("_via"), F.col("followee_uid").alias("candidate_uid"))
    paths = first.join(second, "_via").filter(F.col("uid") != F.col("candidate_uid"))
    found = paths.groupBy("uid", "candidate_uid", "_apart").agg(F.count(F.lit(1)).alias("_found"))
    also = second.select(F.col("_via").alias("_apart"), "candidate_uid", F.lit(1).alias("_also"))
    via = F.col("_found") + F.coalesce("_also", F.lit(0))
    return found.join(also, ["_apart", "candidate_uid"], "left").select("uid", "candidate_uid", via.alias("via")).filter(F.col("via") >= least)


def follow_recommendations(spark: SparkSession, root: str, n: int = 10, min_via: int = 2) -> DataFrame:
    """Up to n accounts per user, ranked by how many accounts the user follows already follow them.

    :func:`two_hop_counts` counts the accounts between.
    """
    edges = stored(load_current_edges(spark, root).select(*PAIR), "follow-edges")
    counted = two_hop_counts(edges, min_via)
    followed = edges.select(F.col("follower_uid").alias("uid"), F.col("followee_uid").alias("candidate_uid"))
    fresh = counted.join(followed, ["uid", "candidate_uid"], "left_anti")
    ranked = top_n(fresh, "uid", [F.col("via").desc(), F.col("candidate_uid").asc()], n)
    return ranked.select("uid", F.col("rank").cast("int"), "candidate_uid", "via")


# ---------------------------------------------------------------- iterative graph jobs


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             rounds_per_job: int = 15) -> DataFrame:
    """PageRank of ``nodes`` (column ``uid``) over directed ``edges`` (src, dst).

    rank(v) = (1 - d) / N + d * (sum of rank(u) / outdeg(u) over in-edges
    u -> v + dangling mass / N). With uniform teleport and uniform spreading
    of dangling mass, this is the normalised solution of the linear system
    x = (1 - d) / N + d * P^T x, where P has zero rows for nodes without
    out-edges. Iterating that system needs no global sum per round, so
    ``rounds_per_job`` rounds run as one Spark job; then the result is
    checkpointed to the shared folder (lineage never spans more than that many
    rounds) and the L1 change of the last round is checked against ``tol``.

    Edges carry 1 / outdeg(src) and are partitioned by src once; each round is
    one left join of the node values with their out-edges and one aggregation
    by destination with a map-side partial sum. Adaptive execution is off during
    the rounds: with it a checkpoint loses its partitioning and every round would
    move all edges again. Each round shrinks the change by the damping factor, so
    the loop ends.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    parts = _partitions(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("uid", F.lit(None).cast("double").alias("rank"))
    with fixed_plans(spark):
        values = _iterate_rank(nodes, edges, n, damping, tol, rounds_per_job, parts)
    total = values.agg(F.sum("x")).first()[0]
    return values.select("uid", (F.col("x") / F.lit(total)).alias("rank"))


def _iterate_rank(nodes: DataFrame, edges: DataFrame, n: int, damping: float, tol: float, rounds_per_job: int, parts: int) -> DataFrame:
    """Node values ``x`` (uid, x) of the linear system of :func:`pagerank`."""
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = (
        edges.join(outdeg, "src")
        .select("src", "dst", (F.lit(damping) / F.col("_deg")).alias("w"))
        .repartition(parts, "src")
        .checkpoint()
    )
    teleport = (1.0 - damping) / n
    values = nodes.select("uid", F.lit(1.0 / n).alias("x")).repartition(parts, "uid").checkpoint()

    def step(x: DataFrame) -> DataFrame:
        # Each node sends x * w along its out-edges and a zero to itself, so
        # every node appears in the result; its previous value rides along.
        sent = x.join(weighted, x.uid == weighted.src, "left").select(
            F.explode(F.array(
                F.struct(F.col("dst").alias("node"), (F.col("x") * F.col("w")).alias("c"),
                         F.lit(None).cast("double").alias("old")),
                F.struct(F.col("uid").alias("node"), F.lit(0.0).alias("c"), F.col("x").alias("old")),
            )).alias("m")
        ).select("m.*").filter(F.col("node").isNotNull())
        return sent.groupBy("node").agg(
            (F.lit(teleport) + F.sum("c")).alias("x"), F.max("old").alias("_old")
        ).withColumnRenamed("node", "uid")

    while True:
        x = values
        for _ in range(rounds_per_job):
            x = step(x.select("uid", "x"))
        values = x.checkpoint()
        change = values.agg(F.sum(F.abs(F.col("x") - F.col("_old")))).first()[0]
        if change < tol:
            return values


def influence_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank (damping 0.85) of every account and every user in a current edge."""
    edges = load_current_edges(spark, root).select(F.col("follower_uid").alias("src"), F.col("followee_uid").alias("dst"))
    accounts = read_table(spark, root, "accounts").select("uid")
    nodes = (
        accounts.unionByName(edges.select(F.col("src").alias("uid")))
        .unionByName(edges.select(F.col("dst").alias("uid")))
        .filter(F.col("uid").isNotNull())
        .distinct()
    )
    return pagerank(nodes, edges)


def follow_communities(spark: SparkSession, root: str) -> DataFrame:
    """Connected communities of the current follow graph taken as undirected links."""
    edges = load_current_edges(spark, root)
    links = edges.select(F.col("follower_uid").alias("a"), F.col("followee_uid").alias("b"))
    labels = connected_components(links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("uid"), F.col("component").alias("component_id"), F.col("component_size").cast("bigint")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

FOLLOW_EDGES_SQL = """
ev AS (
  SELECT event_id, follower_uid, followee_uid, lower(trim(op)) AS op, ts FROM follows
  WHERE lower(trim(op)) IN ('follow', 'unfollow') AND follower_uid <> followee_uid
),
last_ev AS (
  SELECT follower_uid, followee_uid, arg_max(op, (ts, event_id)) AS last_op,
         max((ts, event_id)) FILTER (WHERE op = 'unfollow') AS lu
  FROM ev GROUP BY 1, 2
),
edges AS (
  SELECT e.follower_uid, e.followee_uid, min(e.ts) AS since
  FROM ev e JOIN last_ev l USING (follower_uid, followee_uid)
  WHERE l.last_op = 'follow' AND e.op = 'follow' AND (l.lu IS NULL OR (e.ts, e.event_id) > l.lu)
  GROUP BY 1, 2
)"""

CURRENT_FOLLOW_GRAPH_SQL = "WITH " + FOLLOW_EDGES_SQL + " SELECT * FROM edges"

MUTUAL_FOLLOWS_SQL = "WITH " + FOLLOW_EDGES_SQL + """
SELECT a.follower_uid AS uid_a, a.followee_uid AS uid_b, greatest(a.since, b.since) AS since
FROM edges a JOIN edges b ON a.follower_uid = b.followee_uid AND a.followee_uid = b.follower_uid
WHERE a.follower_uid < a.followee_uid"""

CREATOR_FOLLOWER_GROWTH_SQL = """
WITH ev AS (
  SELECT event_id, follower_uid, followee_uid, lower(trim(op)) AS op, ts FROM follows
  WHERE lower(trim(op)) IN ('follow', 'unfollow') AND follower_uid <> followee_uid
),
st AS (
  SELECT followee_uid, CAST(timezone('Asia/Shanghai', ts) AS DATE) AS day, op,
         coalesce(lag(op) OVER (PARTITION BY follower_uid, followee_uid ORDER BY ts, event_id) = 'follow', false) AS was
  FROM ev
),
d AS (
  SELECT followee_uid, day,
         count(*) FILTER (WHERE op = 'follow' AND NOT was) AS gained,
         count(*) FILTER (WHERE op = 'unfollow' AND was) AS lost
  FROM st GROUP BY 1, 2 HAVING gained > 0 OR lost > 0
)
SELECT followee_uid, day, gained, lost, gained - lost AS net,
       CAST(sum(gained - lost) OVER (PARTITION BY followee_uid ORDER BY day) AS BIGINT) AS followers
FROM d"""

FOLLOW_RECOMMENDATIONS_SQL = "WITH " + FOLLOW_EDGES_SQL + """,
c AS (
  SELECT a.follower_uid AS uid, b.followee_uid AS candidate_uid, count(*) AS via
  FROM edges a JOIN edges b ON a.followee_uid = b.follower_uid
  WHERE a.follower_uid <> b.followee_uid
  GROUP BY 1, 2 HAVING count(*) >= 2
),
f AS (
  SELECT * FROM c ANTI JOIN edges e ON c.uid = e.follower_uid AND c.candidate_uid = e.followee_uid
)
SELECT uid, rank, candidate_uid, via FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY uid ORDER BY via DESC, candidate_uid) AS INTEGER) AS rank FROM f
) WHERE rank <= 10"""
