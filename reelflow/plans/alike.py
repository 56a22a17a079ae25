"""Accounts that behave alike: those that like the same videos, and those that act in step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.operators.components import connected_components
from reelflow.operators.topn import top_n
from reelflow.plans.actions import CLEAN_ACTIONS_SQL, load_clean_actions, net_like_pairs
from reelflow.session import stored

# ---------------------------------------------------------------- similar taste


def similar_sets(items: DataFrame, owner: str, item: str, percent: int, least_items: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of owners whose sets' Jaccard similarity is at least ``percent`` percent, with ``jaccard``.

    ``items`` has each (owner, item) once; owners with fewer than ``least_items`` take no
    part. No pair is missed: two such sets differ in so few items that they share one
    of each other's rarest, and only those are joined. An item that nearly everybody
    has is thus hardly ever one that pairs meet by.
    """
    rows = items.select(F.col(owner).alias("id"), F.col(item).alias("item"))
    sizes = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_items)
    rows = stored(rows.join(sizes, "id"), "sized-items")
    common = stored(rows.groupBy("item").agg(F.count(F.lit(1)).alias("owners")).filter("owners > 1"), "item-owners")
    by_rarity = Window.partitionBy("id").orderBy(F.coalesce("owners", F.lit(1)), "item")
    ranked = rows.join(common, "item", "left").withColumn("position", F.row_number().over(by_rarity))
    # The rarest n - ceil(n * percent / 100) + 1 items of a set; an item of one owner leads nowhere.
    rarest = F.col("n") - F.ceil(F.col("n") * percent / F.lit(100)) + 1
    keys = stored(ranked.filter((F.col("position") <= rarest) & F.col("owners").isNotNull()).select("item", "id", "n"), "rarest-items")

    one, other = (keys.select("item", F.col("id").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    alike_in_size = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    candidates = one.join(other, "item").filter((F.col("a") < F.col("b")) & alike_in_size).select("a", "b").distinct()
    sets = stored(rows.groupBy("id").agg(F.collect_list("item").alias("items")), "item-sets")
    both = candidates.join(sets.toDF("a", "items_a"), "a").join(sets.toDF("b", "items_b"), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("items_a", "items_b")).alias("shared"), (F.size("items_a") + F.size("items_b")).alias("total"))
    union = F.col("total") - F.col("shared")
    return shared.filter(F.col("shared") * 100 >= union * percent).select("a", "b", (F.col("shared") / union).alias("jaccard"))


def approx_user_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of users with at least five liked videos each, of which they share three fifths or more.

    The similarity is exact, as checking the few candidates costs little.
    """
    likes = net_like_pairs(load_clean_actions(spark, root)).filter("liked")
    return similar_sets(likes, "uid", "aweme_id", 60, 5).toDF("uid_a", "uid_b", "jaccard_est")


# ---------------------------------------------------------------- acting in step

STEP_US = 600_000_000
LEAST_VIDEOS = 3
#: Spans of action beyond which a video counts as crowded.
CROWDED = 1000


def _side(spans: DataFrame, user: str) -> DataFrame:
    return spans.select(F.col("uid").alias(user), "aweme_id", "slot", F.col("first_us").alias(f"first_{user}"), F.col("last_us").alias(f"last_{user}"))


def _in_step(one: DataFrame, spans: DataFrame, on: list[str], width_us: int) -> DataFrame:
    """Spans of ``one`` (of users ``a``) with those of other users ``b`` on the video at most ``width_us`` away.

    Spans lie in time slots of that width, so only the same and the neighbouring slots matter.
    """
    near = _side(spans, "b").withColumn("slot", F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)))
    gap = F.greatest(F.col("first_b") - F.col("last_a"), F.col("first_a") - F.col("last_b"))
    return one.join(near, on).filter((F.col("a") < F.col("b")) & (gap <= width_us))


def partners_in_step(actions: DataFrame, least: int = LEAST_VIDEOS, width_us: int = STEP_US, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``a`` < ``b`` of users who acted within ``width_us`` of each other on at least ``least`` videos.

    ``actions`` has ``uid``, ``aweme_id`` and ``ts``. On a viral video nearly everybody is in
    step with somebody, and most such pairs lead nowhere: of ``least`` common videos
    one is not among the most crowded ones of either user. So each user's ``least`` - 1
    most crowded videos are left out at first and looked up for the pairs that the
    others found. The result is the same for any ``crowded``.
    """
    us = F.unix_micros("ts")
    spans = stored(
        actions.groupBy("uid", "aweme_id", F.floor(us / width_us).alias("slot")).agg(F.min(us).alias("first_us"), F.max(us).alias("last_us")), "action-spans"
    )
    busy = stored(spans.groupBy("aweme_id").agg(F.count(F.lit(1)).alias("spans")).filter(F.col("spans") > crowded), "crowded-videos")
    seen = spans.join(busy, "aweme_id").select("uid", "aweme_id", "spans").distinct()
    apart = stored(top_n(seen, "uid", [F.desc("spans"), F.desc("aweme_id")], least - 1).select("uid", "aweme_id"), "videos-apart")

    rest = stored(spans.join(apart, ["uid", "aweme_id"], "left_anti"), "spans-to-pair")
    met = _in_step(_side(rest, "a"), rest, ["aweme_id", "slot"], width_us).select("a", "b", "aweme_id").distinct()
    counts = stored(met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")), "users-in-step")
    found = counts.filter(F.col("n") >= least).select("a", "b")
    if apart.limit(1).count():
        short = counts.filter(F.col("n") < least)
        open_a, open_b = (short.join(apart.withColumnRenamed("uid", x), x).select("a", "b", "n", "aweme_id") for x in "ab")
        asked = open_a.unionByName(open_b).distinct().join(_side(spans, "a"), ["a", "aweme_id"])
        more = _in_step(asked, spans, ["b", "aweme_id", "slot"], width_us).select("a", "b", "n", "aweme_id").distinct()
        enough = more.groupBy("a", "b", "n").agg(F.count(F.lit(1)).alias("more")).filter(F.col("n") + F.col("more") >= least)
        found = found.unionByName(enough.select("a", "b"))
    return found


def coordinated_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Users who acted within ten minutes of another one on three videos or more: their group, its size and their own partners."""
    actions = load_clean_actions(spark, root).filter(F.col("uid").isNotNull())
    pairs = stored(partners_in_step(actions), "partners")
    own = pairs.select(F.explode(F.array("a", "b")).alias("uid")).groupBy("uid").agg(F.count(F.lit(1)).alias("partners"))
    groups = stored(connected_components(pairs).select(F.col("id").alias("uid"), F.col("component").alias("group_id")), "account-groups")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").join(own, "uid").select("uid", "group_id", "group_size", "partners")


# ---------------------------------------------------------------- reference SQL

APPROX_USER_SIMILARITY_SQL = f"""WITH {CLEAN_ACTIONS_SQL},
l AS (SELECT uid, aweme_id FROM clean WHERE uid IS NOT NULL AND action IN ('like', 'unlike') GROUP BY ALL HAVING arg_max(action, (ts, action_id)) = 'like'),
n AS (SELECT uid, count(*) AS n FROM l GROUP BY uid HAVING count(*) >= 5),
s AS (SELECT a.uid AS uid_a, b.uid AS uid_b, count(*) AS shared FROM l a JOIN l b ON a.aweme_id = b.aweme_id AND a.uid < b.uid GROUP BY ALL)
SELECT uid_a, uid_b, shared / (a.n + b.n - shared) AS jaccard_est FROM s JOIN n a ON a.uid = uid_a JOIN n b ON b.uid = uid_b
WHERE 5 * shared >= 3 * (a.n + b.n - shared)"""

COORDINATED_ACCOUNTS_SQL = f"""WITH RECURSIVE {CLEAN_ACTIONS_SQL},
k AS (SELECT uid, aweme_id, epoch_us(ts) AS us FROM clean WHERE uid IS NOT NULL),
p AS (SELECT a.uid AS a, b.uid AS b FROM k a JOIN k b ON a.aweme_id = b.aweme_id AND a.uid <> b.uid AND b.us BETWEEN a.us - 600000000 AND a.us + 600000000
  GROUP BY ALL HAVING count(DISTINCT a.aweme_id) >= 3),
r AS (SELECT a AS uid, a AS reached FROM p UNION SELECT r.uid, p.b FROM r JOIN p ON p.a = r.reached),
g AS (SELECT uid, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM r GROUP BY uid)
SELECT *, (SELECT count(*) FROM p WHERE p.a = g.uid) AS partners FROM g"""
