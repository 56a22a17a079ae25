"""Videos that share most of their audience, for a watch-next list.

Two videos are related when at least three people watched both. Listing the pairs
of every viewer is quadratic in what the viewer watched, which a bot that played
100,000 videos turns into billions of pairs. Most of these lead nowhere: a pair
with three common viewers has at least one besides the two most active viewers of
either video. So very active viewers are left out where they are among a video's
two most active ones, and are counted afterwards for the pairs that others found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.topn import top_n
from reelflow.plans.actions import load_clean_actions
from reelflow.session import stored

LEAST_SHARED = 3
#: Videos beyond which a viewer counts as very active; also the most videos whose pairs one unit of work lists.
ACTIVE = 1000


def _pairs(views: DataFrame, block: int) -> DataFrame:
    """Every two videos ``a`` < ``b`` of one viewer, once per viewer.

    A viewer's videos are dealt into blocks, and each two blocks are joined apart.
    The column ``apart`` of ``views`` is added up over both videos.
    """
    blocks = views.groupBy("uid").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    rows = views.join(blocks, "uid").withColumn("own", F.pmod(F.xxhash64("aweme_id"), F.col("blocks")).cast("int"))
    other = lambda first, last: F.explode(F.sequence(first, last))
    left = rows.select("uid", F.col("own").alias("i"), other(F.col("own"), F.col("blocks") - 1).alias("j"), F.col("aweme_id").alias("x"), F.col("apart").alias("apart_x"))
    right = rows.select("uid", other(F.lit(0), F.col("own")).alias("i"), F.col("own").alias("j"), F.col("aweme_id").alias("y"), F.col("apart").alias("apart_y"))
    both = left.join(right, ["uid", "i", "j"]).filter((F.col("i") < F.col("j")) | (F.col("x") < F.col("y")))
    return both.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), (F.col("apart_x") + F.col("apart_y")).alias("apart"))


def shared_viewers(views: DataFrame, least: int = LEAST_SHARED, active: int = ACTIVE) -> DataFrame:
    """Pairs of videos ``a`` < ``b`` with at least ``least`` common viewers, their number ``shared`` and both videos' viewers.

    ``views`` has each (uid, aweme_id) once. The result is exact for any ``active``.
    """
    sizes = stored(views.groupBy("aweme_id").agg(F.count(F.lit(1)).alias("viewers")).filter(F.col("viewers") >= least), "video-viewers")
    views = stored(views.join(sizes, "aweme_id", "left_semi").select("uid", "aweme_id"), "video-views")
    busy = stored(views.groupBy("uid").agg(F.count(F.lit(1)).alias("videos")).filter(F.col("videos") > active), "busy-viewers")
    most_active = top_n(views.join(busy, "uid"), "aweme_id", [F.desc("videos"), F.desc("uid")], least - 1)
    apart = stored(most_active.select("uid", "aweme_id"), "views-apart")

    n_apart = apart.groupBy("aweme_id").agg(F.count(F.lit(1)).cast("byte").alias("apart"))
    paired = views.join(apart, ["uid", "aweme_id"], "left_anti").join(n_apart, "aweme_id", "left").fillna(0, ["apart"])
    found = _pairs(paired, active).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("apart"))
    # Most pairs have one common viewer by chance and stay below ``least`` even with all views set apart.
    found = found.filter(F.col("n") + F.col("apart") >= least).drop("apart")
    if apart.limit(1).count():
        found = stored(found, "video-pairs")
        # Views set apart count where the viewer also watched the pair's other video; those of both videos count once.
        seen_a = found.join(apart.withColumnRenamed("aweme_id", "a"), "a").select("a", "b", "uid", F.col("b").alias("aweme_id"))
        seen_b = found.join(apart.withColumnRenamed("aweme_id", "b"), "b").select("a", "b", "uid", F.col("a").alias("aweme_id"))
        more = seen_a.unionByName(seen_b).join(views, ["uid", "aweme_id"], "left_semi").select("a", "b", "uid").distinct()
        found = found.unionByName(more.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))).groupBy("a", "b").agg(F.sum("n").alias("n"))
    size = lambda video: sizes.select(F.col("aweme_id").alias(video), F.col("viewers").alias(f"viewers_{video}"))
    return found.filter(F.col("n") >= least).withColumnRenamed("n", "shared").join(size("a"), "a").join(size("b"), "b")


def related_videos(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Per video, the ``n`` others with the greatest share of common viewers among the viewers of either."""
    plays = load_clean_actions(spark, root).filter((F.col("action") == "play") & F.col("uid").isNotNull())
    pairs = shared_viewers(plays.select("uid", "aweme_id").distinct())
    overlap = F.col("shared") / (F.col("viewers_a") + F.col("viewers_b") - F.col("shared"))
    sides = F.explode(F.array(*[F.struct(F.col(x).alias("aweme_id"), F.col(y).alias("related_id")) for x, y in ("ab", "ba")]))
    both = pairs.select(sides.alias("v"), "shared", overlap.alias("overlap")).select("v.*", "shared", "overlap")
    best = top_n(both, "aweme_id", [F.desc("overlap"), F.asc("related_id")], n)
    return best.select("aweme_id", F.col("rank").cast("int"), "related_id", "shared", "overlap")


RELATED_VIDEOS_SQL = """WITH p AS (SELECT DISTINCT uid, aweme_id FROM (SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY received_at) AS rn FROM actions)
  WHERE rn = 1 AND uid IS NOT NULL AND lower(trim(action)) = 'play'),
v AS (SELECT aweme_id, count(*) AS n FROM p GROUP BY aweme_id),
s AS (SELECT x.aweme_id, y.aweme_id AS related_id, count(*) AS shared FROM p x JOIN p y ON x.uid = y.uid AND x.aweme_id <> y.aweme_id GROUP BY ALL HAVING count(*) >= 3),
o AS (SELECT s.*, shared / (v.n + w.n - shared) AS overlap FROM s JOIN v USING (aweme_id) JOIN v w ON w.aweme_id = related_id)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY aweme_id ORDER BY overlap DESC, related_id) AS rank FROM o) WHERE rank <= 20"""
