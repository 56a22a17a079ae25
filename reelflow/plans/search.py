"""Full-text search over video captions.

Captions are mostly Chinese, which has no spaces between words, so the terms are pairs
of adjacent letters or digits. What a term adds to a video's score does not depend on
the phrase searched for. The index therefore stores that share for each term and
video, and a search only adds up the shares of the phrase's terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.text import nfkc
from reelflow.operators.topn import top_n
from reelflow.plans.videos import load_current_videos
from reelflow.session import stored

#: How fast repeats of a term count less, and how much long captions are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def terms_of(text: str) -> Column:
    """All pairs of adjacent letters or digits of column ``text``, in any case and width."""
    return F.regexp_extract_all(F.lower(nfkc(text)), F.lit(r"(?=([\p{L}\p{N}]{2}))"), 1)


def is_visible(status: str = "status") -> Column:
    """Whether the video can be seen in the app: neither deleted nor private."""
    return F.lower(F.trim(status)) == "normal"


def build_caption_index(spark: SparkSession, root: str, out: str) -> None:
    """Write the search index of all visible videos with a caption to ``out``.

    It has one row per term and video with the term's share of the video's score,
    sorted by term, so that a search for few phrases skips most of the files.
    """
    videos = load_current_videos(spark, root).filter(F.col("caption").isNotNull() & is_visible())
    captions = stored(videos.select("aweme_id", terms_of("caption").alias("terms")), "caption-terms")
    n_videos, mean_terms = captions.agg(F.count(F.lit(1)), F.avg(F.size("terms"))).first()
    counts = stored(
        captions.select("aweme_id", F.size("terms").alias("length"), F.explode("terms").alias("term")).groupBy("term", "aweme_id", "length").agg(F.count(F.lit(1)).alias("times")),
        "term-counts",
    )
    holders = counts.groupBy("term").agg(F.count(F.lit(1)).alias("videos"))
    rarity = F.log(1 + (n_videos - F.col("videos") + 0.5) / (F.col("videos") + 0.5))
    slowdown = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_terms or 1.0))
    share = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + slowdown)
    shares = counts.join(holders, "term").select("term", "aweme_id", share.alias("share"))
    shares.repartitionByRange("term", "aweme_id").sortWithinPartitions("term", "aweme_id").write.mode("overwrite").parquet(out)


def search_captions(index: DataFrame, phrases: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best videos for each ``phrase`` of ``phrases``, with ``rank`` and ``score``.

    ``index`` is a table written by :func:`build_caption_index`. Videos that share no
    term with the phrase are not returned; equal scores go to the smaller id.
    """
    wanted = phrases.select("phrase").distinct().select("phrase", F.explode(F.array_distinct(terms_of("phrase"))).alias("term"))
    scores = index.join(wanted, "term").groupBy("phrase", "aweme_id").agg(F.round(F.sum("share"), 6).alias("score"))
    best = top_n(scores, "phrase", [F.desc("score"), F.asc("aweme_id")], n)
    return best.select("phrase", F.col("rank").cast("int"), "aweme_id", "score")
