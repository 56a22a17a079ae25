"""Approximate summaries and a reproducible stratified sample of the clean action log.

The sketches are Spark's built-in aggregates: HyperLogLog for distinct
counts and the Greenwald-Khanna summary behind ``percentile_approx`` for
quantiles. Both merge partial states across tasks, so memory per group is
bounded however many rows a hot video has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.operators.joins import broadcast_if_small
from reelflow.plans.actions import CLEAN_ACTIONS_SQL, load_clean_actions
from reelflow.session import stored

# Distinct-count sketches have up to 2 to the power of this many registers, for a standard error of 0.8 %.
DISTINCT_LOG_SIZE = 14
# Accuracy of percentile_approx: the rank error is at most 1 / ACCURACY of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_viewers(spark: SparkSession, root: str, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Per video and local day with clean actions: estimated distinct signed-in viewers.

    Most videos have few viewers a day. The sketch starts as a short list of hashes
    and grows with them, so such groups stay small in memory and in the shuffle.
    """
    clean = load_clean_actions(spark, root)
    viewer = F.when(F.col("action") == "play", F.col("uid"))
    return clean.groupBy("aweme_id", "event_date").agg(F.hll_sketch_estimate(F.hll_sketch_agg(viewer, log_size)).alias("viewers_est"))


def approx_watch_quantiles(spark: SparkSession, root: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per video: number of timed plays and approximate 50th, 90th and 99th percentile watch time."""
    plays = load_clean_actions(spark, root).filter((F.col("action") == "play") & F.col("watch_ms").isNotNull())
    q = F.percentile_approx("watch_ms", [0.5, 0.9, 0.99], accuracy)
    agg = plays.groupBy("aweme_id").agg(F.count(F.lit(1)).alias("plays"), q.alias("_q"))
    return agg.select(
        "aweme_id", "plays",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_top_videos(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Videos with at least ``share`` of all plays, with their play counts.

    Counting plays per video is one aggregation with a map-side partial count
    (far fewer videos than plays), so the counts reported are exact, which is
    within any error bound a heavy-hitter sketch would give.
    """
    plays = load_clean_actions(spark, root).filter(F.col("action") == "play")
    per = plays.groupBy("aweme_id").agg(F.count(F.lit(1)).alias("plays_est"))
    total = per.agg(F.sum("plays_est").alias("_total"))
    # One row, so the broadcast is bounded.
    return per.crossJoin(F.broadcast(total)).filter(F.col("plays_est") >= F.lit(share) * F.col("_total")).select(
        "aweme_id", "plays_est"
    )


# Fine buckets of the hash used to find each stratum's cut without ordering the stratum.
SAMPLE_BUCKETS = 1024


def _unit_hash(seed: int, col: str) -> F.Column:
    """A uniform number in [0, 1) from a 64-bit hash of (seed, col)."""
    bits = F.xxhash64(F.lit(seed), F.col(col)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def stratified_sample(rows: DataFrame, strata: list[str], key: str, fraction: float, seed: int) -> DataFrame:
    """A reproducible sample of ``fraction`` of each stratum, at least one row per stratum, with weights.

    Every row gets u = hash(seed, key) in [0, 1). Per stratum of N rows the
    sample is the k = max(1, round(fraction * N)) rows of smallest u. That cut
    is found without ordering whole strata: rows above a generous bound
    c = fraction + 6 sd + 5 / N are dropped (never the smallest u), the remaining candidates are
    counted in ``SAMPLE_BUCKETS`` buckets of u, a running count over the
    buckets (per stratum, never more than that many rows) finds the bucket
    holding the k-th row, and only that one bucket is ordered. weight = N / n.
    """
    u = _unit_hash(seed, key)
    tagged = rows.withColumn("_u", u)
    sizes = tagged.groupBy(*strata).agg(F.count(F.lit(1)).alias("_N"), F.min("_u").alias("_first"))
    k = F.greatest(F.lit(1), F.round(F.lit(fraction) * F.col("_N"))).cast("bigint")
    bound = F.least(F.lit(1.0), F.lit(fraction) + F.lit(6.0) * F.sqrt(F.lit(fraction * (1 - fraction)) / F.col("_N"))
                    + F.lit(5.0) / F.col("_N"))
    sizes = broadcast_if_small(sizes.select(*strata, "_N", k.alias("_k"), F.greatest(bound, F.col("_first")).alias("_c")))
    cand = tagged.join(sizes, strata).filter(F.col("_u") <= F.col("_c"))
    cand = stored(cand.withColumn("_b", F.least(F.floor(F.col("_u") / F.greatest(F.col("_c"), F.lit(1e-300)) * SAMPLE_BUCKETS), F.lit(SAMPLE_BUCKETS - 1))), "sample-candidates")
    hist = cand.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_cnt"), F.first("_k").alias("_k"))
    upto = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_cnt").over(upto))
    # Cut bucket: the first bucket whose running count reaches k (or the last bucket).
    cut = hist.groupBy(*strata).agg(
        F.coalesce(F.min(F.when(F.col("_cum") >= F.col("_k"), F.col("_b"))), F.max("_b")).alias("_cut")
    )
    before = hist.join(cut, strata).filter(F.col("_b") < F.col("_cut")).groupBy(*strata).agg(F.sum("_cnt").alias("_before"))
    cut = cut.join(before, strata, "left").select(*strata, "_cut", F.coalesce("_before", F.lit(0)).alias("_before"))
    cut = broadcast_if_small(cut)
    c2 = cand.join(cut, strata)
    inside = c2.filter(F.col("_b") < F.col("_cut"))
    edge = c2.filter(F.col("_b") == F.col("_cut"))
    w = Window.partitionBy(*strata).orderBy("_u", key)
    edge = edge.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= F.col("_k") - F.col("_before")).drop("_r")
    picked = inside.unionByName(edge)
    n = picked.groupBy(*strata).agg(F.count(F.lit(1)).alias("_taken"))
    return picked.join(n, strata).withColumn("weight", F.col("_N") / F.col("_taken"))


def stratified_sample_actions(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """One percent of clean actions per (local day, action type), reproducible for a seed, with weights."""
    clean = load_clean_actions(spark, root).select("action_id", "uid", "aweme_id", "action", "ts", "event_date")
    sample = stratified_sample(clean, ["event_date", "action"], "action_id", fraction, seed)
    return sample.select("action_id", "uid", "aweme_id", "action", "ts", "event_date", "weight")


# ---------------------------------------------------------------- reference SQL (DuckDB)

APPROX_TOP_VIDEOS_SQL = "WITH " + CLEAN_ACTIONS_SQL + """,
p AS (SELECT aweme_id, count(*) AS plays_est FROM clean WHERE action = 'play' GROUP BY 1)
SELECT aweme_id, plays_est FROM p WHERE plays_est >= 0.001 * (SELECT sum(plays_est) FROM p)"""
