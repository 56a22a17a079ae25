"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, again from the start when
it runs out. A document finishes at the virtual time at which its source, served
in proportion to its target, has sent it: the source's words up to there divided
by the target. Documents in the order of these times keep every source near its
share at any point. All sources reach their targets at time 1, and the targets
add up to the budget, so the mix ends there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of a source's shuffled order; running sums are taken within slices and over their totals.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target`` in words.

    Sources in order of name, null last, have the ``weights`` in turn and share the
    sum of all sizes. No target exceeds ``most`` times the source's size; what that
    leaves over is shared by weight among the others.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("limit", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)).withColumn(
        "limit", F.col("source_size") * most / F.col("weight")
    )
    # With the sources below one in this order at their limits, the others get this much per unit of weight.
    capped = F.coalesce(F.sum("source_size").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    share = (F.sum("source_size").over(Window.partitionBy()) - capped) / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = F.max(F.when(F.col("share") <= F.col("limit"), F.col("share"))).over(Window.partitionBy())
    return weighed.withColumn("share", share).withColumn("level", level).select(
        "source", "source_size", F.least(F.col("source_size") * most, F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target")
    )


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document enters the mix, and when.

    Returns ``id``, ``size`` in words, ``source``, ``source_size``, ``target`` of the
    source, ``copies`` (0 to ``most``) and ``finish``, the virtual time of the first
    copy. A copy is taken when at least half of it lies before the end, so a source
    misses its target by half a document at most. Null and blank texts have no
    words. Documents without a source are a source of their own. Rows that repeat an
    id are separate documents. The order depends on ids only, so reruns agree.
    """
    order = F.xxhash64(id_col)
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), order.alias("order"), F.shiftrightunsigned(order, 64 - SLICES.bit_length() + 1).alias("slice"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "document-sizes",
    )
    slices = stored(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slice-sizes")
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).drop("slice_size")
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, most)
    before = before.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select("b.*", "source_size", "target")

    up_to_here = Window.partitionBy("source", "slice").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = sized.withColumn("end", F.sum("size").over(up_to_here)).alias("q").join(
        before.alias("b"), F.col("q.source").eqNullSafe(F.col("b.source")) & (F.col("q.slice") == F.col("b.slice"))
    ).select("q.id", "q.size", "q.source", "source_size", "target", (F.col("before") + F.col("q.end")).alias("end"))
    rounds = F.floor((F.col("target") - F.col("end") + F.col("size") / 2) / F.nullif(F.col("source_size"), F.lit(0))) + 1
    return queued.select(
        "id", "size", "source", "source_size", "target",
        F.greatest(F.lit(0), F.least(F.lit(most), F.coalesce(rounds, F.lit(1)))).cast("int").alias("copies"),
        F.coalesce(F.col("end") / F.nullif(F.col("target"), F.lit(0.0)), F.lit(0.0)).alias("finish"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What each document contributes to a mix of all sources, in the order of the mix."""
    plan = mix_plan(spark.read.parquet(f"{root}/documents.parquet"))
    return plan.orderBy("finish", "id").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "finish"
    )
