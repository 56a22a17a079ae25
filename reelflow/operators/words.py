"""Words of text written without spaces, found from how its characters occur together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.session import stored

LONGEST = 4
#: Different runs of text that a word must occur in.
LEAST_RUNS = 5
#: Of a word's occurrences, the share that may have the same character before or behind it.
SAME_NEIGHBOUR = 0.6
#: How many times more often than by chance the two halves of a word must meet, wherever it is cut.
COHESION = 3.0


def _grams(runs: DataFrame, longest: int) -> DataFrame:
    """Every stretch of up to ``longest`` characters of each run, with the characters beside it (empty at the ends)."""
    n, none = F.length("run"), F.array().cast("array<struct<gram:string,before:string,behind:string>>")

    def stretches(size: int):
        at = lambda i: F.struct(
            F.substring("run", i, size).alias("gram"), F.when(i > 1, F.substring("run", i - 1, 1)).otherwise("").alias("before"),
            F.substring("run", i + size, 1).alias("behind"),
        )
        return F.when(n >= size, F.transform(F.sequence(F.lit(1), n - (size - 1)), at)).otherwise(none)

    found = [stretches(size) for size in range(1, longest + 1)]
    return runs.select("run", F.explode(F.concat(*found)).alias("g")).select("run", "g.*")


def words_of_runs(runs: DataFrame, longest: int = LONGEST, least_runs: int = LEAST_RUNS) -> DataFrame:
    """Per ``run`` that has any, the array ``words`` of its words, repeated as often as they occur.

    A word is a stretch of 2 to ``longest`` characters that occurs in ``least_runs``
    different runs, holds together more than by chance, and has varied characters or
    the end of the run on both sides: a part of a fixed phrase always has the same
    neighbour and is none. Each different run counts once, however often it occurs.
    """
    grams = stored(_grams(runs.select("run").filter(F.col("run") != "").distinct(), longest), "grams")
    counts = stored(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("run").alias("runs")), "gram-counts")
    letters = counts.filter(F.length("gram") == 1).agg(F.sum("n")).first()[0] or 0
    likely = counts.filter((F.length("gram") > 1) & (F.col("runs") >= least_runs)).select("gram", "n")
    for side in ("before", "behind"):
        beside = grams.filter(F.col(side) != "").groupBy("gram", side).count().groupBy("gram").agg(F.max("count").alias("most"))
        likely = likely.join(beside, "gram", "left").filter(F.coalesce("most", F.lit(0)) <= SAME_NEIGHBOUR * F.col("n")).drop("most")
    cuts = likely.select("gram", "n", F.explode(F.sequence(F.lit(1), F.length("gram") - 1)).alias("cut"))
    part = lambda name: counts.select(F.col("gram").alias(name), F.col("n").alias(f"n_{name}"))
    halves = cuts.withColumn("left", F.substring("gram", F.lit(1), F.col("cut"))).withColumn("right", F.substring("gram", F.col("cut") + 1, F.length("gram")))
    chance = F.col("n_left") * F.col("n_right") / F.lit(float(letters))
    weakest = halves.join(part("left"), "left").join(part("right"), "right").groupBy("gram").agg(F.min(F.col("n") / chance).alias("cohesion"))
    words = weakest.filter(F.col("cohesion") >= COHESION).select("gram")
    return grams.join(words, "gram").groupBy("run").agg(F.collect_list("gram").alias("words"))
