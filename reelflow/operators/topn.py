"""Top-n rows per group and global rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.session import checkpoint_root


def top_n(df: DataFrame, group, order, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group under ``order`` (consecutive ranks).

    ``order`` must make rows unique within a group so that ranks are stable.
    The ``row_number() <= n`` filter becomes a partial ``WindowGroupLimit``
    before the shuffle: each map task forwards at most n rows per group.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def running_total(df: DataFrame, order, value, out: str) -> DataFrame:
    """``df`` with ``out``: the sum of ``value`` over all rows up to and including the row under ``order``.

    A single-partition window would pull all rows into one task. Instead the
    rows are range-partitioned and sorted, the sorted result is checkpointed so
    that its partitions are fixed, and each row gets its partition's offset (a running
    sum over one total per partition) plus the sum inside the partition.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_p", F.spark_partition_id()).withColumn("_v", value).checkpoint()
    totals = tagged.groupBy("_p").agg(F.sum("_v").alias("_total"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_p", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_p").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return tagged.join(F.broadcast(offsets), "_p").withColumn(out, F.col("_off") + F.sum("_v").over(within)).drop("_p", "_v", "_off")


def rank_all(df: DataFrame, order, rank_col: str = "rank") -> DataFrame:
    """Rank every row globally (1, 2, ... without gaps) under ``order``."""
    return running_total(df, order, F.lit(1).cast("bigint"), rank_col)


def top_global(df: DataFrame, order, n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows under ``order`` with their rank (per-partition top-n, then merge)."""
    limited = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w))
