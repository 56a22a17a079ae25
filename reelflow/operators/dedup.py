"""Keep one row per key.

Both operators are a window ``row_number() == 1``. Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so a key with very many copies
is cut down on the map side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(items):
    return [F.col(c) if isinstance(c, str) else c for c in items]


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """The first row of each key under ``order`` (a list of column expressions)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def earliest(df: DataFrame, keys, by: str | Column) -> DataFrame:
    """The row with the smallest ``by`` per key (ties: any of the tied rows)."""
    by = F.col(by) if isinstance(by, str) else by
    return first_per_key(df, keys, [by.asc()])


def latest(df: DataFrame, keys, by: str | Column) -> DataFrame:
    """The row with the greatest ``by`` per key (ties: any of the tied rows)."""
    by = F.col(by) if isinstance(by, str) else by
    return first_per_key(df, keys, [by.desc()])
