"""Table writers.

Day-partitioned tables are written with dynamic partition overwrite: a run
replaces exactly the partitions present in its output and leaves every other
partition as it was, so rerunning a job for the same input is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitions(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    Rows are rebalanced by partition value: adaptive execution gathers small days
    and splits a busy day over as many writers as its size needs.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
        .save(path)
    )
