"""Tables that grow by merges, stored as a series of committed versions.

Each merge writes a new folder and touches no older one. A version counts only
once its last table is complete, so readers never see half a merge, and a merge
that was stopped midway is simply run again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the committed versions under ``path``, oldest first."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "version-*", "committed", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(str(f.getPath().getParent().getParent()) for f in found or [])


def new_version(spark: SparkSession, path: str) -> str:
    """A folder for the next version under ``path``; nobody reads it before :func:`commit_version`."""
    return os.path.join(path, f"version-{len(committed_versions(spark, path)):09d}-{uuid.uuid4().hex[:8]}")


def commit_version(version: str, contents: DataFrame) -> None:
    """Make the tables written to ``version`` the current ones, with ``contents`` as the record of the commit."""
    contents.write.parquet(os.path.join(version, "committed"))


def write_version(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as the next version under ``path``; returns its folder."""
    version = new_version(spark, path)
    for name, df in tables.items():
        df.write.parquet(os.path.join(version, name))
    commit_version(version, spark.range(1))
    return version


def read_newest(spark: SparkSession, versions: list[str], name: str) -> DataFrame | None:
    """Table ``name`` as the newest version holds it, or None before the first."""
    return spark.read.parquet(os.path.join(versions[-1], name)) if versions else None


def read_log(spark: SparkSession, versions: list[str], name: str) -> DataFrame | None:
    """The rows that each version added to table ``name``, all together."""
    return spark.read.parquet(*[os.path.join(v, name) for v in versions]) if versions else None
