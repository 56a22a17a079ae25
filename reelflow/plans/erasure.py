"""Erasure of accounts from all raw tables, as users may demand.

A person's rows are erased wherever the person acted or is the subject: as account,
viewer, author, commenter, follower or followed, host or sender. Labels go with the
comments they belong to. What other people did on an erased person's videos stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.session import stored
from reelflow.sources.tables import table_path

#: The columns of each raw table that hold a person's uid.
PERSON_COLUMNS = {
    "accounts": ["uid"], "actions": ["uid"], "video_snapshots": ["author_uid"], "comments": ["uid"], "profile_snapshots": ["uid"],
    "follows": ["follower_uid", "followee_uid"], "live_gifts": ["anchor_uid", "sender_uid"], "live_views": ["uid"],
}


def _without(rows: DataFrame, columns: list[str], gone: DataFrame) -> DataFrame:
    """``rows`` that hold no value of ``gone`` (one column) in any of ``columns``; nulls match nothing."""
    for column in columns:
        rows = rows.join(gone.toDF("_gone"), F.col(column) == F.col("_gone"), "left_anti")
    return rows


def _with(rows: DataFrame, columns: list[str], gone: DataFrame) -> int:
    found = [rows.join(gone.toDF("_gone"), F.col(c) == F.col("_gone"), "left_semi").count() for c in columns]
    return sum(found)


def erase_accounts(spark: SparkSession, root: str, requests: DataFrame, out: str) -> DataFrame:
    """Write the raw tables of ``root`` to ``out`` without the accounts in ``requests`` (``uid``).

    Returns per table ``rows_before`` and ``rows_erased``. All other rows and all
    columns stay as they are, repeated rows as often as before. The written tables
    are searched for the requested accounts before the job reports success; it fails
    if any is left. The tables of ``root`` are only read: replace them by those of
    ``out`` afterwards. Erasing again from ``out`` changes nothing.
    """
    gone = stored(requests.select("uid").filter(F.col("uid").isNotNull()).distinct(), "erased-accounts")
    tables = {name: spark.read.parquet(table_path(root, name)) for name in [*PERSON_COLUMNS, "comment_labels"]}
    comments = stored(tables["comments"].join(gone, "uid", "left_semi").select("cid").distinct(), "erased-comments")
    report = []
    for name, rows in tables.items():
        columns, keys = (PERSON_COLUMNS[name], gone) if name in PERSON_COLUMNS else (["cid"], comments)
        _without(rows, columns, keys).write.parquet(table_path(out, name))
        kept = spark.read.schema(rows.schema).parquet(table_path(out, name))
        left = _with(kept, columns, keys)
        if left:
            raise RuntimeError(f"{left} rows of erased accounts are left in {os.path.join(out, name)}")
        before = rows.count()
        report.append((name, before, before - kept.count()))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint")
