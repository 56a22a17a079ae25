"""Viewing data for research that exposes nobody.

Viewers get pseudonyms, and what is told about them is made coarser until at least
twenty look alike. The counting is done on the combinations of attributes, which are few
however many viewers there are.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.operators.joins import broadcast_if_small
from reelflow.plans.actions import load_clean_actions
from reelflow.plans.audience import age_band, gender_label
from reelflow.session import scratch_path, stored
from reelflow.sources.tables import read_table

LEAST_ALIKE = 20
#: What is given up about viewers in groups that are too small, one after the other.
COARSENING = {"province_code": None, "age_band": "unknown", "gender": "unknown"}


def coarsened(people: DataFrame, least: int = LEAST_ALIKE, coarsening: dict = COARSENING) -> DataFrame:
    """``people`` with the columns of ``coarsening`` made so coarse that ``least`` rows or more agree in them.

    In one round per column, rows in groups below ``least`` get the column's given
    value. Rows still in such a group in the end are left out.
    """
    columns = sorted(coarsening)
    before = [f"_{c}" for c in columns]
    groups = people.groupBy(*[F.col(c).alias(b) for c, b in zip(columns, before)]).agg(F.count(F.lit(1)).alias("_n"))
    groups = groups.select("*", *[F.col(b).alias(c) for c, b in zip(columns, before)])
    size = F.sum("_n").over(Window.partitionBy(*columns))
    for column, value in coarsening.items():
        kind = people.schema[column].dataType
        groups = groups.withColumn("_size", size).withColumn(column, F.when(F.col("_size") < least, F.lit(value).cast(kind)).otherwise(F.col(column)))
    groups = broadcast_if_small(stored(groups.withColumn("_size", size).filter(F.col("_size") >= least).select(*before, *columns), "attribute-groups"))
    rest = [c for c in people.columns if c not in columns]
    renamed = people.select(*rest, *[F.col(c).alias(f"_own{b}") for c, b in zip(columns, before)])
    same = [F.col(f"_own{b}").eqNullSafe(F.col(b)) for b in before]
    return renamed.join(groups, same).select(*people.columns)


def research_release(spark: SparkSession, root: str, out: str | None = None, secret: str | None = None, least: int = LEAST_ALIKE) -> DataFrame:
    """Write the tables ``viewers`` and ``plays``, linked by ``viewer_key``, under ``out`` and return the viewers.

    ``viewer_key`` is a hash of the account and ``secret``, by default a new random one that
    is kept nowhere, so that nobody can find an account's key. Plays carry the video,
    the local day and the watch time, but no time of day. Nothing is written if a
    group of viewers turns out smaller than ``least``. ``out`` defaults to a new
    folder under the shared checkpoint folder.
    """
    out, secret = out or scratch_path(spark, "research-release"), secret or secrets.token_hex(32)
    keyed = lambda inner: F.sha2(F.concat(F.lit(secret), inner), 256)
    log = load_clean_actions(spark, root).filter((F.col("action") == "play") & F.col("uid").isNotNull())
    viewers = log.groupBy("uid").agg(F.count(F.lit(1)).alias("plays"))
    accounts = read_table(spark, root, "accounts").select("uid", gender_label("gender").alias("gender"), age_band("birth_year").alias("age_band"), "province_code")
    people = viewers.join(accounts, "uid", "left").fillna("unknown", ["gender", "age_band"])
    people = people.select(keyed(keyed(F.col("uid").cast("string"))).alias("viewer_key"), "gender", "age_band", "province_code", "plays")
    released = stored(coarsened(stored(people, "viewer-attributes"), least), "viewers-to-release")

    smallest = released.groupBy(*COARSENING).count().agg(F.min("count")).first()[0]
    if smallest is not None and smallest < least:
        raise ValueError(f"only {smallest} viewers look alike, at least {least} must")
    plays = log.select(keyed(keyed(F.col("uid").cast("string"))).alias("viewer_key"), "aweme_id", "event_date", "watch_ms")
    released.write.mode("errorifexists").parquet(os.path.join(out, "viewers"))
    plays.join(released.select("viewer_key"), "viewer_key", "left_semi").write.mode("errorifexists").parquet(os.path.join(out, "plays"))
    return spark.read.schema(released.schema).parquet(os.path.join(out, "viewers"))
