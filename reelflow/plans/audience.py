"""Who watches each creator: viewers by account province, gender and age band.

Viewers are the distinct users behind clean plays of a creator's videos. The
play log is joined to the current video table for the author and to the
account table for attributes; distinct counting per (creator, group) runs as
a two-phase aggregation, so a creator with a very large audience is reduced
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.operators.joins import broadcast_if_small
from reelflow.plans.actions import CLEAN_ACTIONS_SQL, load_clean_actions
from reelflow.plans.videos import CURRENT_VIDEOS_SQL, joinable_videos
from reelflow.sources.tables import read_table

# Age is taken relative to this year; ages outside [6, 100] are treated as unknown.
REFERENCE_YEAR = 2025
# Age bands: upper bounds (inclusive) and labels.
AGE_BANDS = ((17, "<18"), (24, "18-24"), (30, "25-30"), (40, "31-40"), (50, "41-50"))


def creator_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (author_uid, uid) pairs of clean plays by signed-in users on crawled videos."""
    plays = load_clean_actions(spark, root).filter((F.col("action") == "play") & F.col("uid").isNotNull())
    authors = joinable_videos(spark, root, "author_uid")
    return plays.join(authors, "aweme_id").select("author_uid", "uid").distinct()


def province_audience(spark: SparkSession, root: str) -> DataFrame:
    """Per creator and viewer province (null: unknown), distinct viewers and their share."""
    viewers = creator_viewers(spark, root)
    provinces = broadcast_if_small(read_table(spark, root, "provinces").select("province_code", F.col("name").alias("province_name")))
    accounts = read_table(spark, root, "accounts").select("uid", "province_code")
    known = accounts.join(provinces, "province_code")
    rows = viewers.join(known, "uid", "left")
    per = rows.groupBy("author_uid", "province_code", "province_name").agg(F.count(F.lit(1)).alias("viewers"))
    # At most one row per province (plus null) per creator: the window is small.
    creator = Window.partitionBy("author_uid")
    return per.select(
        "author_uid", F.col("province_code").cast("int"), "province_name", "viewers",
        (F.col("viewers") / F.sum("viewers").over(creator)).alias("share"),
    )


def gender_label(gender) -> F.Column:
    g = F.col(gender) if isinstance(gender, str) else gender
    return F.when(g == 1, "male").when(g == 2, "female").otherwise("unknown")


def age_band(birth_year) -> F.Column:
    y = F.col(birth_year) if isinstance(birth_year, str) else birth_year
    age = F.lit(REFERENCE_YEAR) - y
    band = F.when(age.isNull() | (age < 6) | (age > 100), "unknown")
    for upper, label in AGE_BANDS:
        band = band.when(age <= upper, label)
    return band.otherwise(">50")


def audience_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Per creator, distinct viewers by gender and age band."""
    viewers = creator_viewers(spark, root)
    accounts = read_table(spark, root, "accounts").select("uid", "gender", "birth_year")
    rows = viewers.join(accounts, "uid", "left")
    return rows.groupBy("author_uid", gender_label("gender").alias("gender"), age_band("birth_year").alias("age_band")).agg(
        F.count(F.lit(1)).alias("viewers")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

VIEWERS_SQL = "WITH " + CLEAN_ACTIONS_SQL + "," + CURRENT_VIDEOS_SQL + """,
vw AS (SELECT DISTINCT cur.author_uid, clean.uid FROM clean JOIN cur USING (aweme_id)
       WHERE clean.action = 'play' AND clean.uid IS NOT NULL)"""

PROVINCE_AUDIENCE_SQL = VIEWERS_SQL + """,
acc AS (SELECT a.uid, p.province_code, p.name FROM accounts a JOIN provinces p USING (province_code))
SELECT author_uid, CAST(acc.province_code AS INTEGER) AS province_code, acc.name AS province_name, count(*) AS viewers,
       count(*) / sum(count(*)) OVER (PARTITION BY author_uid) AS share
FROM vw LEFT JOIN acc USING (uid) GROUP BY 1, 2, 3"""

AUDIENCE_DEMOGRAPHICS_SQL = VIEWERS_SQL + """,
t AS (
  SELECT vw.author_uid,
         CASE a.gender WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE 'unknown' END AS gender,
         CASE WHEN a.birth_year IS NULL OR 2025 - a.birth_year < 6 OR 2025 - a.birth_year > 100 THEN 'unknown'
              WHEN 2025 - a.birth_year <= 17 THEN '<18' WHEN 2025 - a.birth_year <= 24 THEN '18-24'
              WHEN 2025 - a.birth_year <= 30 THEN '25-30' WHEN 2025 - a.birth_year <= 40 THEN '31-40'
              WHEN 2025 - a.birth_year <= 50 THEN '41-50' ELSE '>50' END AS age_band
  FROM vw LEFT JOIN accounts a USING (uid)
)
SELECT author_uid, gender, age_band, count(*) AS viewers FROM t GROUP BY 1, 2, 3"""
