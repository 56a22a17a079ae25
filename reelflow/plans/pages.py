"""Profile pages: one nested document per creator with all that the app shows about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.text import parse_count
from reelflow.plans.profiles import latest_profiles, parse_count_sql
from reelflow.plans.search import is_visible
from reelflow.plans.videos import VIDEO_TAGS_SQL, load_current_videos, video_tags
from reelflow.session import scratch_path, stored
from reelflow.sources.tables import read_table


def creator_documents(videos: DataFrame, profiles: DataFrame) -> DataFrame:
    """One document per creator with a visible video: profile, total likes, videos from newest to oldest, hashtags from most to least used.

    ``videos`` is the current video table and ``profiles`` has the latest crawl of each
    account; the profile's fields are null for creators never crawled.
    """
    visible = stored(videos.filter(is_visible()).select("author_uid", "aweme_id", "create_time", "caption", "digg_count"), "visible-videos")
    newest_first = F.struct((-F.unix_micros("create_time")).alias("age"), "aweme_id", "caption", "digg_count")
    shown = visible.groupBy("author_uid").agg(
        F.coalesce(F.sum("digg_count"), F.lit(0)).alias("likes"),
        F.transform(F.array_sort(F.collect_list(newest_first)), lambda v: F.struct(v.aweme_id.alias("aweme_id"), v.caption.alias("caption"), v.digg_count.alias("digg_count"))).alias("videos"),
    )
    used = video_tags(visible).join(visible.select("aweme_id", "author_uid"), "aweme_id").groupBy("author_uid", "tag").agg(F.count(F.lit(1)).alias("n"))
    most_used = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("rank"), "tag")))
    tags = used.groupBy("author_uid").agg(F.transform(most_used, lambda t: t.tag).alias("hashtags"))
    people = profiles.select(
        F.col("uid").alias("author_uid"), F.trim("nickname").alias("nickname"), F.trim("signature").alias("signature"), parse_count("follower_text").alias("followers")
    )
    return shown.join(people, "author_uid", "left").join(tags, "author_uid", "left").select(
        "author_uid", "nickname", "signature", "followers", "likes", "videos", F.coalesce("hashtags", F.array().cast("array<string>")).alias("hashtags")
    )


def creator_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the creators' documents as JSON, one per line, to ``out`` and return them as written.

    ``out`` defaults to a new folder under the shared checkpoint folder.
    """
    out = out or scratch_path(spark, "creator-pages")
    pages = creator_documents(load_current_videos(spark, root), latest_profiles(read_table(spark, root, "profile_snapshots")))
    pages.write.mode("overwrite").json(out)
    return spark.read.schema(pages.schema).json(out)


# ---------------------------------------------------------------- reference SQL

CREATOR_PAGES_SQL = f"""WITH {VIDEO_TAGS_SQL},
v AS (SELECT * FROM cur WHERE lower(trim(status)) = 'normal'),
s AS (SELECT author_uid, CAST(coalesce(sum(digg_count), 0) AS BIGINT) AS likes,
  list(row(aweme_id, caption, digg_count) ORDER BY create_time DESC, aweme_id) AS videos FROM v GROUP BY author_uid),
h AS (SELECT author_uid, list(tag ORDER BY n DESC, tag) AS hashtags FROM (SELECT author_uid, tag, count(*) AS n FROM tags JOIN v USING (aweme_id) GROUP BY ALL) GROUP BY author_uid),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY crawled_at DESC) AS rn FROM profile_snapshots) WHERE rn = 1)
SELECT s.author_uid, trim(nickname) AS nickname, trim(signature) AS signature, {parse_count_sql('follower_text')} AS followers, likes, videos, coalesce(hashtags, []) AS hashtags
FROM s LEFT JOIN h USING (author_uid) LEFT JOIN p ON p.uid = s.author_uid"""
