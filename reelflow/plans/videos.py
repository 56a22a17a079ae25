"""Jobs over crawled video snapshots, alone or joined with the action log.

A video is crawled many times. Its current state takes the structural fields
(author, create time, duration, sound, status) from the latest crawl, and each
count from the latest crawl in which that count was visible, because failed,
deleted and private crawls hide counts. All of these are per-key maxima of
``struct(crawled_at, value)``, so they are computed with partial aggregation
before the shuffle and never need one video's crawls in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow import LOCAL_TZ
from reelflow.functions.text import hashtags, nfkc, nfkc_sql
from reelflow.functions.time import local_date, local_time, week_start
from reelflow.operators.topn import rank_all, top_global, top_n
from reelflow.plans.actions import CLEAN_ACTIONS_SQL, load_clean_actions
from reelflow.session import stored
from reelflow.sources.tables import read_table
from reelflow.sources.versions import committed_versions, read_log, read_newest, write_version

COUNT_COLUMNS = ("play_count", "digg_count", "comment_count", "share_count", "collect_count")
LATEST_FIELDS = ("author_uid", "create_time", "duration_ms", "music_id", "status")


def video_state(snapshots: DataFrame) -> DataFrame:
    """Per video, each field together with the time of the crawl that it was last seen in.

    States of separate crawls merge into the state of all of them in any order.
    """
    seen_fields = [F.max(F.when(F.col(c).isNotNull(), F.struct("crawled_at", c))).alias(c) for c in ("caption", *COUNT_COLUMNS)]
    return snapshots.groupBy("aweme_id").agg(
        F.max(F.struct("crawled_at", *LATEST_FIELDS)).alias("latest"),
        *seen_fields,
        F.min("crawled_at").alias("first_crawled_at"),
        F.count_distinct("crawled_at").alias("crawls"),
    )


def merge_video_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """The state of two sets of crawls that share no crawl."""
    return a.unionByName(b).groupBy("aweme_id").agg(
        *[F.max(c).alias(c) for c in ("latest", "caption", *COUNT_COLUMNS)],
        F.min("first_crawled_at").alias("first_crawled_at"),
        F.sum("crawls").alias("crawls"),
    )


def videos_of_state(state: DataFrame) -> DataFrame:
    """The current video table: the values of a state without their crawl times."""
    return state.select(
        "aweme_id", "latest.author_uid", "caption.caption", *[f"latest.{c}" for c in LATEST_FIELDS[1:]],
        *[f"{c}.{c}" for c in COUNT_COLUMNS], "first_crawled_at",
        F.col("latest.crawled_at").alias("last_crawled_at"), F.col("crawls").cast("bigint").alias("crawls"),
    )


def current_videos(snapshots: DataFrame) -> DataFrame:
    """One row per video with its latest known state (see the module docstring)."""
    return videos_of_state(video_state(snapshots))


def load_current_videos(spark: SparkSession, root: str) -> DataFrame:
    return current_videos(read_table(spark, root, "video_snapshots"))


def upsert_video_stats(spark: SparkSession, root: str) -> DataFrame:
    """The current video table built from every crawl."""
    return load_current_videos(spark, root)


def joinable_videos(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Columns of the current video table, stored first.

    A join on ``aweme_id`` then reads both sides from a shuffle of their own, and
    adaptive execution can split the rows of a viral video over several tasks.
    """
    return stored(load_current_videos(spark, root).select("aweme_id", *columns), "current-videos")


def merge_video_stats(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of crawls into the video table stored at ``table`` and return the current videos.

    Batches may come in any order and more than once: each field keeps the value
    of the latest crawl that showed it, and a crawl seen before changes nothing.
    """
    versions = committed_versions(spark, table)
    seen = read_log(spark, versions, "crawls")
    if seen is not None:
        batch = batch.join(seen, ["aweme_id", "crawled_at"], "left_anti")
    batch = stored(batch, "new-crawls")
    state = video_state(batch)
    if versions:
        state = merge_video_states(read_newest(spark, versions, "state"), state)
    crawls = batch.select("aweme_id", "crawled_at").distinct()
    version = write_version(spark, table, {"crawls": crawls, "state": state})
    return videos_of_state(read_newest(spark, [version], "state"))


def video_daily_snapshots(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Per video and local crawl day: last counts of the day and change since the previous crawled day."""
    snaps = read_table(spark, root, "video_snapshots").filter(F.col("digg_count").isNotNull())
    counts = ("digg_count", "comment_count", "share_count", "collect_count")
    daily = (
        snaps.withColumn("crawl_date", local_date("crawled_at", tz))
        .groupBy("aweme_id", "crawl_date")
        .agg(F.max(F.struct("crawled_at", *counts)).alias("_l"))
        .select("aweme_id", "crawl_date", *[F.col(f"_l.{c}").alias(c) for c in counts])
    )
    w = Window.partitionBy("aweme_id").orderBy("crawl_date")
    deltas = [(F.col(c) - F.lag(c).over(w)).alias(c.replace("_count", "_delta")) for c in counts]
    return daily.select("aweme_id", "crawl_date", *counts, *deltas)


def video_tags(videos: DataFrame) -> DataFrame:
    """(aweme_id, tag, position) for each distinct hashtag of the current caption."""
    with_tags = videos.filter(F.col("caption").isNotNull()).select(
        "aweme_id", hashtags(nfkc("caption")).alias("_tags")
    )
    return with_tags.select("aweme_id", F.posexplode("_tags").alias("_p", "tag")).select(
        "aweme_id", "tag", (F.col("_p") + 1).cast("int").alias("position")
    )


def joinable_tags(spark: SparkSession, root: str) -> DataFrame:
    """(aweme_id, tag) of all current videos, stored first for the same reason as :func:`joinable_videos`."""
    return stored(video_tags(load_current_videos(spark, root)).select("aweme_id", "tag"), "video-tags")


def hashtag_extract(spark: SparkSession, root: str) -> DataFrame:
    """Normalised hashtags of each video's current caption, with their order of first use."""
    return video_tags(load_current_videos(spark, root))


def _play_rows(spark: SparkSession, root: str) -> DataFrame:
    return load_clean_actions(spark, root).filter(F.col("action") == "play")


def with_distinct(counts: DataFrame, rows: DataFrame, keys: list[str], col: str, out: str) -> DataFrame:
    """``counts``, one row per ``keys``, with ``out``: how many values of ``col`` the key's ``rows`` have, null left out.

    Counted beside other aggregates, distinct values would carry the buffers of all of
    them through memory and the shuffle; here they travel alone.
    """
    found = rows.filter(F.col(col).isNotNull()).select(*keys, col).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    both = counts.unionByName(found, allowMissingColumns=True).groupBy(*keys)
    others = [c for c in counts.columns if c not in keys]
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in (*others, out)])


def tag_daily_plays(spark: SparkSession, root: str) -> DataFrame:
    """Per (tag, event_date): plays, distinct viewers and distinct videos among tagged videos.

    Plays are first reduced to one row per (video, day, viewer) with a count,
    so the join with the tag list carries pre-aggregated rows rather than raw
    events, and a viral video's plays do not multiply by its tag count. Plays and
    videos then come from one row per (video, day), and only viewers are told
    apart per tag.
    """
    viewed = stored(_play_rows(spark, root).groupBy("aweme_id", "event_date", "uid").agg(F.count(F.lit(1)).alias("n")), "daily-viewers")
    tags = joinable_tags(spark, root)
    keys = ["tag", "event_date"]
    per_video = viewed.groupBy("aweme_id", "event_date").agg(F.sum("n").alias("n"))
    counts = per_video.join(tags, "aweme_id").groupBy(*keys).agg(F.sum("n").alias("plays"), F.count("aweme_id").alias("videos"))
    return with_distinct(counts, viewed.join(tags, "aweme_id"), keys, "uid", "viewers").select(*keys, "plays", "viewers", "videos")


def hashtag_daily_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per hashtag and local day: plays, viewers and videos played among videos carrying it."""
    return tag_daily_plays(spark, root)


def top_hashtags_weekly(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n most played hashtags of each week (weeks start on Monday)."""
    plays = _play_rows(spark, root).groupBy("aweme_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
    tags = joinable_tags(spark, root)
    weekly = (
        plays.join(tags, "aweme_id")
        .groupBy(week_start("event_date").alias("week_start"), "tag")
        .agg(F.sum("n").cast("bigint").alias("plays"))
    )
    ranked = top_n(weekly, "week_start", [F.col("plays").desc(), F.col("tag").asc()], n)
    return ranked.select("week_start", F.col("rank").cast("int"), "tag", "plays")


def hashtag_cooccurrence(spark: SparkSession, root: str, min_videos: int = 5) -> DataFrame:
    """Tag pairs carried together by at least ``min_videos`` videos, with Jaccard overlap.

    A pair can only reach ``min_videos`` when both tags do, so tags below the
    bar are dropped before pairs are formed; pairs are then formed only among
    a video's frequent tags.
    """
    tags = joinable_tags(spark, root)
    per_tag = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    frequent = tags.join(per_tag.filter(F.col("n") >= min_videos), "tag")
    a = frequent.select("aweme_id", F.col("tag").alias("tag_a"), F.col("n").alias("n_a"))
    b = frequent.select("aweme_id", F.col("tag").alias("tag_b"), F.col("n").alias("n_b"))
    pairs = (
        a.join(b, "aweme_id")
        .filter(F.col("tag_a") < F.col("tag_b"))
        .groupBy("tag_a", "tag_b", "n_a", "n_b")
        .agg(F.count(F.lit(1)).alias("videos"))
        .filter(F.col("videos") >= min_videos)
    )
    return pairs.select(
        "tag_a", "tag_b", "videos",
        (F.col("videos") / (F.col("n_a") + F.col("n_b") - F.col("videos"))).alias("jaccard"),
    )


def engagement_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per video: engagement and like rates from its current counts."""
    v = load_current_videos(spark, root)
    ok = F.col("play_count").isNotNull() & (F.col("play_count") != 0)
    return v.select(
        "aweme_id", "play_count", "digg_count", "comment_count", "share_count",
        F.when(ok, (F.col("digg_count") + F.col("comment_count") + F.col("share_count")) / F.col("play_count")).alias("engagement_rate"),
        F.when(ok, F.col("digg_count") / F.col("play_count")).alias("like_rate"),
    )


def completion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per played video: finish rate and mean share of the video watched per play."""
    clean = load_clean_actions(spark, root).filter(F.col("action").isin("play", "finish"))
    dur = joinable_videos(spark, root, "duration_ms")
    rows = clean.join(dur, "aweme_id", "left")
    ratio = F.when(
        (F.col("action") == "play") & F.col("watch_ms").isNotNull() & (F.col("duration_ms") > 0),
        F.least(F.col("watch_ms") / F.col("duration_ms"), F.lit(1.0)),
    )
    agg = rows.groupBy("aweme_id").agg(
        F.count(F.when(F.col("action") == "play", 1)).alias("plays"),
        F.count(F.when(F.col("action") == "finish", 1)).alias("finishes"),
        F.avg(ratio).alias("avg_watch_ratio"),
    )
    return agg.filter(F.col("plays") > 0).select(
        "aweme_id", "plays", "finishes", (F.col("finishes") / F.col("plays")).alias("completion_rate"), "avg_watch_ratio"
    )


def video_lifecycle_curve(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Plays of each video by whole days since its publication (days 0 to 29)."""
    plays = _play_rows(spark, root).select("aweme_id", "ts")
    created = joinable_videos(spark, root, "create_time")
    age_us = F.unix_micros("ts") - F.unix_micros("create_time")
    day_since = F.floor(age_us / F.lit(86_400_000_000))
    return (
        plays.join(created, "aweme_id")
        .select("aweme_id", day_since.alias("day_since"))
        .filter(F.col("day_since").between(0, days - 1))
        .groupBy("aweme_id", F.col("day_since").cast("int").alias("day_since"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def first_day_stats_of(clean: DataFrame, videos: DataFrame) -> DataFrame:
    """Engagement in the first 24 hours of each video whose first day lies inside the log."""
    lo = clean.agg(F.min("ts")).scalar()
    hi = clean.agg(F.max("ts")).scalar()
    eligible = videos.select("aweme_id", "create_time").filter(
        (F.col("create_time") >= lo) & (F.col("create_time") + F.expr("INTERVAL 24 HOURS") <= hi)
    )
    rows = clean.select("aweme_id", "uid", "action", "ts").join(eligible, "aweme_id").filter(
        (F.col("ts") >= F.col("create_time")) & (F.col("ts") < F.col("create_time") + F.expr("INTERVAL 24 HOURS"))
    )
    counts = rows.groupBy("aweme_id").agg(
        F.count(F.when(F.col("action") == "play", 1)).alias("plays"),
        F.count(F.when(F.col("action") == "like", 1)).alias("likes"),
        F.count(F.when(F.col("action") == "share", 1)).alias("shares"),
        F.count(F.when(F.col("action") == "comment", 1)).alias("comments"),
        F.count_distinct(F.when(F.col("action") == "play", F.col("uid"))).alias("viewers"),
    )
    return eligible.join(counts, "aweme_id", "left").select(
        "aweme_id", "create_time",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("plays", "likes", "shares", "comments", "viewers")],
    )


def first_day_stats(spark: SparkSession, root: str) -> DataFrame:
    """Plays, likes, shares, comments and viewers in each video's first 24 hours."""
    return first_day_stats_of(load_clean_actions(spark, root), joinable_videos(spark, root, "create_time"))


def _n(act: str):
    return F.count(F.when(F.col("action") == act, 1))


def creator_of_actions(spark: SparkSession, root: str) -> DataFrame:
    """Clean actions with the creator (author_uid) of the video; never-crawled videos left out."""
    authors = joinable_videos(spark, root, "author_uid")
    return load_clean_actions(spark, root).join(authors, "aweme_id")


def creator_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per creator and local day: videos acted on, action counts, distinct viewers, watch time."""
    return creator_daily_metrics_of(creator_of_actions(spark, root))


def creator_daily_metrics_of(rows: DataFrame) -> DataFrame:
    """Creator daily metrics from clean actions that carry ``author_uid``."""
    keys = ["author_uid", "event_date"]
    rows = stored(rows.select(*keys, "aweme_id", "uid", "action", "watch_ms"), "creator-actions")
    sums = {"plays": _n("play"), "likes": _n("like"), "unlikes": _n("unlike"), "comments": _n("comment"), "shares": _n("share"), "watch_ms_total": F.sum("watch_ms")}
    per_video = rows.groupBy(*keys, "aweme_id").agg(*[total.alias(name) for name, total in sums.items()])
    counts = per_video.groupBy(*keys).agg(F.count("aweme_id").alias("videos"), *[F.sum(name).alias(name) for name in sums])
    found = with_distinct(counts, rows.filter(F.col("action") == "play"), keys, "uid", "viewers")
    return found.select(*keys, "videos", "plays", "likes", "unlikes", "comments", "shares", "viewers", "watch_ms_total")


def creator_leaderboard(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The n creators with the most net likes (likes minus unlikes) over the whole log."""
    from reelflow.plans.profiles import latest_profiles

    per_creator = creator_of_actions(spark, root).groupBy("author_uid").agg(
        (F.count(F.when(F.col("action") == "like", 1)) - F.count(F.when(F.col("action") == "unlike", 1))).alias("net_likes"),
        F.count(F.when(F.col("action") == "play", 1)).alias("plays"),
        F.count_distinct("aweme_id").alias("videos"),
    )
    top = top_global(per_creator, [F.col("net_likes").desc(), F.col("author_uid").asc()], n)
    names = latest_profiles(read_table(spark, root, "profile_snapshots")).select(
        F.col("uid").alias("author_uid"), F.trim("nickname").alias("nickname")
    )
    return top.join(names, "author_uid", "left").select(
        F.col("rank").cast("int"), "author_uid", "nickname", F.col("net_likes").cast("bigint"), "plays", "videos"
    )


def enriched_actions(spark: SparkSession, root: str) -> DataFrame:
    """Clean actions with the actor's account attributes and the video's current attributes."""
    clean = load_clean_actions(spark, root)
    accounts = read_table(spark, root, "accounts").select("uid", "gender", "birth_year", "province_code")
    videos = joinable_videos(spark, root, "author_uid", "duration_ms", "music_id")
    return (
        clean.join(accounts, "uid", "left")
        .join(videos, "aweme_id", "left")
        .select(
            "action_id", "uid", "aweme_id", "action", "ts", "event_date",
            "gender", "birth_year", "province_code", "author_uid", "duration_ms", "music_id",
        )
    )


def user_activity_features(spark: SparkSession, root: str) -> DataFrame:
    """One behaviour summary row per active (non-guest) user."""
    clean = load_clean_actions(spark, root).filter(F.col("uid").isNotNull())
    base = clean.groupBy("uid").agg(
        F.count(F.lit(1)).alias("events"),
        _n("play").alias("plays"), _n("finish").alias("finishes"), _n("like").alias("likes"),
        _n("comment").alias("comments"), _n("share").alias("shares"),
        F.count_distinct("event_date").alias("active_days"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.avg(F.when(F.col("action") == "play", F.col("watch_ms"))).alias("avg_watch_ms"),
        F.count_distinct(F.when(F.col("action") == "play", F.col("aweme_id"))).alias("videos"),
    )
    authors = joinable_videos(spark, root, "author_uid")
    played = clean.filter(F.col("action") == "play").select("uid", "aweme_id").distinct()
    creators = played.join(authors, "aweme_id").groupBy("uid").agg(F.count_distinct("author_uid").alias("creators"))
    return base.join(creators, "uid", "left").select(
        "uid", "events", "plays", "finishes", "likes", "comments", "shares", "active_days",
        "first_ts", "last_ts", "avg_watch_ms", "videos", F.coalesce("creators", F.lit(0)).cast("bigint").alias("creators"),
    )


def recrawl_queue(spark: SparkSession, root: str) -> DataFrame:
    """Videos played since their last crawl, or never crawled, with the plays missed since."""
    videos = joinable_videos(spark, root, "last_crawled_at", "status")
    missed = _play_rows(spark, root).select("aweme_id", "ts").join(videos, "aweme_id", "left").filter(
        F.col("last_crawled_at").isNull() | (F.col("ts") > F.col("last_crawled_at"))
    )
    return missed.groupBy("aweme_id").agg(
        F.max("last_crawled_at").alias("last_crawled_at"), F.max("status").alias("status"), F.count(F.lit(1)).alias("plays_since")
    )


def creator_retention_of_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Per creator and week: viewers of the week before, and how many of them watch the creator again.

    Weeks are compared within one (creator, viewer), so a popular creator's viewers
    never meet in one task. The week after the last play is left out.
    """
    plays = creator_of_actions(spark, root).filter((F.col("action") == "play") & F.col("uid").isNotNull())
    weeks = plays.select("author_uid", "uid", week_start("event_date").alias("week")).distinct()
    next_week = F.lead("week").over(Window.partitionBy("author_uid", "uid").orderBy("week"))
    after = F.date_add("week", 7)
    kept = weeks.select("author_uid", after.alias("week_start"), F.coalesce(next_week == after, F.lit(False)).alias("back"))
    counts = stored(
        kept.groupBy("author_uid", "week_start").agg(F.count(F.lit(1)).alias("last_week_viewers"), F.count_if("back").alias("returned")),
        "viewer-retention",
    )
    latest = counts.agg(F.date_sub(F.max("week_start"), 7)).scalar()
    return counts.filter(F.col("week_start") <= latest).withColumn("rate", F.col("returned") / F.col("last_week_viewers"))


def anomaly_daily_plays(spark: SparkSession, root: str, min_plays: int = 100, days: int = 14, sigmas: float = 3.0) -> DataFrame:
    """Video days whose plays exceed the mean of the previous 14 calendar days by 3 standard deviations.

    Days without plays count as 0: the window sums plays and squared plays over
    the 14 preceding dates and divides by 14, whether or not rows exist.
    """
    from reelflow.plans.actions import daily_plays

    clean = load_clean_actions(spark, root)
    first_date = clean.agg(F.min("event_date")).scalar()
    plays = daily_plays(clean)
    w = Window.partitionBy("aweme_id").orderBy(F.unix_date("event_date")).rangeBetween(-days, -1)
    s1 = F.coalesce(F.sum("plays").over(w), F.lit(0))
    s2 = F.coalesce(F.sum(F.col("plays") * F.col("plays")).over(w), F.lit(0))
    stats = plays.select(
        "aweme_id", "event_date", "plays",
        (s1 / F.lit(float(days))).alias("baseline_mean"),
        (s2 / F.lit(float(days))).alias("_m2"),
    ).withColumn("baseline_std", F.sqrt(F.greatest(F.col("_m2") - F.col("baseline_mean") ** 2, F.lit(0.0))))
    return (
        stats.filter(F.date_sub("event_date", days) >= first_date)
        .filter((F.col("plays") >= min_plays) & (F.col("plays") > F.col("baseline_mean") + sigmas * F.col("baseline_std")))
        .select("aweme_id", "event_date", "plays", "baseline_mean", "baseline_std")
    )


def user_interest_tags(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Each user's n favourite hashtags by plays of tagged videos, with the share of tagged plays."""
    plays = (
        _play_rows(spark, root).filter(F.col("uid").isNotNull())
        .groupBy("uid", "aweme_id").agg(F.count(F.lit(1)).alias("n"))
    )
    tags = joinable_tags(spark, root)
    per_tag = plays.join(tags, "aweme_id").groupBy("uid", "tag").agg(F.sum("n").cast("bigint").alias("plays"))
    tagged_videos = tags.select("aweme_id").distinct()
    totals = plays.join(tagged_videos, "aweme_id").groupBy("uid").agg(F.sum("n").alias("_total"))
    ranked = top_n(per_tag, "uid", [F.col("plays").desc(), F.col("tag").asc()], n)
    return ranked.join(totals, "uid").select(
        "uid", F.col("rank").cast("int"), "tag", "plays", (F.col("plays") / F.col("_total")).alias("share")
    )


def music_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Sounds ranked by videos using them, then by plays of those videos."""
    videos = load_current_videos(spark, root).select("aweme_id", "music_id", "author_uid")
    plays = _play_rows(spark, root).groupBy("aweme_id").agg(F.count(F.lit(1)).alias("n"))
    per_music = (
        videos.join(plays, "aweme_id", "left")
        .groupBy("music_id")
        .agg(
            F.count_distinct("aweme_id").alias("videos"),
            F.count_distinct("author_uid").alias("creators"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("plays"),
        )
    )
    ranked = rank_all(per_music, [F.col("videos").desc(), F.col("plays").desc(), F.col("music_id").asc()])
    return ranked.select("music_id", F.col("rank").cast("int"), "videos", "creators", "plays")


def posting_time_heatmap(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Videos published per local weekday (1 = Monday) and hour, with their mean current likes."""
    v = load_current_videos(spark, root)
    t = local_time("create_time", tz)
    return (
        v.select("aweme_id", "digg_count", ((F.dayofweek(t) + 5) % 7 + 1).alias("weekday"), F.hour(t).alias("hour"))
        .groupBy(F.col("weekday").cast("int").alias("weekday"), F.col("hour").cast("int").alias("hour"))
        .agg(F.count_distinct("aweme_id").alias("videos"), F.avg("digg_count").alias("avg_digg"))
    )


def creator_churn(spark: SparkSession, root: str, churn_days: int = 30) -> DataFrame:
    """Per creator: videos, last publication, whole days since it, and whether they stopped posting."""
    v = load_current_videos(spark, root)
    as_of = v.agg(F.max("create_time")).scalar()
    per = v.groupBy("author_uid").agg(F.count_distinct("aweme_id").alias("videos"), F.max("create_time").alias("last_post_at"))
    days = F.floor((F.unix_micros(as_of) - F.unix_micros("last_post_at")) / F.lit(86_400_000_000)).cast("int")
    return per.select(
        "author_uid", "videos", "last_post_at", days.alias("days_since"), (days >= churn_days).alias("churned")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

CURRENT_VIDEOS_SQL = """
cur AS (
  SELECT l.aweme_id, l.author_uid, c.caption, l.create_time, l.duration_ms, l.music_id, l.status,
         c.play_count, c.digg_count, c.comment_count, c.share_count, c.collect_count,
         c.first_crawled_at, c.last_crawled_at, c.crawls
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY aweme_id ORDER BY crawled_at DESC) AS rn
                       FROM video_snapshots) WHERE rn = 1) l
  JOIN (SELECT aweme_id,
               arg_max(caption, crawled_at) FILTER (WHERE caption IS NOT NULL) AS caption,
               arg_max(play_count, crawled_at) FILTER (WHERE play_count IS NOT NULL) AS play_count,
               arg_max(digg_count, crawled_at) FILTER (WHERE digg_count IS NOT NULL) AS digg_count,
               arg_max(comment_count, crawled_at) FILTER (WHERE comment_count IS NOT NULL) AS comment_count,
               arg_max(share_count, crawled_at) FILTER (WHERE share_count IS NOT NULL) AS share_count,
               arg_max(collect_count, crawled_at) FILTER (WHERE collect_count IS NOT NULL) AS collect_count,
               min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at,
               count(DISTINCT crawled_at) AS crawls
        FROM video_snapshots GROUP BY aweme_id) c USING (aweme_id)
)"""

VIDEO_TAGS_SQL = CURRENT_VIDEOS_SQL + r""",
runs AS (
  SELECT aweme_id, lower(t) AS tag, pos
  FROM cur, unnest(regexp_extract_all(NFKC_CAPTION, '#([^\s#@]+)', 1)) WITH ORDINALITY AS u(t, pos)
  WHERE caption IS NOT NULL
),
tags AS (
  SELECT aweme_id, tag, CAST(row_number() OVER (PARTITION BY aweme_id ORDER BY min(pos)) AS INTEGER) AS position
  FROM runs GROUP BY aweme_id, tag
)""".replace("NFKC_CAPTION", nfkc_sql("caption"))

UPSERT_VIDEO_STATS_SQL = "WITH " + CURRENT_VIDEOS_SQL + " SELECT * FROM cur"

VIDEO_DAILY_SNAPSHOTS_SQL = """
WITH d AS (
  SELECT aweme_id, CAST(timezone('Asia/Shanghai', crawled_at) AS DATE) AS crawl_date,
         arg_max(digg_count, crawled_at) AS digg_count, arg_max(comment_count, crawled_at) AS comment_count,
         arg_max(share_count, crawled_at) AS share_count, arg_max(collect_count, crawled_at) AS collect_count,
         max(crawled_at) AS last_at
  FROM video_snapshots WHERE digg_count IS NOT NULL GROUP BY 1, 2
), l AS (
  SELECT d.aweme_id, d.crawl_date, v.digg_count, v.comment_count, v.share_count, v.collect_count
  FROM d JOIN (SELECT DISTINCT aweme_id, crawled_at, digg_count, comment_count, share_count, collect_count
               FROM video_snapshots) v ON v.aweme_id = d.aweme_id AND v.crawled_at = d.last_at
)
SELECT aweme_id, crawl_date, digg_count, comment_count, share_count, collect_count,
       digg_count - lag(digg_count) OVER w AS digg_delta,
       comment_count - lag(comment_count) OVER w AS comment_delta,
       share_count - lag(share_count) OVER w AS share_delta,
       collect_count - lag(collect_count) OVER w AS collect_delta
FROM l WINDOW w AS (PARTITION BY aweme_id ORDER BY crawl_date)"""

HASHTAG_EXTRACT_SQL = "WITH " + VIDEO_TAGS_SQL + " SELECT aweme_id, tag, position FROM tags"

HASHTAG_DAILY_TRENDS_SQL = "WITH " + CLEAN_ACTIONS_SQL + "," + VIDEO_TAGS_SQL + """
SELECT tag, event_date, count(*) AS plays, count(DISTINCT uid) AS viewers, count(DISTINCT c.aweme_id) AS videos
FROM clean c JOIN tags USING (aweme_id) WHERE action = 'play' GROUP BY tag, event_date"""

TOP_HASHTAGS_WEEKLY_SQL = "WITH " + CLEAN_ACTIONS_SQL + "," + VIDEO_TAGS_SQL + """,
w AS (SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, tag, count(*) AS plays
      FROM clean JOIN tags USING (aweme_id) WHERE action = 'play' GROUP BY 1, 2)
SELECT week_start, rank, tag, plays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, tag) AS INTEGER) AS rank FROM w
) WHERE rank <= 20"""

HASHTAG_COOCCURRENCE_SQL = "WITH " + VIDEO_TAGS_SQL + """,
n AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos,
       count(*) / (any_value(na.n) + any_value(nb.n) - count(*)) AS jaccard
FROM tags a JOIN tags b ON a.aweme_id = b.aweme_id AND a.tag < b.tag
JOIN n na ON na.tag = a.tag JOIN n nb ON nb.tag = b.tag
GROUP BY 1, 2 HAVING count(*) >= 5"""

ENGAGEMENT_RATES_SQL = "WITH " + CURRENT_VIDEOS_SQL + """
SELECT aweme_id, play_count, digg_count, comment_count, share_count,
       CASE WHEN play_count <> 0 THEN (digg_count + comment_count + share_count) / play_count END AS engagement_rate,
       CASE WHEN play_count <> 0 THEN digg_count / play_count END AS like_rate
FROM cur"""

COMPLETION_RATES_SQL = "WITH " + CLEAN_ACTIONS_SQL + "," + CURRENT_VIDEOS_SQL + """
SELECT c.aweme_id, count(*) FILTER (WHERE action = 'play') AS plays,
       count(*) FILTER (WHERE action = 'finish') AS finishes,
       count(*) FILTER (WHERE action = 'finish') / count(*) FILTER (WHERE action = 'play') AS completion_rate,
       avg(least(watch_ms / duration_ms, 1.0)) FILTER (WHERE action = 'play' AND watch_ms IS NOT NULL AND duration_ms > 0) AS avg_watch_ratio
FROM clean c LEFT JOIN cur USING (aweme_id)
GROUP BY c.aweme_id HAVING count(*) FILTER (WHERE action = 'play') > 0"""

VIDEO_LIFECYCLE_CURVE_SQL = "WITH " + CLEAN_ACTIONS_SQL + "," + CURRENT_VIDEOS_SQL + """
SELECT aweme_id, CAST(floor((epoch_us(ts) - epoch_us(create_time)) / 86400000000) AS INTEGER) AS day_since, count(*) AS plays
FROM clean JOIN cur USING (aweme_id) WHERE action = 'play'
  AND floor((epoch_us(ts) - epoch_us(create_time)) / 86400000000) BETWEEN 0 AND 29
GROUP BY 1, 2"""

FIRST_DAY_STATS_SQL = "WITH " + CLEAN_ACTIONS_SQL + "," + CURRENT_VIDEOS_SQL + """,
e AS (SELECT aweme_id, create_time FROM cur
      WHERE create_time >= (SELECT min(ts) FROM clean) AND create_time + INTERVAL 24 HOUR <= (SELECT max(ts) FROM clean))
SELECT e.aweme_id, e.create_time,
       count(c.action_id) FILTER (WHERE c.action = 'play') AS plays,
       count(c.action_id) FILTER (WHERE c.action = 'like') AS likes,
       count(c.action_id) FILTER (WHERE c.action = 'share') AS shares,
       count(c.action_id) FILTER (WHERE c.action = 'comment') AS comments,
       count(DISTINCT c.uid) FILTER (WHERE c.action = 'play') AS viewers
FROM e LEFT JOIN clean c ON c.aweme_id = e.aweme_id AND c.ts >= e.create_time AND c.ts < e.create_time + INTERVAL 24 HOUR
GROUP BY 1, 2"""

CREATOR_DAILY_METRICS_SQL = "WITH " + CLEAN_ACTIONS_SQL + "," + CURRENT_VIDEOS_SQL + """
SELECT author_uid, event_date, count(DISTINCT aweme_id) AS videos,
       count(*) FILTER (WHERE action = 'play') AS plays, count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'unlike') AS unlikes, count(*) FILTER (WHERE action = 'comment') AS comments,
       count(*) FILTER (WHERE action = 'share') AS shares,
       count(DISTINCT uid) FILTER (WHERE action = 'play') AS viewers,
       coalesce(sum(watch_ms), 0) AS watch_ms_total
FROM clean JOIN cur USING (aweme_id) GROUP BY 1, 2"""

CREATOR_LEADERBOARD_SQL = "WITH " + CLEAN_ACTIONS_SQL + "," + CURRENT_VIDEOS_SQL + """,
p AS (SELECT uid, trim(arg_max(nickname, crawled_at)) AS nickname FROM profile_snapshots GROUP BY uid),
c AS (SELECT author_uid, count(*) FILTER (WHERE action = 'like') - count(*) FILTER (WHERE action = 'unlike') AS net_likes,
             count(*) FILTER (WHERE action = 'play') AS plays, count(DISTINCT aweme_id) AS videos
      FROM clean JOIN cur USING (aweme_id) GROUP BY author_uid),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY net_likes DESC, author_uid) AS INTEGER) AS rank FROM c)
SELECT rank, author_uid, p.nickname, net_likes, plays, videos FROM r LEFT JOIN p ON p.uid = r.author_uid WHERE rank <= 100"""

ENRICHED_ACTIONS_SQL = "WITH " + CLEAN_ACTIONS_SQL + "," + CURRENT_VIDEOS_SQL + """
SELECT action_id, c.uid, c.aweme_id, action, ts, event_date, a.gender, a.birth_year, a.province_code,
       cur.author_uid, cur.duration_ms, cur.music_id
FROM clean c LEFT JOIN accounts a ON a.uid = c.uid LEFT JOIN cur ON cur.aweme_id = c.aweme_id"""

USER_ACTIVITY_FEATURES_SQL = "WITH " + CLEAN_ACTIONS_SQL + "," + CURRENT_VIDEOS_SQL + """,
c AS (SELECT * FROM clean WHERE uid IS NOT NULL),
cr AS (SELECT c.uid, count(DISTINCT cur.author_uid) AS creators FROM c JOIN cur USING (aweme_id) WHERE action = 'play' GROUP BY 1)
SELECT c.uid, count(*) AS events, count(*) FILTER (WHERE action = 'play') AS plays,
       count(*) FILTER (WHERE action = 'finish') AS finishes, count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'comment') AS comments, count(*) FILTER (WHERE action = 'share') AS shares,
       count(DISTINCT event_date) AS active_days, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(watch_ms) FILTER (WHERE action = 'play') AS avg_watch_ms,
       count(DISTINCT aweme_id) FILTER (WHERE action = 'play') AS videos,
       coalesce(any_value(cr.creators), 0) AS creators
FROM c LEFT JOIN cr USING (uid) GROUP BY c.uid"""

ANOMALY_DAILY_PLAYS_SQL = "WITH " + CLEAN_ACTIONS_SQL + """,
p AS (SELECT aweme_id, event_date, count(*) AS plays FROM clean WHERE action = 'play' GROUP BY 1, 2),
b AS (SELECT x.aweme_id, x.event_date, x.plays,
             coalesce(sum(y.plays), 0) / 14.0 AS baseline_mean,
             coalesce(sum(y.plays * y.plays), 0) / 14.0 AS m2
      FROM p x LEFT JOIN p y ON y.aweme_id = x.aweme_id AND y.event_date BETWEEN x.event_date - 14 AND x.event_date - 1
      GROUP BY 1, 2, 3)
SELECT aweme_id, event_date, plays, baseline_mean, sqrt(greatest(m2 - baseline_mean * baseline_mean, 0)) AS baseline_std
FROM b WHERE plays >= 100 AND event_date - 14 >= (SELECT min(event_date) FROM clean)
  AND plays > baseline_mean + 3 * sqrt(greatest(m2 - baseline_mean * baseline_mean, 0))"""

USER_INTEREST_TAGS_SQL = "WITH " + CLEAN_ACTIONS_SQL + "," + VIDEO_TAGS_SQL + """,
pl AS (SELECT uid, aweme_id FROM clean WHERE action = 'play' AND uid IS NOT NULL),
t AS (SELECT uid, tag, count(*) AS plays FROM pl JOIN tags USING (aweme_id) GROUP BY 1, 2),
tot AS (SELECT uid, count(*) AS total FROM pl WHERE aweme_id IN (SELECT aweme_id FROM tags) GROUP BY 1)
SELECT uid, rank, tag, plays, plays / total AS share FROM (
  SELECT t.*, tot.total, CAST(row_number() OVER (PARTITION BY t.uid ORDER BY plays DESC, tag) AS INTEGER) AS rank
  FROM t JOIN tot USING (uid)) WHERE rank <= 5"""

MUSIC_RANKING_SQL = "WITH " + CLEAN_ACTIONS_SQL + "," + CURRENT_VIDEOS_SQL + """,
p AS (SELECT aweme_id, count(*) AS n FROM clean WHERE action = 'play' GROUP BY 1),
m AS (SELECT music_id, count(DISTINCT aweme_id) AS videos, count(DISTINCT author_uid) AS creators,
             coalesce(sum(p.n), 0) AS plays FROM cur LEFT JOIN p USING (aweme_id) GROUP BY music_id)
SELECT music_id, CAST(row_number() OVER (ORDER BY videos DESC, plays DESC, music_id) AS INTEGER) AS rank, videos, creators, plays FROM m"""

POSTING_TIME_HEATMAP_SQL = "WITH " + CURRENT_VIDEOS_SQL + """
SELECT CAST(isodow(timezone('Asia/Shanghai', create_time)) AS INTEGER) AS weekday,
       CAST(hour(timezone('Asia/Shanghai', create_time)) AS INTEGER) AS hour,
       count(DISTINCT aweme_id) AS videos, avg(digg_count) AS avg_digg
FROM cur GROUP BY 1, 2"""

CREATOR_CHURN_SQL = "WITH " + CURRENT_VIDEOS_SQL + """
SELECT author_uid, count(DISTINCT aweme_id) AS videos, max(create_time) AS last_post_at,
       CAST(floor((epoch_us((SELECT max(create_time) FROM cur)) - epoch_us(max(create_time))) / 86400000000) AS INTEGER) AS days_since,
       floor((epoch_us((SELECT max(create_time) FROM cur)) - epoch_us(max(create_time))) / 86400000000) >= 30 AS churned
FROM cur GROUP BY author_uid"""

RECRAWL_QUEUE_SQL = "WITH " + CLEAN_ACTIONS_SQL + "," + CURRENT_VIDEOS_SQL + """
SELECT aweme_id, any_value(last_crawled_at) AS last_crawled_at, any_value(status) AS status, count(*) AS plays_since
FROM clean LEFT JOIN cur USING (aweme_id)
WHERE action = 'play' AND (last_crawled_at IS NULL OR ts > last_crawled_at) GROUP BY 1"""

CREATOR_RETENTION_OF_VIEWERS_SQL = "WITH " + CLEAN_ACTIONS_SQL + "," + CURRENT_VIDEOS_SQL + """,
w AS (SELECT DISTINCT author_uid, uid, CAST(date_trunc('week', event_date) AS DATE) AS week
      FROM clean JOIN cur USING (aweme_id) WHERE action = 'play' AND uid IS NOT NULL)
SELECT a.author_uid, CAST(a.week + INTERVAL 7 DAY AS DATE) AS week_start, count(*) AS last_week_viewers,
       count(b.uid) AS returned, count(b.uid) / count(*) AS rate
FROM w a LEFT JOIN w b ON b.author_uid = a.author_uid AND b.uid = a.uid AND b.week = a.week + INTERVAL 7 DAY
WHERE a.week < (SELECT max(week) FROM w) GROUP BY 1, 2"""
