"""Common viewers of videos against plain counting, with viewers who watched nearly everything."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from reelflow.plans import related
from reelflow.plans.related import shared_viewers
from reelflow.session import stored


def test_shared_viewers_equal_counting(spark):
    draw = random.Random(12)
    watched = {u: set(draw.sample(range(60), draw.randint(1, 12))) for u in range(80)}
    watched |= {u: set(draw.sample(range(70), draw.randint(25, 65))) for u in range(100, 105)}
    views = spark.createDataFrame([(u, v) for u, videos in watched.items() for v in videos], "uid long, aweme_id long")
    viewers = lambda *videos: sum(set(videos) <= seen for seen in watched.values())
    want = {(a, b): (viewers(a, b), viewers(a), viewers(b)) for a, b in combinations(range(70), 2) if viewers(a, b) >= 3}
    for active in (1, 7, 30, 1000):
        found = shared_viewers(views, active=active).collect()
        assert len(found) == len(want) and {(r.a, r.b): (r.shared, r.viewers_a, r.viewers_b) for r in found} == want


def test_viewers_of_everything_are_not_paired_out(spark):
    """Two bots that watched 100,000 videos would make ten billion pairs."""
    videos = spark.range(100_000).select(F.col("id").alias("aweme_id"))
    bots = videos.select(F.explode(F.array(F.lit(-1).cast("long"), F.lit(-2).cast("long"))).alias("uid"), "aweme_id")
    people = videos.select((F.col("aweme_id") / 4).cast("long").alias("uid"), "aweme_id")
    found = shared_viewers(bots.unionByName(people)).agg(F.count(F.lit(1)), F.min("shared"), F.max("shared")).first()
    assert tuple(found) == (25_000 * 6, 3, 3)  # the two bots and the one person who watched both


def test_pairs_by_chance_are_not_stored(spark, monkeypatch):
    """Videos 0 to 9 share one viewer each; only the others have very active viewers."""
    tables = {}
    monkeypatch.setattr(related, "stored", lambda df, name: tables.setdefault(name, stored(df, name)))
    views = [(u, v) for u, pair in enumerate(combinations(range(10), 2)) for v in pair] + [(u, v) for u in range(900, 904) for v in range(100, 110)]
    found = shared_viewers(spark.createDataFrame(views, "uid long, aweme_id long"), active=5).collect()
    assert {(r.a, r.b, r.shared) for r in found} == {(a, b, 4) for a, b in combinations(range(100, 110), 2)}
    assert tables["video-pairs"].filter("a < 100").count() == 0
