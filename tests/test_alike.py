"""Similar and coordinated accounts against plain counting, with users and videos that stand out."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from reelflow.plans.alike import partners_in_step, similar_sets


@pytest.mark.parametrize("percent", [60, 80])
def test_similar_sets_equal_counting(spark, percent):
    draw = random.Random(5)
    liked = {u: {0, *draw.sample(range(1, 40), draw.randint(2, 9))} for u in range(150)}  # everybody likes video 0
    liked |= {u: set(range(1, 60 + u % 7)) for u in range(200, 206)} | {300: liked[0], 301: {1, 2}}
    liked |= {400 + u: (videos - {max(videos)}) | {90 + u % 3} for u, videos in liked.items() if u < 40}
    table = spark.createDataFrame([(u, v) for u, videos in liked.items() for v in videos], "uid long, aweme_id long")
    want = {
        (a, b): len(x & y) / len(x | y) for (a, x), (b, y) in combinations(sorted(liked.items()), 2)
        if min(len(x), len(y)) >= 5 and 100 * len(x & y) >= percent * len(x | y)
    }
    found = similar_sets(table, "uid", "aweme_id", percent, 5).collect()
    assert want and len(found) == len(want) and {(r.a, r.b): r.jaccard for r in found} == want


def test_partners_in_step_equal_counting(spark):
    draw = random.Random(6)
    start = dt.datetime(2025, 5, 1)
    rows = [(draw.randrange(40), draw.choice([0, 0, 1, 2, *range(3, 15)]), draw.randrange(0, 40_000, 50)) for _ in range(1500)]
    rows += [(u, v, 100_000 + 600 * (u == 101) + (u == 102)) for u in (100, 101, 102) for v in range(3)]  # exactly ten minutes apart, and one second less
    rows += [(u, v, 200_000 + 601 * (u == 111)) for u in (110, 111) for v in range(3)]
    by_video = defaultdict(list)
    for uid, video, second in rows:
        by_video[video].append((uid, second))
    met = defaultdict(set)
    for video, seen in by_video.items():
        for (a, s), (b, t) in combinations(sorted(seen), 2):
            if a != b and abs(s - t) <= 600:
                met[a, b].add(video)
    want = {pair for pair, videos in met.items() if len(videos) >= 3}
    assert {(100, 101), (101, 102)} <= want and (110, 111) not in want and len(want) < len(met)
    table = spark.createDataFrame([(u, v, start + dt.timedelta(seconds=s)) for u, v, s in rows], "uid long, aweme_id long, ts timestamp")
    for crowded in (0, 60, 1000):
        found = partners_in_step(table, crowded=crowded).collect()
        assert len(found) == len(want) and {(r.a, r.b) for r in found} == want
    assert partners_in_step(table.filter("false")).count() == 0
