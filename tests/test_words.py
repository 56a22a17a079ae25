"""Words inside phrases without spaces. All comments here are made up for the test."""

import random

from reelflow.operators.words import words_of_runs


def phrases(draw, word, n):
    letters = [chr(0x4E00 + i) for i in range(300)]
    return ["".join(draw.choices(letters, k=draw.randint(0, 4))) + word + "".join(draw.choices(letters, k=draw.randint(0, 4))) for _ in range(n)]


def test_words_are_found_in_different_phrases(spark):
    draw = random.Random(4)
    runs = phrases(draw, "直播间", 40) + phrases(draw, "音乐", 40) + phrases(draw, "", 200) + ["同款在哪买"] * 50
    found = {r.run: r.words for r in words_of_runs(spark.createDataFrame([(r,) for r in runs], "run string")).collect()}
    assert {w for words in found.values() for w in words} == {"直播间", "音乐"}
    assert all(sorted(found.get(r, [])) == sorted(w for w in ("直播间", "音乐") for _ in range(r.count(w))) for r in runs)
