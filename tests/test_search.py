"""Caption search against scores computed by hand."""

import datetime as dt
import math

from reelflow.plans.search import build_caption_index, search_captions
from reelflow.sources.schemas import SCHEMAS

CAPTIONS = {1: "美食教程 美食", 2: "ＶＬＯＧ日常", 3: "vlog 美 食", 4: None, 5: "", 6: "日常美食探店，日常", 7: "美食教程 美食", 8: "𠀀𠀁vlog"}


def terms(text):
    text = text.lower().translate({0xFF01 + i: 0x21 + i for i in range(94)})
    return [text[i : i + 2] for i in range(len(text) - 1) if text[i : i + 2].isalnum()]


def test_scores(spark, tmp_path):
    at = dt.datetime(2025, 5, 1)
    rows = [(i, at, 1, text, at, 1, 1, " Normal", *[None] * 5) for i, text in CAPTIONS.items()] + [(9, at, 1, "美食", at, 1, 1, "deleted", *[None] * 5)]
    spark.createDataFrame(rows, SCHEMAS["video_snapshots"]).write.parquet(str(tmp_path / "video_snapshots.parquet"))
    build_caption_index(spark, str(tmp_path), str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))

    found = {i: terms(text) for i, text in CAPTIONS.items() if text is not None}
    mean = sum(map(len, found.values())) / len(found)
    phrases = ["美食", "Vlog日常", "日常美食美食", "𠀀𠀁", "x", "没有的词"]
    want = set()
    for phrase in phrases:
        scores = {}
        for term in set(terms(phrase)):
            n = sum(term in t for t in found.values())
            for i, own in found.items():
                if f := own.count(term):
                    scores[i] = scores.get(i, 0) + math.log(1 + (len(found) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(own) / mean))
        best = sorted((-round(s, 6), i) for i, s in scores.items())[:2]
        want |= {(phrase, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    asked = spark.createDataFrame([(p,) for p in phrases * 2], "phrase string")
    assert {tuple(r) for r in search_captions(index, asked, 2).collect()} == want and len(want) == 7
