"""Held-out accuracy of the text models, and the mix of sources."""

import random

from pyspark.sql import functions as F

from reelflow.llm.mixing import mix_plan
from reelflow.llm.text_quality import score_quality
from reelflow.llm.toxicity import score_toxicity
from tests.llm.conftest import sentence


def labelled(spark):
    """Texts made up for the test: some hold one of a few marked words, some have symbols after each word."""
    draw = random.Random(5)
    rows = []
    for i in range(1200):
        marked, junk = i % 6 == 0, i % 5 == 0
        words = sentence(draw, 60).split()
        if marked:
            words[draw.randrange(60)] = draw.choice(["grumblefool", "nastywort"])
        rows.append((i, " ".join(w + "%%%" * junk for w in words), 1 - int(junk), int(marked), "x"))
    return spark.createDataFrame(rows + [(5000, None, 1, 0, "x"), (5001, "", 1, 0, "x"), (None, "abc", 1, 0, "x")], "doc_id long, text string, quality int, toxic int, chances string")


def test_toxicity(spark):
    rows = labelled(spark)
    labels = rows.filter("doc_id < 800").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    labels = labels.unionByName(spark.createDataFrame([(1, None, None), (2, 0, 1)], "doc_id long, junk int, toxic int"))
    scored = score_toxicity(rows, labels, ["junk", "toxic"], out="p").collect()
    assert len(scored) == 1203 and scored[0].chances == "x"
    unseen = [r for r in scored if r.doc_id is not None and 800 <= r.doc_id < 5000]
    assert sum((r.p[1] > 0.5) == bool(r.toxic) for r in unseen) >= 0.97 * len(unseen)


def test_quality(spark):
    rows = labelled(spark)
    scores = {r.doc_id: r.score for r in score_quality(rows, rows.filter("doc_id < 800").select("doc_id", "quality")).collect()}
    unseen = range(800, 1200)
    assert len(scores) == 1203 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.3) == (i % 5 != 0) for i in unseen) >= 0.97 * len(unseen)


def test_models_without_rows(spark):
    rows = labelled(spark).limit(3)
    none = rows.filter("false")
    assert {r.score for r in score_quality(rows, none.select("doc_id", "quality")).collect()} == {0.5}
    assert score_toxicity(none, none.select("doc_id", "toxic"), ["toxic"], out="p").count() == 0


def test_mix_of_sources(spark):
    names = ["a"] * 300 + ["b"] * 20 + [None] * 200 + ["c"] * 500
    rows = [(i, " ".join(["w"] * (i % 9)) or None, s, i) for i, s in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    plan = mix_plan(docs).collect()
    assert set(map(tuple, mix_plan(docs.repartition(5)).collect())) == set(map(tuple, plan))
    size = {s: sum(i % 9 for i, n in enumerate(names) if n == s) for s in set(names)}
    target = {r.source: r.target for r in plan}
    # a, b, c and null weigh 5, 2, 1 and 5; a, b and null stop at three times their size.
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6 and abs(target["b"] - 3 * size["b"]) < 1e-6
    for source in size:
        taken = sum(r.size * r.copies for r in plan if r.source == source)
        assert abs(taken - target[source]) <= 4.5 and all(0 <= r.copies <= 3 for r in plan)
    assert mix_plan(docs.filter("false")).count() == 0
