"""Released viewers: groups large enough, nobody recognisable, and plays that lead to released viewers only."""

import os
from collections import Counter

import pytest

from reelflow.plans.actions import load_clean_actions
from reelflow.plans.release import coarsened, research_release


def test_rounds_of_coarsening(spark):
    people = [("male", "<18", 1)] * 5 + [("male", "<18", 2)] * 2 + [("male", "<18", 3)] * 2 + [("male", "18-24", None)] * 3 + [("female", "<18", 1)] * 2 + [("unknown", "<18", 1)]
    people += [("female", ">50", 4)] * 6 + [("unknown", "unknown", None)]
    table = spark.createDataFrame([(str(i), *p, i) for i, p in enumerate(people)], "viewer_key string, gender string, age_band string, province_code int, plays int")
    found = coarsened(table, least=4).collect()
    # Those of provinces 2 and 3 are enough without one; the last seven need two or three rounds.
    want = {("male", "<18", 1): 5, ("male", "<18", None): 4, ("female", ">50", 4): 6, ("unknown", "unknown", None): 7}
    assert Counter((r.gender, r.age_band, r.province_code) for r in found) == want
    assert {(r.viewer_key, r.plays) for r in found} == {(str(i), i) for i in range(len(people))}
    assert coarsened(table.filter("plays < 3"), least=4).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_release(spark, tables, tmp_path, request):
    root, out = request.getfixturevalue(tables), str(tmp_path / "release")
    viewers = research_release(spark, root, out, secret="made up for the test").toPandas()
    plays = spark.read.parquet(os.path.join(out, "plays")).toPandas()
    log = load_clean_actions(spark, root).filter("action = 'play' and uid is not null").select("uid").toPandas()
    assert viewers.viewer_key.is_unique and viewers.groupby(["gender", "age_band", "province_code"], dropna=False).size().min() >= 20 or viewers.empty
    assert plays.viewer_key.value_counts().to_dict() == viewers.set_index("viewer_key").plays.to_dict()
    assert len(log) - 20 * log.uid.value_counts().max() <= len(plays) <= len(log)
    assert list(viewers) == ["viewer_key", "gender", "age_band", "province_code", "plays"] and list(plays) == ["viewer_key", "aweme_id", "event_date", "watch_ms"]
