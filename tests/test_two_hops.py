"""Accounts between two others in the follow graph, against plain counting."""

import random
from collections import Counter

from pyspark.sql import functions as F

from reelflow.plans.follows import two_hop_counts


def test_accounts_between_equal_counting_without_all_paths_through_a_hub(spark):
    draw = random.Random(5)
    follows = {(a, b) for a in range(60) for b in draw.sample(range(80), 6) if a != b}
    follows |= {(a, 0) for a in range(1, 60)} | {(0, b) for b in range(1, 70)}
    edges = spark.createDataFrame(sorted(follows), "follower_uid long, followee_uid long")
    via = Counter((a, c) for a, b in follows for x, c in follows if b == x and a != c)
    for least in (1, 2, 3):
        found = two_hop_counts(edges, least).collect()
        assert len(found) == len({(r.uid, r.candidate_uid) for r in found})
        assert {(r.uid, r.candidate_uid): r.via for r in found} == {pair: n for pair, n in via.items() if n >= least}


def test_a_hub_of_followers_and_followees_gives_no_path_per_pair(spark):
    """An account with 100,000 followers that follows 100,000 accounts lies between ten billion pairs."""
    people = spark.range(1, 100_001).select(F.col("id").alias("uid"))
    hub = F.lit(0).cast("long")
    edges = people.select(F.col("uid").alias("follower_uid"), hub.alias("followee_uid")).unionByName(people.select(hub.alias("follower_uid"), F.col("uid").alias("followee_uid")))
    friends = people.select(F.col("uid").alias("follower_uid"), (F.col("uid") % 100_000 + 1).alias("followee_uid"))
    found = two_hop_counts(edges.unionByName(friends), 2).agg(F.count(F.lit(1)), F.max("via")).first()
    assert tuple(found) == (100_000, 2)  # everyone and the friend of their friend, whom the hub follows too
