"""Near duplicates, repeated passages and similar vectors against brute force."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.llm import shingle_join
from reelflow.llm.repeated_passages import LEAST, remove_repeats
from reelflow.llm.shingle_join import near_duplicate_components
from reelflow.llm.vector_links import linked_vectors
from reelflow.llm.vector_search import most_similar
from tests.llm.conftest import sentence


def components(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("n_words, percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, texts, n_words, percent):
    sets = []
    for i, text in texts:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        sets.append((i, {tuple(words[k : k + n_words]) for k in range(max(1, len(words) - n_words + 1))} if words else set()))
    links = [(a, b) for (a, x), (b, y) in combinations(sets, 2) if x and None not in (a, b) and 100 * len(x & y) >= percent * len(x | y)]
    label = components([i for i, _ in sets if i is not None], links)
    found = near_duplicate_components(docs, n_words=n_words, percent=percent).collect()
    assert Counter((r.id, r.n, r.component) for r in found) == Counter((i, len(s), label.get(i)) for i, s in sets)


@pytest.mark.parametrize("compared", [shingle_join.COMPARED, 3])
def test_only_near_copies_are_compared_by_text(spark, monkeypatch, compared):
    """Made-up documents that quote the same passages, and two copies with a word more."""
    draw = random.Random(9)
    passages = [sentence(draw, 60) for _ in range(3)]
    rows = [(i, f"{passages[i % 3]} {sentence(draw, 60)}") for i in range(120)]
    rows += [(200, rows[7][1] + " more"), (201, "less " + rows[8][1])]
    seen, tile_pairs = [], shingle_join.tile_pairs
    monkeypatch.setattr(shingle_join, "COMPARED", compared)
    monkeypatch.setattr(shingle_join, "tile_pairs", lambda members, capacity: seen.extend(r.id for r in members.collect()) or tile_pairs(members, capacity))
    found = {r.id: r.component for r in near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i for i, _ in rows} | {200: 7, 201: 8}
    assert {7, 8, 200, 201} <= set(seen) and (compared == 3 or len(seen) == 4)


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_passages(docs, texts, keep_first):
    rows = sorted(((i if i is not None else -1, text or "") for i, text in texts))
    starts = {}
    for n, (_, text) in enumerate(rows):
        for at in range(len(text.encode()) - LEAST + 1):
            starts.setdefault(text.encode()[at : at + LEAST], []).append((n, at))
    gone = [np.zeros(len(text.encode()), bool) for _, text in rows]
    for places in starts.values():
        for n, at in places[1 if keep_first else 0 :] if len(places) > 1 else ():
            gone[n][at : at + LEAST] = True
    want = Counter((i, np.frombuffer(text.encode(), np.uint8)[~g].tobytes()) for (i, text), g in zip(rows, gone))
    found = remove_repeats(docs, keep_first)
    assert found.columns == [*docs.columns, "cut"]
    got = [(r.doc_id if r.doc_id is not None else -1, r.cut) for r in found.collect()]
    assert Counter((i, bytes(cut.kept)) for i, cut in got) == want
    assert all(cut.n_bytes - cut.n_removed == len(cut.kept) for _, cut in got)


def vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(12, 24))
    rows = [(i, [float(x) for x in base[i % 12] + draw.normal(size=24) * 0.1 * (i >= 12)], i % 2) for i in range(60)]
    rows += [(60, rows[0][1], 0), (61, rows[0][1], 1), (62, None, 0), (63, [0.0] * 24, 0), (64, [float("nan")] * 24, 0), (65, [None] * 24, 0), (66, rows[0][1], None), (67, [1.0, 2.0], 0), (68, [], 0)]
    return rows, spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, id string")


def test_linked_vectors(spark):
    rows, table = vectors(spark)
    good = [(i, np.float32(v).astype(float), c) for i, v, c in rows if v and None not in v and c is not None and np.isfinite(v).all() and any(v)]
    links = [(a, b) for (a, x, c), (b, y, d) in combinations(good, 2) if c == d and len(x) == len(y) and x @ y / np.sqrt(x @ x * (y @ y)) >= 0.98]
    label, degree = components([r[0] for r in rows], links), Counter(i for link in links for i in link)
    got = {(r.id, r.n_links, r.component, r.kept) for r in linked_vectors(table, 0.98).collect()}
    assert links and got == {(i, degree[i], c, i == c) for i, c in label.items()}


def test_isolated_pairs_are_linked(spark):
    draw = np.random.default_rng(8)
    one, other = draw.normal(size=(2, 6000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other *= (1 - 0.98001**2) ** 0.5 / np.linalg.norm(other, axis=1, keepdims=True)
    pairs = np.concatenate([one, 0.98001 * one + other])
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(pairs.tolist())], "vec_id long, embedding array<double>, label int")
    assert linked_vectors(table, 0.98).filter("n_links = 0").count() == 0


def test_most_similar_with_large_components(spark):
    rows = [(i, [1_000_000.5 - i, -700_000.25 * (i % 3), float(i), 0.1]) for i in range(30)]
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    want = {(q, n + 1, i, -s) for q in range(0, 30, 10) for n, (s, i) in enumerate(sorted((-score(q, i), i) for i in whole if i != q)[:5])}
    assert {tuple(r) for r in most_similar(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, 5).collect()} == want


def test_most_similar(spark):
    rows, table = vectors(spark)
    whole = {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    want = set()
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in most_similar(table, F.col("vec_id") % 10 == 0, 5).collect()} == want


def test_empty_tables(spark, no_docs):
    _, table = vectors(spark)
    none = table.filter("false")
    for found in (near_duplicate_components(no_docs), remove_repeats(no_docs), linked_vectors(none, 0.98), most_similar(none, F.lit(True), 5)):
        assert found.count() == 0
