"""Vector codes against plain Lloyd rounds over all entries."""

import math

import numpy as np

from reelflow.llm.vector_codes import compress_vectors, rebuild_vectors

COLUMNS = "vec_id long, embedding array<double>, label int, codes int"


def nearest(part, book):
    distances = [sum((x - y) ** 2 for x, y in zip(part, entry)) for entry in book]
    return distances.index(min(distances)), min(distances)


def plain(rows, parts, entries, rounds):
    rows = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in rows}
    books = [[cut[i][p] for i, _ in rows[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(v[p], book)[0], []).append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[e])] if e in groups else entry for e, entry in enumerate(book)]
    return {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}, books


def test_codes_equal_plain_rounds(spark):
    draw = np.random.default_rng(8)
    # Coarse values make many ties; two copies among the first rows make equal entries.
    good = [(3 * i - 50, (draw.integers(-4, 5, 8) / 512 * (1 + i % 3)).tolist()) for i in range(400)]
    good[1] = (good[1][0], good[0][1])
    good += [(5001, [2000.0 * x for x in range(8)]), (5003, [-60_000.0] * 8)]
    bad = [(-99, None), (-98, [None] + [0.1] * 7), (-97, [math.nan] * 8), (-96, [math.inf] * 8), (-95, []), (None, [0.1] * 8), (9000, [0.5] * 4), (9001, [0.5] * 7), (9002, [1e300] * 8)]
    table = spark.createDataFrame([(i, v, None if n % 3 else n % 2, n) for n, (i, v) in enumerate(good + bad)], COLUMNS).repartition(5)
    for rounds in (0, 1, 4):
        want, want_books = plain(good, 4, 16, rounds)
        coded, books = compress_vectors(table, parts=4, entries=16, rounds=rounds)
        assert books.tolist() == want_books
        found = coded.collect()
        assert len(found) == len(good) and all(list(zip(r.codes, r.distances)) == want[r.id] for r in found)
    vectors = np.floor(256 * np.array([dict(good)[r.id] for r in found])) / 256
    apart = ((rebuild_vectors(np.array([r.codes for r in found]), books) - vectors) ** 2).sum(axis=1)
    assert np.allclose(apart * 256**2, [sum(r.distances) for r in found])


def test_few_or_no_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([(7, [1.0, -0.001], 1, 0), (7, [0.0, 2.0], None, 0)], COLUMNS), parts=2)
    assert books.tolist() == [[[0], [256]], [[512], [-1]]]
    assert sorted((r.label or "", r.codes) for r in coded.collect()) == [("", [0, 0]), ("1", [1, 1])]
    coded, books = compress_vectors(spark.createDataFrame([], COLUMNS))
    assert coded.count() == 0 and books.size == 0
