"""Removal of repeated lines against a plain count, also after documents come and go."""

import random
from collections import Counter

import numpy as np
import pytest

from reelflow.llm.repeated_lines import CuckooFilter, add_documents, drop_repeated_lines, remove_documents

COLUMNS = "doc_id long, text string, print string"
BLANK = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def expected(known, texts, least):
    held = Counter(k for _, text in known for k in {key(line) for line in (text or "").split("\n")} if k)
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if held[key(line)] < least]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


def rows_of(docs, index):
    return Counter((r.doc_id, *r.cut) for r in drop_repeated_lines(docs, index).collect())


@pytest.fixture(scope="module")
def batches():
    draw = random.Random(5)
    lines = ["Share this", " share THIS\r", "É", "é", "", "  ", " share this", *(f"line {n}" for n in range(60))]

    def batch(first, n):
        rows = [(first + i, "\n".join(draw.choices(lines, k=draw.randint(0, 12)))) for i in range(n)]
        return rows + [(first, None), (first, ""), (None, "line 1\nline 2"), (first + 1, rows[1][1]), (first + 1, "share this\n" * 3000)]

    return batch(0, 40), batch(1000, 50)


def test_added_and_removed_documents(spark, batches, tmp_path):
    index, (one, two) = str(tmp_path / "index"), batches
    frames = [spark.createDataFrame([(i, t, "x") for i, t in rows], COLUMNS).repartition(3) for rows in batches]
    add_documents(frames[0], index, least_docs=8)
    before = rows_of(frames[1], index)
    assert before == Counter(expected(one, two, 8))
    add_documents(frames[1], index, least_docs=8)
    assert rows_of(frames[0], index) == Counter(expected(one + two, one, 8))
    remove_documents(frames[1], index, least_docs=8)
    assert rows_of(frames[1], index) == before
    remove_documents(frames[0], index, least_docs=8)
    assert all(n_dropped == 0 for _, _, n_dropped, _ in rows_of(frames[0], index))


def test_empty_tables(spark, batches, tmp_path):
    none, some = (spark.createDataFrame([(i, t, "x") for i, t in rows], COLUMNS) for rows in ([], batches[0]))
    add_documents(none, str(tmp_path / "index"))
    assert rows_of(some, str(tmp_path / "index")) == Counter(expected([], batches[0], 10)) and not rows_of(none, str(tmp_path / "index"))


def test_cuckoo_filter():
    hashes = np.random.default_rng(3).integers(-(2**63), 2**63, 40_000)
    held, gone, other = hashes[:1500], hashes[1500:3000], hashes[3000:]
    cuckoo = CuckooFilter(bytes(8 * 1024))
    cuckoo.add(held)
    before = cuckoo.holds(hashes)
    cuckoo.add(gone)
    assert cuckoo.holds(hashes[:3000]).all()
    cuckoo.discard(gone)
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    assert (cuckoo.holds(hashes) == before).all() and before[:1500].all() and cuckoo.holds(other).mean() < 0.001
    cuckoo.add(other)  # far more than fit: from now on everything may be held
    assert cuckoo.to_bytes() == b"" and CuckooFilter(b"").holds(hashes).all()
