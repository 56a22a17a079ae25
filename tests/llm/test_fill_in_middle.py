"""Rearranged texts against a plain cut of the pieces, and back to the text."""

import random
import re
from collections import Counter
from hashlib import sha256

from reelflow.llm.fill_in_middle import exchange, fill_in_middle, restore_texts

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(i, text):
    text = text or ""
    units, digest = UNIT.findall(text), sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    n = len(units)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    spm = h4 % 100 < 80
    new = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, "spm" if spm else "psm", len(prefix), len(middle), new


def test_fill_in_middle(spark, docs, texts, no_docs):
    draw = random.Random(9)
    odd = [(i, "".join(draw.choices(["<", "P>", "<S", ">", " ", "\n", "é", "😀", " ", "ab", "<M>"], [9, 5, 5, 5, 9, 3, 5, 5, 2, 9, 1], k=draw.randint(0, 40)))) for i in range(2000, 2600)]
    table = docs.select("doc_id", "text", "row").unionByName(spark.createDataFrame([(*r, "x") for r in odd], "doc_id long, text string, row string"))
    found = restore_texts(fill_in_middle(table, seed=42)).collect()
    assert Counter((r.doc_id, r.text, *r.fim) for r in found) == Counter((i, t, *expected(i, t)) for i, t in [*texts, *odd])
    assert all(r.restored == (r.text or "") for r in found)
    assert {r.fim.form for r in found} == {"plain", "psm", "spm"}
    assert restore_texts(fill_in_middle(no_docs, seed=42)).count() == 0


def test_exchange():
    for start, cut, end in ((0, 3, 9), (2, 2, 7), (1, 8, 9), (4, 9, 9), (0, 4, 8)):
        buffer = bytearray(b"abcdefghi")
        exchange(buffer, start, cut, end)
        assert buffer == b"abcdefghi"[:start] + b"abcdefghi"[cut:end] + b"abcdefghi"[start:cut] + b"abcdefghi"[end:]
