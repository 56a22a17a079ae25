"""Small tables made up for the tests, with the odd rows that real ones have."""

import os
import random

import pytest

COLUMNS = "doc_id long, text string, source string, id long, row string, kept int"


def sentence(draw, n):
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Ids and texts: copies, near copies, shared passages, an inner repeat, short, blank and null texts, no id."""
    draw = random.Random(2)
    base, passage = [sentence(draw, 90) for _ in range(8)], sentence(draw, 60)
    rows = [(i, text) for i, text in enumerate(base)]
    rows += [(10, base[0]), (11, base[0] + " more"), (12, "zz " + base[0].upper()), (13, base[1].replace(" ", "\n", 5) + " xy")]
    rows += [(20, base[2][:200] + passage), (21, passage + sentence(draw, 30)), (22, "ab" * 700), (23, passage[:250] * 2)]
    rows += [(30, None), (31, ""), (32, " \t\n"), (33, "one"), (34, "One"), (35, "one two"), (36, "é😀 <|endoftext|> 's  x"), (None, base[3]), (40, sentence(draw, 9000)), (41, base[4]), (41, base[4])]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, text, None if n % 7 == 0 else f"s{n % 3}", n, "x", n) for n, (i, text) in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
