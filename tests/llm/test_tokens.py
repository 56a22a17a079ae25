"""Token counts, byte-level BPE and token files against the tokenizer libraries."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from reelflow.llm import byte_bpe, token_counts, token_files


def test_byte_bpe(docs, texts, no_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    bpe, encode = byte_bpe._encoder(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    found = byte_bpe.encode_and_decode(docs, path).collect()
    assert Counter((r.id, tuple(r.ids), bytes(r.decoded)) for r in found) == Counter((i, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in texts)
    assert byte_bpe.encode_and_decode(no_docs, path).count() == 0
    draw = random.Random(1)
    odd = ["a" * 999, "ab" * 800 + "a", " " * 600 + "x", "a\t\n b\x1c c\x85d"] + ["".join(draw.choices("abeinrst", k=700)) for _ in range(20)]
    odd += ["".join(chr(draw.choice((32, 39, 115, draw.randint(1, 0xD7FF)))) for _ in range(80)) for _ in range(200)]
    odd += ["".join(draw.choices(" \t\n\x1c\x85\xa0\u2003\u3000ab'é", k=60)) for _ in range(300)]
    found = [ids[a:b].tolist() for _, ids, ends in encode(pa.array([*odd, None, ""])) for a, b in zip(ends, ends[1:])]
    assert found == [library.encode_ordinary(t) for t in [*odd, "", ""]]


def test_token_counts(docs, texts, no_docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    found = token_counts.count_tokens(docs, path).collect()
    assert Counter(map(tuple, found)) == Counter((i, len((t or "").encode()), count(t)) for i, t in texts)
    assert token_counts.count_tokens(no_docs, path).count() == 0
    draw = random.Random(4)
    for _ in range(200):
        text = "".join(draw.choice(["a", "the", " ", "\n", "é", "'s", "9", "!!", "<|endoftext|>", "x" * 50]) for _ in range(draw.randint(0, 150)))
        assert token_counts.count_in_chunks(library, text, chunk=40, overlap=4) == count(text)


def test_token_files(spark, docs, texts, no_docs, tokenizers, tmp_path):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, str(tmp_path / "tokens"), path, end_id=2)
    found = sorted(token_files.read_token_spans(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    assert [r.id for r in found] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    start = 0
    by_id = dict(texts)
    for row in found:
        ids = np.array(library.encode(by_id[row.id] or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    token_files.write_token_files(no_docs, str(tmp_path / "none"), path, end_id=2)
    assert token_files.read_token_spans(spark, str(tmp_path / "none")).count() == 0


def test_wavelet_matrix():
    for top in (1, 2, 300, 70_000):
        ids = np.random.default_rng(top).integers(0, top, 3000).astype(np.uint32)
        matrix = token_files.WaveletMatrix.from_bytes(token_files.WaveletMatrix.build(ids).to_bytes())
        assert (matrix.decode() == ids).all() and [matrix.access(i) for i in range(0, 3000, 41)] == ids[::41].tolist()
        for token in {*ids[:20].tolist(), top + 1}:
            places = np.flatnonzero(ids == token)
            assert matrix.count(token, 100, 2900) == ((places >= 100) & (places < 2900)).sum()
            assert [matrix.find(token, k) for k in range(len(places[:5]))] == places[:5].tolist() and matrix.find(token, len(places)) == -1
