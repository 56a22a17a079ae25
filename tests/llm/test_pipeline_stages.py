"""Pipeline stages on small tables made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from reelflow.llm.toxicity import document_toxicity
from tests.llm.conftest import sentence
from tests.llm.test_models_and_mix import labelled


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of which the first 800 have labels."""
    root = str(tmp_path_factory.mktemp("tables"))
    rows = labelled(spark).filter("doc_id < 1200")
    rows.select("doc_id", "text").write.parquet(f"{root}/documents.parquet")
    rows.filter("doc_id < 800").select("doc_id", "quality", "toxic").write.parquet(f"{root}/labels.parquet")
    return root


def test_toxic_documents_go_where_none_of_the_input_is_labelled(spark, folder):
    rows = labelled(spark).filter("doc_id >= 800 and doc_id < 1200")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, rows.select("doc_id", "text"), folder).collect()}
    assert sum((r.doc_id in kept) == (not r.toxic) for r in rows.collect()) >= 0.97 * 400


def test_no_document_is_toxic_without_labels(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").filter("false").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 1200
    assert document_toxicity(spark, str(tmp_path)).filter("not toxic").count() == 1200


def test_different_texts_of_one_id_stay(spark):
    draw = random.Random(4)
    one, other, third = (sentence(draw, 80) for _ in range(3))
    rows = [(1, one), (1, other), (1, one), (2, other + " more"), (3, third), (0, third + " more"), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (1, other), (0, third + " more"), (None, one)])


def test_one_of_equal_documents_without_an_id_keeps_its_text(spark):
    text = sentence(random.Random(6), 80)
    docs = spark.createDataFrame([(None, text), (None, text), (5, text)], "doc_id long, text string")
    assert [r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()] == [text]


def test_mix_tells_texts_of_one_id_apart(spark):
    texts = ["one two three", "four", *("word " * n for n in range(2, 30))]
    rows = [(7 if i < 2 else i, text, None if i % 2 else "a") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    runs = [Counter(map(tuple, corpus_pipeline.mix_sources(spark, docs.repartition(n), "").collect())) for n in (1, 5)]
    assert runs[0] == runs[1] and set(runs[0]) <= set(rows) and max(runs[0].values()) <= 3
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0


def test_tokenize(spark, docs, tokenizers):
    found = corpus_pipeline.tokenize(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert all(r.n_tokens == len(r.ids) for r in found)
