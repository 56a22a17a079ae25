"""From raw documents to training tokens, in stages that can each be rerun.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of the input tables. It returns documents of the same
columns; only the last returns tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.byte_bpe import encode_and_decode
from reelflow.llm.mixing import mix_plan
from reelflow.llm.repeated_passages import remove_repeats
from reelflow.llm.shingle_join import near_duplicate_components
from reelflow.llm.toxicity import LEAST_TOXIC, chain_labels, score_toxicity
from reelflow.operators.joins import rows_among
from reelflow.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by the labelled documents of ``sf_dir``; all of them if it has none."""
    known, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_toxicity(docs, chain_labels(labels), ["junk", "toxic"], out="__chances", known=known)
    return scored.filter(F.coalesce(F.element_at("__chances", 2) < LEAST_TOXIC, F.lit(True))).drop("__chances")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest id; rows without an id stay.

    Different texts may have the same id, so documents are told apart by id and text.
    """
    keyed = docs.withColumn("__row", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    found = near_duplicate_components(keyed, id_col="__row").filter("id is not null").withColumnRenamed("id", "__row")
    found = stored(found.groupBy("__row").agg(F.first("component").alias("component"), F.count(F.lit(1)).alias("copies")), "document-components")
    ids = keyed.filter("doc_id is not null").select("__row", "doc_id").distinct()
    first = found.join(ids, "__row").groupBy("component").agg(F.min(F.struct("doc_id", "__row")).alias("first")).select("first.__row")
    first = stored(first, "first-documents")
    others, repeated = found.join(first, "__row", "left_anti"), found.filter("copies > 1").join(first, "__row", "left_semi")
    once = rows_among(keyed, others.unionByName(repeated), "__row", found=False)
    return once.unionByName(rows_among(keyed, repeated, "__row").dropDuplicates(["__row"])).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those that lose everything go."""
    cut = remove_repeats(docs, keep_first=True, whole_characters=True, out="__cut")
    cut = cut.filter("__cut.n_removed = 0 or length(__cut.kept) > 0")
    text = F.when(F.col("__cut.n_removed") > 0, F.col("__cut.kept").cast("string")).otherwise(F.col("text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("__cut.n_removed") > 0, F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumns(changed).drop("__cut")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in its order.

    Different texts may have the same id, so documents are told apart by id and text;
    rows that agree in both and in source are taken equally often.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    round_time = F.coalesce(F.col("source_size") / F.nullif(F.col("target"), F.lit(0.0)), F.lit(0.0))
    plan = mix_plan(keyed, id_col="__row").filter("copies > 0").groupBy(F.col("id").alias("__id"), F.col("source").alias("__source")).agg(
        F.max("copies").alias("__copies"), F.min("finish").alias("__finish"), F.max(round_time).alias("__round")
    )
    same = (keyed["__row"] == plan["__id"]) & keyed["source"].eqNullSafe(plan["__source"])
    copies = keyed.join(plan, same).withColumn("__copy", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
    return copies.orderBy(F.col("__finish") + F.col("__copy") * F.col("__round"), "__row").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and whether they decode to its text."""
    coded = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return coded.select(F.col("id").alias("doc_id"), "ids", F.size("ids").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
