"""Toxicity of documents by a chain of linear classifiers.

Each category has a logistic model over word and word-stem indicators. From the
second category on, a model also sees what the chain said about the earlier
ones. It is fitted on out-of-fold predictions, so that it meets the earlier
models' output as it will be on new documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from reelflow.llm.labelled_sample import fit_in_one_task, labelled_texts
from reelflow.llm.text_arrays import SpanHasher, lowered, slices, word_spans

#: Labelled documents that the models are fitted on, at most.
SAMPLE = 10_000
#: Probability from which a document counts as toxic; few clean documents come near it.
LEAST_TOXIC = 0.3
FOLDS = 4
#: Bytes of the word stems that count as features beside the whole word.
STEMS = (4, 5, 6)
BITS = 22
#: Features per category: those whose share differs most between the classes, by at least so many standard errors.
FEATURES, LEAST_ERRORS = 300, 5.0


def indicators(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Feature numbers of the rows' words and stems: first row, row of each feature, feature."""
    for first, data, bounds in slices(column):
        starts, ends = word_spans(data, bounds)
        hasher = SpanHasher(lowered(data))
        rows = np.searchsorted(bounds, starts, "right") - 1
        found = [hasher(starts, ends)] + [hasher(starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in STEMS]
        yield first, np.tile(rows, len(found)), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, rounds: int = 12) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    decay = np.append(np.full(x.shape[1] - 1, penalty), 1e-3)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights.astype(np.float32), -15, 15)))
        curve = x.T @ (x * (chance * (1 - chance))[:, None].astype(np.float32))
        move = np.linalg.solve(curve + np.diag(decay), x.T @ (chance - y) + decay * weights)
        weights -= move
        if np.abs(move).max() < 1e-3:
            break
    return weights


def _logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights[:-1] + weights[-1], -10, 10)


def _telling(ones: np.ndarray, seen: np.ndarray, n_ones: int, n: int) -> np.ndarray:
    """The features that tell the classes apart, from how many rows of class 1 and of both have each."""
    found = np.flatnonzero(seen)
    ones, share = ones[found], seen[found] / n
    rest = (seen[found] - ones) / max(1, n - n_ones)
    spread = np.sqrt(share * (1 - share) * (1 / max(1, n_ones) + 1 / max(1, n - n_ones)))
    errors = np.divide(np.abs(ones / max(1, n_ones) - rest), spread, out=np.zeros(len(found)), where=spread > 0)
    best = np.argsort(-errors, kind="stable")[:FEATURES]
    return np.sort(found[best[errors[best] >= LEAST_ERRORS]])


def _distinct(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row's distinct features, for some rows at a time, so that the sample's features are never held together."""
    for first, rows, features in indicators(column):
        pairs = np.unique(rows << BITS | features)
        yield (pairs >> BITS) + first, pairs & ((1 << BITS) - 1)


def _fit_chain(categories: list[str]):
    def fit(sample: pa.Table) -> pa.Table:
        texts = sample.column("text").combine_chunks()
        classes = [(sample.column(c).to_numpy() > 0).astype(np.float32) for c in categories]
        seen, ones = np.zeros(1 << BITS, np.int32), np.zeros((len(classes), 1 << BITS), np.int32)
        for rows, features in _distinct(texts):
            np.add.at(seen, features, 1)
            for k, y in enumerate(classes):
                np.add.at(ones[k], features[y[rows] > 0], 1)
        telling = [_telling(ones[k], seen, int(y.sum()), len(y)) for k, y in enumerate(classes)]
        known = np.zeros(1 << BITS, bool)
        known[np.concatenate(telling)] = True
        found = [(rows[known[features]], features[known[features]]) for rows, features in _distinct(texts)]
        rows, features = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), ())))

        fold, earlier, out = np.arange(sample.num_rows) % FOLDS, [], []
        for k, (y, chosen) in enumerate(zip(classes, telling)):
            at = np.searchsorted(chosen, features)
            hit = np.append(chosen, -1)[at] == features
            x = np.zeros((len(y), len(chosen) + k), np.float32)
            x[rows[hit], at[hit]] = 1
            for i, scores in enumerate(earlier):
                x[:, len(chosen) + i] = scores
            unseen = np.zeros(len(y), np.float32)
            for i in range(FOLDS):
                unseen[fold == i] = _logit(x[fold == i], fit_logistic(x[fold != i], y[fold != i]))
            earlier.append(unseen)
            names = np.concatenate((chosen, -2 - np.arange(k), [-1]))
            out.append(pa.table({"category": np.full(len(names), k), "feature": names, "weight": fit_logistic(x, y).astype(np.float64)}))
        return pa.concat_tables(out)

    return fit


def _score(model: list[tuple[int, int, float]], n: int, out: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((1 << BITS, n), np.float32)
        known = np.zeros(1 << BITS, bool)
        chain, base = np.zeros((n, n)), np.zeros(n)
        for category, feature, weight in model:
            if feature >= 0:
                weights[feature, category], known[feature] = weight, True
            elif feature == -1:
                base[category] = weight
            else:
                chain[category, -2 - feature] = weight
        for batch in batches:
            logits = np.tile(base, (batch.num_rows, 1))
            for first, rows, features in indicators(batch.column("text")):
                hit = known[features]
                pairs = np.unique((rows[hit] + first) << BITS | features[hit])
                np.add.at(logits, pairs >> BITS, weights[pairs & ((1 << BITS) - 1)])
            for k in range(n):
                logits[:, k] = np.clip(logits[:, k] + logits[:, :k] @ chain[k, :k], -10, 10)
            chances = 1 / (1 + np.exp(-logits))
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(pa.array(np.arange(len(chances) + 1, dtype=np.int32) * n), pa.array(chances.ravel()))], [*batch.schema.names, out])

    return run


def score_toxicity(
    docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE, out: str = "chances", known: DataFrame | None = None
) -> DataFrame:
    """``docs`` with the probability of each of ``categories`` in the new array column ``out``.

    ``docs`` has ``doc_id`` and ``text``; its other columns pass through. ``labels``
    has ``doc_id`` and a 0/1 column per category, in the order of the chain. The
    models are fitted on at most ``sample`` labelled documents of ``known``, by
    default ``docs`` itself, and score every row. A null or blank text has no
    features and gets the base rate; without any labelled document nothing is known
    and ``out`` is null. Rows that repeat an id are scored each for itself.
    """
    texts = labelled_texts(docs if known is None else known, labels, categories, sample)
    rows = fit_in_one_task(texts, _fit_chain(categories), "category long, feature long, weight double")
    model = [(r.category, r.feature, r.weight) for r in rows]
    if not model:
        return docs.withColumn(out, F.lit(None).cast(ArrayType(DoubleType())))
    return docs.mapInArrow(_score(model, len(categories), out), StructType([*docs.schema, StructField(out, ArrayType(DoubleType()))]))


def chain_labels(labels: DataFrame) -> DataFrame:
    """The categories of the chain: text that is no prose, and toxic text."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def document_toxicity(spark: SparkSession, root: str, least: float = LEAST_TOXIC) -> DataFrame:
    """Probability of toxic content in every document, and whether it reaches ``least``.

    Without any labelled document the probability is null and no document counts as toxic.
    """
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), chain_labels(labels), ["junk", "toxic"])
    chance = F.element_at("chances", 2)
    return scored.select("doc_id", chance.alias("toxicity"), F.coalesce(chance >= least, F.lit(False)).alias("toxic"))
