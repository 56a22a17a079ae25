"""Quality of documents by naive Bayes support vectors.

A document is the set of its byte n-grams. Each n-gram's indicator is scaled by
the log of how much more often good than bad documents have it, and a linear
model with hinge loss is fitted on these features by dual coordinate descent.
Runs of one repeated word give further features of the same kind. The margin
becomes a probability by a logistic curve fitted on folds that the model had
not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.labelled_sample import fit_in_one_task, labelled_texts
from reelflow.llm.text_arrays import slices, words

#: Labelled documents that the model is fitted on, at most.
SAMPLE = 8_000
FOLDS = 3
BITS = 18
NGRAMS = (1, 2, 3)
#: Lengths of runs of one word, as features.
RUNS = (2, 3, 5, 9)
_STEPS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def _ngrams(data: np.ndarray) -> list[np.ndarray]:
    """Per n, the hashed n-gram that starts at each byte of ``data``."""
    found, total = [], np.zeros(len(data), np.uint32)
    for n, step in zip(NGRAMS, _STEPS):
        total = total[: len(data) - n + 1] + (data[n - 1 :].astype(np.uint32) + np.uint32(n)) * step
        found.append(((total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BITS)).astype(np.int32))
    return found


def feature_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct feature numbers of each row."""
    last = np.zeros((1 << BITS) + len(RUNS), np.int32)
    for _, data, bounds in slices(column):
        grams, (hashes, rows) = _ngrams(data), words(data, bounds)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            own = np.concatenate([g[a : max(a, b - n + 1)] for n, g in zip(NGRAMS, grams)])
            row = hashes[rows[i] : rows[i + 1]]
            ends = np.flatnonzero(np.append(row[1:] != row[:-1], True)) + 1
            longest = np.diff(ends, prepend=0).max(initial=0) if len(row) else 0
            own = np.append(own, [(1 << BITS) + k for k, n in enumerate(RUNS) if longest >= n]).astype(np.int32)
            at = np.arange(len(own), dtype=np.int32)
            last[own] = at
            yield own[last[own] == at]


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, y: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 5) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss) by dual coordinate descent.

    Row i has the value ``scale[f]`` for each of its features f, at unit length; y is 1 or -1.
    """
    weights, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    values = [scale[row] / max(1e-9, np.linalg.norm(scale[row])) for row in rows]
    draw, ridge = np.random.default_rng(seed), 1 / (2 * cost)
    for _ in range(epochs):
        for i in draw.permutation(len(rows)):
            slope = y[i] * (values[i] @ weights[rows[i]]) - 1 + ridge * alpha[i]
            moved = max(0.0, alpha[i] - slope / (1 + ridge))
            if moved != alpha[i]:
                weights[rows[i]] += (moved - alpha[i]) * y[i] * values[i]
                alpha[i] = moved
    return weights


def _log_ratios(rows: list[np.ndarray], good: np.ndarray, n: int) -> np.ndarray:
    count = lambda chosen: np.bincount(np.concatenate([np.zeros(0, np.int32), *chosen]), minlength=n) + 1.0
    ones, rest = count([r for r, g in zip(rows, good) if g]), count([r for r, g in zip(rows, good) if not g])
    ratio = np.log(ones / (good.sum() + 2)) - np.log(rest / ((~good).sum() + 2))
    ratio[ones + rest < 6] = 0  # seen in fewer than four documents
    return ratio


def _margins(rows: list[np.ndarray], scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
    product, square = (scale * weights).astype(np.float32), (scale * scale).astype(np.float32)
    return np.array([product[row].sum() / max(1e-9, square[row].sum()) ** 0.5 for row in rows])


def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton's method."""
    x, line = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = x.T @ (x * (chance * (1 - chance))[:, None]) + np.eye(2) * 1e-3
        line = line - np.linalg.solve(curve, x.T @ (chance - good) + 1e-3 * line)
    return float(line[0]), float(line[1])


def _fit(sample: pa.Table) -> pa.Table:
    rows, good = list(feature_sets(sample.column("text").combine_chunks())), sample.column("quality").to_numpy() > 0
    n, side = (1 << BITS) + len(RUNS), np.where(good, 1.0, -1.0)
    fold, unseen = np.arange(len(rows)) % FOLDS, np.zeros(len(rows))
    for k in range(FOLDS):
        inside, outside = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        scale = _log_ratios([rows[i] for i in inside], good[inside], n)
        weights = fit_hinge([rows[i] for i in inside], scale, side[inside])
        unseen[outside] = _margins([rows[i] for i in outside], scale, weights)
    scale = _log_ratios(rows, good, n)
    weights = fit_hinge(rows, scale, side)
    slope, offset = _curve(unseen, good)
    used = np.flatnonzero(scale)
    return pa.table({
        "feature": np.append(used, [-1, -2]), "scale": np.append(scale[used], [slope, offset]), "weight": np.append(weights[used], [0.0, 0.0]),
    })


def _score(model: list[tuple[int, float, float]]):
    features, scales, values = (np.array(x) for x in zip(*model)) if model else (np.zeros(0, int), np.zeros(0), np.zeros(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale, weights = np.zeros((2, (1 << BITS) + len(RUNS)))
        plain = features >= 0
        scale[features[plain]], weights[features[plain]] = scales[plain], values[plain]
        slope, offset = scales[~plain] if len(scales) else (0.0, 0.0)
        for batch in batches:
            margins = _margins(feature_sets(batch.column("text")), scale, weights)
            yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30))), pa.float64())], ["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document is good.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good. The model is fitted on
    at most ``sample`` of the labelled documents and scores every row by its text
    alone. An empty, blank or null text is scored like any other; without any
    labelled document every score is one half. Rows that repeat an id are scored
    each for itself. Other columns are not read.
    """
    texts = labelled_texts(docs, labels, ["quality"], sample)
    model = [tuple(r) for r in fit_in_one_task(texts, _fit, "feature long, scale double, weight double")]
    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(_score(model), f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, root: str, least: float = 0.3) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out by a hash of the id."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = score_quality(docs, labels.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
