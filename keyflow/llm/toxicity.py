"""Toxicity scoring with a linear classifier over character n-grams.

A document is the set of its distinct character n-grams. Each n-gram is scaled
by its naive Bayes log-count ratio (how much more often toxic than clean
documents contain it) and a logistic regression is fitted on the scaled
features, so that a telling n-gram counts the same in a long and a short text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.common import held_out, labelled_sample, read_table, texts, training_labels

#: Bytes per n-gram, and the power of two of hashed n-grams.
GRAM, BITS = 5, 20
#: Labelled documents that a classifier is fitted on at most.
TRAIN_DOCS = 6000
#: Documents that must hold an n-gram before it gets a weight.
MIN_DOCS = 8


def gram_ids(text: str) -> np.ndarray:
    """Hash of the n-gram at each byte of the lower-cased text (with repeats)."""
    data = b" " + text.lower().encode("utf-8", "replace") + b" " * 8
    words = np.ndarray(len(data) - 8, "<u8", data, strides=(1,))
    grams = words & np.uint64((1 << 8 * GRAM) - 1)
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each hashed n-gram (log-count ratio times coefficient)."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Probability that the text is toxic."""
        ids = gram_ids(text)
        ids = np.unique(ids[self.weights[ids] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.weights[ids].sum(dtype=np.float64) + self.bias, -500, 500))))


def fit(sample: Iterable[tuple[int, np.ndarray]], ridge: float = 1.0, steps: int = 200) -> ToxicityModel:
    """Fit on ``(label, distinct n-gram ids)`` pairs.

    Without both classes every text gets the share of toxic documents (one
    half for no documents at all).
    """
    rows = list(sample)
    y = np.array([label for label, _ in rows], float)
    weights, toxic = np.zeros(1 << BITS, np.float32), y.sum()
    prior = (toxic + 1) / (len(y) + 2)
    bias = float(np.log(prior / (1 - prior)))
    if not 0 < toxic < len(y):
        return ToxicityModel(weights, bias)
    n, n_toxic = np.zeros(len(weights), np.int64), np.zeros(len(weights), np.int64)
    for label, ids in rows:
        n[ids] += 1
        n_toxic[ids] += label
    ratio = np.log((n_toxic + 1) / (toxic + 2)) - np.log((n - n_toxic + 1) / (len(y) - toxic + 2))
    # n-grams that are about as common in either class only add noise
    used = np.flatnonzero((n >= MIN_DOCS) & (np.abs(ratio) >= 1))
    column = np.full(len(weights), -1)
    column[used] = np.arange(len(used))
    rows = [column[ids][column[ids] >= 0] for _, ids in rows]
    ids, doc = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    # the last column is the bias: 1 in every document, not held down by the ridge
    docs = np.concatenate([doc, np.arange(len(rows))])
    columns = np.concatenate([ids, np.full(len(rows), len(used))])
    x = np.concatenate([ratio[used][ids], np.ones(len(rows))])
    coef = _logistic(docs, columns, x, y, np.append(np.full(len(used), ridge), 0.0), steps)
    weights[used] = ratio[used] * coef[:-1]
    return ToxicityModel(weights, float(coef[-1]))


def _logistic(docs, columns, x, y, ridge, steps) -> np.ndarray:
    """Coefficients of a ridge logistic regression on a sparse matrix, by
    accelerated gradient descent."""

    def times(v):
        return np.bincount(docs, x * v[columns], len(y))

    def back(v):
        return np.bincount(columns, x * v[docs], len(ridge))

    v = np.ones(len(ridge))
    for _ in range(12):  # power iteration: the largest curvature sets the step
        v = back(times(v))
        curvature = np.linalg.norm(v)
        v /= curvature
    rate = 1 / (0.3 * curvature + ridge.max())
    coef = ahead = np.zeros(len(ridge))
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(times(ahead), -500, 500)))
        new = ahead - rate * (back(p - y) + ridge * ahead)
        ahead = new + step / (step + 3) * (new - coef)
        coef = new
    return coef


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCS) -> ToxicityModel:
    """Fit on at most ``limit`` documents of the training folds.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``toxic`` (rows with another label than 0 or 1 are left out). The rarer
    class gets up to half of the sample, so that its n-grams are seen often
    enough; the bias is then set back to the classes' true shares.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.unique(gram_ids(text)).tobytes() for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("y"), pa.array(ids, pa.binary())], ["y", "ids"])

    there = {0: 0, 1: 0} | {r.y: r["count"] for r in training_labels(labels, "toxic").groupBy("y").count().collect()}
    toxic = min(there[1], max(limit // 2, limit - there[0]))
    taken = {0: min(there[0], limit - toxic), 1: toxic}
    sample = labelled_sample(docs, labels, "toxic", taken).mapInArrow(grams, "y int, ids binary").toArrow()
    pairs = zip(sample.column("y").to_pylist(), sample.column("ids").to_pylist(), strict=True)
    # in a fixed order, whichever task is done first
    model = fit((y, np.frombuffer(ids, np.uint32)) for y, ids in sorted(pairs))
    if not (taken[0] and taken[1]):
        return model
    return replace(model, bias=model.bias + float(np.log(there[1] / taken[1]) - np.log(there[0] / taken[0])))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the model's score of every whole text (null counts as empty).

    All columns of ``docs`` stay; one that is already called ``column`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(x or "") for x in text], dtype="float64")

    return docs.withColumn(column, score("text"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``score``, and ``predicted`` 1 from 0.5 on.

    ``held_out`` marks the documents that the classifier could not learn from.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
