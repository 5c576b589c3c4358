"""Quality scoring with attention-based multiple-instance learning.

Labels say whether a document is good, not which part of it is bad. A text is
therefore cut into passages, every passage is encoded from its words (a learned
vector for each hashed word) and its form, a gated attention layer learns from
the document labels how much each passage counts, and a logistic layer scores
the weighted passage representation (Ilse et al., 2018).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.common import held_out, labelled_sample, read_table, texts

#: Words per passage; the rest of a text is a passage of its own.
PASSAGE_WORDS = 100
#: Labelled documents that a classifier is fitted on at most.
TRAIN_DOCS = 4000
#: Learned word vectors; words share them by their hash.
WORD_VECTORS = 1024
#: Passages whose words are counted at once, so that very long texts fit.
SLICE = 500

#: Character classes whose pairs describe a passage: lower case and other
#: letters' bytes, upper case, digit, space, sentence marks, other marks.
_KINDS = 6
_CLASS = bytes(
    1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b <= 32 else 4 if b in b".,;:'\"?-()" else 0 if b >= 128 or 97 <= b <= 122 else 5
    for b in range(256)
)
#: Features per passage: pairs of character classes, then repeated neighbouring
#: words, mean word length, passage length, distinct words.
FEATURES = _KINDS * _KINDS + 4


#: A document: one feature row per passage, and the hash of each word in order.
Bag = tuple[np.ndarray, np.ndarray]


def passages(text: str) -> Bag:
    """Features and hashed words of the whole text; an empty text is one passage
    of zeros that holds the empty word."""
    words = text.encode("utf-8", "replace").split()
    if not words:
        return np.zeros((1, FEATURES), np.float32), np.zeros(1, np.uint16)
    n = len(words)
    part = np.arange(n) // PASSAGE_WORDS
    count = part[-1] + 1
    size = np.bincount(part).astype(float)
    length = np.fromiter(map(len, words), np.int64, n)
    kinds = np.frombuffer(b" ".join(words).translate(_CLASS) + b"\3", np.uint8)
    pairs = kinds[:-1] * np.uint8(_KINDS) + kinds[1:]
    cells = np.repeat(part * (_KINDS * _KINDS), length + 1)[: len(pairs)] + pairs
    out = np.empty((count, FEATURES), np.float32)
    chars = np.bincount(part, length + 1)
    out[:, :-4] = np.bincount(cells, minlength=count * _KINDS * _KINDS).reshape(count, -1) / chars[:, None]
    same = np.fromiter(map(eq, words, words[1:]), bool, n - 1)
    out[:, -4] = np.bincount(part[1:], same, count) / size
    out[:, -3] = chars / size / 10
    out[:, -2] = size / PASSAGE_WORDS
    out[:, -1] = [len(set(words[i : i + PASSAGE_WORDS])) for i in range(0, n, PASSAGE_WORDS)] / size
    return out, (np.fromiter(map(crc32, words), np.uint32, n) % WORD_VECTORS).astype(np.uint16)


def word_counts(bags: list[Bag]) -> Iterator[tuple[slice, np.ndarray]]:
    """How often each passage holds each hashed word, for slices of all passages
    of ``bags``. Counts are scaled so that one word matters in a full passage."""
    sizes = np.array([len(ids) for _, ids in bags])
    first = np.cumsum([0, *(len(x) for x, _ in bags[:-1])])
    ids, at = np.concatenate([ids for _, ids in bags]), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(first, sizes) + at // PASSAGE_WORDS
    for start in range(0, passage[-1] + 1, SLICE):
        lo, hi = np.searchsorted(passage, [start, start + SLICE])
        rows = passage[hi - 1] + 1 - start
        cells = (passage[lo:hi] - start) * WORD_VECTORS + ids[lo:hi]
        counts = np.bincount(cells, minlength=rows * WORD_VECTORS).reshape(rows, WORD_VECTORS)
        yield slice(start, start + rows), counts.astype(np.float32) / np.float32(PASSAGE_WORDS**0.5)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass
class QualityModel:
    """Encoder, gated attention and output layer, with the features' scaling."""

    mean: np.ndarray
    scale: np.ndarray
    layers: dict[str, np.ndarray]

    def forward(self, bags: list[Bag]) -> dict[str, np.ndarray]:
        """All activations for ``bags``: ``starts`` is the first passage of each
        document, ``doc`` the document of each passage."""
        w = self.layers
        sizes = [len(x) for x, _ in bags]
        starts, doc = np.cumsum([0, *sizes[:-1]]), np.repeat(np.arange(len(bags)), sizes)
        a = {"starts": starts, "doc": doc, "x": np.clip((np.concatenate([x for x, _ in bags]) - self.mean) / self.scale, -8, 8)}
        words = np.concatenate([counts @ w["words"].astype(np.float32) for _, counts in word_counts(bags)])
        a["h"] = np.tanh(a["x"] @ w["encode"] + words + w["encode_bias"])
        a["v"], a["gate"] = np.tanh(a["h"] @ w["attend"]), _sigmoid(a["h"] @ w["gate"])
        e = (a["v"] * a["gate"]) @ w["weigh"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[doc])
        a["attention"] = e / np.add.reduceat(e, starts)[doc]
        a["z"] = np.add.reduceat(a["h"] * a["attention"][:, None], starts)
        a["p"] = _sigmoid(a["z"] @ w["out"] + w["out_bias"])
        return a

    def score(self, bags: list[Bag]) -> np.ndarray:
        """Probability that each document is good."""
        return np.concatenate([np.zeros(0), *(self.forward(bags[at : at + 64])["p"] for at in range(0, len(bags), 64))])


def fit(sample: Iterable[tuple[int, Bag]], width: int = 24, epochs: int = 20, seed: int = 7) -> QualityModel:
    """Fit on ``(label, bag)`` pairs with Adam in batches of 64 documents.

    With no pairs at all, every text scores one half.
    """
    rows = list(sample)
    rng = np.random.default_rng(seed)
    layers = {
        "encode": rng.normal(0, FEATURES**-0.5, (FEATURES, width)),
        "encode_bias": np.zeros(width),
        "words": np.zeros((WORD_VECTORS, width)),
        "attend": rng.normal(0, width**-0.5, (width, width)),
        "gate": rng.normal(0, width**-0.5, (width, width)),
        "weigh": rng.normal(0, width**-0.5, width),
        "out": np.zeros(width),
        "out_bias": np.zeros(1),
    }
    everything = np.concatenate([x for _, (x, _) in rows]) if rows else np.zeros((1, FEATURES))
    model = QualityModel(everything.mean(0), everything.std(0) + 1e-3, layers)
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in layers.items()}
    step, total = 0, epochs * -(-len(rows) // 64)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), 64):
            batch = [rows[i] for i in order[at : at + 64]]
            step += 1
            rate = 0.01 * (1 - step / (total + 1))
            for k, g in _slopes(model, batch).items():
                m, v = moments[k]
                g = g + 1e-4 * layers[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                layers[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def _slopes(model: QualityModel, batch: list[tuple[int, Bag]]) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss over ``batch`` for every layer."""
    w = model.layers
    bags = [bag for _, bag in batch]
    a = model.forward(bags)
    starts, doc = a["starts"], a["doc"]
    d_score = (a["p"] - np.array([y for y, _ in batch])) / len(batch)
    d_z = (d_score[:, None] * w["out"])[doc]
    d_attention = (a["h"] * d_z).sum(1)
    mean = np.add.reduceat(a["attention"] * d_attention, starts)[doc]
    d_e = a["attention"] * (d_attention - mean)
    d_gated = d_e[:, None] * w["weigh"]
    d_v = d_gated * a["gate"] * (1 - a["v"] ** 2)
    d_gate = d_gated * a["v"] * a["gate"] * (1 - a["gate"])
    d_h = a["attention"][:, None] * d_z + d_v @ w["attend"].T + d_gate @ w["gate"].T
    d_in = d_h * (1 - a["h"] ** 2)
    return {
        "encode": a["x"].T @ d_in,
        "encode_bias": d_in.sum(0),
        "words": sum(counts.T @ d_in[part].astype(np.float32) for part, counts in word_counts(bags)),
        "attend": a["h"].T @ d_v,
        "gate": a["h"].T @ d_gate,
        "weigh": (a["v"] * a["gate"]).T @ d_e,
        "out": a["z"].T @ d_score,
        "out_bias": d_score.sum(keepdims=True),
    }


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCS) -> QualityModel:
    """Fit on at most ``limit`` documents of the training folds.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``quality`` (rows with another label than 0 or 1 are left out).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[x.tobytes() for x in passages(text)] for text in texts(batch)]
            features, words = (pa.array([row[i] for row in rows], pa.binary()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("y"), features, words], ["y", "features", "words"])

    sample = labelled_sample(docs, labels, "quality", limit).mapInArrow(encode, "y int, features binary, words binary").toArrow()
    # in a fixed order, whichever task is done first
    rows = sorted(zip(*(sample.column(i).to_pylist() for i in range(3)), strict=True))
    return fit((y, (np.frombuffer(x, np.float32).reshape(-1, FEATURES), np.frombuffer(ids, np.uint16))) for y, x, ids in rows)


def score_quality(docs: DataFrame, model: QualityModel, column: str = "quality") -> DataFrame:
    """Add the model's score of every whole text (null counts as empty).

    All columns of ``docs`` stay; one that is already called ``column`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score([passages(x or "") for x in text]), dtype="float64")

    return docs.withColumn(column, score("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: ``score``, and ``predicted`` 1 from 0.3 on.

    ``held_out`` marks the documents that the classifier could not learn from.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs.select("doc_id", "text"), model, "score").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
