"""How the tokens of two tokenizers line up on the same texts.

Byte offsets at which tokens of both end cut a document into groups; within a
group every token of one side is linked with every token of the other. How many
documents of the corpus link a pair of ids tells which partner an id has most
often.

Pairs are counted outside memory. A task writes what its documents link as
*runs*: records of pair, document and number of links, split by the first id
(the radix), sorted and compressed. A merge of the sorted runs counts the
documents of each pair; as a run holds all pairs of an id together, the merge
also yields each id's highest count. The counts then stream back through the
runs, one at a time, and add up per document. A frequent id makes more runs, not
a larger task.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.common import keep, read_table, texts
from keyflow.llm.packing import load_tokenizer

#: Parts into which runs are split by their first id.
RADIX = 64
#: Records after which a task closes its runs.
RUN = 1_500_000
#: Runs that a merge reads at once, about.
FAN_IN = 64
#: Links that are listed one by one; in larger groups equal ids are counted together.
LISTED = 1 << 16

_BASE = "batch long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class Aligner:
    """Encodes texts with a byte-level vocabulary (A) and a sentencepiece model (B)."""

    def __init__(self, ranks: str, model: str):
        self.a = load_tokenizer(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_file=model)
        a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        b_bytes = [self._piece(i) for i in range(self.b.vocab_size())]
        self.bytes = a_bytes, b_bytes
        self.lengths = tuple(np.array([*map(len, side)], np.int64) for side in self.bytes)
        # text of each id, followed by what comes after it: more of its side, or the other side
        numbers = [str(i).encode() for i in range(max(map(len, self.bytes)))]
        self.written = [n + mark for mark in (b",", b"|", b";") for n in numbers]
        self.size = len(numbers)

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none if the text is empty or a side changes it."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not text:
            return none
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        data = (" " + text).encode()
        if any(b"".join(map(side.__getitem__, ids)) != data for side, ids in zip(self.bytes, (a, b), strict=True)):
            return none
        return np.array(a, np.int64), np.array(b, np.int64)

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group number (from 0) of each token of both sides."""
        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b), strict=True)]
        common = np.intersect1d(*ends, assume_unique=True)
        return tuple(np.searchsorted(common, e) for e in ends)

    def digest(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> str:
        """SHA-256 of all groups, written as ``a1,a2|b1;a3|b2,b3``."""
        if not len(a):
            return ""
        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        words = np.concatenate([a + self.size * last_a, b + 2 * self.size * last_b])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        return hashlib.sha256(b"".join(map(self.written.__getitem__, words[order].tolist()))[:-1]).hexdigest()


@lru_cache(maxsize=1)
def load_aligner(ranks: str, model: str) -> Aligner:
    return Aligner(ranks, model)


def links(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs, as ``a * 2**16 + b`` in order, and how often each occurs."""
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    n_a, n_b = np.bincount(group_a), np.bincount(group_b)
    large = n_a * n_b > LISTED
    listed = ~large[group_a]
    times = n_b[group_a[listed]]
    first = (np.cumsum(n_b) - n_b)[group_a[listed]]
    partner = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
    pairs, counts = [np.repeat(a[listed], times) << 16 | b[partner]], [np.ones(times.sum(), np.int64)]
    for group in np.flatnonzero(large):
        (ids_a, some), (ids_b, more) = np.unique(a[group_a == group], return_counts=True), np.unique(b[group_b == group], return_counts=True)
        pairs.append((ids_a[:, None] << 16 | ids_b).ravel())
        counts.append((some[:, None] * more).ravel())
    found, where = np.unique(np.concatenate(pairs), return_inverse=True)
    return found, np.bincount(where, np.concatenate(counts)).astype(np.int64)


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(c, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns), 3)


def _unpacked(data: bytes, columns: int) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(columns, 8, -1)
    return [np.ascontiguousarray(c.T).view(np.int64).ravel() for c in raw]


def _counted(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the counts of equal neighbours."""
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[starts], np.add.reduceat(counts, starts) if len(pairs) else counts


def token_runs(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """One row for each document, and the runs of its task's documents.

    Runs have a ``radix`` and hold, compressed, the sorted pairs, the places of
    their documents in the ``batch`` and the numbers of links; ``seen`` holds each
    pair with its number of documents in the run.
    """
    names = [*(part.split()[0] for part in _BASE.split(", ")), "radix", "run", "seen"]
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string(), pa.int32(), pa.binary(), pa.binary()]
    schema = pa.schema([*zip(names, kinds, strict=True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(ranks, model)
        batch, rows, found, size = TaskContext.get().partitionId() << 32, [], [], 0
        for part in batches:
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts(part), strict=True):
                a, b = aligner.encode(text)
                groups = aligner.groups(a, b)
                pairs, counts = links(a, b, *groups)
                n_groups = int(groups[0][-1]) + 1 if len(a) else 0
                place = len(rows)
                rows.append((batch, place, doc_id, len(a), len(b), n_groups, int(counts.sum()), aligner.digest(a, b, *groups), None, None, None))
                found.append((pairs, np.full(len(pairs), place), counts))
                size += len(pairs)
                if size >= RUN:
                    yield closed(batch, rows, found)
                    batch, rows, found, size = batch + 1, [], [], 0
        if rows:
            yield closed(batch, rows, found)

    def closed(batch: int, rows: list, found: list) -> pa.RecordBatch:
        pairs, places, counts = map(np.concatenate, zip(*found))
        order = np.lexsort([places, pairs, (pairs >> 16) % RADIX])
        pairs, places, counts = pairs[order], places[order], counts[order]
        cuts = np.searchsorted((pairs >> 16) % RADIX, np.arange(RADIX + 1))
        for radix, (i, j) in enumerate(zip(cuts, cuts[1:])):
            if i < j:
                seen = _counted(pairs[i:j], np.ones(j - i, np.int64))
                rows.append((batch, *[None] * 7, radix, _packed(pairs[i:j], places[i:j], counts[i:j]), _packed(*seen)))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True)], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"{_BASE}, radix int, run binary, seen binary")


def merged(runs: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sorted runs in order, with the sums of their counts."""
    runs = [_unpacked(run, 2) for run in runs]
    ordered = heapq.merge(*([*(pairs << 16 | i)] for i, (pairs, _) in enumerate(runs)))
    read, parts = np.zeros(len(runs), np.int64), []
    while len(block := np.fromiter(islice(ordered, 1 << 20), np.int64)):
        source, counts = block & 0xFFFF, np.empty(len(block), np.int64)
        for i in np.unique(source):
            mine = source == i
            counts[mine] = runs[i][1][read[i] : read[i] + mine.sum()]
            read[i] += mine.sum()
        parts.append(_counted(block >> 16, counts))
    return _counted(*map(np.concatenate, zip(*parts)))


def pair_counts(runs: DataFrame) -> DataFrame:
    """``(radix, counts)``: for each part the pairs, their numbers of documents,
    and whether that is the highest of the pair's first id. Each pass merges
    about :data:`FAN_IN` runs into one, until one is left."""

    def some(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"radix": [key[0]], "merge": [key[1]], "seen": [_packed(*merged(rows["seen"]))]})

    def last(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pairs, counts = merged(rows["seen"])
        starts = np.flatnonzero(np.diff(pairs >> 16, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(pairs))))
        return pd.DataFrame({"radix": [key[0]], "counts": [_packed(pairs, counts, counts == highest)]})

    left = runs.select("batch").distinct().count()
    merging = runs.select("radix", F.col("batch").alias("merge"), "seen")
    while left > FAN_IN:
        left = -(-left // FAN_IN)
        merging = merging.groupBy("radix", F.pmod(F.xxhash64("merge"), F.lit(left)).alias("merge")).applyInPandas(some, "radix int, merge long, seen binary")
    return merging.groupBy("radix").applyInPandas(last, "radix int, counts binary")


def _contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each run's pairs add to its documents."""
    known, table = None, []
    for part in batches:
        for batch, radix, run, counts in zip(*(part.column(c) for c in ("batch", "radix", "run", "counts")), strict=True):
            if radix.as_py() != known:
                known, table = radix.as_py(), _unpacked(counts.as_py(), 3)
            pairs, places, times = _unpacked(run.as_py(), 3)
            at = np.searchsorted(table[0], pairs)
            order = np.argsort(places, kind="stable")
            starts = np.flatnonzero(np.diff(places[order], prepend=-1))
            best, total = (np.add.reduceat((times * column[at])[order], starts) for column in (table[2], table[1]))
            columns = [np.full(len(starts), batch.as_py()), places[order][starts].astype(np.int32), best, total]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["batch", "place", "n_best", "count_sum"])


def aligned_tokens(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """Tokens, groups and links of every document.

    ``n_best`` counts the links whose pair has the highest count of its first id
    in the corpus, ties included, and ``count_sum`` adds the counts of all links.
    Texts that are null, empty or changed by a tokenizer have no tokens: all
    numbers are 0 and ``groups_sha256`` is empty. Other columns are not read, and
    rows that repeat a ``doc_id`` count as documents of their own. The two paths
    must open on every executor.
    """
    rows = keep(token_runs(docs, ranks, model))
    runs = rows.where("run is not null")
    counts = keep(pair_counts(runs))
    found = runs.select("batch", "radix", "run").join(counts, "radix").mapInArrow(_contributions, "batch long, place int, n_best long, count_sum long")
    sums = found.groupBy("batch", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    base = rows.where("run is null").select([part.split()[0] for part in _BASE.split(", ")])
    return base.join(sums, ["batch", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256"
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of the byte-level and the sentencepiece vocabulary in
    ``$TOKENIZER_DIR`` on all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    return aligned_tokens(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
