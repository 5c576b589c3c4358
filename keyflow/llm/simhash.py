"""Near-duplicate documents by SimHash and anchor points.

Two fingerprints that differ in few bits are found without comparing all
pairs: the code words of a covering code are the anchors, so that every
fingerprint lies within the code's covering radius of an anchor. A fingerprint
is copied to each anchor within that radius plus the distance looked for; both
ends of every link then meet at the anchor next to either of them.

For a distance of ``d`` bits the 64 bits are cut into ``(d + 1) / 2`` pieces.
Two linked fingerprints differ by at most one bit in some piece, and each piece
is covered by a Hamming code, whose covering radius is 1: for 3 bits, two
pieces with 2**26 anchors each and 16 anchors per fingerprint and piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.common import keep, read_table
from keyflow.llm.components import connected_components

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Shingles whose bits are counted at once.
_CHUNK = 1 << 16


def simhash(text: bytes, words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the whole text's word shingles, repeats included.

    Words end at ASCII white space and A to Z count as lower case. A text of
    fewer words is one shingle; one without words has the fingerprint 0.
    """
    tokens = text.translate(_LOWER).split()
    if not tokens:
        return 0
    words = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    n = len(tokens) - words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        part = hashes[at : at + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the fingerprint as a signed
    64-bit number; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([simhash(x.as_py() or b"", words) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def anchors(fingerprint: Column, distance: int) -> Column:
    """Array of ``(piece, anchor, home)``: all anchors within the covering
    radius plus one bit, ``home`` being the one within the radius itself.

    In a Hamming code on ``2**r - 1`` bits the exclusive or of the set bits'
    positions (from 1) is the syndrome: flipping a set of positions leads to a
    code word exactly if their exclusive or equals it.
    """
    pieces = distance // 2 + 1
    width = 64 // pieces
    r = (width + 1).bit_length() - 1
    flips = [[0]]
    for s in range(1, 1 << r):
        pairs = [(i, i ^ s) for i in range(1, 1 << r) if i < i ^ s]
        flips.append([1 << s - 1, *((1 << i - 1) | (1 << j - 1) for i, j in pairs)])
    table = F.lit([[_signed(x) for x in row] for row in flips])
    found = []
    for piece in range(pieces):
        bits = F.shiftrightunsigned(fingerprint, piece * width).bitwiseAND(F.lit((1 << (1 << r) - 1) - 1))
        syndrome = F.lit(0)
        for k in range(r):
            mask = _signed(sum(1 << i - 1 for i in range(1, 1 << r) if i >> k & 1))
            syndrome = syndrome + (F.bit_count(bits.bitwiseAND(F.lit(mask))) % 2) * (1 << k)
        found.append(F.transform(F.get(table, syndrome), partial(_anchor, piece, bits)))
    return F.concat(*found)


def _anchor(piece: int, bits: Column, flip: Column, at: Column) -> Column:
    return F.struct(F.lit(piece).alias("piece"), bits.bitwiseXOR(flip).alias("anchor"), (at == 0).alias("home"))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _link(marks: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join what is connected among ``marks``, one per fingerprint
    and none twice: each is compared with those not reached before it."""
    left = marks
    while len(left) > 1:
        root, left = left[0], left[1:]
        todo = [root]
        while todo and len(left):
            near = np.bitwise_count(left ^ todo.pop()) <= distance
            if near.any():
                yield from ((root, x) for x in left[near])
                todo.extend(left[near])
                left = left[~near]


def fingerprint_links(marks: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of ``fingerprint`` such
    that two of them are connected exactly if steps of at most ``distance``
    bits lead from one to the other."""
    if not 0 <= distance <= 7:
        raise ValueError("distance must be from 0 to 7 bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last anchor of a batch may go on in the next one
        for batch in batches:
            part = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
            rest = part if rest is None else np.concatenate([rest, part], axis=1)
            cuts = np.flatnonzero((rest[:2, 1:] != rest[:2, :-1]).any(0)) + 1
            if len(cuts):
                yield groups(rest[:, : cuts[-1]], cuts[:-1])
                rest = rest[:, cuts[-1] :]
        if rest is not None:
            yield groups(rest, np.zeros(0, int))

    def groups(rows: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        marks = rows[2].view(np.uint64)  # bits are counted without a sign
        starts = np.concatenate([[0], cuts])
        ends = np.append(cuts, rows.shape[1])
        # an anchor where nothing is at home, or that stands alone, has no link of its own
        busy = (ends - starts > 1) & (np.maximum.reduceat(rows[3], starts) > 0)
        found = [x for i, j in zip(starts[busy], ends[busy], strict=True) for x in _link(marks[i:j], distance)]
        pairs = np.array(found, np.uint64).view(np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    placed = marks.select("fingerprint").distinct().select("fingerprint", F.explode(anchors(F.col("fingerprint"), distance)).alias("at"))
    dealt = placed.select("at.piece", "at.anchor", "fingerprint", "at.home").repartition("piece", "anchor")
    return dealt.sortWithinPartitions("piece", "anchor").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``distance`` differing bits lead to, the document's own included. Texts
    that are null, empty or blank have the fingerprint 0 and are linked like
    any other. ``docs`` needs ``doc_id`` and ``text``; other columns are not
    read. Rows that repeat a ``doc_id`` give a row each.
    """
    marks = keep(fingerprints(docs, words))
    classes = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(fingerprint_links(marks, distance))
    linked = classes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = keep(linked.withColumn("component", F.coalesce("component", "fingerprint")))
    groups = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marks.join(linked.join(groups, "component"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` without the documents that have a near duplicate with a smaller
    ``doc_id``: one of each group stays. Rows without a ``doc_id`` stay."""
    found = near_duplicates(docs, words, distance)
    return docs.join(found.where("component_id <> doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document (three-word shingles, 3 bits)."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
