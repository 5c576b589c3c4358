"""Collocations: phrases of two or three words that belong together.

Phrases are mined as Toivonen does: a sample proposes what is frequent, and one
pass over all documents counts exactly the proposed phrases and their negative
border, the phrases that were not proposed but all of whose parts were. If
nothing on the border turns out frequent, no frequent phrase is missing. Else the
new ones are taken up and another pass counts only what they add, until nothing
is new.

What was proposed is a table of bits, of one size however large the corpus is. A
phrase that shares another's bit is counted without need, never missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.common import keep, read_table, texts

#: Documents from which phrases are proposed, about.
SAMPLE = 20_000
#: Bits of a table, a power of two, and the parts in which it is built.
BITS, PARTS = 1 << 26, 64
#: Words whose phrases a task counts before it gives them out.
WORDS = 1_000_000
#: Places in a text whose hashes are looked up at once.
BLOCK = 1 << 18

# Lower case for A to Z, one mark for what ends a piece, one for what ends a word.
_LETTERS = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_COUNTS = "lang string, size int, phrase string, n long"


def _word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh32_intdigest(lang.encode()))


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
    return mixed ^ (mixed >> np.uint64(29))


def _proposed(table: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is in the table; without a table none is."""
    if table is None:
        return np.zeros(len(hashes), bool)
    at = (hashes % np.uint64(BITS)).astype(np.int64)
    return (table[at >> 3] >> (at & 7) & 1).astype(bool)


def _proposed_pairs(tables: list, hashes: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """For each table, whether it has the pair of words at each place but the last."""
    found = [np.zeros(len(ids) - 1, bool) for _ in tables]
    for i in range(0, len(ids) - 1, BLOCK):
        words = hashes[ids[i : i + BLOCK + 1]]
        pairs = _pair_hash(words[:-1], words[1:])
        for table, out in zip(tables, found, strict=True):
            out[i : i + BLOCK] = _proposed(table, pairs)
    return found


class Counting:
    """Counts the phrases of one task: those whose parts are all in the tables
    ``new`` (of words and of pairs) but were not all in ``old``."""

    def __init__(self, old: tuple, new: tuple, words: bool):
        self.old, self.new, self.words = old, new, words
        self.clear()

    def clear(self) -> None:
        self.numbers = count(1)
        self.known: dict[str, defaultdict] = {}
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, lang: str, text: str) -> None:
        known = self.known.get(lang)
        if known is None:
            known = self.known[lang] = defaultdict(self.numbers.__next__, {b"": -1, b"\n": 0})
        words = text.encode(errors="replace").translate(_LETTERS).replace(b"\n", b" \n ").split(b" ")
        ids = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
        self.parts += [ids[ids >= 0], np.zeros(1, np.int32)]
        self.size += len(ids)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """The phrases and counts so far; counting then starts afresh."""
        if not self.parts:
            return
        ids = np.concatenate([np.zeros(1, np.int32), *self.parts, np.zeros(2, np.int32)])
        self.parts = []
        total = next(self.numbers)
        names, langs, hashes = [""] * total, np.zeros(total, np.int64), np.zeros(total, np.uint64)
        order = [*self.known]
        for place, lang in enumerate(order):
            for word, i in self.known[lang].items():
                if i > 0:
                    names[i], langs[i], hashes[i] = word.decode(), place, _word_hash(lang, word)
        if self.words:
            counts = np.bincount(ids, minlength=total)
            yield self._batch(order, langs[1:], 1, names[1:], counts[1:])
            sums = np.bincount(langs, np.where(np.arange(total) > 0, counts, 0), len(order)).astype(np.int64)
            yield self._batch(order, np.arange(len(order)), 0, [""] * len(order), sums)
        a, b, c = ids[:-2], ids[1:-1], ids[2:]
        pair = (a > 0) & (b > 0)
        word_old, word_new = (_proposed(tables[0], hashes) for tables in (self.old, self.new))
        due = pair & word_new[a] & word_new[b] & ~(word_old[a] & word_old[b])
        yield from self._counted(order, langs, names, [a[due], b[due]])
        pair_old, pair_new = _proposed_pairs([self.old[1], self.new[1]], hashes, ids)
        due = pair & (c > 0) & pair_new[:-1] & pair_new[1:] & ~(pair_old[:-1] & pair_old[1:])
        yield from self._counted(order, langs, names, [a[due], b[due], c[due]])
        self.clear()

    def _counted(self, order: list, langs: np.ndarray, names: list, columns: list) -> Iterator[pa.RecordBatch]:
        """Counts of the phrases whose words the columns give. Each phrase is one
        number, from which its words are read back: for three words, the place of
        the first two among all such pairs, and the third."""
        keys, pairs = columns[0].astype(np.int64) << 32 | columns[1], None
        if len(columns) == 3:
            places, pairs = pd.factorize(keys)
            keys = places << 32 | columns[2]
        found, counts = np.unique(keys, return_counts=True)
        del keys
        for i in range(0, len(found), 1 << 17):
            first, last = found[i : i + (1 << 17)] >> 32, found[i : i + (1 << 17)] & 0xFFFFFFFF
            words = [first, last] if pairs is None else [pairs[first] >> 32, pairs[first] & 0xFFFFFFFF, last]
            phrases = [*map(" ".join, zip(*([names[j] for j in column.tolist()] for column in words)))]
            yield self._batch(order, langs[words[0]], len(words), phrases, counts[i : i + (1 << 17)])

    @staticmethod
    def _batch(order: list, langs: np.ndarray, size: int, phrases: list, counts: np.ndarray) -> pa.RecordBatch:
        lang = pa.array(order, pa.string()).take(pa.array(langs))
        columns = [lang, pa.array(np.full(len(phrases), size, np.int32)), pa.array(phrases, pa.string()), pa.array(counts.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "n"])


def count_phrases(docs: DataFrame, old: tuple, new: tuple, words: bool, at_least: int) -> DataFrame:
    """``(lang, size, phrase, n)`` of the phrases that :class:`Counting` counts
    and that occur often enough; size 0 gives each language's number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counting = Counting(old, new, words)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch), strict=True):
                counting.add(lang, text)
                if counting.size >= WORDS:
                    yield from counting.rows()
        yield from counting.rows()

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    found = rows.mapInArrow(run, _COUNTS).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return found.where((F.col("n") >= at_least) | (F.col("size") == 0))


def bit_table(phrases: DataFrame, size: int) -> np.ndarray:
    """Table of bits with those of the phrases of ``size`` words set. It is built
    in parts, and only the finished table comes to the driver."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()
            words = [[_word_hash(lang, word.encode()) for word in phrase.split(" ")] for lang, phrase in zip(langs, found, strict=True)]
            hashes = np.array(words, np.uint64).reshape(-1, size).T
            at = (hashes[0] if size == 1 else _pair_hash(*hashes)) % np.uint64(BITS)
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int64))], ["at"])

    def part(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(BITS // PARTS, np.uint8)
        bits[rows["at"] % (BITS // PARTS)] = 1
        return pd.DataFrame({"part": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    at = phrases.where(F.col("size") == size).select("lang", "phrase").mapInArrow(places, "at long").distinct()
    parts = at.groupBy(F.floor(F.col("at") / (BITS // PARTS)).alias("part")).applyInPandas(part, "part long, bits binary")
    table = np.zeros(BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        table[row.part * (BITS // PARTS // 8) :][: BITS // PARTS // 8] = np.frombuffer(row.bits, np.uint8)
    return table


def frequent_phrases(docs: DataFrame, at_least: int = 10, sample: int = SAMPLE) -> DataFrame:
    """Exact counts of all words and phrases of up to three words that occur
    ``at_least`` times in a language, and each language's number of words."""
    share = min(1.0, sample / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    every = np.full(BITS // 8, 255, np.uint8)
    guess = keep(count_phrases(drawn, (None, None), (every, None), True, max(2, int(at_least * share))))
    old, new = (None, None), tuple(bit_table(guess, size) for size in (1, 2))
    found, words = None, True
    while words or any((a != b).any() for a, b in zip(old, new, strict=True)):
        more = keep(count_phrases(docs, old, new, words, at_least))
        found, words = more if found is None else found.union(more), False
        old, new = new, tuple(table | bit_table(more, size) for size, table in enumerate(new, 1))
    return found


def collocations(docs: DataFrame, at_least: int = 10, top: int = 2000, sample: int = SAMPLE) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words
    stand together than apart: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts where it is cut with the
    lowest score ``10**6 * a * a / (l * r)``, rounded down, and ``n`` all words of
    the language. A phrase is left out if a longer frequent one that holds it is at
    least half as frequent. A missing language counts as ``und`` and a missing text
    as empty; rows that repeat a document count again.
    """
    found = frequent_phrases(docs, at_least, sample)
    part = found.where("size > 0").select("lang", "phrase", "n")
    whole = F.col("phrase")
    words = F.split(whole, " ")

    def cut(k: int):
        return F.struct(F.lit(k).alias("k"), F.array_join(F.slice(words, 1, k), " ").alias("left"), F.array_join(F.slice(words, k + 1, 3), " ").alias("right"))

    cuts = F.when(F.col("size") == 2, F.array(cut(1))).otherwise(F.array(cut(1), cut(2)))
    phrases = found.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(cuts).alias("cut")).select("*", "cut.*")
    phrases = phrases.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    phrases = phrases.join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("(cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = phrases.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("s")).select("lang", "phrase", "size", "a", "s.*")

    longer = found.where("size = 3").select("lang", "n", F.explode(F.array(F.array_join(F.slice(words, 1, 2), " "), F.array_join(F.slice(words, 2, 2), " "))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)  # spreads a large language
    first = kept.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    totals = found.where("size = 0").select("lang", F.col("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2000 collocations of each language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
