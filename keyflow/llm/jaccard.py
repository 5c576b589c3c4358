"""Links between documents whose sets of word shingles are similar.

Two sets with a Jaccard similarity of at least 85 % share most of their
members, so they share at least ``k`` of the first few in any order that is the
same for all documents. A document's prefix is as long as ``k`` requires. Rare
shingles come first, and each document takes the ``k`` for which its prefix
promises the least work: a longer prefix meets more documents, but only those
that share ``k`` of its shingles have to be compared in full.

Equal sets are one member of the join. Large groups of near copies would meet in
almost every pair. Documents that share a shingle of their prefixes with the same
leader are therefore compared in blocks, by matrix products, and a block only
gives out links that connect it. The join on prefixes is left with the pairs
between such groups and with everything that stands in no large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.common import keep, read_table
from keyflow.llm.components import connected_components

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Shared prefix shingles that a document may ask for.
MATCHES = [1, 2, 4, 8, 16, 32]
#: Documents from which a group is compared in blocks, and documents of a block.
LARGE, BLOCK = 50, 500
#: Shingles that one matrix product takes.
COLUMNS = 4096


def shingle_hashes(text: bytes, words: int = 4) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words end at ASCII white space, A to Z count as lower case, and a text of
    fewer words is one shingle.
    """
    tokens = text.translate(_LOWER).split()
    if not tokens:
        return np.zeros(0, np.uint64)
    seen: dict[bytes, int] = {}
    for token in tokens:
        if token not in seen:
            seen[token] = xxhash.xxh3_64_intdigest(token)
    hashes = np.fromiter(map(seen.__getitem__, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    n = len(tokens) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):  # the order of the words counts, as each step multiplies anew
        out = (out ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def _sets(docs: DataFrame, schema: str, row) -> DataFrame:
    """One row ``(doc_id, *row(hashes))`` per document."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row(shingle_hashes(x.as_py() or b"")) for x in batch.column("text")]
            columns = [batch.column("doc_id"), *(pa.array(c) for c in zip(*rows))] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, schema)


def _needed(n: Column, percent: int) -> Column:
    """Members that a set of ``n`` shares with any similar one."""
    return F.ceil(n * percent / F.lit(100)).cast("int")


def _signature(hashes: np.ndarray) -> tuple[int, int, int]:
    both = np.stack([hashes, (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)]).sum(1, dtype=np.uint64)
    return len(hashes), *both.view(np.int64).tolist()


def _with_partners(docs: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, hashes)`` of the documents that may have a similar one.

    The quarter of a set with the smallest hashes is long enough a prefix to
    share a twelfth of the set with any partner's; most documents do not.
    """

    def low(hashes: np.ndarray) -> tuple[int, np.ndarray]:
        n = len(hashes)
        return n, hashes[: n - -(-n * percent // 100) + max(1, n // 10)].view(np.int64)

    prefixes = _sets(docs, "doc_id long, n long, low array<long>", low)
    shared = prefixes.select("doc_id", "n", F.explode("low").alias("h"))
    often = shared.groupBy("h").agg(F.count(F.lit(1)).alias("df")).where("df > 1").select("h")
    met = shared.join(often, "h").groupBy("doc_id").agg(F.count(F.lit(1)).alias("met"), F.max("n").alias("n"))
    found = met.where(F.col("met") >= F.greatest(F.lit(1), F.floor(F.floor(F.col("n") * percent / 100) / 10))).select("doc_id")
    return _sets(docs.join(found, "doc_id"), "doc_id long, hashes array<long>", lambda hashes: (hashes.view(np.int64),))


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``(h, doc_id, n, matches)``: the shared shingles in each document's prefix."""
    members = sets.select("doc_id", F.size("hashes").alias("n"), F.explode("hashes").alias("h"))
    often = members.groupBy("h").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    ranked = members.join(often, "h").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("df", "h"))).alias("shared"))
    spare = F.col("n") - _needed(F.col("n"), percent) - (F.col("n") - F.size("shared"))  # shingles of one document come first

    def option(k: int) -> Column:
        prefix = F.slice("shared", 1, F.greatest(F.lit(0), spare + k))
        met = F.aggregate(prefix, F.lit(0).cast("double"), lambda total, x: total + x["df"])
        cost = met + met / k * F.log2(F.col("n") + 1)  # shingles looked up, and documents that may reach k matches
        return F.when(F.lit(k) <= _needed(F.col("n"), percent), F.struct(cost.alias("cost"), F.lit(k).alias("matches"), prefix.alias("prefix")))

    best = ranked.withColumn("best", F.array_min(F.array_compact(F.array(*map(option, MATCHES)))))
    return best.select("doc_id", "n", "best.matches", F.explode("best.prefix.h").alias("h"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar."""
    first, second = (sets.select(F.col("doc_id").alias(c), F.col("hashes").alias(f"{c}_set")) for c in "ab")
    both = pairs.join(first, "a").join(second, "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def _alike(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _groups(prefixes: DataFrame) -> DataFrame:
    """``(doc_id, component, size)`` of the documents in large groups: those whose
    prefixes' shingles lead to the same document, the one with the smallest hash."""
    ranked = F.struct(F.xxhash64("doc_id").alias("hash"), "doc_id")
    leaders = prefixes.groupBy("h").agg(F.min(ranked).alias("leader"))
    led = prefixes.join(leaders, "h").groupBy("doc_id").agg(F.min("leader")["doc_id"].alias("component"))
    sizes = led.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= LARGE)
    return led.join(sizes, "component")


def _connecting(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links of a matrix that join what it connects, one for each document."""
    left = np.ones(len(linked), bool)
    while left.any():
        root = int(left.argmax())
        left[root], todo = False, [root]
        while todo:
            near = np.flatnonzero(linked[todo.pop()] & left)
            left[near] = False
            todo += near.tolist()
            yield from ((root, x) for x in near.tolist())


def _compared(percent: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["hashes"].map(len).to_numpy()
        members, owner = np.concatenate(rows["hashes"].to_numpy()), np.repeat(np.arange(len(rows)), sizes)
        _, column, often = np.unique(members, return_inverse=True, return_counts=True)
        shared = often[column] > 1
        _, column = np.unique(column[shared], return_inverse=True)
        owner, order = owner[shared], np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(rows), len(rows)), np.float32)
        for start in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
            i, j = np.searchsorted(column, [start, start + COLUMNS])
            part = np.zeros((len(rows), COLUMNS), np.float32)
            part[owner[i:j], column[i:j] - start] = 1
            common += part @ part.T
        linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame([(ids[a], ids[b]) for a, b in _connecting(linked)], columns=["a", "b"], dtype=np.int64)

    return run


def _group_links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join what is connected within each large group. Every two
    blocks of a group meet in one task."""
    blocks = F.ceil(F.col("size") / BLOCK)
    placed = groups.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64(F.lit(1), "doc_id"), "blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("own")))
    met = placed.select("doc_id", "component", "own", F.explode(others).alias("other")).join(sets, "doc_id")
    met = met.select("doc_id", "hashes", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return met.groupBy("component", "i", "j").applyInPandas(_compared(percent), "a long, b long")


def _other_pairs(prefixes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that are not of one large group and share enough prefix shingles."""
    placed = prefixes.join(groups.drop("size"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    sizes = placed.groupBy("h", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("h").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    placed = keep(placed.join(largest, "h").select("h", "doc_id", "n", "matches", "component", (F.col("component") == F.col("main")).alias("in_main")))
    a, b = (placed.select("h", *(F.col(c).alias(f"{side}_{c}") for c in placed.columns[1:])) for side in "ab")
    # at most one side is of the shingle's largest group, so a large group is never joined with itself
    met = a.where("not a_in_main").join(b, "h").where("a_component <> b_component and (b_in_main or a_doc_id < b_doc_id)").where(_alike("a_n", "b_n", percent))
    counts = met.groupBy("a_doc_id", "b_doc_id").agg(F.count(F.lit(1)).alias("met"), F.min(F.least("a_matches", "b_matches")).alias("needed"))
    return counts.where("met >= needed").select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b"))


def similar_documents(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included; documents are linked if their sets of distinct
    four-word shingles have a Jaccard similarity of at least ``percent``. Texts
    that are null, empty or blank have no shingle and no link. ``docs`` needs
    ``doc_id`` and ``text``; other columns are not read. Rows that repeat a
    ``doc_id`` give a row each.
    """
    every = keep(_sets(docs, "doc_id long, n long, sum_a long, sum_b long", _signature))
    equal = keep(every.where("n > 0").groupBy("n", "sum_a", "sum_b").agg(F.min("doc_id").alias("first_id")))
    firsts = docs.join(equal.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"])
    sets = keep(_with_partners(firsts, percent))
    prefixes = keep(_prefixes(sets, percent))
    groups = keep(_groups(prefixes))
    links = _verified(_other_pairs(prefixes, groups, percent), sets, percent).union(_group_links(groups, sets, percent))
    labels = connected_components(links)
    linked = equal.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left").withColumn("component", F.coalesce("component", "first_id"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(smallest, "component").select("n", "sum_a", "sum_b", "component_id")
    found = every.join(groups, ["n", "sum_a", "sum_b"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
