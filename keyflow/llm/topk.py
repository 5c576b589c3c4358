"""Exact nearest vectors by inner product, with a table of pivot distances.

Every vector's distances to the same pivots are computed once and stored. They
fix where the vector lies in the pivots' span and how far outside it, and with
that the largest lower bound on the distance of two vectors that such a table can
give, or the most that their inner product can be. Candidates are evaluated in the
order of that bound until no other can be among the best.

A sample of the vectors gives each query a first score that it has to beat. Vectors
form cells around their nearest pivot; a cell whose radius shows that it can't
beat the score of any query in a block of queries is never sent to that block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.common import keep, read_table

#: Vectors per block of candidates and of queries, on average.
CANDIDATES, QUERIES = 2000, 1000
#: Pivots, sampled vectors that give the first scores, and candidates that are
#: evaluated at once.
PIVOTS, SAMPLE, STEP = 48, 4000, 64


def quantized(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null
    or holds a null, NaN or infinite component."""
    values = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~F.coalesce(bad, F.lit(True)), F.transform(values, lambda x: F.floor(x * scale)))


def _squares(x: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)


@dataclass
class Pivots:
    """The pivots and the sample that they come from, one vector a row."""

    sample_ids: np.ndarray
    sample: np.ndarray

    def __post_init__(self) -> None:
        _, first = np.unique(self.sample, axis=0, return_index=True)
        self.points = self.sample[np.sort(first)[:PIVOTS]] if len(first) else np.zeros((1, self.sample.shape[1]))
        base, spread, _ = np.linalg.svd(self.points, full_matrices=False)
        strong = spread > 1e-3 * spread.max()
        self.turn = base[:, strong] / spread[strong]

    def distances(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(_squares(x)[:, None] + _squares(self.points) - 2 * x @ self.points.T, 0))

    def place(self, norms: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Coordinates in the pivots' span, then the length outside it, of
        vectors with these squared lengths and distances to the pivots. The
        product of two such rows is the most that the vectors' can be."""
        inside = (norms[:, None] + _squares(self.points) - distances**2) / 2 @ self.turn
        # a little more than the length, which leaves room for rounding
        return np.column_stack([inside, np.sqrt(np.maximum(norms * (1 + 1e-9) - _squares(inside), 0))])

    def first_scores(self, ids: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
        """A score that each query's ``k``-th best candidate has at least."""
        if len(self.sample) <= k:
            return np.full(len(x), -np.inf)
        found = []
        for at in range(0, len(x), QUERIES):
            scores = x[at : at + QUERIES] @ self.sample.T
            scores[ids[at : at + QUERIES, None] == self.sample_ids] = -np.inf
            found.append(np.partition(scores, -k)[:, -k])
        return np.concatenate(found) - _room(_squares(x), _squares(self.sample))


def _room(norms: np.ndarray, others: np.ndarray) -> np.ndarray:
    """What rounding may change in products of vectors with these squared lengths."""
    return 1 + 1e-8 * np.sqrt(norms * others.max())


def best_products(pivots: Pivots, candidates: pd.DataFrame, asked: pd.DataFrame, k: int) -> tuple[list[tuple[int, int, int]], int]:
    """``(query_id, vec_id, score)`` of each query's ``k`` best candidates (ties:
    the smaller id) other than itself, without those below its first score; and
    how many pairs were evaluated."""
    (vectors, places), (queries, query_places) = (
        (np.stack(x["vector"].to_numpy()), pivots.place(x["norm"].to_numpy(), np.stack(x["apart"].to_numpy()))) for x in (candidates, asked)
    )
    ids, bounds = candidates["vec_id"].to_numpy(), query_places @ places.T
    bounds += _room(asked["norm"].to_numpy(), candidates["norm"].to_numpy())[:, None]
    found, evaluated = [], 0
    for query_id, query, least, bound in zip(asked["vec_id"], queries, asked["least"], bounds, strict=True):
        order = np.flatnonzero((bound >= least) & (ids != query_id))
        order = order[np.argsort(-bound[order])]
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(order), STEP):
            if len(best) == k and bound[order[at]] < best[-1]:
                break
            part = order[at : at + STEP]
            evaluated += len(part)
            best_ids, best = np.append(best_ids, ids[part]), np.append(best, vectors[part] @ query)
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        found += [(query_id, i, score) for i, score in zip(best_ids.tolist(), best.tolist(), strict=True) if score >= least]
    return found, evaluated


def _sampled(vectors: DataFrame, width: int) -> Pivots:
    """The vectors with the smallest hashes of ``vec_id``, at most ``SAMPLE``."""
    ids = vectors.select("vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
    rows = _once(vectors.join(F.broadcast(ids), "vec_id", "left_semi")).orderBy(F.xxhash64("vec_id"), "vec_id").toPandas()
    return Pivots(rows["vec_id"].to_numpy(np.int64), np.array(rows["vector"].tolist(), np.float64).reshape(-1, width))


def _once(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _query_blocks(counts: dict[int, int]) -> tuple[dict[int, int], dict[int, int]]:
    """Join neighbouring cells with few queries: the group of each cell, and the
    number of blocks of each group."""
    groups, sizes = {}, [0]
    for cell, count in sorted(counts.items()):
        if sizes[-1] >= QUERIES:
            sizes.append(0)
        groups[cell] = len(sizes) - 1
        sizes[-1] += count
    return groups, {group: -(-size // QUERIES) for group, size in enumerate(sizes)}


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner
    products with ``vectors``, ties to the smaller ``vec_id``.

    Both frames have ``vec_id`` and ``vector``, an array of whole numbers; those
    that a shorter vector lacks count as zero. Rows with a null in either column
    take no part, a query is not compared with its own ``vec_id``, and there are
    fewer rows per query where there are fewer vectors. Of rows that repeat a
    ``vec_id`` the one with the greatest vector counts.
    """
    spark = vectors.sparkSession
    vectors, queries = (x.select("vec_id", "vector").dropna() for x in (vectors, queries))
    width = max(1, vectors.union(queries).agg(F.max(F.size("vector"))).first()[0] or 1)
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    vectors, queries = (x.withColumn("vector", F.concat("vector", padding)) for x in (vectors, queries))
    shared = spark.sparkContext.broadcast(_sampled(vectors, width))

    def measured(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        x = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        apart = shared.value.distances(x)
        return rows.assign(apart=list(apart), norm=_squares(x), cell=apart.argmin(1)), x, apart

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from (measured(rows)[0] for rows in batches if len(rows))

    columns = "vec_id long, vector array<long>, apart array<double>, norm double, cell int"
    placed = keep(_once(vectors).mapInPandas(place, columns))
    # one row per pivot
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max(F.array_min("apart")).alias("radius"), F.max("norm").alias("norm")).toPandas()

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and len(cells):
                rows, x, apart = measured(batch)
                least = shared.value.first_scores(rows["vec_id"].to_numpy(), x, k)
                gap = np.maximum(apart[:, cells["cell"]] - cells["radius"].to_numpy(), 0)
                norms, most = rows["norm"].to_numpy(), cells["norm"].to_numpy()
                bound = (norms[:, None] + most - gap**2) / 2 * (1 + 1e-8) + _room(norms, most)[:, None]
                yield rows.assign(least=least, reach=[cells["cell"].to_numpy()[able] for able in bound >= least[:, None]])

    asked = keep(_once(queries).mapInPandas(ask, columns + ", least double, reach array<int>"))
    groups, blocks = _query_blocks({r["cell"]: r["count"] for r in asked.groupBy("cell").count().collect()})
    asked = asked.withColumn("ask", F.lit([groups.get(cell, 0) for cell in range(PIVOTS)])[F.col("cell")])
    asked = asked.withColumn("cell", F.explode("reach")).drop("reach")
    # at most one row per two pivots
    parts = dict(zip(cells["cell"].tolist(), (-(-cells["n"] // CANDIDATES)).tolist(), strict=True))
    met = [(r.cell, r.ask, parts[r.cell], blocks[r.ask]) for r in asked.select("cell", "ask").distinct().collect()]
    left_met, right_met = (F.broadcast(spark.createDataFrame(met, "cell int, ask int, parts int, blocks int")) for _ in range(2))

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def run(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = best_products(shared.value, candidates, asked, k)[0] if len(candidates) and len(asked) else []
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64")

    keys = ["cell", "ask", "part", "block"]
    left = placed.join(left_met, "cell").withColumn("part", block("parts")).withColumn("block", every("blocks"))
    right = asked.join(right_met, ["cell", "ask"]).withColumn("part", every("parts")).withColumn("block", block("blocks"))
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best partners of every hundredth embedding (``vec_id`` divisible
    by 100) among all embeddings."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
