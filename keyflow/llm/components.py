"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``.

    ``component`` is one of the component's own nodes. Each round merges every
    node into the neighbour (or itself) with the smallest hash and keeps the
    edges between what is left, so chains and stars of any size shrink by a
    constant factor a round. Neighbours are only ever reduced to a minimum,
    never gathered. Nulls and loops are not edges.
    """
    edges = keep(edges.select("a", "b").where("a <> b").distinct())
    labels, turn = None, 0
    while labels is None or not edges.isEmpty():
        turn += 1
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        into = ends.groupBy("a").agg(F.min(_ranked("b", turn)).alias("m"))
        into = keep(into.select(F.col("a").alias("node"), F.least("m", _ranked("a", turn))["v"].alias("into")))
        if labels is None:
            labels = into.withColumnRenamed("into", "component")
        else:
            step = into.select(F.col("node").alias("component"), "into")
            labels = labels.join(step, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
        first, second = (into.select(F.col("node").alias(c), F.col("into").alias(f"{c}_into")) for c in "ab")
        edges = edges.join(first, "a").join(second, "b").select(F.col("a_into").alias("a"), F.col("b_into").alias("b"))
        edges = keep(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return labels


def _ranked(column: str, turn: int) -> Column:
    """The node with its hash before it, which orders nodes anew each round."""
    return F.struct(F.xxhash64(F.lit(turn), column).alias("h"), F.col(column).alias("v"))
