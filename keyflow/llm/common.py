"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import state_root, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the files.

    Used where a narrow result is read more than once, so that a lost executor
    never makes Spark repeat the expensive work before it.
    """
    state_root(df.sparkSession)
    return df.checkpoint()


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and label ``y`` (0 or 1) of the labelled training documents."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
    return known.select("doc_id", F.col(label).cast("int").alias("y"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int | dict[int, int]) -> DataFrame:
    """Texts and labels of at most ``limit`` labelled training documents, or of
    as many with each label as ``limit`` gives.

    The sample is the one with the smallest hashes of ``doc_id``, so it is the
    same in every run. Only the sampled ids (``limit`` rows) are broadcast;
    document texts are never shuffled.
    """

    def first(rows: DataFrame, n: int) -> DataFrame:
        return rows.orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id", "y").limit(n)

    known = training_labels(labels, label)
    if isinstance(limit, dict):
        chosen = first(known.where("y = 0"), limit[0]).union(first(known.where("y = 1"), limit[1]))
    else:
        chosen = first(known, limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("y", "text")


def texts(batch: pa.RecordBatch, name: str = "text") -> Iterable[str]:
    """The texts of one Arrow batch, null as empty."""
    return (x.as_py() or "" for x in batch.column(name))
