"""Clean a document corpus and pack it for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns what the next one
reads: the documents that it keeps, with all their columns, and at the end
where each piece of a document lies in the training sequences. :func:`run`
applies the stages to the table ``documents`` and writes every result to the
shared checkpoint folder, so that no stage repeats the work before it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import decontaminate, packing, quality, simhash, toxicity
from keyflow.llm.common import read_table
from keyflow.session import state_root


def _new_column() -> str:
    """A name that no column of the documents has."""
    return f"score_{uuid.uuid4().hex}"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier gives less than one half."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    score = _new_column()
    return toxicity.score_toxicity(docs, model, score).where(F.col(score) < 0.5).drop(score)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier gives at least 0.3."""
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    score = _new_column()
    return quality.score_quality(docs, model, score).where(F.col(score) >= 0.3).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHashes (three-word shingles) are
    linked by at most three bits."""
    return simhash.drop_near_duplicates(docs, words=3, distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark item, also in other words for its numbers,
    names and units."""
    return decontaminate.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Layout of the documents in sequences of 1024 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = f"{state_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
