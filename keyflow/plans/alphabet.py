"""Alphabet jobs: the abbreviation changelog as a table, looked up by word
records as of their time or in the latest snapshot, joined table to table,
and joined to the word stream within a 5 s window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.timefn import truncate_to_millis
from keyflow.operators.joins import asof_lookup, size_checked_broadcast, table_join, window_join
from keyflow.operators.tables import latest_by_key, validity_intervals
from keyflow.plans import words
from keyflow.plans.common import ALPHABET_LOG, log

JOIN_WINDOW_MS = 5_000
JOIN_COLUMNS = ["key", "left_partition", "left_offset", "right_partition", "right_offset", "word", "description", "ts"]


def alphabet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alphabet changelog records with a key (the log has no copies)."""
    return log(spark, tables_dir, ALPHABET_LOG).where(F.col("key").isNotNull())


def alphabet_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest description per abbreviation; a null value deletes it."""
    latest = latest_by_key(alphabet_records(spark, tables_dir))
    return latest.select("key", F.col("value").alias("description"))


def alphabet_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word joined to its abbreviation's description as of the word's
    time."""
    raw = log(spark, tables_dir, ALPHABET_LOG)
    iv = validity_intervals(alphabet_records(spark, tables_dir)).where(~F.col("is_delete"))
    iv = size_checked_broadcast(
        iv.select(F.col("key").alias("_ikey"), "valid_from", "valid_to", F.col("value").alias("description")),
        upper_bound=raw,
    )
    w = words.word_records(spark, tables_dir)
    return asof_lookup(w, iv, "key", "ts").select("partition", "offset", "key", F.col("value").alias("word"), "description")


def alphabet_global_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word looked up in the latest alphabet snapshot by its key."""
    raw = log(spark, tables_dir, ALPHABET_LOG)
    snap = size_checked_broadcast(alphabet_latest(spark, tables_dir).withColumnRenamed("key", "_skey"), upper_bound=raw)
    w = words.word_records(spark, tables_dir)
    return w.join(snap, F.col("key") == F.col("_skey")).select(
        "partition", "offset", "key", F.col("value").alias("word"), "description"
    )


def alphabet_table_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join of the latest word and alphabet tables."""
    w = words.word_latest(spark, tables_dir).withColumnRenamed("value", "word")
    return table_join(w, alphabet_latest(spark, tables_dir), "key").select("key", "word", "description")


def _window_join(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    left = words.word_records(spark, tables_dir).select(
        F.col("key").alias("_lkey"), F.col("partition").alias("left_partition"), F.col("offset").alias("left_offset"),
        F.col("value").alias("word"), truncate_to_millis("ts").alias("_lts"),
    ).withColumn("_lms", F.unix_millis("_lts"))
    right = alphabet_records(spark, tables_dir).where(F.col("value").isNotNull()).select(
        F.col("key").alias("_rkey"), F.col("partition").alias("right_partition"), F.col("offset").alias("right_offset"),
        F.col("value").alias("description"), truncate_to_millis("ts").alias("_rts"),
    ).withColumn("_rms", F.unix_millis("_rts"))
    j = window_join(
        left, right, "_lkey", "_rkey", "_lms", "_rms", JOIN_WINDOW_MS, how,
        right_id=["right_partition", "right_offset"],
    )
    return j.select(
        F.coalesce("_lkey", "_rkey").alias("key"),
        "left_partition", "left_offset", "right_partition", "right_offset", "word", "description",
        F.greatest("_lts", "_rts").alias("ts"),
    )


def alphabet_window_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and alphabet records of a key at most 5 s apart."""
    return _window_join(spark, tables_dir, "inner")


def alphabet_window_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inner window join plus words without a partner."""
    return _window_join(spark, tables_dir, "left")


def alphabet_window_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The left window join plus alphabet records without a partner."""
    return _window_join(spark, tables_dir, "outer")


def run_alphabet_window_outer(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the outer window join as JSON text lines."""
    alphabet_window_outer(spark, tables_dir).select(F.to_json(F.struct(*JOIN_COLUMNS)).alias("value")).write.text(out_path)
