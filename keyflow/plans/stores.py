"""The store changelog: decoded updates, latest snapshot and validity
intervals for lookups as of an order's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.jsoncodec import decode_stores
from keyflow.operators.joins import size_checked_broadcast
from keyflow.operators.tables import latest_by_key, validity_intervals
from keyflow.plans.common import STORE_LOG, log
from keyflow.schemas import STORE_FIELDS


def updates_from_log(store_log: DataFrame) -> DataFrame:
    """Every store record with a key whose value is null (a delete) or
    decodes; undecodable values are dropped as if absent."""
    decoded = decode_stores(store_log.where(F.col("key").isNotNull()))
    return decoded.where(F.col("value").isNull() | F.col("reason").isNull()).select(
        "partition",
        "offset",
        "ts",
        F.col("key").alias("location_id"),
        F.when(F.col("value").isNull(), F.lit("delete")).otherwise(F.lit("upsert")).alias("op"),
        *STORE_FIELDS,
    )


def store_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store table's stream of updates in log order, decoded."""
    return updates_from_log(log(spark, tables_dir, STORE_LOG))


def latest_from_updates(updates: DataFrame) -> DataFrame:
    """Latest store per location id; a delete removes the store."""
    latest = latest_by_key(
        updates.withColumn("_value", F.when(F.col("op") == "upsert", F.lit(1))),
        key="location_id",
        order=["offset", "partition"],
        value="_value",
    )
    return latest.select("location_id", *STORE_FIELDS, F.col("ts").alias("updated_at"))


def store_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest store record per location id from the store changelog."""
    return latest_from_updates(store_updates(spark, tables_dir))


def store_intervals(updates: DataFrame) -> DataFrame:
    """Validity interval of each store record, keyed ``_ikey``; deletes are
    kept with ``is_delete`` so lookups can tell deleted from unknown."""
    iv = validity_intervals(
        updates.withColumn("_value", F.when(F.col("op") == "upsert", F.lit(1))),
        key="location_id",
        time="ts",
        order="offset",
        value="_value",
    )
    return iv.select(F.col("location_id").alias("_ikey"), "valid_from", "valid_to", "is_delete", *STORE_FIELDS)


def store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store record with the period in which it was valid; the end is
    exclusive, and missing for the latest. A delete only ends a period."""
    periods = store_intervals(store_updates(spark, tables_dir)).where(~F.col("is_delete"))
    return periods.select(F.col("_ikey").alias("location_id"), "valid_from", "valid_to", *STORE_FIELDS)


def run_store_history(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the history table."""
    store_history(spark, tables_dir).write.parquet(out_path)


def store_lookup_table(spark: SparkSession, tables_dir: str, with_deletes: bool = False) -> DataFrame:
    """Store validity intervals, broadcast when the changelog is small."""
    raw = log(spark, tables_dir, STORE_LOG)
    iv = store_intervals(updates_from_log(raw))
    if not with_deletes:
        iv = iv.where(~F.col("is_delete"))
    return size_checked_broadcast(iv, upper_bound=raw)


def store_snapshot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest store snapshot keyed ``_skey``, broadcast when small."""
    raw = log(spark, tables_dir, STORE_LOG)
    snap = latest_from_updates(updates_from_log(raw)).withColumnRenamed("location_id", "_skey").drop("updated_at")
    return size_checked_broadcast(snap, upper_bound=raw)
