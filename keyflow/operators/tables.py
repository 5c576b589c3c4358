"""Changelog tables: latest value per key, table changelogs and validity
intervals for lookups as of a point in time.

A changelog is a log read as a table: each record upserts its key and a null
value deletes it. The *latest* record of a key is the last in log order
(offset), not the one with the greatest timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame, key: str = "key", order: list[str] | None = None, value: str = "value", with_deletes: bool = False
) -> DataFrame:
    """Last record per key in log order; keys whose last record has a null
    ``value`` are deleted, unless ``with_deletes`` asks for them (a table that
    still receives older records must remember them). Null keys are skipped.

    Built on ``max_by``, which aggregates partially before the shuffle, so a
    hot key costs one small partial row per task.
    """
    order = order or ["offset", "partition"]
    cols = [c for c in df.columns if c != key]
    latest = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
        .select(key, "_last.*")
    )
    return latest if with_deletes else latest.where(F.col(value).isNotNull())


def table_filter(df: DataFrame, keep: Column, value: str = "value") -> DataFrame:
    """Filter a table changelog: an update failing ``keep`` becomes a delete
    (null value) of its key; deletes pass through."""
    return df.withColumn(value, F.when(F.col(value).isNotNull() & F.coalesce(keep, F.lit(False)), F.col(value)))


def table_map_values(df: DataFrame, fn, value: str = "value") -> DataFrame:
    """Map the values of a table changelog; deletes stay deletes."""
    return df.withColumn(value, F.when(F.col(value).isNotNull(), fn(F.col(value))))


def validity_intervals(
    changelog: DataFrame, key: str = "key", time: str = "ts", order: str = "offset", value: str = "value"
) -> DataFrame:
    """When each changelog record is the table's state for its key.

    The state at time ``t`` is the record with the greatest ``(time, order)``
    among those with ``time <= t``. So a record holds from its ``time`` up to
    (excluding) the next record's ``time``; records superseded at the same
    instant hold for no time and are dropped. Adds ``valid_from`` and
    ``valid_to`` (null: still valid) and ``is_delete``. One row per record;
    the window per key only holds that key's changelog records.
    """
    w = Window.partitionBy(key).orderBy(F.col(time), F.col(order))
    out = (
        changelog.where(F.col(key).isNotNull())
        .withColumn("valid_from", F.col(time))
        .withColumn("valid_to", F.lead(F.col(time)).over(w))
        .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
        .withColumn("is_delete", F.col(value).isNull())
    )
    return out
