"""Writing results: topic folders, Kafka topics and labelled text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_topic(df: DataFrame, path: str, partition_by: str | list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write records as parquet; ``partition_by`` gives one folder per value
    (for example one folder per output topic)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str | None = None, options: dict | None = None) -> None:
    """Append ``key``/``value`` (and optionally a ``topic`` column) to Kafka.

    Needs the Kafka connector. Without ``topic`` the rows must carry a
    ``topic`` column, which routes each row to its own topic.
    """
    cols = [F.col("key").cast("string"), F.col("value").cast("string")]
    if topic is None:
        cols.append(F.col("topic"))
    writer = df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def print_lines(label: str, key: Column | str, value: Column | str) -> Column:
    """``[label]: key, value`` as one text line; a null key prints ``null``."""
    key = F.col(key) if isinstance(key, str) else key
    value = F.col(value) if isinstance(value, str) else value
    return F.concat(
        F.lit(f"[{label}]: "),
        F.coalesce(key, F.lit("null")),
        F.lit(", "),
        F.coalesce(value, F.lit("null")),
    )


def write_text(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)
