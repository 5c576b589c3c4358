"""Topic logs as DataFrames.

A log is stored with the envelope :data:`keyflow.schemas.ENVELOPE`. Files are
read with that declared schema (no inference, so a changed file cannot change
the plan), and the same envelope is produced from a Kafka topic.

A record is identified by (topic, partition, offset). Exports may repeat a
record; :func:`distinct_records` collapses such copies. Its shuffle is keyed
by the record id, which is close to unique, so it spreads evenly even when a
few keys hold most of the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.schemas import ENVELOPE, RECORD_ID


def read_log(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Batch read of a log stored as parquet, optionally one topic of it."""
    df = spark.read.schema(ENVELOPE).parquet(path)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def read_log_stream(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a folder of parquet log segments, or of one file.

    New files appended to the folder are picked up by later micro-batches. A
    single file is streamed through its folder with a file-name filter.
    """
    from keyflow.sources.files import is_file

    reader = spark.readStream.schema(ENVELOPE).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    df = reader.load(path)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    start: str = "earliest",
    streaming: bool = True,
    options: dict | None = None,
) -> DataFrame:
    """Read Kafka topics into the log envelope (needs the Kafka connector)."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", start)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); export copies appear once."""
    return df.dropDuplicates(RECORD_ID)


def log_end_offsets(df: DataFrame) -> DataFrame:
    """Greatest offset per (topic, partition): the position a reader starting
    at 'latest' begins after."""
    return df.groupBy("topic", "partition").agg(F.max("offset").alias("start_after"))


def topic_read(
    spark: SparkSession,
    path: str,
    topic: str,
    start: str = "earliest",
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    positions: str | None = None,
) -> DataFrame:
    """Read one topic with the declared envelope from a start position.

    ``start='earliest'`` returns every record; ``'latest'`` returns only the
    records appended after the read began: none for a batch read, and for a
    stream the records past each partition's end offset at start time. Give
    such a stream a folder ``positions`` beside its checkpoint: the end offsets
    of the first start are kept there, and a restarted stream goes on from them.
    Each record appears once, however often the log repeats it.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    if not streaming:
        df = read_log(spark, path, topic)
        if start == "latest":
            return df.where(F.lit(False))
        return distinct_records(df)
    df = read_log_stream(spark, path, topic, max_files_per_trigger)
    if start == "earliest":
        return distinct_records(df)
    ends = log_end_offsets(read_log(spark, path, topic))
    if positions:
        from keyflow.sources.files import fs_path

        fs, done = fs_path(spark, f"{positions}/_SUCCESS")
        if not fs.exists(done):
            ends.write.mode("append").parquet(positions)
        # a start that stopped while writing may have left offsets of its own
        ends = spark.read.parquet(positions).groupBy("topic", "partition").agg(F.min("start_after").alias("start_after"))
    # Partitions created after the start have no end offset: read them whole.
    return distinct_records(
        df.join(F.broadcast(ends), ["topic", "partition"], "left")
        .where(F.col("start_after").isNull() | (F.col("offset") > F.col("start_after")))
        .drop("start_after")
    )
