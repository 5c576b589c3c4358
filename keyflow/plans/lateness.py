"""How far the records of each topic partition fall behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators.windows import with_stream_time
from keyflow.plans import orders
from keyflow.plans.common import ALPHABET_LOG, GREETING_LOG, STORE_LOG, WORD_LOG, log
from keyflow.schemas import RECORD_ID
from keyflow.session import state_root
from keyflow.sources.logs import distinct_records


def lateness(records: DataFrame, percent: int = 99) -> DataFrame:
    """Per topic partition: its records, those behind their stream time, the
    greatest lag in ms, and the smallest that ``percent`` of them don't exceed.

    Records are counted per lag before anything is sorted, so the percentile is
    exact and needs one row for each lag that occurs."""
    lags = with_stream_time(records).withColumn("lag", F.col("stream_ms") - F.col("t_ms")).groupBy("topic", "partition", "lag").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("topic", "partition")
    counted = lags.withColumn("up_to", F.sum("n").over(whole.orderBy("lag"))).withColumn("all", F.sum("n").over(whole))
    return counted.groupBy("topic", "partition").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("lag") > 0, F.col("n"))), F.lit(0)).alias("late_records"),
        F.max("lag").alias("max_lag_ms"),
        F.min(F.when(100 * F.col("up_to") >= percent * F.col("all"), F.col("lag"))).alias("p99_lag_ms"),
    )


def topic_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness of all five logs, to choose a grace period or watermark delay.
    Orders count by the time they carry, other records by their time stamp.

    The times are checkpointed: stream time reads them more than once, and
    decoding the orders costs most."""
    timed = orders.with_event_time(orders.accepted_orders(spark, tables_dir).where("ordered_at is not null"))
    every = timed.select(*RECORD_ID, F.col("event_ms").alias("t_ms"))
    for name in (STORE_LOG, GREETING_LOG, WORD_LOG, ALPHABET_LOG):
        every = every.union(distinct_records(log(spark, tables_dir, name)).select(*RECORD_ID, F.unix_millis("ts")))
    state_root(spark)
    return lateness(every.checkpoint())
