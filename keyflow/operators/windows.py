"""Event-time windows with the no-grace late rule, in batch.

Times are epoch milliseconds (``long``), so window arithmetic is exact and
independent of the session time zone.

*Stream time* at a record is the greatest event time among the records of
its log partition at or before it in offset order. A (record, window) pair is
*late*, and left out, when ``window_end <= stream_time``: the window had
already closed when the record arrived. A window is *closed* (final) when
its end is at or before the greatest event time of the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.timefn import instant_to_local
from keyflow.operators.logorder import ROWS_PER_BLOCK, running_in_log_order


def with_stream_time(
    df: DataFrame, time_ms: str = "t_ms", out: str = "stream_ms", rows_per_block: int = ROWS_PER_BLOCK, layout: DataFrame | None = None
) -> DataFrame:
    """Add the stream time (ms) at each record: running max of ``time_ms``
    in offset order within its log partition."""
    return running_in_log_order(df, time_ms, out, "max", rows_per_block=rows_per_block, layout=layout)


def tumbling(df: DataFrame, size_ms: int, time_ms: str = "t_ms") -> DataFrame:
    """Assign each record its epoch-aligned window ``[start, start + size)``
    as ``window_start_ms``/``window_end_ms``."""
    start = F.col(time_ms) - F.pmod(F.col(time_ms), F.lit(size_ms))
    return df.withColumn("window_start_ms", start).withColumn("window_end_ms", start + F.lit(size_ms))


def hopping(df: DataFrame, size_ms: int, advance_ms: int, time_ms: str = "t_ms") -> DataFrame:
    """Assign each record every window ``[start, start + size)`` that holds it,
    where ``start`` is a non-negative multiple of ``advance_ms``: one row per
    (record, window)."""
    last = F.col(time_ms) - F.pmod(F.col(time_ms), F.lit(advance_ms))
    n = -(-size_ms // advance_ms)
    starts = F.array(*[last - F.lit(k * advance_ms) for k in range(n)])
    return (
        df.withColumn("window_start_ms", F.explode(starts))
        .where((F.col("window_start_ms") > F.col(time_ms) - F.lit(size_ms)) & (F.col("window_start_ms") >= 0))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    )


def drop_late(df: DataFrame, stream_ms: str = "stream_ms") -> DataFrame:
    """Keep the (record, window) pairs whose window was open on arrival."""
    return df.where(F.col("window_end_ms") > F.col(stream_ms))


def only_late(df: DataFrame, stream_ms: str = "stream_ms") -> DataFrame:
    """The (record, window) pairs the no-grace rule leaves out."""
    return df.where(F.col("window_end_ms") <= F.col(stream_ms))


def closed_before(end_ms: Column, input_times: DataFrame, time_ms: str = "t_ms") -> Column:
    """``end_ms <= max(time_ms)`` over all of ``input_times``, computed once as
    a scalar subquery."""
    return end_ms <= input_times.select(F.max(time_ms)).scalar()


def with_window_bounds(df: DataFrame, zone: str = "+05:30") -> DataFrame:
    """Replace the millisecond bounds with timestamps, plus local wall-clock
    bounds in ``zone``."""
    start = F.timestamp_millis(F.col("window_start_ms"))
    end = F.timestamp_millis(F.col("window_end_ms"))
    return (
        df.withColumn("window_start", start)
        .withColumn("window_end", end)
        .withColumn("window_start_local", instant_to_local(start, zone))
        .withColumn("window_end_local", instant_to_local(end, zone))
    )


def sliding_counts(
    df: DataFrame, diff_ms: int, key: str = "key", time_ms: str = "t_ms", stream_ms: str = "stream_ms", bucket_ms: int = 60_000
) -> DataFrame:
    """Record counts over data-aligned sliding windows ``[end - diff, end]``
    (both ends inclusive).

    Each record at ``t`` opens the window ending at ``t`` and the one starting
    just after it, ending at ``t + 1 + diff``. A record counts in the windows
    that hold it and had not ended before the stream time on its arrival: those
    that end from ``max(t, stream time)`` to ``t + diff``. Windows without a
    counted record are left out.

    The running count is taken per (key, time bucket) rather than per key: a
    record also counts from the start of the next bucket if it reaches into it,
    so a hot key is spread over many tasks. ``bucket_ms`` must be at least
    ``diff_ms + 1``.
    """
    if bucket_ms < diff_ms + 1:
        raise ValueError("bucket_ms must exceed diff_ms")
    last = F.col("_t") + F.lit(diff_ms)
    recs = df.select(F.col(key).alias("_k"), F.col(time_ms).alias("_t"), F.greatest(time_ms, stream_ms).alias("_first"))

    def bucket(time: Column) -> Column:
        return F.floor(time / F.lit(bucket_ms))

    ends = recs.select("_k", F.explode(F.array("_t", last + 1)).alias("_end")).distinct()
    ends = ends.select("_k", bucket(F.col("_end")).alias("_bkt"), "_end", F.lit(0).alias("_n"), F.lit(True).alias("_own"))
    held = recs.where(F.col("_first") <= last).withColumn("_bkt", F.explode(F.array_distinct(F.array(bucket(F.col("_first")), bucket(last)))))
    begin = F.struct(F.greatest("_first", F.col("_bkt") * bucket_ms).alias("at"), F.lit(1).alias("n"))
    steps = held.select("_k", "_bkt", F.inline(F.array(begin, F.struct((last + 1).alias("at"), F.lit(-1).alias("n")))))
    steps = steps.groupBy("_k", "_bkt", F.col("at").alias("_end")).agg(F.sum("n").alias("_n"))
    until = Window.partitionBy("_k", "_bkt").orderBy("_end").rangeBetween(Window.unboundedPreceding, 0)
    counted = ends.unionByName(steps.withColumn("_own", F.lit(False))).withColumn("_n", F.sum("_n").over(until))
    return counted.where(F.col("_own") & (F.col("_n") > 0)).select(
        F.col("_k").alias(key),
        (F.col("_end") - F.lit(diff_ms)).alias("window_start_ms"),
        F.col("_end").alias("window_end_ms"),
        F.col("_n").alias("count"),
    )
