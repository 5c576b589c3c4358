"""Word jobs: the word log read as a table (latest value, filtered and
upper-cased changelogs), keyed aggregates, and tumbling, hopping and
sliding event-time windows with the exact no-grace rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import upper_full, utf16_length
from keyflow.functions.timefn import truncate_to_millis
from keyflow.operators import windows as W
from keyflow.operators.aggregates import count_by, distinct_values, reduce_in_log_order
from keyflow.operators.folds import fold_values, reduce_values
from keyflow.operators.logorder import ROWS_PER_BLOCK, running_in_log_order
from keyflow.operators.tables import latest_by_key, table_filter, table_map_values
from keyflow.plans.common import WORD_LOG, log
from keyflow.sources.logs import distinct_records
from keyflow.sources.sinks import write_topic

WINDOW_MS = 5_000
HOP_MS = 3_000
LOCAL_ZONE = "+05:30"
MIN_LENGTH_EXCLUSIVE = 2


def table_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word records with a key (export copies once): the table's changelog."""
    return distinct_records(log(spark, tables_dir, WORD_LOG)).where(F.col("key").isNotNull())


def word_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word records with a key and a value (export copies once)."""
    return table_records(spark, tables_dir).where(F.col("value").isNotNull())


def long_enough(value):
    return utf16_length(value) > F.lit(MIN_LENGTH_EXCLUSIVE)


def word_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest word per key; a null value deletes the key."""
    return latest_by_key(table_records(spark, tables_dir)).select("key", "value")


def words_latest_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest word per key if longer than two characters, upper-cased."""
    latest = word_latest(spark, tables_dir)
    return latest.where(long_enough(F.col("value"))).select("key", upper_full("value").alias("value"))


def words_table_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table changelog with failing updates turned into deletes."""
    t = table_filter(table_records(spark, tables_dir), long_enough(F.col("value")))
    return t.select("key", "partition", "offset", "value")


def words_table_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table changelog with values upper-cased; deletes pass through."""
    t = table_map_values(table_records(spark, tables_dir), upper_full)
    return t.select("key", "partition", "offset", "value")


def word_count_changelog(spark: SparkSession, tables_dir: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Running count per key after every record, in log order."""
    r = word_records(spark, tables_dir).withColumn("_one", F.lit(1).cast("long"))
    r = running_in_log_order(r, "_one", "running_count", "sum", scope=["key"], rows_per_block=rows_per_block)
    return r.select("key", "partition", "offset", "running_count")


def word_count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of words per key."""
    return count_by(word_records(spark, tables_dir), ["key"])


def word_reduce_by_key(spark: SparkSession, tables_dir: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """All words of each key in log order, joined by hyphens."""
    return reduce_in_log_order(word_records(spark, tables_dir), rows_per_block=rows_per_block)


def word_ordered_fold(spark: SparkSession, tables_dir: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per key, its longest word (the earlier of two equally long) and how often
    a word differs from the one before it."""
    records = word_records(spark, tables_dir)
    longest = reduce_values(records, lambda a, b: F.when(utf16_length(b) > utf16_length(a), b).otherwise(a), rows_per_block=rows_per_block)

    def differs(state: tuple, word: str) -> tuple:
        last, changes = state
        return word, changes + (last is not None and word != last)

    changes = fold_values(records, (None, 0), differs, lambda state: state[1], "long", out="changes")
    return longest.withColumnRenamed("value", "longest").join(changes, "key")


def word_distinct_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct words and record count per key."""
    return distinct_values(word_records(spark, tables_dir))


def word_count_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per distinct word, whatever the key."""
    r = distinct_records(log(spark, tables_dir, WORD_LOG)).where(F.col("value").isNotNull())
    return count_by(r, ["value"])


def run_word_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the keyed results as tables ``counts``, ``distinct_words`` and
    ``latest_upper`` of ``out_dir``."""
    tables = {"counts": word_count_by_key, "distinct_words": word_distinct_aggregate, "latest_upper": words_latest_upper}
    for name, table in tables.items():
        write_topic(table(spark, tables_dir), f"{out_dir}/{name}")


# ---------------------------------------------------------------------------
# Windows


def timed_records(spark: SparkSession, tables_dir: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Word records with ``t_ms`` (ts truncated to ms) and stream time."""
    r = word_records(spark, tables_dir).withColumn("t_ms", F.unix_millis(truncate_to_millis("ts")))
    return W.with_stream_time(r, rows_per_block=rows_per_block)


def _counted(pairs: DataFrame) -> DataFrame:
    return W.drop_late(pairs).groupBy("key", "window_start_ms", "window_end_ms").agg(F.count(F.lit(1)).alias("count"))


def tumbling_counts(timed: DataFrame) -> DataFrame:
    return _counted(W.tumbling(timed, WINDOW_MS))


def hopping_counts(timed: DataFrame) -> DataFrame:
    return _counted(W.hopping(timed, WINDOW_MS, HOP_MS))


def sliding_counts(timed: DataFrame) -> DataFrame:
    return W.sliding_counts(timed, WINDOW_MS)


def closed_windows(counts: DataFrame, stream_ms: Column, inclusive: bool = False) -> DataFrame:
    """The counts of windows that had ended by ``stream_ms``, with their bounds."""
    end = F.col("window_end_ms") + F.lit(int(inclusive))
    return W.with_window_bounds(counts.where(end <= stream_ms), LOCAL_ZONE).select(
        "key", "window_start", "window_end", "window_start_local", "window_end_local", "count"
    )


def _final_counts(spark: SparkSession, tables_dir: str, counts: DataFrame, inclusive: bool = False) -> DataFrame:
    # copies of a record do not change the greatest time, so the raw log will do
    every = log(spark, tables_dir, WORD_LOG).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return closed_windows(counts, every.select(F.max(F.unix_millis("ts"))).scalar(), inclusive)


def word_window_tumbling(spark: SparkSession, tables_dir: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Final word count per key and closed 5 s tumbling window."""
    return _final_counts(spark, tables_dir, tumbling_counts(timed_records(spark, tables_dir, rows_per_block)))


def word_window_hopping(spark: SparkSession, tables_dir: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Final word count per key and closed 5 s window hopping by 3 s."""
    return _final_counts(spark, tables_dir, hopping_counts(timed_records(spark, tables_dir, rows_per_block)))


def word_late_records(spark: SparkSession, tables_dir: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Word records left out of their 5 s tumbling window as late."""
    late = W.only_late(W.tumbling(timed_records(spark, tables_dir, rows_per_block), WINDOW_MS))
    return late.select(
        "partition", "offset", "key", "ts",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("stream_ms").alias("stream_time"),
    )


def word_window_sliding(spark: SparkSession, tables_dir: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Final word counts over data-aligned sliding 5 s windows, both ends
    inclusive.

    A record is left out of each window that had ended before the stream time
    on its arrival. A window is final once its end is before the greatest
    record time.
    """
    return _final_counts(spark, tables_dir, sliding_counts(timed_records(spark, tables_dir, rows_per_block)), inclusive=True)
