"""Keyed aggregates: counts, exact sums, ordered reduce and distinct sets.

All but :func:`reduce_in_log_order` are algebraic and aggregate partially
before the shuffle, so a hot key adds one partial row per task, not all its
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.logorder import ROWS_PER_BLOCK, with_offset_blocks
from keyflow.schemas import TOTAL


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Number of records per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def revenue_by(df: DataFrame, keys: list[str], amount: str = "final_amount") -> DataFrame:
    """Order count and exact decimal sum of ``amount`` per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(amount).cast(TOTAL).alias("revenue")
    )


def distinct_values(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Per key, the distinct values sorted by code point (``words``) and the
    number of records (``running_count``)."""
    return df.groupBy(key).agg(
        F.sort_array(F.collect_set(value)).alias("words"), F.count(F.lit(1)).alias("running_count")
    )


def reduce_in_log_order(
    df: DataFrame, key: str = "key", value: str = "value", sep: str = "-", rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Per key, the values in offset order joined by ``sep`` (the first value
    seeds the result, so one value is returned unchanged).

    The output holds every value of a key, but the ordering work is split:
    each (key, offset block) is sorted and joined in its own group, then the
    block texts of a key are joined in block order.
    """
    blocked = with_offset_blocks(df, rows_per_block)
    parts = blocked.groupBy(key, "topic", "partition", "_blk").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("offset", value))), lambda x: x[value]), sep
        ).alias("_part")
    )
    return parts.groupBy(key).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("partition", "_blk", "_part"))), lambda x: x["_part"]),
            sep,
        ).alias(value)
    )
