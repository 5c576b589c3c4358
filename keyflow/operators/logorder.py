"""Running aggregates in log order that scale past one task per log partition.

Log order is offset order within a (topic, partition). A running aggregate in
that order (stream time, a running count) is naturally a window over the
whole log partition, which would put a whole Kafka partition, or a whole hot
key, into one task. Instead the offsets of each log partition are cut into
blocks of about ``rows_per_block`` rows and the scan runs in two levels:

1. one aggregate row per block (partial aggregation, small);
2. an exclusive prefix over the blocks of each scope (a window over the small
   block table);
3. a running window inside each block, combined with the prefix of the
   blocks before it.

Every task then holds at most one block, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Default block size of the two-level scan.
ROWS_PER_BLOCK = 1_000_000

LOG = ["topic", "partition"]


def with_offset_blocks(
    df: DataFrame, rows_per_block: int = ROWS_PER_BLOCK, log_cols=LOG, order_col="offset", layout: DataFrame | None = None
) -> DataFrame:
    """Add ``_blk``, a block number that never decreases with the offset
    within a log partition, with about ``rows_per_block`` rows per block.

    Blocks cut each partition's offset range evenly; the per-partition
    range table has one row per log partition, so it is broadcast. The
    ranges are taken from ``layout`` when given: the raw log's offsets, read
    with only the id columns, so an expensive ``df`` is not computed twice.
    """
    stats = (
        (layout if layout is not None else df).groupBy(*log_cols)
        .agg(F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_nb", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_block))))
    )
    span = (F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double")
    blk = F.floor((F.col(order_col) - F.col("_lo")).cast("double") / span * F.col("_nb"))
    return df.join(F.broadcast(stats), list(log_cols)).withColumn("_blk", blk.cast("long")).drop("_lo", "_hi", "_n", "_nb")


def running_in_log_order(
    df: DataFrame,
    value_col: str,
    out_col: str,
    how: str = "max",
    scope: list[str] | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
    log_cols=LOG,
    order_col: str = "offset",
    layout: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col``: the running ``max`` or ``sum`` of ``value_col`` over the
    rows of the same ``scope`` at or before each row in log order.

    ``scope`` defaults to the log partition; a finer scope (such as the
    record key) must not span log partitions. Offsets must be unique within
    a log partition (collapse copies first). ``layout`` is passed to
    :func:`with_offset_blocks`.
    """
    scope = list(scope or log_cols)
    agg = {"max": F.max, "sum": F.sum}[how]
    blocked = with_offset_blocks(df, rows_per_block, log_cols, order_col, layout)
    by_block = list(dict.fromkeys([*log_cols, *scope, "_blk"]))
    # One shuffle by block: the running value inside the block and the
    # block's total come from the same window partitioning, and everything
    # below forks after that exchange, so ``df`` is computed once.
    inside = Window.partitionBy(*by_block).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by_block)
    scanned = blocked.withColumn("_run", agg(value_col).over(inside)).withColumn("_b", agg(value_col).over(whole))
    block_totals = scanned.groupBy(*by_block).agg(F.max("_b").alias("_b"))
    before = Window.partitionBy(*scope).orderBy(*[c for c in by_block if c not in scope]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = block_totals.withColumn("_prior", agg("_b").over(before)).drop("_b")
    if how == "max":
        combined = F.greatest(F.col("_run"), F.col("_prior"))
    else:
        combined = F.col("_run") + F.coalesce(F.col("_prior"), F.lit(0))
    return scanned.join(prior, by_block).withColumn(out_col, combined).drop("_blk", "_prior", "_run", "_b")
