"""Stream/table joins, as-of lookups and time-window joins.

* :func:`asof_lookup` joins each record to the table state of its key at the
  record's time, using the changelog's validity intervals: an equi-join on
  the key plus a range condition, never a self-join or a sort of the big side.
* :func:`window_join` pairs records of two streams with equal keys whose
  times are at most ``within_ms`` apart. Both sides are bucketed by time and
  the join key includes the bucket, so a hot key is spread over many tasks.
* :func:`size_checked_broadcast` broadcasts a table side only after counting
  it (or a cheaper upper bound of it) below a row limit; otherwise the join
  stays a shuffle join, where adaptive execution can still split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default row limit for broadcasting a table side.
BROADCAST_MAX_ROWS = 2_000_000


def size_checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, upper_bound: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` if ``df`` (or ``upper_bound``, a DataFrame known to
    have at least as many rows, such as the raw changelog) has at most
    ``max_rows`` rows; else ``df`` unchanged."""
    n = (upper_bound if upper_bound is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df


def asof_lookup(
    left: DataFrame,
    intervals: DataFrame,
    left_key: str,
    left_time: str,
    right_key: str = "_ikey",
    how: str = "inner",
) -> DataFrame:
    """Join each left row to the interval of its key that holds at
    ``left_time`` (``valid_from <= t < valid_to``, open end when null).
    Intervals of one key do not overlap, so each left row matches at most
    once. ``how`` is ``inner`` or ``left``."""
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col(left_time) >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col(left_time) < F.col("valid_to")))
    )
    return left.join(intervals, cond, how)


def window_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_ms: str,
    right_ms: str,
    within_ms: int,
    how: str = "inner",
    right_id: list[str] | None = None,
) -> DataFrame:
    """Pairs of left and right rows with equal keys and
    ``|left_ms - right_ms| <= within_ms`` (both ends included).

    ``how='left'`` adds each left row without a partner once, with nulls on
    the right; ``how='outer'`` also adds each unmatched right row (its
    identity columns ``right_id`` find them). Column names of the two sides
    must be distinct.

    Each left row falls in one time bucket of width ``within_ms``; each right
    row is copied to its bucket and the two neighbours, so every pair meets
    in exactly one bucket and the equi-join key is (key, bucket).
    """
    width = max(int(within_ms), 1)
    lb = left.withColumn("_lbkt", F.floor(F.col(left_ms) / F.lit(width)))
    own = F.floor(F.col(right_ms) / F.lit(width))
    rb = right.withColumn("_rbkt", F.explode(F.array(own - 1, own, own + 1)))
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col("_lbkt") == F.col("_rbkt"))
        & (F.abs(F.col(left_ms) - F.col(right_ms)) <= F.lit(within_ms))
    )
    if how == "inner":
        return lb.join(rb, cond, "inner").drop("_lbkt", "_rbkt")
    joined = lb.join(rb, cond, "left").drop("_lbkt", "_rbkt")
    if how == "left":
        return joined
    if how != "outer":
        raise ValueError("how must be inner, left or outer")
    if not right_id:
        raise ValueError("an outer window join needs right_id")
    matched = joined.where(F.col(right_key).isNotNull()).select(*right_id).distinct()
    unmatched = right.join(matched, right_id, "left_anti")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def table_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join of two table snapshots (one row per key on each side)."""
    return left.join(right, key, "inner")
