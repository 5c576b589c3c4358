"""Record-at-a-time operators: routing, re-keying, mapping, flat-mapping,
merging and in-flight metrics. All are narrow (no shuffle)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keyflow.functions.text import code_points, upper_full


def branch_label(branches: list[tuple[str, Column]]) -> Column:
    """Name of the first branch whose predicate holds, else null."""
    out = None
    for name, pred in branches:
        cond = F.coalesce(pred, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def split_branches(df: DataFrame, branches: list[tuple[str, Column]], col: str = "branch") -> DataFrame:
    """Label each record with its first matching branch; records matching no
    branch are dropped."""
    return df.withColumn(col, branch_label(branches)).where(F.col(col).isNotNull())


def branch_outputs(df: DataFrame, branches: list[tuple[str, Column]], col: str = "branch") -> dict[str, DataFrame]:
    """One DataFrame per branch, for writing each to its own output."""
    labelled = split_branches(df, branches, col)
    return {name: labelled.where(F.col(col) == F.lit(name)) for name, _ in branches}


def select_key(df: DataFrame, new_key: Column, key: str = "key") -> DataFrame:
    """Replace the record key."""
    return df.withColumn(key, new_key)


def map_key_value(df: DataFrame, key_fn, value_fn, key: str = "key", value: str = "value") -> DataFrame:
    """Map key and value together; both functions see the old record."""
    return df.withColumns({key: key_fn(F.col(key)), value: value_fn(F.col(value))})


def flat_map_chars(df: DataFrame, text: str, out: str = "ch", pos: str = "position", upper: bool = False) -> DataFrame:
    """One record per character of ``text``, with its 0-based position; an
    empty text gives one empty character. With ``upper`` each character is
    upper-cased on its own (one character may become several)."""
    exploded = df.select("*", F.posexplode(code_points(text)).alias(pos, out))
    if upper:
        exploded = exploded.withColumn(out, upper_full(F.col(out)))
    return exploded


def merge(*streams: DataFrame) -> DataFrame:
    """Bag union of streams with the same columns; duplicates stay."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def observe_counts(df: DataFrame, name: str, by: Column, values: list[str]) -> tuple[DataFrame, Observation]:
    """Count records per value of ``by`` as they flow through, without a
    separate job: the counts are available from the returned observation
    once an action on the returned DataFrame has run."""
    obs = Observation(name)
    metrics = [F.count_if(by == F.lit(v)).alias(v) for v in values]
    return df.observe(obs, *metrics), obs
