"""Folding each key's values in log order with functions of the user's own."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.logorder import ROWS_PER_BLOCK, with_offset_blocks


def reduce_values(
    df: DataFrame, reduce: Callable[[Column, Column], Column], key: str = "key", value: str = "value", rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Per key, its values in log order reduced by ``reduce(earlier, later)``,
    starting from the first.

    ``reduce`` has to be associative, but not commutative: each block of offsets
    is reduced on its own, then the blocks' results are.
    """

    def folded(order: list[str]) -> Column:
        values = F.transform(F.array_sort(F.collect_list(F.struct(*order, value))), lambda x: x[value])
        return F.aggregate(F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0))), values[0], reduce).alias(value)

    blocks = with_offset_blocks(df, rows_per_block).groupBy(key, "topic", "partition", "_blk").agg(folded(["offset"]))
    return blocks.groupBy(key).agg(folded(["partition", "_blk"]))


def fold_values(
    df: DataFrame, start: Any, step: Callable[[Any, Any], Any], result: Callable[[Any], Any], kind: str, key: str = "key", value: str = "value", out: str = "result"
) -> DataFrame:
    """Per key, ``result(state)`` after ``state = step(state, value)`` for each of
    its values in log order, starting from ``start``. ``kind`` is the SQL type of
    the result.

    ``step`` may be any function, so a key's values are read one after another;
    they stream through sorted, and only the state is held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state, keys, results = None, start, [], []
        for batch in batches:
            for name, item in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if name != last:
                    if last is not None:
                        keys.append(last)
                        results.append(result(state))
                    last, state = name, start
                state = step(state, item)
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(results)], [key, out])
                keys, results = [], []
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([result(state)])], [key, out])

    in_order = df.where(F.col(key).isNotNull()).repartition(key).sortWithinPartitions(key, "partition", "offset")
    return in_order.select(key, value).mapInArrow(run, f"{key} string, {out} {kind}")
