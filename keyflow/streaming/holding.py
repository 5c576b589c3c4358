"""Streaming state that holds log records until a clock has passed them.

A window is final, and a lookup in a changing table is settled, once no log
partition can bring an earlier record. Spark's watermark follows the fastest
partition, so it closes windows that a lagging one still fills. Here the clock
is a small stream of its own: after each micro-batch it is set to the least
time that all log partitions have reached, and its watermark fires the timers.

State is kept per log partition, which is also how a stream reads a log. New
records are added in chunks, so a micro-batch costs what it brings, not what is
held.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from keyflow.session import rocksdb_state
from keyflow.sources.files import fs_path
from keyflow.streaming.runner import StreamJob

# Spark first sets up a processor in a process that lacks the files added to the
# session, so the processors are sent along instead of being imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Held records are stored by the minute in which they fall due.
SLOT_MS = 60_000
#: Rows that an operator takes in at once, about. A micro-batch may bring more.
ROWS_IN = 500_000
#: Rows that an operator gives out at once, about.
ROWS_OUT = 100_000
#: Stream times this far behind the windows given out are forgotten.
KEEP_MS = 120_000
#: Columns that every held record needs besides its own.
HELD = ["topic", "partition", "offset", "t_ms", "due_ms"]


def pack(rows: pd.DataFrame) -> bytes:
    """Rows as bytes, for a state value."""
    batch = pa.RecordBatch.from_pandas(rows, preserve_index=False)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpack(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_all().to_pandas()


def gathered(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``parts`` in frames of about :data:`ROWS_IN` rows."""
    ready, size = [], 0
    for part in parts:
        ready.append(part)
        size += len(part)
        if size >= ROWS_IN:
            yield pd.concat(ready, ignore_index=True)
            ready, size = [], 0
    if ready:
        yield pd.concat(ready, ignore_index=True)


class StreamTimes:
    """Greatest record time at or before each offset, kept as the offsets at
    which it rose."""

    def __init__(self, data: bytes | None):
        both = np.frombuffer(data or b"", np.int64)
        self.offsets, self.times = both[: len(both) // 2], both[len(both) // 2 :]

    def add(self, offsets: np.ndarray, times: np.ndarray) -> None:
        offsets, times = np.concatenate([self.offsets, offsets]), np.concatenate([self.times, times])
        order = np.argsort(offsets, kind="stable")
        times = np.maximum.accumulate(times[order])
        rose = np.diff(times, prepend=times[:1] - 1) > 0
        self.offsets, self.times = offsets[order][rose], times[rose]

    def at(self, offsets: np.ndarray, times: np.ndarray) -> np.ndarray:
        before = np.searchsorted(self.offsets, offsets, "right") - 1
        return np.where(before < 0, times, np.maximum(self.times[before], times)) if len(self.times) else times

    def forget(self, until: int) -> None:
        kept = self.times > until
        self.offsets, self.times = self.offsets[kept], self.times[kept]

    def data(self) -> bytes:
        return np.concatenate([self.offsets, self.times]).tobytes()


class Holder(StatefulProcessor):
    """Holds the records of one log partition until the clock reaches their
    ``due_ms``, then gives them out with ``stream_ms``, the stream time on their
    arrival.

    A record already due on arrival passes at once if ``overdue`` is set. Else it
    is left out if its window was given out before: by this partition or, if
    windows are ``shared``, by any."""

    def __init__(self, overdue: bool, shared: bool):
        self.overdue, self.shared = overdue, shared

    def init(self, handle) -> None:
        self.handle = handle
        self.held = handle.getMapState("held", "slot long, chunk int", "rows binary")
        self.slots = handle.getValueState("slots", "chunks string")
        self.times = handle.getValueState("times", "rises binary")
        self.given = handle.getValueState("given", "until_ms long")

    def _state(self) -> tuple[dict[int, int], StreamTimes]:
        slots = self.slots.get()
        times = self.times.get()
        return {int(k): n for k, n in json.loads(slots[0]).items()} if slots else {}, StreamTimes(times[0] if times else None)

    def _save(self, slots: dict[int, int], times: StreamTimes, clock: int, given: int) -> None:
        self.slots.update((json.dumps(slots),))
        times.forget(given - KEEP_MS)
        self.times.update((times.data(),))
        if slots:
            self.handle.registerTimer(clock + 1)  # whenever the clock moves on

    def _hold(self, rows: pd.DataFrame, slots: dict[int, int]) -> None:
        for slot, part in rows.groupby(rows["due_ms"] // SLOT_MS):
            chunk = slots.get(int(slot), 0)
            self.held.updateValue((int(slot), chunk), (pack(part),))
            slots[int(slot)] = chunk + 1

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is None:  # the clock's own rows
            return
        clock = max(timerValues.getCurrentWatermarkInMs(), 0)
        slots, times = self._state()
        given = clock if self.overdue or self.shared else (self.given.get() or (0,))[0]
        tops = []
        for new in gathered(part.drop(columns="clock") for part in rows):
            if not self.overdue:
                times.add(new["offset"].to_numpy(np.int64), new["t_ms"].to_numpy(np.int64))
            self._hold(new[new["due_ms"] > given], slots)
            tops.append(new.iloc[:1].assign(t_ms=new["t_ms"].max()))
            if self.overdue:
                yield new[new["due_ms"] <= clock].assign(stream_ms=0, reached=False)
        self._save(slots, times, clock, given)
        yield pd.concat(tops).nlargest(1, "t_ms").assign(stream_ms=0, reached=True)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        clock = timerValues.getCurrentWatermarkInMs()
        slots, times = self._state()
        ready, size = [], 0
        for slot in sorted(s for s in slots if s * SLOT_MS <= clock):
            for place in [(slot, chunk) for chunk in range(slots.pop(slot))]:
                ready.append(unpack(self.held.getValue(place)[0]))
                self.held.removeKey(place)
                size += len(ready[-1])
                if size >= ROWS_OUT:
                    yield self._due(ready, slots, times, clock)
                    ready, size = [], 0
        if ready:
            yield self._due(ready, slots, times, clock)
        self.given.update((clock,))
        self._save(slots, times, clock, clock)

    def _due(self, parts: list[pd.DataFrame], slots: dict[int, int], times: StreamTimes, clock: int) -> pd.DataFrame:
        """What is due of the given rows; the rest is held on."""
        rows = pd.concat(parts, ignore_index=True)
        due = rows["due_ms"] <= clock
        self._hold(rows[~due], slots)
        rows = rows[due]
        return rows.assign(stream_ms=times.at(rows["offset"].to_numpy(np.int64), rows["t_ms"].to_numpy(np.int64)), reached=False)


class RunningWindows(StatefulProcessor):
    """Count and revenue of each window's orders from one log partition, given
    out anew whenever an order changes them.

    An order counts unless its window had ended before an earlier offset's time.
    Earlier offsets may arrive later; orders are therefore kept, a few bytes
    each, and only the windows that a micro-batch touches are counted again.
    """

    def __init__(self, size_ms: int):
        self.size_ms = size_ms

    def init(self, handle) -> None:
        self.orders = handle.getMapState("orders", "slot long, chunk int", "rows binary")
        self.chunks = handle.getMapState("chunks", "slot long", "chunks int")
        self.times = handle.getValueState("times", "rises binary, last long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        data, last = self.times.get() or (None, -1)
        times, offsets, touched = StreamTimes(data), [], {}
        for new in gathered(part.drop(columns=["topic", "partition"]) for part in rows):
            new["window_start_ms"] = new["t_ms"] // self.size_ms * self.size_ms
            times.add(new["offset"].to_numpy(np.int64), new["window_start_ms"].to_numpy(np.int64))
            offsets += [int(new["offset"].min()), int(new["offset"].max())]
            for slot, part in new.groupby(new["window_start_ms"] // SLOT_MS):
                count = touched.get(int(slot)) or self._count(int(slot))
                self.orders.updateValue((int(slot), count), (pack(part),))
                touched[int(slot)] = count + 1
        for slot, count in touched.items():
            self.chunks.updateValue((slot,), (count,))
        first = min(offsets)
        self.times.update((times.data(), max(*offsets, last)))
        if first < last:  # an earlier offset may have closed windows that were counted
            touched = {int(s): self._count(int(s)) for s in [s for (s,) in self.chunks.keys() if s <= max(touched)]}
        ready, size = [], 0
        for slot, count in touched.items():
            parts = [unpack(self.orders.getValue((slot, i))[0]) for i in range(count)]
            ready += parts
            size += sum(map(len, parts))
            if size >= ROWS_OUT:
                yield self._totals(ready, times, first).assign(topic=key[0], partition=key[1])
                ready, size = [], 0
        if ready:
            yield self._totals(ready, times, first).assign(topic=key[0], partition=key[1])

    def _count(self, slot: int) -> int:
        found = self.chunks.getValue((slot,))
        return found[0] if found else 0

    def _totals(self, parts: list[pd.DataFrame], times: StreamTimes, first: int) -> pd.DataFrame:
        """Totals of the windows that an offset from ``first`` on may have changed."""
        orders = pd.concat(parts, ignore_index=True)
        offsets, windows = orders["offset"].to_numpy(np.int64), orders["window_start_ms"].to_numpy(np.int64)
        kept = times.at(offsets, windows) == windows
        orders = orders.assign(
            order_count=kept.astype(np.int64), cents=orders["cents"].where(kept, 0), last_ms=orders["t_ms"].where(kept, -1), changed=offsets >= first
        )
        sums = orders.groupby(["order_type", "location_id", "window_start_ms"], as_index=False).agg(
            {"order_count": "sum", "cents": "sum", "last_ms": "max", "changed": "any"}
        )
        return sums[sums["changed"]].drop(columns="changed")


class Clock:
    """The clock of a job's held records.

    It shows the least time that all log partitions have reached; with
    ``table_time`` it also waits for that time, the one up to which a table's
    changes are known. With ``overdue`` it only follows the table, and records
    that come after their time are given out at once. ``shared`` says that a
    window may hold records of several log partitions. A partition counts from
    its first record on; while available input is read, the clock stands still.
    """

    def __init__(self, job: StreamJob, table_time: Callable[[], int] | None = None, overdue: bool = False,
                 shared: bool = False, round_ms: int = 1):
        self.job, self.table_time, self.overdue, self.shared, self.round_ms = job, table_time, overdue, shared, round_ms
        self.folder = f"{job.folder}/clock"
        fs, path = fs_path(job.spark, self.folder)
        if not fs.exists(path):
            self._set(0, 0)

    def _get(self) -> tuple[int, int]:
        rows = self.job.spark.read.schema("clock timestamp, until_ms long").parquet(self.folder)
        return tuple(rows.select(F.coalesce(F.max(F.unix_millis("clock")), F.lit(-1)), F.coalesce(F.max("until_ms"), F.lit(0))).first())

    def _set(self, ms: int, until_ms: int) -> None:
        row = self.job.spark.range(1).select(F.timestamp_millis(F.lit(ms)).alias("clock"), F.lit(until_ms).cast("long").alias("until_ms"))
        row.coalesce(1).write.mode("append").parquet(self.folder)

    def until(self) -> int:
        """Windows that end by this time are final."""
        return self._get()[1]

    def held(self, records: DataFrame) -> DataFrame:
        """``records`` (with the columns :data:`HELD`), each given out once the
        clock has reached its ``due_ms``."""
        ticks = self.job.spark.readStream.schema("clock timestamp").parquet(self.folder).withWatermark("clock", "0 seconds")
        numbers = (T.NumericType, T.BooleanType)  # a null would turn a whole column of numbers into floats
        empty = [F.lit(0 if isinstance(f.dataType, numbers) else None).cast(f.dataType).alias(f.name) for f in records.schema]
        rows = records.withColumn("clock", F.lit("2200-01-01").cast("timestamp"))  # records do not move the clock
        both = ticks.select("clock", *empty).unionByName(rows)
        schema = T.StructType([*records.schema.fields, T.StructField("stream_ms", T.LongType()), T.StructField("reached", T.BooleanType())])
        return both.groupBy("topic", "partition").transformWithStateInPandas(Holder(self.overdue, self.shared), schema, "Append", "EventTime")

    def _advance(self, end_of_input: bool) -> bool:
        tops = self.job.newest("reached", "topic string, partition int, t_ms long").collect()  # one row per log partition
        if not tops:
            return False
        times = [] if self.overdue else [r.t_ms for r in tops]
        least = min([*times, self.table_time()] if self.table_time else times)
        most = max(r.t_ms for r in tops)
        ms = -(-most // self.round_ms) * self.round_ms + int(self.overdue) if end_of_input else least
        moved = ms > self._get()[0]
        if moved:
            self._set(ms, most if end_of_input else least)
        return moved

    def run(self, records: DataFrame, process: Callable[[DataFrame, int], None], end_of_input: bool = True, trigger: dict | None = None):
        """Call ``process(rows, batch_id)`` with the records given out in each
        micro-batch. With ``end_of_input`` no more input is waited for once the
        available one is read: what the greatest record time has passed is due."""
        stream = self.held(records)

        def on_batch(rows: DataFrame, batch_id: int) -> None:
            process(rows.where("not reached").drop("reached"), batch_id)
            before = self.job.newest("reached", "topic string, partition int, t_ms long")
            tops = before.union(rows.where("reached").select(before.columns)).groupBy("topic", "partition").agg(F.max("t_ms").alias("t_ms"))
            self.job.write("reached", tops.coalesce(1), batch_id)
            if trigger is not None:
                self._advance(False)

        with rocksdb_state(self.job.spark):
            query = self.job.run(stream, self.job.at_once(on_batch), trigger=trigger)
            if trigger is None:
                self._advance(end_of_input)
                self.job.run(stream, self.job.at_once(on_batch))  # gives out what became due
        return query
