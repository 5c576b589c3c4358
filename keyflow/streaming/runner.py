"""Running a streaming query and keeping what its micro-batches write.

Everything a query remembers (record ids seen, totals, held records) is in
Spark's own state under the query's checkpoint. The sink only writes results::

    checkpoint/               Spark's offsets, commits and operator state
    <output>/<batch>-<id>/    rows that a micro-batch wrote to an output

A micro-batch may be repeated after a stop. Its folder counts once Spark has
marked it complete, and a complete one is never written again, so every row is
there once. An output is read in one of two ways: :meth:`StreamJob.rows` gives
all rows, :meth:`StreamJob.table` the latest row of each key, for queries that
write a key's new row whenever it changes.
"""

from __future__ import annotations

import copy
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators.tables import latest_by_key
from keyflow.schemas import RECORD_ID
from keyflow.session import state_root, table_path
from keyflow.sources.files import fs_path
from keyflow.sources.logs import read_log_stream


def job_folder(spark: SparkSession, job: str, inputs: list[str | DataFrame], state_dir: str | None = None) -> str:
    """State folder of a job over given inputs, under the shared state root."""
    if state_dir:
        return state_dir.rstrip("/")
    if not all(isinstance(x, str) for x in inputs):
        raise ValueError("a job over streaming DataFrames needs state_dir, as only a path tells which state is its own")
    tag = hashlib.sha1("|".join(sorted(inputs)).encode()).hexdigest()[:12]
    return f"{state_root(spark)}/keyflow/{job}/{tag}"


def _drain(rows: DataFrame) -> None:
    """Compute all rows of a micro-batch: Spark has to update its state also for
    one that was written before a stop."""
    rows.write.format("noop").mode("append").save()


class StreamJob:
    """A streaming query over one or more logs, and its outputs.

    ``tables_dir`` is a folder of logs, or a dict of log name and streaming
    DataFrame with the columns of a log (such as
    :func:`keyflow.sources.logs.read_kafka` gives). ``logs`` gives each log that
    the job reads a short tag.
    """

    def __init__(self, spark: SparkSession, name: str, tables_dir: str | dict, logs: dict[str, str],
                 state_dir: str | None = None, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.name = name
        given = isinstance(tables_dir, dict)
        self.sources = {tag: tables_dir[log] if given else table_path(tables_dir, log) for tag, log in logs.items()}
        self.folder = job_folder(spark, name, list(self.sources.values()), state_dir)
        self.max_files = max_files_per_trigger

    def part(self, name: str) -> StreamJob:
        """A query of its own over the same logs, which keeps its checkpoint and
        outputs below this job's folder."""
        part = copy.copy(self)
        part.name, part.folder = f"{self.name}_{name}", f"{self.folder}/{name}"
        return part

    def records(self, tag: str, once: bool = True) -> DataFrame:
        """The log ``tag`` as a stream. With ``once``, copies of a record are
        removed by its id, in whichever micro-batches they arrive."""
        source = self.sources[tag]
        if isinstance(source, str):
            source = read_log_stream(self.spark, source, max_files_per_trigger=self.max_files)
        return source.dropDuplicates(RECORD_ID) if once else source

    def run(self, stream: DataFrame, process: Callable[[DataFrame, int], None], mode: str = "append", trigger: dict | None = None):
        """Call ``process(rows, batch_id)`` for each micro-batch of ``stream``
        until all available input is read; with ``trigger`` (such as
        ``{"processingTime": "10 seconds"}``) return the running query."""
        writer = stream.writeStream.outputMode(mode).foreachBatch(process).option("checkpointLocation", f"{self.folder}/checkpoint")
        query = writer.trigger(**(trigger or {"availableNow": True})).start()
        if trigger is None:
            query.awaitTermination()
        return query

    @staticmethod
    def at_once(process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        """``process`` with several outputs, which share one computation of the rows."""

        def run(rows: DataFrame, batch_id: int) -> None:
            rows = rows.persist()
            try:
                process(rows, batch_id)
                _drain(rows)
            finally:
                rows.unpersist()

        return run

    def write(self, output: str, rows: DataFrame, batch_id: int) -> bool:
        """Write a micro-batch's rows to an output; false if they are there
        from an earlier attempt."""
        if self._complete(output, str(batch_id)):
            return False
        rows.withColumn("_batch", F.lit(batch_id).cast("long")).write.parquet(f"{self.folder}/{output}/{batch_id}-{uuid.uuid4().hex}")
        return True

    def append(self, output: str) -> Callable[[DataFrame, int], None]:
        """A ``process`` function that writes all rows to one output."""

        def run(rows: DataFrame, batch_id: int) -> None:
            if not self.write(output, rows, batch_id):
                _drain(rows)

        return run

    def _complete(self, output: str, batch: str = "*") -> dict[str, str]:
        """Complete folder of each micro-batch of an output."""
        fs, found = fs_path(self.spark, f"{self.folder}/{output}/{batch}-*/_SUCCESS")
        folders = [x.getPath().getParent() for x in fs.globStatus(found) or []]
        return {p.getName().split("-")[0]: p.toString() for p in folders}

    def _written(self, output: str, schema: T.StructType | None = None) -> DataFrame:
        folders = sorted(self._complete(output).values())
        if folders:
            return self.spark.read.parquet(*folders)
        return self.spark.createDataFrame([], T.StructType([*(schema or T.StructType()).fields, T.StructField("_batch", T.LongType())]))

    def rows(self, output: str = "rows", schema: T.StructType | None = None) -> DataFrame:
        """Every row written to an output; ``schema`` is that of an output to
        which nothing was written yet."""
        return self._written(output, schema).drop("_batch")

    def before(self, output: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """The rows that earlier micro-batches wrote to an output."""
        return self._written(output, schema).where(F.col("_batch") < batch_id).drop("_batch")

    def newest(self, output: str, schema: str) -> DataFrame:
        """The rows that the newest micro-batch wrote to an output."""
        folders = self._complete(output)
        last = max(folders, key=int, default=None)
        return self.spark.read.schema(schema).parquet(folders[last]) if last else self.spark.createDataFrame([], schema)

    def table(self, keys: list[str], output: str = "result", schema: T.StructType | None = None) -> DataFrame:
        """The latest row of each key."""
        written = self._written(output, schema)
        keyed = written.select(F.struct(*keys).alias("_key"), F.struct(*written.columns).alias("_row"), "_batch")
        return latest_by_key(keyed, "_key", ["_batch"], "_row").select("_row.*").drop("_batch")

    def maintain(self, changes: DataFrame, keys: list[str]) -> DataFrame:
        """Run an aggregating stream in update mode: each micro-batch writes the
        new row of every key that changed, and no other. Returns the table."""
        self.run(changes, self.append("result"), "update")
        return self.table(keys, schema=changes.schema)
