"""Session settings the jobs are written for, and where they keep state."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: State partitions per core, at most.
STATE_PARTITIONS = 2
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Settings applied by :func:`build_session`. AQE re-plans joins and
#: aggregations at runtime (coalescing small shuffle partitions and splitting
#: skewed ones); the UI is off because jobs run unattended.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # streaming state (record ids seen) outgrows the heap on long logs
    STATE_STORE: ROCKSDB,
}


def build_session(app_name: str = "keyflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state in RocksDB, whatever the
    session's setting. Stateful processors run on no other store.

    Every state partition is a store of its own, which takes disk and time in each
    micro-batch even when it is empty. A new query therefore gets no more of them
    than keep all cores busy; later runs keep the number of the first.
    """
    most = STATE_PARTITIONS * spark.sparkContext.defaultParallelism
    inside = {STATE_STORE: ROCKSDB, SHUFFLE_PARTITIONS: str(min(int(spark.conf.get(SHUFFLE_PARTITIONS)), most))}
    before = {name: spark.conf.get(name, None) for name in inside}
    for name, value in inside.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and maintained tables.

    This is the cluster's ``spark.checkpoint.dir``, because streaming state
    has to live on storage every executor and a restarted driver can reach.
    Only a local-mode session without the setting gets a fresh folder of its
    own under the system temp folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; streaming jobs need a shared folder for state")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyflow-state-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def table_path(sf_dir: str, name: str) -> str:
    """Path of one parquet table in a folder of tables."""
    return os.path.join(sf_dir, f"{name}.parquet")
