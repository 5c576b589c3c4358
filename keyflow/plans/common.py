"""Loading the topic logs of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.session import table_path
from keyflow.sources.logs import read_log

ORDER_LOG = "order_log"
STORE_LOG = "store_log"
GREETING_LOG = "greeting_log"
WORD_LOG = "word_log"
ALPHABET_LOG = "alphabet_log"


def log(spark: SparkSession, tables_dir: str, name: str, topic: str | None = None) -> DataFrame:
    """Raw log ``name`` of ``tables_dir``."""
    return read_log(spark, table_path(tables_dir, name), topic)
