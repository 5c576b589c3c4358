"""The jobs against SQL statements of their results, run by DuckDB on the same tables."""

import datetime as dt
import os

import duckdb
import pytest
from util import collect, same_bag

from keyflow.plans import alphabet, orders, words
from keyflow.plans.oracle import ORACLE_SQL

JOBS = {
    "word_count_by_key": words.word_count_by_key,
    "word_count_by_value": words.word_count_by_value,
    "word_latest": words.word_latest,
    "word_reduce_by_key": words.word_reduce_by_key,
    "word_count_changelog": words.word_count_changelog,
    "alphabet_latest": alphabet.alphabet_latest,
    "alphabet_table_join": alphabet.alphabet_table_join,
    "topic_read": orders.topic_read,
    "word_late_records": words.word_late_records,
    "word_window_tumbling": words.word_window_tumbling,
}
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql_statement(spark, tables, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["word_log", "alphabet_log", "order_log"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t + '.parquet')}')")
    df = JOBS[name](spark, tables)
    want = [tuple(_norm(v) for v in r) for r in con.execute(ORACLE_SQL[name]).fetchall()]
    got = collect(df)
    # The SQL builds window bounds as naive UTC times; compare instants.
    got = [tuple(v for v in r) for r in got]
    if name in ("word_late_records", "word_window_tumbling"):
        want = [tuple(((v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)) if isinstance(v, dt.datetime) and i in _INSTANT_COLS[name] else v for i, v in enumerate(r)) for r in want]
    same_bag(got, want)


_INSTANT_COLS = {"word_late_records": {4, 5}, "word_window_tumbling": {1, 2}}
