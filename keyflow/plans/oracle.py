"""SQL statements (DuckDB dialect) of the results of the queries that
plain SQL can express, over the raw tables registered as views under their
names. Tests compare the Spark jobs against it. Export copies are collapsed
with ``DISTINCT ON`` the record id."""

WORDS = """SELECT DISTINCT ON (topic, "partition", "offset") * FROM word_log"""

WORD_COUNT_BY_KEY = f"""
SELECT key, count(*) AS count
FROM ({WORDS}) WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key
"""

WORD_COUNT_BY_VALUE = f"""
SELECT value, count(*) AS count
FROM ({WORDS}) WHERE value IS NOT NULL
GROUP BY value
"""

WORD_LATEST = f"""
SELECT key, value FROM (
  SELECT key, value FROM ({WORDS}) WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
) WHERE value IS NOT NULL
"""

WORD_REDUCE_BY_KEY = f"""
SELECT key, string_agg(value, '-' ORDER BY "offset") AS value
FROM ({WORDS}) WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key
"""

WORD_COUNT_CHANGELOG = f"""
SELECT key, "partition", "offset",
       count(*) OVER (PARTITION BY key ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS running_count
FROM ({WORDS}) WHERE key IS NOT NULL AND value IS NOT NULL
"""

ALPHABET_LATEST = """
SELECT key, value AS description FROM (
  SELECT key, value FROM alphabet_log WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
) WHERE value IS NOT NULL
"""

ALPHABET_TABLE_JOIN = f"""
SELECT w.key, w.value AS word, a.description
FROM ({WORD_LATEST}) w JOIN ({ALPHABET_LATEST}) a ON w.key = a.key
"""

TOPIC_READ = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", ts
FROM order_log WHERE topic = 'orders'
"""

_TIMED_WORDS = f"""
SELECT *, max(t_ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS stream_ms,
       t_ms - t_ms % 5000 AS ws
FROM (SELECT *, epoch_us(ts) // 1000 AS t_ms FROM ({WORDS}) WHERE key IS NOT NULL AND value IS NOT NULL)
"""

WORD_LATE_RECORDS = f"""
SELECT "partition", "offset", key, ts, make_timestamp(ws * 1000) AS window_start,
       make_timestamp(stream_ms * 1000) AS stream_time
FROM ({_TIMED_WORDS}) WHERE ws + 5000 <= stream_ms
"""

WORD_WINDOW_TUMBLING = f"""
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       make_timestamp(ws * 1000) + INTERVAL 330 MINUTE AS window_start_local,
       make_timestamp((ws + 5000) * 1000) + INTERVAL 330 MINUTE AS window_end_local,
       count(*) AS count
FROM ({_TIMED_WORDS}) WHERE ws + 5000 > stream_ms
GROUP BY key, ws
HAVING ws + 5000 <= (SELECT max(epoch_us(ts) // 1000) FROM word_log WHERE key IS NOT NULL AND value IS NOT NULL)
"""

#: Query name -> SQL statement of its result.
ORACLE_SQL = {
    "word_count_by_key": WORD_COUNT_BY_KEY,
    "word_count_by_value": WORD_COUNT_BY_VALUE,
    "word_latest": WORD_LATEST,
    "word_reduce_by_key": WORD_REDUCE_BY_KEY,
    "word_count_changelog": WORD_COUNT_CHANGELOG,
    "alphabet_latest": ALPHABET_LATEST,
    "alphabet_table_join": ALPHABET_TABLE_JOIN,
    "topic_read": TOPIC_READ,
    "word_late_records": WORD_LATE_RECORDS,
    "word_window_tumbling": WORD_WINDOW_TUMBLING,
}
