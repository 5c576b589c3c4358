"""Streaming jobs. Each one reads the logs of ``tables_dir`` until everything
available is processed, then returns its result. Running it again goes on from
its checkpoint under the shared state folder and reads only new records.

Instead of a folder, the jobs also take a dict of log name and streaming
DataFrame (from Kafka, for example); ``state_dir`` then has to be given.

* Totals, latest values and joins of tables are Spark's own streaming
  aggregates. Each micro-batch writes the rows of the keys that changed.
* Final windows, and lookups in a changing table, wait in streaming state until
  every log partition has passed them (see :mod:`keyflow.streaming.holding`).
  With ``end_of_input`` (the default) nothing more is waited for once the
  available input is read, so the result is that of the batch job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.jsoncodec import accepted, decode_greetings, decode_orders, rejected
from keyflow.functions.text import upper_full
from keyflow.functions.timefn import truncate_to_millis
from keyflow.operators import windows as W
from keyflow.operators.aggregates import count_by, distinct_values
from keyflow.operators.joins import asof_lookup
from keyflow.operators.quality import MAX_VALUE_BYTES, error_route, oversize
from keyflow.operators.tables import validity_intervals
from keyflow.plans import greetings as G
from keyflow.plans import orders as O
from keyflow.plans import words
from keyflow.plans.alphabet import JOIN_COLUMNS, JOIN_WINDOW_MS
from keyflow.plans.common import ALPHABET_LOG, GREETING_LOG, ORDER_LOG, STORE_LOG, WORD_LOG
from keyflow.plans.stores import latest_from_updates, store_intervals, store_snapshot_table, updates_from_log
from keyflow.schemas import AMOUNT, ORDER_TYPES, RECORD_ID, STORE_FIELDS, TOTAL
from keyflow.session import rocksdb_state, table_path
from keyflow.sources.logs import read_log_stream
from keyflow.streaming.holding import Clock, RunningWindows
from keyflow.streaming.runner import StreamJob, job_folder

#: Log order of a record among those of its key.
ORDER = "struct(offset, partition)"


# ---------------------------------------------------------------------------
# Words


def _keyed(records: DataFrame) -> DataFrame:
    return records.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def word_count_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Per-key word counts maintained as the word log streams in."""
    job = StreamJob(spark, "word_count", tables_dir, {"w": WORD_LOG}, state_dir, max_files_per_trigger)
    return job.maintain(count_by(_keyed(job.records("w")), ["key"]), ["key"])


def word_distinct_aggregate_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Sorted distinct words and record count per key, maintained."""
    job = StreamJob(spark, "word_distinct_aggregate", tables_dir, {"w": WORD_LOG}, state_dir, max_files_per_trigger)
    return job.maintain(distinct_values(_keyed(job.records("w"))), ["key"])


def words_latest_upper_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Latest word per key if longer than two characters, upper-cased,
    maintained with deletes."""
    job = StreamJob(spark, "words_latest_upper", tables_dir, {"w": WORD_LOG}, state_dir, max_files_per_trigger)
    # copies of a record do not change which one is the latest
    last = job.records("w", once=False).where("key is not null").groupBy("key").agg(F.max_by(F.struct("value"), F.expr(ORDER))["value"].alias("value"))
    return job.maintain(last, ["key"]).where(words.long_enough(F.col("value"))).select("key", upper_full("value").alias("value"))


# ---------------------------------------------------------------------------
# Tables and table joins


def _latest_if(condition: Column, *columns: str) -> Column:
    """The columns of the latest record that meets the condition."""
    return F.max_by(F.struct(*columns), F.when(condition, F.expr(ORDER)))


def store_latest_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Latest-store snapshot maintained as the store changelog streams in."""
    job = StreamJob(spark, "store_latest", tables_dir, {"s": STORE_LOG}, state_dir, max_files_per_trigger)
    updates = updates_from_log(job.records("s", once=False))
    last = updates.groupBy("location_id").agg(F.max_by(F.struct("op", *STORE_FIELDS, F.col("ts").alias("updated_at")), F.expr(ORDER)).alias("s"))
    return job.maintain(last.select("location_id", "s.*"), ["location_id"]).where("op = 'upsert'").drop("op")


def alphabet_table_join_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Join of the word and alphabet tables maintained as both changelogs
    stream in; a delete on either side retracts the row."""
    job = StreamJob(spark, "alphabet_table_join", tables_dir, {"w": WORD_LOG, "a": ALPHABET_LOG}, state_dir, max_files_per_trigger)
    both = job.records("w", once=False).withColumn("src", F.lit("w")).unionByName(job.records("a", once=False).withColumn("src", F.lit("a")))
    sides = {"word": F.col("src") == "w", "description": F.col("src") == "a"}
    joined = both.where("key is not null").groupBy("key").agg(*[_latest_if(side, "value")["value"].alias(name) for name, side in sides.items()])
    return job.maintain(joined, ["key"]).where("word is not null and description is not null")


def _table_time(history: DataFrame) -> Callable[[], int]:
    """Time in ms up to which a table's changes are known: the least that the
    partitions of its log have reached."""
    tops = history.groupBy("partition").agg(F.max(F.unix_millis("ts")).alias("t"))
    return lambda: tops.agg(F.coalesce(F.min("t"), F.lit(0))).first()[0]


def alphabet_lookup_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None,
                           end_of_input: bool = True) -> DataFrame:
    """Each word emitted once with the description its abbreviation had at the
    word's time. A word waits until the alphabet log has passed that time."""
    job = StreamJob(spark, "alphabet_lookup", tables_dir, {"w": WORD_LOG, "a": ALPHABET_LOG}, state_dir, max_files_per_trigger)
    history = job.part("table")
    history.run(history.records("a").where("key is not null"), history.append("rows"))
    table = history.rows(schema=history.records("a").schema)
    iv = validity_intervals(table).where(~F.col("is_delete")).select(F.col("key").alias("_ikey"), "valid_from", "valid_to", F.col("value").alias("description"))

    at = F.unix_millis("ts")
    waiting = _keyed(job.records("w")).select(*RECORD_ID, "key", "value", F.unix_micros("ts").alias("ts_us"), at.alias("t_ms"), (at + 1).alias("due_ms"))

    def look_up(rows: DataFrame, batch_id: int) -> None:
        found = asof_lookup(rows.withColumn("at", F.timestamp_micros("ts_us")), iv, "key", "at")
        job.write("rows", found.select("partition", "offset", "key", F.col("value").alias("word"), "description"), batch_id)

    Clock(job, _table_time(table), overdue=True).run(waiting, look_up, end_of_input)
    return job.rows()


def alphabet_window_outer_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None,
                                 end_of_input: bool = True) -> DataFrame:
    """Outer 5 s window join of the word and alphabet streams.

    No record is ever too late: the state holds both sides per key and 5 s of
    time, and a record that arrives later replaces the rows of its group. Each
    group also knows its neighbours' alphabet records and word times, so its own
    rows follow from it alone. Without ``end_of_input``, unmatched records whose
    window some log partition has not passed yet are held back.
    """
    job = StreamJob(spark, "alphabet_window_outer", tables_dir, {"w": WORD_LOG, "a": ALPHABET_LOG}, state_dir, max_files_per_trigger)
    ms = F.unix_millis(truncate_to_millis("ts"))
    own = F.floor(ms / JOIN_WINDOW_MS)
    both = job.records("w", once=False).withColumn("src", F.lit("w")).unionByName(job.records("a", once=False).withColumn("src", F.lit("a")))
    placed = _keyed(both).select("src", "key", F.explode(F.array(own - 1, own, own + 1)).alias("span"), own.alias("own"), ms.alias("ms"), "partition", "offset", "value")
    record = F.struct("own", "ms", "partition", "offset", "value")
    word, at_home = F.col("src") == "w", F.col("span") == F.col("own")
    groups = placed.groupBy("key", "span").agg(
        F.collect_set(F.when(word & at_home, record)).alias("words"),
        F.collect_set(F.when(word & ~at_home, F.col("ms"))).alias("near"),
        F.collect_set(F.when(~word, record)).alias("alphabet"),
    )
    table = job.maintain(groups, ["key", "span"])
    return _outer_rows(table, None if end_of_input else _reached(table)).select(*JOIN_COLUMNS)


def _reached(groups: DataFrame) -> Column:
    """The least time that all log partitions of both sides have reached."""
    sides = [groups.select(F.lit(side).alias("side"), F.explode(side).alias("r")) for side in ("words", "alphabet")]
    return sides[0].union(sides[1]).groupBy("side", "r.partition").agg(F.max("r.ms").alias("t")).select(F.min("t")).scalar()


def _outer_rows(groups: DataFrame, reached: Column | None) -> DataFrame:
    """Pairs and unmatched records of each group of the outer join."""

    def close(a: Column, b: Column) -> Column:
        return F.abs(a - b) <= JOIN_WINDOW_MS

    def row(w: Column | None, a: Column | None) -> Column:
        ms = F.greatest((a if w is None else w)["ms"], (w if a is None else a)["ms"])
        number, text = F.lit(None).cast("int"), F.lit(None).cast("string")
        return F.struct(
            (number if w is None else w["partition"]).alias("left_partition"), (number.cast("long") if w is None else w["offset"]).alias("left_offset"),
            (number if a is None else a["partition"]).alias("right_partition"), (number.cast("long") if a is None else a["offset"]).alias("right_offset"),
            (text if w is None else w["value"]).alias("word"), (text if a is None else a["value"]).alias("description"), ms.alias("ms"),
        )

    def of_word(w: Column) -> Column:
        partners = F.filter("alphabet", lambda a: close(a["ms"], w["ms"]))
        return F.when(F.size(partners) > 0, F.transform(partners, lambda a: row(w, a))).otherwise(F.array(row(w, None)))

    def alone(a: Column) -> Column:
        return (a["own"] == F.col("span")) & ~F.exists("words", lambda w: close(a["ms"], w["ms"])) & ~F.exists("near", lambda t: close(a["ms"], t))

    rows = F.concat(F.flatten(F.transform("words", of_word)), F.transform(F.filter("alphabet", alone), lambda a: row(None, a)))
    out = groups.select("key", F.inline(rows)).withColumn("ts", F.timestamp_millis("ms"))
    if reached is None:
        return out
    return out.where((F.col("left_offset").isNotNull() & F.col("right_offset").isNotNull()) | (F.col("ms") + JOIN_WINDOW_MS < reached))


# ---------------------------------------------------------------------------
# Orders


def order_ingest_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Typed orders and quarantined rejects appended as the log grows."""
    job = StreamJob(spark, "order_ingest", tables_dir, {"o": ORDER_LOG}, state_dir, max_files_per_trigger)

    def ingest(rows: DataFrame, batch_id: int) -> None:
        decoded = decode_orders(rows)
        job.write("rows", O.typed(decoded).select(*O.ORDER_COLUMNS), batch_id)
        job.write("quarantine", O.rejects(decoded), batch_id)

    job.run(job.records("o"), job.at_once(ingest))
    return job.rows()


def orders_store_totals_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """All-time order count and revenue per type and store, joined with the
    current store, maintained as both logs stream in: one state row per store
    holds its totals and its latest record."""
    job = StreamJob(spark, "orders_store_totals", tables_dir, {"o": ORDER_LOG, "s": STORE_LOG}, state_dir, max_files_per_trigger)
    orders = O.typed(decode_orders(job.records("o"))).select("partition", "offset", "location_id", "order_type", "final_amount")
    both = orders.unionByName(updates_from_log(job.records("s", once=False)).drop("ts"), allowMissingColumns=True)
    of_type = {t: F.col("order_type") == t for t in ORDER_TYPES}
    totals = [
        F.struct(F.lit(t).alias("order_type"), F.count_if(is_t).alias("order_count"), F.sum(F.when(is_t, F.col("final_amount"))).cast(TOTAL).alias("revenue"))
        for t, is_t in of_type.items()
    ]
    stores = both.where("location_id is not null").groupBy("location_id").agg(
        F.array(*totals).alias("totals"), _latest_if(F.col("op").isNotNull(), "op", *STORE_FIELDS).alias("store")
    )
    known = job.maintain(stores, ["location_id"]).where("store.op = 'upsert'").select("location_id", F.inline("totals"), "store.*")
    return known.where("order_count > 0").select("order_type", "location_id", "order_count", "revenue", *STORE_FIELDS)


def _store_history(job: StreamJob) -> DataFrame:
    """Run the store log's part of a job: all store records read so far."""
    history = job.part("stores")
    updates = updates_from_log(history.records("s"))
    history.run(updates, history.append("rows"))
    return history.rows(schema=updates.schema)


def _with_store(totals: DataFrame, stores: DataFrame) -> DataFrame:
    found = asof_lookup(totals, store_intervals(stores).where(~F.col("is_delete")), "location_id", "last_event_time")
    return found.withColumns({"window_start": F.timestamp_millis("window_start_ms"), "window_end": F.timestamp_millis(F.col("window_start_ms") + O.WINDOW_MS)})


def _timed_orders(job: StreamJob) -> DataFrame:
    """Accepted orders of a job's log with event time ``t_ms`` and amount in cents."""
    orders = O.with_event_time(O.typed(decode_orders(job.records("o"))))
    return orders.select(*RECORD_ID, "order_type", "location_id", (F.col("final_amount") * 100).cast("long").alias("cents"), F.col("event_ms").alias("t_ms"))


def orders_window_revenue_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Per-window order count and revenue with store details, with the exact
    no-grace rule; open windows included. Each micro-batch writes the windows
    that its orders change. Rejected orders go to the output ``quarantine``."""
    job = StreamJob(spark, "orders_window_revenue", tables_dir, {"o": ORDER_LOG, "s": STORE_LOG}, state_dir, max_files_per_trigger)
    stores = _store_history(job)
    keys = [("topic", "string"), ("partition", "int"), ("order_type", "string"), ("location_id", "string"), ("window_start_ms", "long")]
    schema = ", ".join(f"{name} {kind}" for name, kind in [*keys, ("order_count", "long"), ("cents", "long"), ("last_ms", "long")])
    totals = _timed_orders(job).groupBy("topic", "partition").transformWithStateInPandas(RunningWindows(O.WINDOW_MS), schema, "Update", "None")
    with rocksdb_state(spark):
        by_partition = job.maintain(totals, [name for name, _ in keys])
    windows = by_partition.groupBy("order_type", "location_id", "window_start_ms").agg(
        F.sum("order_count").alias("order_count"), (F.sum(F.col("cents").cast(TOTAL)) / 100).cast(TOTAL).alias("revenue"), F.timestamp_millis(F.max("last_ms")).alias("last_event_time")
    )
    return _with_store(windows.where("order_count > 0"), stores).select(
        "order_type", "location_id", "window_start", "window_end", "order_count", "revenue", *STORE_FIELDS
    )


def orders_window_count_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None,
                               end_of_input: bool = True) -> DataFrame:
    """Final per-window order counts with the store as of the window's last
    order, each closed window emitted once."""
    job = StreamJob(spark, "orders_window_count", tables_dir, {"o": ORDER_LOG, "s": STORE_LOG}, state_dir, max_files_per_trigger)
    stores = _store_history(job)
    orders = W.tumbling(_timed_orders(job), O.WINDOW_MS).withColumn("due_ms", F.col("window_end_ms"))

    def close(rows: DataFrame, batch_id: int) -> None:
        kept = W.drop_late(rows).where("location_id is not null").groupBy("order_type", "location_id", "window_start_ms")
        totals = kept.agg(F.count(F.lit(1)).alias("order_count"), F.timestamp_millis(F.max("t_ms")).alias("last_event_time"))
        job.write("rows", _with_store(totals, stores).select("order_type", "location_id", "window_start", "window_end", "order_count", *STORE_FIELDS), batch_id)

    Clock(job, _table_time(stores), shared=True).run(orders, close, end_of_input)
    return job.rows()


def orders_global_store_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Each order looked up once, as it streams in, in the latest store
    snapshot. The snapshot is read anew in every micro-batch, so a store's change
    or delete shows in the orders that follow it."""
    job = StreamJob(spark, "orders_global_store", tables_dir, {"o": ORDER_LOG}, state_dir, max_files_per_trigger)

    def look_up(rows: DataFrame, batch_id: int) -> None:
        found = O.typed(decode_orders(rows)).join(store_snapshot_table(spark, tables_dir), F.col("location_id") == F.col("_skey"))
        job.write("rows", found.select("partition", "offset", "location_id", "final_amount", *STORE_FIELDS), batch_id)

    job.run(job.records("o"), job.at_once(look_up))
    return job.rows()


def orders_inflight_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Orders and amount per order type that passed through a running stream.

    The orders pass on unchanged to the output ``orders``. They are counted while
    they are written, and each micro-batch appends its counts to the output
    ``counts``, where they can be read while the stream runs; the result adds
    them up.
    """
    job = StreamJob(spark, "orders_inflight", tables_dir, {"o": ORDER_LOG}, state_dir, max_files_per_trigger)
    metrics = {f"{kind}_{t}": (kind, F.col("order_type") == t) for t in ORDER_TYPES for kind in ("orders", "amount")}

    def measure(kind: str, is_t: Column) -> Column:
        return F.count_if(is_t) if kind == "orders" else F.coalesce(F.sum(F.when(is_t, F.col("final_amount"))).cast(TOTAL), F.lit(0).cast(TOTAL))

    def count(rows: DataFrame, batch_id: int) -> None:
        orders, seen = O.typed(decode_orders(rows)).select(*O.ORDER_COLUMNS), Observation(f"orders_in_flight_{batch_id}")
        passing = orders.observe(seen, *[measure(*m).alias(name) for name, m in metrics.items()])
        if not job.write("orders", passing, batch_id):  # written before a stop, perhaps without its counts
            passing.write.format("noop").mode("append").save()
        found = [(t, seen.get[f"orders_{t}"], seen.get[f"amount_{t}"]) for t in ORDER_TYPES]
        job.write("counts", spark.createDataFrame(found, "order_type string, orders long, amount decimal(28,2)").where("orders > 0"), batch_id)

    job.run(job.records("o"), job.at_once(count))
    return job.rows("counts").groupBy("order_type").agg(F.sum("orders").alias("orders"), F.sum("amount").cast(TOTAL).alias("amount"))


# ---------------------------------------------------------------------------
# Greetings


def greetings_stream(spark: SparkSession, tables_dir: str, budget: int | None = None, stop_on_fatal: bool = False,
                     state_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """The greetings job as a stream. The quarantine holds the decode failures of
    all micro-batches; with a finite ``budget`` the query stops in the one where
    their number exceeds it, also after restarts."""
    job = StreamJob(spark, "greetings", tables_dir, {"g": GREETING_LOG}, state_dir, max_files_per_trigger)

    def process(rows: DataFrame, batch_id: int) -> None:
        decoded = decode_greetings(rows)
        bad = rejected(decoded).select("topic", "partition", "offset", "key", "value", "reason")
        if budget is not None and job.before("quarantine", batch_id, bad.schema).union(bad).limit(budget + 1).count() > budget:
            raise RuntimeError(f"more than {budget} greeting records failed to decode")
        good = accepted(decoded).where(F.col("topic").isin(G.ENGLISH, G.SPANISH)).select(*G.GREETING_COLUMNS)
        routed = good.withColumn("route", error_route(F.col("message")))
        if stop_on_fatal and not routed.where("route = 'fatal'").isEmpty():
            raise RuntimeError("a greeting has no message")
        ok = G.upper_value(routed.where("route = 'ok'"))
        out = ok.select(F.lit(G.OUTPUT_TOPIC).alias("topic"), F.col("topic").alias("source_topic"), "partition", "offset", "key", "value")
        too_large = oversize(F.col("value"), MAX_VALUE_BYTES)
        job.write("rows", out.where(~too_large), batch_id)
        job.write("sink_rejects", out.where(too_large), batch_id)
        job.write("diverted", routed.where("route <> 'ok'"), batch_id)
        job.write("quarantine", bad, batch_id)

    job.run(job.records("g"), job.at_once(process))
    return job.rows()


# ---------------------------------------------------------------------------
# Word windows


def _word_windows(job: StreamJob, assign: Callable[[DataFrame], DataFrame], end_of_input: bool, count: Callable[[DataFrame], DataFrame] | None = None, round_ms: int = 1) -> DataFrame:
    """Final counts of the windows that ``assign`` puts the timed words in, one
    row per word and window, which falls due at ``window_end_ms``."""
    timed = _keyed(job.records("w")).select(*RECORD_ID, "key", F.unix_millis(truncate_to_millis("ts")).alias("t_ms"))
    clock = Clock(job, round_ms=round_ms)

    def close(rows: DataFrame, batch_id: int) -> None:
        if count:
            counts = count(rows).where(F.col("window_end_ms") < clock.until())
        else:
            counts = count_by(W.drop_late(rows), ["key", "window_start_ms", "window_end_ms"])
        job.write("rows", W.with_window_bounds(counts, words.LOCAL_ZONE).select("key", "window_start", "window_end", "window_start_local", "window_end_local", "count"), batch_id)

    clock.run(assign(timed).withColumn("due_ms", F.col("window_end_ms")), close, end_of_input)
    return job.rows()


def word_window_tumbling_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None,
                                end_of_input: bool = True) -> DataFrame:
    """Final 5 s tumbling word counts, each closed window emitted once."""
    job = StreamJob(spark, "word_window_tumbling", tables_dir, {"w": WORD_LOG}, state_dir, max_files_per_trigger)
    return _word_windows(job, lambda r: W.tumbling(r, words.WINDOW_MS), end_of_input)


def word_window_hopping_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None,
                               end_of_input: bool = True) -> DataFrame:
    """Final 5 s by 3 s hopping word counts, each closed window emitted once."""
    job = StreamJob(spark, "word_window_hopping", tables_dir, {"w": WORD_LOG}, state_dir, max_files_per_trigger)
    return _word_windows(job, lambda r: W.hopping(r, words.WINDOW_MS, words.HOP_MS), end_of_input)


def word_window_sliding_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger=None,
                               end_of_input: bool = True) -> DataFrame:
    """Final word counts over data-aligned sliding 5 s windows, each once.

    A word is held once per minute in which a window that concerns it may end,
    and that minute's windows are counted when the clock has passed it."""
    job = StreamJob(spark, "word_window_sliding", tables_dir, {"w": WORD_LOG}, state_dir, max_files_per_trigger)
    minute = 60_000

    def by_minute(timed: DataFrame) -> DataFrame:
        minutes = F.array_distinct(F.array(F.floor(F.col("t_ms") / minute), F.floor((F.col("t_ms") + words.WINDOW_MS + 1) / minute)))
        return timed.withColumn("minute", F.explode(minutes)).withColumn("window_end_ms", (F.col("minute") + 1) * minute)

    def count(rows: DataFrame) -> DataFrame:
        counts = W.sliding_counts(rows.withColumn("key", F.struct("key", "minute")), words.WINDOW_MS)
        return counts.where(F.floor(F.col("window_end_ms") / minute) == F.col("key.minute")).withColumn("key", F.col("key.key"))

    return _word_windows(job, by_minute, end_of_input, count, round_ms=minute)


# ---------------------------------------------------------------------------
# Built-in event-time state: watermarks


def orders_window_count_watermark(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                  delay: str = "0 seconds", max_files_per_trigger=None) -> DataFrame:
    """Windowed order counts on Spark's own event-time watermark.

    Unlike the exact rule, the watermark is one per query and advances only
    between micro-batches, so it may accept records the per-partition rule
    drops. Windows are emitted in append mode once the watermark passes
    their end; the result joins them with the latest store snapshot.
    """
    folder = job_folder(spark, "orders_window_count_watermark", [table_path(tables_dir, ORDER_LOG)], state_dir)
    raw = read_log_stream(spark, table_path(tables_dir, ORDER_LOG), max_files_per_trigger=max_files_per_trigger)
    typed_ = O.with_event_time(O.typed(decode_orders(raw))).where(F.col("location_id").isNotNull())
    counts = (
        typed_.withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
        .groupBy("order_type", "location_id", F.window("event_time", "15 seconds").alias("w"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .select("order_type", "location_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "order_count")
    )
    out = f"{folder}/emitted"
    q = (counts.writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    emitted = spark.read.schema(counts.schema).parquet(out)
    return emitted.join(store_snapshot_table(spark, tables_dir), F.col("location_id") == F.col("_skey")).drop("_skey")
