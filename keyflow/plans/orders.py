"""Order jobs: strict ingest with a quarantine, export, event time,
re-keying and routing, store lookups, all-time and windowed count and
revenue per order type and store, and the late-order report.

Orders arrive keyed by order id; the jobs re-key them by store location.
Order event time is the order's local time at UTC+05:30 (epoch zero when it
is missing). Windowed jobs apply the exact no-grace rule per log partition
(see :mod:`keyflow.operators.windows`) and look up the store as it was at
the window's last kept order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.jsoncodec import accepted, decode_orders, encode_order, rejected
from keyflow.functions.timefn import ORDER_ZONE, local_to_instant, truncate_to_millis
from keyflow.operators import windows as W
from keyflow.operators.aggregates import revenue_by
from keyflow.operators.joins import asof_lookup
from keyflow.operators.logorder import ROWS_PER_BLOCK
from keyflow.operators.routing import observe_counts, split_branches
from keyflow.plans.common import ORDER_LOG, log
from keyflow.plans.stores import store_lookup_table, store_snapshot_table
from keyflow.schemas import ORDER, ORDER_TYPES, STORE_FIELDS
from keyflow.sources.logs import distinct_records
from keyflow.sources.sinks import print_lines, write_text, write_topic

#: Tumbling window of the windowed order jobs.
WINDOW_MS = 15_000
#: Output topic of each order type, in routing order.
REVENUE_TOPICS = [("general_orders", "GENERAL"), ("restaurant_orders", "RESTAURANT")]
ORDER_COLUMNS = [f.name for f in ORDER.fields]
#: What the windowed jobs need of an order.
WINDOW_COLUMNS = ["topic", "partition", "offset", "order_type", "location_id", "final_amount"]


def type_branches(names: list[str] | None = None) -> list[tuple[str, object]]:
    """Routing branches by order type, GENERAL first."""
    names = names or [t.lower() for t in ORDER_TYPES]
    return [(n, F.col("order_type") == F.lit(t)) for n, t in zip(names, ORDER_TYPES)]


# ---------------------------------------------------------------------------
# Decoding


def decoded(order_log: DataFrame) -> DataFrame:
    """Order records (export copies collapsed) with decoded fields and a
    reject ``reason``."""
    return decode_orders(distinct_records(order_log))


def typed(decoded_orders: DataFrame) -> DataFrame:
    """Accepted orders in the typed order schema, plus their ``topic``."""
    return accepted(decoded_orders).select("topic", *ORDER_COLUMNS)


def rejects(decoded_orders: DataFrame) -> DataFrame:
    """Quarantine rows: the raw record and why it failed."""
    return rejected(decoded_orders).select("partition", "offset", "key", "value", "reason")


def with_event_time(orders: DataFrame) -> DataFrame:
    """Add ``event_time`` (instant, ms precision) and ``event_ms``."""
    inst = F.coalesce(truncate_to_millis(local_to_instant("ordered_at", ORDER_ZONE)), F.timestamp_millis(F.lit(0)))
    return orders.withColumn("event_time", inst).withColumn("event_ms", F.unix_millis(inst))


def decoded_once(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Accepted orders, without line items, written once to the shared
    checkpoint folder.

    The windowed jobs read the orders in two branches (block totals and the
    running scan), which Catalyst prunes differently, so without a cut the
    costly decode would run twice. ``checkpoint`` writes to
    ``spark.checkpoint.dir`` (reliable storage) and survives lost executors.
    """
    from keyflow.session import state_root

    state_root(spark)
    return typed(decoded(raw)).select(*WINDOW_COLUMNS, "ordered_at").checkpoint(eager=True)


def accepted_orders(spark: SparkSession, tables_dir: str, orders: DataFrame | None = None) -> DataFrame:
    """``orders`` if they were decoded before, else those of the order log."""
    return typed(decoded(log(spark, tables_dir, ORDER_LOG))) if orders is None else orders


def order_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order table from strict decoding of the order log."""
    return accepted_orders(spark, tables_dir).select(*ORDER_COLUMNS)


def order_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order records that fail strict decoding, with a reason."""
    return rejects(decoded(log(spark, tables_dir, ORDER_LOG)))


def run_order_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Decode the log once and write typed orders and the quarantine in one
    pass, as ``outcome=accepted`` and ``outcome=rejected`` folders of
    ``out_dir``. Read both back with :func:`read_ingested`.

    Returns the number of accepted orders per order type."""
    staged = decoded(log(spark, tables_dir, ORDER_LOG)).where(F.col("value").isNotNull())
    staged = staged.withColumn("outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
    accepted_type = F.when(F.col("reason").isNull(), F.col("order_type"))
    staged, counts = observe_counts(staged, "orders_in_flight", accepted_type, ORDER_TYPES)
    write_topic(staged.select("topic", *ORDER_COLUMNS, "value", "reason", "outcome"), out_dir, partition_by="outcome")
    return counts.get


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(typed orders, quarantine) written by :func:`run_order_ingest`."""
    df = spark.read.parquet(out_dir)
    good = df.where(F.col("outcome") == "accepted").select("topic", *ORDER_COLUMNS)
    bad = df.where(F.col("outcome") == "rejected").select("partition", "offset", "key", "value", "reason")
    return good, bad


def _run_job(spark: SparkSession, tables_dir: str, out_dir: str, job: Callable[..., DataFrame], partition_by: str) -> dict[str, int]:
    """Write the typed orders and the quarantine to ``out_dir/orders``, then what
    ``job`` makes of the typed orders to ``out_dir/result``, so that the log is
    decoded once. Returns the number of accepted orders per order type."""
    counts = run_order_ingest(spark, tables_dir, f"{out_dir}/orders")
    orders, _ = read_ingested(spark, f"{out_dir}/orders")
    write_topic(job(spark, tables_dir, orders=orders), f"{out_dir}/result", partition_by)
    return counts


def order_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted orders encoded back into canonical order JSON."""
    o = accepted_orders(spark, tables_dir)
    return o.select("partition", "offset", "key", encoded_value(o).alias("value"))


def encoded_value(o: DataFrame):
    return encode_order(
        F.col("order_id"), F.col("location_id"), F.col("final_amount"), F.col("order_type"),
        F.col("line_items"), F.col("ordered_at"),
    )


def order_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of each accepted order."""
    return with_event_time(accepted_orders(spark, tables_dir)).select("partition", "offset", "event_time", "event_ms")


def orders_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted orders re-keyed by store location id."""
    return accepted_orders(spark, tables_dir).select(
        "partition", "offset", F.col("location_id").alias("key"), "order_id", "order_type", "final_amount"
    )


def orders_split_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted orders routed to the first matching branch by order type."""
    return split_branches(accepted_orders(spark, tables_dir), type_branches()).select(
        "partition", "offset", "branch", "order_type"
    )


def orders_revenue_routing(spark: SparkSession, tables_dir: str, orders: DataFrame | None = None) -> DataFrame:
    """Revenue records keyed by store, routed to one topic per order type."""
    routed = split_branches(accepted_orders(spark, tables_dir, orders), type_branches([t for t, _ in REVENUE_TOPICS]), "topic")
    return routed.select("topic", "partition", "offset", F.col("location_id").alias("key"), "location_id", "final_amount")


def run_orders_revenue_routing(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Write one result folder per revenue topic, and the quarantine (see
    :func:`_run_job`)."""
    return _run_job(spark, tables_dir, out_dir, orders_revenue_routing, "topic")


def order_print_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled text line per re-keyed order."""
    o = accepted_orders(spark, tables_dir)
    return o.select("partition", "offset", print_lines("orderKStream", F.col("location_id"), encoded_value(o)).alias("line"))


def run_order_print_lines(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    write_text(order_print_lines(spark, tables_dir), out_path)


def order_revenue_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time order count and revenue per location id, all types."""
    o = accepted_orders(spark, tables_dir).where(F.col("location_id").isNotNull())
    return revenue_by(o, ["location_id"])


# ---------------------------------------------------------------------------
# Store lookups


def _store_columns(df: DataFrame) -> list:
    return [F.col(c) for c in STORE_FIELDS]


def orders_with_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order joined to its store as it was at the order's event time."""
    o = with_event_time(accepted_orders(spark, tables_dir)).where(F.col("location_id").isNotNull())
    j = asof_lookup(o, store_lookup_table(spark, tables_dir), "location_id", "event_time")
    return j.select("partition", "offset", "location_id", "order_type", "final_amount", "event_time", *STORE_FIELDS)


def orders_unknown_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose store is unknown or deleted at the order's event time."""
    o = with_event_time(accepted_orders(spark, tables_dir)).where(F.col("location_id").isNotNull())
    j = asof_lookup(o, store_lookup_table(spark, tables_dir, with_deletes=True), "location_id", "event_time", how="left")
    j = j.where(F.col("_ikey").isNull() | F.col("is_delete"))
    return j.select(
        "partition", "offset", "location_id", "event_time",
        F.when(F.col("_ikey").isNull(), F.lit("unknown")).otherwise(F.lit("deleted")).alias("reason"),
    )


def orders_global_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order looked up in the latest store snapshot by location id."""
    o = accepted_orders(spark, tables_dir)
    j = o.join(store_snapshot_table(spark, tables_dir), F.col("location_id") == F.col("_skey"))
    return j.select("partition", "offset", "location_id", "final_amount", *STORE_FIELDS)


def _totals_by_store(spark: SparkSession, tables_dir: str, orders: DataFrame | None = None) -> DataFrame:
    o = accepted_orders(spark, tables_dir, orders).where(F.col("location_id").isNotNull())
    totals = revenue_by(o, ["order_type", "location_id"])
    return totals.join(store_snapshot_table(spark, tables_dir), F.col("location_id") == F.col("_skey")).drop("_skey")


def orders_revenue_by_store(spark: SparkSession, tables_dir: str, orders: DataFrame | None = None) -> DataFrame:
    """All-time order count and revenue per order type and store, with the
    store's current details."""
    return _totals_by_store(spark, tables_dir, orders).select(
        "order_type", "location_id", "order_count", "revenue", *STORE_FIELDS
    )


def orders_count_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time order count per order type and store, with the store."""
    return _totals_by_store(spark, tables_dir).select("order_type", "location_id", "order_count", *STORE_FIELDS)


def run_store_totals(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Write the all-time counts and revenue as one result table per order
    type, and the quarantine (see :func:`_run_job`)."""
    return _run_job(spark, tables_dir, out_dir, orders_revenue_by_store, "order_type")


# ---------------------------------------------------------------------------
# Windows


def windowed_pairs(orders: DataFrame, rows_per_block: int = ROWS_PER_BLOCK, layout: DataFrame | None = None) -> DataFrame:
    """(order, window) pairs with stream time: accepted orders with event
    time, the stream time of their log partition and their 15 s window.
    ``layout`` (the raw log) sizes the offset blocks of the scan."""
    o = with_event_time(orders)
    o = W.with_stream_time(o, time_ms="event_ms", out="stream_ms", rows_per_block=rows_per_block, layout=layout)
    return W.tumbling(o, WINDOW_MS, time_ms="event_ms")


def window_groups(pairs: DataFrame) -> DataFrame:
    """One aggregate pass over all pairs: per order type, location and
    window, the kept count, revenue and last kept event time, and the
    greatest stream time reached by any of its orders (late or not, null
    location included), from which the input's greatest event time follows."""
    kept = (F.col("window_end_ms") > F.col("stream_ms")) & F.col("location_id").isNotNull()
    routed = split_branches(pairs, type_branches()).withColumn("_kept", kept)
    return routed.groupBy("order_type", "location_id", "window_start_ms", "window_end_ms").agg(
        F.count_if("_kept").alias("order_count"),
        F.sum(F.when(F.col("_kept"), F.col("final_amount"))).cast("decimal(28,2)").alias("revenue"),
        F.max(F.when(F.col("_kept"), F.col("event_time"))).alias("last_event_time"),
        F.max("stream_ms").alias("_stream_max"),
    )


def kept_windows(groups: DataFrame) -> DataFrame:
    """The groups with a kept order, one row per type, store and window."""
    return groups.where((F.col("order_count") > 0) & F.col("location_id").isNotNull()).drop("_stream_max")


def with_store_at_last_order(spark: SparkSession, tables_dir: str, totals: DataFrame) -> DataFrame:
    j = asof_lookup(totals, store_lookup_table(spark, tables_dir), "location_id", "last_event_time")
    return j.withColumn("window_start", F.timestamp_millis("window_start_ms")).withColumn(
        "window_end", F.timestamp_millis("window_end_ms")
    )


def _order_groups(spark: SparkSession, tables_dir: str, rows_per_block: int, orders: DataFrame | None, pairs: DataFrame | None) -> DataFrame:
    """:func:`window_groups` of ``pairs`` if they were made before, else of
    ``orders``, else of the order log."""
    if pairs is None:
        raw = log(spark, tables_dir, ORDER_LOG)
        pairs = windowed_pairs(decoded_once(spark, raw) if orders is None else orders, rows_per_block, layout=raw)
    return window_groups(pairs)


def orders_window_revenue(
    spark: SparkSession, tables_dir: str, rows_per_block: int = ROWS_PER_BLOCK, orders: DataFrame | None = None, pairs: DataFrame | None = None
) -> DataFrame:
    """Running order count and revenue per order type, store and 15 s window
    (open windows included), with the store as of the window's last order."""
    totals = kept_windows(_order_groups(spark, tables_dir, rows_per_block, orders, pairs))
    return with_store_at_last_order(spark, tables_dir, totals).select(
        "order_type", "location_id", "window_start", "window_end", "order_count", "revenue", *STORE_FIELDS
    )


def orders_window_count(
    spark: SparkSession, tables_dir: str, rows_per_block: int = ROWS_PER_BLOCK, orders: DataFrame | None = None, pairs: DataFrame | None = None
) -> DataFrame:
    """Final order count per order type, store and closed 15 s window."""
    groups = _order_groups(spark, tables_dir, rows_per_block, orders, pairs)
    # The greatest event time of the input is the greatest stream time; it is
    # read from the same aggregate, so the scalar subquery reuses its shuffle.
    closed = groups.where(
        (F.col("order_count") > 0) & F.col("location_id").isNotNull()
        & W.closed_before(F.col("window_end_ms"), groups, "_stream_max")
    ).drop("_stream_max")
    return with_store_at_last_order(spark, tables_dir, closed).select(
        "order_type", "location_id", "window_start", "window_end", "order_count", *STORE_FIELDS
    )


def run_orders_window_revenue(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Write the windowed revenue as one result table per order type, and the
    quarantine (see :func:`_run_job`)."""
    return _run_job(spark, tables_dir, out_dir, orders_window_revenue, "order_type")


def run_orders_window_count(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Write the final windowed counts as one result table per order type, and
    the quarantine (see :func:`_run_job`)."""
    return _run_job(spark, tables_dir, out_dir, orders_window_count, "order_type")


def orders_late_report(spark: SparkSession, tables_dir: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Orders the no-grace rule leaves out of their window, with the stream
    time that made them late."""
    raw = log(spark, tables_dir, ORDER_LOG)
    late = W.only_late(windowed_pairs(decoded_once(spark, raw), rows_per_block, layout=raw))
    return late.select(
        "partition", "offset", "location_id", "order_type", "event_time",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("stream_ms").alias("stream_time"),
    )


def topic_read(spark: SparkSession, tables_dir: str, topic: str = "orders", start: str = "earliest") -> DataFrame:
    """Records of one topic of the order log from a start position."""
    from keyflow.plans.common import table_path
    from keyflow.sources.logs import topic_read as read

    return read(spark, table_path(tables_dir, ORDER_LOG), topic, start)
