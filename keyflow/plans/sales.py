"""Jobs over whole orders: the orders application with its ledger, late and
storeless windows, item sales, retries and replay of the quarantine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.jsoncodec import accepted, decode_orders
from keyflow.operators import windows as W
from keyflow.operators.joins import asof_lookup
from keyflow.operators.routing import split_branches
from keyflow.plans import orders as O
from keyflow.plans.common import ORDER_LOG, log
from keyflow.plans.stores import store_lookup_table
from keyflow.schemas import TOTAL
from keyflow.session import state_root
from keyflow.sources.logs import distinct_records
from keyflow.sources.sinks import write_topic

GROUP = ["order_type", "location_id", "window_start_ms"]


def run_orders_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run the orders application into the new folder ``out_dir``: ``orders``
    (typed orders and the quarantine), ``revenue`` and ``counts`` (windowed
    results, a table per order type). The log is decoded once, and the stream time
    of its orders is found once.

    Returns the ledger: records and amount per order type and outcome. Each
    record has one outcome: ``empty``, ``rejected``, ``no_location``, ``late``,
    ``no_store`` or ``counted``.
    """
    O.run_order_ingest(spark, tables_dir, f"{out_dir}/orders")
    orders, quarantine = O.read_ingested(spark, f"{out_dir}/orders")
    state_root(spark)
    pairs = O.windowed_pairs(orders.select(*O.WINDOW_COLUMNS, "ordered_at")).checkpoint()
    write_topic(O.orders_window_revenue(spark, tables_dir, pairs=pairs), f"{out_dir}/revenue", "order_type")
    write_topic(O.orders_window_count(spark, tables_dir, pairs=pairs), f"{out_dir}/counts", "order_type")

    late = F.col("window_end_ms") <= F.col("stream_ms")
    reason = F.when(F.col("location_id").isNull(), "no_location").when(late, "late").otherwise("kept")
    amount = F.sum("final_amount").cast(TOTAL)
    read = pairs.groupBy("order_type", reason.alias("outcome")).agg(F.count(F.lit(1)).alias("records"), amount.alias("amount"))
    revenue = spark.read.parquet(f"{out_dir}/revenue")
    counted = revenue.groupBy("order_type").agg(F.sum("order_count").alias("records"), F.sum("revenue").cast(TOTAL).alias("amount"))
    counted = counted.select("order_type", F.lit("counted").alias("outcome"), "records", "amount")
    less = counted.select("order_type", F.lit("kept").alias("outcome"), -F.col("records"), -F.col("amount"))
    no_store = read.where("outcome = 'kept'").union(less).groupBy("order_type").agg(F.sum("records").alias("records"), F.sum("amount").cast(TOTAL).alias("amount"))
    no_store = no_store.select("order_type", F.lit("no_store").alias("outcome"), "records", "amount")

    def without_order(df: DataFrame, outcome: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(None).cast("string"), F.lit(outcome), "records", F.lit(None).cast(TOTAL))

    empty = distinct_records(log(spark, tables_dir, ORDER_LOG).where("value is null"))
    ledger = read.where("outcome <> 'kept'").union(no_store).union(counted).union(without_order(empty, "empty")).union(without_order(quarantine, "rejected"))
    return ledger.where("records > 0")


def orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger of the orders application, run into a folder of its own under the
    shared state folder."""
    return run_orders_job(spark, tables_dir, f"{state_root(spark)}/keyflow/orders-job-{uuid.uuid4().hex}")


def orders_late_window_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed order windows whose store was unknown or deleted at their last
    order. The windowed jobs give no row for them."""
    groups = O.window_groups(O.windowed_pairs(O.decoded_once(spark, log(spark, tables_dir, ORDER_LOG))))
    closed = O.kept_windows(groups.where(W.closed_before(F.col("window_end_ms"), groups, "_stream_max")))
    found = asof_lookup(closed, store_lookup_table(spark, tables_dir, with_deletes=True), "location_id", "last_event_time", how="left")
    return found.where(F.col("_ikey").isNull() | F.col("is_delete")).select(
        "order_type", "location_id", F.timestamp_millis("window_start_ms").alias("window_start"), F.timestamp_millis("window_end_ms").alias("window_end"),
        "last_event_time", "order_count", "revenue", F.when(F.col("is_delete"), "deleted").otherwise("unknown").alias("reason"),
    )


def orders_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows that late orders missed: their totals as counted live beside the
    complete ones."""
    pairs = O.windowed_pairs(O.decoded_once(spark, log(spark, tables_dir, ORDER_LOG))).where("location_id is not null")
    kept = F.col("window_end_ms") > F.col("stream_ms")
    totals = split_branches(pairs, O.type_branches()).groupBy(*GROUP, "window_end_ms").agg(
        F.count_if(kept).alias("kept_count"), F.coalesce(F.sum(F.when(kept, F.col("final_amount"))), F.lit(0)).cast(TOTAL).alias("kept_revenue"),
        F.count(F.lit(1)).alias("full_count"), F.sum("final_amount").cast(TOTAL).alias("full_revenue"),
    )
    return totals.where("full_count > kept_count").select(
        "order_type", "location_id", F.timestamp_millis("window_start_ms").alias("window_start"), F.timestamp_millis("window_end_ms").alias("window_end"),
        "kept_count", "kept_revenue", "full_count", "full_revenue",
    )


def order_item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, quantity and amount per order type and item. An order that names
    an item on several lines counts once."""
    lines = O.accepted_orders(spark, tables_dir).select("order_type", F.col("line_items.item").alias("items"), F.posexplode("line_items").alias("at", "line"))
    first = F.array_position("items", F.col("line.item")) == F.col("at") + 1
    return lines.where("line.item is not null").groupBy("order_type", F.col("line.item").alias("item")).agg(
        F.count_if(first).alias("order_count"), F.coalesce(F.sum("line.count"), F.lit(0)).alias("quantity"),
        F.coalesce(F.sum("line.amount"), F.lit(0)).cast(TOTAL).alias("amount"),
    )


def order_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that were sent again: an earlier record of the log partition has the
    same key and value. Values meet by their hash."""
    sent = accepted(O.decoded(log(spark, tables_dir, ORDER_LOG))).where("key is not null").withColumn("same", F.sha2("value", 256))
    equal = Window.partitionBy("topic", "partition", "key", "same")
    again = sent.drop("value", "line_items").withColumn("first_offset", F.min("offset").over(equal)).where("offset > first_offset")
    return again.select("partition", "offset", "first_offset", "key", "order_type", "location_id", "final_amount")


def order_rejects_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined orders that decode if further fields are ignored and the order
    type may be in any case."""
    refused = O.decoded(log(spark, tables_dir, ORDER_LOG)).where("value is not null and reason is not null")
    raw = refused.select("key", "value", "topic", "partition", "offset", "ts")
    return O.typed(decode_orders(raw, relaxed=True)).select(*O.ORDER_COLUMNS)


def run_order_rejects_replay(spark: SparkSession, ingested: str, out_dir: str) -> None:
    """Decode the quarantine of :func:`keyflow.plans.orders.run_order_ingest` in
    ``ingested`` again, and write all its orders and what is left of the
    quarantine to the new folder ``out_dir``."""
    before = spark.read.parquet(ingested)
    again = decode_orders(before.where("outcome = 'rejected'").select("key", "value", "topic", "partition", "offset", "ts"), relaxed=True)
    again = again.withColumn("outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
    write_topic(before.where("outcome = 'accepted'").unionByName(again.select(before.columns)), out_dir, partition_by="outcome")
