"""A sales mart from the raw logs, and which items are bought together."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.joins import asof_lookup, size_checked_broadcast
from keyflow.plans import orders as O
from keyflow.plans.stores import run_store_history
from keyflow.session import state_root
from keyflow.sources.sinks import write_topic


def run_sales_mart(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the mart into the new folder ``out_dir`` and return its order lines.

    ``ingested`` holds the typed orders and the quarantine, ``stores`` each store
    with its periods, ``orders`` a row per order, ``lines`` a row per order line
    and ``items`` each item once. ``location_id`` and ``store_valid_from`` lead from
    a fact to the store as it was at the order's time; the latter is null where
    there was none. The order log is decoded once.
    """
    O.run_order_ingest(spark, tables_dir, f"{out_dir}/ingested")
    orders, _ = O.read_ingested(spark, f"{out_dir}/ingested")
    run_store_history(spark, tables_dir, f"{out_dir}/stores")
    stores = spark.read.parquet(f"{out_dir}/stores")

    periods = size_checked_broadcast(stores.select(F.col("location_id").alias("_ikey"), "valid_from", "valid_to"))
    dated = O.with_event_time(orders).drop("event_ms", "topic")
    facts = asof_lookup(dated, periods, "location_id", "event_time", how="left").withColumnRenamed("valid_from", "store_valid_from").drop("_ikey", "valid_to")
    write_topic(facts.drop("line_items"), f"{out_dir}/orders")
    check_store_references(spark.read.parquet(f"{out_dir}/orders"), stores)

    lines = facts.select("*", F.posexplode("line_items").alias("line", "l")).select(
        "partition", "offset", "line", "order_type", "location_id", "event_time", "store_valid_from",
        "l.item", F.col("l.count").alias("quantity"), "l.amount",
    )
    write_topic(lines, f"{out_dir}/lines")
    lines = spark.read.parquet(f"{out_dir}/lines")
    write_topic(lines.where("item is not null").select("item").distinct(), f"{out_dir}/items")
    return lines


def check_store_references(facts: DataFrame, stores: DataFrame) -> None:
    """Raise unless every fact that names a store's period leads to exactly one."""
    named = facts.where("store_valid_from is not null").select("location_id", F.col("store_valid_from").alias("valid_from")).distinct()
    single = stores.groupBy("location_id", "valid_from").count().where("count = 1")
    lost = named.join(single, ["location_id", "valid_from"], "left_anti").first()
    if lost:
        raise ValueError(f"no single store record for {lost.location_id} from {lost.valid_from}")


def sales_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines of a mart written to a folder of its own under the shared state
    folder."""
    return run_sales_mart(spark, tables_dir, f"{state_root(spark)}/keyflow/sales-mart-{uuid.uuid4().hex}")


def order_item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items bought in the same order, per order type, and how much more often than
    chance would have it (``lift``). An order counts an item once.

    One aggregate counts orders, items and pairs, combined before the shuffle. Its
    result is checkpointed, since it is joined with itself and the decoding before
    it costs most.
    """
    items = F.array_sort(F.array_distinct(F.array_compact("line_items.item")))
    baskets = O.accepted_orders(spark, tables_dir).select("order_type", items.alias("items")).where(F.size("items") > 0)
    none = F.lit(None).cast("string")
    firsts = baskets.select("order_type", "items", F.posexplode(F.concat(F.array(none), "items")).alias("at", "item_a"))
    # an order itself has no first item, an item alone no second
    seconds = F.when(F.col("at") > 0, F.slice("items", F.greatest("at", F.lit(1)), F.size("items"))).otherwise(F.array(none))
    seconds = F.transform(seconds, lambda item, i: F.when(i > 0, item))
    state_root(spark)
    counts = firsts.select("order_type", "item_a", F.explode(seconds).alias("item_b")).groupBy("order_type", "item_a", "item_b").count().checkpoint()

    def alone(name: str) -> DataFrame:
        rows = counts.where("item_a is not null and item_b is null")
        return rows.select(F.col("order_type").alias(f"{name}_type"), F.col("item_a").alias(f"{name}_item"), F.col("count").alias(name))

    pairs = counts.where("item_b is not null").withColumnRenamed("count", "orders_both")
    for item, name in (("item_a", "orders_a"), ("item_b", "orders_b")):
        same = F.col("order_type").eqNullSafe(F.col(f"{name}_type")) & (F.col(item) == F.col(f"{name}_item"))
        pairs = pairs.join(alone(name), same)
    totals = counts.where("item_a is null").select(F.col("order_type").alias("n_type"), F.col("count").alias("n"))
    pairs = pairs.join(totals, F.col("order_type").eqNullSafe(F.col("n_type")))
    lift = F.col("orders_both").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("order_type", "item_a", "item_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
