"""The sales mart and item pairs, against record-by-record definitions."""

from collections import Counter
from itertools import combinations

import brute
import pytest
from pyspark.sql import functions as F
from util import collect, same_bag

from keyflow.plans import mart, sales, stores


def test_sales_mart(spark, tables, tmp_path):
    history, want, items = brute.by_key(brute.store_records(tables)), [], set()
    found = brute.orders(tables)
    for o in found:
        store = o["location_id"] is not None and brute.state_at(history, o["location_id"], o["event_ms"] * 1000)
        since = store["ts_us"] if store and store["store"] else None
        for i, line in enumerate(o["line_items"] or []):
            want.append((o["partition"], o["offset"], i, o["order_type"], o["location_id"], o["event_ms"] * 1000, since, *line))
            items.add(line[0])
    out = str(tmp_path / "mart")
    lines = mart.run_sales_mart(spark, tables, out)
    same_bag(collect(lines), want)
    assert spark.read.parquet(f"{out}/orders").count() == len(found)
    same_bag(collect(spark.read.parquet(f"{out}/items")), [(item,) for item in items - {None}])
    same_bag(collect(spark.read.parquet(f"{out}/stores")), collect(stores.store_history(spark, tables)))
    sums = lines.where("item is not null").groupBy("order_type", "item").agg(*(F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ("quantity", "amount")))
    same_bag(collect(sums), collect(sales.order_item_sales(spark, tables).drop("order_count")))


def test_references_to_lost_stores_are_refused(spark, tables):
    history = stores.store_history(spark, tables)
    facts = history.select("location_id", F.col("valid_from").alias("store_valid_from"))
    mart.check_store_references(facts, history)
    for broken in (history.where(F.col("location_id") != history.first().location_id), history.union(history)):
        with pytest.raises(ValueError, match="no single store"):
            mart.check_store_references(facts, broken)


def test_item_pairs(spark, tables):
    orders, alone, both = Counter(), Counter(), Counter()
    for o in brute.orders(tables):
        basket = sorted({item for item, _, _ in o["line_items"] or []} - {None})
        orders[o["order_type"]] += bool(basket)
        alone.update((o["order_type"], item) for item in basket)
        both.update((o["order_type"], *pair) for pair in combinations(basket, 2))
    want = [(t, a, b, n, alone[t, a], alone[t, b], n * orders[t] / (alone[t, a] * alone[t, b])) for (t, a, b), n in both.items()]
    assert want
    same_bag(collect(mart.order_item_pairs(spark, tables)), want)
