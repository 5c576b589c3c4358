from decimal import Decimal

import brute
from pyspark.sql import functions as F
from util import collect, same_bag

from keyflow.functions import jsoncodec
from keyflow.plans import orders, stores
from keyflow.schemas import ENVELOPE


def test_ingest_matches_strict_decoder(spark, tables):
    got = collect(orders.order_ingest(spark, tables), ["partition", "offset", "order_id", "location_id", "final_amount", "order_type", "line_items", "ordered_at"])
    got = [(p, o, i, l, a, t, None if li is None else tuple(tuple(x) for x in li), at) for p, o, i, l, a, t, li, at in got]
    want = [
        (r["partition"], r["offset"], r["order_id"], r["location_id"], r["final_amount"], r["order_type"],
         None if r["line_items"] is None else tuple(r["line_items"]), r["ordered_at"])
        for r in brute.orders(tables)
    ]
    same_bag(got, want)


def test_rejects_and_accepted_cover_every_value_once(spark, tables):
    good = collect(orders.order_ingest(spark, tables), ["partition", "offset"])
    bad = collect(orders.order_rejects(spark, tables), ["partition", "offset"])
    assert not set(good) & set(bad)
    values = {(r["partition"], r["offset"]) for r in brute.distinct(brute.rows(tables, "order_log")) if r["value"] is not None}
    assert set(good) | set(bad) == values
    assert len(good) + len(bad) == len(values)


def test_export_round_trips(spark, tables):
    from keyflow.functions.jsoncodec import accepted, decode_orders

    exp = orders.order_export(spark, tables).withColumn("topic", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("orders"))
    again = accepted(decode_orders(exp.withColumn("ts", __import__("pyspark.sql.functions", fromlist=["current_timestamp"]).current_timestamp())))
    cols = ["partition", "offset", "order_id", "location_id", "final_amount", "order_type", "ordered_at"]
    same_bag(collect(again, cols), collect(orders.order_ingest(spark, tables), cols))


def test_event_time(spark, tables):
    got = collect(orders.order_event_time(spark, tables), ["partition", "offset", "event_time", "event_ms"])
    want = [(r["partition"], r["offset"], r["event_ms"] * 1000, r["event_ms"]) for r in brute.orders(tables)]
    same_bag(got, want)


def test_window_revenue(spark, tables):
    got = collect(orders.orders_window_revenue(spark, tables, rows_per_block=50))
    want = [
        (ot, loc, s, e, n, rev, *st) for (ot, loc, s, e, n, rev, *st) in brute.orders_window(tables, final_only=False)
    ]
    same_bag(got, want)


def test_window_count(spark, tables):
    got = collect(orders.orders_window_count(spark, tables, rows_per_block=50))
    same_bag(got, brute.orders_window(tables, final_only=True))


def test_late_report(spark, tables):
    got = collect(orders.orders_late_report(spark, tables, rows_per_block=37), ["partition", "offset", "window_start", "stream_time"])
    want = []
    for o in brute.stream_times(brute.orders(tables), "event_ms"):
        start = o["event_ms"] - o["event_ms"] % 15000
        if start + 15000 <= o["stream_ms"]:
            want.append((o["partition"], o["offset"], start * 1000, o["stream_ms"] * 1000))
    same_bag(got, want)


def test_revenue_by_store_and_location(spark, tables):
    os_ = [o for o in brute.orders(tables) if o["location_id"] is not None]
    latest = {r[0]: r[1:7] for r in brute.store_latest(tables)}
    by_loc, by_type = {}, {}
    for o in os_:
        a = by_loc.setdefault(o["location_id"], [0, Decimal("0.00")])
        a[0] += 1
        a[1] += o["final_amount"]
        b = by_type.setdefault((o["order_type"], o["location_id"]), [0, Decimal("0.00")])
        b[0] += 1
        b[1] += o["final_amount"]
    same_bag(collect(orders.order_revenue_by_location(spark, tables)), [(k, n, r) for k, (n, r) in by_loc.items()])
    want = [(t, loc, n, r, *latest[loc]) for (t, loc), (n, r) in by_type.items() if loc in latest]
    same_bag(collect(orders.orders_revenue_by_store(spark, tables)), want)
    same_bag(collect(orders.orders_count_by_store(spark, tables)), [(t, l, n, *s) for t, l, n, r, *s in want])


def test_with_store_and_unknown(spark, tables):
    stores_ = brute.by_key(brute.store_records(tables))
    with_store, unknown = [], []
    for o in brute.orders(tables):
        if o["location_id"] is None:
            continue
        st = brute.state_at(stores_, o["location_id"], o["event_ms"] * 1000)
        if st is None:
            unknown.append((o["partition"], o["offset"], "unknown"))
        elif st["store"] is None:
            unknown.append((o["partition"], o["offset"], "deleted"))
        else:
            with_store.append((o["partition"], o["offset"], *brute.store_tuple(st["store"])))
    same_bag(collect(orders.orders_with_store(spark, tables), ["partition", "offset", *brute.STORE]), with_store)
    same_bag(collect(orders.orders_unknown_store(spark, tables), ["partition", "offset", "reason"]), unknown)


def test_global_store(spark, tables):
    latest = {r[0]: r[1:7] for r in brute.store_latest(tables)}
    want = [(o["partition"], o["offset"], *latest[o["location_id"]]) for o in brute.orders(tables) if o["location_id"] in latest]
    same_bag(collect(orders.orders_global_store(spark, tables), ["partition", "offset", *brute.STORE]), want)


def test_routing_and_split(spark, tables):
    want = [(r["partition"], r["offset"], r["order_type"].lower()) for r in brute.orders(tables)]
    same_bag(collect(orders.orders_split_by_type(spark, tables), ["partition", "offset", "branch"]), want)
    topics = {"GENERAL": "general_orders", "RESTAURANT": "restaurant_orders"}
    want = [(topics[r["order_type"]], r["partition"], r["offset"], r["location_id"]) for r in brute.orders(tables)]
    same_bag(collect(orders.orders_revenue_routing(spark, tables), ["topic", "partition", "offset", "key"]), want)


def test_store_latest_and_updates(spark, tables):
    same_bag(collect(stores.store_latest(spark, tables)), brute.store_latest(tables))
    want = [
        (r["partition"], r["offset"], r["key"], "delete" if r["store"] is None else "upsert")
        for r in brute.store_records(tables)
    ]
    same_bag(collect(stores.store_updates(spark, tables), ["partition", "offset", "location_id", "op"]), want)


def test_topic_read(spark, tables):
    got = orders.topic_read(spark, tables)
    assert got.count() == len(brute.distinct(brute.rows(tables, "order_log")))
    assert orders.topic_read(spark, tables, start="latest").count() == 0


def test_orders_in_the_producers_form_take_the_short_way(spark):
    """Values made up for the test. A space before a value changes nothing but its form."""
    order = '{"orderId":1,"locationId":"a","finalAmount":2.50,"orderType":"GENERAL","orderLineItems":[{"item":"tea","count":1,"amount":2.50}],"orderedDateTime":"2025-01-02T03:04:05.123456789"}'
    changes = [
        ('"a"', '"é\\"\\\\"'), ('"a"', "5"), ('"a"', "null"), ("2.50,", "2.505,"), ("2.50,", "null,"), ("2.50,", '"2.50",'), ("GENERAL", "general"),
        ('[{"item"', '[null,{"item"'), ('"tea"', "7"), ('"count":1', '"count":99999999999'), ("01-02T", "02-30T"), ("T03:04:05.123456789", ""), ("}]", ',"x":1}]'), ('9"}', '9","x":1}'), ('9"}', '9"} 1'),
    ]
    values = [order, *[order.replace(old, new, 1) for old, new in changes]]
    assert len(set(values)) == len(values)

    def decode(rows):
        log = spark.createDataFrame([(None, v, "orders", 0, i, None) for i, v in enumerate(rows)], ENVELOPE)
        return [tuple(r) for r in jsoncodec.decode_orders(log).drop("value").orderBy("offset").collect()]

    decoded = decode(values)
    assert decoded == decode([f" {v}" for v in values])
    assert {r[5] for r in decoded} > {None, "unknown field", "invalid orderLineItems"}

    forms = spark.createDataFrame([(order,), (f" {order}",)], "value string")
    short = jsoncodec._written_orders(F.lit(None))  # null where the value has to be read field by field
    assert [r[0] for r in forms.select(short.isNotNull()).collect()] == [True, False]
