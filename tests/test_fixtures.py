"""Small hand-built logs: golden JSON, producer scenarios and edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from util import collect

from keyflow.functions.jsoncodec import accepted, decode_orders, encode_order
from keyflow.operators import windows as W
from keyflow.operators.aggregates import distinct_values, reduce_in_log_order
from keyflow.operators.joins import asof_lookup, window_join
from keyflow.operators.logorder import running_in_log_order
from keyflow.operators.routing import split_branches
from keyflow.operators.tables import latest_by_key, table_filter, validity_intervals

T0 = 1670210700000  # 2022-12-05T08:55:00+05:30, a multiple of 3, 5 and 15 s
ENV = "key string, value string, topic string, partition int, offset bigint, ts timestamp"

# Example orders made up for the test, in the canonical form.
GOLDEN = [
    '{"orderId":71,"locationId":"store_0042","finalAmount":9.50,"orderType":"GENERAL","orderLineItems":[{"item":"Lamp","count":1,"amount":7.50},{"item":"Pencil","count":4,"amount":2.00}],"orderedDateTime":"2024-02-29T23:05:07"}',
    '{"orderId":72,"locationId":"store_0007","finalAmount":-3.25,"orderType":"RESTAURANT","orderLineItems":[{"item":"Soup","count":1,"amount":null}],"orderedDateTime":"2024-03-01T00:00:01"}',
]


def ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)


def log(spark, recs, topic="t"):
    rows = [(k, v, topic, 0, i, ts(t)) for i, (k, v, t) in enumerate(recs)]
    return spark.createDataFrame(rows, ENV)


def test_golden_order_json_round_trips(spark):
    df = log(spark, [("12345", g, T0) for g in GOLDEN])
    dec = accepted(decode_orders(df))
    out = dec.select(encode_order(*[F.col(c) for c in ["order_id", "location_id", "final_amount", "order_type", "line_items", "ordered_at"]]).alias("v"))
    assert sorted(r.v for r in out.collect()) == sorted(GOLDEN)


def test_strict_order_decoding_edge_cases(spark):
    # Made-up values for the test.
    vals = {
        "ok_string_amount": '{"orderId":"7","finalAmount":"1.005","orderType":"GENERAL"}',
        "unknown_field": '{"orderId":7,"finalAmount":1,"orderType":"GENERAL","x":1}',
        "null_amount": '{"orderId":7,"finalAmount":null,"orderType":"GENERAL"}',
        "lower_type": '{"orderId":7,"finalAmount":1,"orderType":"general"}',
        "float_id": '{"orderId":7.5,"finalAmount":1,"orderType":"GENERAL"}',
        "truncated": '{"orderId":7,"finalAmount":1,"orderT',
        "empty": "",
        "spaced_time": '{"orderId": 7, "finalAmount": 1, "orderType": "GENERAL", "orderedDateTime": "2025-03-03T07: 10: 26"}',
        "nine_digits": '{"orderId":7,"finalAmount":-2.5,"orderType":"RESTAURANT","orderLineItems":[],"orderedDateTime":"2025-03-03T07:10:26.123456789"}',
        "trailing": '{"orderId":7,"finalAmount":1,"orderType":"GENERAL"} x',
    }
    df = log(spark, [(k, v, T0) for k, v in vals.items()])
    got = {r.key: r for r in decode_orders(df).collect()}
    assert got["ok_string_amount"].reason is None and got["ok_string_amount"].final_amount == Decimal("1.01")
    assert got["nine_digits"].reason is None
    assert got["nine_digits"].ordered_at == dt.datetime(2025, 3, 3, 7, 10, 26, 123456)
    assert got["nine_digits"].line_items == []
    for k in ["unknown_field", "null_amount", "lower_type", "float_id", "truncated", "empty", "spaced_time", "trailing"]:
        assert got[k].reason is not None, k


def test_latest_delete_and_log_order(spark):
    df = log(spark, [("A", "x", 5000), ("A", None, 1000), ("B", "y", 9000), ("B", "z", 1000)])
    got = dict(collect(latest_by_key(df), ["key", "value"]))
    assert got == {"B": "z"}  # A deleted; B's later offset wins over its later ts


def test_table_filter_deletes(spark):
    df = log(spark, [("A", "Apple", 0), ("A", "Ax", 1)])
    snap = latest_by_key(table_filter(df, F.length("value") > 2))
    assert snap.count() == 0


def test_words_aggregates_fixture(spark):
    df = log(spark, [("A", "Apple", 0), ("B", "Bus", 1), ("A", "Alligator", 2), ("B", "Baby", 3), ("A", "Ambulance", 4)])
    red = dict(collect(reduce_in_log_order(df, rows_per_block=2)))
    assert red == {"A": "Apple-Alligator-Ambulance", "B": "Bus-Baby"}
    dv = {k: (list(w), n) for k, w, n in collect(distinct_values(df))}
    assert dv == {"A": (["Alligator", "Ambulance", "Apple"], 3), "B": (["Baby", "Bus"], 2)}


def test_split_first_match_wins(spark):
    df = log(spark, [("1", "aa", 0), ("2", "b", 0), ("3", "c", 0)])
    out = split_branches(df, [("x", F.col("value").startswith("a")), ("y", F.length("value") == 2)])
    assert collect(out, ["key", "branch"]) == [("1", "x")]


def test_asof_lookup_with_delete(spark):
    table = log(spark, [("K", "x", 1000), ("K", None, 3000), ("K", "y", 5000)])
    iv = validity_intervals(table).where(~F.col("is_delete")).select(F.col("key").alias("_ikey"), "valid_from", "valid_to", F.col("value").alias("v"))
    probes = spark.createDataFrame([("K", ts(t)) for t in [0, 2000, 4000, 5000]], "k string, t timestamp")
    got = sorted((int(r.t.timestamp() * 1000), r.v) for r in asof_lookup(probes, iv, "k", "t").collect())
    assert got == [(2000, "x"), (5000, "y")]


def test_window_join_boundaries(spark):
    left = spark.createDataFrame([("A", 0, 0)], "lk string, lid int, lms long")
    right = spark.createDataFrame([("A", 1, 5000), ("A", 2, 5001)], "rk string, rid int, rms long")
    inner = window_join(left, right, "lk", "rk", "lms", "rms", 5000)
    assert [r.rid for r in inner.collect()] == [1]
    outer = window_join(left, right, "lk", "rk", "lms", "rms", 5000, "outer", right_id=["rid"])
    assert sorted(((r.lid, r.rid) for r in outer.collect()), key=str) == [(0, 1), (None, 2)]


def test_tumbling_late_rule(spark):
    # 15 s windows; arrivals at 31, 46, 32, 33 s: only 31 s counts in [30, 45).
    df = log(spark, [("k", "v", t * 1000) for t in [31, 46, 32, 33]]).withColumn("t_ms", F.unix_millis("ts"))
    pairs = W.tumbling(W.with_stream_time(df, rows_per_block=1), 15000)
    kept = W.drop_late(pairs).groupBy("window_start_ms").count()
    assert dict(collect(kept)) == {30000: 1, 45000: 1}


def test_sliding_ticks(spark):
    df = spark.createDataFrame([("A", T0 + i * 1000) for i in range(10)], "key string, t_ms long").withColumn("stream_ms", F.col("t_ms"))
    got = sorted((s - T0, n) for _, s, e, n in collect(W.sliding_counts(df, 5000)))
    want = [((i - 5) * 1000, c) for i, c in enumerate([1, 2, 3, 4, 5, 6, 6, 6, 6, 6])]
    want += [(i * 1000 + 1, c) for i, c in enumerate([5, 5, 5, 5, 5, 4, 3, 2, 1])]
    assert got == sorted(want)


def test_sliding_window_closes_before_a_late_record(spark):
    # 10 s, then 7 s: the windows that end at 7 s and 9 s had closed, that from 7.001 s is not its own
    df = log(spark, [("A", "v", T0 + 10_000), ("A", "v", T0 + 7_000)]).withColumn("t_ms", F.unix_millis("ts"))
    got = sorted((e - T0, n) for _, _, e, n in collect(W.sliding_counts(W.with_stream_time(df), 5000)))
    assert got == [(10_000, 2), (12_001, 1)]


@pytest.mark.parametrize("after", [' {"x":1}', " junk}", "}", ',{"x":1}', '] {"x":1}', ",1]}"])
def test_text_after_the_object_is_rejected(spark, after):
    dec = decode_orders(log(spark, [("1", GOLDEN[0] + after, T0), ("2", f" {GOLDEN[0]} ", T0)]))
    assert dict(collect(dec, ["key", "reason"])) == {"1": "not a JSON object", "2": None}


def test_running_scan_matches_single_window(spark):
    from pyspark.sql import Window

    rows = [("k%d" % (i % 3), "v", "t", i % 2, i * 7 + 3, ts((i * 7919) % 10007)) for i in range(200)]
    df = spark.createDataFrame(rows, ENV).withColumn("t_ms", F.unix_millis("ts"))
    w = Window.partitionBy("topic", "partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    want = sorted(collect(df.withColumn("m", F.max("t_ms").over(w)), ["offset", "m"]))
    for block in [1, 7, 1000]:
        got = sorted(collect(running_in_log_order(df, "t_ms", "m", rows_per_block=block), ["offset", "m"]))
        assert got == want
