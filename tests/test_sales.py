"""Jobs over whole orders, against record-by-record definitions."""

import json
import os
from collections import defaultdict
from decimal import Decimal

import brute
import pytest
import strict_json
from pyspark.sql import functions as F
from util import collect, same_bag

from keyflow.operators.folds import reduce_values
from keyflow.plans import lateness, orders, sales, stores, words


@pytest.fixture(scope="module")
def ledger(tables):
    """Every accepted order with its window's start and outcome."""
    found = brute.stream_times(brute.orders(tables), "event_ms")
    history, last = brute.by_key(brute.store_records(tables)), defaultdict(lambda: -1)
    for o in found:
        o["start"] = o["event_ms"] - o["event_ms"] % 15000
        o["group"] = o["order_type"], o["location_id"], o["start"]
        o["outcome"] = "no_location" if o["location_id"] is None else "late" if o["start"] + 15000 <= o["stream_ms"] else "kept"
        if o["outcome"] == "kept":
            last[o["group"]] = max(last[o["group"]], o["event_ms"])
    for o in found:
        if o["outcome"] == "kept":
            o["last"] = last[o["group"]]
            o["store"] = brute.state_at(history, o["location_id"], o["last"] * 1000)
            o["outcome"] = "counted" if o["store"] and o["store"]["store"] else "no_store"
    return found


def test_orders_job_gives_each_record_one_outcome(spark, tables, ledger, tmp_path):
    want = defaultdict(lambda: [0, Decimal("0.00")])
    for o in ledger:
        want[o["order_type"], o["outcome"]][0] += 1
        want[o["order_type"], o["outcome"]][1] += o["final_amount"]
    records = brute.distinct(brute.rows(tables, "order_log"))
    empty = sum(r["value"] is None for r in records)
    rows = [(*k, *v) for k, v in want.items()] + [(None, "empty", empty, None), (None, "rejected", len(records) - empty - len(ledger), None)]
    same_bag(collect(sales.run_orders_job(spark, tables, str(tmp_path / "out"))), [r for r in rows if r[2]])
    counts = spark.read.parquet(str(tmp_path / "out/counts"))
    same_bag(collect(counts.select("order_type", "location_id", "window_start", "order_count")), [(r[0], r[1], r[2], r[4]) for r in brute.orders_window(tables, True)])


def test_windows_without_store_and_with_late_orders(spark, tables, ledger):
    top, groups = max(o["event_ms"] for o in ledger), defaultdict(list)
    for o in ledger:
        if o["location_id"] is not None:
            groups[o["group"]].append(o)
    storeless, late = [], []
    for (kind, location, start), found in groups.items():
        kept = [o for o in found if o["outcome"] != "late"]
        bounds = kind, location, start * 1000, (start + 15000) * 1000
        total = [sum((o["final_amount"] for o in part), Decimal("0.00")) for part in (kept, found)]
        if kept and kept[0]["outcome"] == "no_store" and start + 15000 <= top:
            storeless.append((*bounds, kept[0]["last"] * 1000, len(kept), total[0], "deleted" if kept[0]["store"] else "unknown"))
        if len(kept) < len(found):
            late.append((*bounds, len(kept), total[0], len(found), total[1]))
    assert storeless
    assert late
    same_bag(collect(sales.orders_late_window_store(spark, tables)), storeless)
    same_bag(collect(sales.orders_window_corrections(spark, tables)), late)


def test_items_and_retries(spark, tables):
    found, sums, sent, again = brute.orders(tables), {}, {}, []
    for o in found:
        for item in {i for i, _, _ in o["line_items"] or []} - {None}:
            lines = [x for x in o["line_items"] if x[0] == item]
            total = sums.setdefault((o["order_type"], item), [0, 0, Decimal("0.00")])
            total[0] += 1
            total[1] += sum(n or 0 for _, n, _ in lines)
            total[2] += sum((a or 0 for _, _, a in lines), Decimal("0.00"))
    for o in sorted(found, key=lambda o: o["offset"]):
        first = sent.setdefault((o["partition"], o["key"], o["value"]), o["offset"])
        if o["key"] is not None and first < o["offset"]:
            again.append((o["partition"], o["offset"], first, o["key"], o["order_type"], o["location_id"], o["final_amount"]))
    same_bag(collect(sales.order_item_sales(spark, tables)), [(*k, *v) for k, v in sums.items()])
    assert again
    same_bag(collect(sales.order_retries(spark, tables)), again)


def test_replay_of_rejected_orders(spark, tables, tmp_path):
    keys, want = {"orderId", "locationId", "finalAmount", "orderType", "orderLineItems", "orderedDateTime"}, []
    for p, offset, _, value, _ in collect(orders.order_rejects(spark, tables)):
        try:
            data = json.loads(value, parse_float=Decimal)
            data = {k: v for k, v in data.items() if k in keys}
        except (ValueError, AttributeError):
            continue
        if isinstance(data.get("orderType"), str) and data["orderType"].isascii():
            data["orderType"] = data["orderType"].upper()
        if strict_json.try_decode(strict_json.decode_order, json.dumps(data, default=float)):
            want.append((p, offset))
    assert want
    same_bag(collect(sales.order_rejects_replay(spark, tables), ["partition", "offset"]), want)
    orders.run_order_ingest(spark, tables, str(tmp_path / "first"))
    sales.run_order_rejects_replay(spark, str(tmp_path / "first"), str(tmp_path / "second"))
    (good, bad), (more, left) = (orders.read_ingested(spark, str(tmp_path / x)) for x in ("first", "second"))
    assert more.count() == good.count() + len(want)
    assert left.count() == bad.count() - len(want)


def test_store_history(spark, tables):
    want = []
    for key, found in brute.by_key(brute.store_records(tables)).items():
        found.sort(key=lambda r: (r["ts_us"], r["offset"]))
        for r, after in zip(found, [*found[1:], None]):
            if r["store"] and (after is None or after["ts_us"] > r["ts_us"]):
                want.append((key, r["ts_us"], after and after["ts_us"], *brute.store_tuple(r["store"])))
    same_bag(collect(stores.store_history(spark, tables)), want)


def test_topic_lateness(spark, tables):
    records = [dict(o, t=o["event_ms"]) for o in brute.orders(tables) if o["ordered_at"] is not None]
    for name in ("store_log", "greeting_log", "word_log", "alphabet_log"):
        records += [dict(r, t=r["ts_us"] // 1000) for r in brute.distinct(brute.rows(tables, name))]
    lags = defaultdict(list)
    for r in brute.stream_times(records, "t"):
        lags[r["topic"], r["partition"]].append(r["stream_ms"] - r["t"])
    want = [(*k, len(v), sum(x > 0 for x in v), max(v), sorted(v)[-(-99 * len(v) // 100) - 1]) for k, v in lags.items()]
    same_bag(collect(lateness.topic_lateness(spark, tables)), want)


def test_ordered_fold(spark, tables):
    want = []
    for key, found in brute.by_key(brute.words(tables)).items():
        values = [r["value"] for r in sorted(found, key=lambda r: r["offset"])]
        want.append((key, max(values, key=lambda v: len(v.encode("utf-16-le"))), sum(a != b for a, b in zip(values, values[1:]))))
    same_bag(collect(words.word_ordered_fold(spark, tables, rows_per_block=50)), want)
    joined = reduce_values(words.word_records(spark, tables), lambda a, b: F.concat(a, F.lit("-"), b), rows_per_block=50)
    same_bag(collect(joined), collect(words.word_reduce_by_key(spark, tables)))


def test_lateness_reads_decoded_orders(spark, data_root):
    found = lateness.topic_lateness(spark, os.path.join(data_root, "odd"))
    assert "parse" not in found._jdf.queryExecution().optimizedPlan().toString().lower()


def test_orders_job_finds_stream_time_once(spark, data_root, monkeypatch):
    found, windowed_pairs = [], orders.windowed_pairs
    monkeypatch.setattr(orders, "windowed_pairs", lambda *args, **kwargs: found.append(args) or windowed_pairs(*args, **kwargs))
    assert sales.orders_job(spark, os.path.join(data_root, "odd")).count()
    assert len(found) == 1
