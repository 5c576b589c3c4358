"""Brute-force results of the jobs, computed record by record in Python from
the raw tables, following the written definitions."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

import strict_json

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
IST = dt.timezone(dt.timedelta(hours=5, minutes=30))


def rows(tables, name):
    t = pq.read_table(os.path.join(tables, f"{name}.parquet"))
    out = t.to_pylist()
    for r in out:
        ts = r["ts"]
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=dt.timezone.utc)
        r["ts_us"] = (ts - EPOCH) // dt.timedelta(microseconds=1)
    return out


def distinct(rs):
    seen = {}
    for r in rs:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def ms(us):
    return us // 1000


# --------------------------------------------------------------------- orders


def orders(tables):
    out = []
    for r in distinct(rows(tables, "order_log")):
        if r["value"] is None:
            continue
        d = strict_json.try_decode(strict_json.decode_order, r["value"])
        if d is None:
            continue
        d.update(r)
        t = d["ordered_at"]
        if t is None:
            d["event_ms"] = 0
        else:
            d["event_ms"] = (t.replace(tzinfo=IST) - EPOCH) // dt.timedelta(milliseconds=1)
        out.append(d)
    return out


def stream_times(recs, time_key):
    """Running max of time_key per (topic, partition) in offset order."""
    by = defaultdict(list)
    for r in recs:
        by[(r["topic"], r["partition"])].append(r)
    for rs in by.values():
        rs.sort(key=lambda r: r["offset"])
        m = None
        for r in rs:
            m = r[time_key] if m is None else max(m, r[time_key])
            r["stream_ms"] = m
    return recs


def store_records(tables):
    out = []
    for r in rows(tables, "store_log"):
        if r["key"] is None:
            continue
        if r["value"] is None:
            r["store"] = None
        else:
            s = strict_json.try_decode(strict_json.decode_store, r["value"])
            if s is None:
                continue
            r["store"] = s
        out.append(r)
    return out


def state_at(records, key, t_us):
    """(found, value) of the changelog record with greatest (ts, offset) <= t."""
    best = None
    for r in records.get(key, []):
        if r["ts_us"] <= t_us and (best is None or (r["ts_us"], r["offset"]) > (best["ts_us"], best["offset"])):
            best = r
    return best


def by_key(records):
    d = defaultdict(list)
    for r in records:
        d[r["key"]].append(r)
    return d


def latest(records):
    out = {}
    for k, rs in by_key(records).items():
        last = max(rs, key=lambda r: (r["offset"], r["partition"]))
        out[k] = last
    return out


STORE = ["address_line1", "address_line2", "city", "state", "zip", "contact_num"]


def store_tuple(s):
    return tuple(s[f] for f in STORE)


def store_latest(tables):
    out = []
    for k, r in latest(store_records(tables)).items():
        if r["store"] is not None:
            out.append((k, *store_tuple(r["store"]), r["ts_us"]))
    return out


def orders_window(tables, final_only):
    os_ = stream_times(orders(tables), "event_ms")
    stores = by_key(store_records(tables))
    agg = {}
    for o in os_:
        start = o["event_ms"] - o["event_ms"] % 15000
        end = start + 15000
        if end <= o["stream_ms"] or o["location_id"] is None:
            continue
        k = (o["order_type"], o["location_id"], start)
        a = agg.setdefault(k, [0, Decimal("0.00"), -1])
        a[0] += 1
        a[1] += o["final_amount"]
        a[2] = max(a[2], o["event_ms"])
    max_t = max(o["event_ms"] for o in os_)
    out = []
    for (ot, loc, start), (n, rev, last) in agg.items():
        if final_only and start + 15000 > max_t:
            continue
        st = state_at(stores, loc, last * 1000)
        if st is None or st["store"] is None:
            continue
        row = (ot, loc, start * 1000, (start + 15000) * 1000, n)
        if not final_only:
            row = row + (rev,)
        out.append(row + store_tuple(st["store"]))
    return out


# --------------------------------------------------------------------- words


def words(tables):
    return [r for r in distinct(rows(tables, "word_log")) if r["key"] is not None and r["value"] is not None]


def word_windows(tables, size, advance):
    recs = words(tables)
    for r in recs:
        r["t_ms"] = ms(r["ts_us"])
    stream_times(recs, "t_ms")
    max_t = max(r["t_ms"] for r in recs)
    counts = defaultdict(int)
    late = []
    for r in recs:
        t = r["t_ms"]
        start = t - t % advance
        while start > t - size:
            if start >= 0:
                if start + size <= r["stream_ms"]:
                    late.append((r["partition"], r["offset"], r["key"], r["ts_us"], start * 1000, r["stream_ms"] * 1000))
                else:
                    counts[(r["key"], start)] += 1
            start -= advance
    final = [
        (k, s * 1000, (s + size) * 1000, n) for (k, s), n in counts.items() if s + size <= max_t
    ]
    return final, late


def alphabet_records(tables):
    return [r for r in rows(tables, "alphabet_log") if r["key"] is not None]
