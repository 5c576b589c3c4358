"""Brute-force Python definitions used as oracles by the tests.

They follow the written semantics record by record, with plain loops and the
standard json module, so they share no code with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.(\d{1,9}))?)?")
INT_TEXT = re.compile(r"[+-]?\d+")
NUM_TEXT = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class Reject(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Reject("duplicate key")
    return dict(pairs)


def parse_object(text):
    try:
        obj = json.loads(text, object_pairs_hook=_no_dups, parse_float=Decimal)
    except (ValueError, Reject):
        return None
    return obj if isinstance(obj, dict) else None


def _int(v):
    if v is None:
        return None
    if isinstance(v, bool):
        raise Reject
    if isinstance(v, int):
        if INT_MIN <= v <= INT_MAX:
            return v
        raise Reject
    if isinstance(v, str) and INT_TEXT.fullmatch(v):
        n = int(v)
        if INT_MIN <= n <= INT_MAX:
            return n
    raise Reject


def _amount(v):
    if v is None:
        return None
    if isinstance(v, bool):
        raise Reject
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, float):
        d = Decimal(repr(v))
    elif isinstance(v, str) and NUM_TEXT.fullmatch(v):
        try:
            d = Decimal(v)
        except InvalidOperation:
            raise Reject
    else:
        raise Reject
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** 16:
        raise Reject
    return q


def _str(v):
    if v is None or isinstance(v, str):
        return v
    raise Reject


def _iso(v):
    if v is None:
        return None
    if not isinstance(v, str):
        raise Reject
    m = ISO.fullmatch(v)
    if not m:
        raise Reject
    frac = (m.group(3) or "")[:6].ljust(6, "0")
    base = v[:19] if m.group(1) else v[:16] + ":00"
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        raise Reject
    return t.replace(microsecond=int(frac))


def decode_order(text):
    """Return the decoded order dict, or raise Reject."""
    obj = parse_object(text)
    if obj is None or set(obj) - {"orderId", "locationId", "finalAmount", "orderType", "orderLineItems", "orderedDateTime"}:
        raise Reject
    out = {"order_id": _int(obj.get("orderId")), "location_id": _str(obj.get("locationId"))}
    if obj.get("finalAmount") is None:
        raise Reject
    out["final_amount"] = _amount(obj["finalAmount"])
    if obj.get("orderType") not in ("GENERAL", "RESTAURANT"):
        raise Reject
    out["order_type"] = obj["orderType"]
    lines = obj.get("orderLineItems")
    if lines is not None:
        if not isinstance(lines, list):
            raise Reject
        items = []
        for e in lines:
            if not isinstance(e, dict) or set(e) - {"item", "count", "amount"}:
                raise Reject
            items.append((_str(e.get("item")), _int(e.get("count")), _amount(e.get("amount"))))
        lines = items
    out["line_items"] = lines
    out["ordered_at"] = _iso(obj.get("orderedDateTime"))
    return out


def decode_greeting(text):
    obj = parse_object(text)
    if obj is None or set(obj) - {"message", "timeStamp"}:
        raise Reject
    msg = _str(obj.get("message"))
    t = obj.get("timeStamp")
    if isinstance(t, list):
        if len(t) not in (6, 7) or not all(isinstance(x, int) and not isinstance(x, bool) for x in t):
            raise Reject
        nanos = t[6] if len(t) == 7 else 0
        if not (0 <= t[5] <= 59 and 0 <= nanos <= 999_999_999):
            raise Reject
        try:
            ts = dt.datetime(t[0], t[1], t[2], t[3], t[4], t[5], nanos // 1000)
        except (ValueError, OverflowError):
            raise Reject
    else:
        ts = _iso(t)
    return {"message": msg, "time_stamp": ts}


def decode_store(text):
    obj = parse_object(text)
    if obj is None or set(obj) - {"locationId", "address", "contactNum"}:
        raise Reject
    _str(obj.get("locationId"))
    addr = obj.get("address")
    if addr is None:
        addr = {}
    elif not isinstance(addr, dict) or set(addr) - {"addressLine1", "addressLine2", "city", "state", "zip"}:
        raise Reject
    return {
        "address_line1": _str(addr.get("addressLine1")),
        "address_line2": _str(addr.get("addressLine2")),
        "city": _str(addr.get("city")),
        "state": _str(addr.get("state")),
        "zip": _str(addr.get("zip")),
        "contact_num": _str(obj.get("contactNum")),
    }


def try_decode(fn, text):
    try:
        return fn(text)
    except Reject:
        return None
