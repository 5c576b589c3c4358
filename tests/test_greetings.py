import json

import brute
import strict_json
import pytest
from util import collect, same_bag

from keyflow.plans import greetings as G


def decoded(tables):
    out, bad = [], []
    for r in brute.distinct(brute.rows(tables, "greeting_log")):
        if r["value"] is None:
            continue
        d = strict_json.try_decode(strict_json.decode_greeting, r["value"])
        if d is None:
            bad.append(r)
        else:
            d.update(r)
            out.append(d)
    return out, bad


def iso(t):
    if t is None:
        return None
    s = t.strftime("%Y-%m-%dT%H:%M:%S")
    if t.microsecond:
        s += ("." + f"{t.microsecond:06d}").rstrip("0")
    return s


def enc(msg, t):
    return json.dumps({"message": msg, "timeStamp": iso(t)}, ensure_ascii=False, separators=(",", ":"))


def test_ingest_and_merge(spark, tables):
    good, _ = decoded(tables)
    want = [(r["topic"], r["partition"], r["offset"], r["key"], r["message"], r["time_stamp"]) for r in good]
    cols = ["topic", "partition", "offset", "key", "message", "time_stamp"]
    same_bag(collect(G.greeting_ingest(spark, tables), cols), want)
    same_bag(collect(G.greetings_merge(spark, tables), cols), want)


def test_budget_and_routes(spark, tables):
    good, bad = decoded(tables)
    got = collect(G.greeting_decode_budget(spark, tables))
    verdict = "FAIL" if len(bad) > 2 else "CONTINUE"
    assert sum(r[3] for r in got) == len(bad)
    assert {r[4] for r in got} == {verdict}
    def route(m):
        return "fatal" if m is None else ("transient" if m == "Transient Error" else "ok")
    same_bag(collect(G.greetings_error_route(spark, tables)), [(r["topic"], r["partition"], r["offset"], route(r["message"])) for r in good])


def test_upper_export_and_job(spark, tables):
    good, _ = decoded(tables)
    msgs = [r for r in good if r["message"] is not None]
    same_bag(collect(G.greetings_upper(spark, tables), ["topic", "partition", "offset", "message"]),
             [(r["topic"], r["partition"], r["offset"], r["message"].upper()) for r in msgs])
    same_bag(collect(G.greetings_upper_key_value(spark, tables), ["offset", "key", "message"]),
             [(r["offset"], None if r["key"] is None else r["key"].upper(), r["message"].upper()) for r in msgs])
    same_bag(collect(G.greeting_export(spark, tables), ["topic", "partition", "offset", "value"]),
             [(r["topic"], r["partition"], r["offset"], enc(r["message"], r["time_stamp"])) for r in good])
    ok = [r for r in msgs if r["message"] != "Transient Error"]
    job = [("greetings_uppercase", r["topic"], r["partition"], r["offset"], r["key"], enc(r["message"].upper(), r["time_stamp"])) for r in ok]
    job = [j for j in job if len(j[5].encode("utf-8")) <= 1_048_576]
    same_bag(collect(G.greetings_job(spark, tables)), job)


def test_length_filter_and_chars(spark, tables):
    good, _ = decoded(tables)
    msgs = [r for r in good if r["message"] is not None]
    same_bag(collect(G.greetings_length_filter(spark, tables)),
             [(r["topic"], r["partition"], r["offset"], r["message"]) for r in msgs if len(r["message"].encode("utf-16-be")) // 2 > 5])
    short = [r for r in msgs if len(r["message"]) < 300]
    keys = {(r["topic"], r["partition"], r["offset"]) for r in short}
    chars = [(r["topic"], r["partition"], r["offset"], i, c) for r in short for i, c in enumerate(r["message"] or [""])]
    chars += [(r["topic"], r["partition"], r["offset"], 0, "") for r in short if r["message"] == ""]
    got = [g for g in collect(G.greeting_chars(spark, tables), ["topic", "partition", "offset", "position", "ch"]) if g[:3] in keys]
    same_bag(got, chars)
    up = [(t, p, o, i, c.upper()) for t, p, o, i, c in chars]
    got = [g for g in collect(G.greeting_chars_upper(spark, tables), ["topic", "partition", "offset", "position", "ch"]) if g[:3] in keys]
    same_bag(got, up)


def test_job_fails_on_budget_or_fatal(spark, tables, tmp_path):
    _, bad = decoded(tables)
    if len(bad) <= 2:
        pytest.skip("needs more than two undecodable records")
    with pytest.raises(Exception, match="failed to decode"):
        G.run_greetings_job(spark, tables, str(tmp_path / "out"), budget=2, stop_on_fatal=False)
    assert not (tmp_path / "out" / "output").exists()
