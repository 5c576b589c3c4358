from collections import defaultdict

import brute
from util import collect, same_bag

from keyflow.plans import alphabet, words


def utf16(s):
    return len(s.encode("utf-16-be")) // 2


def upper(s):
    return s.upper()


def table_recs(tables):
    return [r for r in brute.distinct(brute.rows(tables, "word_log")) if r["key"] is not None]


def test_latest_and_filters(spark, tables):
    recs = table_recs(tables)
    latest = {k: r["value"] for k, r in brute.latest(recs).items() if r["value"] is not None}
    same_bag(collect(words.word_latest(spark, tables)), list(latest.items()))
    same_bag(
        collect(words.words_latest_upper(spark, tables)),
        [(k, upper(v)) for k, v in latest.items() if utf16(v) > 2],
    )
    want = [(r["key"], r["partition"], r["offset"], r["value"] if r["value"] is not None and utf16(r["value"]) > 2 else None) for r in recs]
    same_bag(collect(words.words_table_filter(spark, tables)), want)
    want = [(r["key"], r["partition"], r["offset"], None if r["value"] is None else upper(r["value"])) for r in recs]
    same_bag(collect(words.words_table_upper(spark, tables)), want)


def test_keyed_aggregates(spark, tables):
    recs = brute.words(tables)
    groups = defaultdict(list)
    for r in recs:
        groups[r["key"]].append(r)
    counts = {k: len(v) for k, v in groups.items()}
    same_bag(collect(words.word_count_by_key(spark, tables)), list(counts.items()))
    reduced = {k: "-".join(r["value"] for r in sorted(v, key=lambda r: r["offset"])) for k, v in groups.items()}
    same_bag(collect(words.word_reduce_by_key(spark, tables, rows_per_block=40)), list(reduced.items()))
    distinct = [(k, tuple(sorted({r["value"] for r in v}, key=lambda s: s.encode("utf-8"))), len(v)) for k, v in groups.items()]
    got = [(k, tuple(w), n) for k, w, n in collect(words.word_distinct_aggregate(spark, tables))]
    same_bag(got, distinct)
    running = []
    for k, v in groups.items():
        for i, r in enumerate(sorted(v, key=lambda r: r["offset"]), 1):
            running.append((k, r["partition"], r["offset"], i))
    same_bag(collect(words.word_count_changelog(spark, tables, rows_per_block=33)), running)
    by_value = defaultdict(int)
    for r in brute.distinct(brute.rows(tables, "word_log")):
        if r["value"] is not None:
            by_value[r["value"]] += 1
    same_bag(collect(words.word_count_by_value(spark, tables)), list(by_value.items()))


def test_tumbling_and_late(spark, tables):
    final, late = brute.word_windows(tables, 5000, 5000)
    got = collect(words.word_window_tumbling(spark, tables, rows_per_block=64), ["key", "window_start", "window_end", "count"])
    same_bag(got, final)
    same_bag(collect(words.word_late_records(spark, tables, rows_per_block=64)), late)


def test_hopping(spark, tables):
    final, _ = brute.word_windows(tables, 5000, 3000)
    got = collect(words.word_window_hopping(spark, tables), ["key", "window_start", "window_end", "count"])
    same_bag(got, final)


def test_local_bounds(spark, tables):
    import datetime as dt

    rows = collect(words.word_window_tumbling(spark, tables))[:50]
    for _, start, end, start_local, end_local, _ in rows:
        assert start_local == dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=start, hours=5, minutes=30)
        assert end_local == dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=end, hours=5, minutes=30)


def _alpha_state(tables):
    return brute.by_key(brute.alphabet_records(tables))


def test_alphabet_tables(spark, tables):
    alpha = {k: r["value"] for k, r in brute.latest(brute.alphabet_records(tables)).items() if r["value"] is not None}
    same_bag(collect(alphabet.alphabet_latest(spark, tables)), list(alpha.items()))
    wl = {k: r["value"] for k, r in brute.latest(table_recs(tables)).items() if r["value"] is not None}
    same_bag(collect(alphabet.alphabet_table_join(spark, tables)), [(k, w, alpha[k]) for k, w in wl.items() if k in alpha])
    want = [(r["partition"], r["offset"], r["key"], r["value"], alpha[r["key"]]) for r in brute.words(tables) if r["key"] in alpha]
    same_bag(collect(alphabet.alphabet_global_lookup(spark, tables)), want)


def test_alphabet_asof(spark, tables):
    state = _alpha_state(tables)
    want = []
    for r in brute.words(tables):
        st = brute.state_at(state, r["key"], r["ts_us"])
        if st is not None and st["value"] is not None:
            want.append((r["partition"], r["offset"], r["key"], r["value"], st["value"]))
    same_bag(collect(alphabet.alphabet_lookup(spark, tables)), want)


def test_window_joins(spark, tables, paired):
    pairs = 0
    for folder in (tables, paired):
        inner, left_only, right_only = joined_within_window(folder)
        same_bag(collect(alphabet.alphabet_window_inner(spark, folder)), inner)
        same_bag(collect(alphabet.alphabet_window_left(spark, folder)), inner + left_only)
        same_bag(collect(alphabet.alphabet_window_outer(spark, folder)), inner + left_only + right_only)
        pairs += len(inner)
    assert pairs > 100


def joined_within_window(folder):
    left = brute.words(folder)
    right = [r for r in brute.alphabet_records(folder) if r["value"] is not None]
    rk = brute.by_key(right)
    inner, lmatched, rmatched = [], set(), set()
    for l in left:
        lt = l["ts_us"] // 1000
        for r in rk.get(l["key"], []):
            rt = r["ts_us"] // 1000
            if abs(lt - rt) <= 5000:
                inner.append((l["key"], l["partition"], l["offset"], r["partition"], r["offset"], l["value"], r["value"], max(lt, rt) * 1000))
                lmatched.add((l["partition"], l["offset"]))
                rmatched.add((r["partition"], r["offset"]))
    lonly = [(l["key"], l["partition"], l["offset"], None, None, l["value"], None, l["ts_us"] // 1000 * 1000) for l in left if (l["partition"], l["offset"]) not in lmatched]
    ronly = [(r["key"], None, None, r["partition"], r["offset"], None, r["value"], r["ts_us"] // 1000 * 1000) for r in right if (r["partition"], r["offset"]) not in rmatched]
    return inner, lonly, ronly


def test_sliding_windows(spark, tables):
    recs = [dict(r, t_ms=r["ts_us"] // 1000) for r in brute.words(tables)]
    last, want = max(r["t_ms"] for r in recs), []
    for key, group in brute.by_key(brute.stream_times(recs, "t_ms")).items():
        for end in {e for r in group for e in (r["t_ms"], r["t_ms"] + 5001)}:
            n = sum(end - 5000 <= r["t_ms"] <= end and end >= r["stream_ms"] for r in group)
            if n and end < last:
                want.append((key, (end - 5000) * 1000, end * 1000, n))
    same_bag(collect(words.word_window_sliding(spark, tables), ["key", "window_start", "window_end", "count"]), want)
