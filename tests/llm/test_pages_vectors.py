"""Archives, URL rules and nearest vectors against plain definitions."""

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from keyflow.llm import topk, urlfilter, warc


def test_archives_round_trip(spark, tmp_path):
    same = "é" * 600
    pages = {1: same, 5: same, 3: same, 2: "short", 4: "short", 6: None, 7: "", 8: "x" * 3_000_000, -9: "\r\n\r\nWARC/1.1"}
    urls = {1: "http://a/\r\nWARC-Type: x", 2: None}
    df = spark.createDataFrame([(i, urls.get(i, "http://a/é"), h, 1) for i, h in pages.items()], "page_id long, url string, html string, digest int")
    folder = f"file://{tmp_path}/archives"
    archives = warc.write_archives(df.repartition(2), folder)
    rows = {r.page_id: r for r in warc.read_archives(archives, folder).collect()}
    assert rows.keys() == pages.keys()
    for i, html in pages.items():
        data = (html or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        refers = 5 if i in (1, 3) else None
        assert (rows[i].record_type, rows[i].refers_to) == ("revisit" if refers else "response", refers)
        assert rows[i].payload == (None if refers else data)
    assert warc.read_archives(warc.write_archives(df.limit(0), folder), folder).count() == 0


def test_dictionary_is_used_and_embedded(spark, tmp_path):
    df = spark.range(3000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://a/"), "id").alias("url"),
                                  F.concat(F.lit("<html><body class='page'>"), F.sha2(F.col("id").cast("string"), 256)).alias("html"))
    folder = f"file://{tmp_path}/archives"
    archives = warc.write_archives(df, folder)
    assert warc.read_archives(archives, folder).select("page_id").distinct().count() == 3000
    path = archives.first().path
    assert open(path, "rb").read(4) == b"\x5d\x2a\x4d\x18"


def test_url_rules(spark):
    rules = [*urlfilter.PAGE_RULES, ("block", "Example.org", "/en/12")]
    urls = [
        None, "", "no scheme", "http://", "http://ORG/", "http://org", "http://x.example.org/en/1?q", "https://example.org/en/123#f",
        "http://notexample.org/es/", "http://example.org/es/x", "http://a.com/de/", "http://a.com/fr/1", "x://com://com/de/", "http://É.com/de/",
    ]
    df = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    rows = urlfilter.judge_urls(df, rules).collect()
    assert len(rows) == len(urls)
    for r in rows:
        fits = [(len(h + p), h.lower() + p, v) for v, h, p in rules if (r.host == h.lower() or r.host.endswith("." + h.lower())) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow")), r
    assert urlfilter.split_url("http://User@A.b:80/C?d") == ("user@a.b:80", "/C")


def test_a_colliding_digest_is_no_match(tmp_path, monkeypatch):
    monkeypatch.setattr(urlfilter.xxhash, "xxh64_intdigest", lambda text: len(text))
    path = tmp_path / "index"
    path.write_bytes(urlfilter.build_index([("block", "abc", "/"), ("block", "xyz", "/")]))
    assert urlfilter.UrlIndex(str(path)).judge([("xyz", "/"), ("uvw", "/")]) == [("block", "xyz/"), None]


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 120)
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(0, 0.1, (500, 16)), 1)  # many ties
    vectors[50:150] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [None] * 16), (1200, [float("nan")] * 16), (1300, [float("inf")] * 16)]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").select("vec_id", topk.quantized(F.col("embedding")).alias("vector"))
    got = topk.top_products(df, df.where("vec_id % 50 = 0")).collect()
    whole = np.floor(vectors * 1024).astype(int)
    want = []
    for q in range(0, 500, 50):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(500), -score)).tolist() if i != q][:10]
        want += [(q, rank, i, int(score[i])) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == want
    assert topk.top_products(df.limit(0), df).count() == 0 and len(topk.top_products(df.limit(3), df.limit(3)).collect()) == 6


def test_far_cells_and_low_bounds_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 100)
    monkeypatch.setattr(topk, "QUERIES", 5)
    monkeypatch.setattr(topk, "SAMPLE", 200)
    pairs = spark.sparkContext.accumulator(0)
    evaluate = topk.best_products

    def counted(pivots, candidates, asked, k):
        pairs.add(len(candidates) * len(asked))
        return evaluate(pivots, candidates, asked, k)

    rng = np.random.default_rng(1)
    centres = rng.normal(0, 400, (20, 24))
    whole = np.round(centres[np.arange(2000) % 20] + rng.normal(0, 20, (2000, 24))).astype(int)
    rows = [(i, v.tolist()) for i, v in enumerate(whole)]
    rows[3] = (3, rows[3][1][:5])  # a shorter vector
    whole[3, 5:] = 0
    df = spark.createDataFrame([*rows, rows[9]], "vec_id long, vector array<long>")
    monkeypatch.setattr(topk, "best_products", counted)
    got = topk.top_products(df, df.where("vec_id % 33 = 0"), 4).collect()
    want = []
    for q in range(0, 2000, 33):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(2000), -score)).tolist() if i != q][:4]
        want += [(q, rank, i, int(score[i])) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == want
    assert 0 < pairs.value < 0.5 * 2000 * 61


def test_pivots_leave_few_candidates():
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(0, 128, (3000, 64)))
    pivots = topk.Pivots(np.arange(2000), x[:2000])
    frame = pd.DataFrame({"vec_id": np.arange(3000), "vector": list(x.astype(int)), "apart": list(pivots.distances(x)), "norm": (x * x).sum(1)})
    asked = frame[::100].assign(least=pivots.first_scores(np.arange(0, 3000, 100), x[::100], 10))
    found, evaluated = topk.best_products(pivots, frame, asked, 10)
    assert len(found) == 300 and evaluated < 0.4 * 3000 * 30
