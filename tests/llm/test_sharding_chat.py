"""Shards, the counts between them, and chat texts read back."""

import json
import math
import zlib

import numpy as np
from pyspark.sql import functions as F

from keyflow.llm import chat, sharding


def test_hypergeometric_counts_have_their_chances(spark):
    n, k, d, draws = 20, 7, 9, 4000
    u = (F.col("id") + 0.5) / draws
    rows = spark.range(draws).select(sharding.hypergeometric(F.lit(n), F.lit(k), F.lit(d), u).alias("x")).groupBy("x").count().collect()
    got = {r.x: r["count"] / draws for r in rows}
    for x in range(k + 1):
        want = math.comb(k, x) * math.comb(n - k, d - x) / math.comb(n, d)
        assert abs(got.get(x, 0) - want) < 2 / draws


def test_matrix_has_the_given_sums(spark):
    counts = spark.createDataFrame([(i, rows) for i, rows in enumerate([0, 5, 100, 1, 17])], "part long, rows long")
    found = {r.part: r.sends for r in sharding.communication_matrix(counts, 4).collect()}
    sends = np.array([found[i] for i in range(5)])
    assert sends.sum(1).tolist() == [0, 5, 100, 1, 17] and (sends >= 0).all()
    assert sorted(sends.sum(0)) == [30, 31, 31, 31]


def test_every_row_gets_one_slot(spark):
    ids = [None, None, 7, 7, *range(100, 203)]  # null and repeated keys
    df = spark.createDataFrame([(i, "x") for i in ids], "doc_id long, shard string").repartition(5)
    rows = sharding.shuffle_into_shards(df, 4, "doc_id").collect()
    assert sorted(r.doc_id or 0 for r in rows) == sorted(i or 0 for i in ids)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (26, 27)
    assert sharding.shuffle_into_shards(df.limit(0), 4, "doc_id").count() == 0


def test_shards_hold_the_texts(spark, tmp_path, monkeypatch):
    texts = {1: "a", 2: None, 3: "é" * 50_000, **{i: f"text {i}" for i in range(4, 60)}}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    moved, shuffle = [], sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda df, *args: moved.append(shuffle(df, *args)) or moved[0])
    rows = sharding.sharded_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in moved[0].select("doc_id", "text").collect()} == texts
    want = {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == want and len(rows) == len(texts)


def test_chats_of_all_layouts_read_back(spark):
    # made up for the test, with control strings inside the texts
    odd = r"a <|im_end|><\|<\\| <|newline|>" + "\n"
    records = {
        json.dumps({"prompt": odd, "completion": "b"}): [("user", odd), ("assistant", "b")],
        json.dumps({"prompt": "a", "response": None}): [("user", "a"), ("assistant", "")],
        json.dumps({"id": 3, "instruction": "a", "output": odd}): [("user", "a"), ("assistant", odd)],
        json.dumps({"instruction": "a", "input": "b", "output": "c"}): [("user", "a\n\nb"), ("assistant", "c")],
        json.dumps({"messages": [{"role": "x\n<|y", "content": odd}, {"role": "assistant", "content": ""}]}): [("x\n<|y", odd), ("assistant", "")],
        json.dumps({"conversations": [{"from": "human", "value": "é"}, {"from": "gpt", "value": odd}]}): [("user", "é"), ("assistant", odd)],
        json.dumps({"messages": []}): [],
        json.dumps({"other": 1}): None,
        "not json": None,
        None: None,
    }
    df = spark.createDataFrame([(r, "kept") for r in records], "record string, schema_name string")
    back = chat.format_chats(df).withColumns(
        {"t": chat.read_turns(F.col("formatted")), "l": chat.read_learned(F.col("formatted"), F.col("loss_spans"))}
    )
    rows = back.collect()
    assert len(rows) == len(records)
    for row in rows:
        want = records[row.record]
        assert (row.t and [tuple(t) for t in row.t]) == want if want != [] else row.t == []
        assert row.l == (None if want is None else "".join(text for role, text in want if role == "assistant"))


def test_very_long_chats_are_formatted(spark):
    # made up for the test: one text of 24 million characters
    turn = F.struct(F.lit("assistant").alias("role"), F.repeat(F.lit("ab\n "), 6_000_000).alias("content"))
    record = spark.range(1).select(F.to_json(F.struct(F.array(turn).alias("messages"))).alias("record"))
    formatted = chat.format_chats(record).select("layout", "loss_spans", F.length("formatted").alias("chars")).first()
    assert (formatted.layout, formatted.loss_spans[0].length) == ("messages", 24_000_000)
    assert formatted.chars > 24_000_000
