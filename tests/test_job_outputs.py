"""Jobs that write tables: everything written is read back."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from util import collect, same_bag

from keyflow.plans import orders, words
from keyflow.sources.logs import read_log, read_log_stream, topic_read
from keyflow.sources.sinks import write_topic
from keyflow.streaming import jobs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize(
    ("run", "query"),
    [
        (orders.run_orders_revenue_routing, orders.orders_revenue_routing),
        (orders.run_store_totals, orders.orders_revenue_by_store),
        (orders.run_orders_window_revenue, orders.orders_window_revenue),
        (orders.run_orders_window_count, orders.orders_window_count),
    ],
)
def test_order_jobs_write_result_and_quarantine(spark, odd, tmp_path, run, query):
    counts = run(spark, odd, str(tmp_path / "out"))
    want = query(spark, odd)
    same_bag(collect(spark.read.parquet(str(tmp_path / "out/result")), want.columns), collect(want))
    good, bad = orders.read_ingested(spark, str(tmp_path / "out/orders"))
    same_bag(collect(bad), collect(orders.order_rejects(spark, odd)))
    assert counts == {t: good.where(good.order_type == t).count() for t in ("GENERAL", "RESTAURANT")}
    assert sum(counts.values())


def test_word_tables(spark, odd, tmp_path):
    words.run_word_tables(spark, odd, str(tmp_path / "out"))
    for name, query in [("counts", words.word_count_by_key), ("latest_upper", words.words_latest_upper)]:
        same_bag(collect(spark.read.parquet(str(tmp_path / "out" / name))), collect(query(spark, odd)))
    got, want = spark.read.parquet(str(tmp_path / "out/distinct_words")), words.word_distinct_aggregate(spark, odd)
    same_bag([(k, tuple(w), n) for k, w, n in collect(got)], [(k, tuple(w), n) for k, w, n in collect(want)])


def test_topic_written_and_read_back(spark, odd, tmp_path):
    log = read_log(spark, f"{odd}/greeting_log.parquet")
    write_topic(log, str(tmp_path / "log"))
    same_bag(collect(read_log(spark, str(tmp_path / "log"))), collect(log))


def test_streaming_job_over_a_given_stream(spark, odd, tmp_path):
    log = read_log_stream(spark, f"{odd}/word_log.parquet")
    got = jobs.word_count_stream(spark, {"word_log": log}, state_dir=str(tmp_path / "state"))
    same_bag(collect(got, ["key", "count"]), collect(words.word_count_by_key(spark, odd), ["key", "count"]))
    with pytest.raises(ValueError, match="state_dir"):
        jobs.word_count_stream(spark, {"word_log": log})


def test_latest_start_survives_a_restart(spark, odd, tmp_path):
    """Records appended while the stream was stopped are read after it."""
    rows = pq.read_table(f"{odd}/word_log.parquet").sort_by("offset")
    cuts = [0, rows.num_rows // 2, rows.num_rows * 3 // 4, rows.num_rows]
    folder = tmp_path / "log"
    folder.mkdir()

    def append(i):
        pq.write_table(rows.slice(cuts[i], cuts[i + 1] - cuts[i]), folder / f"part-{i}.parquet")

    def run():
        stream = topic_read(spark, str(folder), "words", "latest", streaming=True, positions=str(tmp_path / "positions"))
        out = stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
        out.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
        return {(r.partition, r.offset) for r in spark.read.schema(stream.schema).parquet(str(tmp_path / "out")).collect()}

    append(0)
    assert run() == set()
    append(1)
    append(2)
    ids = [*zip(rows["partition"].to_pylist(), rows["offset"].to_pylist(), strict=True)]
    assert run() == set(ids[cuts[1] :]) - set(ids[: cuts[1]])


def test_watermark_windows_hold_all_their_orders(spark, odd, tmp_path):
    """With one micro-batch and a long delay no order is late."""
    got = jobs.orders_window_count_watermark(spark, odd, state_dir=str(tmp_path / "state"), delay="6 hours")
    rows = collect(got, ["order_type", "location_id", "window_start", "order_count"])
    every = orders.with_event_time(orders.accepted_orders(spark, odd)).select("order_type", "location_id", "event_ms")
    counts = Counter((t, loc, (ms - ms % 15_000) * 1000) for t, loc, ms in collect(every))
    assert rows
    assert len(rows) == len({r[:3] for r in rows})
    assert all(counts[r[:3]] == r[3] for r in rows)
