"""Streaming jobs replayed from segment files, one file per micro-batch,
with a stop and restart part-way; the final result must equal batch."""

import collections
import os
import subprocess
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from util import collect, same_bag

from keyflow.plans import alphabet, greetings, orders, stores, words
from keyflow.session import SHUFFLE_PARTITIONS, STATE_PARTITIONS, STATE_STORE, rocksdb_state
from keyflow.streaming import holding, jobs
from keyflow.streaming.holding import Holder, RunningWindows
from keyflow.streaming.runner import StreamJob

LOGS = ["order_log", "store_log", "word_log", "alphabet_log", "greeting_log"]
SEGMENTS = 3


@pytest.fixture(scope="module")
def segmented(data_root, tmp_path_factory):
    """The odd tables dealt at random over files per log, so that no file is in
    offset order; the first files go in now, the last later."""
    return cut(data_root, tmp_path_factory.mktemp("shuffled"), shuffled=True)


@pytest.fixture(scope="module")
def ordered(data_root, tmp_path_factory):
    """The same in offset order, but for log partition 0, which lags behind."""
    return cut(data_root, tmp_path_factory.mktemp("ordered"), shuffled=False)


def cut(data_root, root, shuffled):
    src = os.path.join(data_root, "odd")
    later = {}
    for log in LOGS:
        t = pq.read_table(os.path.join(src, f"{log}.parquet"))
        n = t.num_rows
        if shuffled:
            t = t.take(np.random.default_rng(1).permutation(n))
        else:
            late = pc.add(t["offset"], pc.multiply(pc.cast(pc.equal(t["partition"], 0), pa.int64()), pc.divide(pc.max(t["offset"]), 4)))
            t = t.take(pc.sort_indices(pa.table({"at": late, "id": t["partition"]}), [("at", "ascending"), ("id", "ascending")]))
        cuts = [n * i // SEGMENTS for i in range(SEGMENTS + 1)]
        folder = root / f"{log}.parquet"
        folder.mkdir()
        for i in range(SEGMENTS):
            part = t.slice(cuts[i], cuts[i + 1] - cuts[i])
            if i < SEGMENTS - 1:
                pq.write_table(part, folder / f"part-{i}.parquet")
            else:
                later[log] = (part, folder / f"part-{i}.parquet")
    return str(root), src, later


def orders_per_type(spark, tables):
    """Accepted orders and their amount per type."""
    return orders.order_ingest(spark, tables).groupBy("order_type").agg(F.count("*").alias("orders"), F.sum("final_amount").alias("amount"))


CASES = [
    ("word_count_stream", words.word_count_by_key),
    ("word_distinct_aggregate_stream", words.word_distinct_aggregate),
    ("words_latest_upper_stream", words.words_latest_upper),
    ("store_latest_stream", stores.store_latest),
    ("alphabet_table_join_stream", alphabet.alphabet_table_join),
    ("order_ingest_stream", orders.order_ingest),
    ("orders_store_totals_stream", orders.orders_revenue_by_store),
    ("orders_window_revenue_stream", orders.orders_window_revenue),
    ("greetings_stream", greetings.greetings_job),
    ("alphabet_window_outer_stream", alphabet.alphabet_window_outer),
    ("orders_inflight_counts", orders_per_type),
]


def test_replay_with_restart_equals_batch(spark, segmented, tmp_path):
    root, src, later = segmented
    states = {name: str(tmp_path / name) for name, _ in CASES}
    for name, _ in CASES:
        getattr(jobs, name)(spark, root, state_dir=states[name], max_files_per_trigger=1)
    for log, (part, path) in later.items():
        pq.write_table(part, path)
    for name, batch in CASES:
        got = getattr(jobs, name)(spark, root, state_dir=states[name], max_files_per_trigger=1)
        want = batch(spark, src)
        cols = want.columns
        got_rows = collect(got, cols)
        want_rows = collect(want, cols)
        if name in ("word_distinct_aggregate_stream",):
            got_rows = [(k, tuple(w), n) for k, w, n in got_rows]
            want_rows = [(k, tuple(w), n) for k, w, n in want_rows]
        if name == "order_ingest_stream":
            got_rows = [r[:8] + r[9:] for r in got_rows]
            want_rows = [r[:8] + r[9:] for r in want_rows]
        same_bag(got_rows, want_rows)


FINAL = [
    ("orders_window_count_stream", orders.orders_window_count),
    ("word_window_tumbling_stream", words.word_window_tumbling),
    ("word_window_hopping_stream", words.word_window_hopping),
    ("word_window_sliding_stream", words.word_window_sliding),
    ("alphabet_lookup_stream", alphabet.alphabet_lookup),
]


@pytest.mark.parametrize(("name", "batch"), FINAL)
def test_final_rows_are_emitted_once_and_equal_batch(spark, ordered, tmp_path, name, batch):
    root, src, later = ordered
    for _, path in later.values():
        path.unlink(missing_ok=True)
    early = getattr(jobs, name)(spark, root, state_dir=str(tmp_path), max_files_per_trigger=1, end_of_input=False)
    early = collect(early, sorted(early.columns))
    for part, path in later.values():
        pq.write_table(part, path)
    got = getattr(jobs, name)(spark, root, state_dir=str(tmp_path), max_files_per_trigger=1)
    want = batch(spark, src)
    rows = collect(got, sorted(want.columns))
    same_bag(rows, collect(want, sorted(want.columns)))
    assert early or name == "orders_window_count_stream"  # a store log partition lags by days
    assert set(early) <= set(rows)


def test_outer_window_join_replaces_unmatched_rows(spark, paired, tmp_path):
    """Words before, after and beside their partners, one log read faster."""
    log = pq.read_table(f"{paired}/word_log.parquet")
    folder = tmp_path / "word_log.parquet"
    folder.mkdir()
    pq.write_table(pq.read_table(f"{paired}/alphabet_log.parquet"), tmp_path / "alphabet_log.parquet")
    pq.write_table(log.slice(0, log.num_rows // 2), folder / "part-0.parquet")
    state = str(tmp_path / "state")
    early = jobs.alphabet_window_outer_stream(spark, str(tmp_path), state_dir=state, end_of_input=False)
    assert early.where("left_offset is null or right_offset is null").count()
    pq.write_table(log.slice(log.num_rows // 2), folder / "part-1.parquet")
    got = jobs.alphabet_window_outer_stream(spark, str(tmp_path), state_dir=state)
    same_bag(collect(got), collect(alphabet.alphabet_window_outer(spark, paired)))
    assert got.where("left_offset is not null and right_offset is not null").count() > 100


def test_a_new_key_writes_one_row(spark, data_root, tmp_path):
    log = pq.read_table(os.path.join(data_root, "odd", "word_log.parquet"))
    folder = tmp_path / "word_log.parquet"
    folder.mkdir()
    pq.write_table(log, folder / "part-0.parquet")
    new = {"key": "made up", "value": "word", "topic": "words", "partition": 0, "offset": 10**17, "ts": log["ts"][0].as_py()}
    for job, run in [("word_count", jobs.word_count_stream), ("words_latest_upper", jobs.words_latest_upper_stream)]:
        before = run(spark, str(tmp_path), state_dir=str(tmp_path / job)).count()
        pq.write_table(pa.Table.from_pylist([new], log.schema), folder / f"{job}.parquet")
        table = run(spark, str(tmp_path), state_dir=str(tmp_path / job))
        written = StreamJob(spark, job, str(tmp_path), {}, str(tmp_path / job)).newest("result", "key string")
        assert [r.key for r in written.collect()] == ["made up"]
        assert table.count() == before + 1
        (folder / f"{job}.parquet").unlink()


def test_store_changes_show_in_later_orders_only(spark, data_root, tmp_path):
    orders_log, stores_log = (pq.read_table(os.path.join(data_root, "odd", f"{log}.parquet")) for log in ("order_log", "store_log"))
    for log in ("order_log", "store_log"):
        (tmp_path / f"{log}.parquet").mkdir()
    half = orders_log.num_rows // 2
    pq.write_table(stores_log, tmp_path / "store_log.parquet/part-0.parquet")
    pq.write_table(orders_log.slice(0, half), tmp_path / "order_log.parquet/part-0.parquet")
    run = lambda: set(collect(jobs.orders_global_store_stream(spark, str(tmp_path), state_dir=str(tmp_path / "state"))))
    first = run()
    hot = collections.Counter(r[2] for r in first).most_common(1)[0][0]
    gone = {"key": hot, "value": None, "topic": "stores", "partition": 0, "offset": 10**17, "ts": stores_log["ts"][0].as_py()}
    pq.write_table(pa.Table.from_pylist([gone], stores_log.schema), tmp_path / "store_log.parquet/part-1.parquet")
    pq.write_table(orders_log.slice(half), tmp_path / "order_log.parquet/part-1.parquet")
    second = run()
    assert first < second
    assert hot not in {r[2] for r in second - first}
    assert {r for r in second if r[2] != hot} == {r for r in collect(orders.orders_global_store(spark, os.path.join(data_root, "odd"))) if r[2] != hot}


@pytest.fixture(scope="module")
def short_logs(data_root, tmp_path_factory):
    """The first records of each odd log."""
    root = tmp_path_factory.mktemp("short")
    for log in LOGS:
        pq.write_table(pq.read_table(os.path.join(data_root, "odd", f"{log}.parquet")).slice(0, 500), root / f"{log}.parquet")
    return str(root)


@pytest.mark.parametrize(("name", "batch"), [
    ("alphabet_lookup_stream", alphabet.alphabet_lookup),
    ("orders_window_count_stream", orders.orders_window_count),
    ("orders_window_revenue_stream", orders.orders_window_revenue),
    ("word_window_hopping_stream", words.word_window_hopping),
    ("word_window_sliding_stream", words.word_window_sliding),
    ("word_window_tumbling_stream", words.word_window_tumbling),
])
def test_stateful_stream_on_a_session_with_default_state_store(spark, short_logs, tmp_path, name, batch):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    got, want = getattr(jobs, name)(session, short_logs, state_dir=str(tmp_path)), batch(spark, short_logs)
    same_bag(collect(got, sorted(want.columns)), collect(want, sorted(want.columns)))
    assert session.conf.get(STATE_STORE).endswith("HDFSBackedStateStoreProvider")


def test_processors_load_where_the_library_is_missing(tmp_path):
    file = tmp_path / "processors"
    file.write_bytes(cloudpickle.dumps([Holder(True, False), RunningWindows(15_000)]))
    load = f"from pyspark import cloudpickle; print(len(cloudpickle.loads(open({str(file)!r}, 'rb').read())))"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", load], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.stdout.strip() == "2", done.stderr


def test_a_stateful_query_has_no_more_state_than_its_cores_need(spark):
    session = spark.newSession()
    most = STATE_PARTITIONS * spark.sparkContext.defaultParallelism
    for asked, given in [(most + 100, most), (1, 1)]:
        session.conf.set(SHUFFLE_PARTITIONS, asked)
        with rocksdb_state(session):
            assert int(session.conf.get(SHUFFLE_PARTITIONS)) == given
        assert int(session.conf.get(SHUFFLE_PARTITIONS)) == asked


@pytest.mark.parametrize(("name", "batch"), [
    ("alphabet_lookup_stream", alphabet.alphabet_lookup),
    ("word_window_hopping_stream", words.word_window_hopping),
    ("orders_window_revenue_stream", orders.orders_window_revenue),
])
def test_a_micro_batch_larger_than_what_is_taken_in_at_once(spark, short_logs, tmp_path, monkeypatch, name, batch):
    monkeypatch.setattr(holding, "ROWS_IN", 7)
    monkeypatch.setattr(holding, "ROWS_OUT", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    got, want = getattr(jobs, name)(session, short_logs, state_dir=str(tmp_path)), batch(spark, short_logs)
    same_bag(collect(got, sorted(want.columns)), collect(want, sorted(want.columns)))


def test_rows_are_taken_in_as_they_come():
    taken = []
    parts = (taken.append(i) or pd.DataFrame({"n": range(holding.ROWS_IN // 2)}) for i in range(6))
    assert len(next(holding.gathered(parts))) == holding.ROWS_IN
    assert len(taken) == 2


def test_stream_time_counts_from_the_first_record():
    times = holding.StreamTimes(None)
    for offset, ms in [(10, 9000), (20, 3000), (30, 9500)]:
        times.add(np.array([offset]), np.array([ms]))
    assert times.at(np.array([10, 20, 30]), np.array([9000, 3000, 9500])).tolist() == [9000, 9000, 9500]
