import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
HERE = os.path.dirname(os.path.abspath(__file__))
if HERE not in sys.path:
    sys.path.insert(0, HERE)


@pytest.fixture(scope="session")
def spark():
    from keyflow.session import build_session

    s = build_session(
        "keyflow-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return root


@pytest.fixture(scope="session", params=["odd", "sf0.01"])
def tables(request, data_root):
    """A folder of tables: the odd copy (nulls, repeats) and a regular one."""
    path = os.path.join(data_root, request.param)
    if request.param == "odd" and not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root), "odd")
    return path


@pytest.fixture(scope="session")
def paired(data_root, tmp_path_factory):
    """The odd word and alphabet logs, with words added just inside and just
    outside the join window of each alphabet record (the given logs hold none)."""
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tmp_path_factory.mktemp("paired")
    alphabet, words = (pq.read_table(os.path.join(data_root, "odd", f"{log}.parquet")) for log in ("alphabet_log", "word_log"))
    gaps = [-5001, -5000, 0, 4999, 5000, 5001]  # ms
    near = [r for r in alphabet.to_pylist() if r["key"] is not None][::7]
    offset = max(words["offset"].to_pylist())
    added = [
        {"key": r["key"], "value": f"made up {i}", "topic": "words", "partition": 1, "offset": offset + 1 + i, "ts": r["ts"] + dt.timedelta(milliseconds=gaps[i % len(gaps)])}
        for i, r in enumerate(near)
    ]
    pq.write_table(alphabet, folder / "alphabet_log.parquet")
    pq.write_table(pa.concat_tables([words, pa.Table.from_pylist(added, words.schema)]), folder / "word_log.parquet")
    return str(folder)
