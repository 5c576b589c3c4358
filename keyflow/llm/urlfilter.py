"""Allow and block lists for URLs, held as a sorted array of digests.

The rules' 64-bit hashes lie sorted in one file, which every executor maps into
memory, so that its Python workers share one copy. Each URL asks for all rules
that could fit it (its host and parent domains, with each length that a rule's
path has) in one vectorised binary search; the rule's stored text then rules
out a collision.
"""

from __future__ import annotations

import os
import re
import struct
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyflow.llm.common import read_table

#: ``(verdict, host, path)`` of the rules for web pages.
PAGE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
_LOWER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path of a URL: the host between the first ``://`` and the next
    ``/``, ``?`` or ``#``, with A to Z in lower case, and the path from there to
    ``?`` or ``#``. Both are empty for null or without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def build_index(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """The index file's content.

    It holds the counts of rules and path lengths, the sorted digests, where
    each rule's text begins, the path lengths that occur, and the texts
    ``verdict host/path``. Of rules for the same host and path the last one
    holds.
    """
    texts = {host.translate(_LOWER) + path: verdict for verdict, host, path in rules}
    keys = sorted((xxhash.xxh64_intdigest(rule.encode()), rule) for rule in texts)
    lines = [f"{texts[rule]} {rule}".encode() for _, rule in keys]
    lengths = sorted({len(path) for _, _, path in rules})
    starts = np.cumsum([0, *map(len, lines)], dtype=np.uint64)
    head = struct.pack("<QQ", len(keys), len(lengths))
    return b"".join([head, np.array([k for k, _ in keys], "<u8").tobytes(), starts.tobytes(), np.array(lengths, "<u8").tobytes(), *lines])


class UrlIndex:
    """A memory-mapped index file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        rules, lengths = struct.unpack("<QQ", data[:16].tobytes())
        numbers = data[16 : 16 + 8 * (2 * rules + 1 + lengths)].view("<u8")
        self.digests, self.starts, self.lengths = np.split(numbers, [rules, 2 * rules + 1])
        self.texts = data[16 + 8 * len(numbers) :]

    def judge(self, pages: list[tuple[str, str]]) -> list[tuple[str, str] | None]:
        """``(verdict, rule)`` of the longest rule that fits each host and path."""
        asked, owner = [], []
        for i, (host, path) in enumerate(pages):
            labels = host.split(".")
            parents = [".".join(labels[j:]) for j in range(len(labels))]
            for n in self.lengths.tolist():
                if n <= len(path):
                    asked += [parent + path[:n] for parent in parents]
                    owner += [i] * len(parents)
        best: list[tuple[str, str] | None] = [None] * len(pages)
        keys = np.fromiter((xxhash.xxh64_intdigest(rule.encode("utf-8", "replace")) for rule in asked), np.uint64, len(asked))
        low, high = (np.searchsorted(self.digests, keys, side) for side in ("left", "right"))
        for k in np.flatnonzero(high > low):
            for at in range(low[k], high[k]):
                text = self.texts[int(self.starts[at]) : int(self.starts[at + 1])].tobytes().decode()
                verdict, _, rule = text.partition(" ")
                if rule == asked[k] and (best[owner[k]] is None or len(rule) > len(best[owner[k]][1])):
                    best[owner[k]] = (verdict, rule)
        return best


@lru_cache(maxsize=4)
def _open(name: str) -> UrlIndex:
    return UrlIndex(SparkFiles.get(name))


def judge_urls(df: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for the column ``url``.

    A rule ``(verdict, host, path)`` fits its host and all subdomains where the
    URL's path begins with the rule's; the longest one wins, and ``default``
    holds where none fits, as for a null URL. Columns of ``df`` with one of the
    four names are replaced. The list of rules is read by this process; the
    index is sent to every executor once.
    """
    df = df.drop("host", "path", "rule", "verdict")
    name = f"urls-{uuid.uuid4().hex}.idx"
    # Spark serves the file from here to the executors, and removes the folder when it stops
    path = os.path.join(tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), name)
    with open(path, "wb") as out:
        out.write(build_index(list(rules)))
    df.sparkSession.sparkContext.addFile(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _open(name)
        for batch in batches:
            pages = [split_url(url.as_py()) for url in batch.column("url")]
            found = index.judge(pages)
            more = {
                "host": [host for host, _ in pages],
                "path": [path for _, path in pages],
                "rule": [x and x[1] for x in found],
                "verdict": [x[0] if x else default for x in found],
            }
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x, pa.string()) for x in more.values())], [*batch.schema.names, *more])

    schema = T.StructType([*df.schema.fields, *(T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict"))])
    return df.mapInArrow(run, schema)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the page rules on every page's URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).drop("url")
