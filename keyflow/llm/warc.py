"""Web archives compressed with a Zstandard dictionary of their own.

Each task writes one ``.warc.zst`` file: a skippable frame with the dictionary,
then every WARC record as a frame of its own, so that a single record can be
read without the rest. Records whose payload another record already holds are
written as revisits of that one.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.common import keep, read_table
from keyflow.session import state_root

#: Smallest payload that is replaced with a reference to an equal one.
REVISIT_BYTES = 1000
#: Records that the dictionary is built from, the bytes taken of each, and the
#: dictionary's size.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 16_384, 65_536

_SKIPPABLE = 0x184D2A5D
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MARKED = 0x6B65_7966_6C6F << 80 | 0x8 << 76 | 0b10 << 62


def record_id(key: int) -> str:
    """UUID URN (version 8) that holds a 64-bit key."""
    bits = key & (1 << 64) - 1
    return f"<urn:uuid:{uuid.UUID(int=_MARKED | bits >> 62 << 64 | bits & (1 << 62) - 1)}>"


def record_key(name: str | None) -> int | None:
    """The key in a record id; null for an id of another kind."""
    bits = uuid.UUID(name.strip("<>")).int if name else 0
    if bits >> 80 != _MARKED >> 80:
        return None
    key = (bits >> 64 & 3) << 62 | bits & (1 << 62) - 1
    return key - (1 << 64) if key >> 63 else key


def warc_record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP head only, which still tells the
    payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = record_id(key) if key is not None else f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {digest}')}>"
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name,
        "WARC-Date": date,
        # a line break would end the header
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
        "WARC-Profile": None if refers_to is None else _REVISIT,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[int | None, int, str, str, int | None, bytes | None]:
    """``(key, payload bytes, payload SHA-1, type, key referred to, payload)``.

    The payload of a revisit is null, its length and digest are those that the
    record states; a response's are taken from the payload itself."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    key = record_key(fields["WARC-Record-ID"])
    if fields["WARC-Type"] == "response":
        return key, len(payload), hashlib.sha1(payload).hexdigest(), "response", None, payload
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return key, size, digest, "revisit", record_key(fields["WARC-Refers-To"]), None


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def build_dictionary(pages: DataFrame, date: str) -> bytes:
    """Dictionary from at most ``SAMPLE_RECORDS`` records, those with the
    smallest hashes; empty if there are too few to build one."""
    # the ids are chosen first, so that no task sends texts that are not
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_RECORDS).distinct()
    rows = pages.join(F.broadcast(chosen), "page_id").select("page_id", "url", F.substring("payload", 1, SAMPLE_BYTES).alias("payload"), "digest")
    rows = sorted(rows.limit(SAMPLE_RECORDS).collect(), key=lambda r: (r.page_id, r.digest))
    samples = [warc_record(r.page_id, r.url, bytes(r.payload), r.digest, None, date) for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives into ``folder``.

    Returns ``(path, records, bytes)`` of the files; only those belong to the
    result, as a repeated task leaves its first file behind. A null text is an
    empty payload, a null URL gives a record without one. Of equal payloads of
    at least ``REVISIT_BYTES`` the row with the largest ``page_id`` holds the
    payload and the others refer to it.
    """
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = pages.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to", "digest").distinct()
    dictionary = build_dictionary(pages, date)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        task = TaskContext.get()
        path = f"{root}/{task.partitionId():06d}-{task.taskAttemptId()}.warc.zst"
        words = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress, records, out = zstandard.ZstdCompressor(dict_data=words).compress, 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    out = files.open_output_stream(path, compression=None)
                    out.write(struct.pack("<II", _SKIPPABLE, len(dictionary)) + dictionary)
                out.write(compress(warc_record(*row, date)))
                records += 1
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records], "bytes": [size]})

    rows = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")
    _open(folder)[0].create_dir(_open(folder)[1])
    return keep(rows.mapInArrow(write, "path string, records long, bytes long"))


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """A row for each record of the files in ``archives.path``, in ``folder``'s
    file system (see :func:`read_record`); without ``payloads``, that column is
    null."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _open(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                for record in _records(files.open_input_stream(path, compression=None)):
                    row = read_record(record)
                    rows.append(row if payloads else (*row[:-1], None))
                    held += len(record) if payloads else 200
                    if held > 8_000_000:
                        yield _batch(rows)
                        rows, held = [], 0
                yield _batch(rows)

    # files are as large as the tasks that wrote them: one for each task to read
    paths = archives.select("path").repartition(max(1, archives.count()), "path")
    return paths.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def _records(stream: pa.NativeFile) -> Iterator[bytes]:
    """The decompressed frames after the dictionary's."""
    with stream:
        _, size = struct.unpack("<II", stream.read(8))
        words = zstandard.ZstdCompressionDict(stream.read(size)) if size else None
        unzip = zstandard.ZstdDecompressor(dict_data=words)
        data = stream.read(1 << 16)
        while data:
            frame, parts = unzip.decompressobj(), []
            while data and not frame.eof:
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else stream.read(1 << 16)
            data = data or stream.read(1 << 16)
            yield b"".join(parts)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {
        "page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
        "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary(),
    }
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], list(kinds))


def archived_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page, then list the records that the archives hold.

    The files go to ``folder``, by default a new one in the shared checkpoint
    folder.
    """
    folder = folder or f"{state_root(spark)}/archives-{uuid.uuid4().hex}"
    archives = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(archives, folder, payloads=False).drop("payload")
