"""Pack tokenized documents into as few fixed-length sequences as possible.

Groups of pieces are packed on their own by best-fit decreasing. Dual-feasible
functions give a lower bound on the sequences that a group needs, which
certifies its packing or shows a gap. Groups with a gap give back the pieces of
all sequences with room left, certified ones only those of the emptiest
sequence; what is given back is dealt out anew over fewer groups and packed
again.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.common import keep, read_table, texts

#: Tokens per sequence, and the token that ends each document.
CAPACITY, END = 1024, 2
#: Pieces that one group packs, on average.
GROUP = 20_000
#: Times that pieces are dealt out anew before the last packing stands.
ROUNDS = 5

#: How the vocabulary's byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The one special token of the vocabulary; its id follows the last rank.
_SPECIAL = "<|endoftext|>"


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of base64 tokens and ranks. ``encode_ordinary``
    reads the special token's string as plain text, ``encode`` as that token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_SPECIAL: len(ranks)})


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` of every document's pieces.

    A document is its text's tokens (null: none) and the token ``end``; a special
    token's string in a text gives that token. Only a
    longer one than ``capacity`` is cut; its first piece takes what is left
    over. ``tokenizer`` is a path that every executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(load_tokenizer(tokenizer).encode, allowed_special="all")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
                ids = array("I", encode(text))
                ids.append(end)
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                data = memoryview(ids)
                rows += [(doc_id, i, a, b - a, zlib.crc32(data[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*rows), strict=False)) if rows else dict.fromkeys(schema.names, []), schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin of each length, and the room left in each
    bin. Every length is between 1 and ``capacity``."""
    bins, room = np.empty(len(lengths), np.int64), []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r is set if a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = some >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            b = open_bins[left].pop()
            if not open_bins[left]:
                some ^= 1 << left
        else:
            left, b = capacity, len(room)
            room.append(0)
        bins[i] = b
        room[b] = left - size
        if left > size:
            open_bins[left - size].append(b)
            some |= 1 << left - size
    return bins, np.array(room, np.int64)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins that hold ``lengths``, from dual-feasible
    functions (Fekete and Schepers, 2001)."""
    count = np.bincount(lengths, minlength=capacity + 1)
    x = np.arange(capacity + 1)
    best = -(-int(count @ x) // capacity)
    for small in range(1, capacity // 2 + 1):  # small ones may fit beside those that nearly fill a bin
        value = np.where(x > capacity - small, capacity, np.where(x < small, 0, x))
        best = max(best, -(-int(count @ value) // capacity))
    for k in range(1, 21):  # at most k of those above capacity / (k + 1) fit together
        steps = (k + 1) * x
        value = np.where(steps % capacity == 0, k * x, steps // capacity * capacity)
        best = max(best, -(-int(count @ value) // (capacity * k)))
    return best


def _packer(capacity: int, turn: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs one group; ``_settled`` is false for pieces that it gives back."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # in a fixed order, so that a repeated task packs alike
        rows = rows.drop(columns="_group").sort_values(["length", "doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins, room = best_fit(lengths, capacity)
        if len(room) == least_bins(lengths, capacity):
            give_back = (np.arange(len(room)) == room.argmax()) & (room > 0)
        else:
            give_back = room > 0
        order = np.argsort(bins, kind="stable")
        rows, bins = rows.iloc[order], bins[order]
        starts = (rows["length"].cumsum() - rows["length"]).to_numpy()
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        offset = starts - np.repeat(starts[first], np.diff(np.append(first, len(bins))))
        return rows.assign(sequence_id=(turn << 58) + (int(key[0]) << 32) + bins, offset=offset, _settled=last | ~give_back[bins])

    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP, rounds: int = ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece``
    and ``length`` (1 to ``capacity``).

    Sequence ids are unique but not consecutive; offsets in a sequence are
    gapless from 0. A column of ``pieces`` with one of these names is replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "_group", "_settled")
    columns = [F.col(c) for c in pieces.columns]
    more = [("sequence_id", T.LongType()), ("offset", T.LongType()), ("_settled", T.BooleanType())]
    schema = T.StructType([*pieces.schema.fields, *(T.StructField(*x) for x in more)])
    left, done = pieces, []
    for turn in range(rounds):
        count = left.count()
        if turn and not count:
            break
        groups = max(1, -(-count // group))
        last = groups == 1 or turn == rounds - 1
        dealt = left.select(*columns, F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece"), F.lit(groups)).alias("_group"))
        packed = keep(dealt.groupBy("_group").applyInPandas(_packer(capacity, turn, last), schema))
        done.append(packed.where("_settled").drop("_settled"))
        left = packed.where("not _settled").select(*columns)
        if last:
            break
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Where every piece of every document goes (see :func:`token_pieces` and
    :func:`pack`)."""
    return pack(keep(token_pieces(docs, tokenizer, capacity, end)), capacity)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``$TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout of all documents in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
