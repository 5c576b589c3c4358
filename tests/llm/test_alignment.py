"""Token alignment against a plain definition, on texts made up for the test."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from keyflow.llm import alignment
from keyflow.llm.alignment import aligned_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
TEXTS = [
    None, "", " ", "Hello world", "Hello world", "hello  two  spaces", "naïve café, Straße!", "日本語のテキスト", "emoji 🦜🦜 ok\n\nnew line\ttab",
    "the the the the cat", "<|endoftext|> <s> </s> <unk>", "a▁b", "ﬁ ligature", "x" * 3000, "12345 67890 " * 40, "\u0000\u0001 control", "İstanbul ǅ",
]


def byte_level():
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def plain(texts):
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters = byte_level()
    docs = []
    for text in texts:
        groups = []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            pieces = (
                [bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
                [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
            )
            if all(b"".join(p) == (" " + text).encode() for p in pieces):
                ends = []
                for p in pieces:
                    ends.append([sum(map(len, p[: i + 1])) for i in range(len(p))])
                last = 0
                for cut in sorted({*ends[0]} & {*ends[1]}):
                    groups.append([[i for i, e in zip(x, y) if last < e <= cut] for x, y in zip(ids, ends)])
                    last = cut
        docs.append(groups)
    linked = [Counter((x, y) for ga, gb in groups for x in ga for y in gb) for groups in docs]
    count = Counter(pair for links in linked for pair in links)
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    out = []
    for groups, links in zip(docs, linked):
        text = ";".join(f"{','.join(map(str, ga))}|{','.join(map(str, gb))}" for ga, gb in groups)
        out.append((
            sum(len(ga) for ga, _ in groups), sum(len(gb) for _, gb in groups), len(groups), sum(links.values()),
            sum(n for pair, n in links.items() if count[pair] == highest[pair[0]]), sum(n * count[pair] for pair, n in links.items()),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return out


def paths():
    return [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def test_equals_plain_definition(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in aligned_tokens(docs, *paths()).collect()}
    assert got == dict(enumerate(plain(TEXTS)))


def test_large_groups_are_counted_by_id(monkeypatch):
    a, b, group_a, group_b = map(np.array, ([5, 5, 7, 5, 9], [1, 2, 1, 1, 3, 3], [0, 0, 0, 1, 2], [0, 0, 0, 0, 1, 2]))
    listed = [x.tolist() for x in alignment.links(a, b, group_a, group_b)]
    monkeypatch.setattr(alignment, "LISTED", 4)
    assert [x.tolist() for x in alignment.links(a, b, group_a, group_b)] == listed
    assert sum(listed[1]) == 3 * 4 + 1 + 1


def test_merge_of_sorted_runs():
    rng = np.random.default_rng(1)
    runs = [np.unique(rng.integers(0, 1 << 32, 500) & ~0xFFFF00, return_counts=True) for _ in range(9)]
    want = Counter()
    for pairs, counts in runs:
        want.update(dict(zip(pairs.tolist(), counts.tolist())))
    pairs, counts = alignment.merged([alignment._packed(*run) for run in runs])
    assert [*zip(pairs.tolist(), counts.tolist())] == sorted(want.items())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert aligned_tokens(docs, *paths()).count() == 0
