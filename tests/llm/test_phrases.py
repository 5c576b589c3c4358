"""Collocations against plain counting, on texts made up for the test."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyflow.llm.phrases import BITS, Counting, collocations


def plain(rows, at_least, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in (1, 2, 3):
                f[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= at_least}
        rows = []
        for p, a in candidates.items():
            if len(p) == 2 and any(p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items() if len(q) == 3):
                continue
            score, _, left, right = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("sample", [5, 100_000])  # with few documents the border fails and is expanded
def test_equals_plain_counting(spark, sample):
    rng = random.Random(7)
    words = ["new", "York", "city", "the", "of", "Éa", "a b", "ü", "big", "apple", "x\x1fy", "🦜"]
    rows = [(None, None), ("en", ""), ("en", " . ,"), ("fr", "one two"), ("und", "New york new york")]
    for _ in range(120):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "de", None]), text + "New York City "))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    got = sorted(map(tuple, collocations(docs, at_least=10, top=30, sample=sample).collect()))
    assert got == plain(rows, 10, 30)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_counting_needs_little_memory_for_each_word():
    rng = np.random.default_rng(3)
    every = np.full(BITS // 8, 255, np.uint8)
    counting = Counting((None, None), (every, every), True)
    for _ in range(50):
        counting.add("en", " ".join(map(str, rng.integers(0, 300, 20_000))))
    size = counting.size
    tracemalloc.start()
    try:
        for _ in counting.rows():
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 80 * size
