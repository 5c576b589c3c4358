"""The shingle join against all pairs, on texts made up for the test."""

import random
import re
from itertools import combinations

import pytest

from keyflow.llm import jaccard
from keyflow.llm.jaccard import similar_documents


def shingles(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute(rows, percent=85):
    sets = {i: shingles(text) for i, text in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def corpus(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "one two  three", "é a b c", "a a a a a a a a", "A a a a"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([5, 12, 40, 150, 400]))
        if rng.random() < 0.5:
            base += passage
        for _ in range(rng.choice([1, 2, 9, 25])):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 20))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return [*enumerate(texts, 1)]


@pytest.mark.parametrize(("seed", "large"), [(1, 50), (2, 3), (3, 10)])
def test_equals_all_pairs(spark, monkeypatch, seed, large):
    monkeypatch.setattr(jaccard, "LARGE", large)
    monkeypatch.setattr(jaccard, "BLOCK", 8)  # several blocks to a group
    rows = corpus(seed)
    docs = spark.createDataFrame([(i, text, "made up", 1) for i, text in rows], "doc_id long, text string, h string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs.repartition(5)).collect()}
    assert got == brute(rows)


def test_no_documents_and_repeated_rows(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(2, "a b c d e"), (2, "a b c d e"), (1, "A b c d e"), (3, None)]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3)]
