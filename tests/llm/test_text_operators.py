"""Near duplicates, classifiers, benchmark leaks and packing on small rows
that the tests build, odd ones included."""

import os
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from keyflow.llm import decontaminate, packing, quality, simhash, toxicity

WORDS = [a + b + c for a in ("ta", "ro", "mi") for b in ("len", "sor", "vak") for c in ("do", "pi", "es", "um")]
DOC = "doc_id long, text string, fingerprint string, at int"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def frame(spark, texts):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOC)


def slow_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "one", "É\u00a0x y", "long " * 30_000]
    for _ in range(25):
        words = prose(rng, 300).split()
        texts.append(" ".join(words))
        for _ in range(3):  # copies that drift apart
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    ids = [7 * i + 2 for i in range(len(texts))]
    marks = np.array([slow_simhash(t) for t in texts], np.uint64)
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 3
    labels = np.array(ids)
    while (new := np.where(near, labels[None, :], 1 << 60).min(1)).tolist() != labels.tolist():
        labels = new
    docs = frame(spark, zip(ids, texts))
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (int(m), int(c)) for i, m, c in zip(ids, marks, labels)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(labels.tolist())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_every_pair_within_the_distance_shares_an_anchor(spark):
    rng = random.Random(5)
    for distance in (1, 3, 5):
        pairs = []
        for _ in range(40):
            a = rng.getrandbits(64)
            pairs.append((a, a ^ sum(1 << b for b in rng.sample(range(64), distance))))
        signed = [(x - (1 << 64) if x >> 63 else x,) for pair in pairs for x in pair]
        links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), distance).collect()
        assert {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in links} == {frozenset(p) for p in pairs}


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(900):
        words = prose(rng, rng.choice([20, 400])).split()
        toxic, bad = i % 5 == 0, i % 7 == 0
        if bad:
            at = rng.randrange(len(words))
            words[at:at] = [w + "##!" for w in words[:60]]
        if toxic:  # a made-up insult
            words[rng.randrange(len(words))] = "zwurgle"
        rows.append((i, " ".join(words)))
        labels.append((i, int(not bad), int(toxic)))
    docs = frame(spark, [*rows, (-1, None), (-2, "")])
    truth = spark.createDataFrame([*labels, (5000, None, 7), (None, 1, 1)], "doc_id long, quality int, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, truth), "at")
    scored = quality.score_quality(scored, quality.train(docs, truth), "fingerprint").collect()
    assert len(scored) == len(rows) + 2 and all(0 <= r.at <= 1 and 0 <= r.fingerprint <= 1 for r in scored)
    right = [((r.at >= 0.5) == labels[r.doc_id][2], (r.fingerprint >= 0.3) == labels[r.doc_id][1]) for r in scored if r.doc_id >= 0]
    assert np.mean(right, axis=0).min() > 0.97
    for module in (toxicity, quality):  # nothing to learn from
        model = module.train(docs, truth.limit(0))
        assert 0 < np.max(model.score("x") if module is toxicity else model.score([quality.passages("x")])) < 1


def test_quality_depends_on_words():
    rng = random.Random(8)
    # two made-up words of the same form, one of them only in bad texts
    def text(word):
        return f"{prose(rng, rng.randrange(250))} {word} {prose(rng, rng.randrange(250))}"

    model = quality.fit((int(i % 2), quality.passages(text(("zorb", "zarb")[i % 2]))) for i in range(1500))
    scores = model.score([quality.passages(text(("zorb", "zarb")[i % 2])) for i in range(300)])
    assert np.mean((scores >= 0.5) == np.arange(300) % 2) > 0.95
    # more passages than are counted at once
    bag = quality.passages(prose(rng, 1050 * quality.PASSAGE_WORDS))
    parts = list(quality.word_counts([quality.passages(""), bag]))
    assert len(parts) == 3 and sum(len(c) for _, c in parts) == 1051
    assert round(sum(c.sum() for _, c in parts) * quality.PASSAGE_WORDS**0.5) == 1 + len(bag[1])


def test_rare_toxic_texts_are_learned(spark):
    rng = random.Random(6)
    toxic = {i for i in range(4000) if i % 200 == 0}
    # a made-up insult
    docs = frame(spark, [(i, prose(rng, 20) + (" zwurgle " if i in toxic else " ") + prose(rng, 20)) for i in range(4000)])
    truth = spark.createDataFrame([(i, int(i in toxic)) for i in range(4000)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, truth, limit=400), "score")
    assert {r.doc_id for r in scored.where("score >= 0.5").collect()} == toxic


def test_leaks_with_other_values(spark):
    # questions made up for the test
    item = "Anna has 5 apples and gives 5 km of rope to the neighbour before Berta takes 12 apples away"
    items = spark.createDataFrame([(1, item), (2, "short"), (3, None), (None, item)], "item_id long, text string")
    other = "Paul has 7 apples and gives {} miles of rope to the neighbour before Carla takes 3.5 apples away"
    docs = [
        (1, f"so {item} ok"), (2, other.format(7)), (3, other.format(8)), (4, None), (5, ""), (6, "too short"),
        (7, f"{'word ' * 30_000}. {item}"), (8, "Anna has 5 apples"), (None, item),
    ]
    docs = frame(spark, docs)
    got = {(r.doc_id, r.item_id, r.verbatim) for r in decontaminate.benchmark_leaks(docs, items).collect()}
    assert got == {(1, 1, True), (2, 1, False), (7, 1, True)}
    assert sorted(r.doc_id or 0 for r in decontaminate.drop_leaks(docs, items).collect()) == [0, 3, 4, 5, 6, 8]
    assert decontaminate.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_short_leaks_and_scripts_without_blanks(spark):
    # questions made up for the test
    chinese = "小明有{}个苹果，他给了小红{}个，请问小明现在还剩下多少个苹果？"
    items = [(1, "What is 17 * 23?"), (2, "too short"), (3, "1 + 2 + 3 + 4 + 5 + 6 + 7"), (4, chinese.format(5, 2)), (5, "中国的首都"), (6, ""), (2, "no more")]
    docs = [
        (1, "Now, what is 17*23? I ask."), (2, "What is 17 * 24?"), (3, "it is too  short."), (4, "short too"), (5, "so 1+2+3+4+5+6+7 it is"),
        (6, "1 + 2 + 3 + 4 + 5 + 6 + 8"), (7, "问题：" + chinese.format(9, 3)), (8, "北京是中国的首都。"), (9, "中国的城市"), (10, None), (11, "no more of it"),
    ]
    got = decontaminate.benchmark_leaks(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.verbatim) for r in got} == {(1, 1, True), (3, 2, True), (5, 3, True), (7, 4, False), (8, 5, True), (11, 2, True)}


def test_leaks_whose_values_became_equal_or_whose_end_is_cut(spark):
    # questions made up for the test
    start = "the baker sells {} loaves on monday and {} loaves on friday, so how many loaves did the baker sell in both days"
    end = " if none of them came back to the shop before noon and {} more were given away to the {} neighbours"
    items = spark.createDataFrame([(1, start.format(5, 12)), (2, "later " + start.format(5, 12) + end.format(5, 12))], "item_id long, text string")
    cut = " if none of them came back to the shop before noon or so, while 9 others and 8 more 7"
    docs = frame(spark, [(1, start.format(7, 7)), (2, "later " + start.format(6, 12) + cut)])
    got = {(r.doc_id, r.item_id, r.verbatim) for r in decontaminate.benchmark_leaks(docs, items, coverage=0.6).collect()}
    assert got == {(1, 1, False), (2, 1, False), (2, 2, False)}


def test_leaks_after_slashes(spark):
    # made up for the test
    item = "a van drives 5 km at 12 km/h and then 12 km at 5 km/h before Anna takes his/her 3 bags to the house"
    other = "a van drives {} km at {} km/h and then 9 km at 4 km/h before Paul takes his/her 8 bags to the house"
    before = "his/her page example.com/home, 3 km/hour and 7 km/h: " + "-" * 50_000
    docs = frame(spark, [(1, before + item), (2, before + other.format(4, 9)), (3, before + other.format(4, 8))])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {(r.doc_id, r.verbatim) for r in decontaminate.benchmark_leaks(docs, items).collect()} == {(1, True), (2, False)}
    places = [F.size(decontaminate.template_words(F.col("text"), values)) for values in (False, True)]
    assert all(r[0] == r[1] for r in docs.select(*places).collect())


def test_leaks_with_other_names_after_full_stops(spark):
    # questions made up for the test
    item = (
        "{0} buys a basket of fresh pears at the market. {0} eats two of them on the way home.\n{0} puts the others on a table. "
        "Then Mr. {1} comes in and takes half of what is left. How many pears are there now for {0} to eat"
    )
    items = spark.createDataFrame([(1, item.format("Anna", "Smith"))], "item_id long, text string")
    one = item.format("Paul", "Jones")
    docs = [
        (1, one), (2, f"well, {one}"), (3, item.format("Anna", "Smith").replace("How", "so how")), (4, one.replace("Then", "Later")),
        (5, one.replace("Paul puts", "Carla puts").replace("Paul eats", "Berta eats")), (6, f"Yes. {item.format('Anna', 'Smith')}"),
    ]
    got = {(r.doc_id, r.verbatim) for r in decontaminate.benchmark_leaks(frame(spark, docs), items).collect()}
    assert got == {(1, False), (2, False), (3, True), (4, False), (6, True)}


def test_packing(spark):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    texts = [None, "", "<|endoftext|> 's  \n\n x\u00a0é 12345", "a <|endoftext|>  b<|endoftext|>", prose(rng, 5000), *(prose(rng, rng.randrange(1, 500)) for _ in range(150))]
    rows = packing.pack_documents(frame(spark, enumerate(texts)), packing.default_tokenizer()).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    import zlib

    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        total += len(ids)
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 1024 for r in pieces[1:])
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024 and len(sequences) <= -(-total // 1024) + 1


def test_packing_in_several_groups(spark):
    rng = random.Random(4)
    lengths = [rng.randrange(1, 101) for _ in range(2000)]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = packing.pack(pieces, capacity=100, group=300).collect()
    assert sorted(r.doc_id for r in rows) == list(range(2000))
    assert len({r.sequence_id for r in rows}) <= packing.least_bins(np.array(lengths), 100) * 1.02 + 1
    assert packing.pack(pieces.limit(0)).count() == 0


def test_bounds_never_exceed_a_packing():
    rng = np.random.default_rng(0)
    for _ in range(50):
        lengths = rng.integers(1, rng.integers(2, 65), rng.integers(1, 60))
        bins, room = packing.best_fit(lengths, 64)
        assert np.bincount(bins, lengths).tolist() == (64 - room).tolist() and (room >= 0).all()
        assert packing.least_bins(lengths, 64) <= len(room)
    assert packing.least_bins(np.array([40] * 5), 64) == 5
