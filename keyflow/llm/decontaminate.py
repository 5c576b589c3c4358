"""Find benchmark questions in documents, also with other numbers or names.

Texts become templates: numbers, names and units are replaced with a
placeholder of their type. Windows of template words are joined by hash
between documents and benchmark items. Where windows line up, the values in
the placeholders are compared: a re-parameterised question replaces each value
with one other throughout, a chance match of the template does not. Items too
short for a window are looked up whole, with their own values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.common import keep, read_table

#: Template words per window, and the share of an item's windows that a
#: document must hold.
WINDOW, COVERAGE = 5, 0.8
#: Benchmark windows that are broadcast at most (about 100 bytes each);
#: beyond that the join is left to a shuffle.
BROADCAST_WINDOWS = 500_000

#: Words that name a unit after a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g mg kg gram grams pound pounds ton tons "
    "ml cl litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years km/h mph percent cent cents dollar dollars euro euros"
).split()

#: Marks of names, other capitalised words, units and numbers, and the patterns
#: they stand for. A capital after a word, number or comma and a blank begins a
#: name; elsewhere, as after a full stop, it may begin a name or a sentence.
NAME, OPENING = "\x02", "\x05"
SLOTS = {
    NAME: r"()(\p{Lu}(?<=[\p{Ll}\p{N},;] .)[\p{L}\p{M}]*)",
    OPENING: r"()((?<![\p{L}\p{M}\p{N}\x02])\p{Lu}[\p{L}\p{M}]*)",
    "\x03": rf"(\d\s?)({'|'.join(sorted(UNITS, reverse=True))})(?![\p{{L}}\p{{N}}])",
    "\x04": r"()(\d+(?:[.,:]\d+)*)",
}
_MARK = r"\x02-\x05"
#: Letters of scripts written without blanks, each of which counts as a word.
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese, as ranges, which match faster
#: than names of scripts.
UNSPACED = r"([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}&&[\p{L}]]\p{M}*)"


def template_words(text: Column, values: bool = False) -> Column:
    """Lower-case words of the whole text with a mark for each number, name
    and unit; with ``values``, the mark is followed by what it stands for, as it
    always is for words that may open a sentence.
    Either way a word has the same place: what stands for itself is split alike,
    and a value, such as ``3.5`` or ``km/h``, is never split."""
    text = F.regexp_replace(text, UNSPACED, " $1 ")
    for mark, pattern in SLOTS.items():
        text = F.regexp_replace(text, pattern, f"$1 {mark}{'$2' if values or mark == OPENING else ''} ")
    inside = r"(?:[^\p{L}\p{M}\p{N}.,:/\x02-\x05]|[.,:](?!\d)|(?<!\d)[.,:]|(?<!\x03km)/)++"
    return F.split(F.lower(text), inside if values else rf"[^\p{{L}}\p{{M}}\p{{N}}{_MARK}]+")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _hashes(codes: Column, size: int) -> Column:
    """Hashes of the ``size`` codes from each place on."""
    whole = F.slice(codes, 1, F.greatest(F.size(codes) - (size - 1), F.lit(0)))
    return F.transform(whole, lambda first, at: F.xxhash64(first, *(F.get(codes, at + i) for i in range(1, size))))


def _windows(words: Column, size: int) -> Column:
    """Hashes of the ``size`` words from each place on, in two lists: with
    capitalised words that may open a sentence as plain words, and as names."""

    def codes(words: Column, opening: Callable[[Column], Column]) -> Column:
        return F.transform(words, lambda w: F.xxhash64(F.when(w.startswith(OPENING), opening(w)).otherwise(w)))

    forms = (lambda w: F.substring(w, 2, 1 << 30)), (lambda w: F.lit(NAME))
    return _let(words, lambda words: F.array(*(_let(codes(words, form), lambda c: _hashes(c, size)) for form in forms)))


def _item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``(item_id, place, window)``; windows with fewer than two plain words
    say too little and are left out."""
    # inside a document the item may follow a word, and its first word then looks like a name
    forms = benchmark.withColumn("ahead", F.lit(0)).union(benchmark.select("item_id", F.concat(F.lit("a "), "text"), F.lit(1)))
    words = forms.select("item_id", "ahead", F.array_remove(template_words(F.col("text")), "").alias("words"))
    found = words.select("item_id", "ahead", "words", F.posexplode(_windows(F.col("words"), size)).alias("named", "windows"))
    found = found.select("item_id", "ahead", "words", "named", F.posexplode("windows").alias("place", "window"))
    marked = F.when(F.col("named") == 1, F.lit(f"[{_MARK}]")).otherwise(f"[{_MARK}&&[^{OPENING}]]")
    plain = F.size(F.filter(F.slice("words", F.col("place") + 1, size), lambda w: ~F.rlike(w, marked)))
    found = found.where((plain >= 2) & (F.col("place") >= F.col("ahead")))
    return found.select("item_id", (F.col("place") - F.col("ahead")).alias("place"), "window").distinct()


def _consistent(copies: DataFrame, docs: DataFrame, benchmark: DataFrame, size: int) -> DataFrame:
    """Add ``verbatim`` to the copies in whose windows each value of the item
    stands for one value of the document, and leave the others out.

    Two values may become equal: small numbers often do. A word that may open a
    sentence is no sure name. If it changed otherwise than the same word mostly
    does, only its windows are left out.
    """
    words = F.array_remove(template_words(F.col("text"), values=True), "")
    marked = F.filter(F.transform(words, lambda w, at: F.struct(at.alias("place"), w.alias("value"))), lambda x: x["value"].rlike(f"^[{_MARK}]"))
    slots = benchmark.select("item_id", marked.alias("slots")).where(F.size("slots") > 0)
    slots = slots.dropDuplicates(["item_id"])
    if slots.isEmpty():
        return copies.withColumn("verbatim", F.lit(True))
    plain = copies.join(slots, "item_id", "left_anti").withColumn("verbatim", F.lit(True))
    texts = copies.join(slots, "item_id").join(docs.select("doc_id", "text"), "doc_id")

    def inside(place: Column, first: Column) -> Column:
        return place.between(first, first + (size - 1))

    def pair(place: Column, item: Column, doc: Column) -> Column:
        sure = ~(item.startswith(OPENING) | doc.startswith(OPENING))
        return F.struct(place.alias("place"), sure.alias("sure"), *(F.translate(x, OPENING, NAME).alias(n) for x, n in ((item, "item"), (doc, "doc"))))

    matched = F.filter("slots", lambda s: F.exists("places", lambda p: inside(s["place"], p)))
    here = _let(
        template_words(F.col("text"), values=True),
        lambda words: F.transform(matched, lambda s: pair(s["place"], s["value"], F.get(words, s["place"] + F.col("copy")))),
    )
    # only placeholders of the same type stand for each other
    pairs = F.filter(here, lambda x: F.substring(x["item"], 1, 1) == F.substring(x["doc"], 1, 1))
    compared = texts.select(*copies.columns, pairs.alias("pairs"))
    sure = F.array_distinct(F.transform(F.filter("pairs", lambda x: x["sure"]), lambda x: F.struct(x["item"].alias("item"), x["doc"].alias("doc"))))
    compared = compared.where(_let(sure, lambda s: F.size(F.array_distinct(F.transform(s, lambda x: x["item"]))) == F.size(s)))

    def usual(item: Column) -> Column:
        """What ``item`` stands for: by its sure places, else by most of them."""
        alike = F.filter("pairs", lambda x: x["item"] == item)
        votes = _let(alike, lambda a: F.transform(a, lambda x: F.struct(x["sure"], F.size(F.filter(a, lambda y: y["doc"] == x["doc"])), x["doc"].alias("doc"))))
        return F.array_max(votes)["doc"]

    odd = F.filter("pairs", lambda x: ~x["sure"] & (x["item"] != x["doc"]) & (x["doc"] != usual(x["item"])))
    compared = compared.withColumn("odd", odd)
    places = F.filter("places", lambda p: ~F.exists("odd", lambda x: inside(x["place"], p)))
    same = F.forall("pairs", lambda x: x["item"] == x["doc"])
    return plain.unionByName(compared.select(*(places.alias(c) if c == "places" else c for c in copies.columns), same.alias("verbatim")))


def _whole_copies(docs: DataFrame, items: DataFrame, size: int) -> DataFrame | None:
    """``(doc_id, item_id)`` where a document holds all words of an item in
    order, values included; None if no item has two words."""

    def codes(text: Column) -> Column:
        words = F.array_remove(template_words(text, values=True), "")
        return F.transform(words, lambda w: F.xxhash64(F.regexp_replace(w, f"[{_MARK}]", "")))

    items = items.select("item_id", codes(F.col("text")).alias("codes")).where(F.size("codes") > 1)
    items = items.withColumn("length", F.least(F.size("codes"), F.lit(size)))
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # ``size`` - 1 at most
    if not lengths:
        return None
    own = F.coalesce(*(F.when(F.col("length") == n, _hashes(F.col("codes"), n)) for n in lengths))
    items = items.select("item_id", F.xxhash64("codes").alias("item"), F.size(own).alias("windows"), F.posexplode(own).alias("place", "window"))
    found = docs.select("doc_id", F.explode(_let(codes(F.col("text")), lambda c: F.array(*(_hashes(c, n) for n in lengths)))).alias("found"))
    found = found.select("doc_id", F.posexplode("found").alias("at", "window")).join(_sized(items), "window")
    copies = found.groupBy("doc_id", "item_id", "item", (F.col("at") - F.col("place")).alias("copy"))
    whole = copies.agg(F.count_distinct("place").alias("places"), F.first("windows").alias("windows")).where("places = windows")
    return whole.select("doc_id", "item_id").distinct()


def _sized(windows: DataFrame) -> DataFrame:
    """``windows``, broadcast if there are few."""
    return F.broadcast(windows) if windows.count() <= BROADCAST_WINDOWS else windows


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, size: int = WINDOW) -> DataFrame:
    """``(doc_id, item_id, coverage, verbatim)`` for every benchmark item that a
    document holds.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. ``coverage`` is the share of the item's windows of ``size`` words
    found in copies with consistent placeholders; ``verbatim`` tells whether a
    copy has the item's own values. An item without a window, since it has fewer
    than ``size`` words or hardly any beside its values, must be there whole and
    with its own values. Null ids, null texts and items of a single word, which
    any text may hold, give no row; of items that share an id, the windows count
    together. Documents that share an id count as one.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    benchmark = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    items = _item_windows(benchmark, size)
    counts = items.groupBy("item_id").agg(F.count_distinct("place").alias("windows"))
    whole = _whole_copies(docs, benchmark.join(counts, "item_id", "left_anti"), size)
    found = docs.select("doc_id", F.explode(_windows(template_words(F.col("text")), size)).alias("windows"))
    found = found.select("doc_id", F.posexplode("windows").alias("at", "window")).join(_sized(items), "window")
    # windows of one copy of an item are as far apart in the document as in the item
    copies = found.groupBy("doc_id", "item_id", (F.col("at") - F.col("place")).alias("copy")).agg(F.collect_set("place").alias("places"))
    copies = keep(copies)

    def covered(copies: DataFrame, *more: Column) -> DataFrame:
        places = F.array_distinct(F.flatten(F.collect_set("places")))
        share = (F.size(places) / F.first("windows")).alias("coverage")
        return copies.join(counts, "item_id").groupBy("doc_id", "item_id").agg(share, *more).where(F.col("coverage") >= coverage)

    likely = copies.join(covered(copies).select("doc_id", "item_id"), ["doc_id", "item_id"], "left_semi")
    leaks = covered(_consistent(likely, docs, benchmark, size), F.max("verbatim").alias("verbatim"))
    return leaks if whole is None else leaks.union(whole.select("doc_id", "item_id", F.lit(1.0), F.lit(True)))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without
    a ``doc_id`` stay."""
    leaks = benchmark_leaks(docs, benchmark, coverage).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def benchmark_leak_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
