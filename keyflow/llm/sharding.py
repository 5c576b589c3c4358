"""Shuffle a table uniformly into shards of exact sizes.

How many rows each input partition sends to each shard follows from the
partition and shard sizes alone: the matrix of these counts has a multivariate
hypergeometric distribution. It is drawn first. Every partition then permutes
its rows and sends the first ones to the first shard and so on, and every shard
permutes what it gets. The result is a uniform permutation of all rows, though
no task ever sees more than its own part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.common import keep, read_table

#: Standard deviations from the mode beyond which a count is never drawn
#: (a chance of less than 1e-30).
REACH = 12
#: Counts of the matrix that are broadcast at most (8 bytes each); beyond that
#: the rows are shuffled to them.
BROADCAST_COUNTS = 1_000_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """Number of marked ones among ``drawn`` of ``total``, for a uniform ``u``.

    The chances, as multiples of that of the most likely count, are summed from
    there outwards, one up and one down at a time: once for their total, and
    again until they exceed ``u`` times that.
    """

    def draw(s: Column) -> Column:
        n, k, d = s["n"], s["k"], s["d"]

        def step(a: Column, _: Column) -> Column:
            up, down = a["up"], a["down"]
            more = F.struct(
                (a["p_up"] * (k - up) * (d - up) / ((up + 1) * F.greatest(n - k - d + up + 1, F.lit(1.0)))).alias("up"),
                (a["p_down"] * down * F.greatest(n - k - d + down, F.lit(0.0)) / ((k - down + 1) * (d - down + 1))).alias("down"),
            )

            def after(p: Column) -> Column:
                once, twice = a["sum"] + p["up"], a["sum"] + p["up"] + p["down"]
                found = F.when(once > a["aim"], up + 1).when(twice > a["aim"], down - 1)
                sides = (up + 1).alias("up"), p["up"].alias("p_up"), F.greatest(down - 1, F.lit(0.0)).alias("down"), p["down"].alias("p_down")
                return F.struct(a["aim"], twice.alias("sum"), found.alias("found"), *sides)

            return F.when(a["found"].isNotNull(), a).otherwise(_let(more, after))

        def walk(aim: Column) -> Column:
            one, mode = F.lit(1.0), s["mode"]
            found = F.when(aim < 1, mode)
            start = F.struct(aim.alias("aim"), one.alias("sum"), found.alias("found"), mode.alias("up"), one.alias("p_up"), mode.alias("down"), one.alias("p_down"))
            return F.aggregate(F.sequence(F.lit(1), s["steps"]), start, step)

        return F.coalesce(_let(walk(F.lit(float("inf")))["sum"], lambda whole: walk(s["u"] * whole)["found"]), s["mode"])

    n, k, d = (x.cast("double") for x in (total, marked, drawn))
    spread = F.sqrt(d * (k / F.greatest(n, F.lit(1.0))) * ((n - k) / F.greatest(n, F.lit(1.0))) * ((n - d) / F.greatest(n - 1, F.lit(1.0))))
    steps = F.ceil(F.least(k, d, REACH * (spread + 1))).cast("int") + 1
    mode = F.floor((d + 1) * (k + 1) / (n + 2)).cast("double")
    numbers = {"n": n, "k": k, "d": d, "u": u, "mode": mode, "steps": steps}
    return _let(F.struct(*(x.alias(name) for name, x in numbers.items())), draw).cast("long")


def _uniform(*keys: Column) -> Column:
    """A number from 0 up to 1 that depends on ``keys`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0**-53)


def communication_matrix(counts: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``(part, sends)``: how many rows each partition sends to each shard.

    ``counts`` has ``part`` and ``rows``. Shard sizes differ by one at most.
    The partitions are halved again and again; each half's share of every shard
    is drawn given what both have together. This table has a row per partition
    and is the only thing that one task sees whole.
    """
    parts = F.array_sort(F.collect_list(F.struct("part", F.col("rows").cast("long").alias("rows"))))
    total = F.aggregate("parts", F.lit(0).cast("long"), lambda a, x: a + x["rows"])
    sizes = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda j: F.floor((F.col("total") + j) / shards).cast("long"))
    nodes = counts.agg(parts.alias("parts")).withColumn("total", total).select("parts", sizes.alias("sends"))

    def first_half(parts: Column, sends: Column) -> Column:
        """Shares of the first half of ``parts`` in ``sends``, shard by shard."""
        half = F.slice(parts, 1, F.floor(F.size(parts) / 2).cast("int"))
        rows = [F.aggregate(x, F.lit(0).cast("long"), lambda a, x: a + x["rows"]) for x in (parts, half)]

        def shard(a: Column, size: Column) -> Column:
            u = _uniform(F.lit(seed), parts[0]["part"], F.size(parts), F.size(a["out"]))
            return _let(
                hypergeometric(a["total"], size, a["drawn"], u),
                lambda x: F.struct((a["total"] - size).alias("total"), (a["drawn"] - x).alias("drawn"), F.concat(a["out"], F.array(x)).alias("out")),
            )

        start = F.struct(rows[0].alias("total"), rows[1].alias("drawn"), F.array().cast("array<bigint>").alias("out"))
        return F.aggregate(sends, start, shard)["out"]

    depth = max(0, (counts.count() - 1)).bit_length()
    for level in range(depth):
        half = F.floor(F.size("parts") / 2).cast("int")
        halves = _let(
            first_half(F.col("parts"), F.col("sends")),
            lambda first: F.array(
                F.struct(F.slice("parts", 1, half).alias("parts"), first.alias("sends")),
                F.struct(F.slice("parts", half + 1, F.size("parts")).alias("parts"), F.zip_with("sends", first, lambda a, b: a - b).alias("sends")),
            ),
        )
        whole = F.array(F.struct("parts", "sends"))
        nodes = nodes.select(F.explode(F.when(F.size("parts") > 1, halves).otherwise(whole)).alias("n")).select("n.parts", "n.sends")
        if level == 8:
            nodes = nodes.repartition(F.col("parts")[0]["part"])  # the lower levels have most of the work
    return nodes.where(F.size("parts") == 1).select(F.col("parts")[0]["part"].alias("part"), "sends")


def shuffle_into_shards(df: DataFrame, shards: int, key: str, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each
    shard): a uniform permutation of all rows, cut into shards whose sizes
    differ by one at most.

    The order depends on ``seed``, on ``key`` and on how the input is split into
    partitions. Rows may repeat or lack the key; they are placed like any
    other. Columns of ``df`` that are called ``shard`` or ``slot`` are replaced.
    The rows are written once to the shared checkpoint folder and exchanged
    once, so pass only the columns that the shards need.
    """
    df = df.drop("shard", "slot")
    random = [F.xxhash64(F.lit(seed + i), key, F.monotonically_increasing_id()) for i in (1, 2)]
    local = df.select(F.struct("*").alias("row"), random[0].alias("first"), random[1].alias("second")).sortWithinPartitions("first")
    # the number of a row holds its partition and, now that they are permuted, its place there
    number = F.monotonically_increasing_id()
    local = keep(local.select("row", "second", F.shiftright(number, 33).alias("part"), number.bitwiseAND((1 << 33) - 1).alias("place")))

    matrix = communication_matrix(keep(local.groupBy("part").agg(F.count("*").alias("rows"))), shards, seed)
    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda j: F.aggregate(F.slice("sends", 1, j), F.lit(0).cast("long"), lambda a, x: a + x))
    matrix = keep(matrix.select("part", ends.alias("ends")))
    if matrix.count() * shards <= BROADCAST_COUNTS:
        matrix = F.broadcast(matrix)
    sent = local.join(matrix, "part").select("row", "second", F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"))

    # a shard is sorted by a random number in many cells, so that no task holds a whole shard
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = max(1, 4 * tasks // shards)
    sent = sent.withColumn("cell", F.pmod(F.shiftright("second", 20), F.lit(cells)))
    counts = sent.groupBy("shard", "cell").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("cell")) - F.col("rows")
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("second")) - 1
    placed = sent.withColumn("place", place).join(counts.select("shard", "cell", before.alias("before")), ["shard", "cell"])
    return placed.select("row.*", "shard", (F.col("before") + F.col("place")).alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most.

    ``size`` is the length in UTF-8 bytes plus one of the text that arrived in
    the shard, ``text_crc32`` its checksum (null counts as empty).
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    digest = (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    placed = shuffle_into_shards(docs, 16, "doc_id")
    return placed.select("doc_id", *digest, F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
