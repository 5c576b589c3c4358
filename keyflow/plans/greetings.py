"""Greeting jobs: decode two greeting topics, merge them, route processing
errors, upper-case, encode and write, within a decode-error budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.jsoncodec import accepted, decode_greetings, encode_greeting, rejected
from keyflow.functions.text import upper_full, utf16_length
from keyflow.operators.quality import DECODE_BUDGET, MAX_VALUE_BYTES, decode_budget, error_route, fail_if, oversize
from keyflow.operators.routing import flat_map_chars, merge
from keyflow.plans.common import GREETING_LOG, log
from keyflow.sources.logs import distinct_records

ENGLISH = "greetings"
SPANISH = "greetings_spanish"
OUTPUT_TOPIC = "greetings_uppercase"
GREETING_COLUMNS = ["topic", "partition", "offset", "ts", "key", "message", "time_stamp"]


def decoded(greeting_log: DataFrame) -> DataFrame:
    return decode_greetings(distinct_records(greeting_log))


def ingest(greeting_log: DataFrame) -> DataFrame:
    """Accepted greetings of a raw greeting log."""
    return accepted(decoded(greeting_log)).select(*GREETING_COLUMNS)


def greeting_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded greetings of both topics."""
    return ingest(log(spark, tables_dir, GREETING_LOG))


def greeting_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greeting records that fail to decode, with a reason."""
    return rejected(decoded(log(spark, tables_dir, GREETING_LOG))).select(
        "topic", "partition", "offset", "key", "value", "reason"
    )


def greetings_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of the English and Spanish greeting streams."""
    english = ingest(log(spark, tables_dir, GREETING_LOG, ENGLISH))
    spanish = ingest(log(spark, tables_dir, GREETING_LOG, SPANISH))
    return merge(english, spanish)


def greeting_decode_budget(spark: SparkSession, tables_dir: str, budget: int = DECODE_BUDGET) -> DataFrame:
    """Undecodable records per topic partition and the budget verdict."""
    return decode_budget(decoded(log(spark, tables_dir, GREETING_LOG)), ["topic", "partition"], budget)


def with_route(greetings: DataFrame) -> DataFrame:
    return greetings.withColumn("route", error_route(F.col("message")))


def greetings_error_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ok / transient / fatal label of each decoded greeting."""
    return with_route(greeting_ingest(spark, tables_dir)).select("topic", "partition", "offset", "route")


def upper_value(greetings: DataFrame) -> DataFrame:
    """Encoded upper-cased greeting as ``value``."""
    return greetings.withColumn("value", encode_greeting(upper_full(F.col("message")), F.col("time_stamp")))


def greetings_size_check(spark: SparkSession, tables_dir: str, limit: int = MAX_VALUE_BYTES) -> DataFrame:
    """Upper-cased 'ok' greetings too large for the sink."""
    ok = with_route(greeting_ingest(spark, tables_dir)).where(F.col("route") == "ok")
    enc = upper_value(ok).withColumn("value_bytes", F.octet_length("value").cast("long"))
    return enc.where(oversize(F.col("value"), limit)).select("topic", "partition", "offset", "value_bytes")


def greetings_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greetings with the message upper-cased."""
    g = greeting_ingest(spark, tables_dir).where(F.col("message").isNotNull())
    return g.select("topic", "partition", "offset", "key", upper_full("message").alias("message"), "time_stamp")


def greeting_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded greetings encoded back into JSON."""
    g = greeting_ingest(spark, tables_dir)
    return g.select("topic", "partition", "offset", "key", encode_greeting(F.col("message"), F.col("time_stamp")).alias("value"))


def greetings_length_filter(spark: SparkSession, tables_dir: str, min_exclusive: int = 5) -> DataFrame:
    """Greetings whose message is longer than five UTF-16 code units."""
    g = greeting_ingest(spark, tables_dir).where(F.col("message").isNotNull())
    return g.where(utf16_length("message") > F.lit(min_exclusive)).select("topic", "partition", "offset", "message")


def greetings_upper_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and message both upper-cased, each from the old record."""
    g = greeting_ingest(spark, tables_dir).where(F.col("message").isNotNull())
    return g.select("topic", "partition", "offset", upper_full("key").alias("key"), upper_full("message").alias("message"))


def greeting_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per character of each message."""
    g = greeting_ingest(spark, tables_dir).where(F.col("message").isNotNull())
    return flat_map_chars(g, "message").select("topic", "partition", "offset", F.col("position").cast("int"), "key", "ch")


def greeting_chars_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per character of each message, each upper-cased."""
    g = greeting_ingest(spark, tables_dir).where(F.col("message").isNotNull())
    return flat_map_chars(g, "message", upper=True).select(
        "topic", "partition", "offset", F.col("position").cast("int"), "key", "ch"
    )


def job_outputs(
    spark: SparkSession,
    tables_dir: str,
    budget: int | None = DECODE_BUDGET,
    stop_on_fatal: bool = True,
    limit: int = MAX_VALUE_BYTES,
) -> dict[str, DataFrame]:
    """The greetings job's tables: ``output`` (topic rows), ``diverted``
    (transient and fatal), ``quarantine`` (decode failures) and
    ``sink_rejects`` (oversize values).

    With a finite ``budget`` any action fails when more records fail to
    decode; with ``stop_on_fatal`` it fails when any record routes fatal.
    """
    raw = log(spark, tables_dir, GREETING_LOG)
    dec = decoded(raw)
    good = merge(
        accepted(dec.where(F.col("topic") == ENGLISH)).select(*GREETING_COLUMNS),
        accepted(dec.where(F.col("topic") == SPANISH)).select(*GREETING_COLUMNS),
    )
    routed = with_route(good)
    if budget is not None:
        total = rejected(dec).select(F.count(F.lit(1))).scalar()
        routed = fail_if(routed, total > F.lit(budget), f"more than {budget} greeting records failed to decode")
    if stop_on_fatal:
        routed = fail_if(routed, F.col("route") == "fatal", "a greeting has no message")
    ok = upper_value(routed.where(F.col("route") == "ok"))
    cols = [F.lit(OUTPUT_TOPIC).alias("topic"), F.col("topic").alias("source_topic"), "partition", "offset", "key", "value"]
    return {
        "output": ok.where(~oversize(F.col("value"), limit)).select(*cols),
        "sink_rejects": ok.where(oversize(F.col("value"), limit)).select(*cols),
        "diverted": routed.where(F.col("route") != "ok").select(*GREETING_COLUMNS, "route"),
        "quarantine": rejected(dec).select("topic", "partition", "offset", "key", "value", "reason"),
    }


def greetings_job(spark: SparkSession, tables_dir: str, budget: int | None = None, stop_on_fatal: bool = False) -> DataFrame:
    """Rows the greetings job writes to its output topic."""
    return job_outputs(spark, tables_dir, budget, stop_on_fatal)["output"]


def run_greetings_job(
    spark: SparkSession, tables_dir: str, out_dir: str, budget: int | None = DECODE_BUDGET, stop_on_fatal: bool = True
) -> None:
    """Write every table of the greetings job under ``out_dir``. The budget
    and fatal checks run first, so a failing job writes nothing."""
    outs = job_outputs(spark, tables_dir, budget, stop_on_fatal)
    outs["diverted"].select(F.count(F.lit(1))).collect()
    for name, df in outs.items():
        df.write.parquet(f"{out_dir}/{name}")
