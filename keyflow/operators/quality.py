"""Bad-record handling as data: decode budgets, processing-error routes and
sink size checks. Rejected rows are kept as tables rather than only logged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest value the sink accepts, in UTF-8 bytes (a broker's default
#: maximum request size).
MAX_VALUE_BYTES = 1_048_576
#: Undecodable records tolerated before a job fails.
DECODE_BUDGET = 2
#: Message that the processing step treats as a retryable failure.
TRANSIENT_MESSAGE = "Transient Error"


def error_route(message: Column) -> Column:
    """``transient`` for the exact retryable message, ``fatal`` for a missing
    message, else ``ok``."""
    return (
        F.when(message.isNull(), F.lit("fatal"))
        .when(message == F.lit(TRANSIENT_MESSAGE), F.lit("transient"))
        .otherwise(F.lit("ok"))
    )


def decode_budget(decoded: DataFrame, group: list[str], budget: int = DECODE_BUDGET) -> DataFrame:
    """Per group: ``records`` (non-null values), ``rejected`` (values that
    failed to decode) and one ``verdict`` for the whole input: ``FAIL`` when
    the total of rejected exceeds ``budget``, else ``CONTINUE``."""
    per_group = decoded.where(F.col("value").isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    )
    total = per_group.select(F.coalesce(F.sum("rejected"), F.lit(0))).scalar()
    return per_group.withColumn(
        "verdict", F.when(total > F.lit(budget), F.lit("FAIL")).otherwise(F.lit("CONTINUE"))
    )


def fail_if(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Make any action on ``df`` fail when ``condition`` holds for a row."""
    # A filter, not a projected column: an unused column would be pruned
    # and the check never evaluated.
    return df.where(F.when(condition, F.raise_error(F.lit(message))).isNull())


def oversize(value: Column, limit: int = MAX_VALUE_BYTES) -> Column:
    """True when the value's UTF-8 encoding exceeds ``limit`` bytes."""
    return F.octet_length(value) > F.lit(limit)
