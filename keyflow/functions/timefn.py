"""Event-time helpers that do not depend on the session time zone.

Instants are ``TIMESTAMP`` (epoch based); local date-times are
``TIMESTAMP_NTZ``. Conversions between them take an explicit zone, so a job
gives the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Fixed offset of the order producers' local clock (India Standard Time).
ORDER_ZONE = "+05:30"



def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_millis(ts: Column | str) -> Column:
    """Instant as epoch milliseconds, truncated."""
    return F.unix_millis(_c(ts))


def truncate_to_millis(ts: Column | str) -> Column:
    """Instant truncated to whole milliseconds."""
    return F.timestamp_millis(F.unix_millis(_c(ts)))


def local_to_instant(local: Column | str, zone: str = ORDER_ZONE) -> Column:
    """Read a local date-time as wall-clock time in ``zone``."""
    n = _c(local)
    return F.make_timestamp(
        F.year(n), F.month(n), F.dayofmonth(n), F.hour(n), F.minute(n),
        F.date_part(F.lit("SECOND"), n), F.lit(zone),
    )


def instant_to_local(ts: Column | str, zone: str = ORDER_ZONE) -> Column:
    """Wall-clock date-time of an instant in ``zone``."""
    secs = (F.unix_micros(_c(ts)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    utc_wall = F.lit("1970-01-01T00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def iso_local_text(local: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus the fraction of second without trailing
    zeros, and no fraction when it is zero; null stays null."""
    n = _c(local)
    frac = F.regexp_replace(F.date_format(n, "SSSSSS"), "0+$", "")
    return F.when(
        n.isNotNull(),
        F.concat(
            F.date_format(n, "yyyy-MM-dd'T'HH:mm:ss"),
            F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        ),
    )
