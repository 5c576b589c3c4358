"""String functions with the semantics of the original Java applications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length()``: a character
    outside the basic plane (such as most emoji) counts 2."""
    return (F.octet_length(F.encode(_c(col), "UTF-16BE")) / 2).cast("long")


def upper_full(col: Column | str) -> Column:
    """Upper case by the full Unicode mapping (``ß`` becomes ``SS``).

    Spark's ``upper`` uses the JVM's case mapping, which is locale
    independent unless the executors run with a Turkish or Azeri default
    locale; run executors with ``-Duser.language=en`` to be safe.
    """
    return F.upper(_c(col))


def code_points(col: Column | str) -> Column:
    """Array of the characters (Unicode code points) of a string. A
    surrogate pair stays one character; an empty string gives ``[""]``."""
    return F.split(_c(col), "")
