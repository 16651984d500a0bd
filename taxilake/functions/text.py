"""Text renderings of values, as hash inputs and log lines need them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_text(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, the second-precision text of a wall-clock time."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def ts_text_micros(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, plus ``.ffffff`` only for a non-zero fraction."""
    col = _col(c)
    has_fraction = F.date_format(col, "SSSSSS") != F.lit("000000")
    return F.when(has_fraction, F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")).otherwise(
        F.date_format(col, "yyyy-MM-dd HH:mm:ss"))


def _plain_from_decimal(col: Column) -> Column:
    """Plain decimal text of a double without exponent (trailing zeros kept)."""
    return col.cast("decimal(38,18)").cast("string")


def plain_number(c) -> Column:
    """Shortest plain decimal text of a number: no exponent, no trailing '.0'.

    12.0 gives '12', 1.50 gives '1.5', 1.0E7 gives '10000000'.
    """
    col = _col(c)
    shortest = col.cast("string")
    expanded = F.regexp_replace(F.regexp_replace(_plain_from_decimal(col), r"0+$", ""), r"\.$", "")
    return F.when(shortest.contains("E"), expanded).otherwise(
        F.regexp_replace(shortest, r"\.0$", ""))


def shortest_decimal(c) -> Column:
    """Shortest round-trip text of a double with at least one fraction digit (3.0, 1.25)."""
    col = _col(c)
    shortest = col.cast("string")
    expanded = F.regexp_replace(_plain_from_decimal(col), r"(\.\d*?[0-9])0+$", "$1")
    return F.when(shortest.contains("E"), expanded).otherwise(shortest)


def two_decimals(c) -> Column:
    """Fixed two-decimal text of an amount (-12.5 gives '-12.50')."""
    return F.format_string("%.2f", _col(c))
