"""Casts shared by the staging models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and distance in the warehouse: exact decimals, three places.
MONEY = "decimal(18,3)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_code(c) -> Column:
    """Code text to an integer: any number rounds half away from zero ('1.0' is 1).

    Text that is not a number ('1d' included), or does not fit an int, gives null.
    """
    text = _col(c).cast("string")
    number = F.when(text.rlike(r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"), text)
    return F.round(number.try_cast("double"), 0).try_cast("int")


def to_money(c) -> Column:
    """A double amount as ``decimal(18,3)``, rounded half away from zero."""
    return _col(c).cast(MONEY)


def null_if_negative(c) -> Column:
    """Keep a value unless it is below zero; negatives become null."""
    col = _col(c)
    return F.when(col >= 0, col)
