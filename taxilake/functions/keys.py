"""Trip keys. Trips have no natural identifier, so three conventions coexist.

* :func:`surrogate_key` - warehouse trip id over (vendor, pickup, pickup zone, service).
* :func:`trip_hash` - interval pipeline trip id over (vendor or base, pickup, dropoff, zones).
* :func:`row_hash` - monthly loader row id over seven fields with no separator.

All are lower-case hex MD5 digests computed on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType, NumericType, FloatType, DoubleType, DecimalType

from taxilake.functions.text import plain_number, ts_text, ts_text_micros

# Text that stands for a null field inside the warehouse surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _text(df: DataFrame | None, name: str, *, fraction: bool, plain_numbers: bool) -> Column:
    col = F.col(name)
    dtype = df.schema[name].dataType if df is not None else None
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return ts_text_micros(col) if fraction else ts_text(col)
    if isinstance(dtype, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if plain_numbers and isinstance(dtype, (FloatType, DoubleType, DecimalType)):
        return plain_number(col)
    if isinstance(dtype, NumericType):
        return col.cast("string")
    return col.cast("string")


def surrogate_key(df: DataFrame, cols: list[str]) -> Column:
    """MD5 of the fields joined by '-', nulls as a marker; times keep a non-zero fraction."""
    parts = [F.coalesce(_text(df, c, fraction=True, plain_numbers=False), F.lit(SURROGATE_NULL))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def trip_hash(df: DataFrame, cols: list[str]) -> Column:
    """MD5 of the fields joined by '||', nulls as empty text, times to the second."""
    parts = [F.coalesce(_text(df, c, fraction=False, plain_numbers=False), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("||", *parts))


def row_hash(df: DataFrame, cols: list[str], sep: str = "") -> Column:
    """MD5 of the fields concatenated (no separator by default), nulls as empty text.

    Numbers render as the shortest plain decimal (12.0 is '12'), times to the
    second. Without a separator, zone pairs like (1, 23) and (12, 3) collide;
    pass ``sep`` to avoid that.
    """
    parts = [F.coalesce(_text(df, c, fraction=False, plain_numbers=True), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))
