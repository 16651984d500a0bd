"""Keep one row per key by an ordering (``row_number() = 1``).

The filter on ``row_number`` lets Spark insert a partial group limit before the
shuffle, so every key reaches the exchange as at most one row per input
partition; a hot key therefore costs no more shuffle than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list, order: list[Column], rank_col: str = "_rank") -> DataFrame:
    """One row per ``keys`` (nulls equal each other), the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) == 1).drop(rank_col)
