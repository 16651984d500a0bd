"""Joins of trips to small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup(df: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Equi-join a fact to a lookup; with ``how='left'`` unmatched rows keep null labels.

    There is no broadcast hint: Spark sends ``dim`` to every executor while it is
    below ``spark.sql.autoBroadcastJoinThreshold``, and shuffles beyond that.
    """
    return df.join(dim, on=on, how=how)
