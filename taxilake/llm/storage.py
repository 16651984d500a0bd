"""Intermediate tables in the shared work area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilake.session import work_path


def save(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet in the shared work area and read it back.

    Later steps then share one computation, and a lost executor costs no rerun
    of the steps before. Empty tables keep their schema.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """Number of shuffle partitions of the session, which users size to their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
