"""Landed tables, one Parquet dataset per name under a base folder."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

# Raw trip tables and the pickup / dropoff time columns of each service.
TRIP_TABLES = {
    "yellow": ("yellow_tripdata", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("green_tripdata", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("fhv_tripdata", "pickup_datetime", "dropoff_datetime"),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table; later projections and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base, name))


def external_table(spark: SparkSession, path: str, name: str) -> str:
    """Register files as a catalog table that is queried in place; return the table's name.

    Every session of the catalog finds it by name. Folders such as ``day=...``
    become partitions, so filters on them read those folders alone. The name
    ends in a number for the path, so equal names over other files stay apart.
    """
    table = f"{name}_{zlib.crc32(path.encode()):08x}"
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return table
