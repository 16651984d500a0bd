"""Fixed lookups: taxi zones and the two payment vocabularies.

Lookups are read with declared types so that a zone named 'NA' or a borough
'N/A' stays text. They are small and fixed, so joins broadcast them behind a
row-count check (see :mod:`taxilake.operators.lookups`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

ZONE_SCHEMA = StructType([
    StructField("locationid", IntegerType()),
    StructField("borough", StringType()),
    StructField("zone", StringType()),
    StructField("service_zone", StringType()),
])
WAREHOUSE_PAYMENT_SCHEMA = StructType([
    StructField("payment_type", IntegerType()),
    StructField("description", StringType()),
])
INTERVAL_PAYMENT_SCHEMA = StructType([
    StructField("payment_type_id", IntegerType()),
    StructField("payment_type_name", StringType()),
])


def read_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lookup from Parquet or a headed CSV into the declared types.

    CSV fields are not turned into nulls by content: only an empty field is null,
    so 'NA' and 'N/A' stay strings.
    """
    if path.endswith(".csv") or path.endswith(".csv.gz"):
        return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
                .option("nullValue", "").csv(path))
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
