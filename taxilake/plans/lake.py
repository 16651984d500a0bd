"""Lake layouts: partitioned and clustered copies, fixed file counts, per-month
publication with verification, CSV-to-Parquet conversion and JDBC exports."""

from __future__ import annotations

import datetime as dt
import logging
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taxilake.operators import writers
from taxilake.session import work_path
from taxilake.sources.files import FILE_SCHEMAS, path_exists, read_csv_typed, source_file_name
from taxilake.sources.seeds import ZONE_SCHEMA, read_seed
from taxilake.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

DROPOFF_PARTITION = "dropoff_date"
# With this setting, a union of single partitions becomes one partition, and so one file.
JOINED_UNIONS = "spark.sql.unionOutputPartitioning"


def write_partitioned_clustered(yellow: DataFrame, path: str) -> None:
    """Write trips partitioned by dropoff date, rows ordered by vendor inside each file.

    Each day lies in few files; a busy day, or a busy vendor of one, is split over
    several tasks. Sorting by vendor lets readers skip row groups.
    """
    df = yellow.withColumn(DROPOFF_PARTITION, F.to_date("tpep_dropoff_datetime"))
    (df.hint("rebalance", DROPOFF_PARTITION)
     .sortWithinPartitions(DROPOFF_PARTITION, "VendorID")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(DROPOFF_PARTITION).parquet(path))


def read_day_partitions(spark: SparkSession, path: str, first_day: str | None, last_day: str | None) -> DataFrame:
    """Read the dropoff-day partitioned copy for an inclusive day range.

    Both bounds are required: an unbounded read of the partitioned copy is
    refused. The bounds become a partition filter, so only those days are listed.
    """
    if not first_day or not last_day:
        raise ValueError("a read of the partitioned copy needs both day bounds")
    lo, hi = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    return spark.read.parquet(path).filter(F.col(DROPOFF_PARTITION).between(F.lit(lo), F.lit(hi)))


def distinct_vendors(df: DataFrame, first_day: str, last_day: str, day_col: str | None = None) -> DataFrame:
    """Distinct non-null vendors among trips dropped off between two days, both included."""
    day = F.col(day_col) if day_col else F.to_date("tpep_dropoff_datetime")
    lo, hi = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    return df.filter(day.between(F.lit(lo), F.lit(hi))).agg(
        F.count_distinct("VendorID").cast("bigint").alias("distinct_vendors"))


def write_n_files(df: DataFrame, path: str, files: int) -> None:
    """Rewrite a table as exactly ``files`` Parquet files of nearly equal row counts.

    All tasks first deal their rows out to one folder for each file. The task
    that writes a file then reads packed columns, a fraction of the size of
    shuffled rows. A table with fewer rows than ``files`` has fewer files.
    """
    spark, dealt = df.sparkSession, work_path(df.sparkSession, "dealt")
    turn = F.monotonically_increasing_id() % (1 << 33) + F.spark_partition_id()
    df.withColumn("_file", turn % files).write.partitionBy("_file").parquet(dealt)
    parts = [spark.read.schema(df.schema).parquet(f"{dealt}/_file={i}").coalesce(1)
             for i in sorted(writers.stored_partitions(spark, dealt, "_file"))]
    before = spark.conf.get(JOINED_UNIONS, None)
    spark.conf.set(JOINED_UNIONS, "false")
    try:
        (reduce(DataFrame.union, parts) if parts else df.limit(0)).write.mode("overwrite").parquet(path)
    finally:
        spark.conf.unset(JOINED_UNIONS) if before is None else spark.conf.set(JOINED_UNIONS, before)


def with_retries(action, attempts: int = 3, wait_s: float = 1.0):
    """Run ``action``; on failure try again, up to ``attempts`` times in all."""
    for attempt in range(1, attempts + 1):
        try:
            return action()
        except Exception:
            if attempt == attempts:
                raise
            log.warning("attempt %d of %d failed; retrying", attempt, attempts, exc_info=True)
            time.sleep(wait_s * attempt)
    return None


def publish_months(df: DataFrame, prefix: str, attempts: int = 3) -> None:
    """Write each monthly file's rows under ``prefix``, one folder per source file; large months take several tasks.

    The whole publication is one job (Spark also retries failed tasks); the job
    is retried up to ``attempts`` times and overwrites what a failed try left.
    """
    with_retries(lambda: df.hint("rebalance", "source_file").write.mode("overwrite")
                 .option("partitionOverwriteMode", "static").partitionBy("source_file").parquet(prefix),
                 attempts)


def verify_publication(spark: SparkSession, source: DataFrame, prefix: str) -> DataFrame:
    """Per source file: rows in the source and rows read back from its published folder."""
    src = source.groupBy("source_file").agg(F.count("*").cast("bigint").alias("source_rows"))
    pub = (spark.read.parquet(prefix).groupBy("source_file")
           .agg(F.count("*").cast("bigint").alias("published_rows")))
    out = src.join(pub, "source_file", "left").select(
        "source_file", "source_rows", F.coalesce("published_rows", F.lit(0)).cast("bigint").alias("published_rows"))
    return out


def convert_months(spark: SparkSession, csv_paths: dict[str, str], out_root: str, service: str = "yellow") -> list[str]:
    """Convert monthly CSV files to Parquet, one output folder per month, skipping done months.

    A month counts as done when its output folder exists, even if its CSV
    changed since. Pending months are read in one multi-path scan and written
    with dynamic partition overwrite. Returns the months converted.
    """
    pending = {m: p for m, p in sorted(csv_paths.items()) if not path_exists(spark, f"{out_root}/month={m}")}
    if not pending:
        return []
    rows = read_csv_typed(spark, list(pending.values()), FILE_SCHEMAS[service])
    month = F.regexp_extract(source_file_name(F.col("_source_path")), r"(\d{4}-\d{2})", 1)
    out = rows.withColumn("month", month).drop("_source_path")
    writers.overwrite_partitions(out, out_root, "month")
    return sorted(pending)


def read_converted(spark: SparkSession, out_root: str, service: str = "yellow") -> DataFrame:
    schema = StructType(FILE_SCHEMAS[service].fields + [StructField("month", StringType())])
    return spark.read.schema(schema).parquet(out_root)


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, props: dict | None = None) -> None:
    """Replace a database table with ``df``, inserting in batches; no index column is added."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .options(**(props or {})).mode("overwrite").save())


def read_jdbc(spark: SparkSession, url: str, table: str, props: dict | None = None) -> DataFrame:
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("preferTimestampNTZ", True).options(**(props or {})).load())


# ---------------------------------------------------------------- jobs (spark, base folder)

def write_partitioned_clustered_job(spark: SparkSession, base: str) -> DataFrame:
    """Partitioned-by-dropoff-day copy of the yellow table, read back."""
    path = work_path(spark, "yellow_by_dropoff_day")
    write_partitioned_clustered(read_table(spark, base, "yellow_tripdata"), path)
    return spark.read.parquet(path)


def distinct_vendors_in_range_job(spark: SparkSession, base: str, first_day: str = "2024-03-01",
                                  last_day: str = "2024-03-15", copy: str | None = None) -> DataFrame:
    """Distinct vendors over dropoff days, read from the partitioned copy with a partition filter.

    ``copy`` is the folder of an existing copy; without it, one is written first.
    """
    path = copy or work_path(spark, "yellow_by_dropoff_day")
    if copy is None:
        write_partitioned_clustered(read_table(spark, base, "yellow_tripdata"), path)
    return distinct_vendors(read_day_partitions(spark, path, first_day, last_day), first_day, last_day,
                            DROPOFF_PARTITION)


def repartition_to_parquet_job(spark: SparkSession, base: str, files: int = 4) -> DataFrame:
    """The yellow table rewritten as exactly four files, read back."""
    path = work_path(spark, "yellow_four_files")
    write_n_files(read_table(spark, base, "yellow_tripdata"), path, files)
    return spark.read.parquet(path)


def publish_to_lake_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish every yellow month under a lake prefix and verify the counts."""
    yellow = read_table(spark, base, "yellow_tripdata")
    prefix = work_path(spark, "lake/yellow")
    publish_months(yellow, prefix)
    checked = verify_publication(spark, yellow, prefix)
    bad = checked.filter(F.col("source_rows") != F.col("published_rows")).limit(1).count()
    if bad:
        raise RuntimeError("published row counts differ from the source")
    return checked


def write_trips_jdbc_job(spark: SparkSession, base: str, url: str | None = None,
                         source_file: str = "green_tripdata_2024-11.csv.gz") -> DataFrame:
    """Replace the green month and zone tables in a database; read the trips back.

    Without ``url`` an embedded Derby database in the work folder is used,
    which only the local JVM can reach (local mode only).
    """
    if url is None:
        folder = work_path(spark, "jdbc").replace("file:", "", 1)
        url = f"jdbc:derby:{folder}/db;create=true"
    green = read_table(spark, base, "green_tripdata").filter(F.col("source_file") == source_file)
    zones = read_seed(spark, table_path(base, "taxi_zones"), ZONE_SCHEMA)
    write_jdbc(green, url, "green_taxi_data")
    write_jdbc(zones, url, "zones")
    return read_jdbc(spark, url, "green_taxi_data").select(green.columns)
