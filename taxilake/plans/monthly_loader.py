"""Monthly loader: one CSV file per run into a cumulative table, safe to rerun.

Each load empties a staging table, reads the file positionally into declared
types (failing on malformed lines), stamps every row with a hash of seven
fields and the file name, and inserts only rows whose hash the target does not
hold yet. Rows are compared with the target only, so repeats inside one file
all land; loading the same file again inserts nothing.

The hash covers the pickup time, so equal rows share a pickup month. The target
is partitioned by it, and a load reads the keys of the months in its file alone:
a month costs the same whatever the table holds from other months.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taxilake.functions.keys import row_hash
from taxilake.operators import writers
from taxilake.sources.files import FILE_SCHEMAS, file_name, month_sequence, path_exists

# Ids kept as text by the loader, as the file carries them.
TEXT_IDS = ("VendorID", "RatecodeID", "PULocationID", "DOLocationID", "payment_type", "trip_type")
HASH_FIELDS = {
    "yellow": ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
               "fare_amount", "trip_distance"],
    "green": ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
              "fare_amount", "trip_distance"],
}

MONTH_PARTITION = "pickup_month"


def loader_schema(service: str) -> StructType:
    """The declared file layout with vendor, rate code and zone ids as text."""
    keep_int = {"payment_type"} if service == "yellow" else set()
    return StructType([StructField(f.name, StringType() if f.name in TEXT_IDS and f.name not in keep_int
                                   else f.dataType) for f in FILE_SCHEMAS[service].fields])


class MonthlyLoader:
    """Cumulative table of one service plus its staging table, under ``root``."""

    def __init__(self, spark: SparkSession, service: str, root: str):
        self.spark, self.service, self.root = spark, service, root.rstrip("/")
        self.target = f"{self.root}/{service}_tripdata"
        self.staging = f"{self.root}/{service}_tripdata_staging"
        self.schema = loader_schema(service)
        self.stamped = StructType([StructField("unique_row_id", StringType()), StructField("filename", StringType()),
                                   *self.schema.fields, StructField(MONTH_PARTITION, StringType())])
        self.months: set[str] | None = None

    def columns(self) -> list[str]:
        return ["unique_row_id", "filename", *self.schema.fieldNames()]

    def ensure_tables(self) -> None:
        """Create the target and staging tables when absent, and list the target's months once."""
        empty = self.spark.createDataFrame([], self.stamped)
        if not path_exists(self.spark, self.target):
            empty.write.partitionBy(MONTH_PARTITION).parquet(self.target)
        if not path_exists(self.spark, self.staging):
            empty.write.parquet(self.staging)
        if self.months is None:
            self.months = writers.stored_partitions(self.spark, self.target, MONTH_PARTITION)

    def load(self, path: str, filename: str) -> writers.Inserted:
        """Load one file: reset staging, stamp rows, insert the new ones."""
        self.ensure_tables()
        rows = (self.spark.read.schema(self.schema).option("header", True).option("mode", "FAILFAST")
                .option("nullValue", "").csv(path))
        pickup = HASH_FIELDS[self.service][1]
        stamped = rows.withColumns({
            "unique_row_id": row_hash(rows, HASH_FIELDS[self.service]),
            "filename": F.lit(filename),
            MONTH_PARTITION: F.date_format(pickup, "yyyy-MM"),
        }).select(self.stamped.fieldNames())
        in_file = Observation()
        (stamped.observe(in_file, F.collect_set(writers.partition_names(MONTH_PARTITION)).alias("months"))
         .write.mode("overwrite").parquet(self.staging))
        staged = self.spark.read.schema(self.stamped).parquet(self.staging)
        done = writers.insert_new_partitioned_keys(self.spark, staged, self.target, "unique_row_id", MONTH_PARTITION,
                                                   self.months.intersection(in_file.get["months"]))
        self.months |= done.partitions
        return done

    def table(self) -> DataFrame:
        return self.spark.read.schema(self.stamped).parquet(self.target).select(self.columns())


def run_months(spark: SparkSession, root: str, path_template: str, services: list[str], first: str, last: str,
               passes: int) -> list[tuple[int, str, str, writers.Inserted]]:
    """Load every month of every service in order, ``passes`` times; pass, service, file and outcome of each load.

    Services have separate targets and load concurrently; months of one service
    load in order. A month whose file is missing is skipped.
    """
    def run(service: str) -> list[tuple[int, str, str, writers.Inserted]]:
        loader, done = MonthlyLoader(spark, service, root), []
        for number in range(1, passes + 1):
            for month in month_sequence(first, last):
                name = file_name(service, month, ".csv")
                path = path_template.format(name=name, month=month, service=service)
                if path_exists(spark, path):
                    done.append((number, service, name, loader.load(path, name)))
        return done

    with ThreadPoolExecutor(max_workers=len(services)) as pool:
        return [load for loads in pool.map(run, services) for load in loads]


def backfill(spark: SparkSession, root: str, path_template: str, services: list[str], first: str, last: str,
             passes: int = 2) -> DataFrame:
    """Rows that every file of a backfill added to its table; a file that adds nothing has zero."""
    added: dict[tuple[str, str], int] = {}
    for _, service, name, done in run_months(spark, root, path_template, services, first, last, passes):
        added[service, name] = added.get((service, name), 0) + done.rows_inserted
    return spark.createDataFrame([(*k, n) for k, n in sorted(added.items())], "taxi string, filename string, rows_inserted long")


def backfill_growth(spark: SparkSession, root: str, path_template: str, services: list[str], first: str, last: str,
                    passes: int = 2) -> DataFrame:
    """What each load of a backfill added, and which part of the stored table it read.

    ``rows_read`` and ``bytes_read`` are the stored keys that the load compared
    with its file, counted while it ran. If loads grew with history, they would
    follow ``target_rows``.
    """
    rows, held = [], dict.fromkeys(services, 0)
    for number, service, name, done in run_months(spark, root, path_template, services, first, last, passes):
        rows.append((number, service, name, held[service], done.rows_inserted, done.rows_read, done.bytes_read))
        held[service] += done.rows_inserted
    return spark.createDataFrame(rows, "pass int, taxi string, filename string, target_rows long, rows_inserted long, "
                                       "rows_read long, bytes_read long")
