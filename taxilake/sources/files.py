"""Monthly trip files: typed CSV reads, month ranges, lineage and drifting Parquet.

A service publishes one file per month, ``<service>_tripdata_<yyyy-MM>``. A
path template maps a month to its file (a plain file, or a folder of parts as
Spark writes them); every read of several months is one multi-path scan.
"""

from __future__ import annotations

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType,
                               StructField, StructType, TimestampNTZType, ByteType)

_DOUBLE, _INT, _STR, _TS = DoubleType(), IntegerType(), StringType(), TimestampNTZType()

# Column layout of the monthly files of each service, in file order.
FILE_SCHEMAS = {
    "yellow": StructType([StructField(n, t) for n, t in [
        ("VendorID", _INT), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
        ("passenger_count", _INT), ("trip_distance", _DOUBLE), ("RatecodeID", _INT),
        ("store_and_fwd_flag", _STR), ("PULocationID", _INT), ("DOLocationID", _INT), ("payment_type", _INT),
        ("fare_amount", _DOUBLE), ("extra", _DOUBLE), ("mta_tax", _DOUBLE), ("tip_amount", _DOUBLE),
        ("tolls_amount", _DOUBLE), ("improvement_surcharge", _DOUBLE), ("total_amount", _DOUBLE),
        ("congestion_surcharge", _DOUBLE)]]),
    "green": StructType([StructField(n, t) for n, t in [
        ("VendorID", _INT), ("lpep_pickup_datetime", _TS), ("lpep_dropoff_datetime", _TS),
        ("store_and_fwd_flag", _STR), ("RatecodeID", _STR), ("PULocationID", _INT), ("DOLocationID", _INT),
        ("passenger_count", _INT), ("trip_distance", _DOUBLE), ("fare_amount", _DOUBLE), ("extra", _DOUBLE),
        ("mta_tax", _DOUBLE), ("tip_amount", _DOUBLE), ("tolls_amount", _DOUBLE), ("ehail_fee", _DOUBLE),
        ("improvement_surcharge", _DOUBLE), ("total_amount", _DOUBLE), ("payment_type", _STR),
        ("trip_type", _STR), ("congestion_surcharge", _DOUBLE)]]),
    "fhv": StructType([StructField(n, t) for n, t in [
        ("dispatching_base_num", _STR), ("pickup_datetime", _TS), ("dropoff_datetime", _TS),
        ("PULocationID", _INT), ("DOLocationID", _INT), ("SR_Flag", _STR), ("Affiliated_base_number", _STR)]]),
}
FILE_NAME = re.compile(r"([a-z]+_tripdata_\d{4}-\d{2}\.[a-z.]+?)(?:/|$)")


def month_sequence(start: str | None, end: str | None) -> list[str]:
    """``yyyy-MM`` for every month from the start's month to the end's month, inclusive.

    Bounds may be dates or months. A missing bound or an empty range raises.
    """
    if not start or not end:
        raise ValueError("both a start and an end are required")
    s = dt.date.fromisoformat(start[:7] + "-01")
    e = dt.date.fromisoformat(end[:7] + "-01")
    if e < s:
        raise ValueError(f"empty month range {start} .. {end}")
    months = []
    while s <= e:
        months.append(f"{s:%Y-%m}")
        s = (s.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return months


def file_name(service: str, month: str, suffix: str = ".csv.gz") -> str:
    return f"{service}_tripdata_{month}{suffix}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def source_file_name(path_col: Column) -> Column:
    """The monthly file name inside a file path (the path may end in the file or in parts under it)."""
    return F.regexp_extract(path_col, r"([a-z]+_tripdata_\d{4}-\d{2}\.[a-z]+(?:\.gz)?)", 1)


def read_csv_typed(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Headed CSV read positionally into ``schema``; a malformed line fails the job.

    Only an empty field is null, so text such as 'NA' stays text. The source
    file name is kept in ``_source_path``.
    """
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("enforceSchema", True).option("nullValue", "").csv(paths)
            .withColumn("_source_path", F.col("_metadata.file_path")))


def read_csv_text(spark: SparkSession, paths: list[str], threads: int = 16) -> DataFrame:
    """Headed CSV files as text columns, matched by the names in each file's own header.

    Headers are read in parallel, and files with equal headers form one scan. An
    empty field is null, as is a column that a file lacks; every line stays. The
    file's path is kept in ``_source_path``.
    """
    with ThreadPoolExecutor(max_workers=threads) as pool:
        headers = list(pool.map(lambda p: tuple(spark.read.option("header", True).csv(p).columns), paths))
    out = None
    for header in dict.fromkeys(headers):
        schema = StructType([StructField(name, StringType()) for name in header])
        part = read_csv_typed(spark, [p for p, h in zip(paths, headers) if h == header], schema)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


# Types that text columns may have, narrowest first; the bits tell which kinds of values a column holds.
_WHOLE, _NUMBER, _TIME, _TEXT = 1, 2, 4, 8


def infer_column_types(text: DataFrame) -> list[tuple[str, str, int, int]]:
    """Name, narrowest type, rows and nulls of each text column, from all of its values in one pass.

    Types are ``bigint`` (whole numbers), ``double`` (numbers), ``timestamp``
    (``yyyy-MM-dd HH:mm:ss``) and ``string``, also for a column of nulls alone.
    """
    def kind(name: str) -> Column:
        c = F.col(f"`{name}`")
        return (F.when(c.isNull(), F.lit(None))
                .when(c.rlike(r"^[+-]?[0-9]+$") & c.try_cast("bigint").isNotNull(), F.lit(_WHOLE))
                .when(c.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), F.lit(_NUMBER))
                .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & c.try_cast("timestamp_ntz").isNotNull(), F.lit(_TIME))
                .otherwise(F.lit(_TEXT)))

    found = text.agg(F.count("*"), *[x for c in text.columns for x in (F.bit_or(kind(c)), F.count(f"`{c}`"))]).first()
    types = {_WHOLE: "bigint", _NUMBER: "double", _WHOLE | _NUMBER: "double", _TIME: "timestamp"}
    return [(c, types.get(found[1 + 2 * i], "string"), found[0], found[0] - found[2 + 2 * i]) for i, c in enumerate(text.columns)]


def snake_case(name: str) -> str:
    """'VendorID' -> 'vendor_id', 'PULocationID' -> 'pu_location_id', 'RatecodeID' -> 'ratecode_id'."""
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return s.lower()


def snake_names(columns: list[str]) -> list[str]:
    """Snake-case names for ``columns``; two columns mapping to one name is an error."""
    new = [snake_case(c) for c in columns]
    if len(set(new)) != len(new):
        raise ValueError(f"column names collide in snake case: {columns}")
    return new


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake case."""
    return df.toDF(*snake_names(df.columns))


def extracted_at_now() -> str:
    """One ISO-8601 UTC instant for a whole load run."""
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"


def land_months(spark: SparkSession, service: str, start: str | None, end: str | None, path_template: str,
                extracted_at: str | None = None) -> DataFrame:
    """Every monthly file of a service from start to end month as landed raw rows.

    ``path_template`` has ``{name}`` (the file name) and may use ``{month}``.
    Rows keep their values; names become snake case; lineage columns
    ``extracted_at`` (shared by the run), ``source_file`` and ``taxi_type`` are added.
    Any missing file raises before anything is read.
    """
    months = month_sequence(start, end)
    paths = [path_template.format(name=file_name(service, m), month=m) for m in months]
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"missing monthly files: {missing}")
    raw = read_csv_typed(spark, paths, FILE_SCHEMAS[service])
    columns = FILE_SCHEMAS[service].fieldNames()
    run_instant = extracted_at or extracted_at_now()
    return raw.select(*[F.col(c).alias(n) for c, n in zip(columns, snake_names(columns))],
                      F.lit(run_instant).alias("extracted_at"),
                      source_file_name(F.col("_source_path")).alias("source_file"),
                      F.lit(service).alias("taxi_type"))


# ---------------------------------------------------------------- drifting Parquet schemas

_WIDEN_ORDER = [ByteType(), ShortType(), IntegerType(), LongType(), FloatType(), DoubleType()]


def widen(a: DataType, b: DataType, column: str) -> DataType:
    """The common type of two file types for one column; non-numeric differences raise."""
    if a == b:
        return a
    if a in _WIDEN_ORDER and b in _WIDEN_ORDER:
        return max(a, b, key=_WIDEN_ORDER.index) if not (LongType() in (a, b) and FloatType() in (a, b)) \
            else DoubleType()
    raise TypeError(f"column {column}: cannot widen {a.simpleString()} and {b.simpleString()}")


def read_drifting_parquet(spark: SparkSession, paths: list[str], threads: int = 16) -> DataFrame:
    """Read Parquet files whose schemas drift, matching columns by name.

    Footers are read in parallel and files with equal schemas form one scan.
    Types widen (int -> long -> double); a column missing from a file is null;
    types that cannot widen raise.
    """
    with ThreadPoolExecutor(max_workers=threads) as pool:
        schemas = list(pool.map(lambda p: spark.read.parquet(p).schema, paths))
    groups: dict[str, tuple[StructType, list[str]]] = {}
    for path, schema in zip(paths, schemas):
        groups.setdefault(schema.json(), (schema, []))[1].append(path)
    target: dict[str, DataType] = {}
    for schema, _ in groups.values():
        for f in schema.fields:
            target[f.name] = widen(target[f.name], f.dataType, f.name) if f.name in target else f.dataType
    frames = []
    for schema, group_paths in groups.values():
        df = spark.read.schema(schema).parquet(*group_paths)
        frames.append(df.select([F.col(f.name).cast(target[f.name]).alias(f.name) for f in schema.fields]))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out.select([F.col(n).cast(t).alias(n) for n, t in target.items()])
