"""Monthly CSV files without declared types, as one typed raw table per service.

Each file is converted to Parquet once, as text, so no value is lost to a type
guessed from one month. Types are then taken from all months together: a code
written as 1 in some files and as 1.0 in others is a number everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators import writers
from taxilake.sources.files import infer_column_types, read_csv_text, source_file_name

MONTH = "file_month"
REPORT = "taxi_type string, column_name string, position int, column_type string, row_count bigint, null_count bigint"


def convert_text_months(spark: SparkSession, files: dict[str, str], path: str) -> list[str]:
    """Add the files (path by month, ``yyyy-MM``) whose months ``path`` lacks, as text columns; return those months."""
    stored = writers.stored_partitions(spark, path, MONTH)
    pending = sorted(set(files) - stored)
    if pending:
        rows = read_csv_text(spark, [files[m] for m in pending])
        month = F.regexp_extract(source_file_name(F.col("_source_path")), r"([0-9]{4}-[0-9]{2})", 1)
        writers.overwrite_partitions(rows.withColumn(MONTH, month).drop("_source_path"), path, MONTH)
    return pending


def build_raw_table(spark: SparkSession, text_path: str, path: str) -> list[tuple[str, str, int, int]]:
    """Replace the raw table at ``path`` with all converted months under inferred types; return its columns."""
    text = writers.read_table(spark, text_path, merge_schema=True).drop(MONTH)
    columns = infer_column_types(text)
    # The files hold wall-clock times without a zone.
    writers.overwrite(text.select([F.col(f"`{name}`").cast("timestamp_ntz" if kind == "timestamp" else kind).alias(name)
                                   for name, kind, _, _ in columns]), path)
    return columns


def build_raw_tables(spark: SparkSession, files: dict[str, dict[str, str]], root: str) -> DataFrame:
    """Convert new months and replace ``root/<service>`` for every service; report each table's columns.

    ``files`` has the path of each month's file by service and month.
    """
    report = []
    for service, months in files.items():
        convert_text_months(spark, months, f"{root}/text_{service}")
        columns = build_raw_table(spark, f"{root}/text_{service}", f"{root}/{service}")
        report += [(service, name, i, kind, rows, nulls) for i, (name, kind, rows, nulls) in enumerate(columns, 1)]
    return spark.createDataFrame(report, REPORT)


def _columns_sql(service: str) -> str:
    return f"""
SELECT '{service}' AS taxi_type, column_name, CAST(any_value(position) AS INT) AS position,
       CASE WHEN count(v) = 0 THEN 'string' WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+')) THEN 'bigint'
            WHEN bool_and(v IS NULL OR TRY_CAST(v AS DOUBLE) IS NOT NULL) THEN 'double'
            WHEN bool_and(v IS NULL OR TRY_CAST(v AS TIMESTAMP) IS NOT NULL) THEN 'timestamp' ELSE 'string' END AS column_type,
       count(*) AS row_count, count(*) - count(v) AS null_count
FROM (SELECT column_name, nullif(v, '') AS v
      FROM (SELECT CAST(COLUMNS(* EXCLUDE (source_file, extracted_at, taxi_type)) AS VARCHAR) FROM {service}_tripdata)
      UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
JOIN (SELECT column_name, row_number() OVER (ORDER BY column_index) AS position FROM duckdb_columns()
      WHERE table_name = '{service}_tripdata' AND column_name NOT IN ('source_file', 'extracted_at', 'taxi_type')) USING (column_name)
GROUP BY column_name"""


# The same report, from landed tables that hold the files' rows.
RAW_TABLE_COLUMNS_SQL = " UNION ALL ".join(_columns_sql(service) for service in ("yellow", "green", "fhv"))
