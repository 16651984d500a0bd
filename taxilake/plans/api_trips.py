"""Trips ingested from the paged endpoint and the questions asked of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators import writers
from taxilake.session import work_path
from taxilake.sources.paged_api import RECORD_SCHEMA, decode_records, pages_before_first_empty
from taxilake.sources.tables import read_table


def ingest(pages: DataFrame) -> DataFrame:
    """Records of every page before the first empty one."""
    return decode_records(pages_before_first_empty(pages))


def dataset_time_range(trips: DataFrame) -> DataFrame:
    """First pickup and last dropoff (nulls skipped)."""
    return trips.agg(F.min("trip_pickup_date_time").alias("start_time"),
                     F.max("trip_dropoff_date_time").alias("end_time"))


def credit_card_share(trips: DataFrame, label: str = "Credit") -> DataFrame:
    """Share of rows whose payment type is exactly ``label``; nulls count in the denominator."""
    return trips.agg(F.try_divide(F.count_if(F.col("payment_type") == label).cast("double"),
                                  F.count("*").cast("double")).alias("credit_share"))


def total_tips(trips: DataFrame) -> DataFrame:
    """Sum of tips over non-null values; null when there is none."""
    return trips.agg(F.sum("tip_amt").cast("double").alias("total_tips"))


def ingest_paged_api_job(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the fetched pages into a table; return the table."""
    path = work_path(spark, "api_trips")
    writers.overwrite(ingest(read_table(spark, base, "api_pages")), path)
    return spark.read.parquet(path)


# Pages are stored in groups of this many, so a run rewrites those it has read.
PAGES_PER_GROUP = 500


def store_run(spark: SparkSession, pages: DataFrame, run: int, path: str) -> None:
    """Let the pages that a run reads replace what is stored for their numbers; others stay."""
    trips = ingest(pages).select(F.lit(run).cast("long").alias("run"), "*", F.expr(f"page div {PAGES_PER_GROUP}").alias("page_group"))
    writers.delete_insert(spark, trips, path, ["page"], "page_group")


def refresh_api_trips_job(spark: SparkSession, base: str) -> DataFrame:
    """Ingest run after run of a growing endpoint; the stored trips after the last one."""
    runs, path = read_table(spark, base, "api_page_runs"), work_path(spark, "api_trips_refreshed")
    for run in sorted(r.run for r in runs.select("run").distinct().collect()):
        store_run(spark, runs.where(F.col("run") == run), run, path)
    return writers.read_table(spark, path).select("run", "page", *RECORD_SCHEMA.fieldNames())


def api_dataset_time_range_job(spark: SparkSession, base: str) -> DataFrame:
    """Time range of the ingested trips."""
    return dataset_time_range(ingest(read_table(spark, base, "api_pages")))


def api_credit_card_share_job(spark: SparkSession, base: str) -> DataFrame:
    """Credit share of the ingested trips."""
    return credit_card_share(ingest(read_table(spark, base, "api_pages")))


def api_total_tips_job(spark: SparkSession, base: str) -> DataFrame:
    """Total tips of the ingested trips."""
    return total_tips(ingest(read_table(spark, base, "api_pages")))
