"""The trip fact and the revenue mart, kept current one file month at a time.

A file month mostly brings trips of its own month and a few late ones. A trip's
key holds its pickup time, so every copy of a trip lies in one pickup month:
only the months in the file are read, and only those with new or better copies
are written. The mart of a month depends on that month's trips alone and is
made anew with them. After each load both tables equal a full build over all
files so far; loading a file again changes nothing, and completes a load that
stopped halfway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.functions.time import month_start
from taxilake.operators import writers
from taxilake.plans import warehouse as W
from taxilake.session import work_path
from taxilake.sources.files import month_sequence

REPORT = "file_month date, service_type string, revenue_month date, added_trips long, revised_trips long, revenue_change decimal(28,3)"
# A stored trip counts as revised when one of these changes.
REVISED = ["dropoff_datetime", "dropoff_location_id", "total_amount"]
# The fact reads an unknown payment as 0, but copies are compared by what their files say.
UNPAID = "payment_unknown"


class MonthlyWarehouse:
    """The stored fact and mart of one deployment, both partitioned by pickup month, under one folder."""

    def __init__(self, spark: SparkSession, root: str, zones: DataFrame, payments: DataFrame):
        self.spark, self.fact, self.mart = spark, f"{root}/fact_trips", f"{root}/monthly_zone_revenue"
        self.zones, self.payments = W.dim_zones(zones), payments
        self.months = writers.stored_partitions(spark, self.fact, W.FACT_PARTITION)

    def _stored(self, months: set[str]) -> DataFrame:
        return writers.read_partitions(self.spark, self.fact, W.FACT_PARTITION, months, self.schema)

    def load(self, green: DataFrame, yellow: DataFrame) -> DataFrame:
        """Merge raw trips into both tables; what changed, by service and pickup month."""
        union = W.union_trips(W.stage_green(green), W.stage_yellow(yellow)).withColumn(UNPAID, F.col("payment_type").isNull())
        trips = W.fact_trips(W.enrich_dedup(union, self.payments, (UNPAID,)), self.zones, (UNPAID,))
        batch, months = writers.stage_partitioned(W.with_month_partition(trips), W.FACT_PARTITION)
        self.schema = batch.schema
        changes, changed = writers.stage_partitioned(self._changes(batch, months & self.months), W.FACT_PARTITION)
        new = changes.select(self.schema.fieldNames())
        held = changed & self.months
        if held:
            new = new.unionByName(self._stored(held).join(writers.by_shuffle(changes.select("trip_id")), "trip_id", "left_anti"))
        if changed:
            self.months |= writers.overwrite_partitions(new, self.fact, W.FACT_PARTITION, ["pickup_datetime"])
        if months:
            mart = W.monthly_zone_revenue(self._stored(months)).withColumn(W.FACT_PARTITION, F.date_format("revenue_month", "yyyy-MM"))
            writers.overwrite_partitions(mart, self.mart, W.FACT_PARTITION)
        added = F.col("was").isNull()
        revised = ~added & ~F.forall(F.array(*[F.col(c).eqNullSafe(F.col(f"was.{c}")) for c in REVISED]), lambda same: same)
        amount, before = (F.coalesce(c, F.lit(0)) for c in ("total_amount", "was.total_amount"))
        return (changes.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month"))
                .agg(F.count_if(added).alias("added_trips"), F.count_if(revised).alias("revised_trips"),
                     F.sum(amount - before).cast("decimal(28,3)").alias("revenue_change"))
                .where("added_trips + revised_trips > 0"))

    def _changes(self, batch: DataFrame, months: set[str]) -> DataFrame:
        """Batch trips that are new or come before their stored copy; ``was`` holds that copy's values."""
        kept = F.struct(*REVISED)
        both = batch.withColumn("was", F.lit(None).cast(batch.select(kept.alias("k")).schema["k"].dataType)).withColumn("stored", F.lit(False))
        if months:
            copies = self._stored(months).join(writers.by_shuffle(batch.select("trip_id")), "trip_id", "left_semi")
            both = both.unionByName(copies.withColumn("was", kept).withColumn("stored", F.lit(True)))
        trip = Window.partitionBy("trip_id")
        order = [F.when(~F.col(UNPAID), F.col(c)) if c == "payment_type" else F.col(c) for c in W.DEDUP_ORDER]
        first = F.row_number().over(trip.orderBy(*[c.asc_nulls_last() for c in order], F.desc("stored")))
        return (both.withColumns({"place": first, "was": F.max("was").over(trip)})
                .where("place = 1 and not stored").drop("place", "stored"))

    def fact_table(self) -> DataFrame:
        return W.read_fact(self.spark, self.fact)

    def mart_table(self) -> DataFrame:
        return writers.read_table(self.spark, self.mart).drop(W.FACT_PARTITION)


def file_rows(raw: DataFrame, month: str) -> DataFrame:
    """Landed rows whose file name carries ``month`` (yyyy-MM)."""
    return raw.where(F.col("source_file").contains(month))


def backfill_warehouse_job(spark: SparkSession, base: str, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Load the file months of yellow and green trips in order; what each of them changed."""
    inputs = W.load_inputs(spark, base)
    tables = MonthlyWarehouse(spark, work_path(spark, "warehouse_months"), inputs["zones"], inputs["payments"])
    report = []
    for month in month_sequence(first, last):
        done = tables.load(file_rows(inputs["green"], month), file_rows(inputs["yellow"], month))
        # One row for each service and pickup month.
        report += done.select(F.to_date(F.lit(f"{month}-01")), "*").collect()
    return spark.createDataFrame(report, REPORT)
