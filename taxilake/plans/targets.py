"""The whole warehouse for a target: production with all trips, development with a short staging interval.

Both targets run the same models in the same order and differ in their staging
filter alone, which reaches the scans. Each target has its own folder, so a
development build never touches production tables. Staging models and their
union are views on the raw files; what is built on them is stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators import writers
from taxilake.plans import warehouse as W
from taxilake.session import work_path


@dataclass(frozen=True)
class Target:
    """A deployment of the warehouse; ``staging`` keeps pickups in ``[start, end)``, or all of them."""
    name: str
    staging: tuple[str, str] | None = None


PROD = Target("prod")
DEV = Target("dev", ("2023-01-01", "2023-02-01"))


def build_target(spark: SparkSession, inputs: dict[str, DataFrame], root: str, target: Target) -> dict[str, DataFrame]:
    """Build all models of a target in order of dependency; return them by name."""
    folder = f"{root}/{target.name}"

    def stored(name: str, df: DataFrame) -> DataFrame:
        writers.overwrite(df, f"{folder}/{name}")
        return writers.read_table(spark, f"{folder}/{name}")

    models = {"stage_green_trips": W.stage_green(inputs["green"], target.staging),
              "stage_yellow_trips": W.stage_yellow(inputs["yellow"], target.staging),
              "stage_fhv_trips": W.stage_fhv(inputs["fhv"], target.staging)}
    models["union_trips"] = W.union_trips(models["stage_green_trips"], models["stage_yellow_trips"])
    models["enrich_dedup_trips"] = stored("enrich_dedup_trips", W.enrich_dedup(models["union_trips"], inputs["payments"]))
    models["dim_zones"] = stored("dim_zones", W.dim_zones(inputs["zones"]))
    W.write_fact(spark, W.fact_trips(models["enrich_dedup_trips"], models["dim_zones"]), f"{folder}/build_trip_fact")
    models["build_trip_fact"] = W.read_fact(spark, f"{folder}/build_trip_fact")
    models["dim_vendors"] = stored("dim_vendors", W.dim_vendors(models["build_trip_fact"]))
    models["monthly_zone_revenue"] = stored("monthly_zone_revenue", W.monthly_zone_revenue(models["build_trip_fact"]))
    return models


def model_contents(target: str, models: dict[str, DataFrame]) -> DataFrame:
    """Rows, first and last pickup and total amount of each model; null where a model has no such column."""
    out = None
    for name, df in models.items():
        def over(columns: list[str], aggregate, kind: str) -> F.Column:
            found = [c for c in columns if c in df.columns]
            return (aggregate(found[0]) if found else F.lit(None)).cast(kind)

        row = df.agg(F.count("*").alias("row_count"), over(["pickup_datetime"], F.min, "timestamp_ntz").alias("first_pickup"),
                     over(["pickup_datetime"], F.max, "timestamp_ntz").alias("last_pickup"),
                     over(["total_amount", "revenue_monthly_total_amount"], F.sum, "double").alias("total_amount"))
        row = row.select(F.lit(target).alias("target"), F.lit(name).alias("model"), *row.columns)
        out = row if out is None else out.unionByName(row)
    return out


def build_warehouse_targets_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the production and the development warehouse; report what each model holds."""
    inputs, root = W.load_inputs(spark, base), work_path(spark, "warehouse_targets")
    prod, dev = (model_contents(t.name, build_target(spark, inputs, root, t)) for t in (PROD, DEV))
    return prod.unionByName(dev)
