"""Interval pipeline: landed raw trips -> cleaned staging tables -> daily report.

Each run covers a half-open pickup interval ``[start, end)``. Cleaning keys
every trip with an MD5 trip hash, keeps the latest load of each trip and
replaces exactly that interval in the staging table, so a rerun or an
overlapping run leaves the table as one run over the union would. The report
replaces whole report days. Staging tables are partitioned by pickup day and
the report by report day, so a run rewrites only the days it covers.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxilake.functions.casts import lenient_code, null_if_negative
from taxilake.functions.keys import trip_hash
from taxilake.operators import quality as Q
from taxilake.operators import writers
from taxilake.operators.dedup import keep_first
from taxilake.operators.lookups import lookup
from taxilake.session import work_path
from taxilake.sources.seeds import INTERVAL_PAYMENT_SCHEMA, read_seed
from taxilake.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

STAGE_PARTITION = "pickup_day"
REPORT_PARTITION = "report_day"
HASH_FIELDS = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]
FHV_HASH_FIELDS = ["dispatching_base_num", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                   "dropoff_location_id"]

YELLOW_COLUMNS = ["trip_id", "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
                  "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance",
                  "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                  "total_amount", "payment_type", "payment_type_name", "extracted_at", "source_file", "taxi_type"]
GREEN_COLUMNS = ["trip_id", "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
                 "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance",
                 "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                 "improvement_surcharge", "total_amount", "payment_type", "payment_type_name", "extracted_at",
                 "source_file", "taxi_type"]
FHV_COLUMNS = ["trip_id", "dispatching_base_num", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
               "dropoff_location_id", "sr_flag", "affiliated_base_number", "extracted_at", "source_file", "taxi_type"]
REPORT_COLUMNS = ["report_date", "taxi_type", "payment_type_name", "trip_count", "total_amount",
                  "total_fare_amount", "total_tip_amount", "total_trip_distance", "avg_trip_distance"]
PICKUP_TIMES = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}


def utc_wall_clock(iso_text: str) -> F.Column:
    """ISO-8601 instant text (e.g. '...Z') to its UTC wall-clock time, whatever the session zone."""
    return F.expr("timestampadd(MICROSECOND, unix_micros(to_timestamp(`%s`)), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
                  % iso_text)


def _latest_load(df: DataFrame, key: str, extra_order: list[str]) -> DataFrame:
    """One row per key: latest load instant, then greatest file name, then ``extra_order`` ascending."""
    order = ([F.col("extracted_at").desc_nulls_last(), F.col("source_file").desc_nulls_last()]
             + [F.col(c).asc_nulls_last() for c in extra_order])
    return keep_first(df, [key], order)


def _payment_names(payments: DataFrame) -> DataFrame:
    return payments.select(F.col("payment_type_id").alias("payment_type"), "payment_type_name")


def _picked_up(ts_col: str, start: str | None, end: str | None) -> F.Column:
    """``[start, end)``, or every row without bounds.

    Where rows hold one interval alone, leaving the bounds out gives all intervals one plan, which Spark compiles once.
    """
    return F.lit(True) if start is None or end is None else writers.interval_predicate(ts_col, start, end)


def clean_yellow(raw: DataFrame, payments: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Cleaned, keyed, deduplicated yellow trips picked up in ``[start, end)``, or all without bounds."""
    rows = raw.filter(_picked_up("tpep_pickup_datetime", start, end)
                      & F.col("VendorID").isNotNull() & F.col("PULocationID").isNotNull()
                      & F.col("DOLocationID").isNotNull())
    typed = rows.select(
        F.col("VendorID").cast("int").alias("vendor_id"), F.col("RatecodeID").cast("int").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        "store_and_fwd_flag", F.col("passenger_count").cast("int"), "trip_distance",
        null_if_negative("fare_amount").alias("fare_amount"), "extra", "mta_tax",
        null_if_negative("tip_amount").alias("tip_amount"), "tolls_amount", "improvement_surcharge",
        null_if_negative("total_amount").alias("total_amount"), F.col("payment_type").cast("int"),
        utc_wall_clock("extracted_at").alias("extracted_at"), "source_file", "taxi_type")
    keyed = typed.withColumn("trip_id", trip_hash(typed, HASH_FIELDS))
    deduped = _latest_load(keyed, "trip_id", ["fare_amount", "total_amount", "tip_amount", "extra", "mta_tax",
                                              "tolls_amount", "improvement_surcharge", "passenger_count",
                                              "trip_distance", "rate_code_id", "payment_type",
                                              "store_and_fwd_flag", "taxi_type"])
    return lookup(deduped, _payment_names(payments), "payment_type", "left").select(YELLOW_COLUMNS)


def clean_green(raw: DataFrame, payments: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """As :func:`clean_yellow` for green trips; code text is read leniently ('1.0' is 1)."""
    rows = raw.filter(_picked_up("lpep_pickup_datetime", start, end)
                      & F.col("VendorID").isNotNull() & F.col("PULocationID").isNotNull()
                      & F.col("DOLocationID").isNotNull())
    typed = rows.select(
        F.col("VendorID").cast("int").alias("vendor_id"), lenient_code("RatecodeID").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        "store_and_fwd_flag", F.col("passenger_count").cast("int"), "trip_distance",
        lenient_code("trip_type").alias("trip_type"),
        null_if_negative("fare_amount").alias("fare_amount"), "extra", "mta_tax",
        null_if_negative("tip_amount").alias("tip_amount"), "tolls_amount", "ehail_fee", "improvement_surcharge",
        null_if_negative("total_amount").alias("total_amount"), lenient_code("payment_type").alias("payment_type"),
        utc_wall_clock("extracted_at").alias("extracted_at"), "source_file", "taxi_type")
    keyed = typed.withColumn("trip_id", trip_hash(typed, HASH_FIELDS))
    deduped = _latest_load(keyed, "trip_id", ["fare_amount", "total_amount", "tip_amount", "extra", "mta_tax",
                                              "tolls_amount", "ehail_fee", "improvement_surcharge",
                                              "passenger_count", "trip_distance", "rate_code_id", "trip_type",
                                              "payment_type", "store_and_fwd_flag", "taxi_type"])
    return lookup(deduped, _payment_names(payments), "payment_type", "left").select(GREEN_COLUMNS)


def clean_fhv(raw: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Cleaned for-hire dispatches in ``[start, end)``, keyed on the base exactly as stored."""
    rows = raw.filter(_picked_up("pickup_datetime", start, end)
                      & F.col("dispatching_base_num").isNotNull() & F.col("PULocationID").isNotNull()
                      & F.col("DOLocationID").isNotNull())
    typed = rows.select(
        "dispatching_base_num", "pickup_datetime", "dropoff_datetime",
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("SR_Flag").alias("sr_flag"), F.col("Affiliated_base_number").alias("affiliated_base_number"),
        utc_wall_clock("extracted_at").alias("extracted_at"), "source_file", "taxi_type")
    keyed = typed.withColumn("trip_id", trip_hash(typed, FHV_HASH_FIELDS))
    return _latest_load(keyed, "trip_id", ["sr_flag", "affiliated_base_number", "taxi_type"]).select(FHV_COLUMNS)


def daily_report(yellow: DataFrame, green: DataFrame, fhv: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Trips, charge sums and mean distance by (pickup day, service, payment name).

    For-hire rows count with payment name 'unknown' and zero amounts; a null
    payment name is its own group.
    """
    money = ["total_amount", "fare_amount", "tip_amount", "trip_distance"]
    cab = [df.select("pickup_datetime", "taxi_type", "payment_type_name", *money) for df in (yellow, green)]
    hire = fhv.select("pickup_datetime", "taxi_type", F.lit("unknown").alias("payment_type_name"),
                      *[F.lit(0.0).alias(c) for c in money])
    rows = cab[0].unionByName(cab[1]).unionByName(hire).filter(_picked_up("pickup_datetime", start, end))
    return (rows.groupBy(F.to_date("pickup_datetime").alias("report_date"), "taxi_type", "payment_type_name")
            .agg(F.count("*").cast("bigint").alias("trip_count"),
                 F.sum("total_amount").alias("total_amount"),
                 F.sum("fare_amount").alias("total_fare_amount"),
                 F.sum("tip_amount").alias("total_tip_amount"),
                 F.sum("trip_distance").alias("total_trip_distance"),
                 F.avg("trip_distance").alias("avg_trip_distance")))


# ---------------------------------------------------------------- stored pipeline

class IntervalPipeline:
    """The staging tables and the report of one deployment, under one folder."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], payments: DataFrame, root: str):
        self.spark, self.raw, self.root = spark, raw, root.rstrip("/")
        self.payments = payments
        self.stored: dict[str, set[str]] = {}
        self.schemas: dict[str, StructType] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _days_of(self, table: str, partition_by: str) -> set[str]:
        """Days that a table holds; its folder is listed once and each run then adds what it wrote."""
        if table not in self.stored:
            self.stored[table] = writers.stored_partitions(self.spark, self.path(table), partition_by)
        return self.stored[table]

    def _replace_days(self, table: str, rows: DataFrame, partition_by: str, start: str, end: str, sort_cols: list[str]) -> None:
        self.schemas[table] = rows.schema
        self.stored[table] = writers.replace_partitions(rows, self.path(table), partition_by, _days(start, end),
                                                        self._days_of(table, partition_by), sort_cols)

    def _stage(self, table: str, rows: DataFrame, start: str, end: str) -> None:
        part = rows.withColumn(STAGE_PARTITION, F.to_date("pickup_datetime"))
        if _is_whole_days(start, end):
            self._replace_days(table, part, STAGE_PARTITION, start, end, ["pickup_datetime"])
            return
        writers.replace_interval(self.spark, part, self.path(table), "pickup_datetime", start, end, STAGE_PARTITION, ["pickup_datetime"])
        self.stored.pop(table, None)

    def clean_yellow(self, start: str, end: str) -> None:
        self._stage("yellow_trips", clean_yellow(self.raw["yellow"], self.payments, start, end), start, end)

    def clean_green(self, start: str, end: str) -> None:
        self._stage("green_trips", clean_green(self.raw["green"], self.payments, start, end), start, end)

    def clean_fhv(self, start: str, end: str) -> None:
        self._stage("fhv_trips", clean_fhv(self.raw["fhv"], start, end), start, end)

    def staged(self, table: str, partition_filter=None) -> DataFrame:
        """A staging table; ``partition_filter`` on the day column prunes partitions at the scan."""
        cols = {"yellow_trips": YELLOW_COLUMNS, "green_trips": GREEN_COLUMNS, "fhv_trips": FHV_COLUMNS}[table]
        df = writers.read_table(self.spark, self.path(table))
        if partition_filter is not None:
            df = df.filter(partition_filter)
        return df.select(cols)

    def report(self, start: str, end: str) -> None:
        """Recompute the report for the whole days covering ``[start, end)`` and replace those days."""
        day_start, day_end = _whole_days(start, end)
        days = _days(day_start, day_end)
        staged = [self.staged_days(t, days) for t in ("yellow_trips", "green_trips", "fhv_trips")]
        rows = daily_report(*staged)
        self._replace_days("trips_report", rows.withColumn(REPORT_PARTITION, F.col("report_date")), REPORT_PARTITION,
                           day_start, day_end, ["report_date"])

    def staged_days(self, table: str, days: list[str]) -> DataFrame:
        """The staging rows of the given pickup days, reading only those partitions."""
        cols = {"yellow_trips": YELLOW_COLUMNS, "green_trips": GREEN_COLUMNS, "fhv_trips": FHV_COLUMNS}[table]
        held = self._days_of(table, STAGE_PARTITION).intersection(days)
        if not held:
            return self.spark.createDataFrame([], self._cleaned(table, days[0], days[0]).schema)
        return writers.read_partitions(self.spark, self.path(table), STAGE_PARTITION, held, self.schemas.get(table)).select(cols)

    def _cleaned(self, table: str, start: str, end: str, raw: dict[str, DataFrame] | None = None) -> DataFrame:
        """The (lazy) cleaning plan of one staging table; ``raw`` may hold the interval's raw rows alone."""
        raw, bounds = (self.raw, (start, end)) if raw is None else (raw, ())
        if table == "yellow_trips":
            return clean_yellow(raw["yellow"], self.payments, *bounds)
        if table == "green_trips":
            return clean_green(raw["green"], self.payments, *bounds)
        return clean_fhv(raw["fhv"], *bounds)

    def clean(self, start: str, end: str, raw: dict[str, DataFrame] | None = None) -> None:
        """Clean the three services for the interval; ``raw`` may hold its raw rows alone.

        The three cleanings are independent Spark jobs and are submitted
        together, so the cluster works on all of them at once.
        """
        def step(table: str) -> None:
            self._stage(table, self._cleaned(table, start, end, raw), start, end)

        with ThreadPoolExecutor(max_workers=3) as pool:
            list(pool.map(step, ("yellow_trips", "green_trips", "fhv_trips")))

    def run(self, start: str, end: str) -> None:
        """Clean the three services for the interval, then refresh the report."""
        self.clean(start, end)
        self.report(start, end)

    def backfill(self, intervals: list[tuple[str, str]], passes: int = 1) -> None:
        """Run intervals of whole days that do not overlap, in order, ``passes`` times.

        The raw tables are read once for all runs. A report reads the days
        of its own interval alone, so it is made while the next interval is cleaned.
        """
        with ThreadPoolExecutor(max_workers=3) as pool:
            parts = dict(zip(self.raw, pool.map(lambda service: self._split(service, intervals), self.raw)))
        with ThreadPoolExecutor(max_workers=1) as reports:
            last = None
            for i, (start, end) in list(enumerate(intervals)) * passes:
                self.clean(start, end, {service: rows[i] for service, rows in parts.items()})
                if last:
                    last.result()
                last = reports.submit(self.report, start, end)
            if last:
                last.result()

    def _split(self, service: str, intervals: list[tuple[str, str]]) -> list[DataFrame]:
        """The raw rows of each interval, laid out by one pass over the raw table.

        Landed files are not sorted by pickup, so each run would otherwise read the whole table.
        """
        raw, path = self.raw[service], work_path(self.spark, f"{service}_by_interval")
        number = F.coalesce(*[F.when(writers.interval_predicate(PICKUP_TIMES[service], *x), i) for i, x in enumerate(intervals)])
        raw.withColumn("_interval", number).filter("_interval is not null").write.partitionBy("_interval").parquet(path)
        held = writers.stored_partitions(self.spark, path, "_interval")
        return [self.spark.read.schema(raw.schema).parquet(f"{path}/_interval={i}") if str(i) in held
                else self.spark.createDataFrame([], raw.schema) for i in range(len(intervals))]

    def report_table(self) -> DataFrame:
        return writers.read_table(self.spark, self.path("trips_report")).select(REPORT_COLUMNS)


def _days(day_start: str, day_end: str) -> list[str]:
    first, last = dt.date.fromisoformat(day_start[:10]), dt.date.fromisoformat(day_end[:10])
    return [str(first + dt.timedelta(days=i)) for i in range((last - first).days)]


def _is_whole_days(start: str, end: str) -> bool:
    return all(dt.datetime.fromisoformat(x).time() == dt.time(0) for x in (start, end))


def _whole_days(start: str, end: str) -> tuple[str, str]:
    s = dt.datetime.fromisoformat(start)
    e = dt.datetime.fromisoformat(end)
    first = s.date()
    last = e.date() if e.time() == dt.time(0) else e.date() + dt.timedelta(days=1)
    return f"{first} 00:00:00", f"{last} 00:00:00"


def month_intervals(first_month: str, last_month: str) -> list[tuple[str, str]]:
    """``[first day, first day of next month)`` for every month in an inclusive range."""
    out = []
    y, m = map(int, first_month.split("-"))
    ly, lm = map(int, last_month.split("-"))
    while (y, m) <= (ly, lm):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append((f"{y:04d}-{m:02d}-01 00:00:00", f"{ny:04d}-{nm:02d}-01 00:00:00"))
        y, m = ny, nm
    return out


def report_checks(report: DataFrame) -> DataFrame:
    """Key columns of the report are not null; its counts, sums and means are not negative."""
    return Q.run_row_checks(report, [Q.not_null(c) for c in REPORT_COLUMNS[:3]] + [Q.non_negative(c) for c in REPORT_COLUMNS[3:]])


def staging_checks(yellow: DataFrame, green: DataFrame, fhv: DataFrame, report: DataFrame,
                   payments: DataFrame) -> DataFrame:
    """The declared checks of the interval stages -> (check_name, table_name, column_name, violations, status)."""
    def labelled(table: str, checks: DataFrame) -> DataFrame:
        return checks.select(F.col("test").alias("check_name"), F.lit(table).alias("table_name"),
                             "column_name", "violations")

    stage_cols = ["trip_id", "pickup_datetime", "pickup_location_id", "dropoff_location_id"]
    parts = []
    for table, df, extra, time_order in (("staging.yellow_trips", yellow, [], False),
                                         ("staging.green_trips", green, [], True),
                                         ("staging.fhv_trips", fhv, ["dispatching_base_num"], True)):
        row_checks = [Q.not_null(c) for c in stage_cols + extra]
        if time_order:
            row_checks.append(Q.dropoff_before_pickup("pickup_datetime", "dropoff_datetime"))
        parts.append(labelled(table, Q.run_row_checks(df, row_checks)))
        parts.append(labelled(table, Q.unique(df, "trip_id")))
        parts.append(labelled(table, Q.duplicate_rows_by_key(df, "trip_id")))
    parts.append(labelled("reports.trips_report", report_checks(report)))
    parts.append(labelled("ingestion.payment_lookup", Q.run_row_checks(
        payments, [Q.not_null("payment_type_id"), Q.not_null("payment_type_name")])))
    parts.append(labelled("ingestion.payment_lookup", Q.unique(payments, "payment_type_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return Q.with_status(out)


# ---------------------------------------------------------------- jobs (spark, base folder)

MARCH = ("2024-03-01 00:00:00", "2024-04-01 00:00:00")


def open_pipeline(spark: SparkSession, base: str, name: str = "interval") -> IntervalPipeline:
    raw = {svc: read_table(spark, base, f"{svc}_tripdata") for svc in ("yellow", "green", "fhv")}
    payments = read_seed(spark, table_path(base, "payment_lookup"), INTERVAL_PAYMENT_SCHEMA)
    return IntervalPipeline(spark, raw, payments, work_path(spark, name))


def violated(table: str, checks: DataFrame) -> list:
    """The checks with violations, each of them logged as a warning."""
    found = checks.filter(F.col("violations") > 0).collect()
    for r in found:
        log.warning("%s: %d violations of %s on %s", table, r.violations, r.test, r.column_name)
    return found


def _check_stage(pipe: IntervalPipeline, table: str) -> None:
    """Blocking checks of one staging table; the time-order check only reports."""
    df = pipe.staged(table)
    cols = ["trip_id", "pickup_datetime", "pickup_location_id", "dropoff_location_id"]
    if table == "fhv_trips":
        cols.append("dispatching_base_num")
    rules = [Q.not_null(c) for c in cols]
    if table != "yellow_trips":
        rules.append(Q.dropoff_before_pickup("pickup_datetime", "dropoff_datetime"))
    found = violated(table, Q.run_row_checks(df, rules).unionByName(Q.unique(df, "trip_id")))
    failed = [r for r in found if r.test != "valid_trip_time_order"]
    if failed:
        raise Q.ContractError(f"{table}: failed checks {failed}")


def clean_yellow_interval_job(spark: SparkSession, base: str, start: str = MARCH[0], end: str = MARCH[1]) -> DataFrame:
    """Clean one interval of yellow trips into the staging table; return the table."""
    pipe = open_pipeline(spark, base)
    pipe.clean_yellow(start, end)
    _check_stage(pipe, "yellow_trips")
    return pipe.staged("yellow_trips")


def clean_green_interval_job(spark: SparkSession, base: str, start: str = MARCH[0], end: str = MARCH[1]) -> DataFrame:
    """Clean one interval of green trips into the staging table; return the table."""
    pipe = open_pipeline(spark, base)
    pipe.clean_green(start, end)
    _check_stage(pipe, "green_trips")
    return pipe.staged("green_trips")


def clean_fhv_interval_job(spark: SparkSession, base: str, start: str = MARCH[0], end: str = MARCH[1]) -> DataFrame:
    """Clean one interval of for-hire dispatches into the staging table; return the table."""
    pipe = open_pipeline(spark, base)
    pipe.clean_fhv(start, end)
    _check_stage(pipe, "fhv_trips")
    return pipe.staged("fhv_trips")


def daily_trips_report_job(spark: SparkSession, base: str, start: str = MARCH[0], end: str = MARCH[1]) -> DataFrame:
    """Clean the three services for one interval and write the daily report; return it.

    Violated checks are logged and block nothing: trips without a payment name are a valid group.
    """
    pipe = open_pipeline(spark, base)
    pipe.run(start, end)
    violated("trips_report", report_checks(pipe.report_table()))
    return pipe.report_table()


def interval_checks_job(spark: SparkSession, base: str, start: str = MARCH[0], end: str = MARCH[1]) -> DataFrame:
    """Run one interval and report every declared check of its tables."""
    pipe = open_pipeline(spark, base)
    pipe.run(start, end)
    return staging_checks(pipe.staged("yellow_trips"), pipe.staged("green_trips"), pipe.staged("fhv_trips"),
                          pipe.report_table(), pipe.payments)


def interval_backfill_job(spark: SparkSession, base: str, first_month: str = "2023-01",
                          last_month: str = "2024-12", passes: int = 2) -> DataFrame:
    """Run the pipeline month by month over a range, ``passes`` times; return the report."""
    pipe = open_pipeline(spark, base, "interval_backfill")
    pipe.backfill(month_intervals(first_month, last_month), passes)
    return pipe.report_table()


def delete_insert_trips_job(spark: SparkSession, base: str) -> DataFrame:
    """Stage March yellow trips, then apply the 15 March - 15 April batch by delete + insert."""
    pipe = open_pipeline(spark, base, "delete_insert")
    pipe.clean_yellow(*MARCH)
    batch = clean_yellow(pipe.raw["yellow"], pipe.payments, "2024-03-15 00:00:00", "2024-04-15 00:00:00")
    batch = batch.withColumn(STAGE_PARTITION, F.to_date("pickup_datetime"))
    writers.delete_insert(spark, batch, pipe.path("yellow_trips"), ["trip_id"], STAGE_PARTITION,
                          ["pickup_datetime"])
    return pipe.staged("yellow_trips")


def warehouse_report_reconciliation_job(spark: SparkSession, base: str, start: str = MARCH[0],
                                        end: str = MARCH[1]) -> DataFrame:
    """Daily trips per service in the warehouse fact against the interval report."""
    from taxilake.plans import warehouse

    fact = warehouse.build_fact(warehouse.load_inputs(spark, base))
    fact_days = (fact.filter(writers.interval_predicate("pickup_datetime", start, end)
                             & F.col("service_type").isin("Yellow", "Green"))
                 .groupBy(F.to_date("pickup_datetime").alias("report_date"),
                          F.lower("service_type").alias("service"))
                 .agg(F.count("*").cast("bigint").alias("fact_trips")))
    pipe = open_pipeline(spark, base, "reconciliation")
    pipe.run(start, end)
    report_days = (pipe.report_table()
                   .filter(writers.interval_predicate("report_date", start, end)
                           & F.col("taxi_type").isin("yellow", "green"))
                   .groupBy("report_date", F.col("taxi_type").alias("service"))
                   .agg(F.sum("trip_count").cast("bigint").alias("report_trips")))
    both = fact_days.join(report_days, ["report_date", "service"], "full")
    return both.select("report_date", "service",
                       F.coalesce("fact_trips", F.lit(0)).cast("bigint").alias("fact_trips"),
                       F.coalesce("report_trips", F.lit(0)).cast("bigint").alias("report_trips"),
                       (F.coalesce("fact_trips", F.lit(0)) - F.coalesce("report_trips", F.lit(0)))
                       .cast("bigint").alias("difference"))
