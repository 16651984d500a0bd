"""A page-numbered JSON endpoint of unknown length.

Pages 1, 2, 3, ... are requested until the first page that is missing or holds
an empty JSON array; pages after it are ignored even if they hold records.

The ``paged_json`` data source fetches ranges of page numbers on the executors.
:func:`read_pages` stores what it fetched, and :func:`pages_before_first_empty`
finds the stop page among stored pages with joins and one aggregate.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField, StructType)

# Fields of one trip record returned by the endpoint.
RECORD_SCHEMA = StructType([
    StructField("vendor_name", StringType()),
    StructField("trip_pickup_date_time", StringType()),
    StructField("trip_dropoff_date_time", StringType()),
    StructField("passenger_count", LongType()),
    StructField("trip_distance", DoubleType()),
    StructField("payment_type", StringType()),
    StructField("fare_amt", DoubleType()),
    StructField("surcharge", DoubleType()),
    StructField("mta_tax", DoubleType()),
    StructField("tip_amt", DoubleType()),
    StructField("tolls_amt", DoubleType()),
    StructField("total_amt", DoubleType()),
    StructField("store_and_forward", LongType()),
])
PAGE_SCHEMA = StructType([StructField("page", LongType()), StructField("body", StringType())])
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _is_empty(body: F.Column) -> F.Column:
    return F.coalesce(F.size(F.from_json(body, ArrayType(StringType()))) == 0, F.lit(False))


def pages_before_first_empty(pages: DataFrame) -> DataFrame:
    """Pages numbered below the first missing or empty page (counting from 1)."""
    present = pages.select("page").distinct()
    empty = pages.filter(_is_empty(F.col("body"))).select("page")
    after_gap = (present.select((F.col("page") + 1).alias("page"))
                 .join(present, "page", "left_anti"))
    first = F.lit(1).cast("long")
    candidates = empty.unionByName(after_gap).unionByName(
        pages.sparkSession.range(1).select(first.alias("page")).join(present, "page", "left_anti"))
    # The stop page is one number; it comes back to the driver as a literal.
    stop = candidates.filter(F.col("page") >= 1).agg(F.min("page")).first()[0]
    return pages.filter((F.col("page") >= 1) & (F.col("page") < F.lit(stop)))


def decode_records(pages: DataFrame) -> DataFrame:
    """One row per record of every page; text kept exactly, times parsed from text."""
    records = pages.select("page", F.explode(F.from_json("body", ArrayType(RECORD_SCHEMA), {"mode": "FAILFAST"}))
                           .alias("r"))
    cols = [F.col("page").cast("long").alias("page")]
    for f in RECORD_SCHEMA.fields:
        c = F.col(f"r.{f.name}")
        if f.name.endswith("date_time"):
            c = F.to_timestamp_ntz(c, F.lit(TIME_FORMAT))
        cols.append(c.alias(f.name))
    return records.select(cols)


def http_fetcher(url_template: str, timeout_s: float = 30.0, retries: int = 3) -> Callable[[int], str | None]:
    """A fetcher for ``url_template.format(page=n)``; None for a missing page (HTTP 404, or no such ``file:`` page)."""
    def fetch(page: int) -> str | None:
        last_error: Exception | None = None
        for _ in range(retries):
            try:
                with urllib.request.urlopen(url_template.format(page=page), timeout=timeout_s) as resp:
                    return resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                if err.code == 404:
                    return None
                last_error = err
            except OSError as err:
                if isinstance(getattr(err, "reason", None), FileNotFoundError):
                    return None
                last_error = err
        raise RuntimeError(f"page {page} failed after {retries} attempts") from last_error
    return fetch


class PagedJson(DataSource):
    """``spark.read.format("paged_json")``: pages of an endpoint as ``page, body``.

    Options: ``url`` with ``{page}`` for the number, and ``pagesPerTask``. Every
    task stops at the first page of its range that is missing or empty, so a gap
    in the middle ends one range alone; :func:`read_pages` drops what lies behind.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> StructType:
        return PAGE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return PageReader(self.options["url"], int(self.options.get("pagesPerTask", 50)))


class PageReader(DataSourceReader):
    def __init__(self, url: str, per_task: int):
        self.url, self.per_task = url, per_task

    def partitions(self) -> list[InputPartition]:
        """Ranges up to a page without records, found by doubling: the stop page is that one or before it."""
        fetch, end = http_fetcher(self.url), self.per_task
        while json.loads(fetch(end) or "[]"):
            end *= 2
        return [InputPartition(first) for first in range(1, end + 1, self.per_task)]

    def read(self, partition: InputPartition) -> Iterator[tuple[int, str]]:
        fetch = http_fetcher(self.url)
        for page in range(partition.value, partition.value + self.per_task):
            body = fetch(page)
            if not json.loads(body or "[]"):
                return
            yield page, body


def read_pages(spark: SparkSession, url: str, staging: str, per_task: int = 50) -> DataFrame:
    """Pages of an endpoint up to its first missing or empty one, each fetched once and stored in ``staging``."""
    spark.dataSource.register(PagedJson)
    pages = spark.read.format("paged_json").option("url", url).option("pagesPerTask", per_task).load()
    pages.write.parquet(staging)
    return pages_before_first_empty(spark.read.schema(PAGE_SCHEMA).parquet(staging))
