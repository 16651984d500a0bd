"""Table writers: full refresh, append, keyed merges and interval replacement.

Tables are Parquet folders. Merges rewrite only the partitions a batch touches,
once: dynamic partition overwrite moves the new files in when all of them are
written, so the same plan may read the partitions that it replaces. Merges read
their batch several times; it is written to the shared work area first. One
writer per table is assumed; every merge here is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from taxilake.session import work_path

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _folder(spark: SparkSession, path: str):
    """The Hadoop path and file system of a table's folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    folder, files = _folder(spark, path)
    if not files.exists(folder):
        return False
    try:
        _ = spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read a written table.

    With ``merge_schema`` the footers of all files are merged, so columns added
    by later writes read as null in older files; tables with a fixed layout
    skip that extra pass.
    """
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def stored_partitions(spark: SparkSession, path: str, partition_by: str) -> set[str]:
    """Values of the partitions that a table holds, from the names of its folders alone."""
    root, files = _folder(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(root)] if files.exists(root) else []
    return {n.split("=", 1)[1] for n in names if n.startswith(f"{partition_by}=")}


def read_partitions(spark: SparkSession, path: str, partition_by: str, values: Iterable[str],
                    schema: StructType | None = None) -> DataFrame:
    """Read only the named partitions of a table, which must be there; no other folder is listed."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[f"{path.rstrip('/')}/{partition_by}={v}" for v in sorted(values)])


def _clustered(df: DataFrame, partition_by: str | None, sort_cols: list[str] | None) -> DataFrame:
    if partition_by is None:
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df
    # REBALANCE groups rows by partition value so each output partition gets
    # few files; adaptive execution splits a hot partition over several tasks
    # and merges small ones, without a sampling pass over the data.
    keys = [partition_by] + list(sort_cols or [])
    return df.hint("rebalance", partition_by).sortWithinPartitions(*keys)


def overwrite(df: DataFrame, path: str, partition_by: str | None = None,
              sort_cols: list[str] | None = None) -> None:
    """Full refresh: replace the whole table."""
    writer = _clustered(df, partition_by, sort_cols).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    # Full refresh replaces every partition, whatever the session's overwrite mode.
    writer.option("partitionOverwriteMode", "static").parquet(path)
    if partition_by and not table_exists(df.sparkSession, path):
        _empty_partition(df, path, partition_by, None)  # a table without rows keeps its columns


def _empty_partition(like: DataFrame, path: str, partition_by: str, value: str | None) -> None:
    """Overwrite one partition with a file that has columns but no rows."""
    like.limit(0).drop(partition_by).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_by}={value or NULL_PARTITION}")


def append(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows; rerunning a load appends its rows again."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def swap_partitions(new_parts: DataFrame, path: str, partition_by: str,
                    sort_cols: list[str] | None, touched: DataFrame | None = None) -> None:
    """Replace the partitions found in ``new_parts``, and empty those of ``touched`` that are not.

    ``touched`` holds the ``partition_by`` column of all partitions that the
    change concerns. ``new_parts`` may have no rows at all, and may read the
    partitions that it replaces.
    """
    before = {r[0] for r in touched.select(partition_names(partition_by)).distinct().collect()} if touched is not None else set()
    written = overwrite_partitions(new_parts, path, partition_by, sort_cols)
    for value in before - written:
        _empty_partition(new_parts, path, partition_by, value)


def replace_partitions(rows: DataFrame, path: str, partition_by: str, values: Iterable[str], stored: set[str],
                       sort_cols: list[str] | None = None) -> set[str]:
    """Let the partitions ``values`` hold ``rows`` and nothing else; return the partitions stored afterwards.

    ``stored`` names the partitions that the table holds. The old rows are not
    read, the new ones are written once, and a caller that hands the result on
    to the next run never lists the table again.
    """
    written = overwrite_partitions(rows, path, partition_by, sort_cols)
    values = list(values)
    emptied = stored.intersection(values) - written
    if not stored and not written:
        emptied = set(values[:1])  # a table without rows keeps its columns
    for value in emptied:
        _empty_partition(rows, path, partition_by, value)
    return stored | written | emptied


def by_shuffle(keys: DataFrame) -> DataFrame:
    """Keys of a batch as one side of a join that never passes through the driver.

    A batch's keys grow with the data and are read anew by every load, so a
    long row of loads would send all keys of the table that way.
    """
    return keys.hint("merge")


def stage(batch: DataFrame) -> DataFrame:
    """The batch as a written table, computed once however often a merge reads it."""
    path = work_path(batch.sparkSession, "batch")
    batch.write.parquet(path)
    return batch.sparkSession.read.schema(batch.schema).parquet(path)


def stage_partitioned(batch: DataFrame, partition_by: str) -> tuple[DataFrame, set[str]]:
    """:func:`stage`, and the values of ``partition_by`` that the batch holds."""
    seen = Observation()
    staged = stage(batch.observe(seen, F.collect_set(partition_names(partition_by)).alias("values")))
    return staged, set(seen.get["values"])


def _align(target: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give both sides the union of their columns (new columns are null in old rows)."""
    both = target.unionByName(batch, allowMissingColumns=True)
    cols = both.columns
    t = target.unionByName(batch.limit(0), allowMissingColumns=True).select(cols)
    b = batch.unionByName(target.limit(0), allowMissingColumns=True).select(cols)
    return t, b


def upsert(spark: SparkSession, batch: DataFrame, path: str, key: list[str], partition_by: str,
           sort_cols: list[str] | None = None) -> None:
    """Replace target rows whose ``key`` occurs in ``batch``, insert the rest.

    Creates the table when it does not exist. Only partitions holding batch
    rows are rewritten; a key is assumed to stay in one partition.
    """
    if not table_exists(spark, path):
        overwrite(batch, path, partition_by, sort_cols)
        return
    target = read_table(spark, path, merge_schema=True)
    target, batch = _align(target, stage(batch))
    touched = batch.select(partition_by).distinct()
    kept = (target.join(touched, partition_by, "left_semi")
            .join(batch.select(*key).distinct(), key, "left_anti"))
    swap_partitions(kept.unionByName(batch), path, partition_by, sort_cols)


def delete_insert(spark: SparkSession, batch: DataFrame, path: str, key: list[str], partition_by: str,
                  sort_cols: list[str] | None = None) -> None:
    """Delete every target row whose key is in the batch, then insert the whole batch.

    Unlike :func:`upsert`, keys need not be unique in the batch or stay in one
    partition: partitions that hold a deleted key are rewritten too.
    """
    if not table_exists(spark, path):
        overwrite(batch, path, partition_by, sort_cols)
        return
    target = read_table(spark, path, merge_schema=True)
    target, batch = _align(target, stage(batch))
    keys = batch.select(*key).distinct()
    hit_parts = target.join(keys, key, "left_semi").select(partition_by)
    touched = batch.select(partition_by).union(hit_parts).distinct()
    kept = target.join(touched, partition_by, "left_semi").join(keys, key, "left_anti")
    swap_partitions(kept.unionByName(batch), path, partition_by, sort_cols, touched)


def replace_interval(spark: SparkSession, rows: DataFrame, path: str, ts_col: str, start: str, end: str,
                     partition_by: str, sort_cols: list[str] | None = None, aligned: bool = False) -> None:
    """Delete target rows with ``start <= ts_col < end``, then insert ``rows``.

    Rows outside the interval are untouched; only partitions overlapping the
    interval or receiving rows are rewritten. ``aligned`` declares that the
    interval covers whole partitions (e.g. whole days for day partitions):
    then no row of the touched partitions stays, and none is read.
    """
    if not table_exists(spark, path):
        overwrite(rows, path, partition_by, sort_cols)
        return
    inside = interval_predicate(ts_col, start, end)
    if aligned:
        touched = read_table(spark, path).filter(inside).select(partition_by)
        swap_partitions(rows, path, partition_by, sort_cols, touched)
        return
    target = read_table(spark, path, merge_schema=True)
    target, rows = _align(target, stage(rows))
    hit_parts = target.filter(inside).select(partition_by)
    touched = rows.select(partition_by).union(hit_parts).distinct()
    kept = target.join(touched, partition_by, "left_semi").filter(~inside)
    swap_partitions(kept.unionByName(rows), path, partition_by, sort_cols, touched)


def partition_names(partition_by: str) -> Column:
    return F.coalesce(F.col(partition_by).cast("string"), F.lit(NULL_PARTITION))


def overwrite_partitions(df: DataFrame, path: str, partition_by: str, sort_cols: list[str] | None = None) -> set[str]:
    """Replace exactly the partitions present in ``df`` and return their values; other partitions stay."""
    written = Observation()
    (_clustered(df, partition_by, sort_cols).observe(written, F.collect_set(partition_names(partition_by)).alias("values"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path))
    return set(written.get["values"])


def interval_predicate(ts_col: str, start: str, end: str) -> Column:
    """Half-open ``[start, end)`` on a wall-clock column."""
    c = F.col(ts_col)
    return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))


@dataclass(frozen=True)
class Inserted:
    """What an insert-only merge did: rows added, and stored keys read to find the known ones."""
    rows_inserted: int
    rows_read: int
    bytes_read: int
    partitions: frozenset[str]


def insert_new_keys(spark: SparkSession, batch: DataFrame, path: str, key: str) -> None:
    """Insert-only merge: append batch rows whose key is not yet in the target.

    Rows are compared with the target only, so repeats inside one batch all land.
    """
    if table_exists(spark, path):
        existing = read_table(spark, path).select(key)
        batch = batch.join(existing, key, "left_anti")
    append(batch, path)


def insert_new_partitioned_keys(spark: SparkSession, batch: DataFrame, path: str, key: str, partition_by: str,
                                among: set[str]) -> Inserted:
    """:func:`insert_new_keys` for a partitioned target whose equal keys always share a partition.

    ``among`` names the partitions with rows that ``batch``, which has some,
    shares with the target. Only their keys are read, so the work depends on
    them and not on the whole target. Those that the batch repeats are stored
    first, so that the write does not read the partitions that it adds to.
    """
    read, added = Observation(), Observation()
    if among:
        existing = read_partitions(spark, path, partition_by, among).select(key).observe(
            read, F.count("*").alias("rows"), F.sum(F.octet_length(key)).alias("bytes"))
        known = stage(existing.join(by_shuffle(batch.select(key)), key, "left_semi"))
        batch = batch.join(by_shuffle(known), key, "left_anti")
    # Counted after the last shuffle, so a repeated task counts once.
    (_clustered(batch, partition_by, None).observe(added, F.count("*").alias("rows"), F.collect_set(partition_names(partition_by)).alias("values"))
     .write.mode("append").partitionBy(partition_by).parquet(path))
    found = read.get if among else {}
    return Inserted(added.get["rows"], found.get("rows") or 0, found.get("bytes") or 0, frozenset(added.get["values"]))
