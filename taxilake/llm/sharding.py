"""Contiguous shards of nearly equal byte size.

Rows are put in id order by range partitions. The byte total of each partition
gives every partition its place in one global prefix sum, and the shards are
cut from that sum at equal targets. Only one total per partition and one row
per piece of a shard are brought together; documents stay in their partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.llm.storage import save
from taxilake.sources.tables import read_table

SHARDS = 40
ROW_OVERHEAD = 16


def byte_size(text_col: str = "text") -> Column:
    """UTF-8 bytes of the text plus a fixed overhead."""
    return (F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + ROW_OVERHEAD).cast("long")


def text_crc32(text_col: str = "text") -> Column:
    """CRC-32 of the text; a null text is an empty one."""
    return F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))


def balanced_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Whole documents with all their columns, and the ``shard`` and ``slot`` of each.

    Shards are contiguous in id order (null ids first). A row belongs to
    the shard in which its middle byte falls, so a shard misses its target by at
    most half a row at each end. Slots count from 0 without gaps. Equal rows are
    separate rows; an empty table gives no rows. With fewer rows than shards, or
    rows larger than a target, some shards stay empty. Columns named ``shard``
    or ``slot`` that ``docs`` already has are replaced.
    """
    order = ["_id", "_crc32", "_size"]
    # The document stays in one column, so its own names meet none of those below.
    sized = docs.select(F.struct("*").alias("_doc"), F.col(id_col).alias("_id"), byte_size(text_col).alias("_size"), text_crc32(text_col).alias("_crc32"))
    # The generated number holds the partition above bit 33 and the row's place in it below.
    number = F.monotonically_increasing_id()
    placed = save(sized.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_number", number), "shard-order", "zstd")
    placed = placed.withColumn("_part", F.shiftright("_number", 33)).withColumn("_row", F.col("_number").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = placed.select("_part", "_row", "_size")
    totals = sizes.groupBy("_part").agg(F.sum("_size").alias("part_bytes"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"))
    total = totals.agg(F.sum("part_bytes").alias("total_bytes"))
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    # Both sides hold one row per partition or a single row, whatever the data.
    running = sizes.withColumn("end", F.sum("_size").over(inside)).join(F.broadcast(starts), "_part").join(F.broadcast(total))
    middle = 2 * (F.col("bytes_before") + F.col("end")) - F.col("_size")
    cut = running.select("_part", "_row", F.floor(middle.cast("decimal(38,0)") * shards / (2 * F.col("total_bytes"))).cast("int").alias("shard"))
    # A shard has one run of rows in each partition that it touches.
    runs = cut.groupBy("_part", "shard").agg(F.min("_row").alias("first"), F.max("_row").alias("last"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = save(runs.select(F.col("_part").alias("_of"), F.col("shard").alias("_shard"), F.col("first").alias("_first"), F.col("last").alias("_last"),
                            F.coalesce(F.sum(F.expr("last - first + 1")).over(earlier), F.lit(0)).alias("_before")), "shard-runs")
    mine = (F.col("_part") == F.col("_of")) & F.col("_row").between(F.col("_first"), F.col("_last"))
    return placed.join(F.broadcast(runs), mine).select(
        *[F.col("_doc")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")], F.col("_shard").alias("shard"), (F.col("_before") + F.col("_row") - F.col("_first")).alias("slot"))


def shard_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Deal all documents into 40 contiguous shards of nearly equal bytes."""
    return balanced_shards(read_table(spark, base, "documents")).select(
        "doc_id", byte_size().alias("size"), text_crc32().alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
