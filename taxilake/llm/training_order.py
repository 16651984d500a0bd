"""Token sequences on disk in their training order.

A keyed Feistel network permutes the numbers of the sequences, walking on until
it lands inside their range, so every sequence has one slot of the shuffled
order and the order can be had again from the key alone. Shards hold ranges of
slots, one record of fixed length after another: a reader finds slot ``s`` by
arithmetic and can go on from any point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.llm.storage import save
from taxilake.llm.tokens import encode_texts, tokenizer_file
from taxilake.llm.words import mix
from taxilake.session import work_path
from taxilake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SHARD_RECORDS = 4096
END_ID = 1
KEY = 42
TEXTS_AT_ONCE = 500
_ROUNDS = 4

SEQUENCES = "part int, number long, ids binary, documents array<struct<doc_id:long,start:int,length:int>>"


def record_bytes(tokens: int = SEQUENCE_TOKENS) -> int:
    """Bytes from one record to the next: 16-bit ids and a line end."""
    return 2 * tokens + 1


def shuffled_slots(numbers: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """Slot of each number in a keyed permutation of ``range(total)``."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    out, walking = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer_path: str | None = None, tokens: int = SEQUENCE_TOKENS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts of each partition end to end, an end id after each, cut every ``tokens`` ids.

    Ids are little-endian unsigned 16-bit integers, so the vocabulary may have
    65,536 entries. The last sequence of a partition is filled up with end ids.
    ``documents`` says which part of a sequence comes from which document.
    """
    with open(tokenizer_path or tokenizer_file(), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, spans, size = TaskContext.get().partitionId(), 0, [], [], 0
        rows: list[tuple] = []

        def out() -> pa.RecordBatch:
            kinds = (pa.int32(), pa.int64(), pa.binary(),
                     pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32())])))
            done = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)],
                                              names=["part", "number", "ids", "documents"])
            rows.clear()
            return done

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                for doc_id, ids in zip(some.column(0).to_pylist(), encode_texts(definition.value, some.column(1).to_pylist())):
                    ids = np.append(np.frombuffer(ids, "<u4"), END_ID).astype("<u2")
                    while len(ids):
                        piece, ids = ids[:tokens - size], ids[tokens - size:]
                        held.append(piece)
                        spans.append({"doc_id": doc_id, "start": size, "length": len(piece)})
                        size += len(piece)
                        if size == tokens:
                            rows.append((part, number, np.concatenate(held).tobytes(), spans))
                            number, held, spans, size = number + 1, [], [], 0
                yield out()
        if size:
            rows.append((part, number, np.concatenate([*held, np.full(tokens - size, END_ID, "<u2")]).tobytes(), spans))
            yield out()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(cut, SEQUENCES)


def write_in_training_order(sequences: DataFrame, path: str, key: int = KEY, shard_records: int = SHARD_RECORDS) -> DataFrame:
    """Write ``sequences`` as shards under ``path``; one row comes back for each record.

    Shard ``k`` is the one file in ``path/shard=k`` and holds the slots from
    ``k * shard_records`` on, in order. An empty table writes no shards.
    """
    stored = save(sequences.withColumn("ids_crc32", F.crc32("ids")), "sequences", "zstd")
    sizes = stored.groupBy("part").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    total = sizes.agg(F.sum("n")).first()[0] or 0

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(shuffled_slots(numbers.to_numpy(), total, key))

    # One row for each partition of the input.
    placed = stored.join(F.broadcast(starts), "part").withColumn("slot", slot(F.col("before") + F.col("number")))
    placed = placed.withColumn("shard", F.expr(f"cast(slot div {shard_records} as int)"))
    (placed.select("shard", "slot", F.col("ids").cast("string").alias("value")).repartition("shard")
     .sortWithinPartitions("shard", "slot").select("shard", "value").write.partitionBy("shard").text(path))
    return placed.select("slot", "shard", (F.col("slot") % shard_records).cast("int").alias("record"),
                         "ids_crc32", "documents")


def read_records(spark: SparkSession, path: str, tokens: int = SEQUENCE_TOKENS, shard_records: int = SHARD_RECORDS) -> DataFrame:
    """``slot`` and ``ids`` of every record under ``path``, by fixed strides through each shard."""
    stride = record_bytes(tokens)
    files = spark.read.format("binaryFile").load(path)
    records = files.select("shard", "content", F.explode(F.expr(f"sequence(0L, length div {stride} - 1)")).alias("record"))
    return records.select((F.col("shard") * F.lit(shard_records).cast("long") + F.col("record")).alias("slot"),
                          F.expr(f"substring(content, cast(record * {stride} + 1 as int), {stride - 1})").alias("ids"))


def training_order_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the tokens of all documents in a shuffled training order; one row for each record."""
    return write_in_training_order(token_sequences(read_table(spark, base, "documents")), work_path(spark, "training-order"))
