"""Packing of documents into training sequences of a fixed token capacity.

Only the number of pieces of each length matters for a packing, so the bins are
planned on that histogram, which has at most ``capacity`` rows at any corpus
size. Pieces above a third of the capacity go first: at most two of them fit a
bin, and each takes the largest partner that still fits. Shorter pieces then
fill the smallest gap that takes them, longest first. Spark numbers the pieces
of each length and reads their places from the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.llm.storage import save, shuffle_width
from taxilake.llm.tokens import encode_texts, tokenizer_file
from taxilake.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
TEXTS_AT_ONCE = 500

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and an end id, cut into pieces of at most ``capacity`` ids.

    ``ids`` holds little-endian unsigned 32-bit ids. A null or empty text gives
    one piece with the end id alone; equal rows give equal pieces.
    """
    with open(tokenizer_path or tokenizer_file(), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                rows = []
                for doc_id, ids in zip(some.column(0).to_pylist(), encode_texts(definition.value, some.column(1).to_pylist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(part) // 4, part))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(cut, PIECES)


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, for whole runs of equal bins at once.

    Returns rows (length, first_rank, pieces, per_bin, first_bin, offset): the
    pieces of this length from ``first_rank`` on go to consecutive bins from
    ``first_bin``, ``per_bin`` to each, from ``offset`` on.
    """
    left, rank = dict(counts), dict.fromkeys(counts, 0)
    plan: list[tuple[int, int, int, int, int, int]] = []
    gaps: list[tuple[int, int, int]] = []  # (free tokens, first bin, bins), sorted
    bins = 0

    def place(length: int, pieces: int, per_bin: int, first_bin: int, offset: int) -> None:
        plan.append((length, rank[length], pieces, per_bin, first_bin, offset))
        rank[length] += pieces
        left[length] -= pieces

    large = sorted(x for x in counts if 3 * x > capacity)
    for length in reversed(large):
        while left[length]:
            k = bisect_left(large, capacity - length + 1) - 1
            while k >= 0 and left[large[k]] < 1 + (large[k] == length):
                k -= 1
            partner = large[k] if k >= 0 else 0
            n = left[length] // 2 if partner == length else min(left[length], left[partner]) if partner else left[length]
            place(length, n, 1, bins, 0)
            if partner:
                place(partner, n, 1, bins, length)
            if length + partner < capacity:
                insort(gaps, (capacity - length - partner, bins, n))
            bins += n
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            k = bisect_left(gaps, (length,))
            if k == len(gaps):
                n = -(-left[length] // (capacity // length))
                gaps.append((capacity, bins, n))
                bins += n
            free, first, n = gaps.pop(k)
            per_bin = min(free // length, left[length])
            full = min(n, left[length] // per_bin)
            place(length, full * per_bin, per_bin, first, capacity - free)
            if free > per_bin * length:
                insort(gaps, (free - per_bin * length, first, full))
            if full < n:
                insort(gaps, (free, first + full, n - full))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Other columns pass through. Pieces of equal length, equal rows included, get
    places of their own. An empty table gives no rows.
    """
    spark = pieces.sparkSession
    pieces = save(pieces, "pieces", "zstd")
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}  # at most ``capacity`` rows
    plan = spark.createDataFrame(
        plan_bins(counts, capacity),
        "_length long, _first_rank long, _pieces long, _per_bin long, _first_bin long, _offset long")
    # A length that many pieces share is numbered in buckets, each from where the buckets before it end.
    bucketed = pieces.withColumn("_order", F.xxhash64(*[F.col(c) for c in pieces.columns])).withColumn(
        "_bucket", F.pmod("_order", F.lit(shuffle_width(spark))))
    earlier = Window.partitionBy(length_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (bucketed.groupBy(length_col, "_bucket").agg(F.count("*").alias("_n"))
              .select(length_col, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    ranked = (bucketed.withColumn("_row", F.row_number().over(Window.partitionBy(length_col, "_bucket").orderBy("_order")))
              .join(starts, [length_col, "_bucket"]).withColumn("_rank", F.col("_start") + F.col("_row") - 1))
    place = F.col("_rank") - F.col("_first_rank")
    # The plan's size depends on the capacity alone, so it can go to every executor.
    return (ranked.join(F.broadcast(plan), (F.col(length_col) == F.col("_length")) & place.between(0, F.col("_pieces") - 1))
            .select(*pieces.columns, F.expr("_first_bin + (_rank - _first_rank) div _per_bin").alias("sequence_id"),
                    (F.col("_offset") + place % F.col("_per_bin") * F.col(length_col)).alias("offset")))


def pack_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; one row for each piece."""
    packed = pack(token_pieces(read_table(spark, base, "documents")))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
