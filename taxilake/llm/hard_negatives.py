"""Hard negatives of anchor vectors: rows of other labels that score nearly as high as a positive.

Scores are exact inner products of whole numbers. Several candidates' components,
shifted to be non-negative, go side by side into one wide number; a product with
an anchor's component then moves all of them at once, and the sum over the
components holds every candidate's score in a field of its own. Fields are as
wide as the largest possible sum, and the wide number is the 53-bit significand
of a double, so the products of whole blocks are one matrix product.

Anchors are compared with all rows in blocks. Every task keeps the first rows of
an anchor that it has met, and Spark takes the first of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.storage import save

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative scores from 30 to 90 hundredths of the positive.
BAND = (30, 90)
# Anchors that go to every executor at once, and the scores that a task holds at once.
ANCHOR_BYTES = 16 << 20
SCORES_AT_ONCE = 1 << 21
CANDIDATES_AT_ONCE = 1 << 13

WIDE_BITS = 53
# Whole numbers of this size and their scores are far inside 64 bits.
LARGEST = 1 << 24
_NONE = np.iinfo(np.int64).min


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of ``floor(SCALE * x)``; shorter vectors end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    if np.abs(out).max(initial=0) > LARGEST:
        raise ValueError(f"components of {LARGEST // SCALE} and more have no exact scores")
    return out


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner product of every anchor with every row, as 64-bit whole numbers."""
    size = min(anchors.shape[1], rows.shape[1])
    a, b = anchors[:, :size], rows[:, :size]
    shift_a, shift_b = -a.min(initial=0), -b.min(initial=0)
    a, b = a + shift_a, b + shift_b
    width = max(1, int(size * a.max(initial=0) * b.max(initial=0)).bit_length())
    if width > WIDE_BITS:
        sums = a.astype(np.int64) @ b.astype(np.int64).T
    else:
        fields = WIDE_BITS // width
        b = np.pad(b, ((0, -len(b) % fields), (0, 0)))
        each = len(b) // fields
        wide = sum(b[k * each:(k + 1) * each] * 2.0 ** (k * width) for k in range(fields))
        products = (a @ wide.T).astype(np.int64)
        sums = np.concatenate([products >> k * width & (1 << width) - 1 for k in range(fields)], axis=1)[:, :len(rows)]
        b = b[:len(rows)]
    # (a + s)(b + t) summed, less the terms that the shifts added.
    return sums - np.int64(shift_b) * a.sum(1).astype(np.int64)[:, None] - np.int64(shift_a) * b.sum(1).astype(np.int64) + np.int64(size * shift_a * shift_b)


def first_of(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``n`` highest allowed scores of each row; equal ones from the left."""
    columns = scores.shape[1]
    keys = np.where(allowed, scores * columns + np.arange(columns)[::-1], _NONE)
    if columns > n:
        best = np.argpartition(keys, columns - n, axis=1)[:, columns - n:]
    else:
        best = np.broadcast_to(np.arange(columns), keys.shape)
    row = np.repeat(np.arange(len(keys)), best.shape[1])
    column = best.ravel()
    found = keys[row, column] != _NONE
    return row[found], column[found]


def _blocks(batches: Iterator[pa.RecordBatch], anchors: int) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, range]]:
    """Candidates by id (nulls last) with vectors and labels, for each part of the anchors."""
    for batch in batches:
        for at in range(0, batch.num_rows, CANDIDATES_AT_ONCE):
            some = batch.slice(at, CANDIDATES_AT_ONCE)
            some = some.take(pc.sort_indices(some.column("id")))
            rows, labels, ids = matrix(some.column("vector")), some.column("label").to_numpy(), some.column("id")
            step = max(1, SCORES_AT_ONCE // len(some))
            for first in range(0, anchors, step):
                yield rows, ids, labels, ids.fill_null(0).to_numpy(), slice(first, first + step)


def _first_rows(scored: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _of_block(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Hard negatives of one bounded block of anchors among all ``rows``."""
    context = rows.sparkSession.sparkContext
    table = anchors.select("anchor", "id", "label", "vector").toArrow().combine_chunks()
    held = context.broadcast({
        "anchor": table["anchor"].to_numpy(), "id": table["id"].to_numpy(), "label": table["label"].to_numpy(),
        "vectors": matrix(table["vector"].combine_chunks())})
    kind = rows.schema["id"].dataType.simpleString()

    def positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = held.value
        for vectors, ids, labels, known_ids, part in _blocks(batches, len(a["id"])):
            scores = packed_scores(a["vectors"][part], vectors)
            own = (a["id"][part, None] == known_ids) & ids.is_valid().to_numpy(zero_copy_only=False)
            row, column = first_of(scores, (a["label"][part, None] == labels) & ~own, POSITIVES)
            yield pa.RecordBatch.from_arrays([pa.array(a["anchor"][part][row]), ids.take(pa.array(column)), pa.array(scores[row, column])],
                                             names=["anchor", "id", "score"])

    # At most POSITIVES rows for each anchor of the block.
    best = save(_first_rows(rows.mapInArrow(positives, f"anchor long, id {kind}, score long"), ["anchor"], POSITIVES), "positives")
    found = best.select("anchor", "rank", "score").toArrow()
    place = np.argsort(held.value["anchor"])
    at = place[np.searchsorted(held.value["anchor"], found["anchor"].to_numpy(), sorter=place)]
    limits = np.zeros((POSITIVES, len(place)), np.int64)  # no score lies in the band of a missing positive
    limits[found["rank"].to_numpy() - 1, at] = found["score"].to_numpy()
    there = np.zeros(limits.shape, bool)
    there[found["rank"].to_numpy() - 1, at] = True
    bands = context.broadcast((limits, there))

    def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, (of_positive, known) = held.value, bands.value
        for vectors, ids, labels, _, part in _blocks(batches, len(a["id"])):
            scores = packed_scores(a["vectors"][part], vectors)
            other = a["label"][part, None] != labels
            for k in range(POSITIVES):
                least, most = (share * of_positive[k, part, None] for share in BAND)
                near = other & known[k, part, None] & (100 * scores >= least) & (100 * scores <= most)
                row, column = first_of(scores, near, NEGATIVES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a["anchor"][part][row]), pa.array(np.full(len(row), k + 1, np.int32)), ids.take(pa.array(column)), pa.array(scores[row, column])],
                    names=["anchor", "of", "id", "score"])

    near = _first_rows(rows.mapInArrow(negatives, f"anchor long, of int, id {kind}, score long"), ["anchor", "of"], NEGATIVES)
    return (near.select("anchor", "of", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(best.select("anchor", F.col("rank").alias("of"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor", "of"])
            .join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """The first ``NEGATIVES`` hard negatives for each of an anchor's first ``POSITIVES`` positives.

    Positives share the anchor's label, negatives do not and score within
    ``BAND`` of the positive; higher scores come first, ties by smaller id, rows
    without an id last. Rows without a label or with a null or non-finite
    component take no part, and a missing end of a shorter vector counts as
    zeros. Rows with the anchor's own id are never its positives. A repeated row
    counts as often as it is there. Other columns are left out; without anchors
    there are no rows.
    """
    part = F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(part).select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"),
                                      F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    anchors = save(rows.where(F.col("is_anchor") & F.col("id").isNotNull()).withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    size = anchors.agg(F.coalesce(F.sum(8 * F.size("vector") + 24), F.lit(0))).first()[0]
    blocks = max(1, -(-size // anchor_bytes))
    rows = rows.select("id", "label", "vector")
    found = None
    for block in range(blocks):
        some = _of_block(rows, anchors.where(F.pmod(F.xxhash64("anchor"), F.lit(blocks)) == block))
        if blocks > 1:
            some = save(some, "hard-negatives")  # one block's numbers are freed before the next
        found = some if found is None else found.unionAll(some)
    return found
