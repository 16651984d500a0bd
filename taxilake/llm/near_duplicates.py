"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits, and texts are near duplicates if their fingerprints
differ in at most ``radius`` bits. The tables of the search keep structured
subsets of the bits: every bit gets a nonzero vector of ``radius + 1`` bits, and
table ``v`` keeps the bits whose vector has an odd overlap with ``v``. Any
``radius`` vectors leave some ``v`` without odd overlaps, so every pair within
the radius is equal in at least one table. Nothing is left to chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.components import connected_components
from taxilake.llm.storage import save
from taxilake.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
# Fingerprints compared at once in one bucket; larger buckets are split by more tables.
BUCKET_LIMIT = 8192
COUNTED_AT_ONCE = 1 << 15


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased, and words are separated by ASCII white space. A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[shingle_words - 1:] or ends[-1:])], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at:at + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        hashed, "doc_id long, fingerprint long")


def covering_masks(radius: int, step: int = 1) -> np.ndarray:
    """Bit masks of the tables; ``step`` deals the bits to the vectors in another order."""
    tables = np.arange(1, 2 << radius)
    vectors = (np.arange(64) * step + np.arange(64) // len(tables)) % len(tables) + 1
    odd = np.bitwise_count(tables[:, None] & vectors[None, :]) % 2
    return (odd.astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64)


def _forest(bits: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join what is within the radius: each fingerprint is reached once, not from all partners."""
    rest = np.sort(bits)
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            # Of a signed number, the bits of the absolute value would be counted.
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= radius
            if near.any():
                yield at, rest[near]
                queue.extend(rest[near])
                rest = rest[~near]


def _bucket_links(radius: int, limit: int | None):
    """Links inside each bucket of rows sorted by mask and key; rows of a larger bucket come back with their mask."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), np.int64)
        passing = None

        def out(parts: list) -> pa.RecordBatch:
            rows = np.concatenate([np.zeros((0, 3), np.int64), *parts])
            return pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1]), pa.array(rows[:, 2] == 1)], names=["a", "b", "split"])

        def rows_of(a, b, split: int) -> np.ndarray:
            return np.stack(np.broadcast_arrays(a, b, np.int64(split)), axis=1)

        for batch in _with_end(batches):
            rows = held if batch is None else np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            bounds = np.concatenate([[0], cuts, [len(rows)]])
            last = len(bounds) - 1 if batch is None else len(bounds) - 2
            parts = []
            for k in np.flatnonzero(np.diff(bounds[:last + 1]) > 1) if last > 0 else []:
                group = rows[bounds[k]:bounds[k + 1]]
                if tuple(group[0, :2]) == passing or limit and len(group) > limit:
                    parts.append(rows_of(group[:, 2], group[:, 0], 1))
                else:
                    parts += [rows_of(near, at, 0) for at, near in _forest(group[:, 2], radius)]
            held = rows[bounds[last]:]
            if limit and len(held) > limit:
                passing = tuple(held[0, :2])
                parts.append(rows_of(held[:, 2], held[:, 0], 1))
                held = held[-1:]  # stands for the bucket; handing it on twice does no harm
            yield out(parts)

    return link


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_links(prints: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints whose closure joins everything within the radius.

    ``prints`` has distinct fingerprints. A bucket above the limit is dealt out
    again by a second set of tables; two tables together keep so many bits that
    few distinct fingerprints can still meet.
    """
    def buckets(rows: DataFrame, masks: np.ndarray, kept) -> DataFrame:
        mask = F.explode(F.array(*[F.lit(int(m)) for m in masks])).alias("m")
        return (rows.select("fingerprint", kept.alias("k"), mask)
                .select(F.col("k").bitwiseOR(F.col("m")).alias("mask"), F.col("fingerprint"))
                .select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")
                .repartition("mask", "key").sortWithinPartitions("mask", "key"))

    shape = "a long, b long, split boolean"
    first = save(buckets(prints, covering_masks(radius), F.lit(0).cast("long")).mapInArrow(_bucket_links(radius, bucket_limit), shape), "near-links")
    crowded = first.where("split").select(F.col("a").alias("fingerprint"), F.col("b").alias("kept")).distinct()
    second = buckets(crowded, covering_masks(radius, 3), F.col("kept")).mapInArrow(_bucket_links(radius, None), shape)
    return first.where("not split").union(second).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over near duplicates.

    One row comes back for each input row. Null and empty texts share the
    fingerprint 0 and are linked like any other. A row with a null id links its
    neighbours, but no group is named after it; a group of such rows alone has a
    null ``component_id``.
    """
    prints = save(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    firsts = save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = save(connected_components(near_links(firsts.select("fingerprint"), radius)), "near-roots")
    linked = firsts.join(roots, firsts.fingerprint == roots.node)
    names = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(names, "root").select("node", "component_id")
    groups = save(firsts.join(named, firsts.fingerprint == named.node, "left")
                  .select(F.col("fingerprint").alias("print"), F.coalesce("component_id", "first_id").alias("component_id")), "near-groups")
    return prints.join(groups, prints.fingerprint == groups.print).select("doc_id", "fingerprint", "component_id")


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Group all documents whose SimHash over 3-word shingles differs in at most 3 bits."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
