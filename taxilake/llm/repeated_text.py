"""Passages that occur more than once in a corpus, to the byte.

Texts are parsed at content-defined places: a rolling hash is taken at every
byte, and every window of the match length is led by the smallest hash near its
start. Equal windows have equal leaders, so equal passages fall into equal
phrases wherever they stand, and windows with one leader stand side by side and
form one phrase. A dictionary of phrases then does most of the work: what leads
only one phrase is unique, and phrases that are equal as a whole repeat as a
whole. Only where a repeated passage begins or ends do phrases share their
leader but not their ends. Those are cut into short runs of windows, which are
compared in the same way, and few windows are left to compare one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.storage import save
from taxilake.llm.words import mix
from taxilake.sources.tables import read_table

MATCH_BYTES = 400
GRAM = 16
BYTES_AT_ONCE = 1 << 20
RUN = 16

_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_LOW = np.uint64(0xFFFFFFFF)


def _reach(match_bytes: int) -> int:
    """Hashes looked at for a window's leader: a power of two up to two thirds of the match length (48 bytes at least)."""
    return 1 << ((match_bytes * 2 // 3).bit_length() - 1)


def phrases(data: bytes, match_bytes: int = MATCH_BYTES) -> Iterator[tuple[int, int, int]]:
    """(leader, first, last) for each run of windows with one leader, as positions in ``data``."""
    reach = _reach(match_bytes)
    windows = len(data) - match_bytes + 1
    for at in range(0, windows, BYTES_AT_ONCE):
        n = min(BYTES_AT_ONCE, windows - at)
        x = _BYTES[np.frombuffer(data, np.uint8, n + reach + GRAM - 2, at)]
        step, width = 0x9E3779B97F4A7C15, 1
        while width < GRAM:
            x = x[:-width] * np.uint64(step) + x[width:]
            step, width = step * step % (1 << 64), 2 * width
        x = (mix(x) & ~_LOW) | np.arange(len(x), dtype=np.uint64)
        width = 1
        while width < reach:
            x = np.minimum(x[:-width], x[width:])
            width *= 2
        leaders = (x[:n] & _LOW).astype(np.int64)
        cuts = np.flatnonzero(leaders[1:] != leaders[:-1])
        firsts, lasts = np.concatenate([[0], cuts + 1]), np.append(cuts, n - 1)
        yield from zip((leaders[firsts] + at).tolist(), (firsts + at).tolist(), (lasts + at).tolist())


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _table(rows: list[tuple], kinds: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)], names=names)


_PHRASES = "doc_id long, text_hash long, first long, last long, at long, leader long, phrase long"
_EDGES = "doc_id long, text_hash long, first long, last long, copies long, leader long, middle long, before binary, after binary"
_LONG = pa.int64()


def _phrase_rows(match_bytes: int):
    core = match_bytes - _reach(match_bytes) + 1
    digest = xxhash.xxh3_64_intdigest

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_hash, text in zip(*(batch.column(i) for i in range(3))):
                data = (text.as_py() or "").encode()
                if len(data) >= match_bytes:
                    rows = [(doc_id.as_py(), text_hash.as_py(), s, e, a, _signed(digest(data[a:a + core])), _signed(digest(data[s:e + match_bytes])))
                            for a, s, e in phrases(data, match_bytes)]
                    yield _table(rows, [_LONG] * 7, ["doc_id", "text_hash", "first", "last", "at", "leader", "phrase"])

    return parse


def _edge_rows(match_bytes: int):
    """Phrases cut into runs of at most ``RUN`` windows, counted from the leader so that equal windows fall into equal runs.

    All windows of a run share its middle; the bytes before and after it tell them apart.
    """
    digest = xxhash.xxh3_64_intdigest

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_hash, text, asked in zip(*(batch.column(i) for i in range(4))):
                data, rows = text.as_py().encode(), []
                for x in asked.as_py():
                    for start in range(x["first"] - (x["first"] - x["at"]) % RUN, x["last"] + 1, RUN):
                        first, last = max(start, x["first"]), min(start + RUN - 1, x["last"])
                        low, high = start + RUN - 1, start + match_bytes
                        rows.append((doc_id.as_py(), text_hash.as_py(), first, last, x["copies"], x["leader"], _signed(digest(data[low:high])),
                                     data[first:low], data[high:last + match_bytes]))
                yield _table(rows, [_LONG] * 7 + [pa.binary()] * 2,
                             ["doc_id", "text_hash", "first", "last", "copies", "leader", "middle", "before", "after"])

    return runs


def _compare(pieces: DataFrame, key: list[str], whole: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Spans of the pieces that repeat as a whole, and one piece of each kind where pieces share a key but differ.

    ``copies`` says for how many equal pieces a row stands; those of more than one have been found before.
    """
    groups = save(pieces.groupBy(*key).agg(F.sum("copies").alias("n"), (F.min(whole) != F.max(whole)).alias("differ"))
                  .where("n > 1").drop("n"), f"{name}-groups")
    shared = save(pieces.join(groups, key), f"shared-{name}", "zstd")
    rest = [c for c in pieces.columns if c not in (*key, whole, "copies")]
    kinds = save(shared.where("differ").groupBy(*key, whole).agg(F.sum("copies").alias("copies"), F.min(F.struct(*rest)).alias("x"))
                 .select(*key, whole, "copies", "x.*"), f"{name}-kinds", "zstd")
    again = shared.where("differ").join(kinds.where("copies > 1").select(*key, whole), [*key, whole])
    span = ["doc_id", "text_hash", "first", "last"]
    return shared.where("not differ and copies = 1").select(span).union(again.where(again.copies == 1).select(span)), kinds


def repeated_passages(docs: DataFrame, match_bytes: int = MATCH_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text``, ``kept`` (the text's bytes without repeats) and ``removed`` (sorted byte ranges) of every row.

    A byte is removed if a string of ``match_bytes`` bytes that covers it starts
    at any other place too, in the same text or another. Matches never cross
    texts. A null text is an empty one; equal rows repeat each other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    parsed = save(rows.where(F.octet_length("text") >= match_bytes).select("doc_id", "text_hash", "text").mapInArrow(
        _phrase_rows(match_bytes), _PHRASES), "phrases", "zstd")
    whole, kinds = _compare(parsed.withColumn("copies", F.lit(1).cast("long")), ["leader"], "phrase", "phrase")

    asked = kinds.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_list(F.struct("leader", "copies", "first", "last", "at")).alias("asked"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    edges = save(rows.join(asked, same).select("doc_id", "text_hash", "text", "asked").mapInArrow(_edge_rows(match_bytes), _EDGES), "edges", "zstd")
    runs, kinds = _compare(edges.withColumn("ends", F.xxhash64("before", "after")), ["leader", "middle"], "ends", "edge")

    windows = kinds.withColumn("i", F.explode(F.expr("sequence(0, cast(last - first as int))"))).select(
        "doc_id", "text_hash", "leader", "middle", "copies", (F.col("first") + F.col("i")).alias("at"),
        F.expr(f"xxhash64(substring(before, i + 1, {RUN}), substring(after, 1, octet_length(after) - cast(last - first as int) + i))").alias("window"))
    window = ["leader", "middle", "window"]
    twice = windows.groupBy(*window).agg(F.sum("copies").alias("n")).where("n > 1").select(window)
    single = windows.where("copies = 1").join(twice, window).select("doc_id", "text_hash", F.col("at").alias("first"), F.col("at").alias("last"))

    spans = whole.union(runs).union(single).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.sort_array(F.collect_set(F.struct("first", (F.col("last") + match_bytes).alias("end")))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(*(batch.column(i) for i in range(3))):
                data, removed, kept, at = text.as_py().encode(), [], [], 0
                for x in spans.as_py() or []:
                    if removed and x["first"] <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], x["end"])
                    else:
                        removed.append(x)
                for x in removed:
                    kept.append(data[at:x["first"]])
                    at = x["end"]
                out.append((doc_id.as_py(), text.as_py(), b"".join([*kept, data[at:]]), removed))
            yield _table(out, [pa.int64(), pa.string(), pa.binary(), pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))],
                         ["doc_id", "text", "kept", "removed"])

    return rows.join(spans, same, "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, text string, kept binary, removed array<struct<first:long,end:long>>")


def repeated_passages_job(spark: SparkSession, base: str) -> DataFrame:
    """Remove from all documents every byte inside a 400-byte string that occurs elsewhere."""
    found = repeated_passages(read_table(spark, base, "documents"))
    return found.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), (F.octet_length("text") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
