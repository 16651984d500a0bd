"""Benchmark passages in training documents.

Every document is read in windows as long as a benchmark item, and a somewhat
shorter document is one window. A window's
SimHash is looked up in an index of the items' fingerprints: the 64 bits are cut
into one block more than bits may differ, so whatever is within the radius is
equal in some block. Candidates are then compared exactly, by the weighted
Jaccard similarity of their word shingles.

Items are taken in blocks of bounded number, each of which goes to every
executor once; documents stay where they are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.words import mix, word_hashes
from taxilake.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Texts at the least similarity differ in 10 of 64 bits on average; beyond 19 lies one in several thousand.
RADIUS = 19
ITEMS_AT_ONCE = 20_000
TEXTS_AT_ONCE = 500

MATCHES = "doc_id long, item_id long, first_word long, n_words long, similarity double"

_BLOCKS = np.array_split(np.arange(64, dtype=np.uint64), RADIUS + 1)


def _shingles(words: np.ndarray) -> np.ndarray:
    """One hash for each run of words; empty if there are too few."""
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    return mix(total)


def _window_prints(shingles: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` shingles, from running sums of their bits."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[size:] - sums[:-size]) > size, axis=1, bitorder="little").view(np.uint64).ravel()


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two shingle counts."""
    return sum((a & b).values()) / max(1, sum((a | b).values()))


class ItemIndex:
    """Fingerprints of benchmark items by length, in one table for each block of bits."""

    def __init__(self, items: list[tuple[int, str]]):
        found = [(item_id, _shingles(word_hashes((text or "").encode())[0])) for item_id, text in items]
        found = [x for x in found if len(x[1])]
        self.shingles = np.unique(np.concatenate([np.zeros(0, np.uint64), *(s for _, s in found)]))
        self.by_size: dict[int, tuple] = {}
        for size in sorted({len(s) for _, s in found}):
            same = [x for x in found if len(x[1]) == size]
            prints = np.concatenate([_window_prints(s, size) for _, s in same])
            tables = [self._values(prints, block)[None, :] == np.arange(1 << len(block))[:, None] for block in _BLOCKS]
            self.by_size[size] = ([i for i, _ in same], [Counter(s.tolist()) for _, s in same], prints, tables)

    @staticmethod
    def _values(prints: np.ndarray, block: np.ndarray) -> np.ndarray:
        return ((prints >> block[0]) & np.uint64((1 << len(block)) - 1)).astype(np.int64)

    def known(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles occur in any item."""
        if not len(self.shingles):
            return np.zeros(len(shingles), bool)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return self.shingles[at] == shingles

    def search(self, shingles: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of the best window for each item found in a document."""
        seen = np.concatenate([[0], np.cumsum(known)])
        for size, (ids, counts, prints, tables) in self.by_size.items():
            # A text shorter than the item is one window, as long as its length allows the least similarity.
            width = min(size, len(shingles))
            if width < MIN_SIMILARITY * size - 1e-9:
                continue
            # A similar window shares most shingles with its item, so others need no fingerprint.
            shared = MIN_SIMILARITY / (1 + MIN_SIMILARITY) * (size + width)
            places = np.flatnonzero(seen[width:] - seen[:-width] >= shared - 1e-9)
            for run in np.split(places, np.flatnonzero(np.diff(places) > width) + 1) if len(places) else []:
                own = _window_prints(shingles[run[0]:run[-1] + width], width)[run - run[0]]
                near = np.zeros((len(run), len(ids)), bool)
                for block, table in zip(_BLOCKS, tables):
                    near |= table[self._values(own, block)]
                near &= np.bitwise_count(own[:, None] ^ prints) <= RADIUS
                for w, k in np.argwhere(near):
                    alike = similarity(Counter(shingles[run[w]:run[w] + width].tolist()), counts[k])
                    if alike >= MIN_SIMILARITY:
                        yield ids[k], int(run[w]), width + SHINGLE_WORDS - 1, alike


def _search(index):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: ItemIndex = index.value
        for batch in batches:
            rows = []
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                data = [(x.as_py() or "").encode() for x in some.column(1)]
                words, places = word_hashes(b"\n".join(data))
                bounds = [0, *np.searchsorted(places, np.cumsum([len(d) + 1 for d in data])).tolist()]
                shingles = _shingles(words)
                known = items.known(shingles)
                seen = np.concatenate([[0], np.cumsum(known)])
                for doc_id, a, b in zip(some.column(0).to_pylist(), bounds, bounds[1:]):
                    b -= SHINGLE_WORDS - 1
                    if b > a and seen[b] > seen[a]:
                        best = {}
                        for item, *match in items.search(shingles[a:b], known[a:b]):
                            if item not in best or match[2] > best[item][2]:
                                best[item] = match
                        rows += [(doc_id, item, *match) for item, match in best.items()]
            kinds = [*[pa.int64()] * 4, pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                             names=[x.split()[0] for x in MATCHES.split(", ")])

    return search


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document and item whose wording it holds, with the best window.

    ``items`` has the columns ``item_id`` and ``text``. Items and documents of
    under five words, nulls included, match nothing; equal rows give equal
    matches; without items there are no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = spark.createDataFrame([], MATCHES)
    rows = ((r[0], r[1]) for r in items.select("item_id", "text").toLocalIterator())
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        found = found.union(texts.mapInArrow(_search(spark.sparkContext.broadcast(ItemIndex(block))), MATCHES))
    return found


def benchmark_matches_job(spark: SparkSession, base: str) -> DataFrame:
    """Find the wording of all benchmark items in all documents."""
    return benchmark_matches(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
