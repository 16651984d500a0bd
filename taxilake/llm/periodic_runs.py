"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a smallest period q that repeats at least
``REPEATS`` times, has at least ``LEAST_WORDS`` words and cannot grow by a
neighbouring word. Its first word and the word one period later start the same
words up to the end of the run, and differ in the words before and after: they
are a maximal pair, and every maximal pair with a distance short enough for its
length is a run.

The pairs come from the tree of LCP intervals over the suffixes of the text,
from the longest common beginnings up. Every interval lists where its suffixes
start, with the class of the word to their left. Equal beginnings that overlap
by two thirds lie at equal steps, so only neighbours in that list can be pairs
of different left words; each step up the tree looks at new neighbours alone.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4
LEAST_WORDS = 6
# Words that the two beginnings of the shortest run share: its length less one period.
SHARED = LEAST_WORDS - LEAST_WORDS // REPEATS
CHARS_AT_ONCE = 1 << 22

RUNS = "array<struct<start: long, length: long, period: long>>"


def repeated_places(codes: np.ndarray) -> np.ndarray:
    """Whether a word belongs to ``SHARED`` words that start at another place too."""
    grams = codes
    for k in range(1, SHARED):
        grams = pd.factorize(grams[:-1] * (codes.max() + 1) + codes[k:])[0]
    starts = np.flatnonzero(np.bincount(grams)[grams] > 1)
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + SHARED, -1)
    return np.cumsum(edges[:-1]) > 0


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the words that each shares with the one before it.

    The last code must be a unique one. Ranks of 1, 2, 4, ... words are sorted
    until all differ; suffixes that already do are left alone.
    """
    order = np.argsort(codes, kind="stable")
    new = np.concatenate([[True], codes[order][1:] != codes[order][:-1]])
    levels, width = [], 1
    while True:
        rank = np.empty(len(codes), np.int32)
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(codes)), 0))
        levels.append(rank)
        slots = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(slots):
            break
        at = order[slots]
        first, second = rank[at].astype(np.int64), rank[np.minimum(at + width, len(codes) - 1)]
        key = first * len(codes) + second
        sort = np.argsort(key, kind="stable")
        order[slots], key = at[sort], key[sort]
        new[slots] = np.concatenate([[True], key[1:] != key[:-1]])
        width *= 2
    shared = np.zeros(len(codes), np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][a] == levels[level][b]
        step = same.astype(np.int64) << level
        a, b = a + step, b + step
        shared[1:] += step
    return order, shared


def maximal_pairs(places: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, from the LCP intervals of ordered suffixes.

    ``places`` are the suffixes' starts in the text, ``left`` the word classes before them.
    """
    found: list[tuple[int, int, int]] = []

    def check(i: tuple[int, int], j: tuple[int, int], depth: int) -> None:
        period = j[0] - i[0]
        if period * (REPEATS - 1) <= depth and i[1] != j[1] and depth + period >= LEAST_WORDS:
            found.append((i[0], depth + period, period))

    def joined(a: list, b: list, depth: int) -> list:
        """Both lists as one; new neighbours share exactly ``depth`` words."""
        few, many = (a, b) if len(a) < len(b) else (b, a)
        spots = [bisect_left(many, x) for x in few]
        for k, (x, spot) in enumerate(zip(few, spots)):
            if spot and not (k and spots[k - 1] == spot):
                check(many[spot - 1], x, depth)
            if spot < len(many) and not (k + 1 < len(few) and spots[k + 1] == spot):
                check(x, many[spot], depth)
        if 8 * len(few) < len(many):
            for x, spot in zip(reversed(few), reversed(spots)):
                many.insert(spot, x)
            return many
        return sorted(many + few)

    depths, lists = [SHARED - 1], [[]]
    for place, before, depth in zip(places, left, [*shared[1:], 0]):
        depth, group = max(depth, SHARED - 1), [(place, before)]
        while depths[-1] > depth:
            group = joined(lists.pop(), group, depths.pop())
        if depths[-1] < depth:
            depths.append(depth)
            lists.append(group)
        elif depth >= SHARED:
            lists[-1] = joined(lists[-1], group, depth)
    return iter(found)


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs of each list of words by start, then period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = np.array([len(t) for t in texts])
    if sizes.sum() < LEAST_WORDS:
        return found
    owner = np.repeat(np.arange(len(texts)), sizes)
    words = np.empty(len(owner), object)
    words[:] = list(chain.from_iterable(texts))
    # A word of another text is another word, so no match crosses texts.
    codes = pd.factorize(pd.factorize(words)[0] * len(texts) + owner)[0]
    kept = np.flatnonzero(repeated_places(codes))
    if not len(kept):
        return found
    # Where words are left out, a unique code stands between those around them.
    cut = np.flatnonzero(np.append(np.diff(kept) > 1, True)) + 1
    own = np.insert(codes[kept], cut, codes.max() + 1 + np.arange(len(cut)))
    place = np.insert(kept, cut, -1)
    order, shared = suffix_order(own)
    starts = np.cumsum(sizes) - sizes
    left = np.where(kept == starts[owner[kept]], -1 - owner[kept], codes[kept - 1])
    left = np.insert(left, cut, -1)
    for start, length, period in maximal_pairs(place[order].tolist(), shared.tolist(), left[order].tolist()):
        at = owner[start]
        found[at].append((int(start - starts[at]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = compress(words, np.cumsum(edges[:-1]) == 0)
    return b" ".join(words)


def _groups(texts: list[str | None]) -> Iterator[slice]:
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= CHARS_AT_ONCE or end == len(texts):
            yield slice(start, end)
            start, size = end, 0


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs``.

    Words stand between ASCII white space and are numbered from 0. ``collapsed``
    holds the words, joined by single spaces, without those that a run only
    repeats: of each run the first period stays. Null and empty texts have no
    runs and collapse to an empty text; repeated rows and rows without an id
    keep a row each; other columns are left out.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            column = batch.column("text").to_pylist()
            for some in _groups(column):
                words = [(t or "").encode().split() for t in column[some]]
                runs = runs_of(words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[some],
                     pa.array([[dict(zip(("start", "length", "period"), r)) for r in of_text] for of_text in runs], kinds),
                     pa.array([_collapsed(w, r).decode() for w, r in zip(words, runs)], pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    return texts.mapInArrow(find, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """The longest run of every document, and digests of all its runs and of its collapsed text."""
    # The longest first, then the smallest start and period.
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
