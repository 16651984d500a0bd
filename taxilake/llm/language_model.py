"""Log-probabilities of texts under a smoothed word-pair model.

The model is a weighted automaton. Its states are the words, a seen pair is an
arc to the next word, and the failure arc of every state leads to single words
at a price. A text is read once from left to right; the state carries over from
word to word, and a text starts in the state after an end.

The counts of a large corpus fit no single machine, so every block of texts gets
the arcs that it needs: blocks send their distinct words and pairs to the parts
of the key range, the parts add up the counts and answer with those totals that
the block can't know from its own texts. What travels is packed arrays, one for
each block and part, and no word is too frequent for one part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.storage import shuffle_width
from taxilake.llm.words import mix, word_hashes
from taxilake.sources.tables import read_table

# Probability that a state leaves to the failure arc; the rest follows the pairs seen.
FAILURE_SHARE = 0.7
_END = np.uint64(0x5851F42D4C957F2D)

COUNTS = "part int, block int, keys binary, counts binary"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def _stream(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text, and the position of each text's first token."""
    data = [(t or "").encode() for t in texts]
    hashes, places = word_hashes(b"\n".join(data))
    bounds = np.cumsum([len(d) + 1 for d in data])
    words = np.searchsorted(places, bounds)
    return np.insert(hashes, words, _END), np.concatenate([[0], words + np.arange(1, len(words) + 1)])[:-1]


def _pairs(tokens: np.ndarray) -> np.ndarray:
    before = np.concatenate([[_END], tokens[:-1]])
    return mix(before * np.uint64(0xD1342543DE82EF95) + tokens)


def _per_token(values: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    return np.repeat(values, np.diff(np.concatenate([starts, [n]])))


def _packed(values: np.ndarray) -> bytes:
    """64-bit values byte plane by byte plane; the high planes of small values are zeros, which shuffles compress away."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them."""
    return _packed(np.diff(keys, prepend=np.zeros(1, np.uint64)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype=np.uint64)


def _dealt(keys: np.ndarray, counts: np.ndarray, block: int, parts: int) -> pa.Table:
    """Sorted keys and their counts, cut at equal parts of the key range."""
    cuts = [0, *np.searchsorted(keys, np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)), len(keys)]
    rows = [(i, block, _packed_keys(keys[a:b]), _packed(counts[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                    names=["part", "block", "keys", "counts"])


def _block_counts(tokens: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words and pairs of a block, how often the model learns them there, and the index of each token and pair."""
    keys, index = np.unique(np.concatenate([tokens, _pairs(tokens)]), return_inverse=True)
    return keys, np.bincount(index, np.concatenate([learned, learned]), len(keys)), index


def vocabulary_size(docs: DataFrame) -> tuple[int, int]:
    """Number of tokens and of distinct tokens (ends included) in the ``text`` column."""
    parts = shuffle_width(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys, counts = np.unique(_stream(batch.column(0).to_pylist())[0], return_counts=True)
                yield from _dealt(keys, counts, 0, parts).to_batches()

    def merge(table: pa.Table) -> pa.Table:
        keys = np.concatenate([_unpacked_keys(x) for x in table["keys"].to_pylist()])
        tokens = sum(int(_unpacked(x).sum()) for x in table["counts"].to_pylist())
        return pa.table({"tokens": [tokens], "words": [len(np.unique(keys))]})

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, COUNTS).groupBy("part").applyInArrow(merge, "tokens long, words long")
    tokens, words = found.agg(F.sum("tokens"), F.sum("words")).first()
    return tokens or 0, words or 0


def score_texts(docs: DataFrame, learn: str, failure_share: float = FAILURE_SHARE) -> DataFrame:
    """Score every row of ``doc_id`` and ``text`` with a model learnt from the rows for which ``learn`` (SQL) holds.

    ``base_score`` is the log10 probability under single words with one added to
    each count, ``score`` that under the automaton. A null text is an empty one
    and has an end alone. Equal rows are scored, and learnt from, one by one.
    Without rows to learn from, every word is unknown.
    """
    width = shuffle_width(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(F.expr(learn), F.lit(False)).alias("learned"))
    n_tokens, n_words = vocabulary_size(rows.where("learned"))
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(width)).cast("int")).repartition(width, "block")

    def count(table: pa.Table) -> pa.Table:
        tokens, starts = _stream(table["text"].to_pylist())
        learned = _per_token(table["learned"].to_numpy().astype(np.int64), starts, len(tokens))
        keys, counts, _ = _block_counts(tokens, learned)
        return _dealt(keys, counts, table["block"][0].as_py(), width)

    def total(table: pa.Table) -> pa.Table:
        """For each block the keys that other blocks hold too, with their totals."""
        keys = [_unpacked_keys(x) for x in table["keys"].to_pylist()]
        counts = np.concatenate([_unpacked(x) for x in table["counts"].to_pylist()])
        distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(index, counts, len(distinct))[index]
        news, at, out = totals != counts, 0, []
        for block, own in zip(table["block"].to_pylist(), keys):
            some = news[at:at + len(own)]
            out.append((block, _packed_keys(own[some]), _packed(totals[at:at + len(own)][some])))
            at += len(own)
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary()))], names=["block", "keys", "counts"])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, starts = _stream(table["text"].to_pylist())
        learned = _per_token(table["learned"].to_numpy().astype(np.int64), starts, len(tokens))
        keys, counts, index = _block_counts(tokens, learned)
        for shared, totals in zip(answers["keys"].to_pylist(), answers["counts"].to_pylist()):
            counts[np.searchsorted(keys, _unpacked_keys(shared))] = _unpacked(totals)
        word, pair = counts[index[:len(tokens)]], counts[index[len(tokens):]]
        end = counts[np.searchsorted(keys, _END)]
        state = np.concatenate([[end], word[:-1]])
        single = (word + 1) / (n_tokens + n_words + 1)
        along = np.where(state > 0, (1 - failure_share) * pair / np.maximum(state, 1) + failure_share * single, single)
        n = len(starts)
        sums = [np.add.reduceat(x, starts) for x in (np.ones(len(tokens), np.int64), (word > 0).astype(np.int64), np.log10(single), np.log10(along))]
        held_out = ~table["learned"].to_numpy().astype(bool)
        return pa.table([table["doc_id"], pa.array(held_out), *map(pa.array, sums[:2]), pa.array(np.full(n, n_tokens)), *map(pa.array, sums[2:])],
                        names=[x.split()[0] for x in SCORES.split(", ")])

    answers = (blocks.groupBy("block").applyInArrow(count, COUNTS)
               .groupBy("part").applyInArrow(total, "block int, keys binary, counts binary"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)


def score_texts_job(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them, chosen by the CRC-32 of their id."""
    return score_texts(read_table(spark, base, "documents"), "crc32(cast(cast(doc_id as string) as binary)) % 7 != 2")
