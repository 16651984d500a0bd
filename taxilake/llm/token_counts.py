"""Number of tokens of every text, without making its token ids.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then works on
each by itself, so a text has as many tokens as its pre-tokens have pieces. The
corpus is read twice: once for its distinct pre-tokens, whose pieces are counted
once each, and once for the pre-tokens of every document, which are joined to
those counts. The commonest pre-tokens fill most of a text; their counts go to
every executor, and only the rarer ones pass through the join.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.storage import save
from taxilake.llm.tokens import LATIN, byte_level
from taxilake.sources.tables import read_table

TOKEN_LIMIT = 512
# Size of the common pre-tokens that every executor holds, and entries that a task remembers.
COMMON_BYTES = 4 << 20
WORDS_KEPT = 500_000
TEXTS_AT_ONCE = 500

# What Unicode counts as white space; Python's \s has four control characters more.
SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the space before it, or white space up to the next word. No pre-token crosses these borders.
_PARTS = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]")
# Pre-tokens in ASCII text and Latin letters; the tokenizer cuts other text itself, by its own edition of Unicode.
_PLAIN_TEXT = re.compile(f"[\x00-\x7f{LATIN}]*")
_PLAIN = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LATIN}]+| ?[0-9]+| ?[^\t-\r 0-9{LATIN}]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]")

_tokenizers: dict = {}


class PreTokens:
    """Cuts texts as the tokenizer of ``definition`` (the text of its file) does."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        layout = json.loads(definition)
        cutter, added = layout["pre_tokenizer"] or {}, layout["added_tokens"]
        if (layout["normalizer"] or cutter.get("type") != "ByteLevel" or cutter["add_prefix_space"] or not cutter.get("use_regex", True)
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
            raise ValueError("token counts need a byte-level BPE tokenizer without normalisation")
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = {t["content"] for t in added}
        self.border = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None

    def parts(self, text: str) -> list[str]:
        """The text in order, in parts that no pre-token crosses: mostly words with the space before them."""
        if any(t in text for t in self.added):
            return [part for k, between in enumerate(self.border.split(text)) for part in ([between] if k % 2 else _PARTS.findall(between))]
        if any(s in text and (s + " " in text or " " + s in text) for s in SPACES if s != " ") or "  " in text:
            return _PARTS.findall(text)
        first, *others = text.split(" ")
        return [first, *map(" ".__add__, others)]

    def cut(self, part: str) -> list[str]:
        """Pre-tokens of one part."""
        if part in self.added:
            return [part]
        if _PLAIN_TEXT.fullmatch(part):
            return _PLAIN.findall(part)
        return [part[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]

    def sizes(self, pre_tokens: list[str]) -> list[int]:
        """Number of pieces of each pre-token, from the model alone: it needs no further cut."""
        return [1 if p in self.added else len(self.tokenizer.model.tokenize(byte_level(p))) for p in pre_tokens]


def _pre_tokens(definition: str) -> PreTokens:
    if definition not in _tokenizers:
        _tokenizers[definition] = PreTokens(definition)
    return _tokenizers[definition]


def distinct_pre_tokens(texts: DataFrame, definition) -> DataFrame:
    """``pre_token``, its ``uses`` in all texts and its number of ``pieces``; one row each."""

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, parts = _pre_tokens(definition.value), Counter()

        def found() -> pa.RecordBatch:
            uses = Counter()
            for part, n in parts.items():
                for pre_token in cutter.cut(part):
                    uses[pre_token] += n
            return pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())], names=["pre_token", "uses"])

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for text in batch.column("text").slice(at, TEXTS_AT_ONCE).to_pylist():
                    parts.update(cutter.parts(text or ""))
                if len(parts) > WORDS_KEPT:
                    yield found()
                    parts.clear()
        yield found()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = _pre_tokens(definition.value).sizes(batch.column("pre_token").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], names=["pre_token", "uses", "pieces"])

    uses = texts.mapInArrow(used, "pre_token string, uses long").groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return uses.mapInArrow(counted, "pre_token string, uses long, pieces long")


def common_pre_tokens(pieces: DataFrame, most_bytes: int = COMMON_BYTES) -> dict[str, int]:
    """Pieces of the commonest pre-tokens, as many as fit ``most_bytes``.

    They are chosen by the number of uses, in steps of a twelfth of a doubling,
    so the driver gets a short histogram and then the chosen rows alone.
    """
    step = F.floor(12 * F.log2("uses")).alias("step")
    sizes = pieces.groupBy(step).agg(F.sum(F.octet_length("pre_token") + 16).alias("size")).collect()
    least, room = None, most_bytes
    for row in sorted(sizes, reverse=True):
        room -= row.size
        if room < 0:
            break
        least = row.step
    if least is None:
        return {}
    return {r.pre_token: r.pieces for r in pieces.where(step >= least).select("pre_token", "pieces").collect()}


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 common_bytes: int = COMMON_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    The counts are those of the tokenizer itself: added tokens inside a text
    count as one, none is put before or after it. A null text counts as empty
    and has no tokens. Repeated rows and rows without an id keep a row each;
    other columns are left out. ``tokenizer_path`` is a byte-level BPE file,
    by default that in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = save(distinct_pre_tokens(texts.select("text"), definition), "pre-tokens", "zstd")
    common = spark.sparkContext.broadcast(common_pre_tokens(pieces, common_bytes))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, sizes = _pre_tokens(definition.value), common.value
        known, rare = {}, {}  # pieces of a part's common pre-tokens, and its other pre-tokens if it has any
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                totals, rests, ends = [], [], [0]
                for text in some.column("text").to_pylist():
                    parts = cutter.parts(text or "")
                    for part in set(parts).difference(known):
                        cut = cutter.cut(part)
                        known[part] = sum([sizes.get(p, 0) for p in cut])
                        others = [p for p in cut if p not in sizes]
                        if others:
                            rare[part] = others
                    totals.append(sum(map(known.__getitem__, parts)))
                    for part in filter(rare.__contains__, parts):
                        rests += rare[part]
                    ends.append(len(rests))
                if len(known) > WORDS_KEPT:
                    known.clear()
                    rare.clear()
                rest = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rests, pa.string()))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("n_bytes"), pa.array(totals, pa.int64()), rest],
                                                 names=["doc_id", "n_bytes", "common_tokens", "rest"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    counted = (texts.withColumn("n_bytes", F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long")))
               .mapInArrow(looked_up, f"doc_id {kind}, n_bytes long, common_tokens long, rest array<string>"))
    # The key is stored with the rows, so both uses below see the same one.
    counted = save(counted.withColumn("row", F.monotonically_increasing_id()), "counted-texts", "zstd")
    rest = (counted.select("row", F.explode("rest").alias("pre_token")).join(pieces, "pre_token")
            .groupBy("row").agg(F.sum("pieces").alias("rare_tokens")))
    return counted.join(rest, "row", "left").select(
        "doc_id", "n_bytes", (F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))).alias("n_tokens"))


def count_tokens_job(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and whether it is over the limit of a training example."""
    return count_tokens(read_table(spark, base, "documents")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
