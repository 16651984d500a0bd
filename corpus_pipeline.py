"""From raw documents to packed training sequences.

Each stage takes what the stage before kept and is written as Parquet before the
next one reads it. All but the last return the columns of ``documents`` and the
key that the first one gives to every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.decontamination import benchmark_matches
from taxilake.llm.near_duplicates import near_duplicates
from taxilake.llm.packing import pack, token_pieces
from taxilake.llm.personal_data import masked, personal_data
from taxilake.llm.quality import judge_quality
from taxilake.llm.storage import save
from taxilake.sources.tables import read_table


# Marks the key column in its metadata, which Parquet files keep: documents may have columns of any name.
KEY_MARK = "corpus_row_key"


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a stored number for every row, since ids may be null or repeated, and its column's name."""
    for field in docs.schema:
        if KEY_MARK in field.metadata:
            return docs, field.name
    key = unused(docs, "row_key")
    number = F.monotonically_increasing_id().alias(key, metadata={KEY_MARK: True})
    return save(docs.select("*", number), "keyed-documents", "zstd"), key


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """Rows whose key is not among the ``doc_id`` of ``dropped``."""
    return docs.join(dropped.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def sound_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    docs, key = _keyed(docs)
    return _without(docs, key, judge_quality(docs, key).where("not kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, null ids last."""
    docs, key = _keyed(docs)
    groups = near_duplicates(docs, id_col=key).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("id").isNull(), "id", F.col("row").alias("row"))
    ids = docs.select(F.col(key).alias("row"), F.col("doc_id").alias("id"))
    firsts = ids.join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(firsts.select(F.col("first.row").alias(key)), key, "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold the wording of a benchmark item."""
    docs, key = _keyed(docs)
    return _without(docs, key, benchmark_matches(docs, read_table(spark, base, "benchmark"), key))


def without_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars``, where there is one, follows the new text."""
    docs, key = _keyed(docs)
    spans = unused(docs, "spans")
    found = personal_data(docs, key).where("size(spans) > 0").select(F.col("doc_id").alias(key), F.col("spans").alias(spans))
    joined = docs.join(found, key, "left").withColumn("text", F.expr(f"case when {spans} is null then text else {masked('text', spans)} end"))
    if "n_chars" in docs.columns:
        changed = F.when(F.col(spans).isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars"))
        joined = joined.withColumn("n_chars", changed)
    return joined.select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of at most 4096 tokens."""
    return pack(token_pieces(docs))


STAGES = [
    ("quality rules", sound_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
