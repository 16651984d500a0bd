"""Documents with columns that are named like those the operators make. All texts are made up for the test."""

from __future__ import annotations

import corpus_pipeline
from taxilake.llm import sharding

TEXT = "The {0} keeper wrote that {0} boats left the harbour before noon, and nobody on the pier asked where {0} was going. "


def _docs(spark, columns):
    rows = [(i, TEXT.format(name) + " ".join(f"{name}{k}" for k in range(70)), *[None] * len(columns))
            for i, name in enumerate(("amber", "birch", "cedar", "delta", "ember", "fjord"))]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"{c} string" for c in columns]]))


def test_stages_keep_distinct_documents(spark, scratch):
    spark.createDataFrame([("b1", "words that none of these documents holds at all, not even one of them")], "item_id string, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    docs = _docs(spark, ["row_key", "spans", "component_id", "row"])
    for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.without_benchmarks, corpus_pipeline.without_personal_data):
        kept = stage(spark, docs, scratch)
        assert sorted(r.doc_id for r in kept.collect()) == list(range(6))
        assert kept.columns[:len(docs.columns)] == docs.columns
        kept.write.parquet(f"{scratch}/{stage.__name__}")
        docs = spark.read.parquet(f"{scratch}/{stage.__name__}")
    assert docs.columns == ["doc_id", "text", "row_key", "spans", "component_id", "row", "row_key_"]


def test_shards_replace_columns_of_their_names(spark):
    found = sharding.balanced_shards(_docs(spark, ["shard", "Slot", "_size", "_id", "first"]), 2)
    assert found.columns == ["doc_id", "text", "_size", "_id", "first", "shard", "slot"]
    rows = found.collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in (0, 1) for k in range(3)] and all(r._size is None for r in rows)
