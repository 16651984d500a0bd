"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and column names, and every ``*_job`` function
takes ``(spark, base)``, where ``base`` holds ``documents.parquet`` (``doc_id``,
``text``, ...) and ``benchmark.parquet`` (``item_id``, ``text``).
"""
