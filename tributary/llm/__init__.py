"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; the ``plans`` module
holds the runnable jobs ``(spark, data_dir) -> DataFrame`` over the tables
``documents``, ``labels``, ``embeddings`` and ``pages``.
"""
