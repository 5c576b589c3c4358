"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; the functions of
``(spark, tables_dir)`` in the same modules apply them to the tables
``documents``, ``labels``, ``conversations``, ``pages``, ``embeddings`` and
``benchmark``.
"""
