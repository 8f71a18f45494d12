"""Operators that prepare large text collections for training language models.

Each module holds one operator with its own interface, and a function of ``(spark, tables_dir)`` that applies it to the
whole of its table (``<tables_dir>/documents.parquet`` and so on). Nothing outside this subpackage imports it.
"""
