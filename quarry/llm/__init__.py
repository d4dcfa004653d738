"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface and a thin
query function ``(spark, tables_dir)`` that applies it to a whole table.
Nothing else in the library imports this subpackage.
"""
