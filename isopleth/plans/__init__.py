"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that need a lake, warehouse or export directory create their own under the shared scratch directory, so input
tables are never modified. The ``sql`` directory has DuckDB equivalents of many queries for cross-checking results.
"""
