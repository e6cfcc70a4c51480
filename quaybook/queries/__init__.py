"""Predefined jobs that run on a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that modify a table work on a copy in the shared scratch directory, so the inputs are never changed.
Each module has a companion `*_sql` module with equivalent DuckDB queries, which the tests use for expected results.
"""
