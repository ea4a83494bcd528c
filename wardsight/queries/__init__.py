"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its outputs
to a new scratch directory. Each ``*_sql`` module contains the DuckDB reference SQL for the matching query
module, which the tests use to check its results.
"""
